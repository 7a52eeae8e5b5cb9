"""A small gated recurrent network that predicts the next class of a sequence, in numpy.

Sequences lie side by side in rows and are read in windows; the state passes from window to window
and is cleared where a sequence starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW = 32
ROWS = 1024


def shapes(classes: int, units: int) -> dict[str, tuple[int, ...]]:
    """Weights by name: input table (with a row for the start), recurrence, its bias, output and its bias."""
    return {"table": (classes + 1, 3 * units), "again": (units, 3 * units), "lean": (units,), "out": (units, classes), "bias": (classes,)}


def first_weights(classes: int, units: int, seed: int = 5) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {k: (rng.standard_normal(s) * (0.0 if len(s) == 1 else units**-0.5)).astype(np.float32) for k, s in shapes(classes, units).items()}


def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def shaped(values: np.ndarray, classes: int, units: int) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in shapes(classes, units).items():
        size = int(np.prod(shape))
        out[name] = np.asarray(values[at : at + size], np.float32).reshape(shape)
        at += size
    return out


@dataclass
class Layout:
    """Whole sequences laid side by side in rows, longest row first.

    `wanted` has the class of each step and row, `seen` the class before it (`start` where a sequence
    starts); sequence i begins at step `first[i]` of row `row[i]`.
    """

    wanted: np.ndarray
    seen: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    first: np.ndarray

    def windows(self) -> Iterator[tuple[slice, int]]:
        """Steps of each window and the number of rows that still go on."""
        for at in range(0, len(self.wanted), WINDOW):
            yield slice(at, at + WINDOW), int((self.ends > at).sum())


def side_by_side(sequences: list[np.ndarray], start: int, rows: int = ROWS) -> Layout:
    """Lay sequences, none of them empty, into at most `rows` rows of about equal length."""
    lengths = np.array([len(s) for s in sequences], np.int64)
    # Few rows beside one very long sequence, so that most places are filled.
    rows = int(max(1, min(rows, len(sequences), 2 * lengths.sum() // lengths.max(initial=1))))
    ends, row, first = np.zeros(rows, np.int64), np.zeros(len(sequences), np.int64), np.zeros(len(sequences), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for at in range(0, len(order), rows):
        # The next longest sequences go to the rows that are shortest so far.
        some = order[at : at + rows]
        free = np.argsort(ends, kind="stable")[: len(some)]
        row[some], first[some] = free, ends[free]
        ends[free] += lengths[some]
    place = np.argsort(-ends, kind="stable")
    row, ends = np.argsort(place)[row], ends[place]
    wanted = np.full((int(ends.max()), rows), -1, np.int16)
    for s, r, a in zip(sequences, row, first):
        wanted[a : a + len(s), r] = s
    seen = np.full_like(wanted, start)
    seen[1:] = np.where(wanted[:-1] < 0, start, wanted[:-1])
    seen[first, row] = start
    return Layout(wanted, seen, ends, row, first)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def read_window(w: dict[str, np.ndarray], seen: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step, given the class before it (the start's class clears the state)."""
    units, start = state.shape[1], len(w["table"]) - 1
    inputs, states, kept = w["table"][seen], np.empty((len(seen), *state.shape), np.float32), []
    fresh = seen == start
    for t, x in enumerate(inputs):
        if fresh[t].any():
            state = np.where(fresh[t][:, None], np.float32(0), state)
        again = state @ w["again"]
        gates = _sigmoid(x[:, : 2 * units] + again[:, : 2 * units])
        hold, reset = gates[:, :units], gates[:, units:]
        inner = again[:, 2 * units :] + w["lean"]
        new = np.tanh(x[:, 2 * units :] + reset * inner)
        kept.append((state, hold, reset, inner, new))
        state = states[t] = new + hold * (state - new)
    return states, kept


def class_chances(w: dict[str, np.ndarray], states: np.ndarray) -> np.ndarray:
    """Probability of each class after each state, in rows by step and sequence."""
    logits = states.reshape(-1, states.shape[-1]) @ w["out"] + w["bias"]
    # States stay within 1, so small weights can't overflow.
    if np.abs(w["out"]).sum(axis=0).max() + np.abs(w["bias"]).max() > 60:
        logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def gradients(w: dict[str, np.ndarray], seen: np.ndarray, wanted: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
    """Gradients of the mean loss over a window, cut off at its start; the state after it; and the summed loss."""
    units = state.shape[1]
    states, kept = read_window(w, seen, state)
    error = class_chances(w, states)
    target = wanted.ravel().astype(np.int64)
    real = target >= 0
    places = np.flatnonzero(real)
    loss = -float(np.log(np.maximum(error[places, target[places]], 1e-30)).sum())
    error[places, target[places]] -= 1
    error[~real] = 0
    error /= max(1, len(places))
    grads = {"out": states.reshape(-1, units).T @ error, "bias": error.sum(axis=0)}
    above = (error @ w["out"].T).reshape(states.shape)
    inputs, again = np.empty((*seen.shape, 3 * units), np.float32), np.zeros_like(w["again"])
    back, lean, start = np.zeros_like(state), np.zeros(units, np.float32), len(w["table"]) - 1
    inner_grads = np.empty((len(state), 3 * units), np.float32)
    for t in range(len(seen) - 1, -1, -1):
        before, hold, reset, inner, new = kept[t]
        back = back + above[t]
        d_new = back * (1 - hold) * (1 - new * new)
        d_hold = back * (before - new) * hold * (1 - hold)
        d_inner = d_new * reset
        inputs[t, :, :units] = inner_grads[:, :units] = d_hold
        inputs[t, :, units : 2 * units] = inner_grads[:, units : 2 * units] = d_new * inner * reset * (1 - reset)
        inputs[t, :, 2 * units :] = d_new
        inner_grads[:, 2 * units :] = d_inner
        again += before.T @ inner_grads
        lean += d_inner.sum(axis=0)
        back = back * hold + inner_grads @ w["again"].T
        back[seen[t] == start] = 0
    table = np.zeros_like(w["table"])
    order = np.argsort(seen.ravel(), kind="stable")
    found, first = np.unique(seen.ravel()[order], return_index=True)
    table[found] = np.add.reduceat(inputs.reshape(-1, 3 * units)[order], first, axis=0)
    return {"table": table, "again": again, "lean": lean, **grads}, states[-1], loss


class Trainer:
    """Adam steps on the windows of whole sequences."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = {k: v.copy() for k, v in weights.items()}, rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def learn(self, sequences: list[np.ndarray]) -> float:
        """One pass over the sequences, learning from each window; returns the summed loss."""
        laid = side_by_side(sequences, len(self.weights["bias"]))
        state, loss = np.zeros((laid.wanted.shape[1], len(self.weights["lean"])), np.float32), 0.0
        for steps, rows in laid.windows():
            grads, state, lost = gradients(self.weights, laid.seen[steps, :rows], laid.wanted[steps, :rows], state[:rows])
            loss += lost
            self.steps += 1
            size = min(1.0, 1.0 / max(1e-9, float(np.sqrt(sum(float((g * g).sum()) for g in grads.values())))))
            for k, g in grads.items():
                g = g * np.float32(size)
                self.mean[k] += np.float32(0.1) * (g - self.mean[k])
                self.square[k] += np.float32(0.01) * (g * g - self.square[k])
                move = self.mean[k] / (1 - 0.9**self.steps) / (np.sqrt(self.square[k] / (1 - 0.99**self.steps)) + 1e-8)
                self.weights[k] -= (self.rate * move).astype(np.float32)
        return loss


def log_chances(w: dict[str, np.ndarray], sequences: list[np.ndarray], rows: int = ROWS) -> np.ndarray:
    """Natural log of each whole sequence's probability; the state is carried from window to window."""
    if not sequences:
        return np.zeros(0)
    laid = side_by_side(sequences, len(w["bias"]), rows)
    logs, state = np.zeros(laid.wanted.shape, np.float32), np.zeros((laid.wanted.shape[1], len(w["lean"])), np.float32)
    for steps, rows in laid.windows():
        states, _ = read_window(w, laid.seen[steps, :rows], state[:rows])
        state, wanted = states[-1], np.maximum(laid.wanted[steps, :rows], 0).ravel()
        chance = class_chances(w, states)[np.arange(wanted.size), wanted]
        logs[steps, :rows] = np.log(np.maximum(chance, 1e-30)).reshape(-1, rows)
    return np.array([logs[a : a + len(s), r].sum(dtype=np.float64) for s, r, a in zip(sequences, laid.row, laid.first)])
