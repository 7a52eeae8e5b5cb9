"""Vectorised hashing of the words of a text, on its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)

# Byte classes: 0 separates words; neighbouring bytes of one class above 0 form a word.
BY_SPACE = np.ones(256, np.uint8)
BY_SPACE[[9, 10, 11, 12, 13, 32]] = 0
BY_KIND = BY_SPACE.copy()
BY_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None, classes: np.ndarray = BY_SPACE) -> np.ndarray:
    """One 64-bit hash per word, in text order; none for a null or blank text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    kind = classes[data]
    starts = np.flatnonzero((kind != 0) & (kind != np.concatenate(([0], kind[:-1])))) if len(data) else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _MULTIPLIER))
    values = np.where(kind[starts[0]:] != 0, _BYTE_VALUES[data[starts[0]:]] * powers[place], np.uint64(0))
    return mix(np.add.reduceat(values, starts - starts[0]))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words, by its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = total * _MULTIPLIER + words[j : j + n]
    return mix(total)
