"""The language model against plain counts and differences, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import language_model, recurrent


def test_gradients_equal_differences():
    rng, classes, units = np.random.default_rng(1), 7, 5
    weights = {k: (v + 0.1 * rng.standard_normal(v.shape)).astype(np.float64) for k, v in recurrent.first_weights(classes, units).items()}
    seen, wanted, state = rng.integers(0, classes + 1, (6, 3)), rng.integers(-1, classes, (6, 3)), rng.standard_normal((3, units))
    grads, _, _ = recurrent.gradients(weights, seen, wanted, state)
    for name in weights:
        for place in list(np.ndindex(weights[name].shape))[::7]:
            losses = []
            for step in (1e-3, -1e-3):
                moved = {k: v.copy() for k, v in weights.items()}
                moved[name][place] += step
                losses.append(recurrent.gradients(moved, seen, wanted, state)[2])
            assert grads[name][place] == pytest.approx((losses[0] - losses[1]) / 2e-3 / (wanted >= 0).sum(), abs=1e-4)


def test_state_is_carried_through_whole_sequences():
    rng, classes = np.random.default_rng(2), 9
    weights = recurrent.first_weights(classes, 6)
    sequences = [rng.integers(0, classes, n).astype(np.int16) for n in (1, 500, 33, 32, 7, 64, 90)]
    together = recurrent.log_chances(weights, sequences, rows=3)
    for s, chance in zip(sequences, together):
        states, _ = recurrent.read_window(weights, np.array([[classes], *s[:-1, None]]), np.zeros((1, 6), np.float32))
        alone = np.log(recurrent.class_chances(weights, states)[np.arange(len(s)), s]).sum()
        assert chance == pytest.approx(alone, rel=1e-4)


def test_scores_match_counts_and_learn_the_order(spark, monkeypatch):
    for name, value in (("TABLE_WORDS", 20), ("OWN_WORDS", 5), ("HELD_WORDS", 3000), ("COUNTED_WORDS", 8)):
        monkeypatch.setattr(language_model, name, value)
    monkeypatch.setattr(language_model, "CLASSES", 5 + language_model.ENDINGS + 2)
    rng = random.Random(4)
    # Two made-up languages: knowing the first words tells which words follow.
    tongues = [[f"{a}{b}{end}" for a in "bdg" for b in "aeiou"] for end in ("ol", "ix")]
    texts = [" ".join(rng.choices(tongues[i % 2], k=rng.randint(5, 60))) for i in range(400)]
    texts += [None, "", "Never seen Én\u2003one", "BAOL baol " * 5000] + texts[:3]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "baol", "x", 1), (7, texts[7], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, n long").repartition(3)
    found = language_model.text_likelihood(docs, ~language_model.held_out()).collect()
    assert len(found) == len(rows)

    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t, *_ in rows}
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(w for i, *_ in rows if not held[i] for w in tokens[i])
    total, log = sum(counts.values()), lambda w: math.log10((counts[w] + 1) / (sum(counts.values()) + len(counts) + 1))
    assert {r.train_tokens for r in found} == {total}
    for r in found:
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(w in counts for w in tokens[r.doc_id]))
        assert r.base_score == pytest.approx(sum(map(log, tokens[r.doc_id])))
    plain = [r for r in found if r.doc_id is not None and r.doc_id < 400 and held[r.doc_id]]
    assert sum(r.score for r in plain) > 0.9 * sum(r.base_score for r in plain)


def test_every_window_is_learnt_from(spark, monkeypatch):
    rounds, train = [], language_model.train

    def noted(encoded, weights, rate, *rest, **named):
        found = train(encoded, weights, rate, *rest, **named)
        rounds.append((encoded.select("classes").collect(), weights, rate, found))
        return found

    monkeypatch.setattr(language_model, "train", noted)
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["bol", "dix", "gol", "box"], k=rng.randint(100, 400))) for _ in range(30)]
    language_model.text_likelihood(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), F.lit(True))
    rows, weights, rate, found = rounds[-1]
    trainer = recurrent.Trainer(recurrent.shaped(weights, language_model.CLASSES, language_model.UNITS), rate)
    trainer.learn([np.frombuffer(r.classes, np.uint8) for r in rows])
    assert len(rows) == 30 and found == pytest.approx(recurrent.flat(trainer.weights), abs=1e-5)


def test_chances_of_all_next_words_add_up_to_one(spark):
    texts = spark.createDataFrame([("one two two three",), ("two one",), ("cone",)], "text string")
    counts = language_model.count_words(texts)
    lexicon = language_model.make_lexicon(counts)
    ids, classes = lexicon.ids(), lexicon.classes()
    known = {bytes(r.word): r.n for r in counts.where("word is not null").collect()}
    for number in range(1, language_model.CLASSES):
        mine = [w for w in known if classes[ids[w]] == number]
        # One more for a word never seen, where other words of the class can exist.
        assert lexicon.class_totals[number] == sum(known[w] + 1 for w in mine) + (not mine or number > language_model.OWN_WORDS)


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.text_likelihood(none, F.lit(True)).count() == 0
    alone = language_model.text_likelihood(spark.createDataFrame([(1, "a")], "doc_id long, text string"), F.lit(False)).first()
    assert (alone.base_score, alone.n_known, alone.train_tokens) == (0, 0, 0)
