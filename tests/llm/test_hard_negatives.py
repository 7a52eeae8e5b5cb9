"""Hard negatives against a search of all rows, on vectors made up for the tests."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives


def test_the_curve_visits_neighbouring_cells():
    for dimensions, bits in ((2, 4), (3, 2), (5, 1), (4, 2)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
        keys = hard_negatives.curve_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        path = cells[np.argsort(keys)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_every_score():
    rng = np.random.default_rng(0)
    vectors, rows = rng.integers(-99, 99, (20, 6)), rng.integers(-99, 99, (50, 6))
    lower, upper = hard_negatives.score_bounds(vectors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    scores = hard_negatives.products(vectors, rows)
    assert (lower <= scores).all() and (scores <= upper).all() and (scores == vectors @ rows.T).all()
    assert hard_negatives.products(np.array([[2**31]]), np.array([[2**31 - 1]])) == 2**31 * (2**31 - 1)


def expected(rows):
    whole, out = {}, set()
    for i, label, v, *_ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = min(whole.get(i, (label, [math.inf])), (label, [math.floor(256 * x) for x in v]))
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    for a in (i for i in whole if i % 10 == 0):
        best = lambda others: sorted((-score(a, o), o) for o in others)[:5]
        for s, p in best(o for o in whole if o != a and whole[o][0] == whole[a][0]):
            close = best(o for o in whole if whole[o][0] != whole[a][0] and -80 * s <= 100 * score(a, o) <= -100 * s)
            out |= {(a, p, rank + 1, n, -s, -t) for rank, (t, n) in enumerate(close)}
    return out


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_equals_a_search_of_all_rows(spark, monkeypatch, block_rows):
    for name, size in (("BLOCK_ROWS", block_rows), ("GROUP_ROWS", 7), ("PAGE_BLOCKS", 3)):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 8))
    vectors = (centres[rng.integers(0, 6, 300)] + 0.3 * rng.standard_normal((300, 8))).astype(np.float32) / 4
    rows = [(i, int(rng.integers(0, 4)), v.tolist(), "x") for i, v in enumerate(vectors)]
    # Copies under other ids, a label with two rows, short and empty vectors, and rows that take no part.
    rows += [(300 + i, i % 3, rows[0][2], "x") for i in range(40)] + [(340, 9, rows[1][2], "x"), (341, 9, rows[2][2], "x"), (342, 1, rows[3][2][:4], "x"), (350, 1, [], "x")]
    rows += [rows[0], rows[5], (None, 1, rows[0][2], "x"), (360, None, rows[0][2], "x"), (370, 1, None, "x"), (380, 1, [float("nan")] * 8, "x"), (390, 1, [None] * 8, "x"), (400, 1, [float("inf")] * 8, "x")]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, score string").repartition(3)
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows)


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0
