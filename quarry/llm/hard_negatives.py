"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives.

All vectors are written once in blocks along a Hilbert curve, with the least and greatest value of each
dimension in a block.  From these, interval arithmetic bounds the scores that a block can hold, so
each anchor reads only the blocks that can have scores in its windows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import read_table
from quarry.session import ensure_checkpoint_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
# A negative's score in percent of the positive's.
LEAST, MOST = 80, 100
BLOCK_ROWS, GROUP_ROWS, PAGE_BLOCKS = 4096, 1024, 1024
# Bits of each dimension that place a vector on the curve.
CURVE_BITS = 4
_NO_LIMIT = 2**62

_BLOCK = "block long, label long, ids binary, anchors binary, vectors binary, low binary, high binary"
_GROUP = "group long, label long, ids binary, vectors binary, least binary, most binary"
_WINDOW = "place long, id long, label long, vector binary, least long, most long"


def curve_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell on a Hilbert curve, as bytes that sort in curve order.

    `cells` has a row per cell and a column per dimension, with values below 2**bits.
    """
    axes = cells.T.astype(np.int64)
    if not axes.size:
        return np.full(len(cells), b"", dtype=object)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turned
    planes = np.stack([axes >> level & 1 for level in range(bits - 1, -1, -1)]).reshape(-1, axes.shape[1])
    packed = np.packbits(planes.T.astype(np.uint8), axis=1)
    return np.array([row.tobytes() for row in packed], dtype=object)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, in the fastest type that holds every partial sum."""
    most = left.shape[1] * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest product that each vector can have with any row of each block."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


def _matrix(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(rows, -1)


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def _gathered(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[int, pd.DataFrame]]:
    """Number and rows of each run of at most `size` neighbouring rows of one label."""
    number, held = TaskContext.get().partitionId() << 32, pd.DataFrame()
    for batch in batches:
        held = pd.concat([held, batch]) if len(held) else batch
        while len(held) and ((change := np.flatnonzero(held["label"].to_numpy() != held["label"].iloc[0])).size or len(held) >= size):
            cut = min(size, int(change[0]) if change.size else size)
            yield number, held.iloc[:cut]
            number, held = number + 1, held.iloc[cut:]
    if len(held):
        yield number, held


def vector_blocks(rows: DataFrame, path: str) -> DataFrame:
    """Write (id, label, vector, anchor) in blocks along the curve to `path`, and read them back."""
    size = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()
    dimensions, largest = size[0] or 0, max(1, size[1] or 0)

    def full(vectors: pd.Series) -> np.ndarray:
        out = np.zeros((len(vectors), dimensions), np.int64)
        for row, v in zip(out, vectors):
            row[: len(v)] = v
        return out

    @F.pandas_udf("binary")
    def key(vectors: pd.Series) -> pd.Series:
        cells = (full(vectors) / largest + 1) * 2 ** (CURVE_BITS - 1)
        return pd.Series(curve_keys(np.minimum(cells, 2**CURVE_BITS - 1).astype(np.int64), CURVE_BITS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, some in _gathered(batches, BLOCK_ROWS):
            vectors = full(some["vector"])
            yield pd.DataFrame([(number, some["label"].iloc[0], some["id"].to_numpy(np.int64).tobytes(), some["anchor"].to_numpy(np.int64).tobytes(),
                                 vectors.tobytes(), vectors.min(axis=0).tobytes(), vectors.max(axis=0).tobytes())], columns=_names(_BLOCK))

    ordered = rows.withColumn("key", key("vector")).repartitionByRange("label", "key", "id").sortWithinPartitions("label", "key", "id")
    ordered.drop("key").mapInPandas(pack, _BLOCK).write.parquet(path)
    return rows.sparkSession.read.schema(_BLOCK).parquet(path)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _anchor_windows(blocks: DataFrame, positives: int) -> DataFrame:
    """One window per anchor for its positives: from the score that enough rows of its own block reach."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ids, at = _numbers(b.ids), np.flatnonzero(_numbers(b.anchors))
                vectors = _matrix(b.vectors, len(ids))
                scores = products(vectors[at], vectors)
                scores[np.arange(len(at)), at] = -_NO_LIMIT
                least = np.sort(scores, axis=1)[:, -positives] if len(ids) > positives else np.full(len(at), -_NO_LIMIT)
                yield pd.DataFrame({"place": b.block * BLOCK_ROWS + at, "id": ids[at], "label": b.label, "vector": [v.tobytes() for v in vectors[at]], "least": least, "most": _NO_LIMIT})

    # One block at a time is handed over, so a batch stays small.
    return _one_by_one(blocks, run, _WINDOW, "block")


def _one_by_one(rows: DataFrame, run, schema: str, *keys: str) -> DataFrame:
    """Apply `run` to rows with large values, each in a batch of its own."""
    return rows.groupBy(*keys).applyInPandas(lambda one: pd.concat([pd.DataFrame(columns=_names(schema)), *run(iter([one]))]), schema)


def best_in_windows(windows: DataFrame, blocks: DataFrame, same_label: bool, top: int) -> DataFrame:
    """The `top` best rows of each window, of the anchor's label or of any other: id, least, most, other, score, rank.

    Groups of anchors are held against pages of block limits, and only blocks that can have a score
    in some window are joined with that group.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, some in _gathered(batches, GROUP_ROWS):
            yield pd.DataFrame([(number, some["label"].iloc[0], some["id"].to_numpy(np.int64).tobytes(), b"".join(some["vector"]),
                                 some["least"].to_numpy(np.int64).tobytes(), some["most"].to_numpy(np.int64).tobytes())], columns=_names(_GROUP))

    def page(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), PAGE_BLOCKS):
                some = batch.iloc[at : at + PAGE_BLOCKS]
                yield pd.DataFrame({"page": [number], "blocks": [some["block"].to_numpy(np.int64).tobytes()], "labels": [some["label"].to_numpy(np.int64).tobytes()],
                                    "low": [b"".join(some["low"])], "high": [b"".join(some["high"])]})
                number += 1

    def choose(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in pairs:
            for p in pair.itertuples():
                numbers, least, most = _numbers(p.blocks), _numbers(p.least), _numbers(p.most)
                lower, upper = score_bounds(_matrix(p.vectors, len(least)), _matrix(p.low, len(numbers)), _matrix(p.high, len(numbers)))
                needed = (upper >= least[:, None]) & (lower <= most[:, None]) & ((_numbers(p.labels) == p.label) == same_label)
                found = np.flatnonzero(needed.any(axis=0))
                yield pd.DataFrame({"group": p.group, "block": numbers[found], "needed": [np.packbits(needed[:, b]).tobytes() for b in found]})

    def search(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in pairs:
            for p in pair.itertuples():
                ids, others = _numbers(p.ids), _numbers(p.others)
                at = np.flatnonzero(np.unpackbits(np.frombuffer(p.needed, np.uint8), count=len(ids)))
                least, most = _numbers(p.least)[at], _numbers(p.most)[at]
                # Windows of one anchor share its products.
                _, first, anchor = np.unique(ids[at], return_index=True, return_inverse=True)
                scores = products(_matrix(p.vectors, len(ids))[at[first]], _matrix(p.other_vectors, len(others)))[anchor]
                scores[(scores < least[:, None]) | (scores > most[:, None]) | (ids[at][:, None] == others)] = -_NO_LIMIT - 1
                enough = np.partition(scores, -top, axis=1)[:, -top] if len(others) > top else np.full(len(at), -_NO_LIMIT)
                row, column = np.nonzero(scores >= np.maximum(enough, -_NO_LIMIT)[:, None])
                order = np.lexsort((others[column], -scores[row, column], row))
                row, column = row[order], column[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < top
                row, column = row[best], column[best]
                yield pd.DataFrame({"id": ids[at][row], "least": least[row], "most": most[row], "other": others[column], "score": scores[row, column]})

    groups = windows.repartitionByRange("label", "place").sortWithinPartitions("label", "place").mapInPandas(pack, _GROUP).checkpoint()
    pages = blocks.select("block", "label", "low", "high").mapInPandas(page, "page long, blocks binary, labels binary, low binary, high binary")
    # The stated anchors against all rows, both in blocks: one row per group and page.
    reads = _one_by_one(groups.crossJoin(pages), choose, "group long, block long, needed binary", "group", "page")
    bodies = blocks.select("block", F.col("ids").alias("others"), F.col("vectors").alias("other_vectors"))
    found = _one_by_one(reads.join(groups, "group").join(bodies, "block"), search, "id long, least long, most long, other long, score long", "group", "block")
    by_score = Window.partitionBy("id", "least", "most").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)


def hard_negatives(rows: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST) -> DataFrame:
    """Return anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    An anchor's positives are the rows of its label with the highest scores; its negatives for each of
    them are the best rows of other labels that score from `least` to `most` percent of it.  Scores are
    inner products of components in whole 256ths; ties go to the smaller id.  Rows without id, label or
    vector, or with a null or non-finite component, take no part; of rows that share an id, the one with
    the smallest label and vector does; short vectors end in zeros.  `anchor` is a condition on `rows`.
    """
    spark = rows.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    used = (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector"), F.coalesce(anchor, F.lit(False)).cast("int").alias("anchor")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    blocks = vector_blocks(used, f"{ensure_checkpoint_dir(spark).rstrip('/')}/vector-blocks-{uuid.uuid4().hex}")
    anchors = _anchor_windows(blocks, positives).checkpoint()
    near = best_in_windows(anchors, blocks, True, positives).select("id", F.col("other").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # The least whole score of at least this share.
    low, high = (F.expr(f"cast({sign}floor({sign}(positive_score * cast({percent} as decimal(10, 0)) / 100)) as long)") for sign, percent in (("-", least), ("", most)))
    scores = near.select("id", "positive_score").distinct().withColumn("least", low).withColumn("most", high).where("least <= most")
    windows = anchors.drop("least", "most").join(scores, "id")
    found = best_in_windows(windows.select(*_names(_WINDOW)), blocks, False, negatives)
    return (near.withColumn("least", low).withColumn("most", high).join(found, ["id", "least", "most"])
            .select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
