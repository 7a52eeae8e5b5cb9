"""Removal of passages that stand earlier in the corpus, behind a count-min prefilter."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.hashing import mix, window_hashes, word_hashes
from quarry.llm.tables import read_table, row_key

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
# Two rows of this many counters; the broadcast holds a bit for each, whatever the input's size.
SKETCH_BITS = 26
_BLOCK = 2**18
# Runs or windows that a task hands over at once.
SLICE = 100_000


def anchors(words: np.ndarray, size: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window's anchor and the anchor's place: the leftmost smallest 8-word hash in it.

    Equal windows have equal anchors at equal offsets, so the anchor of a repeated window occurs
    at two places at least, and there are far fewer anchors than windows.
    """
    small = window_hashes(words, ANCHOR_WORDS)
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    best, at = small[:n].copy(), np.arange(n)
    for j in range(1, size - ANCHOR_WORDS + 1):
        lower = small[j : j + n] < best
        best[lower] = small[j : j + n][lower]
        at[lower] = np.flatnonzero(lower) + j
    return best, at


def _cells(hashes: np.ndarray, row: int) -> np.ndarray:
    return (mix(hashes + np.uint64(row)) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def repeated_anchors(docs: DataFrame, text_col: str) -> np.ndarray:
    """Count-min sketch of all anchors as bits: may this anchor occur twice or more?

    Each task counts into a sketch of its own; the sketches are merged block by block on the
    executors.  Counts are never too low, so no repeated window is lost.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch, held, size = np.zeros((2, 2**SKETCH_BITS), np.uint8), [], 0

        def add() -> None:
            for row in range(2 if held else 0):
                cells, times = np.unique(_cells(np.concatenate(held), row), return_counts=True)
                sketch[row, cells] = np.minimum(2, sketch[row, cells] + np.minimum(times, 2))

        for batch in batches:
            for text in batch["text"]:
                best, at = anchors(word_hashes(text))
                # An anchor counts once for all windows that it stands for, which are neighbours.
                held.append(best[np.append(True, at[1:] != at[:-1])[: len(at)]])
                size += len(held[-1])
                if size > SLICE:
                    add()
                    held, size = [], 0
        add()
        for block, part in enumerate(sketch.reshape(-1, _BLOCK)):
            if part.any():
                yield pd.DataFrame({"block": [block], "once": [np.flatnonzero(part == 1).astype(np.uint32).tobytes()],
                                    "more": [np.flatnonzero(part == 2).astype(np.uint32).tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, once, more in zip(batch["block"], batch["once"], batch["more"]):
                counts = blocks.setdefault(block, np.zeros(_BLOCK, np.uint8))
                once = np.frombuffer(once, np.uint32)
                counts[once] = np.minimum(2, counts[once] + 1)
                counts[np.frombuffer(more, np.uint32)] = 2
        for block, counts in blocks.items():
            yield pd.DataFrame({"block": [block], "bits": [np.packbits(counts == 2).tobytes()]})

    bits = np.zeros((2 * 2**SKETCH_BITS // _BLOCK, _BLOCK // 8), np.uint8)
    parts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "block int, once binary, more binary")
    for block, part in parts.repartition("block").mapInPandas(merge, "block int, bits binary").toLocalIterator():
        bits[block] = np.frombuffer(part, np.uint8)
    return bits.reshape(2, -1)


def _may_repeat(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for row in range(2):
        cells = _cells(hashes, row)
        found &= (bits[row, cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    return found


def anchor_hashes(words: np.ndarray, size: int = WINDOW_WORDS) -> np.ndarray:
    """The hashes that `anchors` gives, without their places."""
    lowest, span = window_hashes(words, ANCHOR_WORDS), 1
    wanted = size - ANCHOR_WORDS + 1
    if len(words) < size:
        return np.zeros(0, np.uint64)
    while span < wanted:
        # The smallest of `span` neighbours, joined with those that follow or overlap it.
        step = min(span, wanted - span)
        lowest, span = np.minimum(lowest[:-step], lowest[step:]), span + step
    return lowest


def _window_keys(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of the window at each of these places, with different multipliers."""
    first, second = np.zeros((2, len(at)), np.uint64)
    for j in range(WINDOW_WORDS):
        word = words[at + j]
        first, second = first * np.uint64(0x9E3779B97F4A7C15) + word, second * np.uint64(0xD6E8FEB86659FD93) + word
    return mix(first).view(np.int64), mix(second).view(np.int64)


def anchor_runs(words: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each run of neighbours with one anchor that may occur twice."""
    best, small = anchor_hashes(words), window_hashes(words, ANCHOR_WORDS)
    # The anchor changes with its hash, and where it was the first thing in the window before.
    starts = np.flatnonzero(np.append(True, (best[1:] != best[:-1]) | (small[: len(best) - 1] == best[:-1]))) if len(best) else np.zeros(0, np.int64)
    lengths, found = np.diff(np.append(starts, len(best))), _may_repeat(bits, best[starts])
    return best[starts][found], starts[found], lengths[found]


def _window_starts(marks: np.ndarray) -> np.ndarray:
    """First words of all windows of these runs, each given as 64 * start + 2 * length and a bit."""
    starts, lengths = marks // 64, marks % 64 // 2
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def settled(keys: np.ndarray, checks: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Repetitions within one text get keys of their own and lengths below 0.

    They come after their first in any case, so a phrase said over and over is compared once per text.
    """
    again = np.ones(len(checks), bool)
    again[np.unique(checks, return_index=True)[1]] = False
    own = mix((checks + starts).view(np.uint64)).view(np.int64)
    return np.where(again, own, keys), checks, starts, np.where(again, -lengths, lengths)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id, n_words, n_removed and kept_text of each document.

    A word goes if a window of 20 words covers it whose words also start earlier: in a document of
    smaller id, or before it in the same one.  Null and empty texts have no words.  Rows equal in
    id and text are one document and come out alike; of rows that share only the id, the one with
    the smaller text hash is earlier.  Windows are told apart by 128 bits of hash, or 64 beside
    their equal anchor.

    Neighbouring windows with one anchor are compared as one run.  Equal runs have equal windows, so
    all but the first go whole.  Only where an anchor has different runs, the windows of each run's
    first copy are compared one by one.
    """
    bits = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, text_col))
    id_type = docs.schema[id_col].dataType
    keyed = docs.select(row_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    # As text, an id keeps all its digits beside null ids.
    named = lambda rows, *columns: rows.select(F.col("doc.id").cast("string").alias("id"), "doc.text_hash", "text", *columns)
    # Equal documents share a rank, so none of them is later than the other.
    place = ["id", "text_hash", "start"]

    def pieces(find: Callable[[tuple], tuple[np.ndarray, ...]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Rows (id, text_hash, key, check, start, n) from the last four, which `find` gives for each text."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                held, owners, size = [], [], 0
                for owner, row in enumerate(batch.itertuples()):
                    held.append(np.stack(find(row)))
                    owners.append(owner)
                    size += held[-1].shape[1]
                    if size >= SLICE or owner == len(batch) - 1:
                        rows = batch[["id", "text_hash"]].iloc[np.repeat(owners, [h.shape[1] for h in held])]
                        yield rows.assign(**dict(zip(("key", "check", "start", "n"), np.concatenate(held, axis=1))))
                        held, owners, size = [], [], 0

        return run

    def runs(row: tuple) -> tuple[np.ndarray, ...]:
        words = word_hashes(row.text)
        anchor, starts, lengths = anchor_runs(words, bits.value)
        # Both windows together hold all words of the run.
        first, last = (_window_keys(words, at)[0].view(np.uint64) for at in (starts, starts + lengths - 1))
        content = mix(first * np.uint64(0xD6E8FEB86659FD93) + last + lengths.astype(np.uint64))
        return settled(anchor.view(np.int64), content.view(np.int64), starts, lengths)

    def windows(row: tuple) -> tuple[np.ndarray, ...]:
        marks = np.unique(np.asarray(row.marks, np.int64))
        starts = _window_starts(marks[marks % 2 == 1])
        return settled(*_window_keys(word_hashes(row.text), starts), starts, np.ones(len(starts), np.int64))

    schema = "id string, text_hash long, key long, check long, start int, n int"
    found = named(keyed).mapInPandas(pieces(runs), schema).withColumn("id", F.col("id").cast(id_type)).repartition("key")
    same_anchor, same = Window.partitionBy("key"), Window.partitionBy("key", "check")
    judged = (found.withColumn("later", (F.rank().over(same.orderBy(*place)) > 1) | (F.col("n") < 0))
              .withColumn("mixed", F.min("check").over(same_anchor) != F.max("check").over(same_anchor)).where("later or mixed"))
    # A run as one number: its start, its length and whether its windows are still to be compared.
    mark = (F.col("start").cast("long") * 64 + F.abs("n") * 2 + F.when(F.col("later"), 0).otherwise(1)).alias("mark")
    marks = judged.select(F.struct("id", "text_hash").alias("doc"), mark).groupBy("doc").agg(F.collect_list("mark").alias("marks"))
    marked = keyed.join(marks, "doc", "left")

    mixed = named(marked.where(F.exists("marks", lambda m: m % 2 == 1)), "marks").mapInPandas(pieces(windows), schema)
    later = (mixed.withColumn("id", F.col("id").cast(id_type)).withColumn("rank", F.rank().over(same.orderBy(*place))).where("rank > 1 or n < 0")
             .groupBy(F.struct("id", "text_hash").alias("doc")).agg(F.collect_list("start").alias("starts")))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, marks: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, whole, single in zip(texts, marks, starts):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            edge = np.zeros(len(words) + WINDOW_WORDS + 1, np.int64)
            whole, single = (np.asarray(x if x is not None else (), np.int64) for x in (whole, single))
            gone = np.unique(np.concatenate([_window_starts(whole[whole % 2 == 0]), single]))
            edge[gone] += 1
            edge[gone + WINDOW_WORDS] -= 1
            kept = [w for w, covered in zip(words, np.cumsum(edge)) if not covered]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    return marked.join(later, "doc", "left").select(F.col("doc.id").alias(id_col), cut("text", "marks", "starts").alias("cut")).select(id_col, "cut.*")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeated passages, and a digest of the rest."""
    kept = remove_repeated(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
