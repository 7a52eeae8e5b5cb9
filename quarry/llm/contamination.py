"""Benchmark decontamination with an Aho-Corasick automaton over word sequences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table
from quarry.session import ensure_checkpoint_dir

WINDOW_WORDS = 13
# Item words that one automaton holds; larger benchmarks are searched block by block.
BLOCK_WORDS = 1_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
_NORMAL = bytes(c if c > 127 or chr(c).isalnum() and not 65 <= c <= 90 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_FOUND = "n_words long, hits array<int>, items array<string>, spans array<struct<start: int, end: int>>"


def words_of(text: str | None) -> list[bytes]:
    """Normalised words of a text as UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_words: int) -> Iterator[dict[tuple[bytes, ...], set[str]]]:
    """Windows of the items with the ids of the items that hold them, in blocks of bounded size."""
    windows: dict[tuple[bytes, ...], set[str]] = {}
    size = 0
    rows = benchmark.select(F.col(item_col).cast("string"), text_col).where(F.col(item_col).isNotNull())
    for item, text in rows.toLocalIterator():
        words = words_of(text)
        for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + WINDOW_WORDS]), set()).add(item)
        size += len(words)
        if size >= block_words:
            yield windows
            windows, size = {}, 0
    if windows:
        yield windows


def _automaton(windows: dict[tuple[bytes, ...], set[str]]) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    numbers: dict[bytes, int] = {}
    found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, items in windows.items():
        found.add_word(tuple(numbers.setdefault(w, len(numbers) + 1) for w in window), (len(window), items))
    found.make_automaton()
    return numbers, found


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", out_col: str = "contamination", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add what each document shares with benchmark items, as a struct column `out_col`.

    The struct holds n_words, hits (positions of the words inside any occurrence of an item's
    window of 13 words), items (sorted ids) and spans (character ranges of those words in the
    original text, end exclusive).  A shorter item is one window.  Null and empty texts have no
    words and no hits, items without id or words are never found, repeated rows are judged alike,
    and other columns stay as they are.
    """
    spark = docs.sparkSession
    none = F.struct(F.lit(-1).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"),
                    F.array().cast("array<string>").alias("items"),
                    F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    result = docs.withColumn(out_col, none)
    blocks = 0
    for windows in _blocks(benchmark, item_col, item_text_col, block_words):
        if blocks:  # one automaton in memory at a time
            ensure_checkpoint_dir(spark)
            result = result.checkpoint()
        result = _search(result, spark.sparkContext.broadcast(windows), text_col, out_col)
        blocks += 1
    return result if blocks else _search(result, spark.sparkContext.broadcast({}), text_col, out_col)


def _search(docs: DataFrame, windows, text_col: str, out_col: str) -> DataFrame:
    @F.pandas_udf(_FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        numbers, automaton = _automaton(windows.value)
        for texts, hits_before, items_before in batches:
            rows = []
            for text, old_hits, old_items in zip(texts, hits_before, items_before):
                words = words_of(text)
                hits, items, covered = set(old_hits), set(old_items), -1
                if words and numbers:
                    for end, (length, ids) in automaton.iter(tuple([numbers.get(w, 0) for w in words])):
                        hits.update(range(max(end - length, covered) + 1, end + 1) if length == WINDOW_WORDS else range(end - length + 1, end + 1))
                        covered = end if length == WINDOW_WORDS else covered
                        items |= ids
                places = [m.span() for m in _WORD.finditer(re.sub("[A-Z]", "a", text))] if hits else []
                rows.append((len(words), sorted(hits), sorted(items), [{"start": places[i][0], "end": places[i][1]} for i in sorted(hits)]))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items", "spans"])

    return docs.withColumn(out_col, search(F.col(text_col), F.col(f"{out_col}.hits"), F.col(f"{out_col}.items")))


def contaminated(found: str):
    """Whether at least one word in twenty lies in benchmark passages."""
    hit = F.size(f"{found}.hits")
    return (hit > 0) & (20 * hit >= F.col(f"{found}.n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, the items found and the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"), out_col="found")
    return found.select(
        "doc_id", "found.n_words", F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), contaminated("found").alias("contaminated"))
