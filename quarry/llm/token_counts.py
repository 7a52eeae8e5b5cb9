"""Exact byte-pair token counts by merging many words at once in numpy arrays."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table

CONTEXT_TOKENS = 1024
# Words whose counts a task remembers before it starts afresh.
CACHE_WORDS = 500_000

# Split pattern of byte-level vocabularies.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class PairCounter:
    """Counts the tokens of words under a byte-level byte-pair vocabulary."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        ids = model["model"]["vocab"]
        self.byte_ids = np.array([ids[c] for c in byte_letters()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.special = [t["content"] for t in model.get("added_tokens", [])]
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.known: dict[str, int] = {}

    def merge(self, words: list[str]) -> np.ndarray:
        """Tokens of each word: every round applies each word's lowest-ranked pair, in all words."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        symbols = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(d) for d in data])
        counts = np.zeros(len(words), np.int64)
        never = len(self.merged)
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.ranks[at], never)
            lowest = np.full(len(words), never)
            np.minimum.at(lowest, owner[:-1], rank)
            done = lowest[owner] == never
            counts += np.bincount(owner[done], minlength=len(words))
            chosen = (rank < never) & (rank == lowest[owner[:-1]])
            # In a run of overlapping equal pairs (aaa), the first, third, ... are merged.
            place = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.concatenate(([False], chosen[:-1])), place, 0)) if len(chosen) else place
            chosen &= (place - run_start) % 2 == 0
            left = np.flatnonzero(chosen)
            symbols[left] = self.merged[rank[left]]
            keep = ~done
            keep[left + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        parts, extra = [], []
        for text in texts:
            specials = len(self.split.findall(text)) if self.split else 0
            pieces = self.split.split(text) if specials else [text]
            parts.append([w for piece in pieces for w in WORDS.findall(piece)])
            extra.append(specials)
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        fresh = list({w for words in parts for w in words if w not in self.known})
        for i in range(0, len(fresh), 20_000):
            block = fresh[i : i + 20_000]
            self.known.update(zip(block, self.merge(block).tolist()))
        return [sum(map(self.known.__getitem__, words)) + n for words, n in zip(parts, extra)]


def read_vocabulary(tokenizer_dir: str | None, name: str = "byte_bpe_50k.json") -> str:
    """Text of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text; null and empty texts have 0.

    `vocabulary` is the text of a byte-level vocabulary file.  Its special tokens count as one
    token where they stand in a text.  Other columns stay; an existing `out_col` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PairCounter(shared.value)
        for texts in batches:
            values = [t or "" for t in texts]
            yield pd.Series([n for i in range(0, len(values), 200) for n in counter.count(values[i : i + 200])], dtype="int64")

    return docs.withColumn(out_col, count(F.col(text_col)))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary(tokenizer_dir)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
