"""Packing of tokenised documents into full training sequences by minimum bin slack."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import document_ids, encoder
from quarry.llm.tables import read_table
from quarry.llm.token_counts import read_vocabulary

SEQUENCE_TOKENS = 2048
# Tokens that a task gathers before it packs them.
POOL_TOKENS = 2_000_000


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill `capacity` best, the longest piece included.

    Bit s of `reach` says that some pieces sum to s.  One bitset is kept for each length taken in,
    and the counts are read back from them.
    """
    lengths = sorted((n for n, c in counts.items() if c and n <= capacity), reverse=True)
    if not lengths:
        return {}
    first, room = lengths[0], capacity - lengths[0]
    mask, reach, steps = (1 << room + 1) - 1, 1, []
    for length in lengths:
        if reach >> room & 1:
            break
        steps.append((length, reach))
        for _ in range(min(counts[length] - (length == first), room // length)):
            grown = (reach | reach << length) & mask
            if grown == reach:
                break
            reach = grown
    left, chosen = reach.bit_length() - 1, defaultdict(int, {first: 1})
    for length, before in reversed(steps):
        while not before >> left & 1:
            left -= length
            chosen[length] += 1
    return dict(chosen)


class _Pool:
    """Pieces that wait for a sequence, by length."""

    def __init__(self, capacity: int):
        self.capacity, self.tokens = capacity, 0
        self.pieces: dict[int, list[tuple]] = defaultdict(list)

    def add(self, doc, start: int, ids: np.ndarray, total: int) -> None:
        self.pieces[len(ids)].append((doc, start, ids, total))
        self.tokens += len(ids)

    def take(self, length: int) -> tuple:
        self.tokens -= length
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
        return piece

    def sequence(self) -> list[tuple]:
        """The fullest sequence; a piece is cut only where whole ones leave room and more are waiting."""
        chosen = fullest({n: len(p) for n, p in self.pieces.items()}, self.capacity)
        out = [self.take(length) for length, times in sorted(chosen.items(), reverse=True) for _ in range(times)]
        room = self.capacity - sum(len(p[2]) for p in out)
        while room and self.pieces:
            doc, start, ids, total = self.take(max(self.pieces))
            out.append((doc, start, ids[:room], total))
            if len(ids) > room:
                self.add(doc, start + room, ids[room:], total)
            room -= min(room, len(ids))
        return out


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Return one row per piece of a document with its place in a sequence of `capacity` tokens.

    Columns: the document's id, start, length, doc_tokens, sequence_id, offset and token_ids
    (little-endian unsigned 32-bit).  Every token of every row lies in exactly one piece; each task
    leaves at most one sequence that is not full.  Null and empty texts consist of the end token.
    Null ids and repeated rows are packed like any others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, pool = encoder(shared.value), _Pool(capacity)
        number = TaskContext.get().partitionId() << 40

        def packed(down_to: int) -> Iterator[pd.DataFrame]:
            nonlocal number
            rows = []
            while pool.tokens >= max(1, down_to):
                offset = 0
                for doc, start, ids, total in pool.sequence():
                    rows.append((doc, start, len(ids), total, number, offset, ids.astype("<u4").tobytes()))
                    offset += len(ids)
                number += 1
                if len(rows) >= 5000:
                    yield frame(rows)
                    rows = []
            yield frame(rows)

        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])
            return out.assign(id=pd.Series([r[0] for r in rows], dtype=object))

        for batch in batches:
            for doc, text in zip(batch["id"].astype(object).where(batch["id"].notna(), None), batch["text"]):
                ids = document_ids(encoding, text)
                for start in range(0, len(ids), capacity):
                    pool.add(doc, start, ids[start : start + capacity], len(ids))
                if pool.tokens >= pool_tokens:
                    yield from packed(capacity)
        yield from packed(1)

    schema = f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(pack, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per piece: its document, place in the document and in the sequence, and a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, read_vocabulary(tokenizer_dir)).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
