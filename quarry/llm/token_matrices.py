"""Packed token-id matrices by best-fit-decreasing with a segment tree over free room."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import document_ids, encoder
from quarry.llm.tables import read_table
from quarry.llm.token_counts import read_vocabulary

ROW_TOKENS = 2048
POOL_TOKENS = 2_000_000


class RoomTree:
    """Segment tree over amounts of free room: counts open rows and finds the tightest that fits."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def tightest(self, need: int) -> int | None:
        """Smallest room of at least `need` that an open row has."""
        node = need + self.size
        if self.count[node]:
            return need
        while node > 1:
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.size
            node >>= 1
        return None


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers: each piece, longest first, goes to the row it leaves the least room in."""
    tree, rows, by_room = RoomTree(capacity), [], {}
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.tightest(lengths[piece])
        if room is None:
            rows.append([])
            row, room = len(rows) - 1, capacity
        else:
            row = by_room[room].pop()
            tree.add(room, -1)
        rows[row].append(piece)
        by_room.setdefault(room - lengths[piece], []).append(row)
        tree.add(room - lengths[piece], 1)
    return rows


def token_matrices(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = ROW_TOKENS, pad_id: int = 0, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Return the rows of packed matrices, ready to be written as Parquet.

    Columns: row_id, doc_ids and starts (document and place of each segment), segment_ends
    (cumulative lengths from 0), input_ids and positions (little-endian unsigned 32-bit, `capacity`
    values each; positions restart at each segment, padding has position 0).  A document longer than
    a row is split without loss.  Null and empty texts are the end token alone; null ids and repeated
    rows are packed like any others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, number = encoder(shared.value), TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []

        def rows() -> Iterator[pd.DataFrame]:
            nonlocal number
            out = []
            for row in best_fit([len(p[2]) for p in pieces], capacity):
                parts = [pieces[i] for i in row]
                ids, positions = np.full(capacity, pad_id, "<u4"), np.zeros(capacity, "<u4")
                ends = np.cumsum([0, *(len(p[2]) for p in parts)])
                for (_, _, part), a, b in zip(parts, ends, ends[1:]):
                    ids[a:b], positions[a:b] = part, np.arange(b - a)
                out.append((number, [p[0] for p in parts], [p[1] for p in parts], ends.tolist(), ids.tobytes(), positions.tobytes()))
                number += 1
            pieces.clear()
            for i in range(0, len(out), 500):
                yield pd.DataFrame(out[i : i + 500], columns=["row_id", "doc_ids", "starts", "segment_ends", "input_ids", "positions"])

        waiting = 0
        for batch in batches:
            for doc, text in zip(batch["id"].astype(object).where(batch["id"].notna(), None), batch["text"]):
                ids = document_ids(encoding, text)
                pieces += [(doc, start, ids[start : start + capacity]) for start in range(0, len(ids), capacity)]
                waiting += len(ids)
                if waiting >= pool_tokens:
                    yield from rows()
                    waiting = 0
        yield from rows()

    schema = (f"row_id long, doc_ids array<{id_type}>, starts array<long>, segment_ends array<int>, "
              "input_ids binary, positions binary")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(pack, schema)


def document_token_matrices(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Matrix rows of all documents with their segments, ids and position resets."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_matrices(docs, read_vocabulary(tokenizer_dir))
