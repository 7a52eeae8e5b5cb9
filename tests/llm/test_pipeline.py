"""The whole preparation over tables with nulls, empty texts, copies and repeated ids."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

import corpus_pipeline


def test_pipeline_packs_each_kept_document_whole(spark, odd_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = corpus_pipeline.run(spark, odd_dir).select("doc_id", "start", "length", "sequence_id", "offset").collect()
    known = {r.doc_id for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id").collect()}
    assert pieces and {p.doc_id for p in pieces} <= known
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048


def test_one_of_each_group_of_copies_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text, "a"), (1, text, "b"), (2, text + " end", "c"), (3, None, "d"), (4, "", "e"), (5, "other words altogether in this one", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
