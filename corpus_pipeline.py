"""Preparation of a document table for training: filter, deduplicate, clean and pack."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import contamination, near_duplicates, private_terms, quality_model, slack_packing
from quarry.llm.tables import read_table, row_key
from quarry.llm.token_counts import read_vocabulary
from quarry.session import ensure_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rows = quality_model.training_rows(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    scored = quality_model.score(docs, quality_model.train(rows), out_col="_score")
    return scored.where(F.col("_score") >= quality_model.GOOD_SCORE).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    first = near_duplicates.near_duplicate_groups(docs).where("is_first").select(F.col("doc").alias("_doc"))
    return docs.withColumn("_doc", row_key("doc_id", "text")).join(first, "_doc", "left_semi").dropDuplicates(["_doc"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    found = contamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"), out_col="_found")
    return found.where(~contamination.contaminated("_found")).select(*docs.columns)


def remove_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the terms that disclose it."""
    return private_terms.sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return slack_packing.pack_documents(docs, read_vocabulary(None))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("private_data", remove_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
