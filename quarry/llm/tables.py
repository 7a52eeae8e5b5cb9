"""Readers and row keys shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key(id_col: str, text_col: str) -> Column:
    """Key of a document: its id and a hash of its text.

    Rows equal in both are one document given twice; rows that share only the id stay apart, and a
    null id is a value like any other.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"))
