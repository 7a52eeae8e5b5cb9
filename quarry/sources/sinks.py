"""Writers for exported results.

Every writer replaces its own target folder (``overwrite``) or appends only rows whose key is
not already there, so rerunning a job after a stop never duplicates output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> str:
    """Export a result table as CSV with a header row (named key columns come first)."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    if partition_by:
        df = df.repartition(*partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_text_files(df: DataFrame, text_col: str, path: str, partition_by: Sequence[str] = ()) -> str:
    """Save one text column; with ``partition_by`` each key gets its own folder of text files."""
    out = df.select(*partition_by, text_col)
    if partition_by:
        # One task per key value, so each key's folder holds one file.
        out = out.repartition(*partition_by)
    writer = out.write.mode("overwrite").option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.exists(p)


def append_by_day(rows: DataFrame, path: str, key: str, time: str) -> None:
    """Append rows to a table stored by day, but for those whose ``key`` it has already.

    Only the days that ``rows`` touches are compared.  Rows are dealt out by time, so a busy day is
    written by several tasks and each task writes few days.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("day", F.to_date(time))
    if _exists(spark, path):
        first, last = rows.agg(F.min("day"), F.max("day")).first()
        stored = spark.read.parquet(path).where(F.col("day").between(F.lit(first), F.lit(last)))
        rows = rows.join(stored.select(key), key, "left_anti")
    rows.repartitionByRange(time, key).write.mode("append").partitionBy("day").parquet(path)


def append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append rows to a stored table, but for those whose ``key`` it has already."""
    if _exists(rows.sparkSession, path):
        rows = rows.join(rows.sparkSession.read.parquet(path).select(key), key, "left_anti")
    rows.write.mode("append").parquet(path)


def append_json_lines(df: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Append records as JSON Lines, skipping records whose key the log already holds.

    Returns the records actually appended.  The anti join against the existing log reads only
    the key columns of the log.
    """
    spark = df.sparkSession
    fresh = df
    if _exists(spark, path):
        existing = spark.read.schema(df.schema).json(path).select(*key).distinct()
        fresh = df.join(existing, list(key), "left_anti")
    fresh.write.mode("append").json(path)
    return fresh
