"""Failed requests per day and endpoint, maintained from the request log read as a stream.

Design: each micro-batch is aggregated on its own (errors per day and endpoint) and written as a
partial-count part named by its batch id; the result table is the sum of all parts.  There is no
streaming state and no watermark, so a row that arrives hours after later-timed rows still
counts, and state never grows with time.  A micro-batch that is replayed after a restart
overwrites its own part, and the stream checkpoint records which input files were consumed, so
a restart neither loses nor double-counts rows.  Parts can be compacted at any time by summing
them into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.logs import is_error, with_event_time
from quarry.sources.schemas import TABLE_SCHEMAS

# Declared schema of the request log.
REQUEST_LOG_SCHEMA = TABLE_SCHEMAS["request_log"]


def _errors_by_day_endpoint(batch: DataFrame) -> DataFrame:
    timed = with_event_time(batch).filter(F.col("event_time").isNotNull() & is_error())
    return timed.groupBy(F.to_date("event_time").alias("day"), "endpoint").agg(
        F.count(F.lit(1)).alias("errors"))


def run_error_count_stream(spark: SparkSession, source: str, work_dir: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Consume every file of ``source`` (a folder or a path pattern) available now, then stop."""
    reader = spark.readStream.schema(REQUEST_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def write_part(batch: DataFrame, batch_id: int) -> None:
        _errors_by_day_endpoint(batch).write.mode("overwrite").parquet(f"{work_dir}/parts/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(write_part)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def error_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current result: the sum of all committed partial counts."""
    parts = spark.read.parquet(f"{work_dir}/parts")
    return parts.groupBy("day", "endpoint").agg(F.sum("errors").cast("bigint").alias("errors"))
