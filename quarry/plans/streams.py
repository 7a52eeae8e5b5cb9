"""Jobs that read their input as a stream: request error counts and current coin prices.

Each run consumes every input file that is available (``availableNow``) and stops; the stream
checkpoint lives in the job's folder under the session checkpoint folder, so the next run
continues where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.coins import FEED_SCHEMA, RECORD_ORDER, current_tracked
from quarry.session import work_root
from quarry.streaming.coin_prices import current_table, run_price_stream
from quarry.streaming.request_errors import error_counts, run_error_count_stream


def _table_files(data_dir: str, table: str) -> str:
    """Pattern for the files of a table, which is one Parquet file or a folder of part files.

    A stream reads a plain path only if it is a folder; a pattern may match either.
    """
    return f"{data_dir}/{table}.parque[t]"


def request_error_stream_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Failed requests per (day, endpoint) from the request log read as a stream."""
    work = work_dir or work_root(spark, "request_error_stream_counts", data_dir)
    run_error_count_stream(spark, _table_files(data_dir, "request_log"), work)
    return error_counts(spark, work)


REQUEST_ERROR_STREAM_COUNTS_SQL = """
WITH t AS (
  SELECT *, COALESCE(try_strptime(ts, '%Y-%m-%d %H:%M:%S'), try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ')) AS event_time
  FROM request_log)
SELECT CAST(event_time AS DATE) AS day, endpoint, COUNT(*) AS errors
FROM t WHERE event_time IS NOT NULL AND status >= 400 GROUP BY 1, 2
"""


def coin_feed_stream_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current coin prices maintained from the staged feed read as a stream."""
    work = work_dir or work_root(spark, "coin_feed_stream_upsert", data_dir)
    run_price_stream(spark, _table_files(data_dir, "coin_feed"), work, FEED_SCHEMA, RECORD_ORDER, current_tracked())
    cur = current_table(spark, work)
    return cur.select("coin_id", "name", "current_price", F.col("price_updated_at").cast("timestamp"))
