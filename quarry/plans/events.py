"""Event-table scans: the equality-filter benchmark and value statistics per type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def event_type_filter(spark: SparkSession, data_dir: str, event_type: str = "error") -> DataFrame:
    """All events of one type by exact equality.

    The predicate reaches the Parquet scan as a pushed filter, so row groups whose min/max
    statistics exclude the value are skipped without being decoded.
    """
    events = read_table(spark, data_dir, "events", ["event_id", "ts", "user_id", "value", "event_type"])
    return events.filter(F.col("event_type") == event_type).drop("event_type")


EVENT_TYPE_FILTER_SQL = """
SELECT event_id, ts, user_id, value FROM events WHERE event_type = 'error'
"""


def event_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max and mean of event value overall and per type, in one pass.

    A rollup over event_type computes both levels from the same partial aggregates; the
    grand-total row is told apart from a NULL event type with grouping().
    """
    events = read_table(spark, data_dir, "events", ["event_type", "value"])
    rolled = events.rollup("event_type").agg(
        F.grouping("event_type").alias("_g"),
        F.count(F.lit(1)).alias("events"),
        F.count("value").alias("valued"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )
    return rolled.select(
        F.when(F.col("_g") == 1, "all").otherwise("type").alias("scope"),
        "event_type", "events", "valued", "min_value", "max_value", "avg_value")


EVENT_VALUE_SUMMARY_SQL = """
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS event_type, COUNT(*) AS events, COUNT(value) AS valued,
       MIN(value) AS min_value, MAX(value) AS max_value, AVG(value) AS avg_value FROM events
UNION ALL
SELECT 'type', event_type, COUNT(*), COUNT(value), MIN(value), MAX(value), AVG(value)
FROM events GROUP BY event_type
"""
