"""Resolution-time analysis of issue-tracker exports.

Exports hold times as text such as ``2025-06-10T07:29:59.793+0000``.  Parsing is lenient:
anything else, including impossible dates, becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import parse_instant
from quarry.operators.quantiles import exact_quantiles

CORE_PRIORITIES = ("Blocker", "Critical", "Major", "Minor")
SECONDS_PER_DAY = 86400.0


def with_duration(df: DataFrame, start: str, end: str, name: str = "days") -> DataFrame:
    """Add parsed ``created_at``/``resolved_at`` instants and fractional days between them."""
    out = df.withColumn("created_at", parse_instant(start)).withColumn("resolved_at", parse_instant(end))
    # One division of the exact microsecond difference, so days carry a single rounding.
    micros = F.unix_micros("resolved_at") - F.unix_micros("created_at")
    return out.withColumn(name, micros / F.lit(SECONDS_PER_DAY * 1e6))


def valid_durations(df: DataFrame, days: str = "days") -> DataFrame:
    """Rows with a non-negative duration (unresolved and negative rows drop)."""
    return df.filter(F.col(days) >= 0)


def duration_counts(df: DataFrame, days: str = "days") -> DataFrame:
    """kept, negative and unresolved counts in one pass; they add up to the row count."""
    d = F.col(days)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(d >= 0).alias("kept"),
        F.count_if(d < 0).alias("negative"),
        F.count_if(d.isNull()).alias("unresolved"),
    )


def profile(df: DataFrame, value: str) -> DataFrame:
    """Row and value counts, mean, sample std, min, quartiles and max of one column."""
    moments = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(value).alias("value_count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quarts = exact_quantiles(df, [], value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return _attach_one_row(moments, quarts)


def _attach_one_row(left: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach a result of at most one row to a one-row result (left join on a constant key)."""
    a = left.withColumn("_one", F.lit(1))
    b = one_row.withColumn("_one", F.lit(1))
    return a.join(F.broadcast(b), "_one", "left").drop("_one")


def medians_by(df: DataFrame, keys: Sequence[str], value: str, min_rows: int = 0) -> DataFrame:
    """Median (exact, interpolated) and row count per group, keeping groups with >= min_rows."""
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("issues"))
    if min_rows:
        counts = counts.filter(F.col("issues") >= min_rows)
        df = df.join(counts.select(*keys), keys, "left_semi")
    med = exact_quantiles(df, keys, value, {"median_days": 0.5})
    return counts.join(med, keys, "left")


def quartiles_by(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    q = exact_quantiles(df, keys, value, {"q1": 0.25, "median_days": 0.5, "q3": 0.75})
    return q.withColumn("iqr", F.col("q3") - F.col("q1"))


def approx_quartiles_by(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles from a mergeable sketch: bounded memory per group however large.

    ``percentile_approx`` returns actual values whose rank is within n / accuracy of the exact
    rank; 10,000 keeps the error a hundred times inside a 1% rank tolerance.
    """
    qs = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("issues"), qs.alias("_q"))
    return out.select(*keys, "issues", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median_days"),
                      F.col("_q")[2].alias("q3"))


def largest_group(df: DataFrame, key: str) -> DataFrame:
    """One-row frame naming the key with most rows, ties to the smallest key in binary order."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.col("_rows").desc(), F.col(key).asc()).limit(1).select(key)


def medians_of_counts(counts: DataFrame, key: str, value: str, times: str, name: str) -> DataFrame:
    """Exact median per group from how often each distinct value occurs.

    Only distinct values are put in order, so a group may hold any number of rows.
    """
    so_far = F.sum(times).over(Window.partitionBy(key).orderBy(value))
    placed = counts.withColumn("_last", so_far).withColumn("_all", F.sum(times).over(Window.partitionBy(key)))
    # The middle two places, which are one for an odd number of rows.
    at = lambda place: F.max(F.when((F.col("_last") >= place) & (F.col("_last") - F.col(times) < place), F.col(value)))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    return placed.groupBy(key).agg(((at(low) + at(high)) / 2).alias(name))
