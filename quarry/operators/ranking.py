"""Ranking, top-k and group-leader operators that stay balanced when one key is hot.

A window partitioned by a key sends every row of that key to one task.  When a single customer,
user or category holds a large share of the rows, that task sorts the share alone.  The
operators here split such groups: hot keys are found with a cheap partial aggregation, their rows
are range-partitioned on (key, order) so a hot key spans many tasks, each task numbers its own
slice, and slice offsets (one row per slice) turn local numbers into exact positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

# Groups above this many rows are numbered with range partitioning instead of one window task.
HOT_GROUP_ROWS = 1_000_000


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _range_slices(hot_rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Hot rows range-partitioned on (keys, order) over the session's shuffle partitions, with
    ``_slice`` = the partition of each row, materialised once.

    The slices are read twice (rows numbered or scanned per slice, and one summary row per
    slice).  Two reads of an unmaterialised range repartition are planned as two exchanges that
    each sample their own range bounds, so a row could land in different slices in the two
    reads.  A reliable checkpoint (in the session's checkpoint folder) fixes every row's slice.
    """
    spark = hot_rows.sparkSession
    ensure_checkpoint_dir(spark)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = hot_rows.repartitionByRange(slices, *[F.col(k) for k in keys], *order).withColumn(
        "_slice", F.spark_partition_id())
    return sliced.checkpoint(eager=True)


def positions_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group of ``keys`` following ``order``.

    ``order`` must end in a unique tie-break so positions are deterministic.  NULL keys form a
    group of their own.  The set of hot keys has at most rows / hot_group_rows entries, which
    bounds what is broadcast.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.filter(F.col("_rows") > hot_group_rows).select(*keys)
    if hot.isEmpty():
        # No group is large enough to matter: one window, no split.  (Deciding this costs one
        # partial aggregation over the keys.)
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w).cast("int"))
    hot_b = F.broadcast(hot)

    cold_rows = df.join(hot_b, _null_safe_on(df, hot_b, keys), "left_anti")
    cold = cold_rows.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))

    hot_rows = df.join(hot_b, _null_safe_on(df, hot_b, keys), "left_semi")
    sliced = _range_slices(hot_rows, keys, order)
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *keys).orderBy(*order))
    )
    sizes = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    off_b = F.broadcast(offsets)
    cond = _null_safe_on(local, off_b, keys) & (local["_slice"] == off_b["_slice"])
    hot_ranked = (
        local.join(off_b, cond)
        .select(local["*"], off_b["_offset"])
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_slice", "_local", "_offset")
    )
    return cold.withColumn(name, F.col(name).cast("int")).unionByName(hot_ranked)


def running_max_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str,
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``name`` = the largest ``value`` of the group's rows up to this one in ``order``.

    Small groups use one running window.  Hot groups are range-partitioned on (keys, order): each
    slice takes its own running maximum, and the maximum of the earlier slices of the same group
    (one row per slice, broadcast) is carried in.  NULL values are ignored.
    """
    keys = list(keys)

    def running(*part):
        return Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.filter(F.col("_rows") > hot_group_rows).select(*keys)
    if hot.isEmpty():
        return df.withColumn(name, F.max(value).over(running(*keys)))
    hot_b = F.broadcast(hot)
    cold = df.join(hot_b, _null_safe_on(df, hot_b, keys), "left_anti").withColumn(
        name, F.max(value).over(running(*keys)))

    hot_rows = df.join(hot_b, _null_safe_on(df, hot_b, keys), "left_semi")
    sliced = _range_slices(hot_rows, keys, order)
    local = sliced.withColumn("_local", F.max(value).over(running("_slice", *keys)))
    maxima = sliced.groupBy(*keys, "_slice").agg(F.max(value).alias("_m"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry_b = F.broadcast(maxima.withColumn("_carry", F.max("_m").over(before)).drop("_m"))
    cond = _null_safe_on(local, carry_b, keys) & (local["_slice"] == carry_b["_slice"])
    hot_done = (
        local.join(carry_b, cond)
        .select(local["*"], carry_b["_carry"])
        .withColumn(name, F.greatest("_local", "_carry"))
        .drop("_slice", "_local", "_carry")
    )
    return cold.unionByName(hot_done)


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "position") -> DataFrame:
    """At most ``n`` rows per group, ties cut by the order's last key.

    ``row_number() <= n`` is planned as a WindowGroupLimit, which keeps only the top n per group
    in each map task before the shuffle, so a hot group ships at most n rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n).withColumn(
        name, F.col(name).cast("int"))


def group_leaders(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group, keeping ties.

    The maximum is a partial aggregation down to one row per group and is joined back, instead
    of a rank window that would put a whole group in one task.
    """
    group = list(group)
    best = df.groupBy(*group).agg(F.max(value).alias("_best"))
    joined = df.join(best, group)
    return joined.filter(F.col(value) == F.col("_best")).drop("_best")
