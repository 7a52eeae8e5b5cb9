"""Exact quantiles with linear interpolation, computed by distributed sorting.

Spark's ``percentile`` aggregate keeps a value -> count map per group in one task; a group with
very many distinct values (one dominant project, say) would have to fit in that task's memory.
Here each group's values are numbered in ascending order with the hot-group-safe numbering, the
two order statistics around each requested rank are picked out, and the quantile is interpolated
from them -- the same definition as pandas, DuckDB ``quantile_cont`` and Spark ``percentile``:
with h = (n - 1) p, q = x[floor h] + (h - floor h) (x[ceil h] - x[floor h]), 0-based.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import HOT_GROUP_ROWS, positions_within_groups


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """One row per group of ``keys`` (over non-NULL values) with a column per entry of ``probs``.

    Groups whose values are all NULL are absent.  With no keys, the result has one row (absent
    when there are no values).
    """
    keys = list(keys)
    work = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    if not keys:
        work = work.withColumn("_all", F.lit(0))
        group = ["_all"]
    else:
        group = keys
    sizes = work.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    numbered = positions_within_groups(work, group, [F.col("_v").asc()], "_pos", hot_group_rows)

    # The 1-based positions each quantile needs: floor(h)+1 and ceil(h)+1.
    wanted = []
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(float(p))
        wanted.append(F.struct(F.lit(name).alias("q"), (F.floor(h) + 1).cast("long").alias("pos"),
                               (h - F.floor(h)).alias("frac"), F.lit("lo").alias("side")))
        wanted.append(F.struct(F.lit(name).alias("q"), (F.ceil(h) + 1).cast("long").alias("pos"),
                               (h - F.floor(h)).alias("frac"), F.lit("hi").alias("side")))
    needs = sizes.select(*group, F.explode(F.array(*wanted)).alias("w")).select(*group, "w.*")
    # needs has 2 x len(probs) rows per group: a group-sized join partner, never a row multiplier.
    picked = numbered.join(needs, [*group_eq(numbered, needs, group), numbered["_pos"] == needs["pos"]]).select(
        *[numbered[k] for k in group], needs["q"], needs["side"], needs["frac"], numbered["_v"])
    per_q = picked.groupBy(*group, "q").agg(
        F.max(F.when(F.col("side") == "lo", F.col("_v"))).alias("lo"),
        F.max(F.when(F.col("side") == "hi", F.col("_v"))).alias("hi"),
        F.max("frac").alias("frac"),
    ).withColumn("qv", F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo")))
    wide = per_q.groupBy(*group).pivot("q", list(probs)).agg(F.first("qv"))
    if not keys:
        wide = wide.drop("_all")
    return wide


def group_eq(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return [left[k].eqNullSafe(right[k]) for k in keys]
