"""Loading and dimensional modelling without MERGE: each operator returns a table's next state.

Central idea: the null-safe upsert is an associative, idempotent merge.  Every tracked column
keeps its value together with the order key of the record that set it, and merging takes, per key
and column, the value with the greatest order key among non-NULL values (``max_by`` skips NULL
orderings).  Therefore

* applying records in one go, in two halves, or micro-batch by micro-batch gives the same state;
* a late file (earlier order key) never overwrites a value from a later fetch;
* applying the same file twice changes nothing.

All merges are partial aggregations, so a dominant key is reduced in every map task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import date_key

END_OF_TIME = "9999-12-31"


# -- classification and counts ----------------------------------------------------------------

def classify_records(batch: DataFrame, key: str, watch: str, name: str = "record_status") -> DataFrame:
    """``skipped`` without a key, ``stale`` without a watched value, else ``loaded``.

    An empty key and a zero value are valid.
    """
    status = (F.when(F.col(key).isNull(), "skipped").when(F.col(watch).isNull(), "stale").otherwise("loaded"))
    return batch.withColumn(name, status)


def load_counts(batch: DataFrame, file_col: str, key: str, watch: str) -> DataFrame:
    """Per staged file: loaded (keyed, stale included), skipped (no key) and stale records."""
    keyed = F.col(key).isNotNull()
    return batch.groupBy(file_col).agg(
        F.count_if(keyed).alias("loaded"),
        F.count_if(~keyed).alias("skipped"),
        F.count_if(keyed & F.col(watch).isNull()).alias("stale"),
    )


# -- null-safe upsert -------------------------------------------------------------------------

def _ord_col(column: str) -> str:
    return f"_{column}_ord"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def upsert_candidates(batch: DataFrame, key: str | Sequence[str], tracked: Mapping[str, Mapping[str, Column]],
                      order: Sequence[str]) -> DataFrame:
    """Turn batch records into state-shaped rows: each value with the order key that set it."""
    ord_struct = F.struct(*[F.col(c) for c in order])
    keys = _keys(key)
    cols = [F.col(k) for k in keys]
    for column, carried in tracked.items():
        present = F.col(column).isNotNull()
        cols.append(F.col(column))
        cols.append(F.when(present, ord_struct).alias(_ord_col(column)))
        for extra, expr in carried.items():
            cols.append(F.when(present, expr).alias(extra))
    return batch.filter(F.col(keys[0]).isNotNull()).select(*cols)


def merge_state(rows: DataFrame, key: str | Sequence[str], tracked: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    """Collapse state-shaped rows to one per key: per column, the value with the latest order."""
    aggs = []
    for column, carried in tracked.items():
        o = _ord_col(column)
        payload = F.struct(F.col(column).alias("v"), *[F.col(e).alias(e) for e in carried])
        aggs.append(F.max_by(payload, F.col(o)).alias(f"_{column}_payload"))
        aggs.append(F.max(o).alias(o))
    keys = _keys(key)
    merged = rows.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for column, carried in tracked.items():
        p = f"_{column}_payload"
        out.append(F.col(f"{p}.v").alias(column))
        out.append(F.col(_ord_col(column)))
        out.extend(F.col(f"{p}.{e}").alias(e) for e in carried)
    return merged.select(*out)


def upsert_keep_known(state: DataFrame | None, batch: DataFrame, key: str | Sequence[str],
                      tracked: Mapping[str, Mapping[str, Column]], order: Sequence[str]) -> DataFrame:
    """Next state of a current-state table after applying ``batch``.

    New keys are inserted; NULL never overwrites a value; each column moves to the value of the
    latest record (by ``order``) that carries one, with its ``carried`` columns (such as the
    time a price arrived).  Records without a key are ignored.
    """
    candidates = upsert_candidates(batch, key, tracked, order)
    rows = candidates if state is None else state.unionByName(candidates)
    return merge_state(rows, key, tracked)


# -- calendar and dimensions ------------------------------------------------------------------

def date_dimension(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with key, parts and names."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"), d, F.year(d).alias("year"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"))


def assign_surrogate_keys(rows: DataFrame, natural_key: Sequence[str], start: Column, name: str,
                          buckets: int = 256) -> DataFrame:
    """Number rows with consecutive keys ``start + 1 ...``, deterministically and in parallel.

    Rows are hashed into buckets on the natural key, numbered within their bucket (each bucket is
    one task), and each bucket gets an offset from the bucket sizes (``buckets`` rows only).
    ``natural_key`` must be unique in ``rows``.  The same rows always get the same keys, so a
    recomputed task reproduces its keys exactly.
    """
    keys = [F.col(k) for k in natural_key]
    numbered = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets))).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)))
    sizes = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    keyed = numbered.join(F.broadcast(offsets), "_bucket")
    return keyed.withColumn(name, (start + F.col("_offset") + F.col("_rn")).cast("bigint")).drop(
        "_bucket", "_rn", "_offset")


def load_dimension(dim: DataFrame | None, source: DataFrame, natural_key: str, surrogate: str) -> DataFrame:
    """Add unseen natural keys with new surrogate keys; existing rows stay untouched."""
    if dim is None:
        fresh = source
        start = F.lit(0)
    else:
        fresh = source.join(dim.select(natural_key), natural_key, "left_anti")
        start = F.coalesce(dim.select(F.max(surrogate)).scalar(), F.lit(0))
    added = assign_surrogate_keys(fresh, [natural_key], start, surrogate)
    return added if dim is None else dim.unionByName(added.select(*dim.columns))


# -- type-2 history ---------------------------------------------------------------------------

def scd2_versions(daily: DataFrame, key: str, attributes: Sequence[str], day: str = "day") -> DataFrame:
    """Type-2 versions from per-(key, day) last values of each attribute.

    ``daily`` holds, per key and day with records, the last non-NULL value of each attribute
    that day (NULL if none).  A key's day state carries earlier values forward over NULLs; a day
    whose state differs from the previous day-with-records opens a version that day, so several
    changes in one day give one version.  Result: key, version, attributes, valid_from, valid_to
    (inclusive; 9999-12-31 while open) and is_current.

    The windows run over a key's days, never over its raw records, so a dominant key stays
    small.  The result equals applying deliveries one after another with ``scd2_apply``.
    """
    so_far = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = daily.select(key, day, *[F.last(a, ignorenulls=True).over(so_far).alias(a) for a in attributes])
    by_day = Window.partitionBy(key).orderBy(day)
    changed = F.lit(False)
    for a in attributes:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(by_day))
    opens = states.withColumn("_open", F.when(F.row_number().over(by_day) == 1, True).otherwise(changed))
    versions = opens.filter("_open").withColumn("version", F.row_number().over(by_day).cast("int"))
    nxt = F.lead(day).over(Window.partitionBy(key).orderBy("version"))
    return versions.select(
        key, "version", *attributes, F.col(day).alias("valid_from"),
        F.coalesce(F.date_sub(nxt, 1), F.lit(END_OF_TIME).cast("date")).alias("valid_to"),
        nxt.isNull().alias("is_current"))


def scd2_apply(history: DataFrame, daily: DataFrame, touched: DataFrame, key: str, attributes: Sequence[str],
               surrogate: str, day: str = "day") -> DataFrame:
    """Next state of a stored type-2 history after a delivery, late days included.

    ``touched`` has each delivered key with its earliest delivered day (``since``); ``daily`` has the
    last values per key and day, the delivery's merged in.  Only touched keys are worked on, and of
    these only versions from ``since`` on: the last version before it gives the state that the new
    days start from.  A version that begins on the same day as before keeps its surrogate key.
    Applying a delivery again changes nothing.
    """
    columns = history.columns
    mine = history.join(touched, key)
    earlier = mine.where(F.col("valid_from") < F.col("since"))
    newest = earlier.groupBy(key).agg(F.max_by(F.struct("version", "valid_from", *attributes), "version").alias("v")).select(key, "v.*")
    start = newest.select(key, F.col("valid_from").alias(day), *attributes)
    days = daily.join(touched, key).where(F.col(day) >= F.col("since")).select(key, day, *attributes)
    spliced = scd2_versions(start.unionByName(days), key, attributes, day)
    before = newest.select(key, (F.col("version") - 1).alias("_before"))
    spliced = spliced.join(before, key, "left").withColumn("version", (F.col("version") + F.coalesce("_before", F.lit(0))).cast("int"))
    keys = history.select(key, "valid_from", surrogate)
    known = spliced.join(keys, [key, "valid_from"])
    fresh = assign_surrogate_keys(spliced.join(keys, [key, "valid_from"], "left_anti"), [key, "valid_from"],
                                  F.coalesce(history.select(F.max(surrogate)).scalar(), F.lit(0)), surrogate)
    kept = earlier.join(newest.select(key, F.col("version").alias("_last")), key).where(F.col("version") < F.col("_last"))
    return (history.join(touched, key, "left_anti").select(columns).unionByName(kept.select(columns))
            .unionByName(known.select(columns)).unionByName(fresh.select(columns)))


# -- facts --------------------------------------------------------------------------------------

def latest_per_grain(records: DataFrame, grain: Sequence[str], value: str, order: Sequence[str]) -> DataFrame:
    """Per grain, the value of its latest record and the number of records (a partial aggregate)."""
    ord_struct = F.struct(*[F.col(c) for c in order])
    return records.groupBy(*grain).agg(F.max_by(F.col(value), ord_struct).alias(value),
                                       F.count(F.lit(1)).alias("records"))


# -- constraint audit and reconciliation --------------------------------------------------------

def key_violations(df: DataFrame, column: str, nulls_count: bool) -> DataFrame:
    """Rows whose value repeats (every such row counts), plus NULL rows when ``nulls_count``."""
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    dup = F.when(F.col(column).isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(0)
    nul = F.when(F.col(column).isNull(), F.col("_n")).otherwise(0) if nulls_count else F.lit(0)
    return per_value.agg(F.coalesce(F.sum(dup + nul), F.lit(0)).cast("bigint").alias("violations"))


def null_violations(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias("violations"))


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias("_pk")).distinct()
    orphans = child.filter(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_pk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations"))


def rule_row(result: DataFrame, rule: str, table: str, column: str) -> DataFrame:
    return result.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                         F.lit(column).alias("column_name"), F.col("violations").cast("bigint"))
