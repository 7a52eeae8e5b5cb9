"""Price warehouse: staged market-price files -> current prices -> calendar, coin dimension,
type-2 coin history, daily price facts -> star query.

``refresh_price_warehouse`` applies every staged file that is new or whose content has changed, and
publishes all tables as one committed version of the warehouse store:

* ``current``      -- current-state coin table (null-safe upsert; associative merge state)
* ``daily_attrs``  -- per (coin, day) last name and symbol, the input of the type-2 history
* ``grains``       -- per (coin, day) last price and record count, the input of facts/rejects
* ``dim_dates``    -- calendar 2026-01-01 .. 2027-12-31
* ``dim_coins``    -- coin dimension; surrogate keys never change once given
* ``coin_history`` -- type-2 history of name and symbol; keys kept per (coin, valid_from)
* ``facts``        -- daily price facts keyed by coin_key and date_key, partitioned by date_key
* ``rejects``      -- grains the fact load cannot key
* ``applied_files``-- fetch ids already applied with their record counts and a content hash, so a rerun changes nothing

and appends the classified records (``staged``), the records without a coin id
(``quarantine``) and per-file ``load_counts``.  All state tables are merges keyed by coin or
(coin, day), so applying new files later gives the same tables as applying everything at once.
A changed file is appended again in whole, and the coins of its old and new records are merged anew
from all files, so that values it no longer holds are gone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import date_key
from quarry.operators.warehouse import (
    assign_surrogate_keys,
    classify_records,
    date_dimension,
    foreign_key_violations,
    key_violations,
    latest_per_grain,
    load_counts,
    load_dimension,
    null_violations,
    rule_row,
    scd2_apply,
    scd2_versions,
    upsert_keep_known,
)
from quarry.session import work_root
from quarry.sources.schemas import TABLE_SCHEMAS
from quarry.sources.store import TableStore
from quarry.sources.tables import read_table, table_path

# Declared schema of staged price records; fields absent from a staged file read as NULL.
FEED_SCHEMA = TABLE_SCHEMAS["coin_feed"]
RECORD_ORDER = ("fetched_at", "fetch_id", "seq")


def current_tracked() -> dict:
    """Columns of the current-state table: name, and price with the time it arrived."""
    return {"name": {}, "current_price": {"price_updated_at": F.col("fetched_at")}}


HISTORY_ATTRIBUTES = ("name", "symbol")
CALENDAR_START, CALENDAR_END = "2026-01-01", "2027-12-31"
STALENESS_AS_OF = "2026-07-01 00:00:00"
STORE_LAYOUT = "warehouse-v3"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "coin_feed"))


def warehouse_store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, work_root(spark, STORE_LAYOUT, data_dir))


def _history_input(records: DataFrame) -> DataFrame:
    return records.withColumn("symbol", F.lower("symbol")).withColumn("day", F.to_date("fetched_at"))


def _grains(feed: DataFrame) -> DataFrame:
    """Per (coin, day): last price by record order and the number of priced records."""
    priced = feed.filter(F.col("coin_id").isNotNull() & F.col("current_price").isNotNull()).withColumn(
        "day", F.to_date("fetched_at"))
    return latest_per_grain(priced, ["coin_id", "day"], "current_price", RECORD_ORDER)


def _history_with_keys(previous: DataFrame | None, versions: DataFrame) -> DataFrame:
    """Keep the surrogate key of every (coin, valid_from) seen before; number the rest."""
    if previous is None:
        return assign_surrogate_keys(versions, ["coin_id", "valid_from"], F.lit(0), "coin_key")
    old_keys = previous.select("coin_id", "valid_from", "coin_key")
    kept = versions.join(old_keys, ["coin_id", "valid_from"], "inner")
    fresh = versions.join(old_keys, ["coin_id", "valid_from"], "left_anti")
    start = F.coalesce(previous.select(F.max("coin_key")).scalar(), F.lit(0))
    return kept.unionByName(assign_surrogate_keys(fresh, ["coin_id", "valid_from"], start, "coin_key"))


def refresh_price_warehouse(spark: SparkSession, feed: DataFrame, store: TableStore) -> int | None:
    """Apply staged files that are new or changed; return the new version, or None when up to date.

    ``feed`` holds all records staged so far.
    """
    content = F.sum(F.xxhash64(*feed.columns).cast("decimal(38,0)"))
    delivered = feed.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("records"), content.alias("content"))
    applied, new, current, daily = store.read("applied_files"), feed, store.read("current"), store.read("daily_attrs")
    if applied is not None:
        same = [delivered[c].eqNullSafe(applied[c]) for c in delivered.columns]
        changed = delivered.join(applied, same, "left_anti").select(F.col("fetch_id").alias("_file"))
        of_file = F.col("fetch_id").eqNullSafe(F.col("_file"))
        new = feed.join(changed, of_file, "left_semi")
        if new.isEmpty():
            return None
        # Coins of files that were applied before with other content; these lose their merged state.
        old = store.read_appended("staged").join(changed, of_file, "left_semi").select("coin_id")
        corrected = changed.join(applied, of_file, "left_semi")
        redone = old.union(feed.join(corrected, of_file, "left_semi").select("coin_id")).where("coin_id is not null").distinct()
        current, daily = current.join(redone, "coin_id", "left_anti"), daily.join(redone, "coin_id", "left_anti")
        merged = new.union(feed.join(redone, "coin_id", "left_semi").select(*feed.columns))
    elif new.isEmpty():
        return None
    else:
        merged = new

    classified = classify_records(new, "coin_id", "current_price")
    current = upsert_keep_known(current, merged, "coin_id", current_tracked(), RECORD_ORDER)
    daily = upsert_keep_known(daily, _history_input(merged), ["coin_id", "day"], {a: {} for a in HISTORY_ATTRIBUTES}, RECORD_ORDER)
    previous_dim = store.read("dim_coins")
    previous_history = store.read("coin_history")

    version = store.begin()
    for name, df in {"staged": classified,
                     "quarantine": classified.filter(F.col("record_status") == "skipped"),
                     "load_counts": load_counts(new, "fetch_id", "coin_id", "current_price")}.items():
        store.append(version, name, df)
    # Merged state first; the tables derived from it read it back from this version, so no
    # merge is computed twice.
    for name, df in {"current": current, "daily_attrs": daily, "grains": _grains(feed),
                     "applied_files": delivered,
                     "dim_dates": date_dimension(spark, CALENDAR_START, CALENDAR_END)}.items():
        store.write(version, name, df)
    current_now = store.read("current", version)
    store.write(version, "dim_coins",
                load_dimension(previous_dim, current_now.select("coin_id", "name"), "coin_id", "coin_key"))
    daily_now = store.read("daily_attrs", version)
    versions = scd2_versions(daily_now.select("coin_id", "day", *HISTORY_ATTRIBUTES), "coin_id", HISTORY_ATTRIBUTES)
    store.write(version, "coin_history", _history_with_keys(previous_history, versions))
    # Facts and rejects join the written grains and dimensions.  The version becomes visible
    # only after they are written too.
    _write_facts(store, version)
    return store.publish(version)


def _write_facts(store: TableStore, version: int) -> None:
    grains = store.read("grains", version)
    dim_dates = store.read("dim_dates", version)
    dim_coins = store.read("dim_coins", version)
    keyed = grains.withColumn("date_key", date_key(F.col("day")))
    # The calendar has a fixed 730 rows, so broadcasting it is bounded.
    in_calendar = keyed.join(F.broadcast(dim_dates.select("date_key")), "date_key", "left_semi")
    outside = keyed.join(F.broadcast(dim_dates.select("date_key")), "date_key", "left_anti")
    with_coin = in_calendar.join(dim_coins.select("coin_id", "coin_key"), "coin_id", "left")
    facts = with_coin.filter(F.col("coin_key").isNotNull()).select(
        "coin_key", "coin_id", "date_key", F.col("current_price").cast("decimal(20,8)").alias("price_usd"))
    rejects = outside.select("coin_id", "date_key", F.lit("unknown_date").alias("reason"), "records").unionByName(
        with_coin.filter(F.col("coin_key").isNull()).select(
            "coin_id", "date_key", F.lit("unknown_coin").alias("reason"), "records"))
    store.write(version, "facts", facts, partition_by=["date_key"])
    store.write(version, "rejects", rejects)


def _warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    store = warehouse_store(spark, data_dir)
    refresh_price_warehouse(spark, read_feed(spark, data_dir), store)
    return store


# -- queries ------------------------------------------------------------------------------------

def coin_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged record classified loaded / stale / skipped (records without a coin id).

    Running it also applies new staged files to the warehouse store, which appends the
    classified records to the staging table and those without a coin id to the quarantine.
    """
    _warehouse(spark, data_dir)
    classified = classify_records(read_feed(spark, data_dir), "coin_id", "current_price")
    return classified.select("fetch_id", "seq", "coin_id", "name", "current_price",
                             F.col("fetched_at").cast("timestamp"), "record_status")


COIN_FEED_INGEST_SQL = """
SELECT fetch_id, seq, coin_id, name, current_price, fetched_at,
       CASE WHEN coin_id IS NULL THEN 'skipped' WHEN current_price IS NULL THEN 'stale' ELSE 'loaded' END AS record_status
FROM coin_feed
"""


def coin_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged file: loaded, skipped and stale records, every input row counted."""
    return load_counts(read_feed(spark, data_dir), "fetch_id", "coin_id", "current_price")


COIN_LOAD_COUNTS_SQL = """
SELECT fetch_id, COUNT(coin_id) AS loaded, COUNT(*) FILTER (WHERE coin_id IS NULL) AS skipped,
       COUNT(*) FILTER (WHERE coin_id IS NOT NULL AND current_price IS NULL) AS stale
FROM coin_feed GROUP BY fetch_id
"""


def current_prices(store: TableStore) -> DataFrame:
    cur = store.read("current")
    return cur.select("coin_id", "name", "current_price", F.col("price_updated_at").cast("timestamp"))


def coin_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final current-state coin table after applying all staged records in order."""
    return current_prices(_warehouse(spark, data_dir))


_ORDERED_SQL = """
WITH f AS (SELECT * FROM coin_feed WHERE coin_id IS NOT NULL)
"""

COIN_CURRENT_UPSERT_SQL = _ORDERED_SQL + """
SELECT coin_id,
       arg_max(name, (fetched_at, fetch_id, seq)) FILTER (WHERE name IS NOT NULL) AS name,
       arg_max(current_price, (fetched_at, fetch_id, seq)) FILTER (WHERE current_price IS NOT NULL) AS current_price,
       arg_max(fetched_at, (fetched_at, fetch_id, seq)) FILTER (WHERE current_price IS NOT NULL) AS price_updated_at
FROM f GROUP BY coin_id
"""


def coin_staleness(spark: SparkSession, data_dir: str, as_of: str = STALENESS_AS_OF) -> DataFrame:
    """Coins priced before the newest price time, with whole seconds of age at ``as_of``."""
    cur = current_prices(_warehouse(spark, data_dir)).filter(F.col("price_updated_at").isNotNull())
    newest = cur.select(F.max("price_updated_at")).scalar()
    stale = cur.filter(F.col("price_updated_at") < newest)
    micros = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("price_updated_at")
    age = F.floor(micros.cast("decimal(20,0)") / F.lit(1000000)).cast("bigint")
    return stale.select("coin_id", "price_updated_at", age.alias("age_seconds"))


COIN_STALENESS_SQL = """
WITH cur AS (
  SELECT coin_id, arg_max(fetched_at, (fetched_at, fetch_id, seq)) AS price_updated_at
  FROM coin_feed WHERE coin_id IS NOT NULL AND current_price IS NOT NULL GROUP BY coin_id)
SELECT coin_id, price_updated_at,
       CAST(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(price_updated_at)) / 1000000) AS BIGINT) AS age_seconds
FROM cur WHERE price_updated_at < (SELECT MAX(price_updated_at) FROM cur)
"""


def coin_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coin dimension: each coin once with a surrogate key that never changes once given."""
    return _warehouse(spark, data_dir).read("dim_coins").select("coin_id", "coin_key", "name")


def calendar_dimension(spark: SparkSession) -> DataFrame:
    return date_dimension(spark, CALENDAR_START, CALENDAR_END)


def coin_price_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price facts at (coin, date) grain inside the calendar."""
    facts = _warehouse(spark, data_dir).read("facts")
    return facts.select("coin_id", F.col("date_key").cast("int"), "price_usd")


_GRAINS_SQL = """
WITH g AS (
  SELECT coin_id, CAST(fetched_at AS DATE) AS day,
         arg_max(current_price, (fetched_at, fetch_id, seq)) AS price, COUNT(*) AS records
  FROM coin_feed WHERE coin_id IS NOT NULL AND current_price IS NOT NULL GROUP BY 1, 2)
"""

COIN_PRICE_FACTS_SQL = _GRAINS_SQL + """
SELECT coin_id, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, CAST(price AS DECIMAL(20,8)) AS price_usd
FROM g WHERE day BETWEEN DATE '2026-01-01' AND DATE '2027-12-31'
"""


def coin_fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price grains the fact load cannot key (dates outside the calendar)."""
    rejects = _warehouse(spark, data_dir).read("rejects")
    return rejects.select("coin_id", F.col("date_key").cast("int"), "reason", "records")


COIN_FACT_REJECTS_SQL = _GRAINS_SQL + """
SELECT coin_id, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, 'unknown_date' AS reason, records
FROM g WHERE day NOT BETWEEN DATE '2026-01-01' AND DATE '2027-12-31'
"""


def coin_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of each coin's name and lower-case symbol with inclusive validity dates."""
    hist = _warehouse(spark, data_dir).read("coin_history")
    return hist.select("coin_id", "version", "coin_key", "name", "symbol", "valid_from", "valid_to", "is_current")


def store_history(records: DataFrame, path: str) -> None:
    """Write the type-2 history of ``records`` and the last values per coin and day that it rests on."""
    spark = records.sparkSession
    upsert_keep_known(None, _history_input(records), ["coin_id", "day"], {a: {} for a in HISTORY_ATTRIBUTES}, RECORD_ORDER).write.parquet(f"{path}/days")
    days = spark.read.parquet(f"{path}/days").select("coin_id", "day", *HISTORY_ATTRIBUTES)
    _history_with_keys(None, scd2_versions(days, "coin_id", HISTORY_ATTRIBUTES)).write.parquet(f"{path}/history")


def deliver_history(records: DataFrame, stored: str, path: str) -> None:
    """Apply a delivery of price records to the history at ``stored``; write the next state to ``path``."""
    spark = records.sparkSession
    delivered = _history_input(records)
    upsert_keep_known(spark.read.parquet(f"{stored}/days"), delivered, ["coin_id", "day"], {a: {} for a in HISTORY_ATTRIBUTES}, RECORD_ORDER).write.parquet(f"{path}/days")
    touched = delivered.where("coin_id is not null").groupBy("coin_id").agg(F.min("day").alias("since"))
    scd2_apply(spark.read.parquet(f"{stored}/history"), spark.read.parquet(f"{path}/days"), touched, "coin_id", HISTORY_ATTRIBUTES,
               "coin_key").write.parquet(f"{path}/history")


def coin_history_delivery(spark: SparkSession, data_dir: str, delivered_from: str = "2026-01-01") -> DataFrame:
    """Versions that a delivery opened or closed in the stored coin history.

    Records fetched before ``delivered_from`` are stored first; all others are the delivery.
    """
    feed, work = read_feed(spark, data_dir), f"{work_root(spark, 'coin_history_delivery', data_dir)}/{uuid.uuid4().hex}"
    early = F.col("fetched_at") < F.lit(delivered_from).cast("timestamp_ntz")
    store_history(feed.where(early), f"{work}/stored")
    deliver_history(feed.where(~early), f"{work}/stored", f"{work}/delivered")
    before = spark.read.parquet(f"{work}/stored/history").select("coin_key", F.col("valid_to").alias("valid_before"))
    after = spark.read.parquet(f"{work}/delivered/history").join(before, "coin_key", "left")
    change = F.when(F.col("valid_before").isNull(), "opened").when(F.col("valid_before") > F.col("valid_to"), "closed")
    return after.select("coin_id", "version", "name", "symbol", "valid_from", "valid_to", change.alias("change")).where("change is not null")


def coin_price_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of each coin on every day since its first, the last known one on days without, and its seven-day mean.

    Each known price is repeated up to the next one, so no calendar is joined; windows see days, never records.
    """
    by_coin = Window.partitionBy("coin_id").orderBy("day")
    known = _grains(read_feed(spark, data_dir)).select("coin_id", F.col("day").alias("known"), F.col("current_price").alias("price"))
    last = known.select(F.max("known")).scalar()
    until = F.coalesce(F.date_sub(F.lead("known").over(Window.partitionBy("coin_id").orderBy("known")), 1), last)
    filled = known.withColumn("until", until).select("coin_id", F.explode(F.sequence("known", "until")).alias("day"), "price", "known")
    return filled.select("coin_id", "day", "price", (F.col("day") > F.col("known")).alias("carried"), F.avg("price").over(by_coin.rowsBetween(-6, 0)).alias("mean_7d"))


COIN_PRICE_DAILY_SERIES_SQL = """
WITH known AS (
  SELECT coin_id, CAST(fetched_at AS DATE) AS day, arg_max(current_price, (fetched_at, fetch_id, seq)) AS price
  FROM coin_feed WHERE coin_id IS NOT NULL AND current_price IS NOT NULL GROUP BY 1, 2),
days AS (
  SELECT coin_id, CAST(unnest(generate_series(MIN(day), (SELECT MAX(day) FROM known), INTERVAL 1 DAY)) AS DATE) AS day FROM known GROUP BY 1),
filled AS (
  SELECT d.coin_id, d.day, k.price AS own, LAST_VALUE(k.price IGNORE NULLS) OVER (PARTITION BY d.coin_id ORDER BY d.day) AS price
  FROM days d LEFT JOIN known k ON k.coin_id = d.coin_id AND k.day = d.day)
SELECT coin_id, day, price, own IS NULL AS carried,
       AVG(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7d
FROM filled
"""


def market_share(elements: DataFrame) -> DataFrame:
    """Each coin's share of the total market value of its fetch, largest first.

    ``elements`` has fetch_id, seq (the place in the staged file), id and market_cap.  A coin has the
    value of its last element that has one; a fetch lists a bounded number of coins.
    """
    of_fetch = Window.partitionBy("fetch_id")
    caps = (elements.where("id is not null and market_cap is not null").groupBy("fetch_id", F.col("id").alias("coin_id"))
            .agg(F.max_by("market_cap", "seq").alias("market_cap")).withColumn("whole", F.sum("market_cap").over(of_fetch)))
    position = F.row_number().over(of_fetch.orderBy(F.desc("market_cap"), "coin_id"))
    return caps.select("fetch_id", "coin_id", position.alias("position"), "market_cap", F.when(F.col("whole") != 0, F.col("market_cap") / F.col("whole")).alias("share"))


COIN_MARKET_SHARE_SQL = """
WITH caps AS (SELECT fetch_id, coin_id, arg_max(market_cap, seq) AS market_cap FROM coin_feed
              WHERE coin_id IS NOT NULL AND market_cap IS NOT NULL GROUP BY 1, 2)
SELECT fetch_id, coin_id, CAST(ROW_NUMBER() OVER (PARTITION BY fetch_id ORDER BY market_cap DESC, coin_id) AS INTEGER) AS position, market_cap,
       market_cap / NULLIF(SUM(market_cap) OVER (PARTITION BY fetch_id), 0) AS share
FROM caps
"""


def coin_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each coin from the type-2 history."""
    hist = coin_scd2_history(spark, data_dir)
    return hist.filter("is_current").select("coin_id", "name", "symbol", "valid_from")


def coin_price_star_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact with its coin's current name and the calendar's weekday name."""
    store = _warehouse(spark, data_dir)
    facts = store.read("facts")
    coins = store.read("current").select("coin_id", "name")
    # The calendar has a fixed 730 rows, so broadcasting it is bounded.
    dates = F.broadcast(store.read("dim_dates").select("date_key", "day_of_week"))
    star = facts.join(coins, "coin_id").join(dates, "date_key")
    return star.select("coin_id", F.col("date_key").cast("int"), "name", "day_of_week", "price_usd")


def price_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole warehouse run; returns the star query over the published facts.

    After the refresh the run audits the raw tables' constraints and reconciles row counts per
    load step, writing both reports next to the warehouse.
    """
    store = _warehouse(spark, data_dir)
    report_dir = f"{store.root}/reports/v{store.latest_version():06d}"
    warehouse_constraint_audit(spark, data_dir).write.mode("overwrite").parquet(f"{report_dir}/constraint_audit")
    warehouse_load_reconciliation(spark, data_dir).write.mode("overwrite").parquet(f"{report_dir}/reconciliation")
    return coin_price_star_query(spark, data_dir)


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key, not-null, foreign-key and unique violations across the raw tables."""
    runs = read_table(spark, data_dir, "agent_runs", ["run_id"])
    payments = read_table(spark, data_dir, "payments", ["txn_id", "amount"])
    issues = read_table(spark, data_dir, "issues", ["issue_key"])
    feed = read_table(spark, data_dir, "coin_feed", ["coin_id"])
    hits = read_table(spark, data_dir, "search_hits", ["run_id", "hit_id"])
    replies = read_table(spark, data_dir, "model_replies", ["run_id"])
    rules = [
        rule_row(key_violations(runs, "run_id", True), "pk", "agent_runs", "run_id"),
        rule_row(key_violations(payments, "txn_id", True), "pk", "payments", "txn_id"),
        rule_row(key_violations(issues, "issue_key", True), "pk", "issues", "issue_key"),
        rule_row(null_violations(feed, "coin_id"), "not_null", "coin_feed", "coin_id"),
        rule_row(null_violations(payments, "amount"), "not_null", "payments", "amount"),
        rule_row(foreign_key_violations(hits, "run_id", runs, "run_id"), "fk", "search_hits", "run_id"),
        rule_row(foreign_key_violations(replies, "run_id", runs, "run_id"), "fk", "model_replies", "run_id"),
        rule_row(key_violations(hits, "hit_id", False), "unique", "search_hits", "hit_id"),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


WAREHOUSE_CONSTRAINT_AUDIT_SQL = """
SELECT 'pk' AS rule, 'agent_runs' AS table_name, 'run_id' AS column_name,
       (SELECT COUNT(*) FROM agent_runs WHERE run_id IS NULL OR run_id IN (SELECT run_id FROM agent_runs GROUP BY 1 HAVING COUNT(*) > 1)) AS violations
UNION ALL SELECT 'pk', 'payments', 'txn_id',
       (SELECT COUNT(*) FROM payments WHERE txn_id IS NULL OR txn_id IN (SELECT txn_id FROM payments GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'pk', 'issues', 'issue_key',
       (SELECT COUNT(*) FROM issues WHERE issue_key IS NULL OR issue_key IN (SELECT issue_key FROM issues GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'not_null', 'coin_feed', 'coin_id', (SELECT COUNT(*) FROM coin_feed WHERE coin_id IS NULL)
UNION ALL SELECT 'not_null', 'payments', 'amount', (SELECT COUNT(*) FROM payments WHERE amount IS NULL)
UNION ALL SELECT 'fk', 'search_hits', 'run_id',
       (SELECT COUNT(*) FROM search_hits h WHERE run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agent_runs r WHERE r.run_id = h.run_id))
UNION ALL SELECT 'fk', 'model_replies', 'run_id',
       (SELECT COUNT(*) FROM model_replies m WHERE run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM agent_runs r WHERE r.run_id = m.run_id))
UNION ALL SELECT 'unique', 'search_hits', 'hit_id',
       (SELECT COUNT(*) FROM search_hits WHERE hit_id IN (SELECT hit_id FROM search_hits GROUP BY 1 HAVING COUNT(*) > 1))
"""


def warehouse_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per load step against expectations, to catch empty or partial loads."""
    store = _warehouse(spark, data_dir)
    feed = read_feed(spark, data_dir)

    def one(df: DataFrame, step: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(step).alias("step"), "row_count")

    keyed = feed.filter(F.col("coin_id").isNotNull())
    distinct_coins = keyed.select("coin_id").distinct().count()
    grains = store.read("grains")
    rejects = store.read("rejects")
    steps = [
        (one(feed, "staged"), None),
        (one(keyed, "keyed"), None),
        (one(store.read("current"), "current"), distinct_coins),
        (one(store.read("dim_coins"), "dim_coins"), distinct_coins),
        (one(store.read("dim_dates"), "dim_dates"), 730),
        (one(store.read("facts"), "facts"), grains.count() - rejects.count()),
        (one(rejects, "rejects"), None),
    ]
    rows = None
    for df, expected in steps:
        df = df.withColumn("expected", F.lit(expected).cast("bigint"))
        rows = df if rows is None else rows.unionByName(df)
    ok = (F.col("row_count") > 0) | (F.col("step") == "rejects")
    ok = ok & (F.col("expected").isNull() | (F.col("row_count") == F.col("expected")))
    return rows.withColumn("ok", ok)


def coin_daily_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and fact day: the day's price, the previous fact day's price and the change.

    The window runs over one coin's fact days (at most the calendar's 730), never over raw
    records, so a dominant coin stays small.
    """
    facts = coin_price_facts(spark, data_dir)
    prev = F.lag("price_usd").over(Window.partitionBy("coin_id").orderBy("date_key"))
    change = (F.col("price_usd") - prev).cast("decimal(21,8)")
    pct = F.when(prev != 0, (F.col("price_usd") - prev).cast("double") / prev.cast("double") * 100)
    return facts.select("coin_id", "date_key", "price_usd", prev.alias("previous_price"), change.alias("change"),
                        pct.alias("change_pct"))


COIN_DAILY_PRICE_CHANGE_SQL = _GRAINS_SQL + """
, f AS (SELECT coin_id, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, CAST(price AS DECIMAL(20,8)) AS price_usd
        FROM g WHERE day BETWEEN DATE '2026-01-01' AND DATE '2027-12-31')
SELECT coin_id, date_key, price_usd, LAG(price_usd) OVER w AS previous_price,
       CAST(price_usd - LAG(price_usd) OVER w AS DECIMAL(21,8)) AS change,
       CASE WHEN LAG(price_usd) OVER w <> 0
            THEN CAST(price_usd - LAG(price_usd) OVER w AS DOUBLE) / CAST(LAG(price_usd) OVER w AS DOUBLE) * 100 END AS change_pct
FROM f WINDOW w AS (PARTITION BY coin_id ORDER BY date_key)
"""


def monthly_candles(facts: DataFrame, history: DataFrame) -> DataFrame:
    """First, highest, lowest and last price per month of each coin version that was valid on the fact's day."""
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    priced = facts.select("coin_id", day.alias("day"), "price_usd")
    versions = history.select("coin_id", "version", "name", "symbol", "valid_from", "valid_to")
    valid = priced.join(versions, "coin_id").where("day between valid_from and valid_to")
    return valid.groupBy("coin_id", "version", F.to_date(F.date_trunc("month", "day")).alias("month"), "name", "symbol").agg(
        F.count(F.lit(1)).alias("days"), F.min_by("price_usd", "day").alias("open_usd"), F.max("price_usd").alias("high_usd"),
        F.min("price_usd").alias("low_usd"), F.max_by("price_usd", "day").alias("close_usd"))


def coin_monthly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price range of each coin under the name and symbol that it had at the time."""
    store = _warehouse(spark, data_dir)
    return monthly_candles(store.read("facts"), store.read("coin_history"))
