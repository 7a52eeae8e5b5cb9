import pytest

from quarry.plans import coins
from tests.oracle import check_against_sql, rows_of_spark

CASES = [
    (coins.coin_feed_ingest, coins.COIN_FEED_INGEST_SQL),
    (coins.coin_load_counts, coins.COIN_LOAD_COUNTS_SQL),
    (coins.coin_current_upsert, coins.COIN_CURRENT_UPSERT_SQL),
    (coins.coin_staleness, coins.COIN_STALENESS_SQL),
    (coins.coin_price_facts, coins.COIN_PRICE_FACTS_SQL),
    (coins.coin_fact_rejects, coins.COIN_FACT_REJECTS_SQL),
    (coins.warehouse_constraint_audit, coins.WAREHOUSE_CONSTRAINT_AUDIT_SQL),
    (coins.coin_daily_price_change, coins.COIN_DAILY_PRICE_CHANGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    check_against_sql(spark, request.getfixturevalue(which), query, sql, query.__name__)


def _history_model(rows):
    """Plain-Python replay: records in order, day states, one version per changed day."""
    import datetime as dt
    from collections import defaultdict

    per_coin = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["fetch_id"], r["seq"])):
        if r["coin_id"] is not None:
            per_coin[r["coin_id"]].append(r)
    out = {}
    for coin, recs in per_coin.items():
        name = symbol = None
        day_state = {}
        for r in recs:
            if r["name"] is not None:
                name = r["name"]
            if r["symbol"] is not None:
                symbol = r["symbol"].lower()
            day_state[r["fetched_at"].date()] = (name, symbol)
        versions = []
        for day in sorted(day_state):
            if not versions or versions[-1][1] != day_state[day]:
                versions.append((day, day_state[day]))
        for i, (start, (n, s)) in enumerate(versions):
            end = versions[i + 1][0] - dt.timedelta(days=1) if i + 1 < len(versions) else dt.date(9999, 12, 31)
            out[(coin, i + 1)] = (n, s, start, end, i + 1 == len(versions))
    return out


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_history_matches_day_replay(spark, request, which):
    data = request.getfixturevalue(which)
    feed = spark.read.parquet(f"{data}/coin_feed.parquet").collect()
    want = _history_model(feed)
    got_rows = coins.coin_scd2_history(spark, data).collect()
    got = {(r["coin_id"], r["version"]): (r["name"], r["symbol"], r["valid_from"], r["valid_to"], r["is_current"])
           for r in got_rows}
    assert got == want
    keys = [r["coin_key"] for r in got_rows]
    assert None not in keys and len(set(keys)) == len(keys)
    current = coins.coin_current_versions(spark, data)
    assert current.count() == current.select("coin_id").distinct().count() == len({k[0] for k in want})


def test_rerun_changes_nothing_and_keys_stay(spark, mid_dir):
    store = coins.warehouse_store(spark, mid_dir)
    coins.coin_dimension_load(spark, mid_dir)
    before = store.latest_version()
    dim1 = sorted(coins.coin_dimension_load(spark, mid_dir).collect())
    facts1 = sorted(rows_of_spark(coins.coin_price_facts(spark, mid_dir)))
    assert store.latest_version() == before
    assert dim1 == sorted(coins.coin_dimension_load(spark, mid_dir).collect())
    assert facts1 == sorted(rows_of_spark(coins.coin_price_facts(spark, mid_dir)))
    keys = [r["coin_key"] for r in dim1]
    assert len(set(keys)) == len(keys) and None not in keys


def test_star_query_and_reconciliation(spark, odd_dir):
    star = coins.price_warehouse_refresh(spark, odd_dir)
    facts = coins.coin_price_facts(spark, odd_dir)
    assert star.count() == facts.count()
    rec = {r["step"]: r for r in coins.warehouse_load_reconciliation(spark, odd_dir).collect()}
    assert all(r["ok"] for r in rec.values()), rec
    assert rec["dim_dates"]["row_count"] == 730


@pytest.mark.parametrize("late", [False, True])
def test_delivered_history_equals_one_history(spark, mid_dir, scratch_dir, late):
    """Also when the delivery holds days between those stored before."""
    from pyspark.sql import functions as F

    feed = coins.read_feed(spark, mid_dir)
    first = (F.col("fetch_id") % 3 != 0) if late else F.col("fetched_at") < F.lit("2026-01-01").cast("timestamp_ntz")
    coins.store_history(feed.where(first), f"{scratch_dir}/a")
    coins.deliver_history(feed.where(~first), f"{scratch_dir}/a", f"{scratch_dir}/b")
    coins.deliver_history(feed.where(~first), f"{scratch_dir}/b", f"{scratch_dir}/c")
    a, b, c = ({(r.coin_id, r.version): r for r in spark.read.parquet(f"{scratch_dir}/{n}/history").collect()} for n in "abc")
    want = _history_model(feed.collect())
    assert {k: (r["name"], r["symbol"], r["valid_from"], r["valid_to"], r["is_current"]) for k, r in b.items()} == want
    assert b == c and len({r.coin_key for r in b.values()}) == len(b)
    keys = {(r.coin_id, r.valid_from): r.coin_key for r in a.values()}
    assert all(keys.get((r.coin_id, r.valid_from), r.coin_key) == r.coin_key for r in b.values())


def test_delivery_lists_opened_and_closed_versions(spark, mid_dir):
    from pyspark.sql import functions as F

    feed = coins.read_feed(spark, mid_dir)
    after = _history_model(feed.collect())
    before = _history_model(feed.where(F.col("fetched_at") < F.lit("2026-01-01").cast("timestamp_ntz")).collect())
    want = {(*k, *v[:4], "opened" if k not in before else "closed") for k, v in after.items() if before.get(k) != v}
    assert {tuple(r) for r in coins.coin_history_delivery(spark, mid_dir).collect()} == want


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_daily_series_matches_sql(spark, request, which):
    check_against_sql(spark, request.getfixturevalue(which), coins.coin_price_daily_series, coins.COIN_PRICE_DAILY_SERIES_SQL)


def test_market_share_of_staged_files(spark, scratch_dir):
    from quarry.sources.files import read_staged_json

    # Made-up answers: a repeated coin, an unknown key, absent keys and a fetch worth nothing.
    for fetch, text in ((1, '[{"id": "b", "market_cap": 1, "x": 2}, {"id": "a", "market_cap": 3}, {"id": "b"}, {"market_cap": 9}, {"id": "", "market_cap": 1.0}]'), (2, '[{"id": "a", "market_cap": 0}]'), (3, "[]")):
        spark.createDataFrame([(text, fetch)], "value string, fetch_id long").coalesce(1).write.mode("append").partitionBy("fetch_id").text(f"{scratch_dir}/staged")
    shares = coins.market_share(read_staged_json(spark, f"{scratch_dir}/staged", "id string, market_cap double")).collect()
    assert {(r.fetch_id, r.coin_id, r.position, r.share) for r in shares} == {(1, "a", 1, 0.6), (1, "", 2, 0.2), (1, "b", 3, 0.2), (2, "a", 1, None)}


def test_a_month_with_a_new_name_has_a_candle_for_each_version(spark):
    facts = spark.createDataFrame([("c", 20260101, 5), ("c", 20260109, 9), ("c", 20260110, 2), ("c", 20260131, 3), ("c", 20260201, 4)], "coin_id string, date_key int, price_usd long")
    history = spark.createDataFrame([("c", 1, "Old", "o", "2026-01-01", "2026-01-09"), ("c", 2, "New", "n", "2026-01-10", "9999-12-31")],
                                    "coin_id string, version int, name string, symbol string, valid_from string, valid_to string")
    typed = history.selectExpr("coin_id", "version", "name", "symbol", "date(valid_from) as valid_from", "date(valid_to) as valid_to")
    found = sorted((r.version, str(r.month), r.name, r.days, r.open_usd, r.high_usd, r.low_usd, r.close_usd) for r in coins.monthly_candles(facts, typed).collect())
    assert found == [(1, "2026-01-01", "Old", 2, 5, 9, 5, 9), (2, "2026-01-01", "New", 2, 2, 3, 2, 3), (2, "2026-02-01", "New", 1, 4, 4, 4, 4)]


def test_every_price_fact_is_in_one_candle(spark, odd_dir):
    candles = coins.coin_monthly_candles(spark, odd_dir)
    assert candles.agg({"days": "sum"}).first()[0] == coins.coin_price_facts(spark, odd_dir).count()
