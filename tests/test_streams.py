import pytest
from pyspark.sql import functions as F

from quarry.plans import coins, streams
from quarry.streaming import coin_prices, request_errors
from tests.oracle import assert_same_rows, check_against_sql, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_stream_counts_match_sql(spark, request, which, scratch_dir):
    data = request.getfixturevalue(which)
    got = streams.request_error_stream_counts(spark, data, work_dir=scratch_dir)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(data), streams.REQUEST_ERROR_STREAM_COUNTS_SQL))
    # A rerun over the same files consumes nothing new and changes nothing.
    again = streams.request_error_stream_counts(spark, data, work_dir=scratch_dir)
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(got))


def _arrive(df, column, parts, target, first, last):
    """Append slices ``first..last`` of ``df`` cut in ``column`` order, one file per slice."""
    from pyspark.sql import Window

    tie = "log_id" if "log_id" in df.columns else "seq"
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column, tie)))
    for i in range(first, last + 1):
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(target)


def test_stream_counts_survive_restart_with_late_rows(spark, mid_dir, scratch_dir):
    log = spark.read.parquet(f"{mid_dir}/request_log.parquet")
    src = f"{scratch_dir}/src"
    work = f"{scratch_dir}/work"
    # Half the files have arrived when the job first runs and stops; the rest arrive later.
    _arrive(log, "log_id", 6, src, 1, 3)
    request_errors.run_error_count_stream(spark, src, work, max_files_per_trigger=1)
    partial = request_errors.error_counts(spark, work).agg(F.sum("errors")).first()[0]
    _arrive(log, "log_id", 6, src, 4, 6)
    request_errors.run_error_count_stream(spark, src, work, max_files_per_trigger=1)
    request_errors.run_error_count_stream(spark, src, work, max_files_per_trigger=1)
    got = request_errors.error_counts(spark, work)
    assert partial < got.agg(F.sum("errors")).first()[0]
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(mid_dir), streams.REQUEST_ERROR_STREAM_COUNTS_SQL))


def test_price_stream_in_arrival_order_equals_ordered_upsert(spark, mid_dir, scratch_dir):
    feed = spark.read.parquet(f"{mid_dir}/coin_feed.parquet")
    src = f"{scratch_dir}/src"
    work = f"{scratch_dir}/work"
    tracked = coins.current_tracked()
    # Files arrive in staged_at order, so late files come after files fetched later.
    _arrive(feed, "staged_at", 5, src, 1, 2)
    coin_prices.run_price_stream(spark, src, work, coins.FEED_SCHEMA, coins.RECORD_ORDER,
                                 tracked, max_files_per_trigger=1)
    _arrive(feed, "staged_at", 5, src, 3, 5)
    coin_prices.run_price_stream(spark, src, work, coins.FEED_SCHEMA, coins.RECORD_ORDER,
                                 tracked, max_files_per_trigger=1)
    cur = coin_prices.current_table(spark, work).select(
        "coin_id", "name", "current_price", F.col("price_updated_at").cast("timestamp"))
    assert_same_rows(rows_of_spark(cur), rows_of_duck(duck(mid_dir), coins.COIN_CURRENT_UPSERT_SQL))


def test_registered_streams_read_tables_of_part_files(spark, mid_dir, scratch_dir):
    """New part files are taken up at the next run; both queries end with the whole tables."""
    jobs = [(streams.request_error_stream_counts, "request_log", "log_id", streams.REQUEST_ERROR_STREAM_COUNTS_SQL),
            (streams.coin_feed_stream_upsert, "coin_feed", "staged_at", coins.COIN_CURRENT_UPSERT_SQL)]
    for query, table, column, sql in jobs:
        rows = spark.read.parquet(f"{mid_dir}/{table}.parquet")
        for first, last in ((1, 2), (3, 4)):
            _arrive(rows, column, 4, f"{scratch_dir}/{table}.parquet", first, last)
            got = query(spark, scratch_dir, work_dir=f"{scratch_dir}/work-{table}")
        assert_same_rows(rows_of_spark(got), rows_of_duck(duck(mid_dir), sql))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_registered_price_stream(spark, request, which, scratch_dir):
    data = request.getfixturevalue(which)
    check_against_sql(spark, data, lambda s, d: streams.coin_feed_stream_upsert(s, d, work_dir=scratch_dir),
                      coins.COIN_CURRENT_UPSERT_SQL, "coin_feed_stream_upsert")
