"""Stored requests and visits, against SQL and on small logs made up for the tests."""

import pytest

from quarry.operators.logs import peak_load, sessions
from quarry.plans import requests
from tests.oracle import check_against_sql


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("query, sql", [
    (requests.request_log_load, requests.REQUEST_LOG_LOAD_SQL), (requests.request_sessions, requests.REQUEST_SESSIONS_SQL),
    (requests.request_error_trend, requests.REQUEST_ERROR_TREND_SQL), (requests.request_peak_load, requests.REQUEST_PEAK_LOAD_SQL)])
def test_matches_sql(spark, request, which, query, sql):
    check_against_sql(spark, request.getfixturevalue(which), query, sql)


LOG = "log_id long, ts string, method string, endpoint string, status int, duration_ms int, user_id long"


def test_a_log_delivered_again_adds_only_new_requests(spark, scratch_dir):
    first = [(1, "2026-01-02 10:00:00", "get", "/A/?q=/", 200, 5, 7), (1, "2026-01-02 10:00:00", "get", "/A/?q=/", 200, 5, 7), (2, "2026-02-30 10:00:00", "GET", "/", 200, None, None)]
    later = [(3, "2026-01-02T09:00:00Z", "Post", "//?x", 500, 1, 7), (4, None, "GET", "", 200, 1, 1), (5, "2026-01-05 00:00:00", "GET", "b//", 200, 1, 1)]
    for delivery in (first, first, first + later, later):
        requests.load_requests(spark.createDataFrame(delivery, LOG), scratch_dir)
    stored = {r.log_id: (r.method, r.endpoint, str(r.day)) for r in spark.read.parquet(f"{scratch_dir}/requests").collect()}
    assert stored == {1: ("GET", "/a", "2026-01-02"), 3: ("POST", "/", "2026-01-02"), 5: ("GET", "b", "2026-01-05")}
    assert spark.read.parquet(f"{scratch_dir}/requests").count() == 3
    assert sorted(r.log_id for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()) == [2, 4]


def test_visits_pass_over_hours_and_end_after_thirty_minutes(spark):
    times = ["10:50:00", "11:20:00", "11:50:00", "12:20:01", "12:20:01", "14:00:00"]
    rows = [(i, f"2026-01-02 {t}", f"/{i}", 200 + 300 * (i == 1), 7) for i, t in enumerate(times)] + [(9, "2026-01-02 10:00:00", "/", 200, None)]
    log = spark.createDataFrame(rows, "log_id long, at string, endpoint string, status int, user_id long").selectExpr("*", "cast(at as timestamp_ntz) as requested_at")
    found = sorted((r.session, r.requests, r.errors, r.entry_endpoint, r.exit_endpoint) for r in sessions(log).collect())
    assert found == [(1, 3, 1, "/0", "/2"), (2, 2, 0, "/3", "/4"), (3, 1, 0, "/5", "/5")]


def test_requests_over_midnight_count_on_each_day_they_last(spark):
    day = 86_400_000
    rows = [("2026-01-01 23:59:59", 2 * day), ("2026-01-01 23:59:59", 1_000), ("2026-01-03 12:00:00", 5), ("2026-01-03 12:00:00", 5), ("2026-01-05 00:00:00", 0)]
    log = spark.createDataFrame(rows, "at string, duration_ms int").selectExpr("duration_ms", "cast(at as timestamp_ntz) as requested_at")
    found = {str(r.day): (r.peak, str(r.peak_at)) for r in peak_load(log).collect()}
    assert found == {"2026-01-01": (2, "2026-01-01 23:59:59"), "2026-01-02": (1, "2026-01-02 00:00:00"), "2026-01-03": (3, "2026-01-03 12:00:00")}
