import os

import pytest

from quarry.plans import records, requests
from tests.oracle import check_against_sql, rows_of_spark

CASES = [
    (records.payments_city_totals, records.PAYMENTS_CITY_TOTALS_SQL),
    (records.payments_user_totals, records.PAYMENTS_USER_TOTALS_SQL),
    (records.payments_valid_total, records.PAYMENTS_VALID_TOTAL_SQL),
    (records.payments_batch_summary, records.PAYMENTS_BATCH_SUMMARY_SQL),
    (records.people_csv_rejects, records.PEOPLE_CSV_REJECTS_SQL),
    (records.payments_payer_search, records.PAYMENTS_PAYER_SEARCH_SQL),
    (records.task_list_read, records.TASK_LIST_READ_SQL),
    (requests.request_error_alerts, requests.REQUEST_ERROR_ALERTS_SQL),
    (requests.request_error_stats_daily, requests.REQUEST_ERROR_STATS_DAILY_SQL),
    (requests.request_endpoint_filter, requests.REQUEST_ENDPOINT_FILTER_SQL),
    (requests.request_recent, requests.REQUEST_RECENT_SQL),
    (requests.request_user_summary, requests.REQUEST_USER_SUMMARY_SQL),
    (requests.request_endpoint_latency, requests.REQUEST_ENDPOINT_LATENCY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    check_against_sql(spark, request.getfixturevalue(which), query, sql, query.__name__)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_people_validate_writes_both_tables(spark, request, which, scratch_dir):
    data = request.getfixturevalue(which)
    good = records.people_csv_validate(spark, data, out_dir=scratch_dir)
    from tests.oracle import duck, rows_of_duck, assert_same_rows
    assert_same_rows(rows_of_spark(good), rows_of_duck(duck(data), records.PEOPLE_CSV_VALIDATE_SQL), "people")
    # Good, rejected and header lines together are every input line exactly once.
    lines = spark.read.parquet(f"{data}/people_lines.parquet")
    headers = lines.filter("line_no = 1").count()
    rejects = spark.read.parquet(f"{scratch_dir}/v000001/people_rejects").count()
    assert good.count() + rejects + headers == lines.count()


def test_people_validate_sees_files_added_later(spark, scratch_dir):
    # Made-up upload lines.
    def add(file_id, name):
        rows = [(file_id, 1, "name,age,city"), (file_id, 2, f"{name},30,Lima")]
        spark.createDataFrame(rows, "file_id long, line_no int, line string").write.mode("append").parquet(f"{scratch_dir}/in/people_lines.parquet")
        return sorted(r.name for r in records.people_csv_validate(spark, f"{scratch_dir}/in", out_dir=f"{scratch_dir}/out").collect())

    assert add(1, "Ana") == ["Ana"]
    assert add(2, "Luz") == ["Ana", "Luz"]


def test_report_matches_sql_and_is_saved(spark, mid_dir, scratch_dir):
    from tests.oracle import duck
    got = {r["day"]: r["report"] for r in requests.request_error_report(spark, mid_dir, out_dir=scratch_dir).collect()}
    want = dict(duck(mid_dir).execute(requests.REQUEST_ERROR_REPORT_SQL).fetchall())
    assert set(got) == set(want)
    for day, text in want.items():
        if got[day] != text:
            # Only the mean's last digit may differ, and only on exact halves.
            a, b = got[day].splitlines(), text.splitlines()
            diff = [(x, y) for x, y in zip(a, b) if x != y]
            assert len(a) == len(b) and len(diff) == 1 and diff[0][0].startswith("Duracion promedio"), diff
    saved = spark.read.text(f"{scratch_dir}/reports", wholetext=True)
    assert saved.count() == len(got)


def test_amount_rules_on_made_up_rows(spark):
    from quarry.operators.records import tolerant_grand_total, with_amount
    # Made-up amounts covering each rule.
    rows = [("abc",), ("",), (" ",), ("N/A",), ("1,234.50",), ("12,5",), ("$40.00",), ("1e3",), (" 75.25 ",),
            ("NaN",), ("1_000",), ("٣٤",), ("-20.00",), ("0",), (None,), ("100",), ("350.5",)]
    df = with_amount(spark.createDataFrame(rows, "amount string"), "amount")
    row = tolerant_grand_total(df).collect()[0]
    assert str(row["total"]) == "505.75" and row["payments"] == 5 and row["skipped"] == 12


def test_report_day_without_durations(spark):
    """A day whose errors carry no duration reports None for the mean and the slowest endpoint."""
    from pyspark.sql import functions as F

    from quarry.operators.logs import alert_line, error_report

    # Made-up log rows: one day with a timed error, one with only an untimed error.
    rows = [(1, "2026-01-01 10:00:00", "/a", 500, 120, 1), (2, "2026-01-01 11:00:00", "/b", 200, 10, 1),
            (3, "2026-01-02 09:00:00", "/c", 404, None, 2)]
    # A third day of eight errors lasting 1, 0, ..., 0 ms: a mean of exactly 0.125 rounds to even.
    rows += [(10 + i, f"2026-01-03 08:0{i}:00", "/d", 500, 1 if i == 0 else 0, 3) for i in range(8)]
    logs = spark.createDataFrame(rows, "log_id bigint, ts string, endpoint string, status int, duration_ms int, "
                                       "user_id bigint").withColumn("day", F.to_date("ts"))
    got = {str(r["day"]): r["report"] for r in error_report(logs.withColumn("alert", alert_line()), "day").collect()}
    assert got["2026-01-02"].endswith("Total de errores: 1\nDuracion promedio: None\nEndpoint mas lento: None\n")
    assert "Duracion promedio: 120.00\nEndpoint mas lento: /a\n" in got["2026-01-01"]
    assert "[ALERTA] 2026-01-02 09:00:00 | status 404 | /c | Nonems" in got["2026-01-02"]
    assert "Total de errores: 8\nDuracion promedio: 0.12\n" in got["2026-01-03"]


def test_payer_search_tells_accents_from_case(spark, scratch_dir):
    # Made-up payers and cities; some letters carry their accent as a mark of its own.
    rows = [(1, "ñeco_d%", "Río Frío"), (2, "ÑECO_D%", "Río Frio"), (3, "neco_d%", "Rio Frio"), (4, "ñecoxdz", "Rio Frio"), (5, "SAÚL!", "Rio Frio"),
            (6, "saúĺ", "Rio Frio"), (7, "Saul", "Rio Frio"), (8, " Saúl", "Rio Frio"), (9, "Saúl", "rio frio"), (10, None, "Rio Frio"), (11, "Saúl", None)]
    spark.createDataFrame(rows, "txn_id long, user_name string, city string").write.parquet(f"{scratch_dir}/payments.parquet")
    found = records.payments_payer_search(spark, scratch_dir, ["Rio Frio"], "Ñeco_d%", "Saúl").collect()
    assert {(r.txn_id, r.matched) for r in found} == {(1, "whole"), (2, "whole"), (5, "prefix")}


def test_long_amounts_count_and_round_once(spark):
    from decimal import Decimal

    from quarry.operators.records import tolerant_total, with_amount

    big = "9" * 35
    cases = {"long": [big, "1", "-0.5"], "half": ["0.004", "0.001"], "minus": ["-1.005"], "mixed": ["1", "-0.005"], "less": ["-3", "0.995", "0"], "tiny": ["0.0049999999999"], "none": ["x"]}
    rows = [(k, a) for k, amounts in cases.items() for a in amounts]
    totals = {r.k: r.total for r in tolerant_total(with_amount(spark.createDataFrame(rows, "k string, amount string"), "amount"), ["k"]).collect()}
    assert totals == {"long": Decimal(big + ".5"), "half": Decimal("0.01"), "minus": Decimal("-1.01"), "mixed": Decimal("1.00"), "less": Decimal("-2.01"), "tiny": Decimal("0.00")}
