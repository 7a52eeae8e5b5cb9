"""Web request log jobs: alerts, daily error statistics and reports, scans and per-user summary.

The log is read with only the columns each job needs.  Repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.logs import (
    alert_line, error_alerts, error_report, error_stats, error_trend, is_error, peak_load, sessions, typed_requests, with_event_time,
)
from quarry.session import ensure_checkpoint_dir, work_root
from quarry.sources.sinks import append_by_day, append_new, write_text_files
from quarry.sources.tables import read_table

LOG_COLUMNS = ["log_id", "ts", "method", "endpoint", "status", "duration_ms", "user_id"]


def _log(spark: SparkSession, data_dir: str, cols=None) -> DataFrame:
    return read_table(spark, data_dir, "request_log", cols or LOG_COLUMNS)


_TIME_SQL = """
WITH t AS (
  SELECT *, COALESCE(try_strptime(ts, '%Y-%m-%d %H:%M:%S'), try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ')) AS event_time
  FROM request_log)
"""


def request_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert line per failed request (status >= 400)."""
    return error_alerts(_log(spark, data_dir, ["log_id", "ts", "status", "endpoint", "duration_ms"]))


REQUEST_ERROR_ALERTS_SQL = """
SELECT log_id, '[ALERTA] ' || COALESCE(ts, 'None') || ' | status ' || CAST(status AS VARCHAR) || ' | ' || endpoint
       || ' | ' || COALESCE(CAST(duration_ms AS VARCHAR), 'None') || 'ms' AS alert
FROM request_log WHERE status >= 400
"""


def _daily(spark, data_dir) -> DataFrame:
    logs = with_event_time(_log(spark, data_dir, ["log_id", "ts", "status", "endpoint", "duration_ms"]))
    return logs.filter(F.col("event_time").isNotNull()).withColumn("day", F.to_date("event_time"))


def request_error_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: failed requests, their mean duration and the slowest failed endpoint."""
    return error_stats(_daily(spark, data_dir), ["day"]).select(
        "day", "errors", "mean_duration_ms", "slowest_endpoint")


REQUEST_ERROR_STATS_DAILY_SQL = _TIME_SQL + """
SELECT CAST(event_time AS DATE) AS day, COUNT(*) FILTER (WHERE status >= 400) AS errors,
       AVG(duration_ms) FILTER (WHERE status >= 400) AS mean_duration_ms,
       arg_max(endpoint, (duration_ms, -log_id)) FILTER (WHERE status >= 400 AND duration_ms IS NOT NULL) AS slowest_endpoint
FROM t WHERE event_time IS NOT NULL GROUP BY 1
"""


def request_error_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render each day's report text and save one text file per day.

    Reports go to ``out_dir`` (default: this job's folder under the checkpoint folder), written
    partitioned by day, so each day's folder holds exactly its report.
    """
    logs = _daily(spark, data_dir).withColumn("alert", alert_line())
    # Computed once (reliable checkpoint in the checkpoint folder), then both saved and returned.
    ensure_checkpoint_dir(spark)
    reports = error_report(logs, "day").checkpoint()
    out_dir = out_dir or work_root(spark, "request_error_report", data_dir)
    write_text_files(reports.withColumn("day_dir", F.col("day").cast("string")), "report",
                     f"{out_dir}/reports", partition_by=["day_dir"])
    return reports


def request_endpoint_filter(spark: SparkSession, data_dir: str, endpoint: str = "/api/users") -> DataFrame:
    """All requests to one endpoint by exact equality (a pushed-down Parquet filter)."""
    logs = _log(spark, data_dir, ["log_id", "ts", "status", "duration_ms", "user_id", "endpoint"])
    return logs.filter(F.col("endpoint") == endpoint).drop("endpoint")


REQUEST_ENDPOINT_FILTER_SQL = """
SELECT log_id, ts, status, duration_ms, user_id FROM request_log WHERE endpoint = '/api/users'
"""


def request_recent(spark: SparkSession, data_dir: str, as_of: str = "2026-06-20 00:00:00",
                   days: int = 7) -> DataFrame:
    """Requests at or after ``as_of - days`` (no upper bound); rows without a time drop."""
    logs = with_event_time(_log(spark, data_dir, ["log_id", "ts", "endpoint", "status"]))
    bound = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS")
    return logs.filter(F.col("event_time") >= bound).select("log_id", "event_time", "endpoint", "status")


REQUEST_RECENT_SQL = _TIME_SQL + """
SELECT log_id, event_time, endpoint, status FROM t WHERE event_time >= TIMESTAMP '2026-06-13 00:00:00'
"""


def request_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: requests, errors, latest time and distinct endpoints.

    All four are partial aggregates (the distinct count is planned as a two-level aggregation
    on (user, endpoint)), so the crawler account that holds a tenth of the log is reduced in
    every map task before the shuffle.
    """
    logs = with_event_time(_log(spark, data_dir, ["user_id", "ts", "status", "endpoint"]))
    return logs.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_error()).alias("errors"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct("endpoint").alias("endpoints"),
    )


REQUEST_USER_SUMMARY_SQL = _TIME_SQL + """
SELECT user_id, COUNT(*) AS requests, COUNT(*) FILTER (WHERE status >= 400) AS errors,
       MAX(event_time) AS last_seen, COUNT(DISTINCT endpoint) AS endpoints
FROM t WHERE user_id IS NOT NULL GROUP BY user_id
"""


REQUEST_ERROR_REPORT_SQL = _TIME_SQL + """
, e AS (SELECT *, CAST(event_time AS DATE) AS day FROM t WHERE event_time IS NOT NULL AND status >= 400)
SELECT day,
       '=== REPORTE DE ANALISIS DE LOGS ===' || chr(10) || chr(10) || 'ALERTAS:' || chr(10)
       || string_agg('[ALERTA] ' || COALESCE(ts, 'None') || ' | status ' || CAST(status AS VARCHAR) || ' | ' || endpoint
                     || ' | ' || COALESCE(CAST(duration_ms AS VARCHAR), 'None') || 'ms', chr(10) ORDER BY log_id)
       || chr(10) || chr(10) || 'ESTADISTICAS:' || chr(10) || 'Total de errores: ' || CAST(COUNT(*) AS VARCHAR)
       || chr(10) || 'Duracion promedio: ' || COALESCE(printf('%.2f', AVG(duration_ms)), 'None')
       || chr(10) || 'Endpoint mas lento: '
       || COALESCE(arg_max(endpoint, (duration_ms, -log_id)) FILTER (WHERE duration_ms IS NOT NULL), 'None') || chr(10) AS report
FROM e GROUP BY day
"""


def normalized_endpoint(endpoint) -> F.Column:
    """Endpoint path without query string or trailing '/', lower-cased ('/' stays '/')."""
    path = F.lower(F.regexp_replace(endpoint, r"\?.*$", ""))
    trimmed = F.regexp_replace(path, r"/+$", "")
    return F.when(trimmed == "", F.lit("/")).otherwise(trimmed)


def request_endpoint_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised endpoint: requests, error share and exact median and 95th-percentile
    duration, so slow endpoints stand out however the path was spelled in the log.

    Quantiles are exact (linear interpolation) and computed by distributed sorting, so one very
    busy endpoint is spread over many tasks.
    """
    from quarry.operators.quantiles import exact_quantiles

    logs = _log(spark, data_dir, ["endpoint", "status", "duration_ms"]).withColumn(
        "path", normalized_endpoint(F.col("endpoint")))
    counts = logs.groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"),
        (F.count_if(is_error()) / F.count(F.lit(1))).alias("error_share"))
    q = exact_quantiles(logs, ["path"], "duration_ms", {"median_ms": 0.5, "p95_ms": 0.95})
    return counts.join(q, "path", "left").select("path", "requests", "error_share", "median_ms", "p95_ms")


REQUEST_ENDPOINT_LATENCY_SQL = """
WITH l AS (
  SELECT *, CASE WHEN regexp_replace(lower(regexp_replace(endpoint, '\\?.*$', '')), '/+$', '') = '' THEN '/'
                 ELSE regexp_replace(lower(regexp_replace(endpoint, '\\?.*$', '')), '/+$', '') END AS path
  FROM request_log)
SELECT path, COUNT(*) AS requests, COUNT(*) FILTER (WHERE status >= 400) / COUNT(*) AS error_share,
       quantile_cont(duration_ms, 0.5) AS median_ms, quantile_cont(duration_ms, 0.95) AS p95_ms
FROM l GROUP BY path
"""


REQUEST_COLUMNS = ["log_id", "requested_at", "method", "endpoint", "status", "duration_ms", "user_id"]


def load_requests(logs: DataFrame, path: str) -> None:
    """Add a delivered log to the stored requests, by day; lines without a valid time go to the rejects.

    Requests that are stored already are not added again, so a log can be delivered twice.
    """
    spark = logs.sparkSession
    ensure_checkpoint_dir(spark)
    typed = typed_requests(logs)
    append_by_day(typed.where("requested_at is not null").select(*REQUEST_COLUMNS), f"{path}/requests", "log_id", "requested_at")
    append_new(typed.where("requested_at is null").select("log_id", "ts"), f"{path}/rejects", "log_id")


def request_log_load(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the request log into the stored requests and return them."""
    path = path or work_root(spark, "request_log_load", data_dir)
    load_requests(_log(spark, data_dir), path)
    return spark.read.parquet(f"{path}/requests").select(*REQUEST_COLUMNS)


_REQUESTS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (log_id) *, COALESCE(try_strptime(ts, '%Y-%m-%d %H:%M:%S'), try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ')) AS requested_at,
         lower(split_part(endpoint, '?', 1)) AS path
  FROM request_log),
r AS (
  SELECT log_id, requested_at, upper(method) AS method,
         CASE WHEN path <> '' AND rtrim(path, '/') = '' THEN '/' ELSE rtrim(path, '/') END AS endpoint, status, duration_ms, user_id
  FROM t WHERE requested_at IS NOT NULL)
"""

REQUEST_LOG_LOAD_SQL = _REQUESTS_SQL + "SELECT * FROM r"


def request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user, from the requests as the log load types them."""
    return sessions(typed_requests(_log(spark, data_dir)).where("requested_at is not null"))


REQUEST_SESSIONS_SQL = _REQUESTS_SQL + """
, o AS (SELECT *, COALESCE(requested_at - LAG(requested_at) OVER w > INTERVAL 30 MINUTE, true) AS opens
        FROM r WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY requested_at, log_id)),
s AS (SELECT *, SUM(CAST(opens AS INTEGER)) OVER (PARTITION BY user_id ORDER BY requested_at, log_id) AS session FROM o)
SELECT user_id, session, MIN(requested_at) AS started_at, MAX(requested_at) AS ended_at, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE status >= 400) AS errors, arg_min(endpoint, (requested_at, log_id)) AS entry_endpoint,
       arg_max(endpoint, (requested_at, log_id)) AS exit_endpoint
FROM s GROUP BY user_id, session
"""


def request_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each endpoint's daily error share against the 28 days before, to find endpoints that got worse."""
    return error_trend(typed_requests(_log(spark, data_dir)).where("requested_at is not null"))


REQUEST_ERROR_TREND_SQL = _REQUESTS_SQL + """
, d AS (SELECT endpoint, CAST(requested_at AS DATE) AS day, COUNT(*) AS requests, COUNT(*) FILTER (WHERE status >= 400) AS errors FROM r GROUP BY 1, 2),
u AS (SELECT *, SUM(errors) OVER w / SUM(requests) OVER w AS usual_share FROM d
      WINDOW w AS (PARTITION BY endpoint ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT *, errors / requests / NULLIF(usual_share, 0) AS times_usual FROM u
"""


def request_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most requests that were handled at the same time, for capacity planning."""
    return peak_load(typed_requests(_log(spark, data_dir)).where("requested_at is not null"))


REQUEST_PEAK_LOAD_SQL = _REQUESTS_SQL + """
, p AS (SELECT requested_at AS a, requested_at + duration_ms * INTERVAL 1 MILLISECOND AS b FROM r WHERE duration_ms > 0),
e AS (SELECT a AS moment, 1 AS change FROM p UNION ALL SELECT b, -1 FROM p
      UNION ALL SELECT unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b, INTERVAL 1 DAY)), 0 FROM p),
m AS (SELECT moment, SUM(SUM(change)) OVER (ORDER BY moment) AS load FROM e GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, CAST(MAX(load) AS BIGINT) AS peak, arg_min(moment, (-load, moment)) AS peak_at FROM m GROUP BY 1 HAVING MAX(load) > 0
"""
