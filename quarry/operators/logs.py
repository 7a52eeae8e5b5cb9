"""Web request log analysis: error alerts, error statistics and rendered reports.

Input order is the request sequence (``log_id``); nothing relies on file or partition order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import parse_wall_clock

ERROR_STATUS = 400


def is_error(status: str = "status") -> Column:
    return F.col(status) >= ERROR_STATUS


def with_event_time(df: DataFrame, ts: str = "ts", name: str = "event_time") -> DataFrame:
    """Parse the zone-less log time; other text and NULL give no time."""
    return df.withColumn(name, parse_wall_clock(ts))


def typed_requests(logs: DataFrame) -> DataFrame:
    """One row per logged request with its parsed time (NULL if none) and tidy method and endpoint.

    Rows equal in ``log_id`` are copies.  Endpoints lose their query string and closing slashes.
    """
    path = F.lower(F.substring_index("endpoint", "?", 1))
    endpoint = F.when(path.rlike(r"^/+\z"), "/").otherwise(F.regexp_replace(path, r"/+\z", ""))
    once = logs.dropDuplicates(["log_id"])
    return once.select("log_id", "ts", parse_wall_clock("ts").alias("requested_at"), F.upper("method").alias("method"),
                       endpoint.alias("endpoint"), "status", "duration_ms", "user_id")


def sessions(requests: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Visits of each user, which end after ``idle_minutes`` without a request.

    Requests are first joined into visits within each hour, so a very busy user is spread over as many
    tasks as there are hours; the few visits of an hour are then joined across its edges.
    """
    def visits(rows: DataFrame, *part: str) -> DataFrame:
        """Join rows within ``part``, each a request or a visit, into numbered visits."""
        by_time = Window.partitionBy(*part).orderBy("first")
        micros = lambda time: F.unix_micros(time.cast("timestamp"))
        idle = micros(F.col("first.at")) - micros(F.lag("last.at").over(by_time))
        opens = F.when(idle > idle_minutes * 60_000_000, 1).otherwise(0)
        numbered = rows.withColumn("opens", opens).withColumn("session", 1 + F.sum("opens").over(by_time))
        return numbered.groupBy(*part, "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))

    point = F.struct(F.col("requested_at").alias("at"), "log_id", "endpoint")
    rows = requests.where("user_id is not null").select(
        "user_id", F.date_trunc("hour", "requested_at").alias("hour"), point.alias("first"), point.alias("last"),
        F.lit(1).cast("long").alias("requests"), is_error().cast("long").alias("errors"))
    whole = visits(visits(rows, "user_id", "hour").drop("session"), "user_id")
    return whole.select("user_id", "session", F.col("first.at").alias("started_at"), F.col("last.at").alias("ended_at"), "requests", "errors",
                        F.col("first.endpoint").alias("entry_endpoint"), F.col("last.endpoint").alias("exit_endpoint"))


def error_trend(requests: DataFrame, days: int = 28) -> DataFrame:
    """Requests and errors per endpoint and day, next to the endpoint's error share over the ``days`` before.

    ``usual_share`` is NULL without requests in that time, ``times_usual`` also if it had no errors.
    """
    daily = requests.groupBy("endpoint", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_error()).alias("errors"))
    before = Window.partitionBy("endpoint").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    usual = daily.withColumn("usual_share", F.sum("errors").over(before) / F.sum("requests").over(before))
    return usual.withColumn("times_usual", F.when(F.col("usual_share") > 0, F.col("errors") / F.col("requests") / F.col("usual_share")))


def peak_load(requests: DataFrame) -> DataFrame:
    """The most requests in progress at one moment of each day, and the first such moment.

    Starts and ends are summed per moment.  The running total is taken within each hour, from the
    total at its start, so no task sees more than an hour's moments.
    """
    begun, ended = F.col("requested_at"), F.expr("timestampadd(MILLISECOND, duration_ms, requested_at)")
    event = lambda at, change: F.struct(at.cast("timestamp_ntz").alias("at"), F.lit(change).alias("change"))
    # Requests that last over midnight are in progress on the next days before anything starts there.
    midnights = F.filter(F.sequence(F.to_date(begun), F.to_date(ended)), lambda day: day > F.to_date(begun))
    events = F.concat(F.array(event(begun, 1), event(ended, -1)), F.transform(midnights, lambda day: event(day, 0)))
    moments = (requests.where("duration_ms > 0").select(F.explode(events).alias("event")).groupBy("event.at")
               .agg(F.sum("event.change").alias("change")).withColumn("hour", F.date_trunc("hour", "at")))
    hours = moments.groupBy("hour").agg(F.sum("change").alias("change"))
    before = hours.select("hour", (F.sum("change").over(Window.orderBy("hour")) - F.col("change")).alias("before"))
    running = F.col("before") + F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    loads = moments.join(before, "hour").select(F.to_date("at").alias("day"), "at", running.alias("load"))
    return loads.groupBy("day").agg(F.max("load").alias("peak"), F.min_by("at", F.struct(-F.col("load"), "at")).alias("peak_at")).where("peak > 0")


def _text_or_none(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def alert_line(ts: str = "ts", status: str = "status", endpoint: str = "endpoint",
               duration: str = "duration_ms") -> Column:
    """``[ALERTA] <ts> | status <code> | <endpoint> | <ms>ms`` with NULLs written as None."""
    return F.concat(
        F.lit("[ALERTA] "), _text_or_none(F.col(ts)), F.lit(" | status "), _text_or_none(F.col(status)),
        F.lit(" | "), _text_or_none(F.col(endpoint)), F.lit(" | "), _text_or_none(F.col(duration)), F.lit("ms"))


def error_alerts(logs: DataFrame) -> DataFrame:
    """One alert line per failed request."""
    return logs.filter(is_error()).select("log_id", alert_line().alias("alert"))


def error_stats(logs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: error count, mean error duration and the slowest error's endpoint.

    Groups without errors are kept with 0 errors.  The slowest endpoint is ``max_by`` over
    (duration, -log_id), so the smallest log_id wins ties; rows without a duration never win.
    One aggregation, fully partial: a hot key costs one row per map task in the shuffle.
    """
    err = is_error()
    timed_err = err & F.col("duration_ms").isNotNull()
    order = F.when(timed_err, F.struct(F.col("duration_ms"), (-F.col("log_id")).alias("neg_id")))
    return logs.groupBy(*keys).agg(
        F.count_if(err).alias("errors"),
        F.avg(F.when(err, F.col("duration_ms"))).alias("mean_duration_ms"),
        F.max_by(F.when(timed_err, F.col("endpoint")), order).alias("slowest_endpoint"),
    )


REPORT_HEADER = "=== REPORTE DE ANALISIS DE LOGS ===\n\nALERTAS:\n"


def error_report(logs: DataFrame, key: str) -> DataFrame:
    """One rendered report per key value with at least one error.

    Alerts are joined in log_id order with an ordered ``listagg``; statistics follow.
    """
    stats = error_stats(logs, [key]).filter(F.col("errors") > 0)
    alerts = logs.filter(is_error()).groupBy(key).agg(
        F.expr("listagg(alert, '\\n') WITHIN GROUP (ORDER BY log_id)").alias("alerts"))
    # Two decimals rounded half-to-even on the double's exact value (as Python prints it);
    # the pattern has no grouping, and a missing mean prints as None.
    mean_text = F.coalesce(F.expr("format_number(mean_duration_ms, '0.00')"), F.lit("None"))
    report = F.concat(
        F.lit(REPORT_HEADER), F.col("alerts"),
        F.lit("\n\nESTADISTICAS:\nTotal de errores: "), F.col("errors").cast("string"),
        F.lit("\nDuracion promedio: "), mean_text,
        F.lit("\nEndpoint mas lento: "), _text_or_none(F.col("slowest_endpoint")), F.lit("\n"))
    return stats.join(alerts, key).select(key, report.alias("report"))
