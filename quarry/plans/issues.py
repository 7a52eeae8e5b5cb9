"""Issue-tracker resolution study.

Every job starts from the export: the ten exported columns are read (Parquet prunes the rest),
created and resolution times are parsed leniently, and days = (resolved - created) / 86400 s.
A row is *resolved* when days >= 0.  Project is ``project_name`` and priority ``priority_name``,
both compared exactly; rows with a NULL grouping value are left out of that grouping.
Medians and quartiles are exact with linear interpolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import days_since, fold_accents, parse_instant
from quarry.operators.durations import (
    CORE_PRIORITIES,
    approx_quartiles_by,
    duration_counts,
    largest_group,
    medians_by,
    profile,
    medians_of_counts,
    quartiles_by,
    valid_durations,
    with_duration,
)
from quarry.session import work_root
from quarry.sources.sinks import write_csv, write_parquet
from quarry.sources.tables import read_table

EXPORT_COLUMNS = [
    "issue_key", "created", "resolutiondate", "priority_name", "status_name", "status_category_name",
    "resolution_name", "issuetype_name", "project_key", "project_name",
]
RELIABLE_MIN_ROWS = 30


def issue_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with parsed times and days; one row per exported row (repeats kept)."""
    export = read_table(spark, data_dir, "issues", EXPORT_COLUMNS)
    timed = with_duration(export, "created", "resolutiondate")
    return timed.select(
        "issue_key", F.col("project_name").alias("project"), F.col("priority_name").alias("priority"),
        "created_at", "resolved_at", "days")


def _resolved(spark, data_dir) -> DataFrame:
    return valid_durations(issue_frame(spark, data_dir))


def _core_resolved(spark, data_dir) -> DataFrame:
    r = _resolved(spark, data_dir)
    return r.filter(F.col("project").isNotNull() & F.col("priority").isin(*CORE_PRIORITIES))


# DuckDB statement of the parsed export, shared by the oracle statements below.
_PARSED_SQL = """
WITH parsed AS (
  SELECT issue_key, project_name AS project, priority_name AS priority,
         try_strptime(created, '%Y-%m-%dT%H:%M:%S.%g%z') AS created_at,
         try_strptime(resolutiondate, '%Y-%m-%dT%H:%M:%S.%g%z') AS resolved_at
  FROM issues),
timed AS (
  SELECT *, (epoch_us(resolved_at) - epoch_us(created_at)) / 86400000000.0 AS days FROM parsed),
resolved AS (SELECT * FROM timed WHERE days >= 0),
core AS (SELECT * FROM resolved WHERE project IS NOT NULL
         AND priority IN ('Blocker', 'Critical', 'Major', 'Minor'))
"""


def issue_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed times and fractional resolution days per exported row."""
    return issue_frame(spark, data_dir)


ISSUE_DURATIONS_SQL = _PARSED_SQL + """
SELECT issue_key, project, priority, created_at, resolved_at, days FROM timed
"""


def issue_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of days over all parsed rows, negatives included."""
    p = profile(issue_frame(spark, data_dir), "days")
    return p.select("row_count", "value_count", F.col("mean").alias("mean_days"), F.col("std").alias("std_days"),
                    F.col("min").alias("min_days"), F.col("q1").alias("q1_days"),
                    F.col("median").alias("median_days"), F.col("q3").alias("q3_days"),
                    F.col("max").alias("max_days"))


ISSUE_DURATION_PROFILE_SQL = _PARSED_SQL + """
SELECT COUNT(*) AS row_count, COUNT(days) AS value_count, AVG(days) AS mean_days,
       STDDEV_SAMP(days) AS std_days, MIN(days) AS min_days,
       quantile_cont(days, 0.25) AS q1_days, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.75) AS q3_days, MAX(days) AS max_days
FROM timed
"""


def issue_valid_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept (days >= 0), negative, and unresolved or unparseable."""
    return duration_counts(issue_frame(spark, data_dir)).select("total_rows", "kept", "negative", "unresolved")


ISSUE_VALID_DURATIONS_SQL = _PARSED_SQL + """
SELECT COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE days >= 0) AS kept,
       COUNT(*) FILTER (WHERE days < 0) AS negative, COUNT(*) FILTER (WHERE days IS NULL) AS unresolved
FROM timed
"""


def issue_priority_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved issues per exported priority spelling, most frequent first."""
    r = _resolved(spark, data_dir).filter(F.col("priority").isNotNull())
    return r.groupBy("priority").agg(F.count(F.lit(1)).alias("issues")).orderBy(
        F.col("issues").desc(), F.col("priority").asc())


ISSUE_PRIORITY_FREQUENCIES_SQL = _PARSED_SQL + """
SELECT priority, COUNT(*) AS issues FROM resolved WHERE priority IS NOT NULL GROUP BY priority
"""


def issue_top_projects(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k projects by resolved core-priority issues (planned as a top-k, no global sort)."""
    from pyspark.sql import Window

    counts = _core_resolved(spark, data_dir).groupBy("project").agg(F.count(F.lit(1)).alias("issues"))
    order = [F.col("issues").desc(), F.col("project").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "project", "issues")


ISSUE_TOP_PROJECTS_SQL = _PARSED_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, project) AS INTEGER) AS rank_no, project, COUNT(*) AS issues
FROM core GROUP BY project ORDER BY COUNT(*) DESC, project LIMIT 10
"""


def issue_priorities_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct priority spellings used by each project among resolved issues."""
    r = _resolved(spark, data_dir).filter(F.col("project").isNotNull())
    return r.groupBy("project").agg(F.sort_array(F.collect_set("priority")).alias("priorities"))


ISSUE_PRIORITIES_PER_PROJECT_SQL = _PARSED_SQL + """
SELECT project, COALESCE(list_sort(list_distinct(list(priority) FILTER (WHERE priority IS NOT NULL))), []) AS priorities
FROM resolved WHERE project IS NOT NULL GROUP BY project
"""


def issue_priority_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of projects using each core priority among resolved issues (zero if none)."""
    r = _resolved(spark, data_dir).filter(F.col("project").isNotNull() & F.col("priority").isin(*CORE_PRIORITIES))
    pairs = r.select("priority", "project").distinct()
    used = pairs.groupBy("priority").agg(F.count(F.lit(1)).alias("projects"))
    core = spark.createDataFrame([(p,) for p in CORE_PRIORITIES], "priority string")
    return core.join(used, "priority", "left").select(
        "priority", F.coalesce("projects", F.lit(0)).cast("bigint").alias("projects"))


ISSUE_PRIORITY_COVERAGE_SQL = _PARSED_SQL + """
SELECT c.p AS priority, COUNT(DISTINCT r.project) AS projects
FROM (VALUES ('Blocker'), ('Critical'), ('Major'), ('Minor')) c(p)
LEFT JOIN resolved r ON r.priority = c.p AND r.project IS NOT NULL
GROUP BY c.p
"""


def issue_median_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days and count per priority spelling among resolved issues, flagged if core."""
    r = _resolved(spark, data_dir).filter(F.col("priority").isNotNull())
    m = medians_by(r, ["priority"], "days")
    return m.select("priority", "median_days", "issues", F.col("priority").isin(*CORE_PRIORITIES).alias("is_core"))


ISSUE_MEDIAN_BY_PRIORITY_SQL = _PARSED_SQL + """
SELECT priority, quantile_cont(days, 0.5) AS median_days, COUNT(*) AS issues,
       priority IN ('Blocker', 'Critical', 'Major', 'Minor') AS is_core
FROM resolved WHERE priority IS NOT NULL GROUP BY priority
"""


def issue_reliable_medians(spark: SparkSession, data_dir: str, min_rows: int = RELIABLE_MIN_ROWS) -> DataFrame:
    """Median days and count per (project, core priority) cell with at least min_rows issues."""
    m = medians_by(_core_resolved(spark, data_dir), ["project", "priority"], "days", min_rows=min_rows)
    return m.select("project", "priority", "median_days", "issues")


ISSUE_RELIABLE_MEDIANS_SQL = _PARSED_SQL + """
SELECT project, priority, quantile_cont(days, 0.5) AS median_days, COUNT(*) AS issues
FROM core GROUP BY project, priority HAVING COUNT(*) >= 30
"""


def priority_matrix(reliable: DataFrame) -> DataFrame:
    """Pivot reliable medians to one row per project and one column per core priority."""
    wide = reliable.groupBy("project").pivot("priority", list(CORE_PRIORITIES)).agg(F.first("median_days"))
    return wide.select("project", *[F.col(p).alias(f"{p.lower()}_days") for p in CORE_PRIORITIES])


def issue_priority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project x core-priority matrix of reliable medians; thin cells are NULL."""
    return priority_matrix(issue_reliable_medians(spark, data_dir))


ISSUE_PRIORITY_MATRIX_SQL = _PARSED_SQL + """
, cells AS (SELECT project, priority, quantile_cont(days, 0.5) AS m
            FROM core GROUP BY project, priority HAVING COUNT(*) >= 30)
SELECT project,
       MAX(m) FILTER (WHERE priority = 'Blocker') AS blocker_days,
       MAX(m) FILTER (WHERE priority = 'Critical') AS critical_days,
       MAX(m) FILTER (WHERE priority = 'Major') AS major_days,
       MAX(m) FILTER (WHERE priority = 'Minor') AS minor_days
FROM cells GROUP BY project
"""


def issue_paired_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of projects with both reliable medians where Major resolves strictly faster."""
    m = issue_priority_matrix(spark, data_dir)
    paired = m.filter(F.col("major_days").isNotNull() & F.col("minor_days").isNotNull())
    out = paired.agg(F.count(F.lit(1)).alias("paired_projects"),
                     F.count_if(F.col("major_days") < F.col("minor_days")).alias("major_faster"))
    return out.withColumn("share", F.when(F.col("paired_projects") > 0,
                                          F.col("major_faster") / F.col("paired_projects")))


ISSUE_PAIRED_WIN_RATE_SQL = _PARSED_SQL + """
, cells AS (SELECT project, priority, quantile_cont(days, 0.5) AS m
            FROM core GROUP BY project, priority HAVING COUNT(*) >= 30),
wide AS (SELECT project, MAX(m) FILTER (WHERE priority = 'Major') AS ma,
                MAX(m) FILTER (WHERE priority = 'Minor') AS mi FROM cells GROUP BY project)
SELECT COUNT(*) AS paired_projects, COUNT(*) FILTER (WHERE ma < mi) AS major_faster,
       CASE WHEN COUNT(*) > 0 THEN (COUNT(*) FILTER (WHERE ma < mi)) / COUNT(*) END AS share
FROM wide WHERE ma IS NOT NULL AND mi IS NOT NULL
"""


def _largest_project_rows(spark, data_dir) -> DataFrame:
    core = _core_resolved(spark, data_dir)
    top = largest_group(core, "project")
    # top has exactly one row, so broadcasting it is bounded.
    return core.join(F.broadcast(top), "project", "left_semi")


def largest_project_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per core priority of the largest project: count, mean and exact quartiles, in one pass."""
    rows = _largest_project_rows(spark, data_dir)
    keys = ["project", "priority"]
    moments = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("issues"), F.avg("days").alias("mean_days"))
    return moments.join(quartiles_by(rows, keys, "days"), keys, "left")


def issue_priority_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, mean and count of days per core priority within the largest project."""
    return largest_project_stats(spark, data_dir).select("project", "priority", "median_days", "mean_days", "issues")


_LARGEST_SQL = """
, top AS (SELECT project FROM core GROUP BY project ORDER BY COUNT(*) DESC, project LIMIT 1),
big AS (SELECT * FROM core WHERE project IN (SELECT project FROM top))
"""

ISSUE_PRIORITY_LADDER_SQL = _PARSED_SQL + _LARGEST_SQL + """
SELECT project, priority, quantile_cont(days, 0.5) AS median_days, AVG(days) AS mean_days, COUNT(*) AS issues
FROM big GROUP BY project, priority
"""


def issue_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1, median, Q3 and IQR of days per core priority within the largest project."""
    return largest_project_stats(spark, data_dir).select("project", "priority", "q1", "median_days", "q3", "iqr")


ISSUE_QUARTILES_SQL = _PARSED_SQL + _LARGEST_SQL + """
SELECT project, priority, quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.75) AS q3, quantile_cont(days, 0.75) - quantile_cont(days, 0.25) AS iqr
FROM big GROUP BY project, priority
"""


def issue_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles for every (project, core priority) cell, from bounded sketches."""
    return approx_quartiles_by(_core_resolved(spark, data_dir), ["project", "priority"], "days")


def issue_project_search(spark: SparkSession, data_dir: str, term: str = "nandu") -> DataFrame:
    """Issues whose project name contains ``term``, ignoring case and accents."""
    issues = read_table(spark, data_dir, "issues", ["issue_key", "project_name"])
    hit = F.contains(fold_accents("project_name"), fold_accents(F.lit(term)))
    return issues.filter(hit).select("issue_key", F.col("project_name").alias("project"))


ISSUE_PROJECT_SEARCH_SQL = """
SELECT issue_key, project_name AS project FROM issues
WHERE contains(lower(replace(strip_accents(project_name), 'ß', 'ss')), 'nandu')
"""


def issue_resolution_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole study: reliable project x priority medians, with the result tables exported.

    Writes, below ``out_dir`` (default: this job's folder under the session checkpoint folder),
    the project x priority median matrix and the largest project's ladder and quartiles as CSV,
    and returns the reliable medians.
    """
    out_dir = out_dir or work_root(spark, "issue_resolution_study", data_dir)
    # The medians are written once and read back, so the exports below reuse them instead of
    # recomputing the sort-based quantiles.
    write_parquet(issue_reliable_medians(spark, data_dir), f"{out_dir}/reliable_medians")
    reliable = spark.read.parquet(f"{out_dir}/reliable_medians")
    write_csv(priority_matrix(reliable), f"{out_dir}/priority_matrix")
    write_parquet(largest_project_stats(spark, data_dir), f"{out_dir}/largest_project_stats")
    stats = spark.read.parquet(f"{out_dir}/largest_project_stats")
    write_csv(stats.select("project", "priority", "median_days", "mean_days", "issues"),
              f"{out_dir}/largest_project_ladder")
    write_csv(stats.select("project", "priority", "q1", "median_days", "q3", "iqr"),
              f"{out_dir}/largest_project_quartiles")
    return reliable


def issue_open_age(spark: SparkSession, data_dir: str, as_of: str = "2026-07-01") -> DataFrame:
    """How many whole days each project's open issues have waited up to ``as_of``."""
    issues = read_table(spark, data_dir, "issues", ["issue_key", "project_name", "created", "resolutiondate"])
    open_issues = issues.where("project_name is not null and coalesce(resolutiondate, '') = ''").dropDuplicates(["issue_key"])
    aged = open_issues.withColumn("days", days_since(parse_instant("created"), F.lit(as_of).cast("date"))).where("days >= 0")
    # One row per project and number of days; medians are taken from these counts.
    counts = aged.groupBy(F.col("project_name").alias("project"), "days").agg(F.count(F.lit(1)).alias("issues"), F.min("issue_key").alias("first_key"))
    oldest = counts.groupBy("project").agg(F.sum("issues").alias("open_issues"), F.max("days").alias("oldest_days"), F.max_by("first_key", "days").alias("oldest_issue"))
    medians = medians_of_counts(counts, "project", "days", "issues", "median_days")
    return oldest.join(medians, "project").select("project", "open_issues", "median_days", "oldest_days", "oldest_issue")


ISSUE_OPEN_AGE_SQL = """
WITH o AS (
  SELECT DISTINCT ON (issue_key) issue_key, project_name AS project,
         DATE '2026-07-01' - CAST(try_strptime(created, '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS DATE) AS days
  FROM issues WHERE COALESCE(resolutiondate, '') = '')
SELECT project, COUNT(*) AS open_issues, quantile_cont(days, 0.5) AS median_days, CAST(MAX(days) AS INTEGER) AS oldest_days,
       arg_min(issue_key, (-days, issue_key)) AS oldest_issue
FROM o WHERE days >= 0 GROUP BY project
"""


def backlog_by_month(export: DataFrame) -> DataFrame:
    """Issues opened and resolved per project and month, and those still open at the month's end.

    ``export`` has the tracker's columns as text.  Months run from a project's first issue to the
    newest issue of all projects, quiet ones included.
    """
    timed = export.dropDuplicates(["issue_key"]).withColumn("opened_at", parse_instant("created")).withColumn("closed_at", parse_instant("resolutiondate"))
    still_open = F.coalesce("resolutiondate", F.lit("")) == ""
    used = timed.where(F.col("project_name").isNotNull() & F.col("opened_at").isNotNull() & (still_open | (F.col("closed_at") >= F.col("opened_at"))))
    event = lambda at, opened: F.struct(F.to_date(F.date_trunc("month", at)).alias("month"), F.lit(opened).alias("opened"), F.lit(1 - opened).alias("resolved"))
    events = used.select(F.col("project_name").alias("project"), F.explode(F.array(event("opened_at", 1), event("closed_at", 0))).alias("e"))
    flow = events.select("project", "e.*").where("month is not null").groupBy("project", "month").agg(F.sum("opened").alias("opened"), F.sum("resolved").alias("resolved"))
    newest = flow.where("opened > 0").select(F.max("month")).scalar()
    months = flow.groupBy("project").agg(F.min("month").alias("first")).select("project", F.explode(F.sequence("first", newest, F.expr("interval 1 month"))).alias("month"))
    filled = months.join(flow, ["project", "month"], "left").na.fill(0, ["opened", "resolved"])
    so_far = Window.partitionBy("project").orderBy("month")
    return filled.withColumn("open_at_end", F.sum(F.col("opened") - F.col("resolved")).over(so_far))


ISSUE_BACKLOG_BY_MONTH_SQL = """
WITH t AS (
  SELECT DISTINCT ON (issue_key) project_name AS project, try_strptime(created, '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS a,
         try_strptime(resolutiondate, '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS b, COALESCE(resolutiondate, '') = '' AS still_open
  FROM issues),
u AS (SELECT project, CAST(date_trunc('month', a) AS DATE) AS a, CAST(date_trunc('month', b) AS DATE) AS b FROM t WHERE a IS NOT NULL AND (still_open OR b >= a)),
m AS (SELECT project, CAST(unnest(generate_series(MIN(a), (SELECT MAX(a) FROM u), INTERVAL 1 MONTH)) AS DATE) AS month FROM u GROUP BY project)
SELECT project, month, (SELECT COUNT(*) FROM u WHERE u.project = m.project AND u.a = m.month) AS opened,
       (SELECT COUNT(*) FROM u WHERE u.project = m.project AND u.b = m.month) AS resolved,
       (SELECT COUNT(*) FROM u WHERE u.project = m.project AND u.a <= m.month AND (u.b IS NULL OR u.b > m.month)) AS open_at_end
FROM m
"""


def issue_survival(spark: SparkSession, data_dir: str, as_of: str = "2026-07-01") -> DataFrame:
    """Share of each core priority's issues still open after a number of days (Kaplan-Meier estimate).

    Issues still open at ``as_of`` count as at risk for as long as they have been observed.
    """
    issues = read_table(spark, data_dir, "issues", ["issue_key", "priority_name", "created", "resolutiondate"])
    once = issues.where(F.col("priority_name").isin(*CORE_PRIORITIES)).dropDuplicates(["issue_key"])
    timed = once.withColumn("opened_at", parse_instant("created")).withColumn("closed_at", parse_instant("resolutiondate"))
    until, closed_on = F.lit(as_of).cast("date"), F.to_date("closed_at")
    still_open = F.coalesce("resolutiondate", F.lit("")) == ""
    used = timed.where((F.to_date("opened_at") <= until) & (still_open | (F.col("closed_at") >= F.col("opened_at"))))
    counts = (used.select(F.col("priority_name").alias("priority"), days_since(F.col("opened_at"), F.coalesce(F.least(closed_on, until), until)).alias("days"),
                          (closed_on <= until).alias("closed"))
              .groupBy("priority", "days").agg(F.count(F.lit(1)).alias("issues"), F.count_if("closed").alias("resolved")))
    by_priority = Window.partitionBy("priority")
    at_risk = counts.withColumn("at_risk", F.sum("issues").over(by_priority.orderBy(F.desc("days")))).where("resolved > 0")
    open_share = F.product(1 - F.col("resolved") / F.col("at_risk")).over(by_priority.orderBy("days"))
    return at_risk.select("priority", "days", "at_risk", "resolved", open_share.alias("open_share"))


ISSUE_SURVIVAL_SQL = """
WITH t AS (
  SELECT DISTINCT ON (issue_key) priority_name AS priority, COALESCE(resolutiondate, '') = '' AS still_open,
         try_strptime(created, '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS a, try_strptime(resolutiondate, '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS b
  FROM issues WHERE priority_name IN ('Blocker', 'Critical', 'Major', 'Minor')),
u AS (SELECT priority, COALESCE(CAST(b AS DATE) <= DATE '2026-07-01', false) AS closed,
             CASE WHEN CAST(b AS DATE) <= DATE '2026-07-01' THEN CAST(b AS DATE) ELSE DATE '2026-07-01' END - CAST(a AS DATE) AS days
      FROM t WHERE CAST(a AS DATE) <= DATE '2026-07-01' AND (still_open OR b >= a)),
d AS (SELECT priority, days, COUNT(*) AS resolved FROM u WHERE closed GROUP BY 1, 2),
r AS (SELECT priority, days, (SELECT COUNT(*) FROM u WHERE u.priority = d.priority AND u.days >= d.days) AS at_risk, resolved FROM d)
SELECT *, product(1 - resolved / at_risk) OVER (PARTITION BY priority ORDER BY days) AS open_share FROM r
"""
