"""Model-output validation and evaluation jobs over recorded replies, runs and check specs.

Runs logged twice are one run (identical copies), so runs are de-duplicated on run_id first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import trim_unicode
from quarry.operators.evaluation import (
    attempt_seconds,
    check_grounding,
    cut_attempt_errors,
    extract_answers,
    grade_outputs,
    latest_per,
    normalize_answers,
    normalize_verdicts,
    resolve_status,
    summarize_runs,
    throughput_by_model,
    token_throughput,
)
from quarry.session import work_root
from quarry.sources.sinks import append_json_lines, write_parquet
from quarry.sources.tables import read_table

REPLY_COLUMNS = ["reply_id", "run_id", "attempt", "role", "raw_text", "call_ok", "error"]


def _runs(spark: SparkSession, data_dir: str, cols=None) -> DataFrame:
    return read_table(spark, data_dir, "agent_runs", cols).dropDuplicates(["run_id"])


def _extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_answers(read_table(spark, data_dir, "model_replies", REPLY_COLUMNS))


def reply_answer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON object of each reply after removing reasoning blocks and fences, or its kind."""
    return _extracted(spark, data_dir).select("reply_id", "run_id", "attempt", "role", "kind", "payload")


def _executor_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_answers(_extracted(spark, data_dir).filter(F.col("role") == "executor"), "executor")


def answer_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed executor answers; failures become error answers."""
    return _executor_answers(spark, data_dir).select(
        "reply_id", "answer", "citations", "confidence", "insufficient", "call_failed", "draft")


def verdict_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACCEPT or REJECT per judge reply; acceptance of an insufficient answer is forced to REJECT."""
    extracted = _extracted(spark, data_dir)
    answers = normalize_answers(extracted.filter(F.col("role") == "executor"), "executor")
    return normalize_verdicts(extracted.filter(F.col("role") == "judge"), answers)


def run_status_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's final status from its attempts and evidence, against the logged status."""
    return resolve_status(_runs(spark, data_dir, ["run_id", "task", "status", "plan", "attempts", "evidence_meta"]))


RUN_STATUS_RESOLVE_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM agent_runs),
a AS (SELECT run_id,
             list_filter(list_transform(attempts, lambda x, i: {'n': x.attempt, 'ok': x.accepted, 'pos': i}),
                         lambda y: COALESCE(y.ok, false)) AS acc
      FROM r),
s AS (SELECT r.run_id, r.status,
        CASE WHEN trim(COALESCE(task, '')) = '' THEN 'INCONCLUSIVE'
             WHEN COALESCE(plan.needs_web, false) AND (evidence_meta.sources IS NULL OR len(evidence_meta.sources) = 0) THEN 'INCONCLUSIVE'
             WHEN len(a.acc) > 0 THEN 'ACCEPTED' ELSE 'ESCALATED' END AS resolved_status,
        CAST(COALESCE(a.acc[1].n, a.acc[1].pos) AS INTEGER) AS accepted_attempt
      FROM r JOIN a USING (run_id))
SELECT run_id, resolved_status, accepted_attempt, status AS logged_status, status = resolved_status AS agrees FROM s
"""


def _graded(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = _runs(spark, data_dir, ["run_id", "check_id", "status", "final_output", "attempts", "evidence_meta"])
    checks = read_table(spark, data_dir, "eval_tasks")
    return grade_outputs(runs, checks.drop("task"))


def run_output_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each graded run checked against its task's specification."""
    return _graded(spark, data_dir)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded runs per task kind: passed, accepted, rejected, retried and attempt seconds."""
    graded = _graded(spark, data_dir)
    runs = _runs(spark, data_dir, ["run_id", "status", "attempts"]).select(
        "run_id", "status", attempt_seconds(F.col("attempts")).alias("seconds"))
    kinds = read_table(spark, data_dir, "eval_tasks", ["check_id", "kind"])
    rows = graded.join(runs, "run_id").join(kinds, "check_id")
    return summarize_runs(rows, ["kind"]).select(
        "kind", "runs", "passed", "accepted", "rejected", "retried", "total_seconds", "mean_seconds")


def model_token_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt and generation tokens per second per recorded call that generated tokens."""
    return token_throughput(read_table(spark, data_dir, "model_replies"))


MODEL_TOKEN_THROUGHPUT_SQL = """
SELECT reply_id, model, eval_count / (eval_duration / 1e9) AS gen_tps,
       CASE WHEN prompt_eval_count IS NOT NULL AND prompt_eval_duration IS NOT NULL AND prompt_eval_duration <> 0
            THEN prompt_eval_count / (prompt_eval_duration / 1e9) END AS prompt_tps,
       total_duration / 1e9 AS total_s
FROM model_replies WHERE eval_count > 0 AND eval_duration > 0
"""


def model_throughput_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation throughput per model over calls that generated tokens."""
    return throughput_by_model(read_table(spark, data_dir, "model_replies",
                                          ["model", "eval_count", "eval_duration"]))


MODEL_THROUGHPUT_BY_MODEL_SQL = """
SELECT model, COUNT(*) AS calls, SUM(eval_count) AS tokens, SUM(eval_duration / 1e9) AS seconds,
       SUM(eval_count) / SUM(eval_duration / 1e9) AS gen_tps, AVG(eval_count / (eval_duration / 1e9)) AS mean_call_tps
FROM model_replies WHERE eval_count > 0 AND eval_duration > 0 GROUP BY model
"""


def eval_suite_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grade all runs of graded tasks, write per-run outcomes, and report pass counts per task.

    Outcomes (id, kind, passed, status, attempts, n_sources, failed checks, timestamp) and the
    per-task summary are written below ``out_dir`` (default: the job's folder under the
    checkpoint folder).
    """
    out_dir = out_dir or work_root(spark, "eval_suite_report", data_dir)
    graded = _graded(spark, data_dir)
    tasks = read_table(spark, data_dir, "eval_tasks", ["check_id", "kind"])
    runs = _runs(spark, data_dir, ["run_id", "status", "ts"])
    outcomes = graded.join(runs, "run_id").join(tasks, "check_id").select(
        F.col("check_id").alias("id"), "run_id", "kind", "passed", "status", "attempts", "n_sources",
        "failed_checks", F.timestamp_seconds(F.col("ts")).alias("timestamp"))
    write_parquet(outcomes, f"{out_dir}/outcomes")
    written = spark.read.parquet(f"{out_dir}/outcomes")
    per_task = written.groupBy(F.col("id").alias("check_id")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("passed").alias("passed"))
    report = tasks.join(per_task, "check_id", "left").select(
        "check_id", "kind", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce("passed", F.lit(0)).cast("bigint").alias("passed"),
        F.when(F.col("runs") > 0, F.col("passed") / F.col("runs")).alias("pass_rate"))
    write_parquet(report, f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def run_attempts_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per recorded attempt, errors cut to 1,000 characters."""
    runs = _runs(spark, data_dir, ["run_id", "attempts"])
    exploded = runs.select("run_id", F.posexplode("attempts").alias("_pos", "a"))
    return exploded.select(
        "run_id", (F.col("_pos") + 1).cast("int").alias("attempt_pos"), "a.attempt", "a.verdict", "a.accepted",
        "a.t_executor_s", "a.t_supervisor_s", F.substring("a.errors", 1, 1000).alias("errors"))


RUN_ATTEMPTS_FLATTEN_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) run_id, attempts FROM agent_runs),
e AS (SELECT run_id, unnest(attempts) AS a, generate_subscripts(attempts, 1) AS p FROM r)
SELECT run_id, CAST(p AS INTEGER) AS attempt_pos, a.attempt, a.verdict, a.accepted, a.t_executor_s, a.t_supervisor_s,
       substr(a.errors, 1, 1000) AS errors
FROM e
"""


def run_sources_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per recorded evidence source of each run."""
    runs = _runs(spark, data_dir, ["run_id", "evidence_meta"])
    exploded = runs.select("run_id", F.posexplode("evidence_meta.sources").alias("_pos", "s"))
    return exploded.select("run_id", (F.col("_pos") + 1).cast("int").alias("source_pos"),
                           "s.url", "s.domain", "s.trust", "s.fetched", "s.error")


RUN_SOURCES_FLATTEN_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) run_id, evidence_meta.sources AS sources FROM agent_runs),
e AS (SELECT run_id, unnest(sources) AS s, generate_subscripts(sources, 1) AS p FROM r WHERE sources IS NOT NULL)
SELECT run_id, CAST(p AS INTEGER) AS source_pos, s.url, s.domain, s.trust, s.fetched, s.error FROM e
"""


def run_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = _runs(spark, data_dir, ["run_id", "ts", "iso", "task", "status", "final_output", "attempts"])
    return runs.select("run_id", "ts", "iso", "task", "status",
                       F.substring("final_output", 1, 2000).alias("final_output"),
                       cut_attempt_errors(F.col("attempts")).alias("attempts"))


def run_log_export(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append run records to the nested JSON Lines run log; runs already there are skipped."""
    log_dir = log_dir or f"{work_root(spark, 'run_log_export', data_dir)}/run_log"
    records = run_log_records(spark, data_dir)
    append_json_lines(records, log_dir, ["run_id"])
    return records


RUN_LOG_EXPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM agent_runs)
SELECT run_id, ts, iso, task, status, substr(final_output, 1, 2000) AS final_output,
       list_transform(attempts, lambda a: {'attempt': a.attempt, 'verdict': a.verdict, 'accepted': a.accepted,
                                      't_executor_s': a.t_executor_s, 't_supervisor_s': a.t_supervisor_s,
                                      'errors': substr(a.errors, 1, 1000)}) AS attempts
FROM r
"""


YEAR_PATTERN = r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])"


def answer_grounding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grounding of each run's last executor answer and of each recorded exact answer.

    A run's answer is exact when its plan kind is ``exact`` or its task names a year.  Its evidence is
    the whole text of the run's sources with their dates, and it must fit every category that the task names; a task that
    names several has a row for each.
    """
    from quarry.plans.evidence import sources_with_text

    categories = read_table(spark, data_dir, "category_terms")
    task = F.lower(F.coalesce("task", F.lit("")))
    year = F.regexp_extract(task, YEAR_PATTERN, 1)
    year = F.when(year != "", year)
    named = categories.select("category", F.explode("terms").alias("_term")).where("_term <> ''")
    runs = _runs(spark, data_dir, ["run_id", "task", "plan"])
    asked = runs.select("run_id", task.alias("_task")).join(named, F.contains(F.col("_task"), F.lower("_term"))).select("run_id", "category").distinct()
    latest = latest_per(_executor_answers(spark, data_dir), ["run_id"], ["attempt", "reply_id"])
    exact = F.coalesce(F.col("plan.kind") == "exact", F.lit(False)) | year.isNotNull()
    answers = latest.join(runs, "run_id").join(asked, "run_id", "left").select(
        F.col("run_id").alias("answer_id"), "reply_id", exact.alias("exact"), year.alias("year"), "category", "answer", "citations", "insufficient")
    sources = (sources_with_text(spark, data_dir, max_chars=None).withColumnRenamed("run_id", "answer_id")
               .withColumn("text", F.concat_ws("\n", "published", "text")))
    of_runs = (check_grounding(answers, sources, categories).join(answers.select("answer_id", "reply_id").distinct(), "answer_id")
               .withColumnRenamed("answer_id", "run_id"))

    recorded = read_table(spark, data_dir, "exact_answers").dropDuplicates(["answer_id"]).withColumn("exact", F.lit(True))
    of_recorded = check_grounding(recorded, read_table(spark, data_dir, "answer_evidence"), categories)
    return of_runs.unionByName(of_recorded, allowMissingColumns=True)


def judge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often runs that the judge accepted, and those that it didn't, pass the checks, per kind of task."""
    accepted = F.coalesce(F.exists("attempts", lambda a: F.coalesce(a["accepted"], F.lit(False))), F.lit(False))
    runs = _runs(spark, data_dir, ["run_id", "attempts"]).select("run_id", accepted.alias("accepted"))
    kinds = read_table(spark, data_dir, "eval_tasks", ["check_id", "kind"])
    cells = _graded(spark, data_dir).join(runs, "run_id").join(kinds, "check_id").groupBy("kind", "accepted", "passed").agg(F.count(F.lit(1)).alias("runs"))
    return cells.withColumn("share", F.col("runs") / F.sum("runs").over(Window.partitionBy("kind", "accepted")))
