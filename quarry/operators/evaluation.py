"""Validation and grading of recorded model outputs and agent runs, as table operations.

No operator calls a model: inputs are recorded replies, runs and check specifications.  Text
clean-up, array checks and aggregations are JVM expressions; only strict JSON parsing and JSON
equality use the Arrow-batched helpers in ``quarry.functions.json_text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import trim_unicode
from quarry.functions.json_text import answer_fields, output_json_checks, reply_object, verdict_value

THINK_BLOCK = r"(?s)<think>.*?</think>"
CODE_FENCE = r"```\p{L}*"
PLAIN_CONFIDENCE = 0.2
INSUFFICIENT_PREFIX = "INSUFFICIENT_EVIDENCE: "


def extract_answers(replies: DataFrame) -> DataFrame:
    """Add ``kind`` (failed, empty, json, plain) and ``payload`` to each reply.

    Reasoning blocks and code fences are removed and the text trimmed before the JSON search.
    """
    cleaned = F.regexp_replace(F.regexp_replace(F.col("raw_text"), THINK_BLOCK, ""), CODE_FENCE, "")
    usable = F.when(F.col("call_ok") & F.col("raw_text").isNotNull(), trim_unicode(cleaned))
    return replies.withColumn("_obj", reply_object(usable)).select(
        *replies.columns, F.col("_obj.kind").alias("kind"), F.col("_obj.payload").alias("payload"))


def normalize_answers(extracted: DataFrame, role: str = "executor") -> DataFrame:
    """Typed answers: text, citations, confidence, insufficiency and the draft text."""
    fields = extracted.withColumn("_f", answer_fields(F.when(F.col("kind") == "json", F.col("payload"))))
    plain = F.col("kind") == "plain"
    ok = plain | ((F.col("kind") == "json") & F.col("_f.has_answer"))
    failure = F.concat(F.lit(f"ERROR: {role} failed: "), F.coalesce(F.col("error"), F.lit("model did not return JSON")))
    answer = F.when(plain, trim_unicode("payload")).when(ok, F.col("_f.answer")).otherwise(failure)
    citations = F.when(plain | ~ok, F.array().cast("array<string>")).otherwise(F.col("_f.citations"))
    confidence = F.when(plain, F.lit(PLAIN_CONFIDENCE)).when(ok, F.col("_f.confidence")).otherwise(F.lit(0.0))
    insufficient = F.when(plain, F.lit(False)).when(ok, F.col("_f.insufficient")).otherwise(F.lit(True))
    out = fields.select(*extracted.columns, answer.alias("answer"), citations.alias("citations"),
                        confidence.cast("double").alias("confidence"), insufficient.alias("insufficient"),
                        (~ok).alias("call_failed"), F.col("_f.object_json").alias("_object_json"))
    base = F.when(F.col("answer") == "", F.col("_object_json")).otherwise(F.col("answer"))
    draft = F.when(F.col("insufficient") & ~F.upper(base).startswith("INSUFFICIENT_EVIDENCE"),
                   F.concat(F.lit(INSUFFICIENT_PREFIX), base)).otherwise(base)
    return out.withColumn("draft", draft).drop("_object_json")


TEXT_VERDICT = r"(?im)^[ \t]*VERDICT:[ \t]*(ACCEPT|REJECT)[ \t]*$"


def normalize_verdicts(extracted: DataFrame, answers: DataFrame) -> DataFrame:
    """ACCEPT or REJECT per judge reply, with the form it came in and whether it was forced.

    A JSON ``verdict`` wins; else the last ``VERDICT: ...`` line outside reasoning blocks; else REJECT.  An
    ACCEPT of an insufficient executor answer (same run and attempt) becomes a forced REJECT.
    """
    value = verdict_value(F.when(F.col("kind") == "json", F.col("payload")))
    raw = F.upper(trim_unicode(F.col("_v")))
    said = F.regexp_replace(F.coalesce(F.col("raw_text"), F.lit("")), THINK_BLOCK, "")
    lines = F.regexp_extract_all(said, F.lit(TEXT_VERDICT), 1)
    last_line = F.upper(F.try_element_at(F.col("_lines"), F.lit(-1)))
    with_v = extracted.withColumn("_v", value).withColumn("_lines", lines)
    verdict = (F.when(F.col("_v").isNotNull(), F.when(raw.isin("ACCEPT", "REJECT"), raw).otherwise("REJECT"))
               .when(F.size("_lines") > 0, last_line).otherwise("REJECT"))
    form = F.when(F.col("_v").isNotNull(), "json").when(F.size("_lines") > 0, "text").otherwise("failed")
    judged = with_v.select("reply_id", "run_id", "attempt", verdict.alias("_verdict"), form.alias("form"))
    latest = answers.groupBy("run_id", "attempt").agg(F.max_by("insufficient", "reply_id").alias("_insufficient"))
    joined = judged.join(latest, ["run_id", "attempt"], "left")
    forced = (F.col("_verdict") == "ACCEPT") & F.coalesce(F.col("_insufficient"), F.lit(False))
    return joined.select("reply_id", "run_id", "attempt",
                         F.when(forced, "REJECT").otherwise(F.col("_verdict")).alias("verdict"), "form",
                         forced.alias("forced"))


def resolve_status(runs: DataFrame) -> DataFrame:
    """Final status of each run from its attempts and evidence, compared with the logged one."""
    indexed = F.transform("attempts", lambda a, i: F.struct(a["attempt"].alias("n"), a["accepted"].alias("ok"),
                                                            (i + 1).alias("pos")))
    accepted = F.filter(indexed, lambda a: F.coalesce(a["ok"], F.lit(False)))
    first = F.try_element_at(accepted, F.lit(1))
    sources = F.col("evidence_meta.sources")
    no_sources = sources.isNull() | (F.size(sources) == 0)
    status = (F.when(trim_unicode(F.coalesce(F.col("task"), F.lit(""))) == "", "INCONCLUSIVE")
              .when(F.coalesce(F.col("plan.needs_web"), F.lit(False)) & no_sources, "INCONCLUSIVE")
              .when(F.size(accepted) > 0, "ACCEPTED").otherwise("ESCALATED"))
    return runs.select(
        "run_id", status.alias("resolved_status"),
        F.coalesce(first["n"], first["pos"]).cast("int").alias("accepted_attempt"),
        F.col("status").alias("logged_status"), (F.col("status") == status).alias("agrees"))


CHECK_ORDER = ("status_in", "json_parses", "json_equals", "must_include_any", "must_include_all",
               "must_not_include", "min_sources")


def grade_outputs(runs: DataFrame, checks: DataFrame) -> DataFrame:
    """Apply each run's check specification; NULL checks are not applied.

    Substring checks compare lower-cased text.  Returns the failed check names in a fixed order
    and a pass flag, with the number of sources and attempts.
    """
    joined = runs.join(checks, "check_id")
    out = F.coalesce(F.col("final_output"), F.lit(""))
    lower = F.lower(out)
    json_needed = F.coalesce(F.col("json_parses"), F.lit(False)) | F.col("json_equals").isNotNull()
    js = output_json_checks(F.when(json_needed, out), F.col("json_equals"))
    graded = joined.withColumn("_js", js)
    n_sources = F.coalesce(F.size(F.col("evidence_meta.sources")), F.lit(0))
    n_sources = F.when(F.col("evidence_meta.sources").isNull(), F.lit(0)).otherwise(n_sources)

    def has(o: Column) -> Column:
        return F.contains(lower, F.lower(o))

    fails = {
        "status_in": F.col("status_in").isNotNull() & ~F.coalesce(F.array_contains("status_in", F.col("status")), F.lit(False)),
        "json_parses": json_needed & ~F.col("_js.parses"),
        "json_equals": F.col("json_equals").isNotNull() & F.col("_js.parses") & ~F.coalesce(F.col("_js.equals"), F.lit(False)),
        "must_include_any": F.col("must_include_any").isNotNull() & ~F.exists("must_include_any", has),
        "must_include_all": F.col("must_include_all").isNotNull() & ~F.forall("must_include_all", has),
        "must_not_include": F.col("must_not_include").isNotNull() & F.exists("must_not_include", has),
        "min_sources": F.col("min_sources").isNotNull() & (n_sources < F.col("min_sources")),
    }
    failed = F.array_compact(F.array(*[F.when(F.coalesce(fails[c], F.lit(False)), F.lit(c)) for c in CHECK_ORDER]))
    return graded.select("run_id", "check_id", (F.size(failed) == 0).alias("passed"), failed.alias("failed_checks"),
                         n_sources.cast("int").alias("n_sources"),
                         F.coalesce(F.size("attempts"), F.lit(0)).cast("int").alias("attempts"))


def attempt_seconds(attempts: Column) -> Column:
    """Sum over attempts of executor and supervisor seconds, NULLs as 0."""
    return F.aggregate(attempts, F.lit(0.0).cast("double"),
                       lambda acc, a: acc + F.coalesce(a["t_executor_s"], F.lit(0.0)) + F.coalesce(a["t_supervisor_s"], F.lit(0.0)))


def summarize_runs(graded: DataFrame, keys) -> DataFrame:
    """Passed, accepted, rejected and retried counts with total and mean attempt seconds."""
    return graded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("passed").alias("passed"),
        F.count_if(F.col("status") == "ACCEPTED").alias("accepted"),
        F.count_if(~F.coalesce(F.col("status") == "ACCEPTED", F.lit(False))).alias("rejected"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.sum("seconds").alias("total_seconds"),
    ).withColumn("mean_seconds", F.col("total_seconds") / F.col("runs"))


def token_throughput(calls: DataFrame) -> DataFrame:
    """Generation and prompt tokens per second per call; calls that generated nothing skip."""
    gen = calls.filter((F.col("eval_count") > 0) & (F.col("eval_duration") > 0))
    prompt_ok = F.col("prompt_eval_count").isNotNull() & F.col("prompt_eval_duration").isNotNull() & (
        F.col("prompt_eval_duration") != 0)
    return gen.select(
        "reply_id", "model",
        (F.col("eval_count") / (F.col("eval_duration") / F.lit(1e9))).alias("gen_tps"),
        F.when(prompt_ok, F.col("prompt_eval_count") / (F.col("prompt_eval_duration") / F.lit(1e9))).alias("prompt_tps"),
        (F.col("total_duration") / F.lit(1e9)).alias("total_s"))


def throughput_by_model(calls: DataFrame) -> DataFrame:
    gen = calls.filter((F.col("eval_count") > 0) & (F.col("eval_duration") > 0))
    per_call = F.col("eval_count") / (F.col("eval_duration") / F.lit(1e9))
    out = gen.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("eval_count").alias("tokens"),
        F.sum(F.col("eval_duration") / F.lit(1e9)).alias("seconds"), F.avg(per_call).alias("mean_call_tps"))
    return out.select("model", "calls", "tokens", "seconds", (F.col("tokens") / F.col("seconds")).alias("gen_tps"),
                      "mean_call_tps")


def cut_attempt_errors(attempts: Column, max_chars: int = 1000) -> Column:
    return F.transform(attempts, lambda a: a.withField("errors", F.substring(a["errors"], 1, max_chars)))


def latest_per(df: DataFrame, keys, order) -> DataFrame:
    """The row with the greatest ``order`` per key (one row per key)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def check_grounding(answers: DataFrame, blocks: DataFrame, categories: DataFrame) -> DataFrame:
    """Each grounding rule per answer, the names of the failed rules, and a grounded flag.

    ``answers`` has answer_id, exact, year, category, answer, citations, insufficient; ``blocks`` the
    evidence shown for each answer_id (url, title, text); ``categories`` the terms that name a category
    and the markers of texts about another one.  An exact answer must be sufficient, not blank and cite
    evidence.  The year asked for must stand in the answer and in a block; a term of the category in
    the answer and in a block without a marker.  Case does not matter.
    """
    lowered = lambda c: F.transform(F.coalesce(c, F.array().cast("array<string>")), lambda t: F.lower(t))
    any_in = lambda text, needles: F.exists(needles, lambda t: F.coalesce(F.contains(text, t) & (t != ""), F.lit(False)))
    named = categories.select("category", lowered(F.col("terms")).alias("_terms"), lowered(F.col("markers")).alias("_markers"))
    asked = (answers.join(named, "category", "left").withColumn("_terms", lowered(F.col("_terms")))
             .withColumn("_answer", F.lower(F.coalesce("answer", F.lit("")))))
    block = F.lower(F.concat_ws("\n", "title", "url", "text"))
    found = (blocks.select("answer_id", block.alias("_block")).join(asked.select("answer_id", "category", "year", "_terms", "_markers"), "answer_id")
             .groupBy("answer_id", "category").agg(
                 F.max(F.contains(F.col("_block"), F.col("year"))).alias("_year"),
                 F.max(any_in(F.col("_block"), F.col("_terms")) & ~any_in(F.col("_block"), lowered(F.col("_markers")))).alias("_category"))
             .withColumnsRenamed({"answer_id": "_id", "category": "_asked"}))
    rows = asked.join(found, (F.col("answer_id") == F.col("_id")) & F.col("category").eqNullSafe(F.col("_asked")), "left")
    exact, no_year, no_terms = F.col("exact"), F.col("year").isNull(), F.size("_terms") == 0
    cited = F.exists(F.coalesce("citations", F.array().cast("array<string>")), lambda c: F.coalesce(trim_unicode(c) != "", F.lit(False)))
    checks = {
        "answer_present": ~exact | (~F.coalesce("insufficient", F.lit(False)) & (trim_unicode(F.col("_answer")) != "")),
        "has_citations": ~exact | cited,
        "year_in_answer": no_year | F.contains(F.col("_answer"), F.col("year")),
        "year_in_evidence": no_year | F.coalesce("_year", F.lit(False)),
        "category_in_answer": no_terms | any_in(F.col("_answer"), F.col("_terms")),
        "category_in_evidence": no_terms | F.coalesce("_category", F.lit(False)),
    }
    checks = {name: F.coalesce(c, F.lit(False)) for name, c in checks.items()}
    failed = F.array_compact(F.array(*[F.when(~c, F.lit(name)) for name, c in checks.items()]))
    return rows.select("answer_id", "exact", "year", "category", *[c.alias(n) for n, c in checks.items()],
                       failed.alias("failed_rules"), (F.size(failed) == 0).alias("grounded"))
