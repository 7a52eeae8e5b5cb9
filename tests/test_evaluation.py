import json
import re

import pytest

from quarry.functions.json_text import first_object, json_equal, strict_loads
from quarry.operators.evaluation import check_grounding
from quarry.plans import evaluation
from tests.oracle import check_against_sql

CASES = [
    (evaluation.run_status_resolve, evaluation.RUN_STATUS_RESOLVE_SQL),
    (evaluation.model_token_throughput, evaluation.MODEL_TOKEN_THROUGHPUT_SQL),
    (evaluation.model_throughput_by_model, evaluation.MODEL_THROUGHPUT_BY_MODEL_SQL),
    (evaluation.run_attempts_flatten, evaluation.RUN_ATTEMPTS_FLATTEN_SQL),
    (evaluation.run_sources_flatten, evaluation.RUN_SOURCES_FLATTEN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    check_against_sql(spark, request.getfixturevalue(which), query, sql, query.__name__)


# -- plain-Python replays -----------------------------------------------------------------------

def _extract(call_ok, raw):
    if not call_ok or raw is None:
        return "failed", None
    t = re.sub(r"<think>.*?</think>", "", raw, flags=re.S)
    t = re.sub(r"```[^\W\d_]*", "", t).strip()
    if not t:
        return "empty", None
    obj = first_object(t)
    return ("json", obj) if obj is not None else ("plain", t)


def _as_text(v):
    return v if isinstance(v, str) else json.dumps(v, ensure_ascii=False)


def _answer(kind, payload, error):
    if kind == "plain":
        obj = {"answer": payload, "confidence": 0.2}
    elif kind == "json":
        obj = json.loads(payload)
    else:
        obj = None
    if obj is None or "answer" not in obj:
        ans = "ERROR: executor failed: " + (error if error is not None else "model did not return JSON")
        res = (ans, [], 0.0, True, True)
        raw_json = None
    else:
        a = obj.get("answer")
        ans = ("" if a is None else _as_text(a)).strip()
        c = obj.get("citations")
        if c is None:
            cites = []
        elif isinstance(c, str):
            cites = [c.strip()] if c.strip() else []
        elif isinstance(c, list):
            cites = [s for s in (("" if x is None else _as_text(x)).strip() for x in c) if s]
        else:
            cites = [_as_text(c).strip()] if _as_text(c).strip() else []
        try:
            conf = float(obj.get("confidence"))
        except (TypeError, ValueError):
            conf = 0.0
        v = obj.get("insufficient_evidence")
        if isinstance(v, bool):
            ins = v
        elif isinstance(v, (int, float)):
            ins = bool(v)
        elif isinstance(v, str):
            ins = v.strip().lower() in {"1", "true", "yes", "y", "t"}
        else:
            ins = False
        res = (ans, cites, conf, ins, False)
        raw_json = json.dumps(obj, ensure_ascii=False)
    text = res[0] or raw_json
    if res[3] and not text.upper().startswith("INSUFFICIENT_EVIDENCE"):
        text = "INSUFFICIENT_EVIDENCE: " + text
    return res + (text,)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_extract_normalize_and_verdicts_match_replay(spark, request, which):
    data = request.getfixturevalue(which)
    replies = spark.read.parquet(f"{data}/model_replies.parquet").collect()
    want_kind = {r["reply_id"]: _extract(r["call_ok"], r["raw_text"]) for r in replies}
    got_kind = {r["reply_id"]: (r["kind"], r["payload"]) for r in evaluation.reply_answer_extract(spark, data).collect()}
    assert got_kind == want_kind

    want_ans = {r["reply_id"]: _answer(*want_kind[r["reply_id"]], r["error"]) for r in replies if r["role"] == "executor"}
    got_ans = {r["reply_id"]: (r["answer"], list(r["citations"]), r["confidence"], r["insufficient"],
                               r["call_failed"], r["draft"]) for r in evaluation.answer_normalize(spark, data).collect()}
    assert got_ans == want_ans

    latest = {}
    for r in replies:
        if r["role"] == "executor":
            k = (r["run_id"], r["attempt"])
            if k not in latest or r["reply_id"] > latest[k][0]:
                latest[k] = (r["reply_id"], want_ans[r["reply_id"]][3])
    want_v = {}
    for r in replies:
        if r["role"] != "judge":
            continue
        kind, payload = want_kind[r["reply_id"]]
        obj = json.loads(payload) if kind == "json" else None
        if isinstance(obj, dict) and "verdict" in obj:
            raw = ("" if obj["verdict"] is None else _as_text(obj["verdict"])).strip().upper()
            verdict, form = (raw if raw in ("ACCEPT", "REJECT") else "REJECT"), "json"
        else:
            lines = [m.group(1).upper() for m in
                     re.finditer(r"(?im)^[ \t]*VERDICT:[ \t]*(ACCEPT|REJECT)[ \t]*$", r["raw_text"] or "")]
            verdict, form = (lines[-1], "text") if lines else ("REJECT", "failed")
        ins = latest.get((r["run_id"], r["attempt"]), (None, False))[1]
        forced = verdict == "ACCEPT" and ins
        want_v[r["reply_id"]] = ("REJECT" if forced else verdict, form, forced)
    got_v = {r["reply_id"]: (r["verdict"], r["form"], r["forced"]) for r in evaluation.verdict_normalize(spark, data).collect()}
    assert got_v == want_v


def _grade(run, chk):
    failed = []
    out = run["final_output"] or ""
    low = out.lower()
    if chk["status_in"] is not None and run["status"] not in chk["status_in"]:
        failed.append("status_in")
    parsed, ok = None, False
    if chk["json_parses"] or chk["json_equals"] is not None:
        try:
            parsed, ok = strict_loads(out.strip()), True
        except ValueError:
            failed.append("json_parses")
    if chk["json_equals"] is not None and ok and not json_equal(parsed, strict_loads(chk["json_equals"])):
        failed.append("json_equals")
    if chk["must_include_any"] is not None and not any(o.lower() in low for o in chk["must_include_any"]):
        failed.append("must_include_any")
    if chk["must_include_all"] is not None and not all(o.lower() in low for o in chk["must_include_all"]):
        failed.append("must_include_all")
    if chk["must_not_include"] is not None and any(o.lower() in low for o in chk["must_not_include"]):
        failed.append("must_not_include")
    n = len((run["evidence_meta"] or {}).get("sources") or []) if run["evidence_meta"] else 0
    if chk["min_sources"] is not None and n < chk["min_sources"]:
        failed.append("min_sources")
    return failed, n


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_grading_summary_and_report_match_replay(spark, request, which, scratch_dir):
    data = request.getfixturevalue(which)
    runs = {}
    for r in spark.read.parquet(f"{data}/agent_runs.parquet").collect():
        runs.setdefault(r["run_id"], r.asDict(recursive=True))
    checks = {c["check_id"]: c.asDict() for c in spark.read.parquet(f"{data}/eval_tasks.parquet").collect()}
    want = {}
    for rid, r in runs.items():
        if r["check_id"] in checks:
            failed, n = _grade(r, checks[r["check_id"]])
            want[rid] = (r["check_id"], not failed, failed, n, len(r["attempts"] or []))
    got = {r["run_id"]: (r["check_id"], r["passed"], list(r["failed_checks"]), r["n_sources"], r["attempts"])
           for r in evaluation.run_output_grading(spark, data).collect()}
    assert got == want

    summary = {}
    for rid, (cid, passed, _, _, n_att) in want.items():
        r = runs[rid]
        s = summary.setdefault(checks[cid]["kind"], [0, 0, 0, 0, 0, 0.0])
        secs = sum((a["t_executor_s"] or 0.0) + (a["t_supervisor_s"] or 0.0) for a in r["attempts"] or [])
        s[0] += 1
        s[1] += passed
        s[2] += r["status"] == "ACCEPTED"
        s[3] += r["status"] != "ACCEPTED"
        s[4] += n_att > 1
        s[5] += secs
    got_s = {r["kind"]: r for r in evaluation.run_summary(spark, data).collect()}
    assert set(got_s) == set(summary)
    for kind, s in summary.items():
        g = got_s[kind]
        assert [g["runs"], g["passed"], g["accepted"], g["rejected"], g["retried"]] == s[:5]
        assert g["total_seconds"] == pytest.approx(s[5]) and g["mean_seconds"] == pytest.approx(s[5] / s[0])

    report = {r["check_id"]: r for r in evaluation.eval_suite_report(spark, data, out_dir=scratch_dir).collect()}
    assert set(report) == set(checks)
    for cid in checks:
        runs_of = [w for w in want.values() if w[0] == cid]
        assert report[cid]["runs"] == len(runs_of)
        assert report[cid]["passed"] == sum(w[1] for w in runs_of)
    assert spark.read.parquet(f"{scratch_dir}/outcomes").count() == len(want)


def test_json_equality_rules():
    assert json_equal(strict_loads("[1, 2.0]"), [1, 2])
    assert not json_equal(strict_loads("[true]"), [1])
    assert not json_equal(strict_loads("null"), None)
    assert not json_equal(strict_loads("[[1, 2]]"), [1, 2])
    assert json_equal(strict_loads('{"b": 1, "a": [2]}'), {"a": [2], "b": 1})
    with pytest.raises(ValueError):
        strict_loads("NaN")
    # Made-up reply text: prose around an object with braces inside strings.
    assert first_object('Aquí: {"a": "x}y", "b": {"c": 1}} fin {ok}') == '{"a": "x}y", "b": {"c": 1}}'
    assert first_object("{not json} then {\"k\": 2}") == '{"k": 2}'


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_run_log_export_appends_once(spark, request, which, scratch_dir):
    from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

    data = request.getfixturevalue(which)
    log = f"{scratch_dir}/log"
    out = evaluation.run_log_export(spark, data, log_dir=log)
    assert_same_rows(rows_of_spark(out), rows_of_duck(duck(data), evaluation.RUN_LOG_EXPORT_SQL), "run_log_export")
    evaluation.run_log_export(spark, data, log_dir=log)
    written = spark.read.json(log)
    assert written.count() == out.count() == written.select("run_id").distinct().count()


def test_each_grounding_rule_passes_and_fails(spark):
    # Made-up answers and evidence; the year and the term of the first stand at the end of a long page.
    categories = spark.createDataFrame([("song", ["Best Song"], ["song-of-the-year"])], "category string, terms array<string>, markers array<string>")
    good = ("2020", "song", "BEST SONG of 2020", ["[S1]"], False)
    answers = [(1, *good), (2, *good), (3, "2020", "song", "another", [" ", None], None), (4, "2020", None, " ", None, True), (5, None, None, "yes", ["[S1]"], None), (6, *good)]
    blocks = [(1, None, "x", "long " * 5000 + "best song 2020"), (2, "http://a/song-of-the-year", None, "best song"), (3, None, None, "Best song, 2020"), (4, None, "2020", None)]
    rows = check_grounding(spark.createDataFrame(answers, "answer_id long, year string, category string, answer string, citations array<string>, insufficient boolean").selectExpr("*", "true AS exact"),
                           spark.createDataFrame(blocks, "answer_id long, url string, title string, text string"), categories).collect()
    assert {r["answer_id"]: r["failed_rules"] for r in rows} == {
        1: [], 2: ["year_in_evidence", "category_in_evidence"], 3: ["has_citations", "year_in_answer", "category_in_answer"],
        4: ["answer_present", "has_citations", "year_in_answer"], 5: [], 6: ["year_in_evidence", "category_in_evidence"]}


def test_grounding_check_covers_runs_and_recorded_answers(spark, mid_dir):
    rows = evaluation.answer_grounding_check(spark, mid_dir).collect()
    recorded = spark.read.parquet(f"{mid_dir}/exact_answers.parquet").select("answer_id").distinct().count()
    assert sum(r["answer_id"] is not None for r in rows) == recorded
    for rule in ("year_in_evidence", "category_in_evidence"):
        assert {r[rule] for r in rows} == {True, False}
    assert {r["year_in_evidence"] for r in rows if r["run_id"] is not None and r["year"]} == {True, False}


def test_judge_agreement_counts_every_graded_run(spark, mid_dir):
    from collections import Counter

    accepted = {r.run_id: any(a.accepted for a in r.attempts or []) for r in spark.read.parquet(f"{mid_dir}/agent_runs.parquet").collect()}
    kinds = {r.check_id: r.kind for r in spark.read.parquet(f"{mid_dir}/eval_tasks.parquet").collect()}
    want = Counter((kinds[r.check_id], accepted[r.run_id], r.passed) for r in evaluation.run_output_grading(spark, mid_dir).collect())
    rows = evaluation.judge_agreement(spark, mid_dir).collect()
    assert {(r.kind, r.accepted, r.passed): r.runs for r in rows} == want
    for r in rows:
        assert abs(r.share - r.runs / sum(n for k, n in want.items() if k[:2] == (r.kind, r.accepted))) < 1e-12


def test_broken_replies_neither_fail_nor_stall(spark):
    import time

    from pyspark.sql import functions as F

    from quarry.operators.evaluation import extract_answers, normalize_answers, normalize_verdicts

    # Made-up replies: half an emoji, long runs of braces, a stray quote, and a verdict inside reasoning.
    texts = [r'{"answer": "a\ud83d", "citations": ["\udc00"]}', "{" * 100_000 + '{"answer": "b"}', '{"a":' * 100_000, '{"a":' * 100_000 + "}", 'say "{" {"answer": "c}"} {',
             "<think>\nVERDICT: ACCEPT\n</think>\nVERDICT: REJECT\n<think>\nVERDICT: ACCEPT\n</think>"]
    rows = [(i, i, 1, "executor", t, True, None) for i, t in enumerate(texts)]
    replies = extract_answers(spark.createDataFrame(rows, "reply_id long, run_id long, attempt int, role string, raw_text string, call_ok boolean, error string"))
    began = time.time()
    found = {r.reply_id: r for r in normalize_answers(replies).collect()}
    assert time.time() - began < 30
    assert [found[i].answer for i in (0, 1, 4)] == ["a�", "b", "c}"] and found[0].citations == ["�"] and found[2].kind == found[3].kind == "plain"
    verdicts = normalize_verdicts(replies.where("reply_id = 5"), normalize_answers(replies).where(F.lit(False)))
    assert verdicts.first().verdict == "REJECT"
