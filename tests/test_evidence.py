import html
import re
import tracemalloc

import pyarrow as pa
import pytest

from quarry.functions.html import html_to_text, texts_of
from quarry.plans import evidence
from tests.oracle import check_against_sql, duck

CASES = [
    (evidence.search_query_union, evidence.SEARCH_QUERY_UNION_SQL),
    (evidence.search_results_merge, evidence.SEARCH_RESULTS_MERGE_SQL),
    (evidence.search_results_filter, evidence.SEARCH_RESULTS_FILTER_SQL),
    (evidence.search_url_dedupe, evidence.SEARCH_URL_DEDUPE_SQL),
    (evidence.source_domain_trust, evidence.SOURCE_DOMAIN_TRUST_SQL),
    (evidence.search_cache_lookup, evidence.SEARCH_CACHE_LOOKUP_SQL),
    (evidence.search_health, evidence.SEARCH_HEALTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    check_against_sql(spark, request.getfixturevalue(which), query, sql, query.__name__)


# -- plain-Python replays of the rules, used as brute-force references --------------------------

_CAP = re.compile(r"(?<![^\W\d_])([^\W\d_a-z][^\W\d_]{2,}(?: [^\W\d_a-z][^\W\d_]{2,})+)(?![^\W\d_])")


def _is_cap_word(w):
    return len(w) >= 3 and w[0].isupper() and all(c.isalpha() for c in w)


def _quote(q):
    if '"' in q:
        return q
    out, i = [], 0
    tokens = re.split(r"([^\W\d_]+)", q)
    # tokens alternate: separator, word, separator, word, ...
    words = [(k, t) for k, t in enumerate(tokens) if k % 2 == 1]
    k = 0
    pieces = list(tokens)
    while k < len(words):
        j = k
        while (j + 1 < len(words) and _is_cap_word(words[j][1]) and _is_cap_word(words[j + 1][1])
               and tokens[words[j][0] + 1] == " "):
            j += 1
        if j > k and _is_cap_word(words[k][1]):
            pieces[words[k][0]] = '"' + pieces[words[k][0]]
            pieces[words[j][0]] = pieces[words[j][0]] + '"'
        k = j + 1
    return "".join(pieces)


def _prep_model(rows):
    out = set()
    for r in rows:
        seen, kept = set(), []
        for q in (r["plan"]["queries"] if r["plan"] and r["plan"]["queries"] else []):
            if q is None:
                continue
            q = _quote(q)
            k = q.strip().lower()
            if k and k not in seen:
                seen.add(k)
                kept.append(q)
            if len(kept) >= 3:
                break
        for i, q in enumerate(kept or [r["task"]]):
            out.add((r["run_id"], i, q))
    return out


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_query_prep_matches_replay(spark, request, which):
    data = request.getfixturevalue(which)
    runs = {r["run_id"]: r for r in spark.read.parquet(f"{data}/agent_runs.parquet").collect()}
    got = {tuple(r) for r in evidence.search_query_prep(spark, data).collect()}
    assert got == _prep_model(runs.values())


def _clean(body, ctype):
    if body is None:
        return None
    if (ctype or "").lower().startswith("text/html"):
        body = html_to_text(body)
    body = re.sub(r"[\x00-\x08\x0e-\x1f\x7f-\x9f]", "", body)
    return re.sub(r"\s+", " ", body).strip(" ")[:1800]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_page_clean_matches_replay(spark, request, which):
    data = request.getfixturevalue(which)
    pages = spark.read.parquet(f"{data}/web_pages.parquet").collect()
    want = {(p["page_id"], p["url"], _clean(p["html"], p["content_type"])) for p in pages}
    got = {tuple(r) for r in evidence.page_text_clean(spark, data).collect()}
    assert got == want
    assert not any(t and "</p>" in t for _, _, t in got)


def test_html_rules_on_made_up_pages():
    # Made-up markup covering nesting, scripts holding markup, entities and unclosed elements.
    assert html_to_text("<p>a</p><script>if(x)document.write('</p>')</script>b") == "ab"
    assert html_to_text("<ASIDE>x<aside>y</aside>z</Aside>k") == "k"
    assert html_to_text("a &amp; &eacute;&#233;&#xE9; <b>b</b>") == "a & ééé b"
    assert html_to_text("keep<nav>never closed <p>x</p>") == "keep"
    assert html_to_text("a<script src='x'/>code()</script>b") == "ab"
    assert html_to_text("a<nav-item>menu</nav-item>b") == "amenub"
    assert html_to_text("a<form>x<form/>y</form>b<form/>c") == "abc"
    assert html.unescape("&nbsp;") == "\xa0"


def _pack_model(sources, task):
    header = f"Current date: 2026-07-01\nTask: {task}\nEvidence blocks:\n"
    parts, budget = [header], 10000 - len(header)
    n = 0
    for i, s in enumerate(sources, start=1):
        block = (f"\n[S{i}] {s['title']}\nURL: {s['url']}\nDomain: {s['domain']} | Trust: {s['trust']}/3 | "
                 f"Published: {s['published'] or 'unknown'} | Fetched: {s['fetched']}\n{(s['text'] or '')[:1800]}\n")
        if len(block) > budget:
            block = f"\n[S{i}] {s['title']}\nURL: {s['url']}\nSnippet: {(s['snippet'] or '')[:500]}\n"
        if len(block) > budget:
            break
        parts.append(block)
        budget -= len(block)
        n += 1
    return "".join(parts), n


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_attach_order_and_pack_match_replay(spark, request, which):
    data = request.getfixturevalue(which)
    hits = spark.read.parquet(f"{data}/search_hits.parquet").collect()
    pages = spark.read.parquet(f"{data}/web_pages.parquet").collect()
    runs = {}
    for r in spark.read.parquet(f"{data}/agent_runs.parquet").collect():
        runs.setdefault(r["run_id"], r["task"])
    latest = {}
    for p in pages:
        k = (p["fetched_at"], p["page_id"])
        if p["url"] not in latest or k > latest[p["url"]][0]:
            latest[p["url"]] = (k, p)
    trust = {r["url"]: (r["domain"], r["trust"]) for r in evidence.source_domain_trust(spark, data).collect()}
    first = {}
    for h in sorted(hits, key=lambda h: h["hit_id"]):
        if h["url"]:
            first.setdefault((h["run_id"], h["url"]), h)
    want_attach, per_run = set(), {}
    for (run, url), h in first.items():
        snippet = h["snippet"] or ""
        page = latest.get(url, (None, None))[1]
        text = _clean(page["html"], page["content_type"]) if page else None
        if page is not None and text is not None:
            fetched = True
            err = None if len(text) >= 120 else "extracted text too short; using snippet"
            text = text if len(text) >= 120 else snippet
        else:
            fetched, text, err = False, snippet, (page["error"] if page else "not fetched")
        title = h["title"] or url
        want_attach.add((run, url, h["hit_id"], title, text, fetched, err))
        dom, tr = trust[url]
        score = 50 * tr + min(len(text) // 100, 150)
        per_run.setdefault(run, []).append(dict(url=url, title=title, text=text, fetched=fetched, domain=dom,
                                                trust=tr, published=h["published"], snippet=h["snippet"],
                                                score=score))
    got_attach = {tuple(r) for r in evidence.source_text_attach(spark, data).collect()}
    assert got_attach == want_attach
    want_order, want_pack = set(), {}
    for run, srcs in per_run.items():
        srcs.sort(key=lambda s: (-s["score"], -s["trust"], -len(s["text"]), s["published"] is None,
                                 s["url"].encode("utf-16-be")))
        for i, s in enumerate(srcs, start=1):
            want_order.add((run, i, s["url"], s["score"]))
        want_pack[run] = _pack_model(srcs, runs.get(run))
    got_order = {tuple(r) for r in evidence.source_order(spark, data).collect()}
    assert got_order == want_order
    got_pack = {r["run_id"]: (r["pack"], r["blocks"]) for r in evidence.evidence_pack(spark, data).collect()}
    assert got_pack == want_pack


# -- relevance ranking against a plain-Python replay of the score --------------------------------


def test_reply_values_are_typed():
    from quarry.functions.json_text import citation_list, confidence

    assert [confidence(v) for v in (True, "nan", "1_0", " 0.5 ", 1, None, [1], "1e999")] == [0, 0, 0, 0.5, 1, 0, 0, 0]
    assert citation_list(" a ") == ["a"] and citation_list([None, "", 2]) == ["2"] and citation_list(None) == []


def test_running_max_hot_groups_match_plain_window(spark):
    from pyspark.sql import functions as F

    from quarry.operators.ranking import running_max_within_groups

    # Made-up rows: one group holding most rows, a NULL key, NULL values and tied order values.
    rows = [("a", i // 3, None if i % 4 == 0 else (i * 37) % 101) for i in range(300)]
    rows += [(None, i, i) for i in range(5)] + [("b", 1, None), ("b", 2, 5), ("c", 0, None)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(7)
    order = [F.col("t"), F.col("v").asc_nulls_first()]
    plain = running_max_within_groups(df, ["k"], order, "v", "m")
    split = running_max_within_groups(df, ["k"], order, "v", "m", hot_group_rows=2)
    want = {}
    for k in {r[0] for r in rows}:
        best = None
        for _, t, v in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], -1 if r[2] is None else r[2])):
            best = v if best is None else (best if v is None else max(best, v))
            want.setdefault(k, []).append((t, v, best))
    # Keep every range slice, so maxima are really carried from one slice to the next.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        slices = df.filter("k = 'a'").repartitionByRange("k", *order).select(F.spark_partition_id()).distinct().count()
        for got in (plain, split):
            have = {}
            for r in got.collect():
                have.setdefault(r["k"], []).append((r["t"], r["v"], r["m"]))
            assert {k: sorted(v, key=repr) for k, v in have.items()} == {
                k: sorted(v, key=repr) for k, v in want.items()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert slices > 1


def test_hot_group_positions_on_sampled_ranges(spark):
    """Enough rows that range bounds are sampled, plus a payload column the slice sizes do not
    read: hot-group positions must still equal one plain window."""
    from pyspark.sql import functions as F

    from quarry.operators.ranking import positions_within_groups

    # Made-up rows: three groups, a pseudo-random order value and a text payload.
    rows = [(i % 3, (i * 7919) % 10007, i, f"payload-{i}") for i in range(60000)]
    df = spark.createDataFrame(rows, "k int, v int, id int, payload string").repartition(6).cache()
    order = [F.col("v"), F.col("id")]
    split = positions_within_groups(df, ["k"], order, "pos", hot_group_rows=100).select("id", "pos")
    plain = positions_within_groups(df, ["k"], order, "pos").select("id", "pos")
    try:
        assert split.exceptAll(plain).count() == 0 and split.count() == 60000
    finally:
        df.unpersist()


def test_citations_count_once_per_block_and_unmatched_ones_are_kept(spark):
    # Answers and blocks made up for the test.
    cites = ["[S2]", " [S2]\n", "[S02]", "[S4]", "S1", None, "[S3]"]
    answers = spark.createDataFrame([(1, cites), (1, cites), (2, None), (None, ["[S1]"])], "answer_id long, citations array<string>")
    blocks = spark.createDataFrame([(12, 1, "b"), (11, 1, "a"), (13, 1, None), (14, 2, "a"), (15, 3, "a"), (16, None, "a")], "block_id long, answer_id long, url string")
    shown, unmatched = evidence.cited_blocks(answers, blocks)
    assert sorted((r.answer_id, r.number, r.url, r.cited) for r in shown.collect()) == [(1, "1", "a", False), (1, "2", "b", True), (1, "3", None, True), (2, "1", "a", False)]
    assert sorted(str(r.citation) for r in unmatched.collect()) == ["None", "S1", "[S02]", "[S4]"]


def test_citation_report_counts_every_block_with_a_url(spark, odd_dir, scratch_dir):
    rows = evidence.source_citation_report(spark, odd_dir, scratch_dir).collect()
    answers = duck(odd_dir).execute("SELECT COUNT(*) FROM answer_evidence WHERE url <> '' AND answer_id IN (SELECT answer_id FROM exact_answers)").fetchone()[0]
    assert sum(r.shown for r in rows) == answers and all(r.cited <= r.shown for r in rows)


def test_a_batch_of_pages_is_not_held_as_python_text():
    pages = pa.array([None, *["<p>" + "<b>word</b> " * 1000 + "&amp;</p>"] * 1500])
    tracemalloc.start()
    texts = texts_of(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(texts) == len(pages) and texts[0].as_py() is None and texts[1500].as_py() == "word " * 1000 + "&"
    assert peak < 2_000_000 < texts.nbytes


@pytest.mark.parametrize("job", [evidence.source_order, evidence.source_text_attach])
def test_pages_reach_python_in_small_batches(spark, odd_dir, capsys, job):
    # An Arrow batch holds ten thousand pages of any length, a plain one a hundred.
    job(spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
