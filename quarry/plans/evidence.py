"""Evidence jobs over collected search hits, fetched pages and agent runs.

Runs logged twice are one run (the copies are identical), so runs are de-duplicated on run_id
first.  Arrival order of hits is hit_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.evidence import (
    attach_text,
    clean_pages,
    dedupe_urls,
    filter_results,
    first_per_url,
    fresh_results,
    latest_pages,
    merge_results,
    order_sources,
    ordered_union,
    pack_evidence,
    prepare_queries,
    rank_results,
    search_health as health_by_run,
    with_domain_trust,
)
from quarry.session import ensure_checkpoint_dir, work_root
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table

PACK_DATE = "2026-07-01"


def runs_once(spark: SparkSession, data_dir: str, cols=("run_id", "task", "plan", "evidence_meta")) -> DataFrame:
    return read_table(spark, data_dir, "agent_runs", list(cols)).dropDuplicates(["run_id"])


def _hits(spark, data_dir, cols=None) -> DataFrame:
    return read_table(spark, data_dir, "search_hits", cols)


def search_query_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's search queries: entity runs quoted, repeats dropped, first three kept."""
    return prepare_queries(runs_once(spark, data_dir, ("run_id", "task", "plan")))


def search_query_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned then expanded queries per run, first occurrence of each kept."""
    runs = runs_once(spark, data_dir, ("run_id", "plan", "evidence_meta"))
    return ordered_union(runs.select("run_id", F.col("plan.queries").alias("old"),
                                     F.col("evidence_meta.queries").alias("new")), "old", "new")


SEARCH_QUERY_UNION_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) run_id, plan.queries AS old, evidence_meta.queries AS new FROM agent_runs),
e AS (SELECT run_id, unnest(list_concat(COALESCE(old, []), COALESCE(new, []))) AS query,
             generate_subscripts(list_concat(COALESCE(old, []), COALESCE(new, [])), 1) AS i FROM r),
f AS (SELECT run_id, query, MIN(i) AS i FROM e GROUP BY run_id, query)
SELECT run_id, CAST(ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY i) - 1 AS INTEGER) AS position, query FROM f
"""


def search_results_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary hits (first twelve with a URL), else fallback hits, plus one encyclopedia hit."""
    return merge_results(_hits(spark, data_dir, ["run_id", "query_pos", "hit_id", "engine", "rank", "url"]))


SEARCH_RESULTS_MERGE_SQL = """
WITH p AS (SELECT * FROM search_hits WHERE engine = 'primary' AND rank <= 12 AND url IS NOT NULL AND url <> ''),
f AS (SELECT * FROM search_hits h WHERE engine = 'fallback' AND url IS NOT NULL AND url <> ''
      AND NOT EXISTS (SELECT 1 FROM p WHERE p.run_id = h.run_id AND p.query_pos = h.query_pos)),
e AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, query_pos ORDER BY rank, hit_id) AS rn
                     FROM search_hits WHERE engine = 'encyclopedia') WHERE rn = 1),
u AS (SELECT run_id, query_pos, hit_id, engine, 0 AS blk, rank FROM p
      UNION ALL SELECT run_id, query_pos, hit_id, engine, 0, rank FROM f
      UNION ALL SELECT run_id, query_pos, hit_id, engine, 1, rank FROM e)
SELECT run_id, query_pos, CAST(ROW_NUMBER() OVER (PARTITION BY run_id, query_pos ORDER BY blk, rank, hit_id) AS INTEGER) AS position,
       hit_id, engine FROM u
"""


def search_results_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary and fallback hits that survive the block rules (with the keep-two fallback)."""
    hits = _hits(spark, data_dir, ["hit_id", "run_id", "query_pos", "engine", "url", "title", "snippet", "query"])
    return filter_results(hits.filter(F.col("engine").isin("primary", "fallback")))


SEARCH_RESULTS_FILTER_SQL = """
WITH h AS (
  SELECT *, lower(COALESCE(url, '')) AS u, lower(COALESCE(title, '') || ' ' || COALESCE(snippet, '')) AS t,
         lower(COALESCE(query, '')) AS q
  FROM search_hits WHERE engine IN ('primary', 'fallback')),
b AS (
  SELECT *,
    (contains(u, 'chirper.social/') OR contains(u, 'fotogram.app/') OR contains(u, 'videotube.example/')
     OR contains(u, 'forochat.net/')) AS social,
    (contains(u, 'chirper.social/') OR contains(u, 'fotogram.app/') OR contains(u, 'videotube.example/')
     OR contains(u, 'forochat.net/') OR contains(u, '/login') OR contains(u, '/tag/')
     OR (contains(t, 'casino') AND NOT contains(q, 'casino'))
     OR (contains(t, 'apuestas') AND NOT contains(q, 'apuestas'))
     OR (contains(t, 'horóscopo') AND NOT contains(q, 'horóscopo'))) AS blocked
  FROM h),
g AS (SELECT *, COUNT(*) FILTER (WHERE NOT blocked) OVER (PARTITION BY run_id, query_pos) AS open FROM b)
SELECT hit_id, run_id, query_pos, false AS kept_by_fallback FROM g WHERE NOT blocked
UNION ALL
SELECT hit_id, run_id, query_pos, true FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, query_pos ORDER BY hit_id) AS n FROM g WHERE open = 0 AND NOT social)
WHERE n <= 2
"""


def search_url_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """First hit of each exact URL per run."""
    return dedupe_urls(_hits(spark, data_dir, ["run_id", "url", "hit_id"])).select("run_id", "url", "hit_id")


SEARCH_URL_DEDUPE_SQL = """
SELECT run_id, url, MIN(hit_id) AS hit_id FROM search_hits WHERE url IS NOT NULL AND url <> '' GROUP BY run_id, url
"""


def source_domain_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain and trust level of each distinct URL."""
    urls = _hits(spark, data_dir, ["url"]).filter(F.col("url").isNotNull() & (F.col("url") != "")).distinct()
    return with_domain_trust(urls).select("url", "domain", "trust")


SOURCE_DOMAIN_TRUST_SQL = """
WITH u AS (SELECT DISTINCT url FROM search_hits WHERE url IS NOT NULL AND url <> ''),
a AS (SELECT url, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE url END AS rest FROM u),
d AS (SELECT url, regexp_replace(lower(regexp_replace(regexp_extract(rest, '^([^/?#]*)', 1), ':.*$', '')), '^www\\.', '') AS domain FROM a),
l AS (SELECT *, string_split(domain, '.') AS labels FROM d)
SELECT url, domain, CAST(CASE
  WHEN labels[-1] IN ('gov', 'edu') OR (len(labels) >= 2 AND labels[-2] IN ('gov', 'edu')) THEN 3
  WHEN domain = 'enciclopedia-libre.org' OR ends_with(domain, '.enciclopedia-libre.org') THEN 3
  WHEN domain IN ('chirper.social', 'fotogram.app', 'videotube.example', 'forochat.net')
    OR ends_with(domain, '.chirper.social') OR ends_with(domain, '.fotogram.app')
    OR ends_with(domain, '.videotube.example') OR ends_with(domain, '.forochat.net') THEN 0
  WHEN ends_with(domain, '.co') THEN 2 ELSE 1 END AS INTEGER) AS trust
FROM l
"""


def page_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of each fetched page, cut to 1,800 characters."""
    pages = read_table(spark, data_dir, "web_pages", ["page_id", "url", "content_type", "html"])
    return clean_pages(pages).select("page_id", "url", "text")


def sources_with_text(spark: SparkSession, data_dir: str, max_chars: int | None = 1800) -> DataFrame:
    """Deduplicated hits with their hit fields and page text, cut to ``max_chars`` characters (None keeps all)."""
    hits = _hits(spark, data_dir, ["hit_id", "run_id", "url", "title", "snippet", "published"])
    with_fields = first_per_url(hits)
    pages = read_table(spark, data_dir, "web_pages", ["page_id", "url", "content_type", "html", "error", "fetched_at"])
    return attach_text(with_fields, clean_pages(latest_pages(pages), max_chars))


def _sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated hits with their hit fields, page text, domain and trust."""
    return with_domain_trust(sources_with_text(spark, data_dir))


def source_text_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated hit with page text or its snippet; no source is dropped."""
    return _sources(spark, data_dir).select("run_id", "url", "hit_id", "title", "text", "fetched", "error")


def _ordered(spark, data_dir) -> DataFrame:
    return order_sources(_sources(spark, data_dir))


def source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources per run ordered by trust-weighted score with fixed tie-breaks."""
    return _ordered(spark, data_dir).select("run_id", "position", "url", "score")


def evidence_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """One evidence text per run within a 10,000-character budget."""
    return pack_evidence(_ordered(spark, data_dir), runs_once(spark, data_dir, ("run_id", "task")), PACK_DATE)


def search_results_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance score of every hit for its run's queries; top six per run, ties by arrival."""
    hits = _hits(spark, data_dir, ["hit_id", "run_id", "query", "url", "title", "snippet"])
    return rank_results(hits, spark.read.parquet(f"{data_dir}/rank_rules.parquet"))


def search_cache_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query requests split into cache hits (stored result at most six hours old) and misses."""
    return fresh_results(_hits(spark, data_dir, ["run_id", "query_pos", "query", "collected_at"]))


SEARCH_CACHE_LOOKUP_SQL = """
WITH k AS (SELECT *, regexp_replace(lower(trim(query)), '\\s+', ' ', 'g') AS key FROM search_hits),
r AS (SELECT run_id, query_pos, MIN(collected_at) AS t, arg_min(key, collected_at) AS key FROM k GROUP BY 1, 2),
c AS (SELECT r.run_id, r.query_pos, r.t, (SELECT MAX(collected_at) FROM k WHERE k.key = r.key AND k.collected_at < r.t) AS cached_at FROM r)
SELECT run_id, query_pos, cached_at,
       CASE WHEN cached_at IS NOT NULL AND t - cached_at <= INTERVAL 6 HOUR THEN 'hit' ELSE 'miss' END AS outcome
FROM c
"""


def search_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: live and cached query counts and engines unresponsive on live queries."""
    hits = _hits(spark, data_dir, ["run_id", "query_pos", "source", "unresponsive_engines"])
    return health_by_run(hits)


SEARCH_HEALTH_SQL = """
SELECT run_id, COUNT(DISTINCT query_pos) FILTER (WHERE source = 'live') AS live_queries,
       COUNT(DISTINCT query_pos) FILTER (WHERE source = 'cached') AS cached_queries,
       COALESCE(list_sort(list_distinct(flatten(list(unresponsive_engines) FILTER (WHERE source = 'live' AND unresponsive_engines IS NOT NULL)))), []) AS unresponsive
FROM search_hits GROUP BY run_id
"""


def evidence_pack_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole evidence job per run: prepare queries, merge, filter, dedupe and rank hits,
    attach cleaned page text, order sources and pack them.

    Only hits of the queries kept by query preparation take part; encyclopedia hits chosen by
    the merge pass the block filter untouched.  Every step is one pass over the previous step's
    output, with per-query flags from partial aggregations and map-side top-n limits.  Steps that
    read their input more than once get it materialised with a reliable checkpoint (in the
    session's checkpoint folder), so plans stay small and a lost executor re-reads a step's input
    instead of redoing the steps before it: the hits of the kept queries, the merged candidates,
    the ranked sources chosen per run, and the cleaned text of the latest fetch of each URL they
    need (the only Python step of the job).
    """
    ensure_checkpoint_dir(spark)
    runs = runs_once(spark, data_dir, ("run_id", "task", "plan"))
    hits = _hits(spark, data_dir, ["hit_id", "run_id", "query_pos", "query", "engine", "rank", "url", "title",
                                   "snippet", "published"])
    hits = hits.checkpoint()
    candidates = merge_results(hits, numbered=False).checkpoint()
    selected = filter_results(candidates, keep_columns=True,
                              exempt=F.col("engine") == "encyclopedia").drop("kept_by_fallback")
    top = rank_results(first_per_url(selected), spark.read.parquet(f"{data_dir}/rank_rules.parquet"), keep_columns=True)
    chosen = top.select("hit_id", "run_id", "url", "title", "snippet", "published").checkpoint()
    pages = read_table(spark, data_dir, "web_pages", ["page_id", "url", "content_type", "html", "error", "fetched_at"])
    needed = pages.join(chosen.select("url").distinct(), "url", "left_semi")
    page_text = clean_pages(latest_pages(needed)).checkpoint()
    sources = with_domain_trust(attach_text(chosen, page_text))
    return pack_evidence(order_sources(sources), runs, PACK_DATE)


def cited_blocks(answers: DataFrame, evidence: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The evidence blocks of ``answers``, each with whether it is cited, and the citations that cite no block.

    An answer's blocks are numbered from 1 by block_id; '[S2]', with any white space around it, cites the second.
    """
    once = answers.where("answer_id is not null").dropDuplicates(["answer_id"])
    number = F.regexp_extract("citation", r"(?U)^\s*\[S([1-9][0-9]*)\]\s*\z", 1)
    citations = once.select("answer_id", F.explode("citations").alias("citation")).withColumn("number", number)
    position = F.row_number().over(Window.partitionBy("answer_id").orderBy("block_id"))
    blocks = evidence.join(once, "answer_id", "left_semi").select("answer_id", "url", position.cast("string").alias("number"))
    cited = citations.select("answer_id", "number").distinct().withColumn("cited", F.lit(True))
    shown = blocks.join(cited, ["answer_id", "number"], "left").na.fill(False, ["cited"])
    return shown, citations.join(blocks, ["answer_id", "number"], "left_anti").select("answer_id", "citation")


def source_citation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evidence blocks shown and cited per web domain, with its trust level.

    Citations that cite nothing are written below ``out_dir`` (default: this job's folder under the checkpoint folder).
    """
    shown, unmatched = cited_blocks(read_table(spark, data_dir, "exact_answers", ["answer_id", "citations"]),
                                    read_table(spark, data_dir, "answer_evidence", ["block_id", "answer_id", "url"]))
    write_parquet(unmatched, f"{out_dir or work_root(spark, 'source_citation_report', data_dir)}/unmatched_citations")
    return with_domain_trust(shown.where("url <> ''")).groupBy("domain", "trust").agg(
        F.count(F.lit(1)).alias("shown"), F.count_if("cited").alias("cited"), (F.count_if("cited") / F.count(F.lit(1))).alias("cited_share"))
