"""Personal data: patterns, and terms that disclose it according to corpus co-occurrence.

A term discloses a protected entity when seeing the term tells nearly all there is to know about the
entity: their pointwise mutual information reaches a share of the entity's own information.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table, row_key
from quarry.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
# Share of an entity's information that a term may disclose, and the texts that must support it.
DISCLOSURE = 0.9
MIN_TEXTS = 3
# One in so many texts shows which terms are too common to disclose anything, before all texts are searched.
SAMPLE = 16
# Bits of the filter for terms; its size does not depend on the corpus.
FILTER_BITS = 22

# The whole run is taken in one step, so a long run without a match costs a single pass.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each piece of personal data, by start and then kind."""
    found = []
    if "@" in text:
        found += [(*m.span(), 0) for m in _EMAIL.finditer(text) if m[1]]
    if "." in text:
        found += [(*m.span(), 1) for m in _IP.finditer(text) if m[1] and all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


def _context(text: str, always: bool) -> tuple[list[str], list[str]]:
    """The entities of a text, with the local name and the domain of each email, and all terms outside them.

    A text without entities has no terms, unless `always` is set.
    """
    entities, rest, at = set(), [], 0
    for start, end, kind in find_entities(text):
        entity = text[start:end].lower()
        entities.add(entity)
        if kind == "email":
            local, domain = entity.split("@")
            entities |= {f"{local}@", f"@{domain}"}
        rest.append(text[at:start])
        at = max(at, end)
    return sorted(entities), sorted(set(_TERM.findall(" ".join([*rest, text[at:]]).lower()))) if entities or always else []


def _bit(term: str) -> int:
    return int(pd.util.hash_array(np.array([term], dtype=object), categorize=False)[0]) & (2**FILTER_BITS - 1)


def _term_filter(terms: DataFrame) -> np.ndarray:
    """Fixed-size bit filter of the terms, gathered as at most one number per bit."""

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"bit": sorted({_bit(t) for t in batch["term"]})}, dtype="int64")

    out = np.zeros(2**FILTER_BITS, bool)
    for row in terms.select("term").mapInPandas(bits, "bit long").distinct().toLocalIterator():
        out[row.bit] = True
    return out


def _mentions(keyed: DataFrame, terms: DataFrame) -> DataFrame:
    """Places of the given terms in all texts: doc, term, start, end."""
    chosen = keyed.sparkSession.sparkContext.broadcast(np.packbits(_term_filter(terms)))

    @F.pandas_udf("array<struct<term: string, start: int, end: int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        wanted, known = np.unpackbits(chosen.value).astype(bool), {}
        some = wanted.any()
        for texts in batches:
            out = []
            for text in texts:
                hits = []
                for m in _TERM.finditer(text or "") if some else ():
                    term = m[0].lower()
                    if term not in known:
                        if len(known) > 500_000:
                            known.clear()
                        known[term] = bool(wanted[_bit(term)])
                    if known[term]:
                        hits.append({"term": term, "start": m.start(), "end": m.end()})
                out.append(hits)
            yield pd.Series(out)

    return keyed.select("doc", F.inline(search("text"))).join(terms.select("term"), "term", "left_semi")


def disclosing_terms(keyed: DataFrame, disclosure: float = DISCLOSURE, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Places of terms that give away a protected entity, from counts over all distinct texts of `keyed`.

    All terms of a text count for each entity in it, however far apart.  An email that is too rare
    for counts of its own is supported by others with its local name or its domain.
    """

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(h, *_context(text or "", h % SAMPLE == 0)) for h, text in zip(batch["text_hash"], batch["text"])]
            yield pd.DataFrame([r for r in rows if r[1] or r[2]], columns=["text_hash", "entities", "terms"])

    found = (keyed.select("doc.text_hash", "text").mapInPandas(contexts, "text_hash long, entities array<string>, terms array<string>")
             .dropDuplicates(["text_hash"]).checkpoint())
    # A pair has no more texts than its entity, so only entities with enough texts are paired.
    entities = (found.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
                .where(F.col("n_entity") >= min_texts))
    pairs = (found.select(F.explode("entities").alias("entity"), "terms").join(entities, "entity")
             .select("entity", "n_entity", F.explode("terms").alias("term")).groupBy("entity", "n_entity", "term")
             .agg(F.count("*").alias("n_both")).where(F.col("n_both") >= min_texts))
    total = keyed.agg(F.approx_count_distinct("doc.text_hash").alias("n"))
    information = F.log(F.col("n") / F.col("n_entity"))
    shared = lambda n_term: F.log(F.col("n") * F.col("n_both") / (F.col("n_entity") * F.col(n_term)))
    # A term is in no fewer texts than it was seen in so far, so no disclosing term is lost here.
    seen = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_seen"))
    pairs = (pairs.join(seen, "term").crossJoin(F.broadcast(total))
             .where((information > 0) & (shared("n_seen") >= disclosure * information)).checkpoint())
    # One search of all texts serves both to count the terms and to place them.
    places = _mentions(keyed, pairs.select("term").distinct()).checkpoint()
    spread = places.select("term", "doc.text_hash").distinct().groupBy("term").agg(F.count("*").alias("n_term"))
    # Many texts can share a mail domain; a rare term must not meet it by chance.
    part = F.col("entity").startswith("@") | F.col("entity").endswith("@")
    disclosing = pairs.join(spread, "term").where((shared("n_term") >= disclosure * information) & (~part | (F.col("n_both") * shared("n_term") >= F.log("n"))))
    return places.join(disclosing.select("term").distinct(), "term", "left_semi")


def find_private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return `doc` (the row key), base and spans: arrays of start, end and kind in code points.

    `base` holds emails, addresses, card and phone numbers; `spans` adds disclosing terms that do not
    overlap them, of kind 'term'.  Both are in order of start and then kind.  Null and empty texts have none.  Repeated rows give one row each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select(row_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    span = "array<struct<start: int, end: int, kind: string>>"

    @F.pandas_udf(span)
    def base(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in find_entities(t or "")] for t in texts])

    terms = (disclosing_terms(keyed).distinct().groupBy("doc")
             .agg(F.collect_list(F.struct("start", "end", F.lit("term").alias("kind"))).alias("terms")))
    free = F.filter(F.coalesce("terms", F.array().cast(span)), lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    order = F.array(*map(F.lit, (*KINDS, "term")))
    placed = F.sort_array(F.transform(F.concat("base", free), lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))))
    spans = F.transform(placed, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return keyed.select("doc", base("text").alias("base")).join(terms, "doc", "left").select("doc", "base", spans.alias("spans"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data by its kind, as in <email>, and generalise disclosing terms to <term>.

    All rows and columns stay; texts without findings, null ones included, are unchanged.
    """
    spans = find_private_spans(docs, id_col, text_col).where(F.size("spans") > 0).dropDuplicates(["doc"]).select(F.col("doc").alias("_doc"), F.col("spans").alias("_spans"))

    @F.pandas_udf("string")
    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, places in zip(texts, found):
            if places is not None and text is not None:
                parts, at = [], 0
                for p in places:
                    if p["end"] > at:
                        parts += [text[at : p["start"]], f"<{p['kind']}>"] if p["start"] >= at else []
                        at = p["end"]
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    joined = docs.withColumn("_doc", row_key(id_col, text_col)).join(spans, "_doc", "left")
    return joined.withColumn(text_col, replace(text_col, "_spans")).select(*docs.columns)


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of personal data by kind, a digest of their places, and all places."""
    found = find_private_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("doc.id").alias("doc_id"), *map(count, KINDS), F.sha2(places("base"), 256).alias("base_sha256"), places("spans").alias("spans"))
