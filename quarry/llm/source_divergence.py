"""How far the sources of each language differ in the words that they use.

A document's terms are counted by a CountVectorizer; its sparse vectors are summed by language and
source.  Sources are compared by their smoothed shares of each term, in whole billionths, so that
results don't depend on the order of any sum.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import read_table
from quarry.session import ensure_checkpoint_dir

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SHARES = 1_000_000_000
# Neighbouring terms that one task compares between all sources of a language.
BLOCK_TERMS = 1024
# Distinct terms that a task counts before it passes them on.
HELD_TERMS = 1_000_000
# Entries of document vectors that a task sums before it passes them on.
HELD_ENTRIES = 4_000_000
# Letters in lower case, bytes beyond ASCII as they are, and a space for all else.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters, in lower case, and of all characters beyond ASCII, unchanged."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def _share(counts: np.ndarray, size: int) -> np.ndarray:
    """Smoothed shares of counts in a total, which with two for each kept term is `size`."""
    if size > 2**63 // SHARES:
        counts = counts.astype(object)
    return (1 + (counts + 2) * SHARES // max(1, size)).astype(np.int64)


def _gap(p, q):
    """Distance of two shares."""
    return (p - q) ** 2 // (p + q)


def _best(values: np.ndarray, top: int) -> np.ndarray:
    """Places of the greatest values, ties by place."""
    return np.argsort(-values, kind="stable")[:top]


def _compare(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """Compare all sources of a language over a block of terms: source, other, index, value.

    With an `other` source, the value is what terms that both use add to their distance beyond what
    each adds alone; without one, it is the distance from the whole language of one of the `top` terms.
    """
    sources = rows.drop_duplicates("source").sort_values("source")
    names, unused, sizes = sources["source"].tolist(), sources["unused"].to_numpy(np.int64), sources["size"].tolist()
    place = {name: i for i, name in enumerate(names)}
    columns, column = np.unique(rows["index"], return_inverse=True)
    counts = np.zeros((len(names), len(columns)), np.int64)
    counts[rows["source"].map(place), column] = rows["n"]
    shares, used = np.array([_share(c, size) for c, size in zip(counts, sizes)]), counts > 0
    whole, alone, out = _share(counts.sum(axis=0), int(rows["lang_size"].iloc[0])), [_gap(shares, u) for u in unused], []
    for i, p in enumerate(shares):
        more = np.flatnonzero(used[i] & (p > whole))
        gaps = _gap(p[more], whole[more])
        out += [(names[i], None, columns[more[k]], gaps[k]) for k in _best(gaps, top)]
        for j in range(i + 1, len(names)):
            both = np.flatnonzero(used[i] & used[j])
            extra = _gap(p[both], shares[j][both]) - alone[j][i][both] - alone[i][j][both] + _gap(unused[i], unused[j])
            out.append((names[i], names[j], -1, extra.sum()))
    found = pd.DataFrame(out, columns=["source", "other", "index", "value"])
    found.insert(0, "lang", rows["lang"].iloc[0])
    return found


def vocabulary(docs: DataFrame, min_docs: int) -> list[str]:
    """Terms in `min_docs` documents of one language, each followed by a space and that language, in order."""

    def layers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Stand-ins for a task's documents: layer k has all terms that more than k of them hold.

        A term is in `min_docs` documents if, and only if, it is in as many layers of all tasks.
        """
        seen: dict[str, Counter] = {}

        def passed_on() -> Iterator[pd.DataFrame]:
            for lang, found in seen.items():
                for layer in range(min_docs):
                    found = {t: n for t, n in found.items() if n > layer}
                    if not found:
                        break
                    yield pd.DataFrame({"terms": [[f"{t.decode('utf-8', 'replace')} {lang}" for t in found]]})
            seen.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                seen.setdefault(lang, Counter()).update(set(terms(text)))
            if sum(map(len, seen.values())) > HELD_TERMS:
                yield from passed_on()
        yield from passed_on()

    # A document has one language, so marked terms give each language a vocabulary of its own.  A
    # blank term keeps the vocabulary from being empty.
    blank = docs.sparkSession.range(min_docs).select(F.array(F.lit("")).alias("terms"))
    counter = CountVectorizer(inputCol="terms", minDF=float(min_docs), vocabSize=2**31 - 1)
    return sorted(w for w in counter.fit(docs.select("lang", "text").mapInPandas(layers, "terms array<string>").union(blank)).vocabulary if w)


def term_counts(docs: DataFrame, words) -> DataFrame:
    """Sum the sparse vectors of documents over the broadcast vocabulary: lang, source, index, n."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places: dict[str, dict[bytes, int]] = {}
        for i, word in enumerate(words.value):
            term, _, lang = word.partition(" ")
            places.setdefault(lang, {})[term.encode()] = i
        groups, keys, counts, size = {}, [], [], 0

        def summed() -> pd.DataFrame:
            found, back = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.zeros(len(found), np.int64)
            np.add.at(total, back, np.concatenate(counts))
            names, group = list(groups), found // len(words.value)
            return pd.DataFrame({"lang": [names[g][0] for g in group], "source": [names[g][1] for g in group], "index": found % len(words.value), "n": total})

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                known = places.get(lang, {})
                vector, n = np.unique(np.fromiter(map(known.get, terms(text), repeat(-1)), np.int64), return_counts=True)
                vector, n = vector[vector >= 0], n[vector >= 0]
                if len(vector):
                    keys.append(vector + groups.setdefault((lang, source), len(groups)) * len(words.value))
                    counts.append(n)
                    size += len(vector)
                if size > HELD_ENTRIES:
                    yield summed()
                    groups, keys, counts, size = {}, [], [], 0
        if keys:
            yield summed()

    parts = docs.select("lang", "source", "text").mapInPandas(run, "lang string, source string, index long, n long")
    return parts.groupBy("lang", "source", "index").agg(F.sum("n").alias("n"))


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_docs: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Return lang, source, part, item, value and rank.

    Part 'pair' ranks all other sources of the language by their distance from this one; part 'term'
    ranks the terms that the source uses more than its language does.  Nulls count as empty text, an
    empty lang or source is a value like any other, and repeated rows count each time.  A language
    without any term in `min_docs` documents has distances of 0; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    found = vocabulary(docs, min_docs)
    words, kept = spark.sparkContext.broadcast(found), Counter(w.partition(" ")[2] for w in found)
    counts = term_counts(docs, words).checkpoint()
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("used"))
    kept = spark.createDataFrame(list(kept.items()), "lang string, kept long")
    all_of_lang = Window.partitionBy("lang")
    doubled = lambda total: F.col(total) + 2 * F.col("kept")
    groups = (docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(kept, "lang", "left").na.fill(0, ["total", "used", "kept"])
              .withColumn("lang_total", F.sum("total").over(all_of_lang)).withColumn("size", doubled("total")).withColumn("lang_size", doubled("lang_total"))
              .withColumn("unused", F.expr(f"1 + {2 * SHARES} div greatest(size, 1)")).checkpoint())

    compared = (counts.join(groups, ["lang", "source"]).select("lang", "source", "index", "n", "size", "lang_size", "unused")
                .groupBy("lang", F.floor(F.col("index") / BLOCK_TERMS).alias("block"))
                .applyInPandas(lambda rows: _compare(rows, top_terms), "lang string, source string, other string, index long, value long").checkpoint())
    extra = compared.where("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    # What a source's terms add where the other source has none depends on their counts alone.
    other = groups.select("lang", F.col("source").alias("other"), F.col("unused").alias("other_unused"), F.col("used").alias("other_used"))
    gap = lambda p, q: F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")
    alone = (counts.groupBy("lang", "source", "n").agg(F.count("*").alias("times")).join(groups, ["lang", "source"])
             .withColumn("p", F.expr(f"1 + (cast(n + 2 as decimal(20, 0)) * {SHARES}) div cast(size as decimal(20, 0))"))
             .join(other, "lang").where("source <> other").groupBy("lang", "source", "other").agg(F.sum(gap("p", "other_unused") * F.col("times")).alias("value")))
    turned = lambda df: df.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    added = extra.union(turned(extra)).union(alone).union(turned(alone)).groupBy("lang", "source", "other").agg(F.sum("value").alias("added"))
    neither = (F.col("kept") - F.col("used") - F.col("other_used")) * gap("unused", "other_unused")
    pairs = (groups.join(other, "lang").where("source <> other").join(added, ["lang", "source", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), (F.coalesce("added", F.lit(0)) + neither).alias("value")))
    of_source = Window.partitionBy("lang", "source")
    pairs = pairs.withColumn("rank", F.row_number().over(of_source.orderBy(F.desc("value"), "item")))

    @F.pandas_udf("string")
    def term(places: pd.Series) -> pd.Series:
        return places.map(lambda i: words.value[i].partition(" ")[0])

    # Terms are numbered in their order, so a tie goes to the smaller number.
    typical = (compared.where("other is null").withColumn("rank", F.row_number().over(of_source.orderBy(F.desc("value"), "index")))
               .where(F.col("rank") <= top_terms).select("lang", "source", F.lit("term").alias("part"), term("index").alias("item"), "value", "rank"))
    return pairs.unionByName(typical)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms most typical of each source."""
    return source_divergence(read_table(spark, data_dir, "documents"))
