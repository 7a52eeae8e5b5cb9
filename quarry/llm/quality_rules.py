"""Quality rules: repetition and length limits, and distance from each language's usual profile.

Everything is a DataFrame expression, so the rules run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Shorter texts have no reliable profile and are not compared.
MIN_PROFILE_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.26

# Frequent words of English, French, German and Spanish.
COMMON_WORDS = ("the", "of", "and", "to", "in", "is", "that", "de", "la", "le", "et", "les", "des", "en",
                "der", "die", "und", "den", "von", "das", "el", "que", "y", "los", "se")
# Character classes taken out of a text one after another; what remains is the last class.
CHARACTER_CLASSES = (r"\p{Ll}+", r"\s+", r"[.,;:'\"?()-]+", r"\p{Lu}+", r"\p{N}+")


def _let(value: Column, use) -> Column:
    """`use(value)` with `value` computed once."""
    return F.transform(F.array(value), use)[0]


def _times(words: Column, word: str) -> Column:
    return F.size(F.filter(words, lambda w: w == word)).cast("double")


def _repeat_words(words: Column) -> Column:
    """Words inside five-word windows that a text holds twice or more."""
    windows = F.when(F.size(words) >= 5, F.transform(F.sequence(F.lit(0), F.size(words) - 5), lambda i: F.struct(F.xxhash64(*[F.get(words, i + j) for j in range(5)]).alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        same = lambda k, j: F.coalesce(F.get(s, k)["h"] == F.get(s, j)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(F.transform(s, lambda x, k: F.struct(x["i"].alias("i"), (same(k, k - 1) | same(k, k + 1)).alias("r"))), lambda x: x["r"]), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        return F.aggregate(F.transform(p, lambda x, k: F.least(F.lit(5), F.coalesce(F.get(p, k + 1) - x, F.lit(5)))), F.lit(0), lambda a, b: a + b)

    return F.coalesce(_let(F.sort_array(windows), lambda s: _let(repeated(s), covered)), F.lit(0)).cast("long")


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return _let(total, lambda t: F.transform(counts, lambda c: F.when(t > 0, c / t).otherwise(0.0)))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, 0 to 1."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2), F.lit(0.0), lambda a, b: a + b)))


def with_profiles(docs: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add struct `out`: words, and the shares of character classes and of common words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = f"_{out}_rest"
    strip = lambda s, k: F.regexp_replace(s, CHARACTER_CLASSES[k], "")

    def lengths(s: Column, k: int) -> Column:
        if k == len(CHARACTER_CLASSES):
            return F.array(F.length(s).cast("double"))
        return _let(strip(s, k), lambda t: F.concat(F.array((F.length(s) - F.length(t)).cast("double")), lengths(t, k + 1)))

    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    docs = docs.withColumn(rest, words)
    common = F.filter(F.transform(rest, F.lower), lambda w: w.isin(*COMMON_WORDS))
    counts = _let(common, lambda c: F.concat(
        F.array(*[_times(c, x) for x in COMMON_WORDS]),
        F.array((F.size(rest) - F.size(c)).cast("double"))))
    return docs.withColumn(out, F.struct(F.col(rest).alias("words"), _shares(lengths(text, 0)).alias("characters"),
                                         _shares(counts).alias("common"))).drop(rest)


def language_references(profiled: DataFrame, lang_col: str, profile: str) -> DataFrame:
    """Mean histograms of each language over all texts long enough to compare."""
    mean = lambda field, n: F.array(*[F.avg(F.col(f"{profile}.{field}")[i]) for i in range(n)])
    return (profiled.where(F.size(f"{profile}.words") >= MIN_PROFILE_WORDS).groupBy(F.col(lang_col).alias("ref_lang"))
            .agg(mean("characters", len(CHARACTER_CLASSES) + 1).alias("ref_characters"), mean("common", len(COMMON_WORDS) + 1).alias("ref_common")))


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", out_col: str = "rules") -> DataFrame:
    """Add the rule figures and the verdict `kept` of each whole text as struct `out_col`.

    Base rules reject texts of fewer than 10 words or with over 20% of their words in repeated
    five-word windows.  Of the others, texts of 50 words or more are rejected if their character or
    common-word histogram is too far from the mean of their language; a null language is a
    language of its own.  Null and empty texts have no words and are rejected.
    """
    profiled = with_profiles(docs, text_col, "_profile")
    references = language_references(profiled, lang_col, "_profile")
    lines = F.filter(F.split(F.coalesce(text_col, F.lit("")), "\n", -1), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    text, words = F.coalesce(F.col(text_col), F.lit("")), F.col("_profile.words")
    base = profiled.withColumn(out_col, F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(words, _repeat_words).alias("n_repeat_words")))
    n, repeated = F.col(f"{out_col}.n_words"), F.col(f"{out_col}.n_repeat_words")
    joined = base.withColumn("_profile", F.col("_profile").dropFields("words")).join(
        references, F.col(lang_col).eqNullSafe(F.col("ref_lang")), "left")
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    characters = F.coalesce(_distance(F.col("_profile.characters"), F.col("ref_characters")), F.lit(0.0))
    common = F.coalesce(_distance(F.col("_profile.common"), F.col("ref_common")), F.lit(0.0))
    near = (n < MIN_PROFILE_WORDS) | ((characters <= MAX_CHARACTER_DISTANCE) & (common <= MAX_WORD_DISTANCE))
    return joined.withColumn(out_col, F.col(out_col).withField("base_failed", failed).withField("character_distance", characters)
                             .withField("word_distance", common).withField("kept", ~failed & near)
                             ).drop("_profile", "ref_lang", "ref_characters", "ref_common")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: rule figures, distances from its language's profile, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(docs).select("doc_id", "rules.*")
