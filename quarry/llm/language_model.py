"""Probability of whole texts under a recurrent model with word classes.

A word's probability is that of its class after all words before it, from a gated recurrent network,
times its share in the class, from counts over the whole corpus.  The most frequent words are classes
of their own; the others are classed by how they end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import recurrent
from quarry.llm.tables import read_table
from quarry.session import ensure_checkpoint_dir

UNITS = 16
# Classes: the end of a text, words of their own, frequent endings, and all other endings.
OWN_WORDS, ENDINGS = 39, 23
CLASSES = OWN_WORDS + ENDINGS + 2
# The most frequent words, which every task holds with their counts; other words are joined with theirs.
TABLE_WORDS = 2**18
# Documents, about, from which one task learns the weights that all tasks start with.
FIRST_DOCUMENTS = 3000
FIRST_PASSES = 3
# Words that a task reads side by side, and distinct words that it counts, before it passes them on.
HELD_WORDS = 8_000_000
COUNTED_WORDS = 1_000_000


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def count_words(texts: DataFrame, held: int = COUNTED_WORDS) -> DataFrame:
    """How often each word stands in the column `text`, with one end per text as the null word: word, n."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words(text))
                if len(seen) > held:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
            yield pd.DataFrame({"word": [None], "n": [len(batch)]})
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.select("text").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


class _Ids(dict):
    """Numbers of the words in the table; any other word has a number by its ending, from `first` on."""

    def __init__(self, table: list[bytes], endings: list[bytes]):
        super().__init__(zip(table, range(len(table))))
        self.first, self.endings = len(table), {e: i for i, e in enumerate(endings)}

    def __missing__(self, word: bytes) -> int:
        return self.first + self.endings.get(word[-2:], ENDINGS)


@dataclass
class Lexicon:
    """What every task knows of the words: bounded lists, whatever the corpus."""

    table: list[bytes]
    counts: np.ndarray
    endings: list[bytes]
    class_totals: np.ndarray

    def ids(self) -> _Ids:
        return _Ids(self.table, self.endings)

    def classes(self) -> np.ndarray:
        """Class of each number that `ids` gives; class 0 is the end."""
        endings = {e: i for i, e in enumerate(self.endings)}
        by_ending = [endings.get(w[-2:], ENDINGS) for w in self.table[OWN_WORDS:]] + list(range(ENDINGS + 1))
        return np.array([*range(1, 1 + len(self.table[:OWN_WORDS])), *(1 + OWN_WORDS + np.array(by_ending))], np.uint8)


def make_lexicon(counts: DataFrame) -> Lexicon:
    """The most frequent words, the most frequent endings, and the words counted in each class."""
    known = counts.where("word is not null")
    # Words as frequent as the last one that fits are all in or all out.
    so_far = Window.orderBy(F.desc("n"))
    fits = known.groupBy("n").agg(F.count("*").alias("words")).select("n", F.sum("words").over(so_far).alias("so_far")).where(F.col("so_far") <= TABLE_WORDS)
    least = fits.agg(F.min("n")).first()[0]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"words": [b" ".join(batch["word"])], "counts": [batch["n"].to_numpy(np.int64).tobytes()]})

    packed = known.where(F.col("n") >= least).mapInPandas(pack, "words binary, counts binary").collect()
    pairs = [(-n, w) for r in packed for w, n in zip(bytes(r["words"]).split(), np.frombuffer(r.counts, np.int64).tolist())]
    pairs.sort()
    table, table_counts = [w for _, w in pairs], np.array([-n for n, _ in pairs], np.int64)
    # There are 65,792 endings of one or two bytes at most.
    by_ending = Counter({bytes(r.ending): r.n for r in known.groupBy(F.substring("word", -2, 2).alias("ending")).agg(F.sum(F.col("n") + 1).alias("n")).collect()})
    for word, n in zip(table[:OWN_WORDS], table_counts.tolist()):
        by_ending[word[-2:]] -= n + 1
    frequent = sorted(by_ending.items(), key=lambda x: (-x[1], x[0]))
    # Each class by ending has room for one word that was never seen.
    totals = np.ones(CLASSES)
    totals[1 : 1 + len(table[:OWN_WORDS])] = table_counts[:OWN_WORDS] + 1
    for i, (_, n) in enumerate(frequent):
        totals[1 + OWN_WORDS + min(i, ENDINGS)] += n
    return Lexicon(table, table_counts, [e for e, _ in frequent[:ENDINGS]], totals)


def encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Turn `text` into classes, with sums of the logs of counts and class totals, and the words outside the table."""
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, lexicon.classes()))

    @F.pandas_udf("n_words long, n_known long, counted double, shares double, classes binary, rare array<binary>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, classes = shared.value
        ids, counts = known.ids(), np.append(np.log10(known.counts + 1.0), np.zeros(ENDINGS + 1))
        parts = counts, np.log10(known.class_totals)[classes]
        for texts in batches:
            rows = []
            for text in texts:
                found = words(text)
                numbers = np.fromiter(map(ids.__getitem__, found), np.int32, len(found))
                rare = [found[i] for i in np.flatnonzero(numbers >= ids.first)]
                rows.append((len(found), len(found) - len(rare), *(p[numbers].sum() for p in parts), classes[numbers].tobytes() + b"\0", rare))
            yield pd.DataFrame(rows, columns=["n_words", "n_known", "counted", "shares", "classes", "rare"])

    return docs.withColumn("s", run("text")).drop("text").select("*", "s.*").drop("s")


def _sequences(classes: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(c, np.uint8) for c in classes]


def train(encoded: DataFrame, weights: np.ndarray, rate: float, passes: int = 1) -> np.ndarray:
    """Weights after training on all rows, averaged over tasks by the number of words that each has read."""
    shared = encoded.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trainer, held, size, read = recurrent.Trainer(recurrent.shaped(shared.value, CLASSES, UNITS), rate), [], 0, 0

        def learn() -> None:
            for _ in range(passes if held else 0):
                trainer.learn(held)

        for batch in batches:
            for sequence in _sequences(batch["classes"]):
                held.append(sequence)
                size += len(sequence)
                if size > HELD_WORDS:
                    learn()
                    read, held, size = read + size, [], 0
        learn()
        if read + size:
            yield pd.DataFrame({"words": [read + size], "weights": [recurrent.flat(trainer.weights)]})

    found = encoded.select("classes").mapInPandas(run, "words long, weights array<float>").select("words", F.posexplode("weights").alias("at", "w"))
    # As many rows as the network has weights.
    mean = found.groupBy("at").agg((F.sum(F.col("w") * F.col("words")) / F.sum("words")).alias("w")).orderBy("at").collect()
    return np.array([r.w for r in mean], np.float32) if mean else weights


def text_likelihood(docs: DataFrame, learnt: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return for each row: id, n_tokens (words and one end), n_known, train_tokens, base_score and score.

    Both scores are log10 probabilities of the whole text: base_score from word counts alone, score
    from the model.  Counts and network come from all rows for which `learnt` holds; n_known counts
    tokens that stand in these, train_tokens all their tokens.  Null and empty texts are one end;
    repeated rows count, and come out, each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(learnt, F.lit(False)).alias("learnt"), F.col(text_col).alias("text"))
    counts = count_words(docs.where("learnt")).checkpoint()
    total, distinct, ends = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word").isNull(), F.col("n"))), F.lit(0))).first()
    # Row numbers hold only while rows are not computed again, so they are written.
    encoded = encode(docs, make_lexicon(counts)).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    learning = encoded.where("learnt")
    some = learning.sample(min(1.0, FIRST_DOCUMENTS / max(1, ends)), seed=5).repartition(1)
    weights = train(some, recurrent.flat(recurrent.first_weights(CLASSES, UNITS)), 0.01, passes=FIRST_PASSES)
    shared = docs.sparkSession.sparkContext.broadcast(train(learning, weights, 0.002))

    @F.pandas_udf("double")
    def chance(classes: pd.Series) -> pd.Series:
        network, out, held, size = recurrent.shaped(shared.value, CLASSES, UNITS), [], [], 0
        for sequence in _sequences(classes):
            held.append(sequence)
            size += len(sequence)
            if size > HELD_WORDS:
                out.append(recurrent.log_chances(network, held))
                held, size = [], 0
        return pd.Series(np.concatenate([*out, recurrent.log_chances(network, held)]) / np.log(10))

    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_counted")))
    both = encoded.withColumn("chance", chance("classes")).drop("rare", "classes").join(rare, "row", "left").na.fill(0, ["more", "more_counted"])
    counted, n_tokens = F.col("counted") + F.col("more_counted"), F.col("n_words") + 1
    base = counted + float(np.log10(ends + 1)) - n_tokens * float(np.log10(total + distinct + 1))
    return both.select(F.col("id").alias(id_col), n_tokens.alias("n_tokens"), (F.col("n_known") + F.col("more") + int(ends > 0)).alias("n_known"),
                       F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("chance") + counted - F.col("shares")).alias("score"))


def held_out(id_col: str = "doc_id") -> Column:
    """The seventh of all documents that the model doesn't learn from; rows without id are learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: log10 probability of its text by word counts and by the recurrent model."""
    scored = text_likelihood(read_table(spark, data_dir, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
