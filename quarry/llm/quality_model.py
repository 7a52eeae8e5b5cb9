"""Document quality classifier: hashed word n-grams and logistic regression.

The model is fitted with follow-the-regularised-leader updates on a bounded sample of labelled
documents and scores every document as a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hashing import BY_KIND, mix, word_hashes
from quarry.llm.tables import read_table

BUCKET_BITS = 18
# Labelled documents that the model is fitted on at most, chosen by a hash of their id.
TRAIN_ROWS = 8000
EPOCHS = 3
GOOD_SCORE = 0.3


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of a text's words and word pairs with their weights, of length 1 in total.

    Punctuation next to a word is a word of its own, and all pairs that repeat a word share one
    bucket.  An empty text has the constant bucket 0 alone.
    """
    words = word_hashes(text, BY_KIND)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    pairs[words[:-1] == words[1:]] = 1
    hashes = np.concatenate((words, pairs)) & np.uint64(2**BUCKET_BITS - 1)
    buckets, counts = np.unique(hashes.astype(np.int64), return_counts=True)
    values = counts / max(1.0, float(np.sqrt((counts.astype(float) ** 2).sum())))
    return np.append(buckets, 0), np.append(values, 1.0)


def fit(texts: list[str | None], labels: list[int], alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates, one document at a time."""
    z, n = np.zeros(2**BUCKET_BITS), np.zeros(2**BUCKET_BITS)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    rows = [features(t) for t in texts]
    for epoch in range(EPOCHS):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            i, x = rows[k]
            i, x = i[:-1], x[:-1]
            i, x = np.append(i[i != 0], 0), np.append(x[i != 0], 1.0)
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[k]) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(np.arange(2**BUCKET_BITS)).astype(np.float32)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Fit the model in one task; `labelled` must be bounded by the caller.  No rows give zero weights."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches])
        yield pd.DataFrame({"weights": [fit(rows["text"].tolist(), rows["label"].astype(int).tolist()).tobytes()]})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where("label is not null")
    return np.frombuffer(rows.repartition(1).mapInPandas(run, "weights binary").first()[0], np.float32)


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Add the probability of good quality of each whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        w = shared.value
        return pd.Series([1 / (1 + np.exp(-float(np.clip(w[i] @ x, -35, 35)))) for i, x in map(features, texts)], dtype="float64")

    return docs.withColumn(out_col, run(F.col(text_col)))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_ROWS) -> DataFrame:
    """At most `limit` labelled documents outside the held-out fifth, the same ones at each run."""
    chosen = (labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: held out or not, the quality score and the predicted label."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = train(training_rows(docs, read_table(spark, data_dir, "labels")))
    return score(docs, weights).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
