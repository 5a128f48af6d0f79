"""A text quality score: logistic regression on hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates, which leave most of them at zero. A
score is the sparse dot product of a text's n-gram frequencies with the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 18
GOOD_SCORE = 0.7

# Labelled documents that the weights are learned from, picked by hash of their ids.
TRAINING_DOCUMENTS = 10_000

_TOKEN = re.compile(r"\w+|[^\w\s]+")
# Stand for a word in capitals, and for a word equal to the one before it.
_CAPITALS, _REPEAT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_MIX, _SHIFT = np.uint64(0xFF51AFD7ED558CCD), np.uint64(46)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a whole text's word 1-grams and 2-grams, and the square roots of their frequencies.

    Marks like ``!!`` are words of their own. The squares sum to 1; no words: no buckets.
    """
    words = _TOKEN.findall(text or "")
    if not words:
        return np.zeros(0, np.int32), np.zeros(0)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    capitals = np.fromiter(map(str.isupper, words), bool, len(words)) & (np.fromiter(map(len, words), np.int64, len(words)) > 1)
    again = np.zeros(len(words), bool)
    again[1:] = single[1:] == single[:-1]
    single[capitals] = _CAPITALS
    single[again] = _REPEAT
    double = (single[:-1] ^ (single[1:] >> np.uint64(1))) * _MIX
    found, counts = np.unique(np.concatenate([single * _MIX, double]) >> _SHIFT, return_counts=True)
    return found.astype(np.int32), np.sqrt(counts / counts.sum())


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    rounds: int = 3,
    rate: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> np.ndarray:
    """Weights after FTRL-proximal updates over ``examples`` (buckets, values, label); the last is the bias."""
    pull, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at) -> np.ndarray:
        z = pull[at]
        w = -(z - np.sign(z) * l1) / ((1 + np.sqrt(squares[at])) / rate + l2)
        return np.where(np.abs(z) > l1, w, 0.0)

    for _ in range(rounds):
        for buckets, values, label in examples:
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            pull[at] += slope - (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate * w
            squares[at] += slope**2
    return weights(np.arange(BUCKETS + 1))


def learn_quality(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Learn weights from ``labels.quality`` of at most ``max_documents`` labelled rows of ``docs``.

    The bounded sample meets in one task; the driver gets the weights. Rows with a null id, text or
    quality are no examples. Without examples the weights are zero and every score is 0.5.
    """
    picked = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(max_documents)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (*ngrams(text.as_py()), label.as_py())
            for batch in batches
            for text, label in zip(batch["text"], batch["quality"])
        ]
        weights = follow_the_leader(examples).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    fitted = (
        docs.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select("text", "quality", F.xxhash64("doc_id", F.lit(1)).alias("turn"))
        .repartition(1)
        .sortWithinPartitions("turn", "text", "quality")
        .select("text", "quality")
        .mapInArrow(run, "weights binary")
        .first()
    )
    return np.frombuffer(fitted.weights, np.float32) if fitted else np.zeros(BUCKETS + 1, np.float32)


def quality_score(text: str, weights: np.ndarray) -> Column:
    """The score (0 to 1, higher is better) of the text column named ``text``; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = np.array([weights[buckets] @ values for buckets, values in map(ngrams, texts)], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + weights[BUCKETS], -35, 35))))

    return score(F.col(text).cast("string"))


def score_documents(docs: DataFrame, weights: np.ndarray, good_score: float = GOOD_SCORE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score`` and ``predicted`` (1 from ``good_score`` on).

    Only the text counts, so copies get equal scores. Empty and null texts get the score of a text
    without evidence. An empty table gives no rows; other columns are ignored.
    """
    return docs.select("doc_id", quality_score("text", weights).alias("score")).withColumn(
        "predicted", (F.col("score") >= good_score).cast("int")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the ids, picked by hash, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = score_documents(docs, learn_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
