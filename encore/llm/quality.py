"""Document quality by logistic regression on hashed word n-grams, learnt online.

Words are runs of letters and digits or runs of other signs, so marks stuck to
words count alike wherever they stand.  A word that repeats the one before it
becomes a shared repeat mark, so repetition is seen in words that were never
learnt.  The weights follow the regularised leader, which keeps most at exactly 0.
A score is one sparse dot product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from encore.llm.labelled import fold, labelled_sample
from encore.llm.texts import SPACED, Words, ngrams, pieces, with_columns

BITS = 20
# The most that is learnt from: labelled documents, and their bytes of text.
SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 16_000_000

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_REPEAT = np.uint64(7)


def features(texts: pa.Array):
    """Buckets of the words and word pairs of all texts, and the text that each stands in."""
    n = len(texts)
    found = []
    for kind in (_LETTERS, SPACED & ~_LETTERS):
        words = Words(texts, kind, lower=False)
        found.append((words.start, words.hash, np.repeat(np.arange(n), words.counts)))
    start, codes, owner = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(start, kind="stable")
    codes, owner = codes[order], owner[order]
    again = np.flatnonzero((codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])) + 1
    codes[again] = _REPEAT
    counts = np.bincount(owner, minlength=n)
    buckets, owners = [], []
    for size in (1, 2):
        grams, kept = ngrams(codes, counts, size)
        buckets.append((grams >> np.uint64(64 - BITS)).astype(np.int64))
        owners.append(np.repeat(np.arange(n), kept))
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class NgramModel:
    """One weight for each bucket, and the constant part."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; that of the bias for an empty one."""
        bucket, owner = features(texts)
        total = np.bincount(owner, self.weights[bucket], len(texts))
        n = np.bincount(owner, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.sqrt(np.maximum(n, 1)), -500, 500)))


def train(texts: pa.Array, labels: np.ndarray, rounds: int = 3, alpha: float = 1.0, l1: float = 0.02, l2: float = 0.5) -> NgramModel:
    """Learn from one text after the other, ``rounds`` times over, by FTRL-proximal updates.

    Each coordinate has its own rate.  A weight stays 0 until its summed slope
    exceeds ``l1``.
    """
    slope, square = np.zeros(1 << BITS), np.zeros(1 << BITS)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias, seen = float(np.log(share / (1 - share))), 1.0

    def weights(at):
        z = slope[at]
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(square[at])) / alpha + l2))

    for _ in range(rounds):
        first = 0
        for part in pieces(pa.record_batch([texts], ["text"]), "text"):
            bucket, owner = features(part.column(0))
            keys, counts = np.unique((owner << BITS) + bucket, return_counts=True)
            ends = np.searchsorted(keys, np.arange(part.num_rows + 1) << BITS)
            for k, label in enumerate(labels[first : first + part.num_rows]):
                at = keys[ends[k] : ends[k + 1]] & ((1 << BITS) - 1)
                n = counts[ends[k] : ends[k + 1]]
                value = n / np.sqrt(max(n.sum(), 1))
                now = weights(at)
                error = 1 / (1 + np.exp(-np.clip(bias + now @ value, -500, 500))) - label
                step = error * value
                slope[at] += step - (np.sqrt(square[at] + step**2) - np.sqrt(square[at])) / alpha * now
                square[at] += step**2
                seen += error**2
                bias -= 0.1 * error / np.sqrt(seen)
            first += part.num_rows
    return NgramModel(weights(slice(None)).astype(np.float32), float(bias))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, text_bytes: int = SAMPLE_BYTES) -> NgramModel:
    """Train on a sample of the documents that ``labels`` (``doc_id``, ``quality``) marks."""
    sample = labelled_sample(docs, labels, "quality", rows, text_bytes)
    return train(sample.column("text").combine_chunks(), sample.column("label").to_numpy().astype(int))


def score_quality(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add ``quality_score``, between 0 and 1, to all rows.  A null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # 2**BITS floats
    return with_columns(docs, [StructField("quality_score", DoubleType())], lambda: lambda texts: [sent.value.score(texts)])


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the ``labels`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(docs, labels.where(fold("doc_id", 3) != 1))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
