"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the bag of the character n-grams of its words, with the space before
and after a word as its edge.  Their embeddings are averaged and a linear softmax
gives the two classes.  Embeddings and softmax are trained together.  A word that
was never seen, or is misspelt, still shares most n-grams with those that were.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from encore.llm.labelled import fold, labelled_sample
from encore.llm.texts import BYTE_CODES, LOWER, SPACED, STEP_CODES, mix, pieces, text_bytes, with_columns

SIZES = (4, 5, 6)
BUCKETS = 1 << 18
WIDTH = 2
# The most that is learnt from: labelled documents, and their bytes of text.
SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 12_000_000


def subwords(texts: pa.Array):
    """Buckets of the n-grams of each size, with the text that each stands in."""
    data, at = text_bytes(texts)
    # A space between texts keeps n-grams inside one text and marks the outer edges.
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at) + 1)
    data = np.insert(np.where(SPACED[data], LOWER[data], 0x20).astype(np.uint8), at[1:], 0x20)
    data, owner = np.append(np.uint8(0x20), data), np.append(0, owner)
    spaces = np.append(0, np.cumsum(data == 0x20))
    codes = BYTE_CODES[data]
    total = np.zeros(len(data), np.uint64)
    for n in range(min(max(SIZES), len(data))):
        total[: len(data) - n] += codes[n:] * STEP_CODES[n]
        if n + 1 in SIZES:
            last = len(data) - n
            # Spaces stand at the ends of an n-gram only.
            inner = spaces[n : n + last] == spaces[1 : last + 1]
            here = np.flatnonzero(inner & (spaces[n + 1 :] - spaces[:last] < n))
            yield (mix(total[here]) >> np.uint64(46)).astype(np.int64), owner[np.minimum(here + 1, len(owner) - 1)]


@dataclass
class SubwordModel:
    """What a bucket adds to the log odds of the second class, and the constant part.

    The softmax is linear in the average, so embeddings and softmax weights are
    kept as their product.
    """

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the second class for each text; that of the bias for an empty one."""
        total, n = np.zeros(len(texts)), np.zeros(len(texts))
        for bucket, owner in subwords(texts):
            total += np.bincount(owner, self.weights[bucket], len(texts))
            n += np.bincount(owner, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(n, 1), -500, 500)))


def _bags(texts: pa.Array):
    """Distinct (text, bucket) pairs with the share of the text's n-grams in the bucket."""
    # Room for every n-gram; memory is only taken for what is written.
    most = len(SIZES) * (len(text_bytes(texts)[0]) + 2 * len(texts))
    text, bucket, share = np.empty(most, np.int32), np.empty(most, np.int32), np.empty(most, np.float32)
    first = size = 0
    for part in pieces(pa.record_batch([texts], ["text"]), "text", 500_000):
        found = [owner * BUCKETS + place for place, owner in subwords(part.column(0))]
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
        own, to = keys // BUCKETS, slice(size, size + len(keys))
        text[to], bucket[to] = own + first, keys % BUCKETS
        share[to] = counts / np.bincount(own, counts, part.num_rows)[own]
        first, size = first + part.num_rows, to.stop
    return text[:size], bucket[:size], share[:size]


def _summed(to: np.ndarray, share: np.ndarray, values: np.ndarray, of: np.ndarray, size: int) -> np.ndarray:
    """Sum ``share * values[of]`` by ``to``, a block at a time to save memory."""
    out = np.zeros(size)
    for k in range(0, len(to), 1 << 19):
        part = slice(k, k + (1 << 19))
        out += np.bincount(to[part], share[part] * values[of[part]], size)
    return out


def train(texts: pa.Array, labels: np.ndarray, steps: int = 60, rate: float = 10.0) -> SubwordModel:
    """Fit embeddings and softmax together by Adam on the log loss of all texts.

    ``floor`` keeps the steps of rare n-grams in proportion to their slope, so
    they don't learn single texts by heart.

    Buckets found in a single text are left out.  Without both labels the model
    gives their share to every text.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return SubwordModel(np.zeros(BUCKETS, np.float32), bias)
    text, bucket, part = _bags(texts)
    useful = np.bincount(bucket, minlength=BUCKETS) > 1
    code = (np.cumsum(useful) - 1).astype(np.int32)
    kept = useful[bucket]
    # One after the other, so that only one old array is held beside its copy.
    text = text[kept]
    bucket = bucket[kept]
    bucket = code[bucket]
    part = part[kept]
    rng = np.random.default_rng(3)
    state = [rng.normal(0, 0.1, (WIDTH, useful.sum())), rng.normal(0, 1, (WIDTH, 2)), np.array([0.0, bias])]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in state]
    target = np.eye(2)[labels]
    for step in range(1, steps + 1):
        vectors, softmax, base = state
        mean = np.stack([_summed(text, part, v, bucket, len(labels)) for v in vectors], 1)
        logits = mean @ softmax + base
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - target) / len(labels)
        back = error @ softmax.T
        slopes = [np.stack([_summed(bucket, part, b, text, vectors.shape[1]) for b in back.T]),
                  mean.T @ error, error.sum(0)]
        for x, slope, (m, v), pace, floor in zip(state, slopes, moments, (rate, 0.05, 0.05), (1e-5, 1e-9, 1e-9)):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            x -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + floor)
    vectors, softmax, base = state
    weights = np.zeros(BUCKETS, np.float32)
    weights[useful] = vectors.T @ (softmax[:, 1] - softmax[:, 0])
    return SubwordModel(weights, float(base[1] - base[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, text_bytes: int = SAMPLE_BYTES) -> SubwordModel:
    """Train on a sample of the documents that ``labels`` (``doc_id``, ``toxic``) marks."""
    sample = labelled_sample(docs, labels, "toxic", rows, text_bytes)
    return train(sample.column("text").combine_chunks(), sample.column("label").to_numpy().astype(int))


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``toxicity``, between 0 and 1, to all rows.  A null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS floats
    return with_columns(docs, [StructField("toxicity", DoubleType())], lambda: lambda texts: [sent.value.score(texts)])


def toxic_documents(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the ``labels`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
