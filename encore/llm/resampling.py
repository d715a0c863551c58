"""Draw the documents that look most like a target, by hashed n-gram features.

A document's features are its runs of words.  Each falls into one of a fixed number
of buckets by its CRC-32.  Buckets that the target uses more than the documents do
have a high gain, and the mean gain of a document is its weight.  Adding Gumbel
noise to the weights and taking the highest sums draws without replacement, in
proportion to the exponentials of the weights.

CRC-32 is linear: each byte adds a value that only depends on the byte and on how
far it stands from the end of its run.  Those values are looked up in a table and
combined for all runs of a batch at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from encore.llm.storage import stored
from encore.llm.texts import ALPHANUMERIC, LOWER, Words, per_text, pieces, text_bytes, with_columns

BUCKETS = 10_000
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
# Bytes of a run that the table covers at once; longer runs are folded block by block.
BLOCK = 64


def _zeros(crc: np.ndarray) -> np.ndarray:
    """Registers after one more byte of zeros."""
    return (crc >> np.uint32(8)) ^ _BYTE[crc & np.uint32(255)]


_BYTE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _BYTE = (_BYTE >> np.uint32(1)) ^ np.where(_BYTE & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
# What a byte adds when so many bytes of its block follow it.
_PLACES = [_BYTE]
# What the initial register adds to a run of each length.
_START = [np.full(1, 0xFFFFFFFF, np.uint32)]
# What each byte of a register becomes when a whole block follows.
_BEFORE = [np.arange(256, dtype=np.uint32) << np.uint32(8 * _k) for _k in range(4)]
for _ in range(BLOCK):
    _PLACES.append(_zeros(_PLACES[-1]))
    _START.append(_zeros(_START[-1]))
    _BEFORE = [_zeros(_x) for _x in _BEFORE]
_PLACES, _START, _BEFORE = np.array(_PLACES[:BLOCK]), np.concatenate(_START), np.array(_BEFORE)


def crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte range of ``data``; none may be empty."""
    length = end - start
    # The first block of a range is the one that may be shorter.
    block = np.minimum((length - 1) % BLOCK + 1, length)
    crc, at, todo = _START[block], start, np.arange(len(start))
    while len(todo):
        first = np.cumsum(block) - block
        left = np.repeat(first + block, block) - np.arange(block.sum()) - 1
        added = _PLACES[left, data[np.repeat(at + block, block) - 1 - left]]
        crc[todo] ^= np.bitwise_xor.reduceat(added, first)
        at = at + block
        more = at < end[todo]
        todo, at = todo[more], at[more]
        block = np.full(len(todo), BLOCK)
        held = crc[todo]
        crc[todo] = np.bitwise_xor.reduce([_BEFORE[k][(held >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)])
    return ~crc


def features(texts: pa.Array, longest: int = LONGEST, buckets: int = BUCKETS):
    """Buckets of all runs of 1 to ``longest`` words, text by text, features and words of each text.

    A word is a run of digits, letters of either case and non-ASCII characters; the
    words of a run are joined by one space.
    """
    words = Words(texts, ALPHANUMERIC)
    data, n = LOWER[text_bytes(texts)[0]], len(words.start)
    if longest == 1:
        return crc32(data, words.start, words.end) % np.uint32(buckets), words.counts, words.counts
    # The words again with one space after each, so that every run is one byte range.
    size = words.end - words.start + 1
    after = np.cumsum(size)
    source = np.repeat(words.end - after + 1, size) + np.arange(after[-1] if n else 0)
    joined = data[np.minimum(source, len(data) - 1)] if n else data
    joined[after - 1] = 0x20
    ends = np.repeat(np.cumsum(words.counts), words.counts)
    found, owner = [], []
    for k in range(longest):
        first = np.flatnonzero(np.arange(n) + k < ends)
        found.append(crc32(joined, (after - size)[first], after[first + k] - 1) % np.uint32(buckets))
        owner.append(np.repeat(np.arange(len(texts)), words.counts)[first])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.bincount(owner, minlength=len(texts)), words.counts


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task sends one count for each bucket, so what reaches the driver does
    not grow with the texts.
    """
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in pieces(batch, text_column):
                total += np.bincount(features(part.column(text_column), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(text_column).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over its share in the documents.

    Every bucket counts as used once more than it is, so unused ones are neutral.
    """
    buckets = len(documents)
    ratio = (target + 1.0) * float(documents.sum() + buckets) / ((documents + 1.0) * float(target.sum() + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _noise(seed: int, column: str) -> Column:
    """A thousand times Gumbel noise, fixed by the seed and a row's id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0))).cast("long")


def with_importance(
    docs: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` to all rows of ``docs``.

    ``target`` holds example texts in a column of the same name.  ``weight`` is the
    mean gain of a text's features, 0 for a text without words, and ``score`` adds the
    noise of its ``doc_id``.  Null texts are empty; rows with equal or without
    ids have equal noise.  Columns of ``docs`` with one of these names give way.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets, text_column), bucket_counts(target, longest, buckets, text_column))
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    def compute(texts):
        found, counts, words = features(texts, longest, buckets)
        return [words, counts, per_text(sent.value[found], counts) // np.maximum(counts, 1)]

    fields = [StructField(name, LongType()) for name in ("n_words", "n_features", "weight")]
    return with_columns(docs, fields, lambda: compute, text_column).withColumn("score", F.col("weight") + _noise(seed, "doc_id"))


def with_rank(scored: DataFrame, percent: float = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank`` from 1 to the ``percent`` of rows with the highest scores; others have null.

    Only rows of at least ``least_words`` words are counted and drawn, and ties go
    to the smaller ``doc_id``.  Scores are whole numbers of a narrow range, whose
    noise spreads even equal texts over thousands of them.  So a table of how many rows
    have each score tells where the draw ends and how many rows stand before
    each score, and rows are only sorted among those of equal score.
    """
    fits = F.col("n_words") >= least_words
    levels = scored.where(fits).groupBy("score").agg(F.count("*").alias("n")).toArrow().sort_by([("score", "descending")])
    n, score = levels["n"].to_numpy(), levels["score"].to_numpy()
    before = np.cumsum(n) - n
    wanted = math.floor(percent * int(n.sum()) / 100)
    level = [(int(s), int(b)) for s, b in zip(score, before) if b < wanted]
    least = level[-1][0] if level else None
    drawn = fits & (F.col("score") >= F.lit(least)) if level else F.lit(False)
    ahead = F.broadcast(scored.sparkSession.createDataFrame(level, "_level long, _ahead long"))  # one small row for each score
    order = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"))
    ranked = (scored.where(drawn).withColumn("rank", F.row_number().over(order).cast("long"))
              .join(ahead, F.col("score") == F.col("_level"))
              .withColumn("rank", F.col("rank") + F.col("_ahead")).drop("_level", "_ahead")
              .withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))))
    return ranked.unionByName(scored.where(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: float = PERCENT, **options) -> DataFrame:
    """The drawn rows of ``docs`` with their texts, ``weight``, ``score`` and ``rank``."""
    scored = stored(with_importance(docs, target, **options), "importance")
    return with_rank(scored, percent).where("rank is not null")


def document_importance(spark, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document, with the ``benchmark`` texts as the target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("text")
    scored = stored(with_importance(docs, target).drop("text"), "importance")
    return with_rank(scored).select("doc_id", "n_features", "weight", "score", "rank")
