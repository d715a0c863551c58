"""SimHash fingerprints of documents, and search within a Hamming radius.

The terms of a text are its pairs of neighbouring words.  Each votes with its
length on the 128 signed bits of its hash, and the signs of the sums are the
fingerprint.  For the search the bits are cut into blocks.  Two fingerprints that
differ in at most ``radius`` bits agree on all others blocks, so one table for
each choice of agreeing blocks finds every such pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from encore.llm.texts import Words, mix, with_columns

BITS = 128
RADIUS = 4
_SIGNS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1


def simhash(texts: pa.Array) -> np.ndarray:
    """Fingerprints as rows of 16 bytes; all 0 for a text without words."""
    words = Words(texts)
    grams, kept = words.ngrams(2)
    ends = np.cumsum(words.counts)
    first = np.repeat(ends - words.counts - np.cumsum(kept) + kept, kept) + np.arange(len(grams))
    last = np.minimum(first + 1, np.repeat(ends, kept) - 1)
    weight = (words.end[last] - words.start[first]).astype(float)
    owner = np.repeat(np.arange(len(texts)) * 256, kept)
    votes = []
    for half in (grams, mix(grams + np.uint64(1))):
        for byte in half.view(np.uint8).reshape(-1, 8).T:
            votes.append(np.bincount(owner + byte, weight, 256 * len(texts)).reshape(-1, 256) @ _SIGNS)
    return np.packbits(np.concatenate(votes, 1) > 0, axis=1)


def with_fingerprint(docs: DataFrame, column: str = "text", name: str = "fingerprint", keep: list[str] | None = None) -> DataFrame:
    """Add the fingerprint of whole texts as a struct of two longs, ``high`` and ``low``.

    Null, empty and wordless texts have fingerprint 0.
    """
    kind = StructType([StructField("high", LongType()), StructField("low", LongType())])

    def compute(texts):
        halves = simhash(texts).view(">i8").astype(np.int64).reshape(-1, 2)
        return [pa.StructArray.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["high", "low"])]

    return with_columns(docs, [StructField(name, kind)], lambda: compute, column, keep)


def as_hex(fingerprint: str) -> Column:
    """A fingerprint column as 32 hex digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(f"{fingerprint}.{h}"), 16, "0") for h in ("high", "low"))))


def distance(a: str, b: str) -> Column:
    """Bits in which two fingerprint columns differ."""
    return sum((F.bit_count(F.col(f"{a}.{h}").bitwiseXOR(F.col(f"{b}.{h}"))) for h in ("high", "low")), F.lit(0))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def find_within(rows: DataFrame, queries: DataFrame, radius: int = RADIUS, spare: int = 2) -> DataFrame:
    """Pairs of distinct fingerprints (``query``, ``found``) that differ in at most ``radius`` bits.

    Both tables have a ``fingerprint`` column.  ``found`` comes with ``copies``,
    the rows of ``rows`` that have it.  The bits are cut into ``radius + spare``
    blocks, and each table is keyed by ``spare`` of them: more make the keys
    more selective and the tables more numerous.
    """
    blocks = radius + spare
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    tables = [sum(c) for c in combinations(masks, spare)]
    keys = F.explode(F.array(*(
        F.xxhash64(F.lit(k), F.col("fingerprint.high").bitwiseAND(F.lit(_signed(m >> 64))),
                   F.col("fingerprint.low").bitwiseAND(F.lit(_signed(m & (2**64 - 1)))))
        for k, m in enumerate(tables)))).alias("key")
    stored_ones = rows.groupBy("fingerprint").agg(F.count("*").alias("copies")).select(
        F.col("fingerprint").alias("found"), "copies", keys)
    asked = queries.select("fingerprint").distinct().select(F.col("fingerprint").alias("query"), keys)
    return (asked.join(stored_ones, (asked["key"] == stored_ones["key"]) & (distance("query", "found") <= radius))
            .select("query", "found", "copies").distinct())
