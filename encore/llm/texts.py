"""Texts of an Arrow batch as arrays: bytes, word hashes and word n-grams.

All functions work on many texts at once, end to end in one byte array, so the
cost is a few array passes and not a Python step per word.  Hashes are 64 bits
and the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Bytes of text that are turned into arrays at once.  Longer texts go whole.
PIECE_BYTES = 1 << 19

_rng = np.random.default_rng(20240611)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
STEP_CODES = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# A word is a run of these bytes.  All bytes of non-ASCII characters count.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each starts (one more for the end).

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    at = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return data, at - at[0]


def _power(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            _powers[k] = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])
    return _powers


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same wherever the bytes stand."""
    up, down = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


class Words:
    """Words of many texts: ``hash``, byte range ``start``/``end``, and ``counts`` per text."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = True):
        data, at = text_bytes(texts)
        if lower:
            data = LOWER[data]
        inside = word_bytes[data]
        new, last = inside.copy(), inside.copy()
        new[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = at[:-1] < at[1:]
        new[at[:-1][full]] = inside[at[:-1][full]]
        last[at[1:][full] - 1] = inside[at[1:][full] - 1]
        self.start, self.end = np.flatnonzero(new), np.flatnonzero(last) + 1
        self.counts = np.diff(np.searchsorted(self.start, at))
        self.hash = hashes(data, self.start, self.end)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a text, and how many each text has.

        A text with fewer words, but not none, gives its whole sequence as one.
        """
        return ngrams(self.hash, self.counts, n)


def ngrams(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``Words.ngrams`` for any word codes."""
    first = np.cumsum(counts) - counts
    out = np.zeros(len(words), np.uint64)
    for k in range(min(n, len(words))):
        out[: len(words) - k] += words[k:] * STEP_CODES[k]
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        run = words[first[i] : first[i] + counts[i]]
        out[first[i]] = np.sum(run * STEP_CODES[: len(run)], dtype=np.uint64)
    kept = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    place = np.arange(len(words)) - np.repeat(first, counts)
    return mix(out[place < np.repeat(kept, counts)]), kept


def per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 where it has none."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    at = np.concatenate([[0], np.cumsum(counts)])
    return sums[at[1:]] - sums[at[:-1]]


def pieces(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of at most ``most`` bytes of text, or one row."""
    _, at = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        after = max(first + 1, int(np.searchsorted(at, at[first] + most, side="right")) - 1)
        yield batch.slice(first, after - first)
        first = after


_kept: dict = {}
_used: set = set()


def kept(key, make: Callable[[], object]):
    """What ``make`` returns, kept by the worker process for as long as each of its tasks asks for it."""
    _used.add(key)
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def _started(prepare: Callable):
    """Result of ``prepare``.  What only earlier tasks of this worker process needed is let go."""
    _used.clear()
    compute = prepare()
    for key in _kept.keys() - _used:
        del _kept[key]
    return compute


def with_columns(
    docs: DataFrame, fields: list[StructField], prepare: Callable[[], Callable[[pa.Array], list]],
    text_column: str = "text", keep: list[str] | None = None, most: int = PIECE_BYTES,
) -> DataFrame:
    """Rows of ``docs`` with columns computed from whole texts, in one pass without a shuffle.

    ``prepare`` runs once a task and returns the function from texts to columns.
    ``keep`` names the columns that stay (all by default); a column of ``docs``
    that has the name of a new one gives way to it.
    """
    new = {f.name.lower() for f in fields}
    names = [f.name for f in docs.schema if f.name.lower() not in new and (keep is None or f.name in keep)]
    schema = StructType([*(docs.schema[n] for n in names), *fields])

    def run(batches):
        compute = _started(prepare)
        for batch in batches:
            for part in pieces(batch, text_column, most):
                made = compute(part.column(text_column))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), *map(pa.array, made)], [*names, *(f.name for f in fields)])
        batch = part = made = None
        pa.default_memory_pool().release_unused()  # the worker process lives on

    read = list(dict.fromkeys([*names, text_column]))
    return docs.select(*(f"`{n}`" for n in read)).mapInArrow(run, schema)


def filtered(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str, made: list[str]) -> DataFrame:
    """Rows of ``docs`` for which ``condition`` holds on what ``judge`` adds to them.

    ``made`` names the columns that ``judge`` adds.  Those of ``docs`` with such a name
    are set aside meanwhile, so every column comes out as it was.
    """
    own = {c: f"own column {k}" for k, c in enumerate(docs.columns) if c.lower() in made}
    kept = judge(docs.withColumnsRenamed(own)).where(condition)
    return kept.select(*(F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns))
