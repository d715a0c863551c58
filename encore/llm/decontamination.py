"""Benchmark passages in training documents, found with suffix arrays.

The words of many documents form a shard, and the shard's suffix array is built
where the documents are read.  Every suffix of the benchmark is binary-searched
in it, which gives all places that repeat the suffix's first words, and from
there the longest verbatim match.  Documents are never shuffled, and memory is
bounded by the shard and by one block of the benchmark.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from encore.llm.storage import stored
from encore.llm.texts import ALPHANUMERIC, Words, filtered, with_columns

WINDOW = 10
SHARD_BYTES = 8 << 20
# Benchmark text that is sent to the executors at once.
BLOCK_BYTES = 16 << 20


def suffix_array(tokens: np.ndarray, ranks: list[np.ndarray] | None = None) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling over what is still tied.

    ``ranks`` receives each suffix's rank by its first 1, 2, 4, ... words; equal
    ranks mean equal words.
    """
    n = len(tokens)
    order = np.argsort(tokens, kind="stable")
    new = np.ones(n + 1, bool)
    new[1:n] = tokens[order[1:]] != tokens[order[:-1]]
    place = np.maximum.accumulate(np.where(new[:n], np.arange(n), 0))
    rank = np.full(n + 1, -1)
    rank[order] = place
    step = 1
    while True:
        if ranks is not None:
            ranks.append(rank.astype(np.int32))
        tied = np.flatnonzero(~(new[:-1] & new[1:]))
        if not len(tied):
            return order
        own = order[tied]
        key = place[tied] * (n + 1) + rank[np.minimum(own + step, n)] + 1
        by = np.argsort(key)
        order[tied], key = own[by], key[by]
        new[tied] = np.append(True, key[1:] != key[:-1])
        place[tied] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        rank[order[tied]] = place[tied]
        step *= 2


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each text, and where each text starts.

    No two marks are the same, so no match runs over the end of a text.
    """
    ends = np.cumsum(words.counts)
    marks = np.arange(len(ends), dtype=np.uint64)
    return np.insert(words.hash, ends, marks), np.append(0, ends + np.arange(1, len(ends) + 1))


def _search(tokens, order, test, starts, widths, after):
    """Where in ``order`` the suffixes begin that are not below (or, ``after``, above) each query."""
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(order))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)]
        right = np.full(len(starts), after)
        same = np.flatnonzero(open_)
        for k in range(widths.max(initial=0)):
            same = same[k < widths[same]]
            if not len(same):
                break
            have = tokens[np.minimum(at[same] + k, len(tokens) - 1)]
            want = test[starts[same] + k]
            differ = (have != want) | (at[same] + k >= len(tokens))
            right[same[differ]] = (have < want)[differ] | (at[same] + k >= len(tokens))[differ]
            same = same[~differ]
        low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def _covered(starts: np.ndarray, widths: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` words lies in one of the runs."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + widths, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def _longest(tokens: np.ndarray, hit: np.ndarray, test: np.ndarray, test_hit: np.ndarray) -> np.ndarray:
    """Length of the longest match with the test that starts at each hit word.

    Hit words of both sides are sorted together.  A suffix shares most with the
    test's suffix just before or after it.
    """
    parts = []
    for words, inside in ((tokens, hit), (test, test_hit)):
        taken = inside.copy()
        taken[1:] |= inside[:-1]  # the word after each run becomes its end mark
        parts.append((words[taken], inside[taken]))
    inside = np.concatenate([x[1] for x in parts])
    words = np.unique(np.concatenate([x[0] for x in parts]), return_inverse=True)[1]
    words[~inside] = len(words) + np.arange((~inside).sum())
    ranks: list[np.ndarray] = []
    order = suffix_array(words, ranks)
    n, own = len(words), len(parts[0][0])
    ours = np.flatnonzero(order < own)
    tests = np.flatnonzero(order >= own)
    after = np.searchsorted(tests, ours)
    longest = np.zeros(own, np.int64)
    for near in (np.maximum(after - 1, 0), np.minimum(after, len(tests) - 1)):
        a, b = order[ours].copy(), order[tests[near]]
        for k in reversed(range(len(ranks))):
            step = np.where(ranks[k][np.minimum(a, n)] == ranks[k][np.minimum(b, n)], 1 << k, 0)
            a, b = a + step, b + step
        longest[order[ours]] = np.maximum(longest[order[ours]], a - order[ours])
    return longest[inside[:own]]


def matches(tokens: np.ndarray, doc_at: np.ndarray, test: np.ndarray, test_at: np.ndarray, window: int):
    """What the texts repeat of the test.

    Gives whether each word is hit; the longest match that starts at each word
    (0 at words that start none); and pairs of text numbers and item numbers that
    match, as lists.  Only matches of ``window`` words, or of a whole shorter item,
    count.  Equal windows are handled as ranges of the suffix array and never
    paired, so memory does not grow with how often a passage is repeated.
    """
    sizes = np.diff(test_at) - 1
    windows = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    starts = np.repeat(test_at[:-1] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    widths = np.repeat(np.minimum(sizes, window), windows)
    order = suffix_array(tokens)
    low = _search(tokens, order, test, starts, widths, False)
    high = _search(tokens, order, test, starts, widths, True)
    found = np.flatnonzero(low < high)
    longest = np.zeros(len(tokens), np.int64)
    if not len(found):
        return longest > 0, longest, []
    starts, widths, low, high = starts[found], widths[found], low[found], high[found]
    for width in np.unique(widths):
        own = widths == width
        longest[order[_covered(low[own], (high - low)[own], len(order))]] = width
    at = np.flatnonzero(longest)
    hit = _covered(at, longest[at], len(tokens))
    whole = np.zeros(len(tokens), np.int64)
    whole[hit] = _longest(tokens, hit, test, _covered(starts, widths, len(test)))
    # Less than a window may match by chance beside a short item; that is no match.
    longest = np.where((longest > 0) & (whole >= window), whole, longest)

    ranges, of = np.unique(np.stack([low, high], 1), axis=0, return_inverse=True)
    of = of.ravel()
    items: list[set[int]] = [set() for _ in ranges]
    for k, item in zip(of.tolist(), (np.searchsorted(test_at, starts, side="right") - 1).tolist()):
        items[k].add(item)
    doc = np.searchsorted(doc_at, order, side="right") - 1
    # The windows of one passage mostly have the same texts and items.
    pairs = {(np.unique(doc[a:b]).tobytes(), frozenset(i)) for (a, b), i in zip(ranges.tolist(), items)}
    return hit, longest, [(np.frombuffer(d, doc.dtype).tolist(), i) for d, i in pairs]


_FOUND = [StructField("n_words", LongType()), StructField("covered words", ArrayType(LongType())),
          StructField("longest_match", LongType()), StructField("items", ArrayType(StringType()))]


def _search_block(docs: DataFrame, items: DataFrame, window: int) -> tuple[DataFrame, Broadcast]:
    """``docs`` with the columns ``_FOUND`` for ``items``, which go to all executors."""
    rows = items.select("item_id", "text").toArrow()
    tokens, at = _with_ends(Words(rows.column("text"), ALPHANUMERIC))
    # The test's own marks must differ from those of the documents.
    ends = at[1:] - 1
    tokens[ends] = np.uint64(2**64 - 1) - tokens[ends]
    sent = docs.sparkSession.sparkContext.broadcast((tokens, at, rows.column("item_id").to_pylist()))

    def prepare():
        test, test_at, names = sent.value

        def compute(texts):
            words = Words(texts, ALPHANUMERIC)
            tokens, doc_at = _with_ends(words)
            hit, longest, pairs = matches(tokens, doc_at, test, test_at, window)
            hits = [set() for _ in range(len(texts))]
            for docs, items in pairs:
                found = {names[i] for i in items} - {None}
                for d in docs:
                    hits[d] |= found
            where = np.flatnonzero(hit)
            ends = np.searchsorted(where, doc_at)
            covered = where - np.repeat(doc_at[:-1], np.diff(ends))
            return [words.counts, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(covered, pa.int64())),
                    np.maximum.reduceat(longest, doc_at[:-1]), pa.array([sorted(x) for x in hits], pa.list_(pa.string()))]
        return compute

    return with_columns(docs, _FOUND, prepare, most=SHARD_BYTES), sent


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to ``docs`` what it repeats of the benchmark's texts.

    ``n_words``; ``n_hit``, the words inside a run of ``window`` words that an
    item has too; ``longest_match`` in words; ``items``, the sorted ids of the
    items with such runs.  An item of fewer words counts as one run.  Case of A-Z,
    punctuation and white space don't matter.  Null or wordless texts and items
    match nothing; an item without an id only lacks in ``items``; repeated items count once.

    A benchmark of more than ``BLOCK_BYTES`` is searched block by block.  The texts
    that a block hits are stored before the next block is sent, and the block is freed.
    """
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
             .withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")))
    blocks = -(-(items.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES) or 1
    count = F.size("covered words").cast("long")
    if blocks == 1:
        found, _ = _search_block(docs, items, window)
        return found.withColumn("n_hit", count).drop("covered words")

    key = F.sha2("text", 256)
    parts = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        found, sent = _search_block(docs.select("text"), block, window)
        parts.append(stored(found.where(count > 0).select(key.alias("key of text"), *(f.name for f in _FOUND[1:]))
                            .dropDuplicates(["key of text"]), "passages"))
        sent.destroy()
    hit = reduce(DataFrame.unionByName, parts).groupBy("key of text").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("covered words")))).cast("long").alias("n_hit"),
        F.max("longest_match").alias("longest_match"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    counted = with_columns(docs.drop("n_hit", "longest_match", "items"), _FOUND[:1],
                           lambda: lambda texts: [Words(texts, ALPHANUMERIC).counts])
    return (counted.withColumn("key of text", key).join(hit, "key of text", "left").drop("key of text")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")),
                          "longest_match": F.coalesce("longest_match", F.lit(0).cast("long")),
                          "items": F.coalesce("items", F.array().cast("array<string>"))}))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that repeat no run of ``window`` words of the benchmark.

    All their columns stay as they are, whatever their names.
    """
    return filtered(docs, lambda rows: find_passages(rows, benchmark, window), "n_hit = 0",
                    ["n_words", "n_hit", "longest_match", "items"])


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """Hit words and items of every document of ``documents`` against the ``benchmark`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match")
