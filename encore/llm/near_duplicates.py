"""Near-duplicate documents by MinHash with tensored banding.

A document's set holds its distinct runs of five words.  Two small collections
of half keys, each of a few minhashes, are computed per set.  Every pair of one
half key from each collection is a table key, so 2 x 8 half keys serve 64
tables and the number of minhashes is about the square root of what 64 separate
keys take.  Sets that share a key are candidates, and links are confirmed on the
full sets.

Sets, not documents, are compared: all copies with one set are a single row.
An exact bound drops the sets whose unshared part is too large for any link.  The
rest are gathered by chains of shared keys, and each such cluster is compared in
blocks of bounded size.  A block gives one row per linked set, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from encore.llm.components import connected_components
from encore.llm.storage import stored
from encore.llm.texts import Words, mix, pieces, with_columns

WORDS = 5
# Half keys in each of the two collections, and minhashes in each half key.  A
# pair of likeness 0.85 shares no key with probability 7e-5.
HALVES = 8
ROWS = 2
# Shingles in a block of sets that are compared with each other.
BLOCK = 1_000_000
# Bits of the filter that spares the second pass most documents (8 MB at most).
FILTER_BITS = 1 << 26

_rng = np.random.default_rng(85)
_FACTORS = _rng.integers(1, 2**63, 2 * HALVES * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _distinct(texts: pa.Array, words: int):
    """Sorted distinct shingle hashes of each text, end to end, and their counts."""
    grams, counts = Words(texts).ngrams(words)
    grams = grams.view(np.int64)
    at = np.cumsum(counts)[:-1]
    sets = [np.unique(x) for x in np.split(grams, at)]
    return np.concatenate(sets) if sets else grams, np.array([len(x) for x in sets], np.int64)


def _set_ids(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set of distinct shingles."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams.view(np.uint64)))])
    at = np.concatenate([[0], np.cumsum(counts)])
    return mix(sums[at[1:]] - sums[at[:-1]] + counts.astype(np.uint64)).view(np.int64)


def signatures(docs: DataFrame, words: int = WORDS, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles``, ``set_id`` and the two collections ``left``, ``right`` of half keys.

    Texts without words have 0 shingles and null in the other columns.
    """
    def prepare():
        def compute(texts):
            grams, counts = _distinct(texts, words)
            full = counts > 0
            starts = (np.cumsum(counts) - counts)[full]
            halves = np.zeros((2 * HALVES, len(starts)), np.uint64)
            if len(starts):
                values = grams.view(np.uint64)
                for k, factor in enumerate(_FACTORS):
                    halves[k // ROWS] = mix(halves[k // ROWS] + np.minimum.reduceat(values * factor, starts))
            made = np.zeros((2 * HALVES, len(counts)), np.int64)
            made[:, full] = halves.view(np.int64)
            lists = [
                pa.ListArray.from_arrays(
                    pa.array(np.arange(len(counts) + 1, dtype=np.int32) * HALVES),
                    pa.array(np.ascontiguousarray(part.T).ravel()), mask=pa.array(~full))
                for part in (made[:HALVES], made[HALVES:])]
            return [counts, pa.array(_set_ids(grams, counts), mask=~full), *lists]
        return compute

    return with_columns(docs, [
        StructField("n_shingles", LongType()), StructField("set_id", LongType()),
        StructField("left", ArrayType(LongType())), StructField("right", ArrayType(LongType())),
    ], prepare, keep=keep)


def _shingle_sets(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """``set_id`` and ``shingles`` of the documents in ``chosen`` (``doc_id``, ``set_id``).

    A bitmap of hashed ids, of fixed size, spares other documents the work; a
    join removes the few that it lets through.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    parts = (chosen.select(slot.alias("s"))
             .groupBy(F.bitmap_bucket_number("s").alias("k"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("s")).alias("bits")).collect())
    bits = docs.sparkSession.sparkContext.broadcast({r.k: bytes(r.bits) for r in parts})

    width = 8 * 4096  # bits in one bitmap

    def run(batches):
        maps = {k: np.frombuffer(v, np.uint8) for k, v in bits.value.items()}
        for batch in batches:
            at = batch.column("slot").to_numpy() - 1
            found = np.zeros(len(at), bool)
            for k in np.unique(at // width):
                if k + 1 in maps:
                    here = np.flatnonzero(at // width == k)
                    bit = at[here] % width
                    found[here] = maps[k + 1][bit // 8] >> (bit % 8).astype(np.uint8) & 1
            for part in pieces(batch.filter(pa.array(found)), "text"):
                grams, counts = _distinct(part.column("text"), words)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_ids(grams, counts), mask=counts == 0),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(grams))], ["set_id", "shingles"])

    rows = docs.select("text", slot.alias("slot")).mapInArrow(run, "set_id long, shingles array<long>")
    return rows.join(chosen.select("set_id").distinct(), "set_id").dropDuplicates(["set_id"])


def _linked_to(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first position among those it reaches over links.

    A set is compared only with those that no component holds yet.  The first of a
    group of near copies mostly reaches all others at once, so the group takes time
    in proportion to its size.
    """
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    owners = np.repeat(np.arange(len(sets)), sizes)
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    labels = np.arange(len(sets))
    free = np.ones(len(sets), bool)
    left, held = len(sets), np.inf
    for seed in range(len(sets)):
        if not free[seed]:
            continue
        free[seed], left, reached = False, left - 1, [seed]
        while reached and left:
            if 2 * left <= held:  # index the free sets by shingle anew
                ids, held = np.flatnonzero(free), left
                inside = free[owners]
                uses = np.bincount(code[inside], minlength=len(code))
                first = np.cumsum(uses) - uses
                holders = np.searchsorted(ids, owners[inside][np.argsort(code[inside], kind="stable")])
            k = reached.pop()
            own = code[ends[k] - sizes[k] : ends[k]]
            own = own[uses[own] > 0]
            n = uses[own]
            both = np.bincount(holders[np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(ids))
            near = ids[(both > 0) & (100 * both >= percent * (sizes[k] + sizes[ids] - both))]
            near = near[free[near]]
            labels[near], free[near], left = seed, False, left - len(near)
            reached.extend(near.tolist())
    return labels


def _confirmed(sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the sets of each cluster as their full comparison does.

    ``sets`` has ``cluster``, ``set_id`` and ``shingles``.  A cluster is dealt
    into blocks of about ``BLOCK`` shingles, and each pair of blocks is a group
    of its own, so no task holds more than two blocks.
    """
    blocks = sets.groupBy("cluster").agg(
        F.ceil(F.sum(F.size("shingles")) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    dealt = (sets.join(blocks, "cluster").withColumn("own", own).withColumn("other", other)
             .select("cluster", "set_id", "shingles",
                     F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        lists = table.column("shingles").combine_chunks()
        ends = np.asarray(lists.offsets)
        labels = _linked_to(np.split(lists.values.to_numpy()[: ends[-1]], ends[1:-1]), percent)
        far = labels != np.arange(len(ids))
        return pa.table({"a": ids[far], "b": ids[labels[far]]})

    return dealt.groupBy("cluster", "i", "j").applyInArrow(compare, "a long, b long")


def link_documents(docs: DataFrame, percent: int = 85, words: int = WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``copy``, ``n_shingles``, ``set_id``, ``component_id``, ``kept``.

    Documents are linked when 100 x shared shingles >= ``percent`` x all of their
    shingles.  ``component_id`` is the smallest ``doc_id`` reachable over links.
    A null, empty or wordless text has 0 shingles, links with nothing and is its
    own component.  Repeated rows stay repeated; all columns but ``doc_id`` and
    ``text`` are ignored.  ``copy`` is a hash of the text, which tells rows that
    share an id apart.
    """
    signed = stored(signatures(
        docs.select("doc_id", "text", F.xxhash64("text").alias("copy")), words, keep=["doc_id", "copy"]), "signatures")
    sets = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
        F.first("left").alias("left"), F.first("right").alias("right"))
    keys = (sets.select("set_id", "n", "right", F.posexplode("left").alias("i", "l"))
            .select("set_id", "n", "i", "l", F.posexplode("right").alias("j", "r"))
            .select("set_id", F.xxhash64("i", "j", "l", "r").alias("key")))
    counted = keys.groupBy("key").agg(F.min("set_id").alias("m"), F.max("set_id").alias("x")).where("m <> x")
    shared = stored(keys.join(counted.select("key"), "key"), "buckets")

    chosen = stored(shared.select("set_id").distinct().join(
        signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "set_id"), "chosen")
    full = stored(_shingle_sets(docs, chosen, words), "sets")

    # A set's shingles that occur in no other candidate set cannot be shared.
    alone = (full.select("set_id", F.explode("shingles").alias("s"))
             .groupBy("s").agg(F.count("*").alias("c"), F.min("set_id").alias("set_id")).where("c = 1")
             .groupBy("set_id").agg(F.count("*").alias("alone")))
    bounds = (full.select("set_id", F.size("shingles").alias("n")).join(alone, "set_id", "left")
              .withColumn("open", F.col("n") - F.coalesce("alone", F.lit(0)))
              .where(100 * F.col("open") >= percent * F.col("n")).select("set_id"))
    members = stored(shared.join(bounds, "set_id"), "members")

    least = members.groupBy("key").agg(F.min("set_id").alias("b"))
    clusters = connected_components(members.join(least, "key").select(F.col("set_id").alias("a"), "b").distinct())
    groups = connected_components(_confirmed(
        full.join(clusters.select(F.col("node").alias("set_id"), F.col("component").alias("cluster")), "set_id"), percent))

    labelled = signed.select("doc_id", "copy", "n_shingles", "set_id").join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = (labelled.where("component is not null").groupBy("component")
                .agg(F.min("doc_id").alias("component_id")))
    return (labelled.join(smallest, "component", "left")
            .select("doc_id", "copy", "n_shingles", "set_id",
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, percent: int = 85, words: int = WORDS) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the smallest ``doc_id`` stays.

    If that id stands on several texts, one of them stays.  Rows that repeat
    both id and text stay once.  Rows without words or without an id all stay.
    The columns are those of ``docs``.
    """
    linked = stored(link_documents(docs, percent, words).where("set_id is not null and doc_id is not null"), "linked")
    first = linked.groupBy("component_id").agg(F.min(F.struct("doc_id", "copy")).alias("first"))
    gone = (linked.join(first, "component_id")
            .where(F.struct("doc_id", "copy") != F.col("first")).select("doc_id", "copy").distinct())
    rows = docs.withColumn("copy of text", F.xxhash64("text"))
    kept = rows.join(gone.withColumnRenamed("copy", "copy of text"), ["doc_id", "copy of text"], "left_anti")
    again = linked.groupBy("doc_id", F.col("copy").alias("copy of text")).agg(F.count("*").alias("n")).where("n > 1")
    if again.take(1):
        twice = again.drop("n")
        kept = kept.join(twice, twice.columns, "left_anti").unionByName(
            kept.join(twice, twice.columns, "left_semi").dropDuplicates(twice.columns))
    return kept.select(docs.columns)


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """``link_documents`` over the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return link_documents(docs).select("doc_id", "n_shingles", "component_id", "kept")
