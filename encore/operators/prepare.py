"""Preparation of interaction tables: sampling, overlap, weights, profiles.

All operators take and return DataFrames.  Samples use md5 keys (see
``encore.functions.sampling``) so they are repeatable and independent of the
partitioning; no operator collects rows to the driver except scalars.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sampling import md5_key, md5_unit
from .encode import dense_index


class EmptySample(ValueError):
    """The requested sample would hold no listener."""


def canonical(df: DataFrame) -> DataFrame:
    """Rename to the canonical ``user, item, rating`` (other columns kept)."""
    return df.withColumnsRenamed({"user_id": "user", "track_id": "item", "count": "rating"})


def filter_low_counts(pairs: DataFrame, threshold: int = 2) -> DataFrame:
    """Keep cleaned pairs whose summed count is at least ``threshold``."""
    return pairs.where(F.col("count") >= threshold)


def sample_fraction(pairs: DataFrame, fraction: float = 0.25, seed: str = "42") -> DataFrame:
    """Keep a pair when its md5 unit value is below ``fraction``.

    The key is (seed, user_id, track_id), so a pair is kept or dropped in
    every split alike and a larger fraction keeps a superset.  A pure filter:
    no shuffle.
    """
    if fraction >= 1:
        return pairs
    return pairs.where(md5_unit(seed, "user_id", "track_id") < F.lit(float(fraction)))


def sample_rows(pairs: DataFrame, n: int = 10_000, seed: str = "42") -> DataFrame:
    """The first ``n`` pooled pairs in md5 order, numbered ``pos`` = 1..n.

    ``orderBy(...).limit(n)`` plans as a top-n per partition merged into one
    task of at most n rows, a bound set by the caller.  The row cap is the
    point of this operator: it draws a debug sample.
    """
    key = md5_key(seed, "split", "user_id", "track_id")
    order = [F.col("_h"), F.col("split"), F.col("user_id"), F.col("track_id")]
    top = pairs.select("split", "user_id", "track_id", "count", key.alias("_h")) \
        .orderBy(*order).limit(int(n))
    # Numbering n rows in one window partition is bounded by n.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("pos"),
        "split", "user_id", "track_id", "count",
    )


def resplit(sample: DataFrame, n: int, parts=(0.9, 0.05)) -> DataFrame:
    """Cut a numbered sample into new train / validation / test parts by position."""
    a = math.floor(parts[0] * n)
    b = math.floor(parts[1] * n)
    new_split = (
        F.when(F.col("pos") <= a, "train")
        .when(F.col("pos") <= a + b, "validation")
        .otherwise("test")
    )
    return sample.select("pos", new_split.alias("new_split"), "user_id", "track_id", "count")


def overlapping_users(train_valid: DataFrame, held_valid: DataFrame) -> DataFrame:
    """Distinct listeners with valid rows in both inputs (a shuffle intersect)."""
    return train_valid.select("user_id").intersect(held_valid.select("user_id"))


def sample_users(overlap: DataFrame, ratio: float = 0.01, seed: str = "42") -> DataFrame:
    """The floor(ratio x n) overlap listeners with the smallest md5(seed:user_id).

    Raises ``EmptySample`` when that number is below 1.  The order is
    numbered with a range-partitioned index, so the draw stays distributed
    for any sample size; a larger ratio gives a superset.
    """
    total = overlap.count()
    m = math.floor(ratio * total)
    if m < 1:
        raise EmptySample(f"ratio {ratio} of {total} overlapping listeners is below one")
    keyed = overlap.select("user_id", md5_key(seed, "user_id").alias("_h"))
    return (
        dense_index(keyed, [F.asc("_h"), F.asc("user_id")], name="_i")
        .where(F.col("_i") < m)
        .select("user_id")
    )


def interaction_weights(pairs: DataFrame, alpha: float = 0.0) -> DataFrame:
    """Binary label 1.0 and confidence weight 1 + alpha x count."""
    return pairs.withColumns({
        "label": F.lit(1.0),
        "weight": F.lit(1.0) + F.lit(float(alpha)) * F.col("count"),
    })


def every_split(counts: DataFrame, splits: tuple[str, ...]) -> DataFrame:
    """One row for each named split, with 0 in all counts of an empty one."""
    names = counts.sparkSession.createDataFrame([(s,) for s in splits], "split string")
    return names.join(counts, "split", "left").fillna(0).select(counts.columns)


def dataset_shape(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows, pairs, listeners and tracks per split and over all splits.

    ``raw``: stored rows with ``split``; ``pairs``: cleaned pairs with
    ``split``.  ``rollup`` produces the per-split rows and the 'all' row in
    one aggregation; distinct counts in the 'all' row are over the union.
    """
    raw_counts = (
        raw.rollup("split").agg(F.count(F.lit(1)).alias("raw_rows"))
        .select(F.coalesce("split", F.lit("all")).alias("split"), "raw_rows")
    )
    shape = (
        pairs.rollup("split").agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("track_id").alias("tracks"),
        )
        .select(F.coalesce("split", F.lit("all")).alias("split"), "pairs", "users", "tracks")
    )
    return raw_counts.join(shape, "split", "left").select(
        "split",
        F.col("raw_rows").cast("long"),
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("tracks", F.lit(0)).cast("long").alias("tracks"),
    )


def cold_start_counts(held: DataFrame, train: DataFrame) -> DataFrame:
    """Per held-out split: pairs, listeners, and those unknown to train.

    ``held``: cleaned held-out pairs with ``split``; ``train``: cleaned train
    pairs.  Known listeners and tracks are distinct-id tables joined on one
    key each; AQE broadcasts them when small and splits a hot track's
    partition otherwise.
    """
    users = train.select("user_id").distinct().withColumn("_ku", F.lit(True))
    tracks = train.select("track_id").distinct().withColumn("_kt", F.lit(True))
    flagged = (
        held.join(users, "user_id", "left").join(tracks, "track_id", "left")
        .withColumn("new_u", F.col("_ku").isNull())
        .withColumn("new_t", F.col("_kt").isNull())
    )
    return flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("new_u"), F.col("user_id"))).alias("new_users"),
        F.count_if("new_u").alias("new_user_pairs"),
        F.count_distinct(F.when(F.col("new_t"), F.col("track_id"))).alias("new_tracks"),
        F.count_if("new_t").alias("new_track_pairs"),
    ).select("split", *[F.col(c).cast("long") for c in (
        "pairs", "users", "new_users", "new_user_pairs", "new_tracks", "new_track_pairs")])


def split_leakage(held: DataFrame, train: DataFrame) -> DataFrame:
    """Held-out pairs that are also train pairs, with both summed counts."""
    t = train.select("user_id", "track_id", F.col("count").alias("train_count"))
    return held.join(t, ["user_id", "track_id"]).select(
        "split", "user_id", "track_id", "train_count", F.col("count").alias("held_count")
    )


def truth_lists(held_valid: DataFrame) -> DataFrame:
    """Each held-out listener's distinct tracks, sorted ascending."""
    return held_valid.groupBy("split", "user_id").agg(
        F.sort_array(F.collect_set("track_id")).alias("items")
    )
