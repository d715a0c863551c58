"""Cleaning rules shared by every job.

Interactions: a row is bad when a field is null or its count is below 1.
Identical rows count once, and the remaining rows of one pair add their
counts.  Ids are compared as exact strings (no trimming or case folding).

Saved lists: identical rows count once, a track repeated in a list keeps its
smallest rank, entries are ordered by rank then track id and renumbered
1, 2, ...
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LIST_KEYS = ("algorithm", "split", "user_id")


def is_valid() -> Column:
    """True for rows with no null field and at least one play."""
    return (
        F.col("user_id").isNotNull()
        & F.col("track_id").isNotNull()
        & F.col("count").isNotNull()
        & (F.col("count") >= 1)
    )


def bad_reason() -> Column:
    """Why a row is quarantined, or null for a good row."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("null user_id"))
        .when(F.col("track_id").isNull(), F.lit("null track_id"))
        .when(F.col("count").isNull(), F.lit("null count"))
        .when(F.col("count") < 1, F.lit("count below 1"))
    )


def valid_rows(df: DataFrame) -> DataFrame:
    return df.where(is_valid())


def clean_pairs(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``keys`` + (user_id, track_id) with the summed count.

    "Identical rows count once, a pair's counts add up" is the sum of the
    pair's distinct counts.  ``collect_set`` merges partial sets map-side, so
    this plans as one shuffle on the pair key (``sum_distinct`` would plan a
    second one on pair + count).  A pair's set holds only its distinct counts,
    so it stays tiny even when the pair's rows repeat many times.
    """
    group = [*keys, "user_id", "track_id"]
    total = F.aggregate(F.collect_set("count"), F.lit(0).cast("long"), lambda acc, c: acc + c)
    return valid_rows(df).groupBy(*group).agg(total.alias("count"))


def pair_set(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (keys, user_id, track_id) of the valid rows, counts ignored."""
    return valid_rows(df).select(*keys, "user_id", "track_id").distinct()


def clean_lists(rec: DataFrame) -> DataFrame:
    """Saved lists cleaned and renumbered.

    The input is hash-partitioned once by (split, user_id).  Both windows
    (first rank of a track, then renumbering) are satisfied by that
    partitioning, and so is a later join to per-listener truth on
    (split, user_id): the whole cleanup costs one shuffle and the metric
    joins add none on this side.  Output: algorithm, split, user_id, rank
    (1, 2, ...), track_id, score.
    """
    first = Window.partitionBy(*LIST_KEYS, "track_id").orderBy(
        "rank", F.desc("score")
    )
    order = Window.partitionBy(*LIST_KEYS).orderBy("rank", "track_id")
    return (
        rec.repartition("split", "user_id")
        .withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .withColumn("rank", F.row_number().over(order))
        .select(*LIST_KEYS, "rank", "track_id", "score")
    )
