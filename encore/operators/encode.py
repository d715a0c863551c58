"""Id dictionaries: map string ids to dense integers 0..n-1.

A global ``row_number()`` without a partition key runs in one task.  Instead
``dense_index`` writes the rows in ranges of the sort key, numbers them inside
each range with ``monotonically_increasing_id`` (which encodes the partition
and the position in it) and adds per-range offsets.  Only one row per range
reaches the offset step, so the dictionary scales with the ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from .clean import clean_pairs

ID_COLUMNS = ("user_id", "track_id")


def dense_index(
    df: DataFrame, order: list[Column], name: str = "idx", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 0..n-1 following ``order`` (which must be a total order).

    Range partitioning puts each partition's keys after the previous
    partition's, and ``sortWithinPartitions`` orders each one; the offset of a
    partition is the number of rows in the partitions before it.  Spark samples
    the range boundaries anew whenever it computes the partitions again, so the
    numbered rows are written once and both the offsets and the result read them.
    Rows keep all their columns.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = written(
        df.repartitionByRange(max(int(n), 1), *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), 33)),
        "index")
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    # One row per partition: a size bound known before the job runs.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("int"))
        .drop("_mid", "_part", "_pos", "_offset")
    )


def frequency_dictionary(pairs: DataFrame, column: str) -> DataFrame:
    """``id, idx, rows`` for one id column: most pairs first, ties by ascending id.

    This is the order of a frequency string indexer (most frequent label gets
    0), built without collecting the labels to the driver.
    """
    counts = pairs.groupBy(F.col(column).alias("id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return dense_index(counts, [F.desc("rows"), F.asc("id")]).select(
        "id", "idx", "rows"
    )


def sorted_dictionary(ids: DataFrame) -> DataFrame:
    """``id, idx`` for a one-column frame of ids: ascending byte order from 0."""
    return dense_index(ids.select("id").distinct(), [F.asc("id")]).select("id", "idx")


def index_by_frequency(train_pairs: DataFrame) -> DataFrame:
    """Both dictionaries of cleaned train pairs: ``column, id, idx, rows``."""
    parts = [
        frequency_dictionary(train_pairs, c).select(
            F.lit(c).alias("column"), "id", "idx", "rows"
        )
        for c in ID_COLUMNS
    ]
    return parts[0].unionByName(parts[1])


def index_shared(pairs: DataFrame) -> DataFrame:
    """Sorted dictionaries over pairs of any splits: ``column, id, idx``."""
    parts = [
        sorted_dictionary(pairs.select(F.col(c).alias("id"))).select(
            F.lit(c).alias("column"), "id", "idx"
        )
        for c in ID_COLUMNS
    ]
    return parts[0].unionByName(parts[1])


def encode(
    pairs: DataFrame, users: DataFrame, tracks: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Replace ids by indexes; pairs with an id missing from a dictionary drop out.

    ``users`` and ``tracks`` are ``id, idx`` dictionaries.  The joins are
    plain equi-joins: AQE broadcasts a dictionary that turns out small and
    splits the partition of a hot track otherwise.
    """
    u = users.select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    t = tracks.select(F.col("id").alias("track_id"), F.col("idx").alias("track_idx"))
    return pairs.join(u, "user_id").join(t, "track_id").select(
        *keep, "user_idx", "track_idx", *[c for c in pairs.columns if c not in
                                          (*keep, "user_id", "track_id")]
    )


def frequency_encoded(train_pairs: DataFrame, pairs: DataFrame, keep=()) -> DataFrame:
    """Encode ``pairs`` with frequency dictionaries fitted once on ``train_pairs``."""
    users = frequency_dictionary(train_pairs, "user_id")
    tracks = frequency_dictionary(train_pairs, "track_id")
    return encode(pairs, users, tracks, keep)


__all__ = [
    "clean_pairs",
    "dense_index",
    "encode",
    "frequency_dictionary",
    "frequency_encoded",
    "index_by_frequency",
    "index_shared",
    "sorted_dictionary",
]
