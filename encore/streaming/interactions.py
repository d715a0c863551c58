"""Streaming ingestion of interaction files: cleaned table, truth sets, bias model.

Each job reads the split folders as file streams with the declared schema
and publishes changed keys through a changelog table (see
``encore.streaming.common``).  Pair totals are merged into that table batch by
batch; truth sets are running state in Spark's state store, restored from the
checkpoint after a restart.  Once all input has arrived, the
published tables equal the batch jobs on the same rows, however the rows
were cut into files and batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bias as B
from ..operators.clean import bad_reason, is_valid, valid_rows
from ..sources.tables import HELD_OUT, INTERACTIONS, SPLIT_TABLES, SPLITS, table_path
from .common import current, read_stream, run_until_done, write_batch, write_changes

PAIR = ["split", "user_id", "track_id"]


def split_streams(spark: SparkSession, paths: dict[str, str], splits=SPLITS,
                  max_files: int | None = None) -> DataFrame:
    """The split sources stacked, with a ``split`` column."""
    parts = [read_stream(spark, paths[s], INTERACTIONS, max_files)
             .select(F.lit(s).alias("split"), "user_id", "count", "track_id") for s in splits]
    return reduce(DataFrame.unionByName, parts)


def folder_paths(data_dir: str) -> dict[str, str]:
    return {s: table_path(data_dir, t) for s, t in SPLIT_TABLES.items()}


def merge_pairs(batch: DataFrame, path: str, batch_id: int) -> None:
    """Merge a batch's valid rows into the pair totals kept as a changelog at ``path``.

    A pair's distinct counts are stored beside their sum, so identical rows count once
    across all batches.  A replayed batch is merged into what came before it.
    """
    new = valid_rows(batch).groupBy(*PAIR).agg(F.collect_set("count").alias("counts"))
    old = current(batch.sparkSession, path, PAIR, ["counts"], before=batch_id)
    if old is not None:
        old = old.withColumnRenamed("counts", "_old")
        both = F.array_union(F.coalesce("_old", F.array().cast("array<long>")), "counts")
        new = (new.join(old, PAIR, "left").withColumn("counts", both)
               .where(F.col("_old").isNull() | (F.size("counts") > F.size("_old"))))
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    write_changes(new.select(*PAIR, total.alias("count"), "counts"), path, batch_id, PAIR, ["count", "counts"])


# ------------------------------------------------------------ cleaned table

def ingest_splits(spark: SparkSession, paths: dict[str, str], out: str,
                  max_files: int | None = None) -> DataFrame:
    """Run the ingestion until the available files are consumed; return the cleaned table.

    ``out/quarantine``: bad rows with split and reason; ``out/stats``: rows
    read and quarantined per split and batch; ``out/clean``: changelog of
    pair totals.  Progress lives in ``out/_checkpoints``.
    """
    raw = split_streams(spark, paths, max_files=max_files)

    def side_outputs(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", bad_reason())
        write_batch(tagged.where(F.col("reason").isNotNull()), f"{out}/quarantine", batch_id)
        write_batch(tagged.groupBy("split").agg(
            F.count(F.lit(1)).alias("read"),
            F.count("reason").alias("quarantined")), f"{out}/stats", batch_id)

    run_until_done(raw.writeStream.foreachBatch(side_outputs)
                   .option("checkpointLocation", f"{out}/_checkpoints/raw"), "ingest_raw")
    run_until_done(raw.writeStream.foreachBatch(lambda df, bid: merge_pairs(df, f"{out}/clean", bid))
                   .option("checkpointLocation", f"{out}/_checkpoints/clean"), "ingest_clean")
    return cleaned_table(spark, out)


def cleaned_table(spark: SparkSession, out: str) -> DataFrame:
    table = current(spark, f"{out}/clean", PAIR, ["count"])
    if table is None:
        return spark.createDataFrame([], "split string, user_id string, track_id string, count long")
    return table.select(*PAIR, "count")


# -------------------------------------------------------------- truth sets

def stream_truth(spark: SparkSession, paths: dict[str, str], out: str,
                 max_files: int | None = None) -> DataFrame:
    """Each held-out listener's sorted track set, kept current as rows arrive."""
    raw = split_streams(spark, paths, HELD_OUT, max_files)
    sets = raw.where(is_valid()).groupBy("split", "user_id").agg(
        F.collect_set("track_id").alias("items"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch.withColumn("items", F.sort_array("items")), f"{out}/truth", batch_id,
                      ["split", "user_id"], ["items"])

    run_until_done(sets.writeStream.outputMode("update").foreachBatch(publish)
                   .option("checkpointLocation", f"{out}/_checkpoints/truth"), "truth_sets")
    table = current(spark, f"{out}/truth", ["split", "user_id"], ["items"])
    return table.select("split", "user_id", "items")


# -------------------------------------------------------------- bias model

def stream_bias(spark: SparkSession, paths: dict[str, str], out: str, damping: float = 5.0,
                max_files: int | None = None) -> DataFrame:
    """The damped bias model, refreshed and published after every batch.

    After each batch the changed pairs go to the changelog of pair totals and the model is refitted over the current pairs (the mean
    moves with every batch, so every offset is recomputed) and published as
    ``out/model/batch_id=N``.  The latest published model is returned.
    """
    raw = split_streams(spark, paths, ("train",), max_files)

    def publish(batch: DataFrame, batch_id: int) -> None:
        merge_pairs(batch, f"{out}/pairs", batch_id)
        pairs = current(spark, f"{out}/pairs", PAIR, ["count"])
        model = B.fit_bias(pairs.drop("split"), damping)
        write_batch(model.rows(), f"{out}/model", batch_id)

    run_until_done(raw.writeStream.foreachBatch(publish)
                   .option("checkpointLocation", f"{out}/_checkpoints/bias"), "bias_model")
    log = spark.read.parquet(f"{out}/model")
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == last).select("kind", "id", "value")
