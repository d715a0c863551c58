"""Streaming evaluation: early-stop decisions and ranking metrics kept current.

Both jobs keep the de-duplicated input in the state store and, after each
micro-batch, recompute results only for the runs or lists the batch touched,
then publish them through changelog tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import metrics as M
from ..sources.tables import HISTORY, REC_LISTS
from .common import current, read_stream, run_until_done, write_batch, write_changes

RUN_COLUMNS = ["run", "rounds", "stop_step", "kept_step", "kept_valid_score", "kept_test_score"]


def latest_rounds(stream: DataFrame) -> DataFrame:
    """Per (run_id, step) the latest-logged row; ties to larger scores, nulls last."""
    neg = F.lit(float("-inf"))
    best = F.max(F.struct(
        F.col("logged_at").alias("k1"),
        F.coalesce("valid_score", neg).alias("k2"),
        F.coalesce("test_score", neg).alias("k3"),
        "run", "epochs", "valid_score", "test_score",
    ))
    return stream.groupBy("run_id", "step").agg(best.alias("r")).select(
        "run_id", "r.run", "step", "r.epochs", "r.valid_score", "r.test_score",
        F.col("r.k1").alias("logged_at"))


def stream_early_stop(spark: SparkSession, path: str, out: str, patience: int = 2,
                      max_files: int | None = None) -> DataFrame:
    """Early-stop decisions per run, updated as history rows are logged.

    ``out/rounds``: changelog of cleaned rounds; ``out/runs``: changelog of
    per-run decisions; ``out/signals``: one row when a run's stop step first
    becomes known.
    """
    rows = latest_rounds(read_stream(spark, path, HISTORY, max_files))
    round_cols = ["run", "epochs", "valid_score", "test_score", "logged_at"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, f"{out}/rounds", batch_id, ["run_id", "step"], round_cols)
        changed = batch.select("run_id").distinct()
        rounds = current(spark, f"{out}/rounds", ["run_id", "step"], round_cols) \
            .join(changed, "run_id", "left_semi")
        decided = H.early_stop_rounds(rounds, patience)
        before = current(spark, f"{out}/runs", ["run_id"], RUN_COLUMNS, before=batch_id)
        write_changes(decided, f"{out}/runs", batch_id, ["run_id"], RUN_COLUMNS)
        stopped = decided.where(F.col("stop_step").isNotNull())
        if before is not None:
            stopped = stopped.join(before.where(F.col("stop_step").isNotNull()),
                                   "run_id", "left_anti")
        write_batch(stopped.select("run_id", "run", "stop_step", "kept_step")
                    .withColumn("signalled_in_batch", F.lit(int(batch_id))),
                    f"{out}/signals", batch_id)

    run_until_done(rows.writeStream.outputMode("update").foreachBatch(publish)
                   .option("checkpointLocation", f"{out}/_checkpoints/history"), "early_stop")
    return current(spark, f"{out}/runs", ["run_id"], RUN_COLUMNS).select("run_id", *RUN_COLUMNS)


LIST_KEYS = ["algorithm", "split", "user_id"]
PER_LIST = ["ap", "ndcg_at_k", "precision_at_k", "list_precision", "graded_ndcg", "t_size",
            "hits", "length"]


def stream_ranking_metrics(spark: SparkSession, path: str, truth_pairs: DataFrame, out: str,
                           k: int = 20, max_files: int | None = None) -> DataFrame:
    """The five ranking metrics per algorithm and split, updated as list rows arrive.

    ``truth_pairs``: static cleaned held-out pairs ``split, user_id,
    track_id, count``.  List entries are running state (identical rows once;
    a repeated track keeps its smallest rank).  After each batch the lists
    it touched are renumbered and re-scored (``out/lists``), and the report is
    upserted into ``out/results``.
    """
    from pyspark.sql import Window

    entries = read_stream(spark, path, REC_LISTS, max_files).groupBy(
        *LIST_KEYS, "track_id").agg(F.min(F.struct("rank", (-F.col("score")).alias("neg"))).alias("r"))
    entries = entries.select(*LIST_KEYS, "track_id", F.col("r.rank").alias("rank0"),
                             (-F.col("r.neg")).alias("score"))
    truth = truth_pairs.persist()

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, f"{out}/entries", batch_id, [*LIST_KEYS, "track_id"], ["rank0", "score"])
        changed = batch.select(*LIST_KEYS).distinct()
        rows = current(spark, f"{out}/entries", [*LIST_KEYS, "track_id"], ["rank0", "score"]) \
            .join(changed, LIST_KEYS, "left_semi")
        w = Window.partitionBy(*LIST_KEYS).orderBy("rank0", "track_id")
        lists = rows.withColumn("rank", F.row_number().over(w))
        write_changes(M.per_list_metrics(lists, truth, k), f"{out}/lists", batch_id, LIST_KEYS, PER_LIST)
        per_list = current(spark, f"{out}/lists", LIST_KEYS, PER_LIST)
        write_batch(M.metrics_long(per_list, k).withColumn("n_users", F.col("n_users").cast("long")),
                    f"{out}/results", batch_id)

    run_until_done(entries.writeStream.outputMode("update").foreachBatch(publish)
                   .option("checkpointLocation", f"{out}/_checkpoints/lists"), "ranking_metrics")
    truth.unpersist()
    return current(spark, f"{out}/results", ["algorithm", "split", "metric"],
                   ["value", "n_users"]).select("algorithm", "split", "metric", "value", "n_users")
