"""Training histories: de-duplicated rounds and the early-stop rule.

A history row is one round of a training run: ``run_id, run, step, epochs,
valid_score, test_score, logged_at``.  Restarts log rounds again, so a round
counts once, as its latest-logged row.

Early stop with patience p (higher scores better): at position t > p + 1 of a
run's rounds, stop when none of the scores at positions t-p+1 .. t is
strictly above the score at t-p.  The kept round is the earliest round with
the highest validation score up to the stop.  Every step is a window or
aggregate partitioned by ``run_id``, so the job costs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("run_id", "run", "step", "epochs", "valid_score", "test_score", "logged_at")


def clean_history(history: DataFrame) -> DataFrame:
    """One row per (run_id, step): latest logged_at, then larger scores, nulls last."""
    w = Window.partitionBy("run_id", "step").orderBy(
        F.desc("logged_at"),
        F.desc_nulls_last("valid_score"),
        F.desc_nulls_last("test_score"),
    )
    return (
        history.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .select(*HISTORY_COLUMNS)
    )


def stop_flags(rounds: DataFrame, patience: int = 2, score: str = "valid_score") -> DataFrame:
    """Add ``pos`` and ``is_stop`` to cleaned rounds (null scores rank lowest)."""
    by_step = Window.partitionBy("run_id").orderBy("step")
    s = F.coalesce(F.col(score), F.lit(float("-inf")))
    recent = by_step.rowsBetween(-(patience - 1), Window.currentRow)
    return (
        rounds.withColumn("pos", F.row_number().over(by_step))
        .withColumn("_s", s)
        .withColumn(
            "is_stop",
            (F.col("pos") > patience + 1)
            & (F.max("_s").over(recent) <= F.lag("_s", patience).over(by_step)),
        )
        .drop("_s")
    )


def early_stop(history: DataFrame, patience: int = 2) -> DataFrame:
    """Per run: rounds, stop_step, kept_step and the kept round's scores."""
    return early_stop_rounds(clean_history(history), patience)


def early_stop_rounds(rounds: DataFrame, patience: int = 2) -> DataFrame:
    """``early_stop`` over rounds already reduced to one row per (run_id, step)."""
    flagged = stop_flags(rounds, patience)
    per_run = Window.partitionBy("run_id")
    flagged = flagged.withColumn(
        "_stop_pos", F.min(F.when(F.col("is_stop"), F.col("pos"))).over(per_run)
    )
    in_range = F.col("pos") <= F.coalesce(F.col("_stop_pos"), F.col("pos"))
    kept_key = F.when(in_range & F.col("valid_score").isNotNull(),
                      F.struct(-F.col("valid_score"), F.col("step")))
    kept = F.min_by(F.struct("step", "valid_score", "test_score"), kept_key)
    return flagged.groupBy("run_id").agg(
        F.max_by("run", F.struct("logged_at", "step")).alias("run"),
        F.count(F.lit(1)).cast("int").alias("rounds"),
        F.min(F.when(F.col("is_stop"), F.col("step"))).cast("int").alias("stop_step"),
        kept.alias("_k"),
    ).select(
        "run_id", "run", "rounds", "stop_step",
        F.col("_k.step").cast("int").alias("kept_step"),
        F.col("_k.valid_score").alias("kept_valid_score"),
        F.col("_k.test_score").alias("kept_test_score"),
    )
