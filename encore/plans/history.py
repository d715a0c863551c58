"""Queries over logged training histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as H
from ..sources.tables import read_history


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and round: the latest logged."""
    return H.clean_history(read_history(spark, data_dir))


CLEAN_HISTORY_SQL = """
SELECT run_id, run, step, epochs, valid_score, test_score, logged_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, step
           ORDER BY logged_at DESC, valid_score DESC NULLS LAST, test_score DESC NULLS LAST) AS n
  FROM train_history
) WHERE n = 1
"""


def early_stop(spark: SparkSession, data_dir: str, patience: int = 2) -> DataFrame:
    """Per run: where patience 2 stops it and which round it keeps."""
    return H.early_stop(read_history(spark, data_dir), patience)


EARLY_STOP_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}),
p AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY step) AS pos,
         COALESCE(valid_score, '-inf'::DOUBLE) AS s FROM h
),
f AS (
  SELECT *, pos > 3 AND max(s) OVER (PARTITION BY run_id ORDER BY step
                                     ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
                        <= lag(s, 2) OVER (PARTITION BY run_id ORDER BY step) AS is_stop
  FROM p
),
g AS (
  SELECT *, min(CASE WHEN is_stop THEN pos END) OVER (PARTITION BY run_id) AS stop_pos FROM f
),
k AS (
  SELECT run_id, arg_min(step, (-valid_score, step)) AS kept_step FROM g
  WHERE pos <= COALESCE(stop_pos, pos) AND valid_score IS NOT NULL GROUP BY run_id
),
r AS (
  SELECT run_id, arg_max(run, (logged_at, step)) AS run, CAST(count(*) AS INTEGER) AS rounds,
         CAST(min(CASE WHEN is_stop THEN step END) AS INTEGER) AS stop_step
  FROM g GROUP BY run_id
)
SELECT r.run_id, r.run, r.rounds, r.stop_step, CAST(k.kept_step AS INTEGER) AS kept_step,
       h.valid_score AS kept_valid_score, h.test_score AS kept_test_score
FROM r LEFT JOIN k USING (run_id) LEFT JOIN h ON h.run_id = r.run_id AND h.step = k.kept_step
"""
