"""Streaming queries over a data folder: each runs its stream over the files
available now and returns the published table.

A fresh work folder is taken per call.  A long-running deployment instead
keeps one work folder (checkpoints included) and calls the
``encore.streaming`` functions with it, so restarts continue where they
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_key, work_path
from ..sources.tables import table_path
from ..streaming import evaluation as E
from ..streaming import interactions as I
from . import bias_job, history, lists, tables


def _out(spark, name):
    return work_path(spark, "streams", name, fresh_key())


def stream_load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned interactions table maintained from split file streams."""
    return I.ingest_splits(spark, I.folder_paths(data_dir), _out(spark, "load_splits"))


def stream_truth_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out truth sets maintained from validation and test streams."""
    return I.stream_truth(spark, I.folder_paths(data_dir), _out(spark, "truth_lists"))


def stream_fit_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bias model maintained from the train stream."""
    return I.stream_bias(spark, I.folder_paths(data_dir), _out(spark, "fit_bias"))


def stream_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early-stop decisions maintained from the training-history stream."""
    return E.stream_early_stop(spark, table_path(data_dir, "train_history"),
                               _out(spark, "early_stop"))


def stream_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking-metrics report maintained from the saved-lists stream."""
    return E.stream_ranking_metrics(spark, table_path(data_dir, "rec_lists"),
                                    lists.truth_pairs(spark, data_dir),
                                    _out(spark, "ranking_metrics"))


# Once all input has arrived each stream equals its batch query.
STREAM_LOAD_SPLITS_SQL = tables.LOAD_SPLITS_SQL
STREAM_TRUTH_LISTS_SQL = tables.TRUTH_LISTS_SQL
STREAM_FIT_BIAS_SQL = bias_job.FIT_BIAS_SQL
STREAM_EARLY_STOP_SQL = history.EARLY_STOP_SQL
STREAM_RANKING_METRICS_SQL = lists.RANKING_METRICS_REPORT_SQL
