"""Streams: results after all input equal the batch queries, however rows are
cut into files, and a restart from the checkpoint neither loses nor repeats input."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import SPLIT_SCHEMA, rows_of_spark
from encore.operators import history as H
from encore.operators.clean import clean_pairs
from encore.sources.tables import SchemaMismatch
from encore.streaming import evaluation as E
from encore.streaming import interactions as I

TRAIN_1 = [("u1", 1, "t1"), ("u1", 3, "t2"), ("u2", 2, "t1"), ("u2", 2, "t1"),
           (None, 1, "t3"), ("u3", 0, "t1")]
# Second file: a row repeated from the first file (counts once), a new count
# for an old pair (adds), new pairs and a bad row.
TRAIN_2 = [("u1", 1, "t1"), ("u1", 4, "t1"), ("u3", 5, "t2"), ("u4", 1, "t3"), ("u5", None, "t1")]
HELD = [("u1", 2, "t3"), ("u9", 1, "t1"), ("u1", 2, "t3")]


def write(spark, rows, path):
    spark.createDataFrame(rows, SPLIT_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_ingest_restart_equals_batch(spark, tmp_path):
    paths = {s: str(tmp_path / "in" / s) for s in ("train", "validation", "test")}
    out = str(tmp_path / "out")
    write(spark, TRAIN_1, paths["train"])
    write(spark, HELD, paths["validation"])
    write(spark, HELD[:1], paths["test"])
    first = I.ingest_splits(spark, paths, out)
    assert first.count() > 0
    write(spark, TRAIN_2, paths["train"])  # arrives after a stop
    final = I.ingest_splits(spark, paths, out)
    batch = clean_pairs(
        spark.createDataFrame(
            [("train", *r) for r in TRAIN_1 + TRAIN_2] + [("validation", *r) for r in HELD]
            + [("test", *r) for r in HELD[:1]],
            "split string, user_id string, count bigint, track_id string"),
        keys=("split",))
    assert rows_of_spark(final.select("split", "user_id", "track_id", "count")) == \
        rows_of_spark(batch.select("split", "user_id", "track_id", "count"))
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == 3


def test_replayed_batch_is_merged_into_what_came_before(spark, tmp_path):
    """Only changed pairs are written, and a second run of the same batch writes the same rows."""
    def merge(rows, batch_id):
        batch = spark.createDataFrame([("train", *r) for r in rows], "split string, user_id string, count bigint, track_id string")
        I.merge_pairs(batch, str(tmp_path), batch_id)
        part = spark.read.parquet(f"{tmp_path}/batch_id={batch_id}")
        return sorted((r.user_id, r.track_id, r["count"]) for r in part.collect())

    merge(TRAIN_1, 0)
    for _ in range(2):
        assert merge(TRAIN_2, 1) == [("u1", "t1", 5), ("u3", "t2", 5), ("u4", "t3", 1)]


def test_early_stop_stream_signals_once(spark, tmp_path):
    schema = ("run_id bigint, run string, step int, epochs int, valid_score double, "
              "test_score double, logged_at timestamp")
    t0 = dt.datetime(2026, 1, 1)
    scores = [0.1, 0.3, 0.2, 0.25, 0.4]
    rows = [(1, "r", s, 5 * s, v, v, t0 + dt.timedelta(hours=s)) for s, v in enumerate(scores, 1)]
    path = str(tmp_path / "hist")
    out = str(tmp_path / "es")
    spark.createDataFrame(rows[:3], schema).coalesce(1).write.parquet(path)
    E.stream_early_stop(spark, path, out)
    spark.createDataFrame(rows[3:], schema).coalesce(1).write.mode("append").parquet(path)
    final = E.stream_early_stop(spark, path, out).collect()
    assert [(r["stop_step"], r["kept_step"]) for r in final] == [(4, 2)]
    batch = H.early_stop(spark.read.parquet(path)).collect()
    assert [(r["stop_step"], r["kept_step"]) for r in batch] == [(4, 2)]
    assert spark.read.parquet(f"{out}/signals").count() == 1


def test_bad_file_in_a_later_batch_is_refused(spark, tmp_path):
    paths, out = {s: str(tmp_path / s) for s in ("train", "validation", "test")}, str(tmp_path / "out")
    for path in paths.values():
        write(spark, HELD, path)
    I.ingest_splits(spark, paths, out)
    spark.createDataFrame([("u1", 1)], "user_id string, count long").coalesce(1).write.mode("append").parquet(paths["test"])
    with pytest.raises(SchemaMismatch):
        I.ingest_splits(spark, paths, out)
