"""Side effects of the jobs: reruns replace instead of adding, records are written."""

from __future__ import annotations

import pytest
from conftest import SPLIT_SCHEMA, plays
from encore.plans import lists, tables
from encore.sources.models import current_version
from encore.sources.tables import SchemaMismatch


def test_clean_splits_rerun_replaces(spark, sf0001, tmp_path):
    out = str(tmp_path / "clean")
    first = tables.write_clean_splits(spark, sf0001, out)
    n = spark.read.parquet(f"{current_version(spark, out)}/clean").count()
    second = tables.write_clean_splits(spark, sf0001, out)
    now = current_version(spark, out)
    assert spark.read.parquet(f"{now}/clean").count() == n
    assert first == second
    assert set(first) == {"train", "validation", "test"}
    for row in first.values():
        assert row["read"] >= row["written"] and row["quarantined"] >= 0
    assert spark.read.parquet(f"{now}/quarantine").count() == sum(
        r["quarantined"] for r in first.values())


def test_clean_splits_rerun_empties_a_split(spark, make_dir, tmp_path):
    some, out = plays({"u1": "t1:1, t2:3, t3:0"}), str(tmp_path / "clean")
    names = ("cf_train", "cf_validation", "cf_test")
    tables.write_clean_splits(spark, make_dir({n: (some, SPLIT_SCHEMA) for n in names}), out)
    stats = tables.write_clean_splits(spark, make_dir({"cf_test": ([], SPLIT_SCHEMA)}), out)
    assert stats["test"] == {"split": "test", "read": 0, "quarantined": 0, "written": 0}
    assert stats["train"] == {"split": "train", "read": 3, "quarantined": 1, "written": 2}
    for table, n in (("clean", 2), ("quarantine", 1)):
        rows = spark.read.parquet(f"{current_version(spark, out)}/{table}").groupBy("split").count().collect()
        assert {r["split"]: r["count"] for r in rows} == {"train": n, "validation": n}


def test_one_bad_file_among_many_is_refused(spark, make_dir, tmp_path):
    some = plays({f"u{k}": "t1:1" for k in range(12)})
    d = make_dir({n: (some, SPLIT_SCHEMA) for n in ("cf_train", "cf_validation", "cf_test")})
    for _ in range(5):
        spark.createDataFrame(some, SPLIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{d}/cf_test.parquet")
    tables.write_clean_splits(spark, d, str(tmp_path / "good"))
    spark.createDataFrame([("u1", 1)], "user_id string, count long").coalesce(1).write.mode("append").parquet(
        f"{d}/cf_test.parquet")
    with pytest.raises(SchemaMismatch):
        tables.write_clean_splits(spark, d, str(tmp_path / "bad"))


def test_results_upsert_keeps_one_row_per_key(spark, sf0001, tmp_path):
    table = str(tmp_path / "results")
    a = lists.ranking_metrics_report(spark, sf0001, table=table).collect()
    b = lists.ranking_metrics_report(spark, sf0001, table=table).collect()
    keys_a = sorted((r["algorithm"], r["split"], r["metric"]) for r in a)
    keys_b = sorted((r["algorithm"], r["split"], r["metric"]) for r in b)
    assert keys_a == keys_b
    assert len(set(keys_b)) == len(keys_b)
    assert spark.read.parquet(table).count() == 2 * len(b)
    assert all(0.0 <= r["value"] <= 1.0 for r in b if r["value"] is not None)
