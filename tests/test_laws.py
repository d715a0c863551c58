"""Laws of the preparation operators and of approximate retrieval."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import SPLIT_SCHEMA
from encore.operators import prepare as P
from encore.operators.encode import dense_index
from encore.plans import tables
from encore.sources.tables import SchemaMismatch


def test_sample_fraction_grows_with_fraction(spark, sf0001):
    small = {tuple(r) for r in tables.sample_fraction(spark, sf0001, 0.1).collect()}
    large = {tuple(r) for r in tables.sample_fraction(spark, sf0001, 0.5).collect()}
    assert small and small <= large
    assert tables.sample_fraction(spark, sf0001, 1.0).count() == tables.cleaned(spark, sf0001).count()


def test_sample_rows_extend(spark, sf0001):
    a = [tuple(r) for r in tables.sample_rows(spark, sf0001, n=50).orderBy("pos").collect()]
    b = [tuple(r) for r in tables.sample_rows(spark, sf0001, n=80).orderBy("pos").collect()]
    assert len(a) == 50 and b[:50] == a


def test_sample_users_fails_when_empty(spark, sf0001):
    with pytest.raises(P.EmptySample):
        tables.sample_users(spark, sf0001, ratio=1e-6).collect()
    more = {r[0] for r in tables.sample_users(spark, sf0001, ratio=0.5).collect()}
    fewer = {r[0] for r in tables.sample_users(spark, sf0001, ratio=0.2).collect()}
    assert fewer < more


def test_dense_index_is_complete_without_shared_exchanges(spark):
    """Range boundaries are sampled; extra columns and no reuse make Spark sample them again."""
    rows = spark.range(60_000).select(F.sha1(F.col("id").cast("string")).alias("id"), F.col("id").alias("extra"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = dense_index(rows, [F.asc("id")], partitions=7)
        assert found.columns == ["id", "extra", "idx"]
        got = found.agg(F.count("*"), F.countDistinct("idx"), F.min("idx"), F.max("idx")).first()
        assert tuple(got) == (60_000, 60_000, 0, 59_999)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_dense_index_ignores_partitioning(spark, sf0001):
    ids = tables.cleaned(spark, sf0001).select(F.col("user_id").alias("id")).distinct()
    a = {tuple(r) for r in dense_index(ids, [F.asc("id")], partitions=1).collect()}
    b = {tuple(r) for r in dense_index(ids.repartition(7), [F.asc("id")], partitions=5).collect()}
    assert a == b
    assert sorted(i for _, i in a) == list(range(len(a)))


def test_schema_mismatch_is_refused(spark, make_dir):
    d = make_dir({"cf_train": ([("u", "1", "t")], "user_id string, count string, track_id string")})
    with pytest.raises(SchemaMismatch):
        tables.distinct_users(spark, d)


def test_approx_shape_within_five_percent(spark, sf001):
    a = {r["split"]: r for r in tables.approx_dataset_shape(spark, sf001).collect()}
    e = {r["split"]: r for r in tables.dataset_shape(spark, sf001).collect()}
    for split, row in e.items():
        assert a[split]["raw_rows"] == row["raw_rows"]
        for c in ("pairs", "users", "tracks"):
            assert abs(a[split][f"{c}_approx"] - row[c]) <= 0.05 * row[c]


def test_union_keeps_every_row(spark, odd_dir):
    got = tables.union_splits(spark, odd_dir).count()
    raw = sum(spark.read.parquet(f"{odd_dir}/{t}.parquet").count()
              for t in ("cf_train", "cf_validation", "cf_test"))
    assert got == raw


def test_filter_threshold_after_summing(spark, make_dir):
    d = make_dir({"cf_train": ([("u", 1, "t"), ("u", 1, "t"), ("u", 1, "t"), ("u", 2, "t"),
                                ("v", 1, "t")], SPLIT_SCHEMA)})
    rows = {(r["user_id"], r["count"]) for r in tables.filter_low_counts(spark, d, 2).collect()}
    assert rows == {("u", 3)}
