"""Differential checks against Spark's own implementations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from encore.plans import tables


def test_frequency_index_matches_string_indexer(spark, sf001):
    from pyspark.ml.feature import StringIndexer

    train = tables.cleaned_split(spark, sf001, "train")
    ours = tables.index_by_frequency(spark, sf001)
    for column in ("user_id", "track_id"):
        model = StringIndexer(inputCol=column, outputCol="i",
                              stringOrderType="frequencyDesc").fit(train)
        theirs = {label: i for i, label in enumerate(model.labels)}
        mine = {r["id"]: r["idx"] for r in ours.where(F.col("column") == column).collect()}
        assert mine == theirs
