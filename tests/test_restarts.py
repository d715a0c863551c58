"""Restarted jobs, empty splits, and results that don't depend on the cluster."""

import hashlib

import numpy as np
import pytest

from conftest import SPLIT_SCHEMA, plays
from encore.plans import tables


def test_empty_splits_keep_their_row(spark, make_dir):
    some = [(u, c, t) for u, c, t in plays({"u1": "t1:1, t2:3", "u2": "t1:2"})]
    d = make_dir({"cf_train": (some, SPLIT_SCHEMA), "cf_validation": ([], SPLIT_SCHEMA), "cf_test": (some[:1], SPLIT_SCHEMA)})
    for query in (tables.dataset_shape, tables.approx_dataset_shape):
        found = {r[0]: r[1] for r in query(spark, d).collect()}
        assert found == {"train": 3, "validation": 0, "test": 1, "all": 4}
    assert {r.split: r.pairs for r in tables.cold_start_counts(spark, d).collect()} == {"validation": 0, "test": 1}
