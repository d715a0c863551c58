"""Small hand-checked examples: bias model, bias lists and their metrics,
binary ranking metrics and the early-stop rule."""

from __future__ import annotations

import pytest

from conftest import SPLIT_SCHEMA, plays
from encore.plans import history

TRAIN = {"u1": "t1:1, t2:3, t3:8", "u2": "t1:2, t2:5", "u3": "t1:1, t4:10", "u4": "t2:4, t5:2"}
VALID = {"u1": "t4:2", "u2": "t3:1, t5:3", "u9": "t1:1"}
TEST = {"u1": "t5:1", "u3": "t2:4, t3:1, t9:2", "u4": "t1:1", "u8": "t3:5"}


@pytest.fixture()
def small_dir(make_dir):
    return make_dir({
        "cf_train": (plays(TRAIN), SPLIT_SCHEMA),
        "cf_validation": (plays(VALID), SPLIT_SCHEMA),
        "cf_test": (plays(TEST), SPLIT_SCHEMA),
    })


def test_early_stop_rule(spark, make_dir):
    import datetime as dt

    runs = {"peak": [0.1, 0.3, 0.2, 0.25, 0.4], "rising": [0.1, 0.2, 0.3, 0.4, 0.5],
            "flat": [0.2] * 5, "falling": [0.5, 0.4, 0.3, 0.2, 0.1]}
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i, (name, scores) in enumerate(runs.items()):
        for s, v in enumerate(scores, start=1):
            rows.append((i, name, s, 5 * s, v, v / 2, base + dt.timedelta(hours=10 * i + s)))
    # A round logged again later with another score: the later row counts.
    rows.append((0, "peak", 2, 10, 0.35, 0.1, base + dt.timedelta(days=3)))
    d = make_dir({"train_history": (rows, "run_id bigint, run string, step int, epochs int, "
                                          "valid_score double, test_score double, "
                                          "logged_at timestamp")})
    out = {r["run"]: r for r in history.early_stop(spark, d).collect()}
    assert (out["peak"]["stop_step"], out["peak"]["kept_step"]) == (4, 2)
    assert out["peak"]["kept_valid_score"] == pytest.approx(0.35)
    assert (out["rising"]["stop_step"], out["rising"]["kept_step"]) == (None, 5)
    assert (out["flat"]["stop_step"], out["flat"]["kept_step"]) == (4, 1)
    assert (out["falling"]["stop_step"], out["falling"]["kept_step"]) == (4, 1)
    assert all(r["rounds"] == 5 for r in out.values())
