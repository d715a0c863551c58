"""Plan shape: cleaning shuffles once, and filters and pruning reach the scan."""

from __future__ import annotations


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_shuffle_with_pushed_filters(spark, sf0001):
    from encore.plans import tables

    plan = physical(tables.cleaned_split(spark, sf0001, "train"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(track_id), IsNotNull(count), " \
           "GreaterThanOrEqual(count,1)]" in plan


def test_lists_stream_past_their_truth(spark, sf0001):
    """Joining lists to held-out plays does not sort every entry once more."""
    from encore.plans import lists

    plan = physical(lists.per_user_metrics(spark, sf0001))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
