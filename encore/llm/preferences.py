"""Preference pairs for training: one prompt, two completions with learning marks.

The turns that the chosen and the rejected conversation share from the start are
rendered once, as the prompt.  What follows is rendered for each of them as
segments, of which only the assistant's words are learnt from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _said(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _segments(turns: Column) -> Column:
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_head(t).alias("text"), F.lit(False).alias("learn")),
        F.struct(_said(t).alias("text"), t["role"].eqNullSafe("assistant").alias("learn")))))


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row for each pair: ``pair_id``, ``shared_turns``, ``prompt``, ``chosen``, ``rejected``.

    ``turns`` has ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role``
    and ``text``.  ``chosen`` and ``rejected`` are lists of ``text`` with
    ``learn``.  Equal conversations give empty lists, as does a missing side.
    Turns are ordered by ``turn``, then role and text; a row that repeats another
    counts once.  A null role is rendered as unknown and a null text as empty.
    Rows without a pair or another side are left out.
    """
    one = F.struct("turn", "role", "text")
    sides = (F.array_sort(F.collect_set(F.when(F.col("side") == s, one))).alias(s) for s in ("chosen", "rejected"))
    pairs = turns.where("pair_id is not null and side in ('chosen', 'rejected')").groupBy("pair_id").agg(*sides)
    least = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differ = F.array_position(same, F.lit(False))
    shared = F.when(differ > 0, F.least(differ - 1, least)).otherwise(least).cast("int")
    rest = {s: F.slice(s, F.col("shared_turns") + 1, F.greatest(F.size(s), F.lit(1))) for s in ("chosen", "rejected")}
    return pairs.withColumn("shared_turns", shared).select(
        "pair_id", "shared_turns",
        F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")), lambda t: F.concat(_head(t), _said(t))), "").alias("prompt"),
        *(_segments(turns).alias(s) for s, turns in rest.items()))
