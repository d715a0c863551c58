"""Fast approximate profiles of interaction tables with HyperLogLog sketches.

One scan builds per-split sketches of listeners, tracks and pairs
(``hll_sketch_agg``, merged map-side like any partial aggregate); the
overall row unions the per-split sketches instead of rescanning, so the cost
is one pass and a handful of tiny rows, with no shuffle of the data.  At
``lg_k = 14`` the relative standard error is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from .clean import is_valid

LG_K = 14


def approx_shape(raw: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """``split, raw_rows, pairs_approx, users_approx, tracks_approx`` plus an 'all' row.

    ``raw``: stored rows with ``split``.  A cleaned pair is a distinct
    (user_id, track_id) among valid rows, so its count is the distinct count
    of that key; 'all' sums pairs over splits and unions the id sketches.
    """
    valid = is_valid()
    pair_key = F.when(valid, F.concat_ws("\u0001", "user_id", "track_id"))
    per_split = written(raw.groupBy("split").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.hll_sketch_agg(pair_key, lg_k).alias("_p"),
        F.hll_sketch_agg(F.when(valid, F.col("user_id")), lg_k).alias("_u"),
        F.hll_sketch_agg(F.when(valid, F.col("track_id")), lg_k).alias("_t"),
    ), "sketches")
    splits = per_split.select(
        "split", F.col("raw_rows").cast("long"),
        F.hll_sketch_estimate("_p").cast("double").alias("pairs_approx"),
        F.hll_sketch_estimate("_u").cast("double").alias("users_approx"),
        F.hll_sketch_estimate("_t").cast("double").alias("tracks_approx"),
    )
    overall = per_split.agg(
        F.sum("raw_rows").cast("long").alias("raw_rows"),
        F.sum(F.hll_sketch_estimate("_p")).cast("double").alias("pairs_approx"),
        F.hll_sketch_estimate(F.hll_union_agg("_u")).cast("double").alias("users_approx"),
        F.hll_sketch_estimate(F.hll_union_agg("_t")).cast("double").alias("tracks_approx"),
    ).select(F.lit("all").alias("split"), "*")
    return splits.unionByName(overall)
