"""Queries over saved top-k lists: cleanup, relevance and ranking metrics.

A list is the rows of one (algorithm, split, user_id) in ``rec_lists``.
Truth for a list comes from the held-out split it names.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..operators.clean import LIST_KEYS, clean_lists, pair_set
from ..operators.encode import dense_index
from ..session import run_key, work_path
from ..sources.tables import HELD_OUT, read_rec_lists, read_split, read_splits
from .sql import CLEAN_HELD, CLEAN_LISTS, VALID, clean
from .tables import cleaned


def lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, renumbered saved lists."""
    return clean_lists(read_rec_lists(spark, data_dir))


def truth_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned held-out pairs with their split."""
    return cleaned(spark, data_dir, HELD_OUT)


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved lists without the listener's train tracks, ranks renumbered."""
    from pyspark.sql import Window

    seen = pair_set(read_split(spark, data_dir, "train"))
    kept = lists(spark, data_dir).join(seen, ["user_id", "track_id"], "left_anti")
    w = Window.partitionBy(*LIST_KEYS).orderBy("rank", "track_id")
    return kept.withColumn("rank", F.row_number().over(w)).select(
        *LIST_KEYS, "rank", "track_id", "score")


EXCLUDE_SEEN_SQL = f"""
SELECT algorithm, split, user_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY algorithm, split, user_id ORDER BY rank, track_id)
            AS INTEGER) AS rank, track_id, score
FROM ({CLEAN_LISTS}) l
WHERE NOT EXISTS (SELECT 1 FROM cf_train t WHERE {VALID}
                  AND t.user_id = l.user_id AND t.track_id = l.track_id)
"""


def attach_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list entry with its held-out play count in the list's split, or 0."""
    truth = truth_pairs(spark, data_dir).withColumnRenamed("count", "relevance")
    return (
        lists(spark, data_dir)
        .join(truth, ["split", "user_id", "track_id"], "left")
        .select(*LIST_KEYS, "rank", "track_id",
                F.coalesce("relevance", F.lit(0)).cast("long").alias("relevance"))
    )


ATTACH_RELEVANCE_SQL = f"""
SELECT l.algorithm, l.split, l.user_id, l.rank, l.track_id,
       CAST(COALESCE(h.count, 0) AS BIGINT) AS relevance
FROM ({CLEAN_LISTS}) l LEFT JOIN ({CLEAN_HELD}) h USING (split, user_id, track_id)
"""


def _ordered_tracks() -> F.Column:
    return F.transform(
        F.sort_array(F.collect_list(F.struct("rank", "track_id"))), lambda x: x["track_id"]
    )


def recommended_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list reduced to its ordered array of track ids."""
    return lists(spark, data_dir).groupBy(*LIST_KEYS).agg(_ordered_tracks().alias("items"))


RECOMMENDED_ITEMS_SQL = f"""
SELECT algorithm, split, user_id, list(track_id ORDER BY rank) AS items
FROM ({CLEAN_LISTS}) GROUP BY algorithm, split, user_id
"""


def pair_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list's ordered tracks beside the listener's sorted held-out tracks."""
    from ..operators.prepare import truth_lists

    truth = truth_lists(truth_pairs(spark, data_dir)).withColumnRenamed("items", "truth")
    predicted = lists(spark, data_dir).groupBy(*LIST_KEYS).agg(
        _ordered_tracks().alias("predicted"))
    return predicted.join(truth, ["split", "user_id"]).select(
        *LIST_KEYS, "predicted", "truth")


PAIR_WITH_TRUTH_SQL = f"""
WITH t AS (SELECT split, user_id, list_sort(list(DISTINCT track_id)) AS truth
           FROM ({CLEAN_HELD}) GROUP BY split, user_id),
p AS (SELECT algorithm, split, user_id, list(track_id ORDER BY rank) AS predicted
      FROM ({CLEAN_LISTS}) GROUP BY algorithm, split, user_id)
SELECT p.algorithm, p.split, p.user_id, p.predicted, t.truth FROM p JOIN t USING (split, user_id)
"""


# ------------------------------------------------------------------ metrics

def per_list(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return M.per_list_metrics(lists(spark, data_dir), truth_pairs(spark, data_dir), k)


def _mean(spark, data_dir, column, k=20) -> DataFrame:
    return M.mean_metric(per_list(spark, data_dir, k), column).select(
        "algorithm", "split", "value", F.col("n_users").cast("long"))


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP of saved lists over lists whose listener has truth."""
    return _mean(spark, data_dir, "ap")


def ndcg_at_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Binary-relevance NDCG@k over lists whose listener has truth."""
    return _mean(spark, data_dir, "ndcg_at_k", k)


def precision_at_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Precision@k (divided by k even for short lists) over lists with truth."""
    return _mean(spark, data_dir, "precision_at_k", k)


def list_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits over list length, every list counted."""
    return _mean(spark, data_dir, "list_precision")


def graded_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG with held-out counts as gains, every list counted."""
    return _mean(spark, data_dir, "graded_ndcg")


def per_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five metrics per list."""
    return per_list(spark, data_dir).select(
        *LIST_KEYS, "ap", F.col("ndcg_at_k").alias("ndcg_at_20"),
        F.col("precision_at_k").alias("precision_at_20"), "list_precision", "graded_ndcg")


def hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, lists, hits and the sum of hit ranks per algorithm and split."""
    truth = pair_set(read_splits(spark, data_dir, HELD_OUT), keys=("split",)).withColumn(
        "_hit", F.lit(1))
    return (
        lists(spark, data_dir).join(truth, ["split", "user_id", "track_id"], "left")
        .groupBy("algorithm", "split").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("user_id").alias("users"),
            F.count("_hit").alias("hits"),
            F.coalesce(F.sum(F.when(F.col("_hit") == 1, F.col("rank"))), F.lit(0)).alias(
                "hit_rank_sum"),
        ).select("algorithm", "split", *[F.col(c).cast("long") for c in (
            "rows", "users", "hits", "hit_rank_sum")])
    )


# Per-list values of the five metrics in SQL: the common core of the metric queries.
PER_USER_METRICS_SQL = f"""
WITH l AS ({CLEAN_LISTS}),
h AS ({CLEAN_HELD}),
ts AS (
  SELECT split, user_id, count(*) AS t_size,
         sum(count / greatest(1.0, log2(pos))) AS ideal_graded
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY split, user_id ORDER BY count DESC) AS pos FROM h)
  GROUP BY split, user_id
),
e AS (
  SELECT l.algorithm, l.split, l.user_id, l.rank, COALESCE(h.count, 0) AS rel,
         CASE WHEN h.count IS NOT NULL THEN 1 ELSE 0 END AS hit
  FROM l LEFT JOIN h USING (split, user_id, track_id)
),
c AS (
  SELECT *, sum(hit) OVER (PARTITION BY algorithm, split, user_id ORDER BY rank
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_hits FROM e
),
s AS (
  SELECT algorithm, split, user_id,
         sum(hit * cum_hits / rank) AS ap_num,
         sum(CASE WHEN rank <= 20 THEN hit / log2(rank + 1) ELSE 0 END) AS dcg_k,
         sum(CASE WHEN rank <= 20 THEN hit ELSE 0 END) AS hits_k,
         sum(hit) AS hits, count(*) AS length,
         sum(rel / greatest(1.0, log2(rank))) AS graded_dcg
  FROM c GROUP BY algorithm, split, user_id
)
SELECT s.algorithm, s.split, s.user_id,
       CASE WHEN t_size > 0 THEN ap_num / t_size END AS ap,
       CASE WHEN t_size > 0 THEN dcg_k / (SELECT sum(1.0 / log2(j + 1))
                                          FROM range(1, least(t_size, 20) + 1) r(j)) END AS ndcg_at_20,
       CASE WHEN t_size > 0 THEN hits_k / 20.0 END AS precision_at_20,
       CASE WHEN t_size > 0 THEN hits / length ELSE 0.0 END AS list_precision,
       CASE WHEN t_size > 0 THEN graded_dcg / ideal_graded ELSE 0.0 END AS graded_ndcg
FROM s LEFT JOIN ts USING (split, user_id)
"""


def _mean_sql(column: str) -> str:
    return (f"SELECT algorithm, split, avg({column}) AS value, count({column}) AS n_users "
            f"FROM ({PER_USER_METRICS_SQL}) GROUP BY algorithm, split")


MEAN_AVERAGE_PRECISION_SQL = _mean_sql("ap")
NDCG_AT_K_SQL = _mean_sql("ndcg_at_20")
PRECISION_AT_K_SQL = _mean_sql("precision_at_20")
LIST_PRECISION_SQL = _mean_sql("list_precision")
GRADED_NDCG_SQL = _mean_sql("graded_ndcg")

HIT_SUMMARY_SQL = f"""
WITH l AS ({CLEAN_LISTS}),
t AS (SELECT DISTINCT split, user_id, track_id FROM ({CLEAN_HELD}))
SELECT algorithm, split, count(*) AS rows, count(DISTINCT user_id) AS users,
       count(t.track_id) AS hits,
       CAST(COALESCE(sum(CASE WHEN t.track_id IS NOT NULL THEN rank END), 0) AS BIGINT) AS hit_rank_sum
FROM l LEFT JOIN t USING (split, user_id, track_id) GROUP BY algorithm, split
"""

RANKING_METRICS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT algorithm, split, '{name}' AS metric, avg({col}) AS value, count({col}) AS n_users "
    f"FROM ({PER_USER_METRICS_SQL}) GROUP BY algorithm, split"
    for name, col in [("map", "ap"), ("ndcg_at_20", "ndcg_at_20"),
                      ("precision_at_20", "precision_at_20"),
                      ("list_precision", "list_precision"), ("graded_ndcg", "graded_ndcg")]
)


# ---------------------------------------------------------- results table

RESULT_KEYS = ("algorithm", "split", "metric")


def upsert_results(spark: SparkSession, rows: DataFrame, table: str, params: dict) -> DataFrame:
    """Upsert metric rows into a Parquet results table keyed by algorithm, split, metric.

    The table is stored as a log of versions: each run appends its rows with
    a ``written_at`` stamp and its parameters, and the table's current state
    is the latest row per key.  Appends never rewrite earlier data, so a
    lost task or a failed run cannot corrupt stored results.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    (rows.withColumn("params", F.lit(json.dumps(params, sort_keys=True)))
         .withColumn("written_at", F.lit(stamp).cast("timestamp"))
         .write.mode("append").parquet(table))
    return current_results(spark, table)


def current_results(spark: SparkSession, table: str) -> DataFrame:
    """Latest stored row per (algorithm, split, metric)."""
    log = spark.read.parquet(table)
    latest = F.max_by(F.struct("value", "n_users", "params", "written_at"), "written_at")
    return log.groupBy(*RESULT_KEYS).agg(latest.alias("r")).select(
        *RESULT_KEYS, "r.value", "r.n_users", "r.params", "r.written_at")


def ranking_metrics_report(spark: SparkSession, data_dir: str, k: int = 20,
                           table: str | None = None) -> DataFrame:
    """All five metrics per algorithm and split, upserted into a results table."""
    rows = M.metrics_long(per_list(spark, data_dir, k), k).select(
        "algorithm", "split", "metric", "value", F.col("n_users").cast("long"))
    table = table or work_path(spark, "results", run_key(spark, data_dir), "ranking_metrics")
    stored = upsert_results(spark, rows, table, {"k": k, "data": data_dir})
    return stored.select("algorithm", "split", "metric", "value", "n_users")


def catalogue_coverage(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """How much of the catalogue the saved lists reach, and how far they lean on popular tracks.

    The catalogue is all train tracks; popular are the ``percent`` of them
    (rounded up) with the most listeners.  A list that was written twice or
    repeats a track counts each track once.
    """
    listeners = (pair_set(read_split(spark, data_dir, "train")).groupBy("track_id")
                 .agg(F.count(F.lit(1)).alias("listeners")))
    n = listeners.count()
    catalogue = dense_index(listeners, [F.desc("listeners"), F.asc("track_id")], name="pos").select(
        "track_id", (F.col("pos") < -(-n * percent // 100)).alias("popular"))
    # Entries are counted per track first, so the join sees no hot track.
    entries = (read_rec_lists(spark, data_dir).select("algorithm", "split", "user_id", "track_id").distinct()
               .groupBy("algorithm", "split", "track_id").agg(F.count(F.lit(1)).alias("entries")))
    found = entries.join(catalogue, "track_id", "left").groupBy("algorithm", "split").agg(
        F.count("popular").alias("listed"), F.sum("entries").alias("entries"),
        F.sum(F.when(F.col("popular"), F.col("entries")).otherwise(0)).alias("popular_entries"))
    return found.select(
        "algorithm", "split", F.lit(n).cast("long").alias("catalogue"), "listed",
        F.try_divide("listed", F.lit(n)).alias("coverage"), "entries", "popular_entries",
        (F.col("popular_entries") / F.col("entries")).alias("popular_share"))


CATALOGUE_COVERAGE_SQL = f"""
WITH t AS (SELECT track_id, count(DISTINCT user_id) AS listeners FROM cf_train WHERE {VALID} GROUP BY track_id),
n AS (SELECT count(*) AS n FROM t),
c AS (SELECT track_id, ROW_NUMBER() OVER (ORDER BY listeners DESC, track_id) <= ceil(n / 100.0) AS popular FROM t, n),
e AS (SELECT DISTINCT algorithm, split, user_id, track_id FROM rec_lists)
SELECT algorithm, split, (SELECT n FROM n) AS catalogue, count(DISTINCT c.track_id) AS listed,
       count(DISTINCT c.track_id) / (SELECT n FROM n) AS coverage, count(*) AS entries,
       count(*) FILTER (WHERE popular) AS popular_entries,
       count(*) FILTER (WHERE popular) / count(*) AS popular_share
FROM e LEFT JOIN c USING (track_id) GROUP BY algorithm, split
"""
