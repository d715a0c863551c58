"""Queries over the interaction splits: loading, cleaning, profiles, samples, ids.

Each ``name(spark, data_dir)`` reads the stored tables of one data folder and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same result in
plain SQL over the stored tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encode as enc
from ..operators import prepare as prep
from ..operators.clean import bad_reason, clean_pairs, pair_set, valid_rows
from ..session import run_key, work_path
from ..sources.models import current_version, new_version, publish
from ..sources.tables import (
    HELD_OUT,
    INTERACTIONS,
    SPLITS,
    check_files,
    read_split,
    read_splits,
    split_path,
)
from .sql import CLEAN_ALL, CLEAN_HELD, VALID, clean


# ----------------------------------------------------------------- helpers

def cleaned(spark: SparkSession, data_dir: str, splits=SPLITS) -> DataFrame:
    """Cleaned pairs ``split, user_id, track_id, count`` of the given splits."""
    return clean_pairs(read_splits(spark, data_dir, splits), keys=("split",))


def cleaned_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Cleaned pairs ``user_id, track_id, count`` of one split."""
    return clean_pairs(read_split(spark, data_dir, split))


# ------------------------------------------------------------- load_splits

def write_clean_splits(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Validate, quarantine, merge and write the cleaned interactions table.

    * the schema of every file is checked before any row is read;
    * bad rows go to ``quarantine`` with their split and reason;
    * the cleaned table goes to ``clean``, with one folder for each split;
    * ``stats`` records rows read, quarantined and written per split.

    All three lie in a new version folder under ``out``, which takes the place
    of the earlier one when it is complete.  So a rerun replaces every split,
    also one that has become empty, and readers never see a mix.

    Returns the per-split stats as a dict.
    """
    for split in SPLITS:
        check_files(spark, split_path(data_dir, split), INTERACTIONS)
    version = new_version(spark, out, overwrite=True)
    stats = []
    for split in SPLITS:
        raw = read_split(spark, data_dir, split)
        bad, good = f"{version}/quarantine/split={split}", f"{version}/clean/split={split}"
        raw.withColumn("reason", bad_reason()).where("reason is not null").write.parquet(bad)
        clean_pairs(raw).select("user_id", "track_id", "count").write.parquet(good)
        # Row counts come from the file footers.
        stats.append((split, raw.count(), *(spark.read.parquet(p).count() for p in (bad, good))))
    stats = spark.createDataFrame(stats, "split string, read long, quarantined long, written long")
    stats.coalesce(1).write.parquet(f"{version}/stats")
    publish(spark, out, version)
    return {r["split"]: r.asDict() for r in stats.collect()}


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned interactions table as written by ``write_clean_splits``."""
    out = work_path(spark, "load_splits", run_key(spark, data_dir))
    write_clean_splits(spark, data_dir, out)
    return (spark.read.parquet(f"{current_version(spark, out)}/clean")
            .select("split", "user_id", "track_id", "count"))


LOAD_SPLITS_SQL = CLEAN_ALL


# ------------------------------------------------------ listeners and truth

def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners of each split after cleaning."""
    return valid_rows(read_splits(spark, data_dir)).select("split", "user_id").distinct()


DISTINCT_USERS_SQL = f"""
SELECT DISTINCT 'train' AS split, user_id FROM cf_train WHERE {VALID}
UNION ALL SELECT DISTINCT 'validation', user_id FROM cf_validation WHERE {VALID}
UNION ALL SELECT DISTINCT 'test', user_id FROM cf_test WHERE {VALID}
"""


def truth_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out listener's sorted set of held-out tracks."""
    return prep.truth_lists(valid_rows(read_splits(spark, data_dir, HELD_OUT)))


TRUTH_LISTS_SQL = f"""
SELECT split, user_id, list_sort(list(DISTINCT track_id)) AS items FROM (
  SELECT 'validation' AS split, * FROM cf_validation WHERE {VALID}
  UNION ALL SELECT 'test', * FROM cf_test WHERE {VALID}
) GROUP BY split, user_id
"""


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs that are also train pairs."""
    return prep.split_leakage(cleaned(spark, data_dir, HELD_OUT),
                              cleaned_split(spark, data_dir, "train"))


SPLIT_LEAKAGE_SQL = f"""
SELECT h.split, h.user_id, h.track_id, t.count AS train_count, h.count AS held_count
FROM ({CLEAN_HELD}) h JOIN ({clean('cf_train')}) t USING (user_id, track_id)
"""


def overlapping_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners with valid rows in both train and validation."""
    return prep.overlapping_users(valid_rows(read_split(spark, data_dir, "train")),
                                  valid_rows(read_split(spark, data_dir, "validation")))


OVERLAPPING_USERS_SQL = f"""
SELECT user_id FROM cf_train WHERE {VALID}
INTERSECT SELECT user_id FROM cf_validation WHERE {VALID}
"""


def sample_users(spark: SparkSession, data_dir: str, ratio: float = 0.01,
                 seed: str = "42") -> DataFrame:
    """floor(ratio x n) overlapping listeners by md5 order; fails when empty."""
    return prep.sample_users(overlapping_users(spark, data_dir), ratio, seed)


SAMPLE_USERS_SQL = f"""
WITH o AS ({OVERLAPPING_USERS_SQL}),
m AS (SELECT CAST(floor(0.01 * count(*)) AS BIGINT) AS m FROM o)
SELECT user_id FROM (
  SELECT user_id, ROW_NUMBER() OVER (ORDER BY md5('42:' || user_id), user_id) AS i FROM o
) WHERE i <= (SELECT m FROM m)
"""


def sampled_train_rows(spark: SparkSession, data_dir: str, ratio: float = 0.01,
                       seed: str = "42") -> DataFrame:
    """Every cleaned train pair of the sampled listeners (a semi-join)."""
    users = sample_users(spark, data_dir, ratio, seed)
    return cleaned_split(spark, data_dir, "train").join(users, "user_id", "left_semi")


SAMPLED_TRAIN_ROWS_SQL = f"""
SELECT user_id, track_id, count FROM ({clean('cf_train')})
WHERE user_id IN ({SAMPLE_USERS_SQL})
"""


# ------------------------------------------------------ stacking and filters

def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three splits as stored, with canonical names and a split column."""
    return prep.canonical(read_splits(spark, data_dir)).select("split", "user", "item", "rating")


UNION_SPLITS_SQL = """
SELECT 'train' AS split, user_id AS user, track_id AS item, count AS rating FROM cf_train
UNION ALL SELECT 'validation', user_id, track_id, count FROM cf_validation
UNION ALL SELECT 'test', user_id, track_id, count FROM cf_test
"""


def filter_low_counts(spark: SparkSession, data_dir: str, threshold: int = 2) -> DataFrame:
    """Cleaned train pairs with at least ``threshold`` plays."""
    return prep.filter_low_counts(cleaned_split(spark, data_dir, "train"), threshold)


FILTER_LOW_COUNTS_SQL = f"SELECT * FROM ({clean('cf_train')}) WHERE count >= 2"


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.25,
                    seed: str = "42") -> DataFrame:
    """A repeatable hash sample of each split's cleaned pairs."""
    return prep.sample_fraction(cleaned(spark, data_dir), fraction, seed)


SAMPLE_FRACTION_SQL = f"""
SELECT split, user_id, track_id, count FROM ({CLEAN_ALL})
WHERE CAST(('0x' || substr(md5('42:' || user_id || ':' || track_id), 1, 8)) AS UBIGINT)
      / 4294967296.0 < 0.25
"""


def sample_rows(spark: SparkSession, data_dir: str, n: int = 10_000,
                seed: str = "42") -> DataFrame:
    """The first n pooled cleaned pairs in md5 order."""
    return prep.sample_rows(cleaned(spark, data_dir), n, seed)


SAMPLE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY md5('42:' || split || ':' || user_id || ':' || track_id),
                                     split, user_id, track_id) AS pos,
         split, user_id, track_id, count
  FROM ({CLEAN_ALL})
) WHERE pos <= 10000
"""


def resplit_sample(spark: SparkSession, data_dir: str, n: int = 10_000,
                   seed: str = "42") -> DataFrame:
    """The sample cut by position into 90% / 5% / 5% new parts."""
    return prep.resplit(sample_rows(spark, data_dir, n, seed), n)


RESPLIT_SAMPLE_SQL = f"""
SELECT pos, CASE WHEN pos <= 9000 THEN 'train' WHEN pos <= 9500 THEN 'validation'
                 ELSE 'test' END AS new_split, user_id, track_id, count
FROM ({SAMPLE_ROWS_SQL})
"""


def interaction_weights(spark: SparkSession, data_dir: str, alpha: float = 0.0) -> DataFrame:
    """Cleaned train pairs with label 1 and weight 1 + alpha x count."""
    return prep.interaction_weights(cleaned_split(spark, data_dir, "train"), alpha)


INTERACTION_WEIGHTS_SQL = f"""
SELECT user_id, track_id, count, 1.0 AS label, 1.0 + 0.0 * count AS weight
FROM ({clean('cf_train')})
"""


# ----------------------------------------------------------------- profiles

def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, pairs, listeners and tracks per split and overall."""
    raw = read_splits(spark, data_dir)
    return prep.every_split(prep.dataset_shape(raw, clean_pairs(raw, keys=("split",))), (*SPLITS, "all"))


DATASET_SHAPE_SQL = f"""
WITH raw AS (
  SELECT 'train' AS split FROM cf_train UNION ALL SELECT 'validation' FROM cf_validation
  UNION ALL SELECT 'test' FROM cf_test
), r AS (SELECT COALESCE(split, 'all') AS split, count(*) AS raw_rows FROM raw GROUP BY ROLLUP (split)),
p AS (
  SELECT COALESCE(split, 'all') AS split, count(*) AS pairs,
         count(DISTINCT user_id) AS users, count(DISTINCT track_id) AS tracks
  FROM ({CLEAN_ALL}) GROUP BY ROLLUP (split)
)
SELECT r.split, r.raw_rows, COALESCE(p.pairs, 0) AS pairs, COALESCE(p.users, 0) AS users,
       COALESCE(p.tracks, 0) AS tracks
FROM r LEFT JOIN p USING (split)
"""


def cold_start_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs whose listener or track never occurs in train."""
    return prep.every_split(prep.cold_start_counts(
        cleaned(spark, data_dir, HELD_OUT), cleaned_split(spark, data_dir, "train")), HELD_OUT)


COLD_START_COUNTS_SQL = f"""
WITH t AS ({clean('cf_train')}),
h AS (
  SELECT h.*, h.user_id NOT IN (SELECT user_id FROM t) AS new_u,
         h.track_id NOT IN (SELECT track_id FROM t) AS new_t
  FROM ({CLEAN_HELD}) h
)
SELECT split, count(*) AS pairs, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN new_u THEN user_id END) AS new_users,
       count(*) FILTER (WHERE new_u) AS new_user_pairs,
       count(DISTINCT CASE WHEN new_t THEN track_id END) AS new_tracks,
       count(*) FILTER (WHERE new_t) AS new_track_pairs
FROM h GROUP BY split
"""


# ---------------------------------------------------------------------- ids

def index_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener and track indexes by number of cleaned train pairs."""
    return enc.index_by_frequency(cleaned_split(spark, data_dir, "train"))


INDEX_BY_FREQUENCY_SQL = f"""
WITH t AS ({clean('cf_train')})
SELECT 'user_id' AS column, id, CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, id) - 1 AS INTEGER) AS idx, rows
FROM (SELECT user_id AS id, count(*) AS rows FROM t GROUP BY user_id)
UNION ALL
SELECT 'track_id', id, CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, id) - 1 AS INTEGER), rows
FROM (SELECT track_id AS id, count(*) AS rows FROM t GROUP BY track_id)
"""


def index_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted listener and track indexes over all three splits together."""
    return enc.index_shared(cleaned(spark, data_dir))


INDEX_SHARED_SQL = f"""
WITH a AS ({CLEAN_ALL})
SELECT 'user_id' AS column, id, CAST(ROW_NUMBER() OVER (ORDER BY id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id AS id FROM a)
UNION ALL
SELECT 'track_id', id, CAST(ROW_NUMBER() OVER (ORDER BY id) - 1 AS INTEGER)
FROM (SELECT DISTINCT track_id AS id FROM a)
"""


def encode_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """All splits' cleaned pairs encoded with the train frequency indexes."""
    pairs = cleaned(spark, data_dir)
    train = pairs.where(F.col("split") == "train").drop("split")
    return enc.frequency_encoded(train, pairs, keep=("split",)).select(
        "split", "user_idx", "track_idx", "count")


ENCODE_SPLITS_SQL = f"""
WITH d AS ({INDEX_BY_FREQUENCY_SQL})
SELECT a.split, u.idx AS user_idx, t.idx AS track_idx, a.count
FROM ({CLEAN_ALL}) a
JOIN d u ON u.column = 'user_id' AND u.id = a.user_id
JOIN d t ON t.column = 'track_id' AND t.id = a.track_id
"""


def als_training_input(spark: SparkSession, data_dir: str, ratio: float = 0.01,
                       seed: str = "42") -> DataFrame:
    """Sampled listeners' train pairs, indexed by frequency over that sample."""
    rows = sampled_train_rows(spark, data_dir, ratio, seed)
    return enc.frequency_encoded(rows, rows).select("user_idx", "track_idx", "count")


ALS_TRAINING_INPUT_SQL = f"""
WITH s AS ({SAMPLED_TRAIN_ROWS_SQL}),
u AS (SELECT user_id, ROW_NUMBER() OVER (ORDER BY count(*) DESC, user_id) - 1 AS idx
      FROM s GROUP BY user_id),
t AS (SELECT track_id, ROW_NUMBER() OVER (ORDER BY count(*) DESC, track_id) - 1 AS idx
      FROM s GROUP BY track_id)
SELECT CAST(u.idx AS INTEGER) AS user_idx, CAST(t.idx AS INTEGER) AS track_idx, s.count
FROM s JOIN u USING (user_id) JOIN t USING (track_id)
"""


def logistic_mf_training_input(spark: SparkSession, data_dir: str,
                               alpha: float = 0.0) -> DataFrame:
    """Shared sorted indexes, label 1 and a confidence weight for every split's pairs."""
    pairs = cleaned(spark, data_dir)
    dicts = enc.index_shared(pairs)
    users = dicts.where(F.col("column") == "user_id")
    tracks = dicts.where(F.col("column") == "track_id")
    encoded = enc.encode(pairs, users, tracks, keep=("split",))
    return prep.interaction_weights(encoded, alpha).select(
        "split", "user_idx", "track_idx", "count", "label", "weight")


LOGISTIC_MF_TRAINING_INPUT_SQL = f"""
WITH d AS ({INDEX_SHARED_SQL})
SELECT a.split, u.idx AS user_idx, t.idx AS track_idx, a.count,
       1.0 AS label, 1.0 + 0.0 * a.count AS weight
FROM ({CLEAN_ALL}) a
JOIN d u ON u.column = 'user_id' AND u.id = a.user_id
JOIN d t ON t.column = 'track_id' AND t.id = a.track_id
"""



def approx_dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows exactly; pairs, listeners and tracks estimated with HLL sketches."""
    from ..operators.profile import approx_shape

    return prep.every_split(approx_shape(read_splits(spark, data_dir)), (*SPLITS, "all"))
