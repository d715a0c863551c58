"""Model folders: factor tables saved together with their id dictionaries.

A model folder holds versions and a pointer to the current one::

    <path>/v=<id>/user_ids     id string, idx int        (dictionary)
    <path>/v=<id>/track_ids    id string, idx int
    <path>/v=<id>/users        idx int, features array<float>, bias float
    <path>/v=<id>/tracks       idx int, features array<float>, bias float
    <path>/_CURRENT            names the current version; written last

Saving to a folder that already holds a model fails unless ``overwrite`` is
asked.  An overwrite writes a new version and then moves the pointer, so a
reader sees either the old model or the new one, never a mix.  Nothing is
deleted: older versions stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.encode import sorted_dictionary
from ..session import fresh_key
from . import fs

MARKER = "_CURRENT"


class ModelExists(FileExistsError):
    """The model folder already holds files and overwrite was not asked."""


def is_saved(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, f"{path.rstrip('/')}/{MARKER}")


def new_version(spark: SparkSession, path: str, overwrite: bool) -> str:
    """A fresh version folder under ``path``; refuses a folder that holds anything unless ``overwrite``."""
    if fs.children(spark, path) and not overwrite:
        raise ModelExists(f"{path} is not empty; pass overwrite=True to replace the model")
    return f"{path.rstrip('/')}/v={fresh_key()}"


def publish(spark: SparkSession, path: str, version_dir: str) -> None:
    """Make ``version_dir`` the current version of what is kept at ``path``."""
    fs.write_text(spark, f"{path.rstrip('/')}/{MARKER}", version_dir.rsplit("/", 1)[1] + "\n")


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the current version (raises when nothing is saved)."""
    if not is_saved(spark, path):
        raise FileNotFoundError(f"nothing complete at {path}")
    name = fs.read_text(spark, f"{path.rstrip('/')}/{MARKER}").strip()
    return f"{path.rstrip('/')}/{name}"


def save_factor_model(spark: SparkSession, path: str, users: DataFrame, tracks: DataFrame,
                      overwrite: bool = False) -> None:
    """Save ``user_id|track_id, features, bias`` tables with sorted id dictionaries."""
    version = new_version(spark, path, overwrite)
    for side, df, key in (("user", users, "user_id"), ("track", tracks, "track_id")):
        ids = sorted_dictionary(df.select(F.col(key).alias("id")))
        ids.write.parquet(f"{version}/{side}_ids")
        ids = spark.read.parquet(f"{version}/{side}_ids")
        (df.join(ids.withColumnRenamed("id", key), key)
           .select("idx", "features", F.col("bias").cast("float").alias("bias"))
           .write.parquet(f"{version}/{side}s"))
    publish(spark, path, version)


def load_factor_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Load (users, tracks) as ``user_id|track_id, features, bias`` with original ids."""
    version = current_version(spark, path)
    out = []
    for side, key in (("user", "user_id"), ("track", "track_id")):
        ids = spark.read.parquet(f"{version}/{side}_ids").withColumnRenamed("id", key)
        out.append(spark.read.parquet(f"{version}/{side}s").join(ids, "idx")
                   .select(key, "features", "bias"))
    return out[0], out[1]
