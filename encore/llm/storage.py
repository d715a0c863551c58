"""Intermediate tables of the corpus operators, kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.session import fresh_key, work_path

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    This cuts the lineage with a copy that survives lost executors, and gives
    the planner real sizes.  Spark frees the shuffle files of the write as soon as it
    is done, since later steps only read the copy.
    """
    spark = df.sparkSession
    path = work_path(spark, "corpus", f"{name}-{fresh_key()}")
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
