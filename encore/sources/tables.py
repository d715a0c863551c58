"""Readers for the input tables, with their declared schemas.

Every reader checks the Parquet footer schema before any row is read and
refuses a mismatch, so a wrong file fails fast instead of producing nulls.
Readers return lazy DataFrames; filters and projections applied later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import fs

# The three stored splits of the interaction data and their table names.
SPLIT_TABLES = {"train": "cf_train", "validation": "cf_validation", "test": "cf_test"}
SPLITS = tuple(SPLIT_TABLES)
HELD_OUT = ("validation", "test")

INTERACTIONS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("track_id", T.StringType()),
    ]
)

FACTORS = {
    "user": T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("features", T.ArrayType(T.FloatType())),
            T.StructField("bias", T.FloatType()),
        ]
    ),
    "track": T.StructType(
        [
            T.StructField("track_id", T.StringType()),
            T.StructField("features", T.ArrayType(T.FloatType())),
            T.StructField("bias", T.FloatType()),
        ]
    ),
}

REC_LISTS = T.StructType(
    [
        T.StructField("algorithm", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)

HISTORY = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("epochs", T.IntegerType()),
        T.StructField("valid_score", T.DoubleType()),
        T.StructField("test_score", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


class SchemaMismatch(ValueError):
    """A table's stored schema differs from the declared one."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def split_path(data: str | dict[str, str], split: str) -> str:
    """Where a split is stored: in a data folder, or at the path that ``data`` gives for it."""
    return data[split] if isinstance(data, dict) else table_path(data, SPLIT_TABLES[split])


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, expected: T.StructType, where: str) -> None:
    """Raise SchemaMismatch unless names, order and types agree (nullability aside)."""
    if _shape(actual) != _shape(expected):
        raise SchemaMismatch(
            f"{where}: expected {_shape(expected)}, found {_shape(actual)}"
        )


def read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` after checking its footer schema against ``schema``."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, path)
    return df


def check_files(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Refuse a Parquet table when any of its files has other columns or types.

    A reader takes the schema of one file and fills what others lack with nulls,
    so every footer is looked at.  No rows are read.
    """
    parquet, conf = spark.sparkContext._jvm.org.apache.parquet.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def footer(file: str) -> str:
        reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(path_of(file), conf))
        try:
            return str(reader.getFileMetaData().getSchema().toString())
        finally:
            reader.close()

    files = fs.data_files(spark, path)
    with ThreadPoolExecutor(32) as pool:
        one_of_each = dict(zip(pool.map(footer, files), files))
    for file in one_of_each.values():
        check_schema(spark.read.parquet(file).schema, schema, file)


def read_split(spark: SparkSession, data_dir: str | dict[str, str], split: str) -> DataFrame:
    """One stored split as ``user_id, count, track_id``."""
    return read_checked(spark, split_path(data_dir, split), INTERACTIONS)


def read_splits(spark: SparkSession, data_dir: str, splits=SPLITS) -> DataFrame:
    """The given stored splits stacked, with a ``split`` column naming the source."""
    parts = [
        read_split(spark, data_dir, s).select(
            F.lit(s).alias("split"), "user_id", "count", "track_id"
        )
        for s in splits
    ]
    return reduce(DataFrame.unionByName, parts)


def read_factors(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Saved factors for ``kind`` 'user' or 'track': ``<kind>_id, features, bias``."""
    table = "user_factors" if kind == "user" else "track_factors"
    return read_checked(spark, table_path(data_dir, table), FACTORS[kind])


def read_rec_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "rec_lists"), REC_LISTS)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked(spark, table_path(data_dir, "train_history"), HISTORY)
