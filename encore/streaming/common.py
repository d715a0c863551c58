"""Shared pieces of the streaming jobs: file sources and changelog tables.

A changelog table is a folder of ``batch_id=N`` parts.  Each micro-batch
overwrites only its own part, so replaying a batch after a failure (which
Structured Streaming does for foreachBatch sinks) writes the same rows again
instead of adding them twice.  The table's current state is the latest row
per key.  Every ``MERGED_AFTER`` batches it is written as one table beside the
parts, so readers need only that table and the parts since then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import fs
from ..sources.tables import check_files


# Batches after which the state of a changelog is written as one table.
MERGED_AFTER = 10


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source can list.

    A folder is used as it is (new files dropped into it are new input).
    A single file becomes a glob that matches only that file, because file
    stream sources list folders.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    f = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if f.exists(p) and f.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """Stream Parquet files at ``path`` with a declared schema.

    The footer of each file present at start is checked first, and a schema
    that differs from the declared one is refused.
    """
    if fs.exists(spark, path):
        check_files(spark, path, schema)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(stream_path(spark, path))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows as part ``batch_id`` (idempotent)."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def _numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    return [int(n.split("=")[1]) for n in fs.children(spark, path) if n.startswith(f"{name}=")]


def _merged(spark: SparkSession, path: str) -> list[int]:
    """Batches whose state was written in full."""
    return [n for n in _numbers(spark, f"{path}-merged", "upto")
            if fs.complete(spark, f"{path}-merged/upto={n}")]


def write_changes(df: DataFrame, path: str, batch_id: int, keys: list[str], columns: list[str]) -> None:
    """Write a micro-batch's part of a changelog, and the whole state when it is due."""
    spark = df.sparkSession
    write_batch(df, path, batch_id)
    if batch_id - max(_merged(spark, path), default=-1) >= MERGED_AFTER:
        current(spark, path, keys, columns).write.mode("overwrite").parquet(f"{path}-merged/upto={int(batch_id)}")


def current(spark: SparkSession, path: str, keys: list[str], columns: list[str],
            before: int | None = None) -> DataFrame | None:
    """Latest row per key of a changelog table (None while it is empty).

    ``before`` limits the view to parts older than that batch, which is the
    state a replayed batch must compare against.
    """
    end = float("inf") if before is None else before
    base = max((n for n in _merged(spark, path) if n < end), default=-1)
    parts = [f"{path}/batch_id={n}" for n in _numbers(spark, path, "batch_id") if base < n < end]
    found = []
    if base >= 0:
        found.append(spark.read.parquet(f"{path}-merged/upto={base}").withColumn("batch_id", F.lit(base)))
    if parts:
        found.append(spark.read.option("basePath", path).parquet(*parts))
    if not found:
        return None
    log = reduce(DataFrame.unionByName, [x.select(*keys, *columns, "batch_id") for x in found])
    latest = F.max_by(F.struct(*columns), "batch_id")
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[f"_v.{c}" for c in columns])


# Running state on the executors' disks: it holds every distinct row, which memory may not.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def run_until_done(writer, name: str):
    """Start a streaming query that processes everything available, then stops.

    A query that was started with another kind of state store keeps it.
    """
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    try:
        q = writer.queryName(name).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query {name} failed: {q.exception()}")
    return q
