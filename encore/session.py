"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import functools
import hashlib
import sys
import threading
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster session should carry for these jobs.  AQE re-plans joins
# at runtime (a dimension that turns out small is broadcast, a hot key is split
# by the skew-join rule) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Reads ``spark.checkpoint.dir`` from the session, then the SparkContext's
    checkpoint folder.  Only when neither is set does it name one: a folder
    under the session's warehouse directory (shared storage on a cluster),
    which it also registers as the SparkContext checkpoint folder.  On a cluster
    it refuses a warehouse on a local disk, which other machines can't read.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return str(opt.get()).rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(f"{warehouse}/_encore_checkpoints")
    return str(spark.sparkContext._jsc.sc().getCheckpointDir().get()).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, e.g. ``work_path(spark, 'models', name)``."""
    return "/".join([checkpoint_dir(spark), "encore", *[p.strip("/") for p in parts]])


def stable_key(*values: object) -> str:
    """A short hash naming a work folder for one input, parameter set and code.

    Reruns with the same input, parameters and library code land in the same
    folder, which is what lets a stopped job resume instead of starting over;
    a change of code gives a new folder, so state written by other code is
    never picked up.
    """
    text = "\x1f".join([_code_fingerprint(), *(str(v) for v in values)])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


@functools.lru_cache(maxsize=1)
def _code_fingerprint() -> str:
    root = Path(__file__).resolve().parent
    h = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        h.update(path.relative_to(root).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Names, sizes and modification times of the files in a data folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return data_dir
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()


def run_key(spark: SparkSession, data_dir: str, *params: object) -> str:
    """``stable_key`` of a data folder's contents and the parameters."""
    return stable_key(data_dir, input_fingerprint(spark, data_dir), *params)


def fresh_key() -> str:
    """A unique folder name for outputs that must not be shared between runs."""
    return uuid.uuid4().hex[:16]


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_writing: list[str] = []  # the setting before the first of the writes that are running
_lock = threading.Lock()


def write_freely(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet and free the shuffle files of the write as soon as it is done.

    Later steps read the copy, so the disks need not hold the shuffles of a whole job.
    """
    conf = df.sparkSession.conf
    with _lock:
        _writing.append(_writing[0] if _writing else conf.get(_FREE_SHUFFLES, "false"))
        conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.mode(mode).parquet(path)
    finally:
        with _lock:
            before = _writing.pop()
            if not _writing:
                conf.set(_FREE_SHUFFLES, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    Every later use then sees the same rows, also after executors are lost, and
    nothing stays in their memory.
    """
    path = work_path(df.sparkSession, "tables", f"{name}-{fresh_key()}")
    write_freely(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module: str) -> None:
    """Pickle a module's functions by value, so executors that run them in numpy and
    pyarrow need no copy of this package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module])
