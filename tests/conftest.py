"""Shared fixtures: one local Spark session, data folders and a result comparer."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

TABLES = (
    "cf_train", "cf_validation", "cf_test", "user_factors", "track_factors",
    "rec_lists", "train_history",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="encore-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("encore-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests name their own checkpoint folder, as a cluster session would.
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the test data")
    return path


def duck(data_dir: str):
    """A DuckDB connection with every stored table as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits=6):
    cols = df.columns
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in data), key=repr)


def assert_same(df, con, sql, digits=6):
    """Spark result equals the SQL result as a multiset of rounded rows."""
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, df.columns, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"first differing rows (spark, sql): {diff}")


SPLIT_SCHEMA = "user_id string, count bigint, track_id string"


@pytest.fixture()
def make_dir(spark, tmp_path):
    """Write small tables (name -> (rows, schema)) as Parquet files in a fresh folder."""
    def make(tables: dict) -> str:
        root = tmp_path / "data"
        root.mkdir(exist_ok=True)
        for name, (rows, schema) in tables.items():
            (spark.createDataFrame(rows, schema).coalesce(1)
             .write.mode("overwrite").parquet(str(root / f"{name}.parquet")))
        return str(root)
    return make


def plays(spec: dict) -> list:
    """{'u1': 't1:1, t2:3'} -> [('u1', 1, 't1'), ('u1', 3, 't2')]."""
    out = []
    for user, items in spec.items():
        for part in filter(None, (p.strip() for p in items.split(","))):
            track, count = part.split(":")
            out.append((user, int(count), track))
    return out
