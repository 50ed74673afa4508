"""Shared fixtures: one local Spark session and the input-table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tierlake-test-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tierlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """Folder of the smallest table set."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Folder of the table set the query comparisons run on."""
    return data_dir("sf0.01")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as plain tuples."""
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(sql: str, folder: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every table of ``folder`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    out = con.execute(sql).fetchall()
    con.close()
    return [tuple(_norm(v) for v in r) for r in out]


def _sort_key(row):
    return [f"{v:.6g}" if isinstance(v, float) else str(v) for v in row]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    """Compare two bags of rows, ignoring order; floats with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert va == ve, (ra, re_)
