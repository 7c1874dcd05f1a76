from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerlake-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ledgerlake.output.dir", f"{scratch}/out")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def out_dir(spark) -> str:
    """A fresh output folder for one test."""
    return tempfile.mkdtemp(prefix="ledgerlake-out-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got_rows, expected_rows, tolerance: float = 0.011):
    """Equal multisets of rows; floats may differ by a rounding step at near-ties."""
    got, exp = normalized(got_rows), normalized(expected_rows)
    assert len(got) == len(exp), (len(got), len(exp))
    if got == exp:
        return
    # Fall back to a tolerant comparison keyed on the non-float columns.
    def key(r):
        return tuple(x for x in r if not isinstance(x, float))
    by_key = {}
    for r in exp:
        by_key.setdefault(key(r), []).append(r)
    for r in got:
        candidates = by_key.get(key(r))
        assert candidates, f"unexpected row {r}"
        match = None
        for c in candidates:
            if all(
                (a == b) or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= tolerance)
                for a, b in zip(r, c)
            ):
                match = c
                break
        assert match is not None, f"row {r} differs from {candidates[:2]}"
        candidates.remove(match)
