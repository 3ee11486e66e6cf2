"""Shared fixtures: one local Spark session, DuckDB over the table folders, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="fleetlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fleetlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="fleetlens-test-")


TABLES = ("ping_records", "log_lines", "ping_messages", "route_messages", "areas")


def duck_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places=6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalized(rows, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def _sorted_raw(rows):
    raw = [tuple(_norm(v, 15) for v in r) for r in rows]
    return sorted(raw, key=lambda r: _key(tuple(_norm(v, 6) for v in r)))


def _same(x, y, rel, abs_tol):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
    return x == y


def close_rows(got, expected, rel=1e-9, abs_tol=1e-9):
    """Row multisets equal up to floating tolerance, compared in a canonical order."""
    g, e = _sorted_raw(got), _sorted_raw(expected)
    if len(g) != len(e):
        return False
    return all(len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b)) for a, b in zip(g, e))
