"""Shared fixtures: a local Spark session and the test-table folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="trafficlens-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("trafficlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables_mid():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tables_large():
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="trafficlens-run-")


def normalize(value):
    """Comparable form of a cell: numbers rounded, NaN and infinities spelled out."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def unmatched(expected_rows, got_rows):
    """Rows of each side without a partner on the other; floats match within a relative 1e-9."""
    e, g = as_multiset(expected_rows), as_multiset(got_rows)
    missing = [k for k, v in e.items() for _ in range(max(0, v - g.get(k, 0)))]
    extra = [k for k, v in g.items() for _ in range(max(0, v - e.get(k, 0)))]
    still_missing = []
    for m in missing:
        for i, x in enumerate(extra):
            if len(x) == len(m) and all(_close(a, b) for a, b in zip(m, x)):
                del extra[i]
                break
        else:
            still_missing.append(m)
    return still_missing, extra


def as_multiset(rows) -> dict:
    out: dict = {}
    for r in rows:
        key = tuple(normalize(v) for v in r)
        out[key] = out.get(key, 0) + 1
    return out


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("traffic_events", "report_pages", "report_archive", "analytics_properties"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
