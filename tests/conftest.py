"""Shared fixtures: one local Spark session and access to the test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("readings", "device_configs", "config_files", "ingest_ledger", "stage_log",
          "run_history", "stored_telemetry")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("sensorflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sensorflow-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(root: str, sql: str):
    """Run DuckDB SQL over the tables of ``root`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(r) for r in df.select(*columns).collect()]


def assert_same_rows(actual, expected, tol=1e-9):
    """Equal as multisets of rows; doubles equal within a relative ``tol``."""
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    a = sorted(actual, key=lambda r: _sort_key(tuple(_norm(v) for v in r)))
    e = sorted(expected, key=lambda r: _sort_key(tuple(_norm(v) for v in r)))
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                if math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (ra, re_)
            else:
                assert x == y, (ra, re_)


def assert_matches_sql(df, root, sql, tol=1e-9, drop=()):
    """A Spark result equals the reference SQL over the same tables."""
    cols, expected = duck(root, sql)
    keep = [c for c in cols if c not in drop]
    idx = [cols.index(c) for c in keep]
    expected = [tuple(r[i] for i in idx) for r in expected]
    assert [c for c in df.columns if c not in drop] == keep, (df.columns, cols)
    assert_same_rows(rows_of(df, keep), expected, tol)
