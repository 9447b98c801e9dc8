"""Shared fixtures: one local Spark session, DuckDB views over the test tables, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tenantwatch.tables import RAW_TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tenantwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tenantwatch-test-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tenantwatch-test-")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list, expected: list, columns: list[str] | None = None) -> None:
    """Multiset equality of rows, with a tolerance for doubles."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if not _close(x, y):
            diffs = [
                (columns[j] if columns else j, x[j], y[j]) for j in range(len(x)) if not _close(x[j], y[j])
            ]
            raise AssertionError(f"row {i} differs: {diffs[:5]}\nactual={x}\nexpected={y}")


def compare_with_sql(spark, fn, sql: str, root: str) -> None:
    """Runs ``fn(spark, root)`` and ``sql`` in DuckDB over the same tables and compares the rows."""
    df = fn(spark, root)
    actual = [tuple(r) for r in df.collect()]
    con = duck_for(root)
    rel = con.sql(sql)
    expected = rel.fetchall()
    assert list(df.columns) == list(rel.columns), f"columns differ: {df.columns} vs {rel.columns}"
    assert_same_rows(actual, expected, df.columns)
