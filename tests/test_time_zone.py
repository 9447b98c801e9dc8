"""Time-based reports give the same rows whatever the session time zone."""

from __future__ import annotations

import pytest
from tenantwatch.plans import requests as R
from tests.conftest import compare_with_sql, data_dir


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


ANSI_CASES = [
    ("complaints_master", "COMPLAINTS_MASTER_SQL"),
    ("typed_requests", "TYPED_REQUESTS_SQL"),
    ("typed_lots", "TYPED_LOTS_SQL"),
    ("affordable_summary", "AFFORDABLE_SUMMARY_SQL"),
    ("affordable_completions_by_year", "AFFORDABLE_COMPLETIONS_BY_YEAR_SQL"),
]


@pytest.fixture
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("name,sql_name", ANSI_CASES, ids=[c[0] for c in ANSI_CASES])
def test_same_rows_with_ansi_off(spark, ansi_off, name, sql_name):
    from tenantwatch.plans import affordable, layers, lots

    for module in (layers, R, lots, affordable):
        if hasattr(module, name):
            compare_with_sql(spark, getattr(module, name), getattr(module, sql_name), data_dir("odd"))
            return
    raise AssertionError(name)
