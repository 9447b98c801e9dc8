"""Jobs over inputs without a single row, and over stores whose first batches were empty."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.plans import  nearest, outlook
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in tables.RAW_TABLES:
        tables.read_table(spark, data_dir("sf0.001"), name).limit(0).write.parquet(tables.table_path(root, name))
    return root


# The records below are made up for the tests.
RECORD = "fetched_at timestamp_ntz, feed string, data_date date, payload string"
DAY = dt.date(2024, 3, 14)


def record(payload, day=DAY):
    return (dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=1), "request_feed", day, payload)


def test_negated_notes_are_no_violations(spark):
    notes = {
        "No violations were issued.": "not observed", "The inspector has not yet issued a violation.": "not observed", "Violations were not issued.": "not observed",
        "HPD inspected and violations were issued.": "violation issued", "The condition was not new, so HPD issued a violation.": "violation issued",
    }
    rows = spark.createDataFrame([(n,) for n in notes], "note string").select("note", outlook.outcome_class("note").alias("outcome"))
    assert {r["note"]: r["outcome"] for r in rows.where(F.col("note").isNotNull()).collect()} == notes
