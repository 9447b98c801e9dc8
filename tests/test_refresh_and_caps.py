"""Rewritten inputs, capped days, stream state with a foreign checkpoint, users' SQL and owner names."""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tenantwatch.operators import enrich
from tenantwatch.plans import layers, lots, publish, steps
from tenantwatch.sources.storage import VersionedTable

from .conftest import assert_same_rows, data_dir


def test_refresh_notices_a_file_rewritten_under_its_name(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    shutil.copytree(data_dir("sf0.001"), root, copy_function=shutil.copyfile)
    os.chmod(root, 0o755)
    table = os.path.join(root, "service_requests.parquet")
    every = spark.read.parquet(os.path.join(data_dir("sf0.001"), "service_requests.parquet"))
    every.where("unique_key % 2 = 0").toPandas().to_parquet(table)
    first = publish.refresh_layers(spark, root, out)
    assert publish.refresh_layers(spark, root, out) == first
    shutil.copyfile(os.path.join(data_dir("sf0.001"), "service_requests.parquet"), table)
    assert publish.refresh_layers(spark, root, out) == first + 1
    got = VersionedTable(spark, out).read("silver")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in layers.complaints_silver(spark, root).collect()])


def test_every_year_is_capped(spark, scratch):
    # Made-up feed records of several years, two a day.
    days = ["0001-01-01", "2019-12-31", "2024-03-13", "2031-07-01", "9999-12-31"]
    rows = [
        (dt.datetime(2024, 3, 15), feed, dt.date(2024, 3, 14), json.dumps({key: str(i), time: f"{day}T00:00:0{i}", "agency": "HPD"}))
        for feed, key, time in (("problem_feed", "problem_id", "received_date"), ("request_feed", "unique_key", "created_date"))
        for day in days
        for i in range(2)
    ]
    records = spark.createDataFrame(rows, "fetched_at timestamp_ntz, feed string, data_date date, payload string")
    records.write.parquet(os.path.join(scratch, "feed_records.parquet"))
    got = steps.cap_daily_rows(spark, scratch, cap=1).selectExpr("feed", "string(data_date) AS day", "record_key").collect()
    assert sorted(map(tuple, got)) == [(feed, day, "0") for feed in ("problem_feed", "request_feed") for day in days]


def test_users_sql_may_hold_braces(spark):
    sql = "SELECT count(*) AS n FROM tenantwatch_braces.transformed_silver WHERE incident_zip RLIKE '^[0-9]{5}$'"
    got = publish.published_sql(spark, data_dir("sf0.001"), sql=sql, database="tenantwatch_braces").first()["n"]
    assert got == layers.complaints_silver(spark, data_dir("sf0.001")).where("incident_zip RLIKE '^[0-9]{5}$'").count() > 0


def test_owner_keys(spark):
    names = ["Trust Co.", "LLC", "O'Brien", "OBRIEN  Inc", "日本", "Élan Corp"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(lots.owner_cluster_key(F.col("n"))).collect()
    assert [r[0] for r in rows] == ["TRUST CO.", "LLC", "OBRIEN", "OBRIEN", "日本", "ELAN"]


def test_indicator_joins_by_hand(spark):
    rows = spark.createDataFrame([(1, "Bronx", "Heat"), (2, "BRONX", "Mold"), (3, None, "Heat")], "id int, borough string, complaint_category string")
    stats = spark.createDataFrame([("Bronx", 7)], "borough string, volume int")
    assert sorted((r["id"], r["volume"]) for r in enrich.attach_group_stats(rows, stats, "borough").collect()) == [(1, 7), (2, None), (3, None)]
    summary = spark.createDataFrame([("Bronx", 5), ("bronx", 2)], "borough string, total_units int")
    got = [(r["id"], r["borough"], r["total_units"]) for r in enrich.enrich_with_affordable(rows, summary).collect()]
    assert sorted(got, key=str) == [(1, "BRONX", 2), (1, "BRONX", 5), (2, "BRONX", 2), (2, "BRONX", 5), (3, None, None)]
    top = spark.createDataFrame([("Bronx", "Heat"), ("BRONX", "Heat")], "borough string, complaint_category string")
    flags = {r["id"]: r["top5_complaint_in_borough"] for r in enrich.flag_top_categories(rows, top).collect()}
    assert flags == {1: "Yes", 2: "No", 3: "No"}
