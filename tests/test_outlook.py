"""The volume forecast against last week's values, hand-worked living index and outcome classes."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.plans import outlook

from .conftest import data_dir


def test_forecast_is_no_worse_than_last_week(spark):
    daily = outlook.daily_volume(tables.service_requests(spark, data_dir("sf0.01"))).cache()
    last = daily.agg(F.max("day")).first()[0]
    actual = {(r["borough"], r["day"]): r["requests"] for r in daily.collect()}
    errors, naive, days = 0.0, 0.0, 0
    for back in (4, 8, 12):
        cut = last - dt.timedelta(days=7 * back)
        for r in outlook.forecast_volume(daily.where(F.col("day") <= F.lit(cut)), horizon=7).collect():
            seen = actual.get((r["borough"], r["day"]), 0)
            errors += abs(seen - r["expected_requests"])
            naive += abs(seen - actual.get((r["borough"], r["day"] - dt.timedelta(days=7)), 0))
            days += 1
    assert days == 3 * 7 * 5
    assert errors <= naive


def test_forecast_by_hand(spark):
    monday = dt.date(2024, 1, 1)
    rows = [("BRONX", monday, 2), ("BRONX", monday + dt.timedelta(days=7), 4), ("QUEENS", monday + dt.timedelta(days=13), 6)]
    daily = spark.createDataFrame(rows, "borough string, day date, requests long")
    got = {(r["borough"], r["day"].isoformat()): r["expected_requests"] for r in outlook.forecast_volume(daily, horizon=7).collect()}
    assert len(got) == 14
    assert {k: v for k, v in got.items() if v} == {("BRONX", "2024-01-15"): 3.0, ("QUEENS", "2024-01-21"): 3.0}
    assert outlook.forecast_volume(daily.limit(0)).count() == 0


@pytest.mark.parametrize(
    "note, outcome",
    [
        (None, "no note"),
        (" ", "no note"),
        ("An inspector came and issued  a violation.", "violation issued"),
        ("The inspector was NOT ABLE to gain access.", "no access"),
        ("We did not find a violation.", "not observed"),
        ("It was a duplicate of an open request.", "duplicate"),
        ("The condition was corrected by the owner.", "corrected"),
        ("It was referred to another agency.", "referred"),
        ("Thank you.", "other"),
    ],
)
def test_outcome_classes(spark, note, outcome):
    rows = spark.createDataFrame([(note,)], "note string")
    assert rows.select(outlook.outcome_class("note")).first()[0] == outcome


def test_living_index_by_hand(spark):
    requests = spark.createDataFrame([(1, "BX"), (1, "BRONX"), (2, "BRONX"), (3, "QUEENS")], "unique_key long, borough string")
    lots = spark.createDataFrame(
        [("BX", "100", "1925"), ("BX", None, "0"), ("QN", "100", "1975"), ("SI", None, None)], "borough string, unitsres string, yearbuilt string"
    )
    homes = spark.createDataFrame([("Queens", "10"), ("BRONX", "5")], "borough string, total_units string")
    got = {r["borough"]: r for r in outlook.living_index(requests, lots, homes, dt.date(2025, 1, 1)).collect()}
    assert got["BRONX"]["score"] == pytest.approx(100 * (0 + 0 + 0.5) / 3)
    assert got["QUEENS"]["score"] == pytest.approx(100 * (0.5 + 0.5 + 1) / 3)
    assert got["QUEENS"]["requests_per_1000_homes"] == 10.0
    assert got["STATEN ISLAND"]["score"] is None


def test_monthly_forecast_beats_a_flat_one(spark):
    history = tables.read_table(spark, data_dir("sf0.1"), "request_history")
    rows = outlook.complaint_type_forecast(spark, data_dir("sf0.1")).collect()
    past = history.where("created_date < '2023-07-01'")
    assert past.count() > 0 and {r["month"] for r in rows} == {dt.date(2023, m, 1) for m in range(7, 13)}
    assert len({(r["month"], r["borough"], r["complaint_category"]) for r in rows}) == len(rows) and all(r["requests"] >= 0 for r in rows)
    ahead, true, flat = Counter(), Counter(), Counter()
    for r in rows:
        ahead[r["month"], r["complaint_category"]] += r["requests"]
    category = outlook.X.categorize_complaint("complaint_type", normalize=True)
    for kind, day in history.select(category, "created_date").where("created_date >= '2022-07-01'").collect():
        if day >= dt.datetime(2023, 7, 1):
            true[dt.date(2023, day.month, 1), kind] += 1
        else:
            for m in range(7, 13):
                flat[dt.date(2023, m, 1), kind] += 1 / 12
    ours, base = (sum(abs(guess[k] - true[k]) for k in guess.keys() | true.keys()) for guess in (ahead, flat))
    assert ours <= 0.9 * base, (ours, base)


def test_monthly_forecast_by_hand(spark):
    # Made-up requests: 2 each July 2021 and 4 in July 2022, 3 in May 2022.
    days = ["2021-07-01 00:00:00", "2021-07-31 23:59:59", *["2022-07-05 10:00:00"] * 4, *["2022-05-05 10:00:00"] * 3, "2022-09-01 00:00:00"]
    rows = spark.createDataFrame([(d, " Heat/Hot Water", None) for d in days], "created string, complaint_type string, borough string")
    rows = rows.selectExpr("CAST(created AS timestamp_ntz) AS created_date", "complaint_type", "borough")
    found = {str(r["month"]): r["requests"] for r in outlook.forecast_months(rows, dt.date(2022, 9, 1), 12).collect()}
    assert found["2023-07-01"] == 3 and found["2023-05-01"] == 3 and found["2022-09-01"] == 0 and len(found) == 12
    assert outlook.forecast_months(rows.limit(0), dt.date(2022, 9, 1)).count() == 0
