"""Edge cases of the scalar cleaning rules, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tenantwatch.functions import expressions as X


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_lenient_int(spark, ansi):
    values = ["12", " 12 ", "1920.0", "12.7", "-3.9", ".5", "7.", "+4", "1,200", "1e3", "abc", "99999999999", "", None]
    expected = [12, 12, 1920, 12, -3, 0, 7, 4, None, None, None, None, None, None]
    assert _apply(spark, X.lenient_int, values) == expected


def test_parse_us_timestamp(spark, ansi):
    values = [
        "01/02/2024 12:05:00 AM",
        "01/02/2024 12:05:00 PM",
        "01/02/2024 01:05:00 pm",
        "1/2/2024 01:05:00 PM",
        "01/02/2024 13:05:00 PM",
        "02/30/2024 01:00:00 AM",
        "2024-01-02T01:00:00",
        "01/02/2024",
        "",
        "not a date",
        None,
    ]
    expected = [
        dt.datetime(2024, 1, 2, 0, 5),
        dt.datetime(2024, 1, 2, 12, 5),
        dt.datetime(2024, 1, 2, 13, 5),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]
    assert _apply(spark, X.parse_us_timestamp, values) == expected


def test_parse_iso_timestamp(spark, ansi):
    values = ["2024-01-02T23:59:59.500", "2024-01-02T01:00:00", "2024-01-02 01:00:00", "2024-01-02x01:00:00", "2024-13-01T00:00:00", None]
    expected = [dt.datetime(2024, 1, 2, 23, 59, 59, 500000), dt.datetime(2024, 1, 2, 1, 0), dt.datetime(2024, 1, 2, 1, 0), None, None, None]
    assert _apply(spark, X.parse_iso_timestamp, values) == expected


def test_pad_lot_key(spark, ansi):
    values = ["123", "12345678901", "123.0", "", "1000010010.00000000", None]
    expected = ["0000000123", "1234567890", "00000123.0", "0000000000", "1000010010", None]
    assert _apply(spark, X.pad_lot_key, values) == expected


def test_pad_float_lot_key(spark, ansi):
    assert _apply(spark, X.pad_float_lot_key, [1000010010.0, 123.0], "double") == ["1000010010", "0000000123"]


def test_decode_landuse(spark, ansi):
    values = ["1", "11", "01", "1.0", "12", None]
    expected = [
        "One & Two Family Buildings",
        "Vacant Land",
        "Unknown",
        "Unknown",
        "Unknown",
        "Unknown",
    ]
    assert _apply(spark, X.decode_landuse, values) == expected


def test_categorize_exact_and_normalized(spark, ansi):
    values = ["heating", "HEAT/HOT WATER", " Mold ", "noise", None]
    assert _apply(spark, X.categorize_complaint, values) == ["HEAT_ISSUE", "OTHER", "OTHER", "OTHER", "OTHER"]
    norm = _apply(spark, lambda c: X.categorize_complaint(c, normalize=True), values)
    assert norm == ["HEAT_ISSUE", "HEAT_ISSUE", "MOLD", "OTHER", "OTHER"]


def test_borough_rules(spark, ansi):
    values = ["BK", "qn", " BX ", "STATEN  ISLAND", "Unspecified", "Brooklyn", None]
    assert _apply(spark, X.canonical_borough, values) == ["BROOKLYN", "qn", " BX ", "STATEN  ISLAND", "Unspecified", "Brooklyn", None]
    assert _apply(spark, X.clean_borough, values) == [
        "BROOKLYN", "QUEENS", "BRONX", "STATEN  ISLAND", "UNSPECIFIED", "BROOKLYN", None
    ]
    assert _apply(spark, X.normalized_borough, values) == [
        "BROOKLYN", "QUEENS", "BRONX", "STATEN ISLAND", None, "BROOKLYN", None
    ]


def test_zip_and_decimal(spark, ansi):
    assert _apply(spark, X.zip5, ["11201-1234", "1120", "ABCDE", None]) == ["11201", None, None, None]
    assert _apply(spark, X.decimal_number, ["40.7", " -73.9 ", "1e3", "NaN", "", None]) == [40.7, -73.9, None, None, None, None]


def test_resolution_days_and_hours(spark, ansi):
    df = spark.createDataFrame(
        [("2024-01-01T23:59:00", "2024-01-02T00:01:00"), ("2024-01-10T10:00:00", "2024-01-10T09:00:00")],
        "a string, b string",
    ).select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    rows = df.select(X.resolution_days("a", "b"), X.hours_between("a", "b")).collect()
    assert rows[0][0] == 1 and abs(rows[0][1] - 2 / 60) < 1e-12
    assert rows[1][0] is None and rows[1][1] == -1.0


def test_hours_ignore_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10T01:30:00", "2024-03-10T02:30:00")], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        h, t = df.select(X.hours_between("a", "b"), X.truncate_to_hour("b")).first()
        assert h == 1.0
        assert t == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_building_age_and_labels(spark, ansi):
    assert _apply(spark, lambda c: X.building_age(c, "2025-08-01"), [1920, 0, None], "int") == [105, 2025, None]
    assert _apply(spark, lambda c: X.building_age(c, "2025-08-01", min_year=1800), [1920, 0], "int") == [105, None]
    assert _apply(spark, X.validation_label, [1, 0, 2, None], "int") == [
        "Legal Violation", "Non-Legal Violation", "Unknown", "Unknown"
    ]


def test_lagged_data_date():
    assert X.lagged_data_date("2024-03-15", 1) == dt.date(2024, 3, 14)
    assert X.lagged_data_date(dt.date(2024, 3, 1), 2) == dt.date(2024, 2, 28)


def test_scale_conf_sizes_shuffles():
    from tenantwatch.session import scale_conf

    assert scale_conf(10 * 1024**2)["spark.sql.shuffle.partitions"] == "200"
    assert scale_conf(100 * 1024**4)["spark.sql.shuffle.partitions"] == str(100 * 1024**4 // (128 * 1024**2))
