"""A hand-worked fixture: ten requests through Master, Silver and Gold with known values.

All rows are made up for the test. Each request pins down one rule: duplicate
problems double a row, an uppercase type is OTHER, a NULL borough gets no
indicators, two affordable spellings of one borough double that borough's
rows, ties in the top five break by category, and so on.
"""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tenantwatch.plans import layers

REQUEST_COLUMNS = (
    "unique_key created_date closed_date agency complaint_type descriptor status incident_zip incident_address "
    "city borough latitude longitude bbl resolution_description resolution_action_updated_date open_data_channel_type"
).split()
PROBLEM_COLUMNS = (
    "problem_id complaint_id unique_key received_date bbl borough house_number street_name apartment type "
    "major_category minor_category problem_status status_date status_description"
).split()
LOT_COLUMNS = (
    "bbl borough block lot address zipcode community_board landuse bldgclass ownertype ownername lotarea bldgarea "
    "resarea comarea unitsres unitstotal numfloors yearbuilt yearalter1 yearalter2 zonedist1 overlay1 latitude "
    "longitude landmark"
).split()
AFFORDABLE_COLUMNS = "project_id project_name project_start_date borough total_units".split()

# (unique_key, created_date, closed_date, complaint_type, borough)
REQUESTS = [
    (1, "01/01/2024 11:59:00 PM", "01/02/2024 12:01:00 AM", "heating", "BK"),
    (2, "01/05/2024 09:00:00 AM", "01/05/2024 05:00:00 PM", "HEAT/HOT WATER", "BROOKLYN"),
    (3, "01/10/2024 10:00:00 AM", "01/10/2024 09:00:00 AM", "mold", "BKLYN"),
    (4, "01/11/2024 08:00:00 AM", None, "boiler", "BROOKLYN"),
    (5, "not a date", "01/12/2024 08:00:00 AM", "elevator", "BROOKLYN"),
    (6, "01/01/2024 12:00:00 PM", "01/11/2024 12:00:00 PM", "water leak", "BROOKLYN"),
    (7, "02/27/2024 08:00:00 AM", "03/01/2024 08:00:00 AM", "appliance", "Brooklyn"),
    (8, "03/01/2024 08:00:00 AM", "03/03/2024 08:00:00 AM", "electric", "qn"),
    (9, "03/01/2024 08:00:00 AM", "03/02/2024 08:00:00 AM", "safety", None),
    (10, "03/01/2024 08:00:00 AM", None, None, "BX"),
]
# (unique_key, bbl, borough)
PROBLEMS = [
    (1, "3000010001", "bk"),
    (1, "3000010001", "bk"),
    (2, "123", "BROOKLYN"),
    (4, None, "BROOKLYN"),
    (9, "9999999999", None),
    (10, "2000020002", "BX"),
    (99, "3000010001", "BK"),
    (None, "3000010001", "BK"),
]
# (bbl, landuse, yearbuilt, lotarea)
LOTS = [
    ("3000010001.00000000", "2", "1920", "2500"),
    ("0000000123", "12", "0", None),
    ("2000020002", "01", "1990.0", "900"),
]
# (borough, total_units)
AFFORDABLE = [
    ("Brooklyn", "10"),
    ("Brooklyn", "1,200"),
    ("Brooklyn", "20.0"),
    ("Bronx", "5"),
    ("BRONX", "7"),
    ("Queens", "40"),
]

EXPECTED_COLUMNS = (
    "unique_key borough complaint_category validation bbl landuse_category lotarea total_complaints "
    "validated_complaints validation_rate total_projects total_affordable_units avg_units_per_project "
    "resolution_time building_age avg_resolution_time top5_complaint_in_borough avg_building_age"
).split()
EXPECTED = [
    (1, "BROOKLYN", "HEAT_ISSUE", 1, "3000010001", "Multi-Family Walk-Up Buildings", "2500", 7, 4, 0.5714, 3, 30, 15.0, 1, 105, 3.0, "Yes", 745.0),
    (1, "BROOKLYN", "HEAT_ISSUE", 1, "3000010001", "Multi-Family Walk-Up Buildings", "2500", 7, 4, 0.5714, 3, 30, 15.0, 1, 105, 3.0, "Yes", 745.0),
    (2, "BROOKLYN", "OTHER", 1, "0000000123", "Unknown", None, 7, 4, 0.5714, 3, 30, 15.0, 0, 2025, 3.0, "Yes", 745.0),
    (3, "BROOKLYN", "MOLD", 0, None, None, None, 7, 4, 0.5714, 3, 30, 15.0, None, None, 3.0, "Yes", 745.0),
    (4, "BROOKLYN", "PLUMBING_ISSUE", 1, None, None, None, 7, 4, 0.5714, 3, 30, 15.0, None, None, 3.0, "No", 745.0),
    (5, "BROOKLYN", "ELEVATOR", 0, None, None, None, 7, 4, 0.5714, 3, 30, 15.0, None, None, 3.0, "Yes", 745.0),
    (6, "BROOKLYN", "WATER_LEAK", 0, None, None, None, 7, 4, 0.5714, 3, 30, 15.0, 10, None, 3.0, "No", 745.0),
    (7, "BROOKLYN", "APPLIANCE", 0, None, None, None, 1, 0, 0.0, 3, 30, 15.0, 3, None, 3.0, "Yes", 745.0),
    (8, "QN", "ELECTRICAL_ISSUE", 0, None, None, None, 1, 0, 0.0, None, None, None, 2, None, 2.0, "Yes", None),
    (9, None, "SAFETY", 1, "9999999999", None, None, None, None, None, None, None, None, 1, None, None, "No", None),
    (10, "BRONX", "OTHER", 1, "2000020002", "Unknown", "900", 1, 1, 1.0, 1, 5, 5.0, None, 35, None, "Yes", 35.0),
    (10, "BRONX", "OTHER", 1, "2000020002", "Unknown", "900", 1, 1, 1.0, 1, 7, 7.0, None, 35, None, "Yes", 35.0),
]


def _frame(spark, columns, rows, fill):
    types = {"unique_key": T.LongType(), "problem_id": T.LongType(), "complaint_id": T.LongType(), "project_id": T.LongType()}
    schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in columns])
    full = [tuple(fill(r).get(c) for c in columns) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def inputs(spark):
    sr = _frame(spark, REQUEST_COLUMNS, REQUESTS, lambda r: dict(zip(["unique_key", "created_date", "closed_date", "complaint_type", "borough"], r), agency="HPD"))
    mp = _frame(spark, PROBLEM_COLUMNS, [(i,) + p for i, p in enumerate(PROBLEMS)], lambda r: dict(zip(["problem_id", "unique_key", "bbl", "borough"], r), complaint_id=r[0], problem_status="OPEN", received_date="2024-01-01T00:00:00.000"))
    lots = _frame(spark, LOT_COLUMNS, LOTS, lambda r: dict(zip(["bbl", "landuse", "yearbuilt", "lotarea"], r), borough="BK", block="1", lot="1"))
    aff = _frame(spark, AFFORDABLE_COLUMNS, [(i,) + a for i, a in enumerate(AFFORDABLE)], lambda r: dict(zip(["project_id", "borough", "total_units"], r), project_name="p", project_start_date="01/01/2020 12:00:00 AM"))
    return sr, mp, lots, aff


def _rounded(row):
    return tuple(round(v, 4) if isinstance(v, float) else v for v in row)


def test_golden_silver(inputs):
    sr, mp, lots, aff = inputs
    silver = layers.build_silver(layers.build_master(sr, mp, lots), aff, as_of="2025-08-01")
    got = sorted((_rounded(r) for r in silver.select(*EXPECTED_COLUMNS).collect()), key=repr)
    assert got == sorted(EXPECTED, key=repr)


def test_golden_gold(inputs):
    sr, mp, lots, aff = inputs
    silver = layers.build_silver(layers.build_master(sr, mp, lots), aff, as_of="2025-08-01")
    gold = {r["unique_key"]: r for r in layers.build_gold(silver).collect()}
    assert gold[9]["borough"] == "Unknown" and gold[9]["total_complaints"] == 0 and gold[9]["validation_rate"] is None
    for key in (3, 4, 5, 10):
        assert gold[key]["resolution_time"] == 0
    assert gold[3]["landuse_category"] == "Unknown" and gold[3]["lotarea"] is None
    legal = {k for k, r in gold.items() if r["validation_category"] == "Legal Violation"}
    assert legal == {1, 2, 4, 9, 10}
    assert layers.build_gold(silver).count() == silver.count() == 12


def test_master_ignores_the_request_lot_key(inputs):
    sr, mp, lots, _ = inputs
    master = layers.build_master(sr.withColumn("bbl", sr["unique_key"].cast("string")), mp, lots)
    assert len(master.columns) == 37
    assert {r["unique_key"]: r["bbl"] for r in master.collect()}[3] is None


def test_optional_corrections(inputs):
    sr, mp, lots, aff = inputs
    master = layers.build_master(sr, mp, lots)
    silver = layers.build_silver(master, aff, as_of="2025-08-01", min_year=1800)
    ages = {r["unique_key"]: r["building_age"] for r in silver.collect()}
    assert ages[2] is None and ages[1] == 105 and ages[10] == 35
    gold = {r["unique_key"]: r for r in layers.build_gold(silver, cast_measures=True).collect()}
    assert gold[3]["lotarea"] == 0.0 and gold[1]["lotarea"] == 2500.0
    assert dict(layers.build_gold(silver, cast_measures=True).dtypes)["lotarea"] == "double"
