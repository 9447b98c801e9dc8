"""Nearest lots against the distance to every lot."""

from __future__ import annotations

import math
import random

import pytest

from tenantwatch import tables
from tenantwatch.plans import nearest
from tests.conftest import data_dir


def metres(a, b):
    (lat, lon), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def test_points_near_and_far(spark):
    r = random.Random(4)
    lots = [(f"{i:010d}", 40.7 + r.gauss(0, 0.05), -74 + r.gauss(0, 0.05)) for i in range(1500)]
    lots += [("2", 10.0, 179.99), ("1", 10.0, 179.99), ("3", -89.0, 5.0)]  # equal places, the date line, near a pole
    points = [(40.7 + r.gauss(0, 0.2), -74 + r.gauss(0, 0.2)) for _ in range(150)]
    points += [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(60)] + [(0.0, 0.0), (10.0, -179.99), (90.0, 0.0), (-90.0, 100.0), lots[0][1:]]
    found = nearest.nearest_lots(spark.createDataFrame(points, "lat double, lon double"), spark.createDataFrame(lots, "bbl string, lat double, lon double"))
    rows = {(r["lat"], r["lon"]): (r["nearest_bbl"], r["metres"]) for r in found.collect()}
    assert len(rows) == len(points)
    for point in points:
        far, bbl = min((metres(point, lot[1:]), lot[0]) for lot in lots)
        assert rows[point][0] == bbl and rows[point][1] == pytest.approx(far, abs=1e-3)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_requests_match_every_lot(spark, name):
    root = data_dir(name)
    lots = [((number(r["latitude"]), number(r["longitude"])), r["bbl"].rjust(10, "0")[:10]) for r in tables.tax_lots(spark, root).collect()]
    lots = [lot for lot in lots if None not in lot[0]]
    want, known = set(), {}
    for r in tables.service_requests(spark, root).collect():
        point = (number(r["latitude"]), number(r["longitude"]))
        if None not in point:
            far, bbl = known.setdefault(point, min((metres(point, p), b) for p, b in lots))
            want.add((r["unique_key"], bbl, math.floor(far + 0.5), r["bbl"] and r["bbl"].rjust(10, "0")[:10] == bbl))
    assert {tuple(r) for r in nearest.request_nearest_lot(spark, root).collect()} == want


def test_points_of_a_small_area_are_searched_together(spark, monkeypatch):
    written, rows = nearest.materialize, {}

    def counted(df, name):
        out = written(df, name)
        rows[name] = max(rows.get(name, 0), out.count())
        return out

    monkeypatch.setattr(nearest, "materialize", counted)
    lots = spark.range(400).selectExpr("string(id) AS bbl", "40 + id % 20 / 100 AS lat", "-74 + id div 20 / 100 AS lon")
    points = spark.range(20_000).selectExpr("40.1 + id / 1e7 AS lat", "-73.9 + id / 1e7 AS lon")
    assert nearest.nearest_lots(points, lots).count() == 20_000
    assert 0 < rows["near-cells"] < 100


def test_no_lots_or_points(spark):
    points, lots = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double"), spark.createDataFrame([("1", 1.0, 2.0)], "bbl string, lat double, lon double")
    assert nearest.nearest_lots(points, lots.limit(0)).count() == nearest.nearest_lots(points.limit(0), lots).count() == 0
