"""The star schema over several loads, and emergency alerts over restarts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.plans import warehouse
from tenantwatch.plans.lots import typed_lots
from tenantwatch.plans.requests import typed_requests
from tenantwatch.sources.storage import VersionedTable
from tenantwatch.streaming import alerts
from tests.conftest import assert_same_rows, data_dir


def padded(text):
    return text and text.rjust(10, "0")[:10]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_star_schema_matches_the_raw_tables(spark, scratch, name):
    root = data_dir(name)
    raw = {r["unique_key"]: padded(r["bbl"]) for r in tables.service_requests(spark, root).collect()}
    confirmed = {r["unique_key"] for r in tables.maintenance_problems(spark, root).collect()}
    first = {padded(b): b for b in sorted((r["bbl"] for r in tables.tax_lots(spark, root).collect()), reverse=True)}
    uses = {}
    for lot, typed in zip(tables.tax_lots(spark, root).collect(), typed_lots(spark, root).collect()):
        if first[padded(lot["bbl"])] == lot["bbl"]:
            uses[typed["bbl"]] = typed["landuse_category"]
    want = []
    for r in typed_requests(spark, root).collect():
        created, closed = r["created_at"], r["closed_at"]
        bbl = raw[r["unique_key"]] if raw[r["unique_key"]] in uses else None
        days = (closed.date() - created.date()).days if created and closed and closed >= created else None
        want.append((r["unique_key"], created and created.date(), r["complaint_category"], r["borough"], bbl, uses.get(bbl), int(r["unique_key"] in confirmed), days))
    found = warehouse.warehouse_star_schema(spark, root, f"{scratch}/w")
    assert_same_rows([tuple(r) for r in found.collect()], want, found.columns)


def test_surrogate_keys_survive_further_loads(spark, scratch):
    root = data_dir("odd")
    requests, problems, lots = tables.service_requests(spark, root), tables.maintenance_problems(spark, root), tables.tax_lots(spark, root)
    store = VersionedTable(spark, f"{scratch}/w")
    warehouse.load_warehouse(store, requests.where("unique_key % 3 = 0 AND borough IS NULL"), problems, lots.where("landuse = '2'"))
    warehouse.load_warehouse(store, requests, problems, lots)
    warehouse.load_warehouse(store, requests.limit(0), problems, lots.limit(0))
    for name, (natural, _) in warehouse.DIMENSIONS.items():
        loads = [{r[natural]: r[f"{name}_key"] for r in store.read(f"dim_{name}", v).collect()} for v in (1, 2, 3)]
        assert loads[0].items() <= loads[1].items() and loads[1] == loads[2]
        assert loads[0][None] == warehouse.UNKNOWN_KEY and len(set(loads[1].values())) == len(loads[1])
    assert len(loads[0]) < len(loads[1])


def test_a_fact_without_its_member_stops_the_load(spark, scratch):
    store = VersionedTable(spark, f"{scratch}/w")
    keys = [F.lit(0).cast("long").alias(f"{name}_key") for name in warehouse.DIMENSIONS]
    parts = {f"dim_{name}": spark.range(1).select(key) for name, key in zip(warehouse.DIMENSIONS, keys)}
    parts["facts"] = spark.range(1).select(*keys[:-1], F.lit(7).cast("long").alias("building_key"))
    with pytest.raises(ValueError, match="building_key"):
        store.write(1, parts, check=lambda version: warehouse.check_keys(store, version))
    assert store.current() is None


def expected_alerts(records, lots):
    first = {}
    for r in records:
        try:
            p = json.loads(r["payload"])
            key = int(p["problem_id"])
        except (ValueError, KeyError, TypeError):
            continue
        if r["feed"] == "problem_feed" and p.get("type") in alerts.EMERGENCIES and p.get("problem_status") == "OPEN":
            at = (r["fetched_at"], r["payload"])
            first[key] = min(first.get(key, at), at)
    building = {padded(r["bbl"]): (r["address"], r["ownername"]) for r in sorted(lots, key=lambda r: r["bbl"], reverse=True)}
    found = []
    for key, (at, payload) in first.items():
        p = json.loads(payload)
        found.append((key, at, p["type"], p.get("major_category"), padded(p.get("bbl")), *building.get(padded(p.get("bbl")), (None, None))))
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_alerts_match_plain_python(spark, scratch, name):
    root = data_dir(name)
    found = alerts.stream_emergency_alerts(spark, root, f"{scratch}/a").drop("received_at")
    want = expected_alerts(tables.feed_records(spark, root).collect(), tables.tax_lots(spark, root).collect())
    assert want and assert_same_rows([tuple(r) for r in found.collect()], want, found.columns) is None
