"""Current requests and dashboard indicators against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from itertools import product

import pytest

from tenantwatch import tables
from tenantwatch.plans import indicators
from tenantwatch.plans.requests import typed_requests
from tests.conftest import assert_same_rows, data_dir


def parsed(form, text):
    try:
        return dt.datetime.strptime(text, form)
    except (TypeError, ValueError):
        return None


def iso(text):
    return parsed("%Y-%m-%dT%H:%M:%S.%f", text) or parsed("%Y-%m-%dT%H:%M:%S", text)


def us(text):
    return parsed("%m/%d/%Y %I:%M:%S %p", text) if text and len(text) == 22 else None


def expected_requests(requests, records):
    versions, export = defaultdict(list), {}
    for r in requests:
        export[r["unique_key"]] = (r["incident_address"], r["bbl"])
        values = [r[c] for c in ("status", "agency", "complaint_type", "borough", "incident_zip")]
        times = us(r["created_date"]), us(r["closed_date"]), iso(r["resolution_action_updated_date"])
        versions[r["unique_key"]].append(((times[2] or dt.datetime.min, 0, dt.datetime.min, ""), ("export", *values, *times)))
    for r in records:
        try:
            p = json.loads(r["payload"])
            key = int(p["unique_key"])
        except (ValueError, KeyError, TypeError):
            continue
        if r["feed"] == "request_feed":
            values = [p.get(c) for c in ("status", "agency", "complaint_type", "borough", "incident_zip")]
            times = iso(p.get("created_date")), iso(p.get("closed_date")), iso(p.get("resolution_action_updated_date"))
            versions[key].append(((times[2] or dt.datetime.min, 1, r["fetched_at"].replace(tzinfo=None), r["payload"]), ("feed", *values, *times)))
    return [(key, *max(found, key=lambda v: v[0])[1], *export.get(key, (None, None))) for key, found in versions.items()]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_indicators_match_a_count_per_level(spark, name):
    root = data_dir(name)
    building = {r["unique_key"]: r["bbl"] and r["bbl"].rjust(10, "0")[:10] for r in tables.service_requests(spark, root).collect()}
    confirmed = {r["unique_key"] for r in tables.maintenance_problems(spark, root).collect()}
    groups = defaultdict(list)
    for r in typed_requests(spark, root).where("created_at IS NOT NULL").collect():
        values = (f"{r['created_at']:%Y-%m}", r["borough"] or "Unknown", r["complaint_category"])
        for level in product((0, 1), repeat=3):
            groups[tuple(v if keep else "ALL" for v, keep in zip(values, level))].append(r)
    want = []
    for key, rows in groups.items():
        days = [(r["closed_at"].date() - r["created_at"].date()).days for r in rows if r["closed_at"] and r["closed_at"] >= r["created_at"]]
        keys = {r["unique_key"] for r in rows}
        want.append((*key, len(keys), len(keys & confirmed), len({building[k] for k in keys} - {None}), sum(days) / len(days) if days else None))
    found = indicators.dashboard_kpi_cube(spark, root)
    assert_same_rows([tuple(r) for r in found.collect()], want, found.columns)
