"""Report cards against plain Python over whole small tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.plans import report_cards, requests
from tests.conftest import assert_same_rows, data_dir


def padded(text):
    return text and text.rjust(10, "0")[:10]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_report_cards_match_plain_python(spark, name):
    root = data_dir(name)
    raw = sorted(tables.tax_lots(spark, root).collect(), key=lambda r: r["bbl"], reverse=True)
    first = {padded(r["bbl"]): r for r in raw}
    columns = {"landuse_category": X.decode_landuse("landuse"), "years": X.lenient_int("yearbuilt"), "units": X.lenient_int("unitsres")}
    typed = {r["bbl"]: r for r in tables.tax_lots(spark, root).select("bbl", *(c.alias(n) for n, c in columns.items())).collect()}
    place = {r["unique_key"]: padded(r["bbl"]) for r in tables.service_requests(spark, root).collect()}
    problems = tables.maintenance_problems(spark, root).collect()
    confirmed = {r["unique_key"] for r in problems}
    kinds, valid = defaultdict(Counter), Counter()
    for r in requests.typed_requests(spark, root).collect():
        kinds[place[r["unique_key"]]][r["complaint_category"]] += 1
        valid[place[r["unique_key"]]] += r["unique_key"] in confirmed
    left = [r for r in problems if r["problem_status"] == "OPEN"]
    open_, urgent = Counter(padded(r["bbl"]) for r in left), Counter(padded(r["bbl"]) for r in left if r["type"] in ("EMERGENCY", "IMMEDIATE EMERGENCY"))
    homes = defaultdict(list)
    for r in tables.affordable_buildings(spark, root).select("bbl", X.lenient_int("total_units").alias("n")).where("n IS NOT NULL AND bbl IS NOT NULL").collect():
        homes[padded(r["bbl"])].append(r["n"])
    rows = []
    for bbl, r in first.items():
        t, own = typed[r["bbl"]], kinds[bbl]
        per = sum(own.values()) / t["units"] if t["units"] and t["units"] > 0 else None
        top = min(own, key=lambda k: (-own[k], k)) if own else None
        rows.append([bbl, r["address"], r["community_board"], t["landuse_category"], t["years"], t["units"], sum(own.values()), valid[bbl], top, open_[bbl], urgent[bbl], sum(homes[bbl]) if homes[bbl] else None, per])
    boards = defaultdict(list)
    for row in rows:
        if row[-1] is not None:
            boards[row[2]].append(row[-1])
    want = [(*row, None if row[-1] is None or row[2] is None else sum(p > row[-1] for p in boards[row[2]]) / len(boards[row[2]])) for row in rows]
    found = report_cards.building_report_card(spark, root)
    assert_same_rows([tuple(r) for r in found.collect()], want, found.columns)
