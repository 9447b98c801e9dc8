"""The layered tables against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from tenantwatch.plans import layers, publish
from tests.conftest import assert_same_rows, compare_with_sql, data_dir, duck_for

CASES = [
    (layers.complaints_master, layers.COMPLAINTS_MASTER_SQL),
    (layers.complaints_silver, layers.COMPLAINTS_SILVER_SQL),
    (layers.complaints_gold, layers.COMPLAINTS_GOLD_SQL),
    (layers.silver_deduplicated, layers.SILVER_DEDUPLICATED_SQL),
    (layers.silver_normalized, layers.SILVER_NORMALIZED_SQL),
    (layers.affordable_summary, layers.AFFORDABLE_SUMMARY_SQL),
    (layers.borough_category_rank, layers.BOROUGH_CATEGORY_RANK_SQL),
    (layers.borough_indicators, layers.BOROUGH_INDICATORS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, fn, sql, folder):
    compare_with_sql(spark, fn, sql, data_dir(folder))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_prestandardized_silver_is_silver_with_raw_dates_and_addresses(spark, name):
    root = data_dir(name)
    found = publish.prestandardized_silver(spark, root)
    own = {"created_date", "closed_date", "full_address"}
    shared = [c for c in found.columns if c.lower() not in own]
    want = duck_for(root).sql(layers.COMPLAINTS_SILVER_SQL).select(*shared).fetchall()
    assert_same_rows([tuple(r) for r in found.select(*shared).collect()], want, shared)
    raw = duck_for(root).sql("SELECT DISTINCT unique_key, created_date, closed_date, concat_ws(', ', incident_address, city, incident_zip) FROM service_requests")
    assert {tuple(r) for r in found.select("Unique_Key", "Created_Date", "Closed_Date", "full_address").collect()} == set(raw.fetchall())
