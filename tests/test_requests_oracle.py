"""Request reports against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from tenantwatch.plans import requests as R
from tests.conftest import compare_with_sql, data_dir

CASES = [
    (R.typed_requests, R.TYPED_REQUESTS_SQL),
    (R.daily_borough_volume, R.DAILY_BOROUGH_VOLUME_SQL),
    (R.monthly_category_trend, R.MONTHLY_CATEGORY_TREND_SQL),
    (R.resolution_percentiles, R.RESOLUTION_PERCENTILES_SQL),
    (R.resolution_sla_by_borough, R.RESOLUTION_SLA_BY_BOROUGH_SQL),
    (R.open_backlog_daily, R.OPEN_BACKLOG_DAILY_SQL),
    (R.complaint_spike_alert, R.COMPLAINT_SPIKE_ALERT_SQL),
    (R.weekly_kpi_snapshot, R.WEEKLY_KPI_SNAPSHOT_SQL),
    (R.repeat_complaint_buildings, R.REPEAT_COMPLAINT_BUILDINGS_SQL),
    (R.duplicate_request_clusters, R.DUPLICATE_REQUEST_CLUSTERS_SQL),
    (R.geo_grid_hotspots, R.GEO_GRID_HOTSPOTS_SQL),
    (R.zip_borough_conflicts, R.ZIP_BOROUGH_CONFLICTS_SQL),
    (R.complaint_quarantine, R.COMPLAINT_QUARANTINE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, fn, sql, folder):
    compare_with_sql(spark, fn, sql, data_dir(folder))
