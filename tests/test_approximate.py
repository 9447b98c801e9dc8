"""Approximate and sampled reports against exact answers computed by brute force."""

from __future__ import annotations

import math

import duckdb
import pytest

from tenantwatch.functions import sql_text as S
from tenantwatch.plans import requests as R
from tests.conftest import data_dir, duck_for


def test_approx_distinct_buildings_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r["borough"]: r["buildings_est"] for r in R.approx_distinct_buildings(spark, root).collect()}
    exact = dict(
        duck_for(root)
        .sql(
            f"SELECT {S.normalized_borough('borough')} AS b, count(DISTINCT {S.pad_lot_key('bbl')}) "
            "FROM service_requests GROUP BY 1 HAVING b IS NOT NULL"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n


def test_approx_resolution_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    got = {r["complaint_category"]: r for r in R.approx_resolution_quantiles(spark, root).collect()}
    con = duck_for(root)
    c, d = S.us_timestamp("created_date"), S.us_timestamp("closed_date")
    rows = con.sql(
        f"""SELECT cat, list(h ORDER BY h) FROM (
              SELECT DISTINCT unique_key, {S.category('complaint_type', normalize=True)} AS cat,
                     {S.hours_between(c, d)} AS h, {c} AS cc, {d} AS dd FROM service_requests)
            WHERE cc IS NOT NULL AND dd IS NOT NULL AND dd >= cc GROUP BY cat"""
    ).fetchall()
    for cat, values in rows:
        n = len(values)
        assert got[cat]["resolved"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_exact_bounds(spark):
    root = data_dir("sf0.01")
    got = {r["address"]: r["share_est"] for r in R.heavy_hitter_addresses(spark, root).collect()}
    counts = duck_for(root).sql(
        f"""SELECT a, count(*) FROM (SELECT DISTINCT unique_key, {S.collapsed_upper('incident_address')} AS a
            FROM service_requests) WHERE a IS NOT NULL GROUP BY a"""
    ).fetchall()
    n = sum(c for _, c in counts)
    for a, c in counts:
        if c >= 0.01 * n:
            assert a in got and abs(got[a] - c / n) <= 0.001
        if c < 0.009 * n:
            assert a not in got


def test_address_sketches_of_single_days_combine(spark, scratch):
    # Made-up requests: one address with a third of all rows, one just above and one below a hundredth, the rest all different.
    address = "CASE WHEN id % 3 = 0 THEN ' 1 main  st' WHEN id % 90 = 1 THEN '2 Main St' WHEN id % 120 = 2 THEN '3 MAIN ST' ELSE concat(id, ' ELM ST') END"
    rows = spark.range(60_000).selectExpr("id AS unique_key", f"{address} AS incident_address", "concat('01/0', 1 + id % 7, '/2024 01:00:00 AM') AS created_date")
    R.address_sketches(rows.unionAll(rows)).write.parquet(f"{scratch}/days")
    days = spark.read.parquet(f"{scratch}/days")
    assert days.count() == 7
    found = {r["address"]: r["share_est"] for r in R.frequent_addresses(days).collect()}
    assert found == {"1 MAIN ST": pytest.approx(1 / 3, abs=0.001), "2 MAIN ST": pytest.approx(1 / 90, abs=0.001)}
    assert R.frequent_addresses(days.limit(0)).collect() == []


def test_stratified_sample_is_reproducible_and_within_bounds(spark):
    root = data_dir("sf0.1")
    first = R.stratified_borough_sample(spark, root, seed=7)
    again = R.stratified_borough_sample(spark, root, seed=7)
    keys = sorted(r[0] for r in first.select("unique_key").collect())
    assert keys == sorted(r[0] for r in again.select("unique_key").collect())
    assert len(keys) == len(set(keys))
    from tenantwatch.functions import expressions as X

    kept = {r["b"]: r["count"] for r in first.groupBy(X.normalized_borough("borough").alias("b")).count().collect()}
    strata = duckdb.connect().sql(
        f"""SELECT b, count(*) FROM (SELECT DISTINCT unique_key, {S.normalized_borough('borough')} AS b
            FROM read_parquet('{root}/service_requests.parquet')) GROUP BY b"""
    ).fetchall()
    for b, m in strata:
        k = kept.get(b, 0)
        assert abs(k - 0.01 * m) <= 3 * math.sqrt(0.01 * 0.99 * m) + 1
    other = {r[0] for r in R.stratified_borough_sample(spark, root, seed=8).select("unique_key").collect()}
    assert other != set(keys)
    source = {(r[0], r[1], r[2]) for r in duckdb.connect().sql(
        f"SELECT unique_key, borough, created_date FROM read_parquet('{root}/service_requests.parquet')"
    ).fetchall()}
    assert all(tuple(r) in source for r in first.collect())


def test_affordable_summary_is_sorted(spark):
    from tenantwatch.plans import layers

    rows = [r["borough"] for r in layers.affordable_summary(spark, data_dir("odd")).collect()]
    assert rows == sorted(rows, key=lambda b: (b is not None, (b or "").encode()))
