"""Physical-plan checks: no Python evaluation, pruned scans, pushed filters, broadcast lookups."""

from __future__ import annotations

import pytest

from tenantwatch import tables
from tenantwatch.plans import layers, lots, requests, steps
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        layers.complaints_master,
        layers.complaints_silver,
        layers.borough_indicators,
        requests.daily_borough_volume,
        requests.resolution_percentiles,
        requests.duplicate_request_clusters,
        lots.owner_portfolio_complaints,
    ],
)
def test_no_python_evaluation(spark, fn):
    plan = _plan(fn(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(requests.daily_borough_volume(spark, data_dir("sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans, plan
    for line in scans:
        assert "resolution_description" not in line and "incident_address" not in line and "bbl" not in line


def test_agency_filter_reaches_the_scan(spark):
    plan = _plan(steps.filter_agency(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(agency), EqualTo(agency,HPD)]" in plan


def test_silver_broadcasts_the_indicator_lookup(spark):
    plan = _plan(layers.complaints_silver(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan.split("BroadcastExchange")[0]


def test_master_reads_each_input_once(spark):
    plan = _plan(layers.complaints_master(spark, data_dir("sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert sum("service_requests.parquet" in line for line in scans) == 1
    assert sum("tax_lots.parquet" in line for line in scans) == 1
    assert sum("maintenance_problems.parquet" in line for line in scans) == 1


def test_lot_report_aggregates_before_joining(spark):
    df = lots.top_buildings_per_unit(spark, data_dir("sf0.001"))
    optimized = _optimized(df)
    join_at = optimized.index("Join")
    assert "Aggregate" in optimized[join_at:]


def test_raw_tables_are_parquet_scans(spark):
    df = tables.service_requests(spark, data_dir("sf0.001")).select("unique_key")
    assert "ReadSchema: struct<unique_key:bigint>" in _plan(df)


def test_hot_lots_are_salted_in_the_shuffle(spark):
    from tenantwatch.functions import expressions as X
    from tenantwatch.operators import columns as P
    from tenantwatch.operators import enrich as J

    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "64")  # a key is hot if it has more rows than a task should get
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sr, mp, lt, _ = layers.read_inputs(spark, data_dir("sf0.01"))
        hot = J.lot_hot_keys(mp, min_rows=100, rows_per_salt=50)
        assert hot
        validated = J.validate_join(layers.prepare_requests(sr), P.project_join_keys(mp)).withColumn("bbl", X.pad_lot_key("bbl"))
        salted = J.enrich_with_lots(validated, J.prepare_lots(lt), hot=hot)
        plan = _plan(salted)
        assert "hashpartitioning(__join_key" in plan and "__join_salt" in plan.split("SortMergeJoin")[1].split("\n")[0]
        assert salted.count() == layers.build_master(sr, mp, lt, salt_hot_lots=False).count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_busiest_window_takes_time_in_proportion_to_its_rows(spark):
    out = requests.repeat_complaint_buildings(spark, data_dir("sf0.001"))
    plan = out._jdf.queryExecution().sparkPlan().toString()
    # Spark adds up the rest of the group anew for each row of a frame that starts at the row.
    assert "Window" in plan and "currentrow$(), unboundedfollowing$()" not in plan
    assert "Join" not in plan


def test_owner_names_do_not_pass_through_the_driver(spark):
    out = lots.owner_name_clusters(spark, data_dir("sf0.001"))
    assert "BroadcastHashJoin" not in out._jdf.queryExecution().sparkPlan().toString()
