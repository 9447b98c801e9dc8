"""Single steps over the raw tables against their reference SQL."""

from __future__ import annotations

import pytest

from tenantwatch.plans import steps as ST
from tests.conftest import compare_with_sql, data_dir

CASES = [
    (ST.parquet_scan, ST.PARQUET_SCAN_SQL),
    (ST.project_join_keys, ST.PROJECT_JOIN_KEYS_SQL),
    (ST.filter_agency, ST.FILTER_AGENCY_SQL),
    (ST.borough_complaint_stats, ST.BOROUGH_COMPLAINT_STATS_SQL),
    (ST.avg_resolution_by_borough, ST.AVG_RESOLUTION_BY_BOROUGH_SQL),
    (ST.category_counts, ST.CATEGORY_COUNTS_SQL),
    (ST.avg_building_age_by_borough, ST.AVG_BUILDING_AGE_BY_BOROUGH_SQL),
    (ST.rank_categories, ST.RANK_CATEGORIES_SQL),
    (ST.top_categories, ST.TOP_CATEGORIES_SQL),
    (ST.categorize_complaint, ST.CATEGORIZE_COMPLAINT_SQL),
    (ST.canonical_borough, ST.CANONICAL_BOROUGH_SQL),
    (ST.clean_borough, ST.CLEAN_BOROUGH_SQL),
    (ST.uppercase_join_key, ST.UPPERCASE_JOIN_KEY_SQL),
    (ST.decode_landuse, ST.DECODE_LANDUSE_SQL),
    (ST.pad_lot_key, ST.PAD_LOT_KEY_SQL),
    (ST.parse_us_timestamp, ST.PARSE_US_TIMESTAMP_SQL),
    (ST.parse_iso_timestamp, ST.PARSE_ISO_TIMESTAMP_SQL),
    (ST.resolution_days, ST.RESOLUTION_DAYS_SQL),
    (ST.lenient_int, ST.LENIENT_INT_SQL),
    (ST.building_age, ST.BUILDING_AGE_SQL),
    (ST.validation_flag, ST.VALIDATION_FLAG_SQL),
    (ST.validation_label, ST.VALIDATION_LABEL_SQL),
    (ST.lagged_data_date, ST.LAGGED_DATA_DATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, fn, sql):
    compare_with_sql(spark, fn, sql, data_dir("odd"))


STEPS_WITHOUT_SQL = [
    ST.daily_partition_sink,
    ST.parquet_overwrite_sink,
    ST.catalog_register,
    ST.suffix_columns,
    ST.drop_columns,
    ST.promote_parsed_dates,
    ST.filter_resolved,
    ST.filter_day_window,
    ST.cap_daily_rows,
    ST.validate_join,
    ST.enrich_with_lots,
    ST.attach_group_stats,
    ST.enrich_with_affordable,
    ST.flag_top_categories,
    ST.fill_categorical,
    ST.fill_numeric,
]


@pytest.mark.parametrize("fn", STEPS_WITHOUT_SQL, ids=[f.__name__ for f in STEPS_WITHOUT_SQL])
def test_step_gives_rows(spark, fn):
    assert fn(spark, data_dir("sf0.01")).count() > 0
