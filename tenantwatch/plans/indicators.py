"""Dashboard indicators at every level of month, borough and complaint category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.functions import lookups as L
from tenantwatch.plans.requests import distinct_requests
from tenantwatch.session import materialize

LEVELS = ("month", "borough", "complaint_category")
ALL = "ALL"


def kpi_cube(requests: DataFrame, problems: DataFrame) -> DataFrame:
    """One row per combination of values on each of the eight levels; a dimension that a level leaves out is ``ALL``.

    Counts and sums of a level add up from the finest one, so only a few rows
    are expanded for them. Buildings don't add up: the distinct (month,
    borough, category, building) rows are expanded and counted again on each level.
    """
    typed = distinct_requests(
        requests,
        created=X.parse_us_timestamp("created_date"),
        closed=X.parse_us_timestamp("closed_date"),
        borough=F.coalesce(X.normalized_borough("borough"), F.lit(L.UNKNOWN)),
        complaint_category=X.categorize_complaint("complaint_type", normalize=True),
        building=X.pad_lot_key("bbl"),
    ).where("created IS NOT NULL")
    confirmed = problems.where("unique_key IS NOT NULL").select("unique_key").distinct().withColumn("_confirmed", F.lit(1))
    days = X.resolution_days("created", "closed")
    # One row per building on the finest level carries everything, and is small against the requests.
    finest = materialize(
        typed.join(confirmed, "unique_key", "left")
        .groupBy(F.date_format("created", "yyyy-MM").alias("month"), "borough", "complaint_category", "building")
        .agg(
            F.count(F.lit(1)).alias("requests"), F.count("_confirmed").alias("validated"),
            F.sum(days).alias("days"), F.count(days).alias("resolved"),
        ),
        "finest-indicators",
    )
    sums = ("requests", "validated", "days", "resolved")
    totals = finest.groupBy(*LEVELS).agg(*(F.sum(c).alias(c) for c in sums)).cube(*LEVELS)
    totals = totals.agg(F.grouping_id().alias("_level"), *(F.sum(c).alias(c) for c in sums)).select("_level", *_labels(), *sums)
    buildings = finest.where("building IS NOT NULL").select(*LEVELS, "building").cube(*LEVELS)
    buildings = buildings.agg(F.grouping_id().alias("_level"), F.count_distinct("building").alias("buildings")).select("_level", *_labels(), "buildings")
    return totals.join(buildings, ["_level", *LEVELS], "left").select(
        *LEVELS, "requests", "validated", F.coalesce("buildings", F.lit(0)).cast("long").alias("buildings"),
        F.try_divide("days", "resolved").alias("avg_resolution_days"),
    ).where("requests > 0")


def _labels() -> list[Column]:
    return [F.coalesce(name, F.lit(ALL)).alias(name) for name in LEVELS]  # no value of a dimension is null


def dashboard_kpi_cube(spark: SparkSession, root: str) -> DataFrame:
    """Requests, confirmed requests, buildings and mean days to resolution, with totals of every level."""
    return kpi_cube(tables.service_requests(spark, root), tables.maintenance_problems(spark, root))
