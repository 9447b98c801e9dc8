"""One page per building for tenants, buyers and inspectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.plans.lots import first_lot_per_key, requests_per_lot
from tenantwatch.plans.requests import distinct_requests


def report_cards(lots: DataFrame, requests: DataFrame, problems: DataFrame, affordable: DataFrame) -> DataFrame:
    """Facts, complaints, open problems and affordable homes of each lot, and the share of its neighbourhood with more complaints per home.

    Each table is reduced to one row per lot before it is joined, so a building
    with very many complaints is one row like any other.
    """
    bbl = X.pad_lot_key("bbl").alias("bbl")
    facts = first_lot_per_key(lots, "address", "community_board", "landuse", "yearbuilt", "unitsres").select(
        "bbl", "address", "community_board", X.decode_landuse("landuse").alias("landuse_category"),
        *(X.lenient_int(c).alias(c) for c in ("yearbuilt", "unitsres")),
    )
    kinds = distinct_requests(requests, bbl=X.pad_lot_key("bbl"), category=X.categorize_complaint("complaint_type", normalize=True))
    kinds = kinds.where("bbl IS NOT NULL").groupBy("bbl", "category").agg(F.count(F.lit(1)).alias("n"))
    top = kinds.groupBy("bbl").agg(F.min_by("category", F.struct(-F.col("n"), "category")).alias("top_category"))
    emergency = F.col("type").isin("EMERGENCY", "IMMEDIATE EMERGENCY")
    still_open = problems.where("problem_status = 'OPEN' AND bbl IS NOT NULL").groupBy(bbl)
    still_open = still_open.agg(F.count(F.lit(1)).alias("open_problems"), F.count_if(emergency).alias("open_emergencies"))
    homes = affordable.where("bbl IS NOT NULL").groupBy(bbl).agg(F.sum(X.lenient_int("total_units")).alias("affordable_units"))
    cards = facts
    for part in (requests_per_lot(requests, problems), top, still_open, homes):
        cards = cards.join(part, "bbl", "left")
    cards = cards.fillna(0, ["requests", "validated", "open_problems", "open_emergencies"])
    cards = cards.withColumn("per_unit", F.when(F.col("unitsres") > 0, F.col("requests") / F.col("unitsres")))
    board = Window.partitionBy("community_board")
    worse = (F.rank().over(board.orderBy(F.desc_nulls_last("per_unit"))) - 1) / F.count("per_unit").over(board)
    return cards.select(
        "bbl", "address", "community_board", "landuse_category", "yearbuilt", "unitsres", "requests", "validated", "top_category",
        "open_problems", "open_emergencies", "affordable_units", "per_unit",
        F.when(F.col("per_unit").isNotNull() & F.col("community_board").isNotNull(), worse).alias("calmer_than"),
    )


def building_report_card(spark: SparkSession, root: str) -> DataFrame:
    """The report card of every tax lot."""
    read = (tables.tax_lots, tables.service_requests, tables.maintenance_problems, tables.affordable_buildings)
    return report_cards(*(table(spark, root) for table in read))
