"""The warehouse behind the dashboards: request facts with date, category, borough and building dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.operators.joins import broadcast_if_small
from tenantwatch.plans.lots import first_lot_per_key
from tenantwatch.plans.requests import distinct_requests
from tenantwatch.session import materialize, scratch_path
from tenantwatch.sources.storage import VersionedTable

# Dimension -> its natural key and further attributes. The fact table has a column <dimension>_key for each.
DIMENSIONS = {
    "date": ("created_day", ()), "category": ("complaint_category", ()), "borough": ("borough", ()), "building": ("bbl", ("landuse_category",)),
}
UNKNOWN_KEY = 0


def members(found: DataFrame, stored: DataFrame | None, name: str) -> DataFrame:
    """The members of a dimension after a load: stored ones keep their surrogate keys, new ones get higher ones.

    ``found`` has one row per member of this load. Stored members that it names
    take its attributes. Each task numbers its own new members, so keys have
    gaps.
    """
    natural, attributes = DIMENSIONS[name]
    key = f"{name}_key"
    found = found.where(F.col(natural).isNotNull())
    if stored is None:
        # The member for unknown has no value at all.
        blank = [F.lit(None).cast(found.schema[c].dataType).alias(c) for c in (natural, *attributes)]
        stored = found.sparkSession.range(1).select(F.lit(UNKNOWN_KEY).cast("long").alias(key), *blank)
    new = found.join(stored, natural, "left_anti")
    last = stored.agg(F.max(key)).first()[0]
    numbered = new.select((F.monotonically_increasing_id() + last + 1).alias(key), natural, *attributes)
    if attributes:
        news = found.select(natural, F.struct(*attributes).alias("_news"))
        stored = stored.join(news, natural, "left")
        stored = stored.select(key, natural, *(F.when(F.isnull("_news"), F.col(c)).otherwise(F.col(f"_news.{c}")).alias(c) for c in attributes))
    return materialize(stored.unionByName(numbered), f"{name}-members")


def request_facts(requests: DataFrame, problems: DataFrame) -> DataFrame:
    """One row per request: its measures, and the natural key of its member in each dimension."""
    typed = distinct_requests(
        requests,
        created=X.parse_us_timestamp("created_date"),
        closed=X.parse_us_timestamp("closed_date"),
        complaint_category=X.categorize_complaint("complaint_type", normalize=True),
        borough=X.normalized_borough("borough"),
        bbl=X.pad_lot_key("bbl"),
    )
    confirmed = problems.where("unique_key IS NOT NULL").select("unique_key").distinct().withColumn("_confirmed", F.lit(1))
    return typed.join(confirmed, "unique_key", "left").select(
        "unique_key", F.to_date("created").alias("created_day"), "complaint_category", "borough", "bbl",
        F.coalesce("_confirmed", F.lit(0)).alias("validated"), X.resolution_days("created", "closed").cast("int").alias("resolution_days"),
    )


def load_warehouse(store: VersionedTable, requests: DataFrame, problems: DataFrame, lots: DataFrame) -> None:
    """Loads facts and dimensions as one new version, which counts once every fact key has been found in its dimension."""
    buildings = first_lot_per_key(lots, "landuse").select("bbl", X.decode_landuse("landuse").alias("landuse_category"))
    facts = materialize(request_facts(requests, problems), "request-facts")
    parts = {}
    for name, (natural, _) in DIMENSIONS.items():
        found = buildings if name == "building" else facts.select(natural).distinct()
        parts[f"dim_{name}"] = members(found, store.read(f"dim_{name}"), name)
        keys = broadcast_if_small(parts[f"dim_{name}"].where(F.col(natural).isNotNull()).select(natural, f"{name}_key"))
        facts = facts.join(keys, natural, "left").withColumn(f"{name}_key", F.coalesce(f"{name}_key", F.lit(UNKNOWN_KEY).cast("long"))).drop(natural)
    parts["facts"] = facts
    store.write((store.current() or 0) + 1, parts, check=lambda version: check_keys(store, version))


def check_keys(store: VersionedTable, version: int) -> None:
    """Raises unless each surrogate key is unique and each fact key has its row in the dimension."""
    facts = store.read("facts", version)
    for name in DIMENSIONS:
        key = f"{name}_key"
        known = store.read(f"dim_{name}", version).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        used = facts.select(key).distinct()
        wrong = used.join(known, key, "full").where(F.isnull(key) | F.isnull("rows") | (F.col("rows") > 1))
        if not wrong.isEmpty():
            raise ValueError(f"{key} has no row, or several, in its dimension: {[r[0] for r in wrong.limit(5).collect()]}")


def read_star(store: VersionedTable) -> DataFrame:
    """The stored facts with the values of their dimensions in place of the keys."""
    rows = store.read("facts")
    for name in DIMENSIONS:
        rows = rows.join(broadcast_if_small(store.read(f"dim_{name}")), f"{name}_key")
    return rows.select("unique_key", "created_day", "complaint_category", "borough", "bbl", "landuse_category", "validated", "resolution_days")


def warehouse_star_schema(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Loads the warehouse from the raw tables and reads it back, one row per request."""
    warehouse = VersionedTable(spark, store or scratch_path(spark, "warehouse"))
    load_warehouse(warehouse, tables.service_requests(spark, root), tables.maintenance_problems(spark, root), tables.tax_lots(spark, root))
    return read_star(warehouse)
