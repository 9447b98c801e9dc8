"""The batch run that publishes Silver and Gold, catalog access, SQL over the published tables,
incremental refresh, and the variant of Silver for pre-standardized inputs.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.operators import enrich as J
from tenantwatch.operators import metrics as M
from tenantwatch.operators.joins import broadcast_if_small
from tenantwatch.plans import layers
from tenantwatch.session import materialize, scratch_path
from tenantwatch.sources import storage
from tenantwatch.sources.storage import VersionedTable

DEFAULT_DATABASE = "tenantwatch"


def write_layers(spark: SparkSession, root: str, out_root: str, as_of: dt.date | str = layers.DEFAULT_AS_OF) -> dict[str, str]:
    """Silver and Gold of the tables in ``root``, written below ``out_root``; returns their folders."""
    return write_silver_and_gold(layers.complaints_silver(spark, root, as_of), out_root)


def write_silver_and_gold(silver: DataFrame, out_root: str) -> dict[str, str]:
    """Writes Silver, then builds Gold from the written Silver and writes it.

    Gold is read from Silver's files, so both layers hold the same computed
    rows and the joins run once. Each folder's previous content is replaced.
    """
    silver_path, gold_path = f"{out_root.rstrip('/')}/silver", f"{out_root.rstrip('/')}/gold"
    storage.parquet_overwrite_sink(silver, silver_path)
    storage.parquet_overwrite_sink(layers.build_gold(silver.sparkSession.read.parquet(silver_path)), gold_path)
    return {"silver": silver_path, "gold": gold_path}


def silver_gold_publish(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = layers.DEFAULT_AS_OF,
    out_root: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """The whole batch run: Silver and Gold folders written, Silver registered; rows and columns per layer."""
    out = out_root or scratch_path(spark, "layers")
    paths = write_layers(spark, root, out, as_of)
    storage.catalog_register(spark, paths["silver"], database, "silver")
    return storage.row_and_column_counts(spark, paths)


def publish_catalog_table(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    database: str = DEFAULT_DATABASE,
    name: str = "silver",
    prefix: str = "transformed_",
) -> DataFrame:
    """Registers a written Silver folder as a catalog table and returns the table's rows.

    Without ``folder`` Silver is computed from ``root`` and written first.
    """
    if folder is None:
        folder = scratch_path(spark, "silver")
        storage.parquet_overwrite_sink(layers.complaints_silver(spark, root), folder)
    table = storage.catalog_register(spark, folder, database, name, prefix)
    return spark.table(table)


# A default question over the published Silver table: per borough and category,
# complaints, validated share and mean resolution days.
DEFAULT_PUBLISHED_SQL = """
SELECT borough, complaint_category,
       COUNT(*) AS complaints,
       AVG(validation) AS validated_share,
       AVG(resolution_time) AS avg_resolution_days
FROM {database}.transformed_silver
GROUP BY borough, complaint_category
"""


def published_sql(
    spark: SparkSession,
    root: str,
    sql: str | None = None,
    result_path: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Publishes Silver and Gold, runs the caller's SQL over them and stores the result apart."""
    out = scratch_path(spark, "published")
    paths = write_layers(spark, root, out)
    storage.catalog_register(spark, paths["silver"], database, "silver")
    storage.catalog_register(spark, paths["gold"], database, "gold")
    query = sql or DEFAULT_PUBLISHED_SQL.format(database=database)
    target = result_path or f"{out}/results"
    return storage.sql_over_published(spark, query, target, protected=paths.values())


# ------------------------------------------------------------- refresh


REFRESH_INPUTS = ("service_requests", "maintenance_problems", "tax_lots", "affordable_buildings")


def input_files(spark: SparkSession, root: str) -> DataFrame:
    """The data files behind each of the four inputs, with their size and time of change: input, path, size, changed."""
    # One row per file; without its content column this source opens no file.
    parts = [
        spark.read.format("binaryFile")
        .load(tables.table_path(root, name))
        .select(F.lit(name).alias("input"), "path", F.col("length").alias("size"), F.col("modificationTime").alias("changed"))
        for name in REFRESH_INPUTS
    ]
    return reduce(DataFrame.unionByName, parts)


def _affected_keys(spark: SparkSession, new_files: dict[str, list[str]], master: DataFrame) -> DataFrame:
    """Request keys whose master rows may change: new requests, keys of new problems, requests on new lots."""
    parts = []
    if new_files["service_requests"]:
        parts.append(spark.read.parquet(*new_files["service_requests"]).select("unique_key"))
    if new_files["maintenance_problems"]:
        mp = spark.read.parquet(*new_files["maintenance_problems"])
        parts.append(mp.where(F.col("unique_key").isNotNull()).select("unique_key"))
    if new_files["tax_lots"]:
        lots = spark.read.parquet(*new_files["tax_lots"]).select(X.pad_lot_key("bbl").alias("bbl")).distinct()
        parts.append(master.join(lots, "bbl", "left_semi").select("unique_key"))
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    return keys.distinct()


def refresh_layers(spark: SparkSession, root: str, out_root: str, as_of: dt.date | str = layers.DEFAULT_AS_OF) -> int:
    """Brings Silver and Gold up to date with the inputs; returns the current version.

    Each version has a table of the input files it has processed, with their
    sizes and times of change, and keeps its Master rows. When the inputs only gained files, the refresh reads just
    the new files to find the requests whose master rows can change (new
    requests, keys of new problems, requests on new lots), recomputes Master
    for those keys alone and keeps every other master row; the small
    indicator lookup and both layers are then rebuilt from the new Master,
    so boroughs without new rows get fresh indicators too. Any other change
    to the inputs, also a file rewritten under its old name, rebuilds Master
    from scratch. A version becomes visible
    only when Master, Silver and Gold are all written, so a refresh stopped
    midway leaves the previous version current and is simply redone.
    """
    state = VersionedTable(spark, out_root)
    files = materialize(input_files(spark, root), "input-files")
    current = state.current()
    note = json.loads(state.note(current) or "{}") if current is not None else {}
    previous = state.read("inputs", current) if current is not None else None
    appended = previous is not None and previous.exceptAll(files).isEmpty()
    added = files.exceptAll(previous).collect() if appended else []  # only the files of this refresh
    if appended and not added and note.get("as_of") == str(as_of):
        return current
    sr, mp, lots, aff = layers.read_inputs(spark, root)
    if appended:
        master_prev = state.read("master", current)
        new_files = {t: sorted(r["path"] for r in added if r["input"] == t) for t in REFRESH_INPUTS}
        if any(new_files[t] for t in ("service_requests", "maintenance_problems", "tax_lots")):
            keys = _affected_keys(spark, new_files, master_prev)
            redone = layers.build_master(
                sr.join(keys, "unique_key", "left_semi"), mp.join(keys, "unique_key", "left_semi"), lots
            )
            master = master_prev.join(keys, "unique_key", "left_anti").unionByName(redone)
        else:
            master = master_prev
    else:
        master = layers.build_master(sr, mp, lots)
    version = (current or 0) + 1
    base = state.version_path(version)
    storage.parquet_overwrite_sink(master, f"{base}/master")
    written = spark.read.parquet(f"{base}/master")
    storage.parquet_overwrite_sink(layers.build_silver(written, aff, as_of), f"{base}/silver")
    storage.parquet_overwrite_sink(layers.build_gold(spark.read.parquet(f"{base}/silver")), f"{base}/gold")
    storage.parquet_overwrite_sink(files, f"{base}/inputs")
    storage.write_marker(spark, f"{base}/{VersionedTable.MARKER}", json.dumps({"as_of": str(as_of)}))
    return version


def silver_incremental_refresh(
    spark: SparkSession, root: str, as_of: dt.date | str = layers.DEFAULT_AS_OF, out_root: str | None = None
) -> DataFrame:
    """Refreshes the published layers from the inputs; one row per layer with rows read back."""
    out = out_root or scratch_path(spark, "refresh")
    version = refresh_layers(spark, root, out, as_of)
    state = VersionedTable(spark, out)
    silver = state.read("silver", version).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("silver").alias("layer"), "rows")
    gold = state.read("gold", version).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("gold").alias("layer"), "rows")
    return silver.unionByName(gold)


# ---------------------------------------------------- pre-standardized inputs


def standardize_inputs(requests: DataFrame, problems: DataFrame, lots: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The standardized inputs the notebook variant expects, built from the raw tables.

    Requests keep their raw date text beside parsed ``*_stand`` timestamps,
    carry resolved borough aliases and a ``full_address``; lots carry
    ``landuse_category``, tax block and lot, and the padded ``bbl_standard``.
    """
    req = requests.select(
        F.col("unique_key").alias("Unique_Key"),
        F.col("created_date").alias("Created_Date"),
        F.col("closed_date").alias("Closed_Date"),
        X.parse_us_timestamp("created_date").alias("created_date_stand"),
        X.parse_us_timestamp("closed_date").alias("closed_date_stand"),
        "complaint_type",
        F.col("descriptor").alias("Descriptor"),
        F.col("status").alias("Status"),
        X.canonical_borough("borough").alias("borough"),
        F.col("incident_zip").alias("Incident_Zip"),
        F.col("city").alias("City"),
        F.concat_ws(", ", "incident_address", "city", "incident_zip").alias("full_address"),
        F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"),
    )
    insp = problems.select("unique_key", "bbl")
    lot = J.prepare_lots(lots).withColumnsRenamed(
        {"lot_latitude": "latitude_pluto", "lot_longitude": "longitude_pluto"}
    ).withColumn("bbl_standard", F.col("lot_bbl"))
    return req, insp, lot


PRESTANDARDIZED_COLUMNS = (
    "borough", "complaint_category", "Unique_Key", "Created_Date", "Closed_Date", "complaint_type", "Status",
    "validation", "Incident_Zip", "City", "full_address", "Latitude", "Longitude", "bbl", "tax_block", "tax_lot",
    "landuse", "landuse_category", "bldgclass", "lotarea", "bldgarea", "resarea", "comarea", "unitsres",
    "unitstotal", "numfloors", "yearbuilt", "yearalter1", "yearalter2", "total_complaints",
    "validated_complaints", "validation_rate", "total_projects", "total_affordable_units",
    "avg_units_per_project", "resolution_time", "building_age", "avg_resolution_time",
    "top5_complaint_in_borough", "avg_building_age",
)


def build_prestandardized_silver(
    requests: DataFrame, problems: DataFrame, lots: DataFrame, affordable: DataFrame, as_of: dt.date | str = layers.DEFAULT_AS_OF
) -> DataFrame:
    """Silver for inputs standardized upstream: keeps the raw date text, the full address and mixed-case names.

    The joins and indicators are those of Silver; the parsed timestamps only
    feed the resolution time and are not published.
    """
    req = requests.withColumn("complaint_category", X.categorize_complaint("complaint_type"))
    keys = problems.select(F.col("unique_key").alias("hpd_unique_key"), "bbl")
    validated = J.validate_join(req.withColumnRenamed("Unique_Key", "unique_key"), keys).withColumnRenamed(
        "unique_key", "Unique_Key"
    ).withColumn("bbl", X.pad_lot_key("bbl"))
    enriched = J.enrich_with_lots(validated, lots.drop("bbl_standard"), hot=J.lot_hot_keys(problems))
    rows = enriched.withColumns(
        {
            "resolution_time": X.resolution_days("created_date_stand", "closed_date_stand"),
            "yearbuilt": X.lenient_int("yearbuilt"),
        }
    ).withColumn("building_age", X.building_age("yearbuilt", as_of))
    rows = materialize(rows, "joined-requests")  # read for the indicators and for the rows
    lookup = broadcast_if_small(
        M.indicator_lookup(M.borough_category_rollup(rows), M.affordable_summary(affordable)).drop("upper_borough")
    )
    out = rows.join(lookup, ["borough", "complaint_category"], "left").withColumn("borough", F.upper("borough"))
    out = out.withColumn("top5_complaint_in_borough", F.coalesce("top5_complaint_in_borough", F.lit("No")))
    return out.select(*PRESTANDARDIZED_COLUMNS)


def prestandardized_silver(spark: SparkSession, root: str, as_of: dt.date | str = layers.DEFAULT_AS_OF) -> DataFrame:
    """The notebook variant of Silver over inputs standardized from the raw tables."""
    req, insp, lot = standardize_inputs(
        tables.service_requests(spark, root), tables.maintenance_problems(spark, root), tables.tax_lots(spark, root)
    )
    std = materialize(req, "standardized-requests")
    return build_prestandardized_silver(std, insp, lot, tables.affordable_buildings(spark, root), as_of)


# ------------------------------------------------------------ reference SQL

SILVER_GOLD_PUBLISH_SQL = f"""
SELECT 'silver' AS layer, count(*) AS rows, CAST({len(layers.L.SILVER_COLUMNS)} AS INTEGER) AS columns
FROM ({layers.COMPLAINTS_SILVER_SQL})
UNION ALL
SELECT 'gold' AS layer, count(*) AS rows, CAST({len(layers.L.SILVER_COLUMNS) + 1} AS INTEGER) AS columns
FROM ({layers.COMPLAINTS_GOLD_SQL})
"""

PUBLISH_CATALOG_TABLE_SQL = layers.COMPLAINTS_SILVER_SQL

SILVER_INCREMENTAL_REFRESH_SQL = f"""
SELECT 'silver' AS layer, count(*) AS rows FROM ({layers.COMPLAINTS_SILVER_SQL})
UNION ALL
SELECT 'gold' AS layer, count(*) AS rows FROM ({layers.COMPLAINTS_GOLD_SQL})
"""
