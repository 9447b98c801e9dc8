"""Single pipeline steps run on their own over the raw tables.

Each function applies one operator of the layered pipeline to whole input
tables and returns its result, so a step can be inspected, tested and
timed in isolation. The layered jobs in :mod:`tenantwatch.plans.layers`
compose the same operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.functions import lookups as L
from tenantwatch.functions import sql_text as S
from tenantwatch.operators import columns as P
from tenantwatch.operators import enrich as J
from tenantwatch.operators import metrics as M
from tenantwatch.plans import layers
from tenantwatch.session import materialize, scratch_path
from tenantwatch.sources import feeds as FD
from tenantwatch.sources import ingest as IN
from tenantwatch.sources import storage

DEFAULT_DAY = dt.date(2024, 3, 14)


def _master(spark: SparkSession, root: str) -> DataFrame:
    return layers.complaints_master(spark, root)


def _rows(spark: SparkSession, root: str) -> DataFrame:
    """Master rows with row metrics, borough uppercased as the later indicators use it."""
    return layers.add_row_metrics(_master(spark, root), layers.DEFAULT_AS_OF)


# ------------------------------------------------------------ sources, sinks


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The tax lots as read from Parquet."""
    return storage.parquet_scan(spark, tables.table_path(root, "tax_lots"))


def daily_partition_sink(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """One day of request-feed records stored as its own partition, then read back."""
    out = scratch_path(spark, "day-partition")
    rec = tables.feed_records(spark, root).where((F.col("feed") == FD.REQUEST_FEED) & (F.col("data_date") == F.lit(day)))
    storage.daily_partition_sink(rec, out, {"feed": FD.REQUEST_FEED, "data_date": day.isoformat()})
    return spark.read.parquet(out).select("fetched_at", "feed", "data_date", "payload")


def parquet_overwrite_sink(spark: SparkSession, root: str) -> DataFrame:
    """The master table written as a layer (replacing the folder), then read back."""
    out = scratch_path(spark, "layer")
    storage.parquet_overwrite_sink(_master(spark, root), out)
    return spark.read.parquet(out)


def catalog_register(spark: SparkSession, root: str) -> DataFrame:
    """The raw tax-lot folder registered as a catalog table and read by name."""
    name = storage.catalog_register(spark, tables.table_path(root, "tax_lots"), "tenantwatch_raw", "tax_lots", prefix="")
    return spark.table(name)


# ------------------------------------------------------------- projections


def suffix_columns(spark: SparkSession, root: str) -> DataFrame:
    """Tax lots with the columns that collide with request columns suffixed."""
    return P.affix_columns(tables.tax_lots(spark, root), L.LOT_COLLIDING_COLUMNS, suffix="_pluto")


def project_join_keys(spark: SparkSession, root: str) -> DataFrame:
    """Problems narrowed to the request key and the lot key (duplicates kept)."""
    return P.project_join_keys(tables.maintenance_problems(spark, root))


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Master without the columns Silver does not publish."""
    return P.drop_columns(_master(spark, root), L.SILVER_DROPPED_COLUMNS)


def promote_parsed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Master with the raw date text dropped and the parsed timestamps renamed into its place."""
    m = P.drop_columns(_master(spark, root), ["created_date", "closed_date"])
    return P.promote_parsed_dates(m)


# ----------------------------------------------------------------- filters


def filter_resolved(spark: SparkSession, root: str) -> DataFrame:
    """Master rows that have a resolution time."""
    return M.filter_resolved(_rows(spark, root))


def filter_day_window(spark: SparkSession, root: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Request-feed records whose created time falls in one half-open day."""
    rec = tables.feed_records(spark, root).where(F.col("feed") == FD.REQUEST_FEED)
    rec = rec.withColumn("event_time", FD.event_time())
    return IN.filter_day_window(rec, "event_time", day)


def filter_agency(spark: SparkSession, root: str, agency: str = IN.DEFAULT_AGENCY) -> DataFrame:
    """Service requests of one agency (exact text)."""
    return IN.filter_agency(tables.service_requests(spark, root), agency)


def cap_daily_rows(spark: SparkSession, root: str, cap: int = IN.DEFAULT_CAP) -> DataFrame:
    """Every daily slice of the feeds capped to its first ``cap`` records."""
    return IN.ingest_slices(tables.feed_records(spark, root), None, cap=cap)


# ------------------------------------------------------------------- joins


def validate_join(spark: SparkSession, root: str) -> DataFrame:
    """Requests left-joined to problem keys with the validation flag."""
    req = layers.prepare_requests(tables.service_requests(spark, root))
    return J.validate_join(req, P.project_join_keys(tables.maintenance_problems(spark, root)))


def enrich_with_lots(spark: SparkSession, root: str) -> DataFrame:
    """Validated requests with every prepared lot column attached on the padded lot key."""
    validated = validate_join(spark, root).withColumn("bbl", X.pad_lot_key("bbl"))
    mp = tables.maintenance_problems(spark, root)
    return J.enrich_with_lots(validated, J.prepare_lots(tables.tax_lots(spark, root)), hot=J.lot_hot_keys(mp))


def attach_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Master rows with their borough's volume and validation statistics."""
    m = materialize(_master(spark, root), "master")  # read twice
    return J.attach_group_stats(m, M.borough_complaint_stats(m))


def enrich_with_affordable(spark: SparkSession, root: str) -> DataFrame:
    """Master rows with the affordable summary of their uppercased borough (one row per spelling)."""
    summary = M.affordable_summary(tables.affordable_buildings(spark, root))
    return J.enrich_with_affordable(_master(spark, root), summary)


def flag_top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Master rows (borough uppercased) flagged when their category is in the borough's top five."""
    rows = materialize(_master(spark, root).withColumn("borough", F.upper("borough")), "master")  # read twice
    top = M.top_categories(M.rank_categories(M.category_counts(rows)))
    return J.flag_top_categories(rows, top)


# -------------------------------------------------------------- aggregates


def borough_complaint_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per alias-resolved borough: master rows, validated rows and the validation rate."""
    return M.borough_complaint_stats(_master(spark, root))


def avg_resolution_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Mean resolution days per uppercased borough over resolved master rows."""
    return M.avg_resolution_by_borough(_rows(spark, root).withColumn("borough", F.upper("borough")))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Master rows per (uppercased borough, category)."""
    return M.category_counts(_master(spark, root).withColumn("borough", F.upper("borough")))


def avg_building_age_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Mean building age per uppercased borough over master rows."""
    return M.avg_building_age_by_borough(_rows(spark, root).withColumn("borough", F.upper("borough")))


def rank_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories numbered within each uppercased borough by descending master rows."""
    return M.rank_categories(category_counts(spark, root)).withColumn("rank", F.col("rank").cast("int"))


def top_categories(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The first ``k`` categories of each uppercased borough."""
    return M.top_categories(rank_categories(spark, root), k)


# ------------------------------------------------------------------ scalars


def categorize_complaint(spark: SparkSession, root: str) -> DataFrame:
    """Each request row's complaint type with its category (exact lowercase rules)."""
    sr = tables.service_requests(spark, root)
    return sr.select("unique_key", "complaint_type", X.categorize_complaint("complaint_type").alias("complaint_category"))


def canonical_borough(spark: SparkSession, root: str) -> DataFrame:
    """Each request row's borough with exact aliases resolved."""
    sr = tables.service_requests(spark, root)
    return sr.select("unique_key", F.col("borough").alias("raw_borough"), X.canonical_borough("borough").alias("borough"))


def clean_borough(spark: SparkSession, root: str) -> DataFrame:
    """Each problem's borough trimmed, uppercased and alias-resolved."""
    mp = tables.maintenance_problems(spark, root)
    return mp.select("problem_id", F.col("borough").alias("raw_borough"), X.clean_borough("borough").alias("borough"))


def uppercase_join_key(spark: SparkSession, root: str) -> DataFrame:
    """Each affordable building's borough as the uppercased join key."""
    aff = tables.affordable_buildings(spark, root)
    return aff.select("project_id", "building_id", F.col("borough").alias("raw_borough"), F.upper("borough").alias("borough"))


def decode_landuse(spark: SparkSession, root: str) -> DataFrame:
    """Each lot's land-use code with its label."""
    lots = tables.tax_lots(spark, root)
    return lots.select("bbl", "landuse", X.decode_landuse("landuse").alias("landuse_category"))


def pad_lot_key(spark: SparkSession, root: str) -> DataFrame:
    """Each problem's lot key as stored and padded to ten characters."""
    mp = tables.maintenance_problems(spark, root)
    return mp.select("problem_id", F.col("bbl").alias("raw_bbl"), X.pad_lot_key("bbl").alias("bbl"))


def parse_us_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each request row's created and closed text with the strictly parsed timestamps."""
    sr = tables.service_requests(spark, root)
    return sr.select(
        "unique_key",
        "created_date",
        "closed_date",
        X.parse_us_timestamp("created_date").alias("created_date_stand"),
        X.parse_us_timestamp("closed_date").alias("closed_date_stand"),
    )


def parse_iso_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each problem's received and status text with the parsed ISO timestamps."""
    mp = tables.maintenance_problems(spark, root)
    return mp.select(
        "problem_id",
        "received_date",
        X.parse_iso_timestamp("received_date").alias("received_at"),
        "status_date",
        X.parse_iso_timestamp("status_date").alias("status_at"),
    )


def resolution_days(spark: SparkSession, root: str) -> DataFrame:
    """Each request row's whole calendar days from created to closed."""
    p = parse_us_timestamp(spark, root)
    return p.select(
        "unique_key",
        "created_date_stand",
        "closed_date_stand",
        X.resolution_days("created_date_stand", "closed_date_stand").alias("resolution_time"),
    )


def lenient_int(spark: SparkSession, root: str) -> DataFrame:
    """Each affordable building's unit text read as a lenient integer."""
    aff = tables.affordable_buildings(spark, root)
    return aff.select("project_id", "building_id", "total_units", X.lenient_int("total_units").alias("units"))


def building_age(spark: SparkSession, root: str) -> DataFrame:
    """Each lot's construction year (lenient integer) and age as of the default date."""
    lots = tables.tax_lots(spark, root)
    year = X.lenient_int("yearbuilt")
    return lots.select("bbl", year.alias("yearbuilt"), X.building_age(year, layers.DEFAULT_AS_OF).alias("building_age"))


def validation_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each (request, matching problem) row with the validation flag."""
    return validate_join(spark, root).select("unique_key", "validation")


def validation_label(spark: SparkSession, root: str) -> DataFrame:
    """Each master row's validation flag with its label."""
    return _master(spark, root).select("unique_key", "validation", X.validation_label("validation").alias("validation_category"))


def fill_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Silver with NULL text filled with Unknown in the published text columns."""
    return P.fill_categorical(layers.complaints_silver(spark, root))


def fill_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Silver with NULL numbers filled with 0 in the published numeric columns."""
    return P.fill_numeric(layers.complaints_silver(spark, root))


def lagged_data_date(spark: SparkSession, root: str) -> DataFrame:
    """Per run date seen in the fetch times: the day each feed loads for that run."""
    runs = tables.feed_records(spark, root).select(F.to_date("fetched_at").alias("run_date")).distinct()
    return runs.select(
        "run_date",
        F.date_sub("run_date", IN.FEED_LAG_DAYS[FD.REQUEST_FEED]).alias("request_data_date"),
        F.date_sub("run_date", IN.FEED_LAG_DAYS[FD.PROBLEM_FEED]).alias("problem_data_date"),
    )


# ------------------------------------------------------------ reference SQL

_SR_PARSED = f"""
SELECT unique_key, created_date, closed_date, {S.us_timestamp('created_date')} AS created_date_stand,
       {S.us_timestamp('closed_date')} AS closed_date_stand FROM service_requests
"""

PARQUET_SCAN_SQL = "SELECT * FROM tax_lots"
PROJECT_JOIN_KEYS_SQL = "SELECT unique_key AS hpd_unique_key, bbl FROM maintenance_problems"
FILTER_AGENCY_SQL = f"SELECT * FROM service_requests WHERE agency = '{IN.DEFAULT_AGENCY}'"
CATEGORIZE_COMPLAINT_SQL = f"SELECT unique_key, complaint_type, {S.category('complaint_type')} AS complaint_category FROM service_requests"
CANONICAL_BOROUGH_SQL = f"SELECT unique_key, borough AS raw_borough, {S.canonical_borough('borough')} AS borough FROM service_requests"
CLEAN_BOROUGH_SQL = f"SELECT problem_id, borough AS raw_borough, {S.clean_borough('borough')} AS borough FROM maintenance_problems"
UPPERCASE_JOIN_KEY_SQL = "SELECT project_id, building_id, borough AS raw_borough, upper(borough) AS borough FROM affordable_buildings"
DECODE_LANDUSE_SQL = f"SELECT bbl, landuse, {S.landuse('landuse')} AS landuse_category FROM tax_lots"
PAD_LOT_KEY_SQL = f"SELECT problem_id, bbl AS raw_bbl, {S.pad_lot_key('bbl')} AS bbl FROM maintenance_problems"
PARSE_US_TIMESTAMP_SQL = _SR_PARSED
PARSE_ISO_TIMESTAMP_SQL = f"""
SELECT problem_id, received_date, {S.iso_timestamp('received_date')} AS received_at,
       status_date, {S.iso_timestamp('status_date')} AS status_at FROM maintenance_problems
"""
RESOLUTION_DAYS_SQL = f"""
SELECT unique_key, created_date_stand, closed_date_stand,
       {S.resolution_days('created_date_stand', 'closed_date_stand')} AS resolution_time FROM ({_SR_PARSED})
"""
LENIENT_INT_SQL = f"SELECT project_id, building_id, total_units, {S.lenient_int('total_units')} AS units FROM affordable_buildings"
BUILDING_AGE_SQL = f"""
SELECT bbl, {S.lenient_int('yearbuilt')} AS yearbuilt,
       CAST({layers.DEFAULT_AS_OF.year} - {S.lenient_int('yearbuilt')} AS INTEGER) AS building_age FROM tax_lots
"""
VALIDATION_FLAG_SQL = """
SELECT r.unique_key, CAST(CASE WHEN p.unique_key IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS validation
FROM service_requests r LEFT JOIN maintenance_problems p ON r.unique_key = p.unique_key
"""
VALIDATION_LABEL_SQL = f"""
SELECT unique_key, validation,
       CASE WHEN validation = 1 THEN 'Legal Violation' WHEN validation = 0 THEN 'Non-Legal Violation' ELSE 'Unknown' END
         AS validation_category
FROM ({layers.COMPLAINTS_MASTER_SQL})
"""
BOROUGH_COMPLAINT_STATS_SQL = f"""
SELECT borough, count(*) AS total_complaints, CAST(sum(validation) AS BIGINT) AS validated_complaints,
       avg(validation) AS validation_rate FROM ({layers.COMPLAINTS_MASTER_SQL}) GROUP BY borough
"""
CATEGORY_COUNTS_SQL = f"""
SELECT upper(borough) AS borough, complaint_category, count(*) AS count
FROM ({layers.COMPLAINTS_MASTER_SQL}) GROUP BY 1, 2
"""
RANK_CATEGORIES_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY borough ORDER BY count DESC, complaint_category) AS INTEGER) AS rank
FROM ({CATEGORY_COUNTS_SQL})
"""
TOP_CATEGORIES_SQL = f"SELECT * FROM ({RANK_CATEGORIES_SQL}) WHERE rank <= 5"
AVG_RESOLUTION_BY_BOROUGH_SQL = f"""
SELECT upper(borough) AS borough,
       avg({S.resolution_days('created_date_stand', 'closed_date_stand')}) AS avg_resolution_time
FROM ({layers.COMPLAINTS_MASTER_SQL})
WHERE {S.resolution_days('created_date_stand', 'closed_date_stand')} IS NOT NULL GROUP BY 1
"""
AVG_BUILDING_AGE_BY_BOROUGH_SQL = f"""
SELECT upper(borough) AS borough, avg({layers.DEFAULT_AS_OF.year} - {S.lenient_int('yearbuilt')}) AS avg_building_age
FROM ({layers.COMPLAINTS_MASTER_SQL}) GROUP BY 1
"""
LAGGED_DATA_DATE_SQL = """
SELECT DISTINCT CAST(fetched_at AS DATE) AS run_date, CAST(CAST(fetched_at AS DATE) - INTERVAL 1 DAY AS DATE) AS request_data_date,
       CAST(CAST(fetched_at AS DATE) - INTERVAL 2 DAY AS DATE) AS problem_data_date
FROM feed_records
"""
