"""The layered tables: Master, Silver and Gold, and their variants.

``complaints_master`` classifies service requests, confirms them against
housing-department problems and attaches tax-lot attributes.
``complaints_silver`` adds row metrics and per-borough indicators and
``complaints_gold`` fills NULLs and labels the validation. Every step is a
DataFrame function, so callers can feed any source.

Scale notes. The two big joins (requests to problems on the request id,
then to lots on the lot key) are shuffle joins on high-cardinality keys;
rows without a lot key and the rows of a hot building are spread over
tasks. Indicators come from one partial aggregate of the detail rows,
rolled up on a table of a few hundred rows and broadcast back after a size
check, so detail rows are never shuffled or windowed by borough.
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
from tenantwatch.operators.joins import broadcast_if_small
from tenantwatch.session import materialize

DEFAULT_AS_OF = dt.date(2025, 8, 1)

REQUEST_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "complaint_type",
    "descriptor",
    "status",
    "borough",
    "incident_zip",
    "city",
    "latitude",
    "longitude",
)


def prepare_requests(requests: DataFrame, normalize: bool = False) -> DataFrame:
    """Service requests projected to the master inputs, classified, with parsed dates.

    The request's own ``bbl`` is projected away: the problem's lot key is
    the one published. By default the category needs the exact lowercase
    type and only exact borough aliases are mapped. With ``normalize`` the
    type is trimmed and lowercased and the borough trimmed, uppercased and
    alias-mapped first, and the normalized texts are what is published.
    Dates that are timestamps already stay as they are.
    """
    df = requests.select(*REQUEST_COLUMNS)
    types = dict(df.dtypes)
    if normalize:
        df = df.withColumn("complaint_type", F.lower(F.trim("complaint_type"))).withColumn(
            "borough", X.clean_borough("borough")
        )
    else:
        df = df.withColumn("borough", X.canonical_borough("borough"))
    return df.withColumns(
        {
            "complaint_category": X.categorize_complaint("complaint_type"),
            **{f"{c}_stand": F.col(c) if types[c] == "timestamp_ntz" else X.parse_us_timestamp(c) for c in ("created_date", "closed_date")},
        }
    )


def build_master(
    requests: DataFrame,
    problems: DataFrame,
    lots: DataFrame,
    normalize: bool = False,
    dedupe: bool = False,
    salt_hot_lots: bool = True,
) -> DataFrame:
    """The 37-column master table.

    Repeated requests and several matching problems multiply rows, as the
    published table always did. With ``dedupe`` each request appears once,
    with at most the problem of smallest ``problem_id`` and the lot of
    smallest raw key.
    """
    req = prepare_requests(requests, normalize=normalize)
    if dedupe:
        req = req.dropDuplicates(["unique_key"])
        keys = J.first_problem_keys(problems)
    else:
        keys = P.project_join_keys(problems)
    validated = J.validate_join(req, keys).withColumn("bbl", X.pad_lot_key("bbl"))
    hot = J.lot_hot_keys(problems) if salt_hot_lots else None
    enriched = J.enrich_with_lots(validated, J.prepare_lots(lots, dedupe=dedupe), hot=hot)
    return P.select_columns(enriched, L.MASTER_COLUMNS)


def add_row_metrics(master: DataFrame, as_of: dt.date | str | None, min_year: int | None = None) -> DataFrame:
    """Resolution days, the lenient-int construction year and building age.

    With ``min_year`` a construction year below it (a placeholder such as 0)
    gives no building age instead of one of two thousand years.
    """
    return master.withColumns(
        {
            "resolution_time": X.resolution_days("created_date_stand", "closed_date_stand"),
            "yearbuilt": X.lenient_int("yearbuilt"),
        }
    ).withColumn("building_age", X.building_age("yearbuilt", as_of, min_year=min_year))


def build_silver(
    master: DataFrame,
    affordable: DataFrame,
    as_of: dt.date | str | None = DEFAULT_AS_OF,
    combine_affordable: bool = False,
    min_year: int | None = None,
) -> DataFrame:
    """The 39-column Silver table: master rows, row metrics and per-borough indicators.

    ``master`` is read twice (once for the indicator rollup, once for the
    rows), so pass a materialized table for large inputs. With
    ``combine_affordable`` the affordable spellings that uppercase alike form
    one summary, so no row is repeated.
    """
    rows = add_row_metrics(master, as_of, min_year)
    rollup = M.borough_category_rollup(rows)
    if combine_affordable:
        summary = M.affordable_summary(affordable.withColumn("borough", F.upper("borough")))
    else:
        summary = M.affordable_summary(affordable)
    lookup = broadcast_if_small(M.indicator_lookup(rollup, summary).drop("upper_borough"))
    joined = rows.join(lookup, ["borough", "complaint_category"], "left")
    silver = (
        joined.withColumn("borough", F.upper("borough"))
        .withColumn("top5_complaint_in_borough", F.coalesce("top5_complaint_in_borough", F.lit("No")))
        .transform(lambda d: P.drop_columns(d, L.SILVER_DROPPED_COLUMNS))
        .transform(P.promote_parsed_dates)
    )
    return P.select_columns(silver, L.SILVER_COLUMNS)


def build_gold(silver: DataFrame, cast_measures: bool = False) -> DataFrame:
    """The 40-column Gold table: Silver with NULLs filled and the validation label.

    Averages are those of Silver; the fill runs after them. The seven lot
    measures are text, which a numeric fill leaves alone; with
    ``cast_measures`` they are read as numbers first (commas and words give
    NULL) and so are filled with 0 as well.
    """
    if cast_measures:
        silver = silver.withColumns({c: X.decimal_number(c) for c in L.LOT_MEASURES})
    filled = P.fill_numeric(P.fill_categorical(silver))
    return filled.withColumn("validation_category", X.validation_label("validation"))


# ---------------------------------------------------------------- queries


def read_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Service requests, problems, tax lots and affordable buildings of one input folder."""
    return (
        tables.service_requests(spark, root),
        tables.maintenance_problems(spark, root),
        tables.tax_lots(spark, root),
        tables.affordable_buildings(spark, root),
    )


def complaints_master(spark: SparkSession, root: str) -> DataFrame:
    """Classified, confirmed service requests with lot attributes (37 columns)."""
    sr, mp, lots, _ = read_inputs(spark, root)
    return build_master(sr, mp, lots)


def complaints_silver(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Master rows with row metrics and per-borough indicators (39 columns)."""
    sr, mp, lots, aff = read_inputs(spark, root)
    master = materialize(build_master(sr, mp, lots), "master")
    return build_silver(master, aff, as_of)


def complaints_gold(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Silver with NULLs filled and a validation label (40 columns)."""
    return build_gold(complaints_silver(spark, root, as_of))


def silver_deduplicated(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Silver with one row per service request, at most one problem and one lot each."""
    sr, mp, lots, aff = read_inputs(spark, root)
    master = materialize(build_master(sr, mp, lots, dedupe=True), "master-dedupe")
    return build_silver(master, aff, as_of, combine_affordable=True)


def silver_normalized(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Silver computed after normalizing borough and complaint-type text on every input."""
    sr, mp, lots, aff = read_inputs(spark, root)
    master = materialize(build_master(sr, mp, lots, normalize=True), "master-normalized")
    aff = aff.withColumn("borough", X.clean_borough("borough"))
    return build_silver(master, aff, as_of)


def borough_category_rank(spark: SparkSession, root: str) -> DataFrame:
    """Categories ranked within each uppercased borough by master rows, with the top-five flag."""
    sr, mp, lots, _ = read_inputs(spark, root)
    counts = (
        build_master(sr, mp, lots)
        .groupBy(F.upper("borough").alias("borough"), "complaint_category")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = M.rank_categories(counts).withColumn("rank", F.col("rank").cast("int"))
    return ranked.withColumn("top5", F.when(F.col("rank") <= 5, F.lit("Yes")).otherwise(F.lit("No")))


def affordable_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stored borough spelling: building rows, total and mean units, sorted by borough."""
    aff = tables.affordable_buildings(spark, root)
    return M.sort_summary(M.affordable_summary(aff))


def borough_indicators(spark: SparkSession, root: str) -> DataFrame:
    """One indicator row per canonical borough, spellings merged and repeated requests once."""
    sr, mp, _, aff = read_inputs(spark, root)
    requests = (
        sr.select(
            "unique_key",
            X.normalized_borough("borough").alias("borough"),
            X.resolution_days(X.parse_us_timestamp("created_date"), X.parse_us_timestamp("closed_date")).alias(
                "days"
            ),
        )
        .where(F.col("borough").isNotNull())
        .dropDuplicates(["unique_key"])
    )
    confirmed = mp.where(F.col("unique_key").isNotNull()).select("unique_key").distinct().withColumn(
        "confirmed", F.lit(1)
    )
    per_request = requests.join(confirmed, "unique_key", "left")
    stats = per_request.groupBy("borough").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("confirmed").alias("validated"),
        F.avg("days").alias("avg_resolution_days"),
    )
    units = (
        aff.select(X.normalized_borough("borough").alias("borough"), X.lenient_int("total_units").alias("u"))
        .where(F.col("borough").isNotNull())
        .groupBy("borough")
        .agg(F.sum("u").alias("affordable_units"))
    )
    return stats.join(units, "borough", "left").select(
        "borough",
        "requests",
        "validated",
        (F.col("validated") / F.col("requests")).alias("validation_rate"),
        "avg_resolution_days",
        "affordable_units",
    )


# ------------------------------------------------------------ reference SQL
#
# Independent statements of what the layered tables hold, in DuckDB SQL over
# the raw tables. They follow the original step-by-step form (one aggregate
# and one join-back per indicator), so they also check the single-pass
# rollup used above.

_AS_OF_YEAR = DEFAULT_AS_OF.year
_LOT_SELECT = (
    f"{S.pad_lot_key('bbl')} AS lot_bbl, bbl AS raw_lot_bbl, block AS tax_block, lot AS tax_lot, landuse, "
    f"{S.landuse('landuse')} AS landuse_category, bldgclass, ownertype, ownername, lotarea, bldgarea, resarea, "
    "comarea, unitsres, unitstotal, numfloors, yearbuilt, yearalter1, yearalter2, zonedist1, overlay1, "
    "latitude AS lot_latitude, longitude AS lot_longitude"
)
_MASTER_SELECT = ", ".join(L.MASTER_COLUMNS)


def _master_sql(normalize: bool = False, dedupe: bool = False) -> str:
    borough = S.clean_borough("borough") if normalize else S.canonical_borough("borough")
    ctype = "lower(trim(complaint_type))" if normalize else "complaint_type"
    source = "(SELECT DISTINCT * FROM service_requests)" if dedupe else "service_requests"
    if dedupe:
        problems = (
            "(SELECT unique_key AS hpd_unique_key, arg_min_null(bbl, problem_id) AS bbl "
            "FROM maintenance_problems WHERE unique_key IS NOT NULL GROUP BY unique_key)"
        )
        lots = (
            f"(SELECT * EXCLUDE (rn) FROM (SELECT {_LOT_SELECT}, row_number() OVER "
            f"(PARTITION BY {S.pad_lot_key('bbl')} ORDER BY bbl) AS rn FROM tax_lots) WHERE rn = 1)"
        )
    else:
        problems = "(SELECT unique_key AS hpd_unique_key, bbl FROM maintenance_problems)"
        lots = f"(SELECT {_LOT_SELECT} FROM tax_lots)"
    return f"""
    WITH sr AS (
      SELECT unique_key, created_date, closed_date, {ctype} AS complaint_type, descriptor, status,
             {borough} AS borough, incident_zip, city, latitude, longitude,
             {S.category(ctype)} AS complaint_category,
             {S.us_timestamp('created_date')} AS created_date_stand,
             {S.us_timestamp('closed_date')} AS closed_date_stand
      FROM {source}),
    j1 AS (
      SELECT sr.*, CAST(CASE WHEN p.hpd_unique_key IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS validation,
             {S.pad_lot_key('p.bbl')} AS bbl
      FROM sr LEFT JOIN {problems} p ON sr.unique_key = p.hpd_unique_key)
    SELECT {_MASTER_SELECT}
    FROM j1 LEFT JOIN {lots} lots ON j1.bbl = lots.lot_bbl
    """


def _silver_sql(normalize: bool = False, dedupe: bool = False) -> str:
    aff_borough = S.clean_borough("borough") if normalize else "borough"
    aff_group = "upper(borough)" if dedupe else "borough"
    silver_cols = ", ".join(L.SILVER_COLUMNS)
    return f"""
    WITH master AS ({_master_sql(normalize, dedupe)}),
    m AS (
      SELECT * EXCLUDE (yearbuilt),
             {S.resolution_days('created_date_stand', 'closed_date_stand')} AS resolution_time,
             {S.lenient_int('yearbuilt')} AS yearbuilt,
             CAST({_AS_OF_YEAR} - {S.lenient_int('yearbuilt')} AS INTEGER) AS building_age
      FROM master),
    a1 AS (
      SELECT borough, count(*) AS total_complaints, CAST(sum(validation) AS BIGINT) AS validated_complaints,
             avg(validation) AS validation_rate
      FROM m GROUP BY borough),
    e1 AS (SELECT m.*, a1.total_complaints, a1.validated_complaints, a1.validation_rate
           FROM m LEFT JOIN a1 ON m.borough = a1.borough),
    aff AS (SELECT {aff_borough} AS borough, total_units FROM affordable_buildings),
    a2 AS (
      SELECT {aff_group} AS borough, count(*) AS total_projects,
             CAST(sum({S.lenient_int('total_units')}) AS BIGINT) AS total_affordable_units,
             avg({S.lenient_int('total_units')}) AS avg_units_per_project
      FROM aff GROUP BY {aff_group}),
    e2 AS (
      SELECT upper(e1.borough) AS ub, e1.*, a2.total_projects, a2.total_affordable_units, a2.avg_units_per_project
      FROM e1 LEFT JOIN a2 ON upper(e1.borough) = upper(a2.borough)),
    e3 AS (SELECT * EXCLUDE (borough, ub), ub AS borough FROM e2),
    a3 AS (SELECT borough, avg(resolution_time) AS avg_resolution_time FROM e3
           WHERE resolution_time IS NOT NULL GROUP BY borough),
    counts AS (SELECT borough, complaint_category, count(*) AS n FROM e3 GROUP BY borough, complaint_category),
    top5 AS (SELECT borough, complaint_category FROM (
               SELECT *, row_number() OVER (PARTITION BY borough ORDER BY n DESC, complaint_category) AS rk
               FROM counts) WHERE rk <= 5),
    a5 AS (SELECT borough, avg(building_age) AS avg_building_age FROM e3 GROUP BY borough),
    fin AS (
      SELECT e3.*, a3.avg_resolution_time,
             CASE WHEN t.borough IS NOT NULL THEN 'Yes' ELSE 'No' END AS top5_complaint_in_borough,
             a5.avg_building_age,
             e3.created_date_stand AS created_date_p, e3.closed_date_stand AS closed_date_p
      FROM e3
      LEFT JOIN a3 ON e3.borough = a3.borough
      LEFT JOIN top5 t ON e3.borough = t.borough AND e3.complaint_category = t.complaint_category
      LEFT JOIN a5 ON e3.borough = a5.borough)
    SELECT {silver_cols.replace('created_date,', 'created_date_p AS created_date,').replace('closed_date,', 'closed_date_p AS closed_date,')}
    FROM fin
    """


def _gold_sql(silver_sql: str) -> str:
    cols = []
    for c in L.SILVER_COLUMNS:
        if c in L.GOLD_TEXT_FILL:
            cols.append(f"coalesce({c}, 'Unknown') AS {c}")
        elif c in L.GOLD_NUMERIC_FILL and c not in L.LOT_MEASURES:
            cols.append(f"coalesce({c}, 0) AS {c}")
        else:
            cols.append(c)
    label = (
        "CASE WHEN validation = 1 THEN 'Legal Violation' WHEN validation = 0 THEN 'Non-Legal Violation' "
        "ELSE 'Unknown' END AS validation_category"
    )
    return f"SELECT {', '.join(cols)}, {label} FROM ({silver_sql})"


COMPLAINTS_MASTER_SQL = _master_sql()
COMPLAINTS_SILVER_SQL = _silver_sql()
COMPLAINTS_GOLD_SQL = _gold_sql(COMPLAINTS_SILVER_SQL)
SILVER_DEDUPLICATED_SQL = _silver_sql(dedupe=True)
SILVER_NORMALIZED_SQL = _silver_sql(normalize=True)

AFFORDABLE_SUMMARY_SQL = f"""
SELECT borough, count(*) AS total_projects,
       CAST(sum({S.lenient_int('total_units')}) AS BIGINT) AS total_affordable_units,
       avg({S.lenient_int('total_units')}) AS avg_units_per_project
FROM affordable_buildings GROUP BY borough ORDER BY borough
"""

BOROUGH_CATEGORY_RANK_SQL = f"""
WITH master AS ({COMPLAINTS_MASTER_SQL}),
counts AS (SELECT upper(borough) AS borough, complaint_category, count(*) AS count
           FROM master GROUP BY upper(borough), complaint_category)
SELECT borough, complaint_category, count,
       CAST(row_number() OVER (PARTITION BY borough ORDER BY count DESC, complaint_category) AS INTEGER) AS rank,
       CASE WHEN row_number() OVER (PARTITION BY borough ORDER BY count DESC, complaint_category) <= 5
            THEN 'Yes' ELSE 'No' END AS top5
FROM counts
"""

BOROUGH_INDICATORS_SQL = f"""
WITH r AS (
  SELECT DISTINCT unique_key, {S.normalized_borough('borough')} AS borough,
         {S.resolution_days(S.us_timestamp('created_date'), S.us_timestamp('closed_date'))} AS days
  FROM service_requests),
k AS (SELECT DISTINCT unique_key FROM maintenance_problems WHERE unique_key IS NOT NULL),
s AS (
  SELECT r.borough, count(*) AS requests, count(k.unique_key) AS validated, avg(r.days) AS avg_resolution_days
  FROM r LEFT JOIN k ON r.unique_key = k.unique_key
  WHERE r.borough IS NOT NULL GROUP BY r.borough),
u AS (
  SELECT {S.normalized_borough('borough')} AS borough,
         CAST(sum({S.lenient_int('total_units')}) AS BIGINT) AS affordable_units
  FROM affordable_buildings GROUP BY 1)
SELECT s.borough, s.requests, s.validated, s.validated / s.requests AS validation_rate,
       s.avg_resolution_days, u.affordable_units
FROM s LEFT JOIN u ON s.borough = u.borough
"""
