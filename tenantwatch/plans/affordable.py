"""Reports over affordable-housing production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.functions import sql_text as S

# Income-band columns and their short output names.
INCOME_BANDS: dict[str, str] = {
    "extremely_low_income_units": "extremely_low",
    "very_low_income_units": "very_low",
    "low_income_units": "low",
    "moderate_income_units": "moderate",
    "middle_income_units": "middle",
    "other_income_units": "other",
}


def affordable_income_band_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Affordable units by income band per canonical borough and construction type."""
    aff = tables.affordable_buildings(spark, root)
    return aff.groupBy(
        X.normalized_borough("borough").alias("borough"), "reporting_construction_type"
    ).agg(
        F.count(F.lit(1)).alias("buildings"),
        *[F.sum(F.col(src).cast("long")).alias(dst) for src, dst in INCOME_BANDS.items()],
    )


def affordable_completions_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Affordable buildings, projects and units completed per year."""
    aff = tables.affordable_buildings(spark, root)
    done = aff.select(
        F.year(X.parse_us_timestamp("project_completion_date")).alias("year"),
        "project_id",
        X.lenient_int("total_units").alias("units"),
    ).where(F.col("year").isNotNull())
    return done.groupBy("year").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.count_distinct("project_id").alias("projects"),
        F.sum("units").alias("units"),
    )


# ------------------------------------------------------------ reference SQL

AFFORDABLE_INCOME_BAND_PIVOT_SQL = f"""
SELECT {S.normalized_borough('borough')} AS borough, reporting_construction_type, count(*) AS buildings,
""" + ",\n".join(f"       CAST(sum({src}) AS BIGINT) AS {dst}" for src, dst in INCOME_BANDS.items()) + """
FROM affordable_buildings GROUP BY 1, 2
"""

AFFORDABLE_COMPLETIONS_BY_YEAR_SQL = f"""
WITH d AS (SELECT CAST(year({S.us_timestamp('project_completion_date')}) AS INTEGER) AS year, project_id,
                  {S.lenient_int('total_units')} AS units FROM affordable_buildings)
SELECT year, count(*) AS buildings, count(DISTINCT project_id) AS projects, CAST(sum(units) AS BIGINT) AS units
FROM d WHERE year IS NOT NULL GROUP BY year
"""
