"""Per-borough indicators of the Silver table.

Each indicator exists as its own small aggregate (used by reports and
tests), and :func:`indicator_lookup` builds all of them from one pass over
the detail rows: one partial-then-final aggregate by (borough, category),
rolled up on a table of a few hundred rows, never by shuffling or
windowing the detail rows by borough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantwatch.functions import expressions as X


def filter_resolved(df: DataFrame, col: str = "resolution_time") -> DataFrame:
    """Rows that have a resolution time."""
    return df.where(F.col(col).isNotNull())


def borough_complaint_stats(master: DataFrame) -> DataFrame:
    """Per borough: rows, validated rows and the validation rate."""
    return master.groupBy("borough").agg(
        F.count(F.lit(1)).alias("total_complaints"),
        F.sum(F.col("validation").cast("int")).alias("validated_complaints"),
        F.avg(F.col("validation").cast("int")).alias("validation_rate"),
    )


def affordable_summary(affordable: DataFrame, by: str = "borough") -> DataFrame:
    """Per borough text as stored: building rows and the sum and mean of lenient-int units.

    Rows whose units do not read as a number still count as projects.
    """
    units = X.lenient_int("total_units")
    return affordable.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_projects"),
        F.sum(units).alias("total_affordable_units"),
        F.avg(units).alias("avg_units_per_project"),
    )


def sort_summary(df: DataFrame, by: str = "borough") -> DataFrame:
    """Sorted by ``by`` ascending, NULLs first."""
    return df.orderBy(F.col(by).asc_nulls_first())


def avg_resolution_by_borough(df: DataFrame) -> DataFrame:
    """Mean resolution time per borough over resolved rows; boroughs with none have no row."""
    return filter_resolved(df).groupBy("borough").agg(F.avg("resolution_time").alias("avg_resolution_time"))


def category_counts(df: DataFrame) -> DataFrame:
    """Rows per (borough, complaint_category)."""
    return df.groupBy("borough", "complaint_category").count()


def rank_categories(counts: DataFrame) -> DataFrame:
    """Numbers the categories of each borough by descending count, ties by category ascending."""
    w = Window.partitionBy("borough").orderBy(F.desc("count"), F.asc("complaint_category"))
    return counts.withColumn("rank", F.row_number().over(w))


def top_categories(ranked: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` categories of each borough."""
    return ranked.where(F.col("rank") <= k)


def avg_building_age_by_borough(df: DataFrame) -> DataFrame:
    """Mean building age per borough, NULL ages skipped (weighted by rows, not buildings)."""
    return df.groupBy("borough").agg(F.avg("building_age").alias("avg_building_age"))


def borough_category_rollup(df: DataFrame) -> DataFrame:
    """One pass over detail rows: per (borough, category) the sums every indicator needs.

    ``df`` has ``borough`` (alias-resolved, not yet uppercased),
    ``complaint_category``, ``validation``, ``resolution_time`` and
    ``building_age``.
    """
    return df.groupBy("borough", "complaint_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("validation").cast("long")).alias("validated"),
        F.sum(F.col("resolution_time").cast("long")).alias("resolution_sum"),
        F.count("resolution_time").alias("resolution_n"),
        F.sum(F.col("building_age").cast("long")).alias("age_sum"),
        F.count("building_age").alias("age_n"),
    )


def indicator_lookup(rollup: DataFrame, affordable: DataFrame | None, k: int = 5) -> DataFrame:
    """Every per-borough indicator, keyed by (alias-resolved borough, complaint_category).

    * volume and validation group by the borough as resolved, before uppercasing;
    * resolution time, building age and the top-``k`` flag group by the uppercased borough;
    * the affordable summary (grouped by its own spelling) joins on the
      uppercased text, one output row per matching spelling.

    NULL boroughs stay in the table but will match no detail row.
    """
    r = rollup.withColumn("upper_borough", F.upper("borough"))
    # Every statistic is a window over the rollup itself, a table of a few
    # hundred rows, so the lookup is one small job rather than a chain of joins.
    by_borough = Window.partitionBy("borough")
    by_upper = Window.partitionBy("upper_borough")
    by_upper_category = Window.partitionBy("upper_borough", "complaint_category")
    r = r.withColumns(
        {
            "total_complaints": F.sum("rows").over(by_borough),
            "validated_complaints": F.sum("validated").over(by_borough),
            "avg_resolution_time": F.sum("resolution_sum").over(by_upper) / F.sum("resolution_n").over(by_upper),
            "avg_building_age": F.sum("age_sum").over(by_upper) / F.sum("age_n").over(by_upper),
            "_count": F.sum("rows").over(by_upper_category),
        }
    )
    # Spellings of one uppercased borough repeat a (borough, category) pair with
    # the same count, so the dense rank is the category's position in that borough.
    rank = F.dense_rank().over(Window.partitionBy("upper_borough").orderBy(F.desc("_count"), F.asc("complaint_category")))
    lookup = r.select(
        "borough",
        "upper_borough",
        "complaint_category",
        "total_complaints",
        "validated_complaints",
        (F.col("validated_complaints").cast("double") / F.col("total_complaints")).alias("validation_rate"),
        "avg_resolution_time",
        "avg_building_age",
        F.when(rank <= k, F.lit("Yes")).otherwise(F.lit("No")).alias("top5_complaint_in_borough"),
    )
    if affordable is not None:
        summary = affordable.withColumnRenamed("borough", "affordable_borough").withColumn(
            "upper_borough", F.upper("affordable_borough")
        )
        lookup = lookup.join(summary, "upper_borough", "left").drop("affordable_borough")
    else:
        lookup = (
            lookup.withColumn("total_projects", F.lit(None).cast("long"))
            .withColumn("total_affordable_units", F.lit(None).cast("long"))
            .withColumn("avg_units_per_project", F.lit(None).cast("double"))
        )
    return lookup.where(F.col("borough").isNotNull())
