"""Data-quality reports over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.functions import sql_text as S


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, blanks (text that is empty or only white space) and distinct values per column.

    The table is unpivoted into (column, value-as-text) pairs once; the first
    aggregate counts each distinct value per column (combined map-side, so a
    value repeated on every row costs one row per task), and the second
    rolls those counts up per column. Text forms are exact and distinct per
    value for the types of the raw tables, so the distinct counts are exact.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("i"),
                    F.col(f"`{field.name}`").cast("string").alias("v"),
                    F.lit(isinstance(field.dataType, T.StringType)).alias("text"),
                )
                for i, field in enumerate(df.schema.fields)
            ]
        )
    )
    cells = df.select(pairs.alias("c")).select("c.i", "c.v", "c.text")
    values = cells.groupBy("i", "v", "text").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("text") & F.col("v").isNotNull() & (F.trim(F.regexp_replace("v", r"\s", " ")) == "")
    per_column = values.groupBy("i").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(F.lit(0))).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(F.lit(0))).alias("blanks"),
        F.count("v").alias("distinct_values"),
    )
    names = F.create_map(*[x for i, field in enumerate(df.schema.fields) for x in (F.lit(i), F.lit(field.name))])
    return per_column.select(
        F.lit(table_name).alias("table_name"),
        names[F.col("i")].alias("column_name"),
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        F.col("blanks").cast("long"),
        F.col("distinct_values").cast("long"),
    )


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column-level profile of every raw table."""
    out = None
    for name in tables.RAW_TABLES:
        p = column_profile(tables.read_table(spark, root, name), name)
        out = p if out is None else out.unionByName(p)
    return out


def _link(child: DataFrame, key, parent_keys: DataFrame, link: str) -> DataFrame:
    """Child rows, NULL keys and dangling keys of one link.

    Child keys are counted first (a partial aggregate), so a key held by a
    large share of the rows reaches the join as one row.
    """
    counts = child.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent_keys.select(F.col("_k").alias("_pk"), F.lit(1).alias("_found"))
    joined = counts.join(parents, counts["_k"] == parents["_pk"], "left")
    return joined.agg(
        F.sum("_n").alias("child_rows"),
        F.sum(F.when(F.col("_k").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("null_keys"),
        F.sum(F.when(F.col("_k").isNotNull() & F.col("_found").isNull(), F.col("_n")).otherwise(F.lit(0))).alias(
            "dangling"
        ),
    ).select(
        F.lit(link).alias("link"),
        F.coalesce("child_rows", F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce("dangling", F.lit(0)).cast("long").alias("dangling"),
    )


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """NULL and dangling references for each link between the raw tables."""
    sr = tables.service_requests(spark, root)
    mp = tables.maintenance_problems(spark, root)
    lots = tables.tax_lots(spark, root)
    aff = tables.affordable_buildings(spark, root)
    request_keys = sr.select(F.col("unique_key").alias("_k")).distinct()
    lot_keys = lots.select(X.pad_lot_key("bbl").alias("_k")).distinct()
    return (
        _link(mp, F.col("unique_key"), request_keys, "problems_to_requests")
        .unionByName(_link(mp, X.pad_lot_key("bbl"), lot_keys, "problems_to_lots"))
        .unionByName(_link(sr, X.pad_lot_key("bbl"), lot_keys, "requests_to_lots"))
        .unionByName(_link(aff, X.pad_lot_key("bbl"), lot_keys, "affordable_to_lots"))
    )


# ------------------------------------------------------------ reference SQL


def _link_sql(link: str, child: str, key: str, parent_keys: str) -> str:
    return f"""
    SELECT '{link}' AS link, count(*) AS child_rows, count(*) FILTER (WHERE k IS NULL) AS null_keys,
           count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT pk FROM ({parent_keys}) WHERE pk IS NOT NULL)) AS dangling
    FROM (SELECT {key} AS k FROM {child})"""


_LOT_KEYS = f"SELECT {S.pad_lot_key('bbl')} AS pk FROM tax_lots"
REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    [
        _link_sql("problems_to_requests", "maintenance_problems", "unique_key", "SELECT unique_key AS pk FROM service_requests"),
        _link_sql("problems_to_lots", "maintenance_problems", S.pad_lot_key("bbl"), _LOT_KEYS),
        _link_sql("requests_to_lots", "service_requests", S.pad_lot_key("bbl"), _LOT_KEYS),
        _link_sql("affordable_to_lots", "affordable_buildings", S.pad_lot_key("bbl"), _LOT_KEYS),
    ]
)
