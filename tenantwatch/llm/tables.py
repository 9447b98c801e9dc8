"""Reading the corpus tables, and sums over all rows that come earlier in an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantwatch.session import materialize, settings

__all__ = ["read", "settings", "shuffle_width", "with_prefix_sums"]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_prefix_sums(df: DataFrame, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """``df`` with one column per entry of ``sums``: its total over all rows earlier in ``order``.

    Rows are dealt to tasks by ranges of ``order``, which must be unique (or
    nearly so) for the ranges to be even. Each task adds up its own rows; the
    totals of the earlier ranges, one row per range, complete the sums. No
    task sees more than its own range.
    """
    width = shuffle_width(df.sparkSession)
    ranged = materialize(
        df.repartitionByRange(width, *order).withColumn("_range", F.spark_partition_id()), "ranges"
    )
    totals = ranged.groupBy("_range").agg(*(F.sum(v).alias(f"_total_{k}") for k, v in sums.items()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *(F.coalesce(F.sum(f"_total_{k}").over(earlier), F.lit(0)).alias(f"_base_{k}") for k in sums))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumns({k: F.coalesce(F.sum(v).over(within), F.lit(0)) for k, v in sums.items()})
        .join(offsets, "_range")
        .withColumns({k: (F.col(k) + F.col(f"_base_{k}")).cast("long") for k in sums})
        .drop("_range", *(f"_base_{k}" for k in sums))
    )
