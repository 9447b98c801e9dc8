"""Raw inputs of the workload, read from one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables a run receives, one Parquet dataset each.
RAW_TABLES: tuple[str, ...] = (
    "service_requests",
    "maintenance_problems",
    "tax_lots",
    "affordable_buildings",
    "feed_records",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of ``root``; Spark prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def service_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "service_requests")


def maintenance_problems(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "maintenance_problems")


def tax_lots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tax_lots")


def affordable_buildings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "affordable_buildings")


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_records")
