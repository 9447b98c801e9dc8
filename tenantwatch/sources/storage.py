"""Readers, sinks, versioned commits and catalog registration.

Layers are Parquet folders. Writes run in parallel, one file per task; a
single file is produced only on request. Tables that must change
atomically (Silver with Gold, stream state) are written as numbered
versions, and a version counts only once its commit marker exists, so a
reader never sees a half-written state and a restarted job simply redoes
the version it had not committed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# --------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Creates a small marker file at ``path`` (overwriting)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder with its files. Only for folders that the caller has just written under a new name."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


# ------------------------------------------------------------------- scans


def csv_scan(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """CSV with a header; every column is text and empty fields are NULL.

    No schema inference, so the scan stays one pass and splittable; pass
    reader options such as ``multiLine`` or ``escape`` through.
    """
    return spark.read.options(header="true", **options).csv(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table; the file footers give the schema."""
    return spark.read.parquet(path)


def json_records_scan(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Landed JSON arrays of records as a table: columns are the union of keys, values text."""
    return spark.read.options(multiLine=str(multi_line).lower(), primitivesAsString="true").json(path)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


# ------------------------------------------------------------------- sinks


def parquet_overwrite_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replaces a whole layer. Writes one file per task unless ``single_file``."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Writes ``df`` partitioned by ``partition_cols``, replacing only the partitions it has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def partition_dir(path: str, values: dict[str, object]) -> str:
    """The folder of one partition, e.g. ``root/feed=x/data_date=2024-01-01``."""
    return path.rstrip("/") + "".join(f"/{k}={v}" for k, v in values.items())


def daily_partition_sink(df: DataFrame, path: str, values: dict[str, object]) -> None:
    """Stores one partition (such as one feed's day), replacing it entirely, even with no rows.

    ``df`` holds the rows without the partition columns. Writing the
    partition folder itself means an empty slice still replaces the old
    one, which a dynamic partition overwrite would leave in place.
    """
    df.drop(*values.keys()).write.mode("overwrite").parquet(partition_dir(path, values))


# ---------------------------------------------------------------- versions


class VersionedTable:
    """A folder of numbered table versions; the newest committed version is current.

    ``write(version, {name: df})`` writes every named part of a version and
    then its commit marker. Readers only see versions whose marker exists,
    so several parts (such as Silver and Gold) appear together or not at
    all, and a job stopped mid-write leaves no visible trace.
    """

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def committed_versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v="):
                v = int(name[2:])
                if path_exists(self.spark, f"{self.version_path(v)}/{self.MARKER}"):
                    out.append(v)
        return sorted(out)

    def current(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def is_committed(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.version_path(version)}/{self.MARKER}")

    def write(self, version: int, parts: dict[str, DataFrame], note: str = "", check: Callable[[int], None] | None = None) -> None:
        """``check`` sees the written version before readers do, and raises if it must not count."""
        base = self.version_path(version)
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{base}/{name}")
        if check:
            check(version)
        write_marker(self.spark, f"{base}/{self.MARKER}", note)

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        v = self.current() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.version_path(v)}/{name}")

    def note(self, version: int | None = None) -> str | None:
        v = self.current() if version is None else version
        if v is None:
            return None
        return read_marker(self.spark, f"{self.version_path(v)}/{self.MARKER}")


# ----------------------------------------------------------------- catalog


def catalog_register(
    spark: SparkSession, path: str, database: str, name: str, prefix: str = "transformed_"
) -> str:
    """Publishes a Parquet folder as an external table ``database.prefix+name``.

    The database is created if missing; the schema comes from the files.
    Registering again replaces the definition and never copies data. If the
    folder is partitioned, its partitions are recovered so no rows hide.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    table = f"`{database}`.`{prefix}{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(f"{database}.{prefix}{name}", path=path, source="parquet")
    partition_cols = [c.name for c in spark.catalog.listColumns(f"{database}.{prefix}{name}") if c.isPartition]
    if partition_cols:
        spark.catalog.recoverPartitions(f"{database}.{prefix}{name}")
    return f"{database}.{prefix}{name}"


def sql_over_published(spark: SparkSession, sql: str, result_path: str, protected: Iterable[str] = ()) -> DataFrame:
    """Runs a user's SQL over the published tables and stores the result in its own folder.

    ``protected`` lists published folders the result may not overwrite.
    """
    target = result_path.rstrip("/")
    for p in protected:
        p = p.rstrip("/")
        if target == p or target.startswith(p + "/") or p.startswith(target + "/"):
            raise ValueError(f"result folder {result_path} overlaps published folder {p}")
    spark.sql(sql).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def row_and_column_counts(spark: SparkSession, layers: dict[str, str]) -> DataFrame:
    """Per named folder: rows and columns read back from the files."""
    rows = []
    for layer, path in layers.items():
        df = spark.read.parquet(path)
        rows.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
