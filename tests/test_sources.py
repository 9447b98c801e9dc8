"""Readers, sinks, versions and the name cleaners on small inputs built by the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tenantwatch.operators import columns as P
from tenantwatch.sources import storage
from tenantwatch.sources.storage import VersionedTable


def test_csv_scan_reads_text_and_passes_options(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as f:
        # Made-up export rows: a quoted field with a line break, an empty field, a number.
        f.write('Unique Key,Complaint Type,Borough\n1,"heat\nwater",BK\n2,,QN\n')
    default = storage.csv_scan(spark, path)
    multi = storage.csv_scan(spark, path, multiLine="true")
    assert all(t == "string" for _, t in multi.dtypes)
    assert multi.count() == 2 and default.count() == 3
    rows = {r[0]: r for r in multi.collect()}
    assert rows["1"][1] == "heat\nwater" and rows["2"][1] is None


def test_json_records_scan_unions_keys_as_text(spark, scratch):
    path = os.path.join(scratch, "day.json")
    with open(path, "w") as f:
        json.dump([{"unique_key": 5, "status": "Open"}, {"unique_key": "6", "borough": "BX", "location": {"latitude": 40.1}}], f)
    df = storage.json_records_scan(spark, path)
    assert set(df.columns) == {"unique_key", "status", "borough", "location"}
    rows = sorted(df.select("unique_key", "status", "borough").collect())
    assert rows[0]["unique_key"] == "5" and rows[0]["borough"] is None and rows[1]["status"] is None
    assert df.where(F.col("location").isNotNull()).first()["location"]["latitude"] == "40.1"


def test_day_partition_is_replaced_even_when_empty(spark, scratch):
    root = os.path.join(scratch, "bronze")
    rows = spark.createDataFrame([("a",), ("b",)], "payload string")
    storage.daily_partition_sink(rows, root, {"feed": "f", "data_date": "2024-01-01"})
    storage.daily_partition_sink(rows, root, {"feed": "f", "data_date": "2024-01-02"})
    storage.daily_partition_sink(rows.limit(0), root, {"feed": "f", "data_date": "2024-01-01"})
    counts = {str(r["data_date"]): r["count"] for r in spark.read.parquet(root).groupBy("data_date").count().collect()}
    assert counts == {"2024-01-02": 2}


def test_replace_partitions_keeps_other_partitions(spark, scratch):
    root = os.path.join(scratch, "weeks")
    storage.replace_partitions(spark.createDataFrame([(1, "w1"), (2, "w2")], "v int, week string"), root, ["week"])
    storage.replace_partitions(spark.createDataFrame([(9, "w2")], "v int, week string"), root, ["week"])
    assert sorted((r["week"], r["v"]) for r in spark.read.parquet(root).collect()) == [("w1", 1), ("w2", 9)]


def test_versioned_table_hides_uncommitted_versions(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "state"))
    assert table.current() is None and table.read("rows") is None
    table.write(1, {"rows": spark.range(3)}, note="first")
    spark.range(10).write.parquet(f"{table.version_path(2)}/rows")
    assert table.current() == 1 and table.read("rows").count() == 3 and table.note() == "first"
    table.write(2, {"rows": spark.range(5)})
    assert table.current() == 2 and table.read("rows").count() == 5 and table.read("rows", 1).count() == 3


def test_sql_over_published_refuses_published_folders(spark, scratch):
    published = os.path.join(scratch, "silver")
    spark.range(4).write.parquet(published)
    spark.read.parquet(published).createOrReplaceTempView("published_rows")
    out = storage.sql_over_published(spark, "SELECT count(*) AS n FROM published_rows", os.path.join(scratch, "result"), [published])
    assert out.first()["n"] == 4
    with pytest.raises(ValueError):
        storage.sql_over_published(spark, "SELECT 1", os.path.join(published, "inside"), [published])


def test_single_file_layer(spark, scratch):
    path = os.path.join(scratch, "layer")
    storage.parquet_overwrite_sink(spark.range(100).repartition(4), path, single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1


def test_name_cleaners(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Unique Key", " Year  Built ", "a/b=c"])
    assert P.sanitize_columns(df).columns == ["Unique_Key", "_Year__Built_", "a/b_c"]
    assert P.sanitize_columns(df, slashes=True).columns[2] == "a_b_c"
    assert P.snake_case_columns(df).columns == ["unique_key", "year_built", "a/b=c"]
    assert P.lowercase_columns(df).columns == ["unique key", " year  built ", "a/b=c"]
    renamed = P.affix_columns(spark.createDataFrame([(1, 2)], ["bbl", "Latitude"]), ["bbl", "latitude", "landmark"], suffix="_pluto")
    assert renamed.columns == ["bbl_pluto", "latitude_pluto"]


def test_payload_schema_keeps_mixed_values_as_text(spark):
    from tenantwatch.sources import feeds as FD

    # Made-up payloads: "loc" is an object in one record and plain text in another.
    rows = [('{"a":"1","loc":{"x":"2"}}',), ('{"a":"2","loc":"corner"}',), ('{"a":"3","geo":{"y":"4"}}',), ('{"a":',)]
    df = spark.createDataFrame(rows, "payload string")
    schema = FD.payload_schema(df)
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    assert types == {"a": "string", "loc": "string", "geo": "struct<y:string>"}
    parsed = FD.parse_records(df.withColumn("feed", F.lit("f")).withColumn("data_date", F.lit(None)).withColumn("fetched_at", F.lit(None)), schema)
    # The truncated record is left out; the others keep their value as text.
    assert sorted(r["loc"] or "" for r in parsed.collect()) == ["", "corner", '{"x":"2"}']
