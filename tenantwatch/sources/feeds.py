"""Landed feed records: validity, field access and the union-of-keys table.

Each feed record carries one JSON object as text. Fields are read with
built-in JSON expressions on the executors; only the set of key names (the
schema, a few dozen names) ever reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantwatch.functions import expressions as X

REQUEST_FEED = "request_feed"
PROBLEM_FEED = "problem_feed"

# Known payload fields of the two feeds, in the order they are published;
# keys not listed here follow in name order.
FEED_FIELD_ORDER: tuple[str, ...] = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "status",
    "borough",
    "incident_zip",
    "resolution_action_updated_date",
    "facility_type",
    "location_type",
    "location",
    "problem_id",
    "complaint_id",
    "received_date",
    "bbl",
    "type",
    "major_category",
    "problem_status",
)

def is_json_object(payload: Column | str = "payload") -> Column:
    """True when the text parses as a JSON object (truncated or non-object text is False)."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(F.json_object_keys(p).isNotNull(), F.lit(False))


def payload_fields(names: list[str], payload: Column | str = "payload") -> Column:
    """Several top-level payload fields as a struct of text, read with one parse of the record."""
    p = F.col(payload) if isinstance(payload, str) else payload
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_json(p, schema)


def field(name: str, payload: Column | str = "payload") -> Column:
    """A top-level payload field as text (a nested object comes back as its JSON text)."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.get_json_object(p, f"$['{name}']")


def event_time(feed: Column | str = "feed", payload: Column | str = "payload") -> Column:
    """The record's event time: ISO ``created_date`` for requests, ``received_date`` for problems."""
    f = F.col(feed) if isinstance(feed, str) else feed
    return (
        F.when(f == REQUEST_FEED, X.parse_iso_timestamp(field("created_date", payload)))
        .when(f == PROBLEM_FEED, X.parse_iso_timestamp(field("received_date", payload)))
    )


def payload_schema(records: DataFrame, payload: str = "payload") -> T.StructType:
    """The union of the payloads' keys as a schema of text fields; objects become structs of text.

    One aggregate pass over the records: each (key, value) pair is grouped
    by key, recording whether all its values are objects and which keys
    those objects carry. Only key names (the schema, a few dozen names)
    come back.
    """
    p = F.col(payload)
    valid = records.where(is_json_object(payload))
    kv = valid.select(p.alias("_p"), F.explode(F.json_object_keys(p)).alias("k")).select(
        "k", F.expr("get_json_object(_p, concat('$[\\'', k, '\\']'))").alias("v")
    )
    is_object = F.coalesce(F.ltrim("v").startswith("{"), F.lit(False))
    # A key becomes a struct only when every non-null value is an object; otherwise it stays text.
    info = kv.groupBy("k").agg(
        F.min(F.when(F.col("v").isNotNull(), is_object.cast("int"))).alias("obj"),
        F.array_distinct(F.flatten(F.collect_set(F.when(is_object, F.json_object_keys("v"))))).alias("sub"),
    ).collect()
    order = {k: i for i, k in enumerate(FEED_FIELD_ORDER)}
    fields = []
    for row in sorted(info, key=lambda r: (order.get(r["k"], len(order)), r["k"])):
        if row["obj"] == 1:
            sub = sorted(row["sub"] or [])
            fields.append(T.StructField(row["k"], T.StructType([T.StructField(x, T.StringType()) for x in sub])))
        else:
            fields.append(T.StructField(row["k"], T.StringType()))
    return T.StructType(fields)


def parse_records(records: DataFrame, schema: T.StructType | None = None, keep: tuple[str, ...] = ("feed", "data_date", "fetched_at")) -> DataFrame:
    """Valid JSON-object records with one text column per payload key (missing keys NULL).

    Values are kept as their text; the nested location object stays a
    struct of text. Invalid records are left out (see :func:`invalid_records`).
    """
    schema = schema if schema is not None else payload_schema(records)
    valid = records.where(is_json_object("payload"))
    parsed = valid.select(*keep, F.from_json("payload", schema, {"mode": "PERMISSIVE"}).alias("_p"))
    return parsed.select(*keep, *[F.col(f"_p.`{f.name}`").alias(f.name) for f in schema.fields])


def invalid_records(records: DataFrame) -> DataFrame:
    """Records whose payload is not a JSON object, with their raw text."""
    return records.where(~is_json_object("payload"))


def request_versions(records: DataFrame) -> DataFrame:
    """Distinct request-feed versions: valid payloads with a key, typed for state tracking.

    Columns: ``unique_key`` (bigint), ``status``, ``agency``,
    ``complaint_type``, ``borough``, ``created_at``, ``closed_at``,
    ``updated_at`` (ISO wall clock), ``fetched_at`` and the raw ``payload``.
    """
    names = [
        "unique_key",
        "status",
        "agency",
        "complaint_type",
        "borough",
        "created_date",
        "closed_date",
        "resolution_action_updated_date",
    ]
    req = records.where((F.col("feed") == REQUEST_FEED) & is_json_object("payload"))
    parsed = req.select("fetched_at", "payload", payload_fields(names).alias("_f"))
    out = parsed.select(
        F.col("_f.unique_key").try_cast("long").alias("unique_key"),
        F.col("_f.status").alias("status"),
        F.col("_f.agency").alias("agency"),
        F.col("_f.complaint_type").alias("complaint_type"),
        F.col("_f.borough").alias("borough"),
        X.parse_iso_timestamp(F.col("_f.created_date")).alias("created_at"),
        X.parse_iso_timestamp(F.col("_f.closed_date")).alias("closed_at"),
        X.parse_iso_timestamp(F.col("_f.resolution_action_updated_date")).alias("updated_at"),
        "fetched_at",
        "payload",
    )
    return out.where(F.col("unique_key").isNotNull())
