"""Alerts for open emergency problems, raised once each while the feed streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.operators.joins import broadcast_if_small
from tenantwatch.plans.lots import first_lot_per_key
from tenantwatch.session import materialize, scratch_path
from tenantwatch.sources import feeds as FD
from tenantwatch.sources import storage
from tenantwatch.streaming.feeds import _run, feed_stream

EMERGENCIES = ("EMERGENCY", "IMMEDIATE EMERGENCY")
ALERT = (
    "problem_id long, alerted_at timestamp_ntz, received_at timestamp_ntz, type string, major_category string, bbl string, address string, ownername string"
)


def emergencies(records: DataFrame) -> DataFrame:
    """The first record of each open emergency problem; of equally early ones, that with the smallest payload."""
    names = ["problem_id", "received_date", "type", "major_category", "problem_status", "bbl"]
    own = records.where((F.col("feed") == FD.PROBLEM_FEED) & FD.is_json_object("payload"))
    parsed = own.select("fetched_at", "payload", FD.payload_fields(names).alias("p"))
    found = parsed.where(F.col("p.type").isin(*EMERGENCIES) & (F.col("p.problem_status") == "OPEN")).select(
        F.col("p.problem_id").try_cast("long").alias("problem_id"), "payload", F.col("fetched_at").alias("alerted_at"),
        X.parse_iso_timestamp(F.col("p.received_date")).alias("received_at"), "p.type", "p.major_category", X.pad_lot_key(F.col("p.bbl")).alias("bbl"),
    )
    rest = [c for c in found.columns if c not in ("problem_id", "payload")]
    first = found.where("problem_id IS NOT NULL").groupBy("problem_id").agg(F.min_by(F.struct(*rest), F.struct("alerted_at", "payload")).alias("first"))
    return first.select("problem_id", "first.*")


def read_alerts(spark: SparkSession, log: str) -> DataFrame:
    """All alerts raised so far, with the number of the batch that raised each."""
    if not storage.path_exists(spark, log):
        return spark.createDataFrame([], f"{ALERT}, batch_id long")
    return spark.read.schema(f"{ALERT}, batch_id long").parquet(log)


def alert_batch(batch: DataFrame, batch_id: int, lots: DataFrame, log: str) -> None:
    """Adds the alerts of one micro-batch to the log, each problem once.

    The batch writes its own folder of the log and looks only at those of
    earlier batches, so running it again after a stop gives the same alerts.
    """
    spark = batch.sparkSession
    earlier = read_alerts(spark, log).where(F.col("batch_id") < batch_id).select("problem_id")
    new = emergencies(batch).join(earlier, "problem_id", "left_anti")
    new = broadcast_if_small(new)  # few against the lots
    buildings = lots.join(new.select("bbl").distinct(), "bbl", "left_semi")
    new.join(buildings, "bbl", "left").select(*(c.split()[0] for c in ALERT.split(", "))).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")


def start_alerts(stream: DataFrame, lots: DataFrame, log: str, checkpoint: str, available_now: bool = True):
    """Starts the alert stream over feed records and returns the streaming query.

    ``lots`` is read once, at the start. The log belongs to one checkpoint: with
    another one, batch numbers would begin again and replace alerts.
    """
    spark = stream.sparkSession
    if storage.path_exists(spark, log) and not storage.path_exists(spark, f"{checkpoint.rstrip('/')}/metadata"):
        raise ValueError(f"{log} holds the alerts of another stream; resume its checkpoint or choose a new folder")
    known = materialize(first_lot_per_key(lots, "address", "ownername"), "lot-addresses")
    return _run(stream.writeStream.foreachBatch(lambda batch, number: alert_batch(batch, number, known, log)), checkpoint, available_now)


def stream_emergency_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams the landed feed and returns the log of alerts with the building each one concerns."""
    base = out or scratch_path(spark, "emergency-alerts")
    stream = feed_stream(spark, tables.table_path(root, "feed_records"))
    start_alerts(stream, tables.tax_lots(spark, root), f"{base}/alerts", f"{base}/_checkpoint")
    return read_alerts(spark, f"{base}/alerts").drop("batch_id")
