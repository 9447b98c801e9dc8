"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwatch.llm.tables import with_prefix_sums

SLACK = 0.005  # a cut moves to the edge of a group of equal texts if that costs under this share of a shard


def shard_by_bytes(docs: DataFrame, shards: int, slack: float = SLACK) -> DataFrame:
    """Puts every row of ``docs`` (doc_id, text) into one of ``shards`` contiguous shards of near-equal bytes.

    Rows are ordered by a digest of their text, then doc_id. Each row's first
    byte in that order comes from per-range totals; equal targets cut the
    order. Equal texts are neighbours, so a cut that falls into a group of
    them moves to the group's nearer edge, unless the group is too large
    for that. A row weighs the UTF-8 bytes of its text plus one.
    Returns doc_id, size, text_crc32, shard and slot (place in the shard).
    Null texts count as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("_bytes"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("_digest"),
    ).withColumn("size", F.col("_bytes") + 1)
    placed = with_prefix_sums(rows, ["_digest", "doc_id"], {"_first": F.col("size"), "_row": F.lit(1)})
    total = placed.agg(F.max(F.col("_first") + F.col("size"))).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    cuts = _cuts(placed, targets, slack * total / shards)
    shard = sum((F.when(F.col("_first") + F.col("size") / 2 >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")
    placed = placed.withColumn("shard", shard)
    first_rows = placed.groupBy("shard").agg(F.min("_row").alias("_shard_row"))
    return placed.join(F.broadcast(first_rows), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("_row") - F.col("_shard_row")).alias("slot")
    )


def _cuts(placed: DataFrame, targets: list[float], slack: float) -> list[float]:
    """The targets, each moved to an edge of the group of equal texts around it where one is near."""
    if not targets:
        return []
    hit = [(F.col("_first") < t) & (F.col("_first") + F.col("size") >= t) for t in targets]
    at_cut = placed.where(F.exists(F.array(*hit), lambda x: x)).select("_digest").distinct()
    groups = placed.join(F.broadcast(at_cut), "_digest").groupBy("_digest").agg(  # one digest per target at most
        F.min("_first").alias("first"), F.max(F.col("_first") + F.col("size")).alias("last")
    )
    edges = [(r["first"], r["last"]) for r in groups.collect()]
    cuts = []
    for t in targets:
        near = [e for first, last in edges if first < t < last for e in (first, last) if abs(e - t) <= slack]
        cuts.append(min(near, key=lambda e: abs(e - t), default=t))
    return cuts
