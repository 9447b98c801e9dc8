"""Joins that attach confirmation, lot and indicator data to service requests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwatch.functions import expressions as X
from tenantwatch.functions import lookups as L
from tenantwatch.operators.joins import broadcast_if_small, hot_key_salts, skew_safe_left_join


def validate_join(requests: DataFrame, problem_keys: DataFrame) -> DataFrame:
    """Left join of requests to problem keys on the request id; adds ``validation``.

    ``problem_keys`` has ``hpd_unique_key`` and ``bbl`` (see
    :func:`tenantwatch.operators.columns.project_join_keys`). A request with
    N matching problems becomes N rows; one with none keeps one row and gets
    ``validation = 0``. NULL keys never match, so they are dropped from the
    right side before the shuffle. The request's own ``bbl`` must already be
    projected away: the problem's lot key wins.
    """
    keys = problem_keys.where(F.col("hpd_unique_key").isNotNull())
    joined = requests.join(keys, requests["unique_key"] == keys["hpd_unique_key"], "left")
    return joined.withColumn("validation", X.validation_flag("hpd_unique_key")).drop("hpd_unique_key")


def first_problem_keys(problems: DataFrame) -> DataFrame:
    """One problem per request id: the lot key of the problem with the smallest ``problem_id``.

    ``min_by`` aggregates partially on each task, so a request id shared by
    many problems never gathers its rows in one place.
    """
    return (
        problems.where(F.col("unique_key").isNotNull())
        .groupBy(F.col("unique_key").alias("hpd_unique_key"))
        .agg(F.min_by(F.col("bbl"), F.col("problem_id")).alias("bbl"))
    )


def prepare_lots(lots: DataFrame, dedupe: bool = False) -> DataFrame:
    """Tax lots ready to join: padded key ``lot_bbl``, decoded land use, renamed colliding columns.

    ``landuse_category`` is decoded here, before the join, so after a left
    join ``Unknown`` means an unmapped code and NULL means no lot. With
    ``dedupe`` only the row with the smallest raw key is kept for each padded
    key.
    """
    out = lots.select(
        X.pad_lot_key("bbl").alias("lot_bbl"),
        F.col("bbl").alias("raw_lot_bbl"),
        F.col("block").alias("tax_block"),
        F.col("lot").alias("tax_lot"),
        "landuse",
        X.decode_landuse("landuse").alias("landuse_category"),
        "bldgclass",
        "ownertype",
        "ownername",
        *L.LOT_MEASURES,
        "yearbuilt",
        "yearalter1",
        "yearalter2",
        "zonedist1",
        "overlay1",
        F.col("latitude").alias("lot_latitude"),
        F.col("longitude").alias("lot_longitude"),
    )
    if dedupe:
        fields = [c for c in out.columns if c not in ("lot_bbl",)]
        out = (
            out.groupBy("lot_bbl")
            .agg(F.min_by(F.struct(*fields), F.col("raw_lot_bbl")).alias("lot"))
            .select("lot_bbl", "lot.*")
        )
    return out.drop("raw_lot_bbl")


def enrich_with_lots(df: DataFrame, lots: DataFrame, hot: dict[str, int] | None = None) -> DataFrame:
    """Left join of rows carrying a padded ``bbl`` to prepared lots on ``lot_bbl``.

    A miss leaves every lot column NULL. Rows without a lot key and rows of
    a hot building are spread over tasks (see
    :func:`tenantwatch.operators.joins.skew_safe_left_join`).
    """
    spread = [c for c in ("unique_key", "created_date", "complaint_type") if c in df.columns]
    out = skew_safe_left_join(df, lots, "bbl", "lot_bbl", spread_by=spread, hot=hot)
    return out.drop("lot_bbl")


def lot_hot_keys(problems: DataFrame, **kwargs) -> dict[str, int]:
    """Lot keys heavy enough to salt, with their salt counts, estimated from the problems that carry them.

    A one-column scan and a partial aggregate; at most a few hundred keys come back.
    """
    return hot_key_salts(problems, X.pad_lot_key(F.col("bbl")), **kwargs)


def attach_group_stats(df: DataFrame, stats: DataFrame, on: str | Iterable[str] = "borough") -> DataFrame:
    """Repeats a small per-group aggregate on each detail row (left join with ``=``).

    A NULL group key matches nothing and gets NULL statistics. The
    aggregate is broadcast after its size has been checked.
    """
    return df.join(broadcast_if_small(stats), on=on if isinstance(on, str) else list(on), how="left")


def enrich_with_affordable(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Attaches the affordable summary on the uppercased borough; the uppercased value is kept.

    Each affordable spelling that uppercases to the same text yields its own
    row, so a borough with two spellings doubles its rows.
    """
    upper = df.withColumn("borough", F.upper("borough"))
    s = summary.withColumn("borough", F.upper("borough"))
    return upper.join(broadcast_if_small(s), on="borough", how="left")


def flag_top_categories(df: DataFrame, top: DataFrame) -> DataFrame:
    """``top5_complaint_in_borough`` is Yes when (borough, category) is in ``top``, else No."""
    flags = top.select("borough", "complaint_category").distinct().withColumn("_top", F.lit(True))
    out = df.join(broadcast_if_small(flags), on=["borough", "complaint_category"], how="left")
    return out.withColumn(
        "top5_complaint_in_borough", F.when(F.col("_top"), F.lit("Yes")).otherwise(F.lit("No"))
    ).drop("_top")
