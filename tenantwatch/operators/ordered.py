"""Order-dependent operators that stay balanced when one group is huge.

A window partitioned by a group key sends the whole group to one task. One
building or one complaint category can hold a third of all rows, so these
operators only window over tables whose groups are bounded by the time
span of the data, never by its row count:

* :func:`exact_percentiles` finds nearest-rank percentiles with two
  histogram passes (coarse buckets, then exact values inside the one bucket
  that holds the target rank).
* :func:`sessionize` groups consecutive events separated by at most a gap
  by first splitting the timeline into fixed chunks, sessionizing inside
  each chunk, and stitching the per-chunk sessions together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantwatch.operators.joins import broadcast_if_small, skew_safe_left_join

EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock ``timestamp_ntz``, with no zone involved."""
    interval = (c - F.lit(EPOCH_NTZ).cast("timestamp_ntz")).cast("interval second")
    return (interval.cast("decimal(24,6)") * F.lit(1_000_000)).cast("long")


def exact_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    quantiles: dict[str, tuple[int, int]],
    bucket_width: float = 1.0,
) -> DataFrame:
    """Nearest-rank percentiles per group: the smallest value v with at least q·n values <= v.

    ``quantiles`` maps output names to fractions given as (numerator,
    denominator), so the target rank ceil(q·n) is exact integer arithmetic.
    Returns the group columns, ``n`` and one column per quantile.

    Pass 1 counts values per (group, coarse bucket); a running sum over that
    small table finds the bucket holding each target rank. Pass 2 counts the
    exact values of only those buckets and picks the value at the remaining
    rank. Groups never gather their rows in one task: both windows run over
    aggregated tables whose size per group is bounded by the value range.
    """
    keys = [F.col(c) for c in group_cols]
    values = df.select(*keys, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    values = values.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    hist = values.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group_cols).orderBy("_b")
    hist = hist.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    totals = hist.groupBy(*group_cols).agg(F.sum("_c").alias("n"))

    targets = None
    for name, (num, den) in quantiles.items():
        t = totals.select(
            *group_cols,
            F.lit(name).alias("_q"),
            F.expr(f"({num} * n + {den - 1}) div {den}").alias("_rank"),
        )
        targets = t if targets is None else targets.unionByName(t)
    located = (
        _join_null_safe(targets, hist, group_cols, "inner")
        .where((F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
        .select(*group_cols, "_q", "_b", (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_offset"))
    )
    # One row per (group, quantile): as small as the result; broadcast onto the values once counted.
    in_bucket = _join_null_safe(values, located, group_cols + ["_b"], "inner", broadcast_right=True)
    exact = in_bucket.groupBy(*group_cols, "_q", "_offset", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w2 = Window.partitionBy(*group_cols, "_q").orderBy("_v")
    exact = exact.withColumn("_cum", F.sum("_c").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    picked = exact.where(
        (F.col("_cum") - F.col("_c") < F.col("_offset")) & (F.col("_offset") <= F.col("_cum"))
    ).select(*group_cols, "_q", "_v")
    wide = picked.groupBy(*group_cols).pivot("_q", list(quantiles)).agg(F.first("_v"))
    return _join_null_safe(totals, wide, group_cols)


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "left", broadcast_right: bool = False
) -> DataFrame:
    """Join on ``keys`` where NULL keys match each other (a NULL group is a group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    if broadcast_right:
        r = broadcast_if_small(r)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def sessionize(
    df: DataFrame,
    group_cols: list[str],
    time_col: str,
    id_col: str,
    max_gap_seconds: int,
    chunk_seconds: int = 86_400,
    hot_session_rows: int = 2_000_000,
) -> DataFrame:
    """Assigns each row to a session of its group: consecutive rows at most ``max_gap_seconds`` apart.

    Rows are ordered by (time, id) within a group. Returns ``df``'s id with
    ``session_key`` (the smallest id of the session) and ``session_size``.

    The timeline is cut into chunks of ``chunk_seconds``; sessions are found
    inside each (group, chunk) with a window, and then the per-chunk
    sessions - at most a few per chunk - are stitched in time order. A
    group's rows are thus spread over as many tasks as it has chunks, and
    the final join back is salted for sessions with very many rows.
    """
    gap = int(max_gap_seconds) * 1_000_000
    rows = df.select(*group_cols, F.col(id_col).alias("_id"), epoch_micros(F.col(time_col)).alias("_t"))
    rows = rows.withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_seconds * 1_000_000)))
    local_keys = group_cols + ["_chunk"]
    w = Window.partitionBy(*local_keys).orderBy("_t", "_id")
    rows = rows.withColumn(
        "_new", F.when(F.col("_t") - F.lag("_t").over(w) <= gap, F.lit(0)).otherwise(F.lit(1))
    ).withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    sessions = rows.groupBy(*local_keys, "_local").agg(
        F.min(F.struct("_t", "_id")).alias("_first"),
        F.max(F.struct("_t", "_id")).alias("_last"),
        F.min("_id").alias("_min_id"),
        F.count(F.lit(1)).alias("_size"),
    )
    ws = Window.partitionBy(*group_cols).orderBy(F.col("_first._t"), F.col("_first._id"))
    sessions = sessions.withColumn(
        "_start",
        F.when(F.col("_first._t") - F.lag(F.col("_last._t")).over(ws) <= gap, F.lit(0)).otherwise(F.lit(1)),
    ).withColumn("_global", F.sum("_start").over(ws.rowsBetween(Window.unboundedPreceding, 0)))
    wg = Window.partitionBy(*group_cols, "_global")
    sessions = sessions.select(
        *local_keys,
        "_local",
        F.min("_min_id").over(wg).alias("session_key"),
        F.sum("_size").over(wg).alias("session_size"),
        "_size",
    )

    key = F.concat_ws("|", *[F.col(c).cast("string") for c in local_keys + ["_local"]])
    left = rows.select(F.col("_id"), key.alias("_sk"))
    right = sessions.select(key.alias("_rk"), "session_key", "session_size", "_size")
    hot = _session_hot_keys(right, hot_session_rows)
    joined = skew_safe_left_join(left, right.drop("_size"), "_sk", "_rk", spread_by=["_id"], hot=hot)
    return joined.select(F.col("_id").alias(id_col), "session_key", "session_size")


def _session_hot_keys(sessions: DataFrame, min_rows: int, rows_per_salt: int = 2_000_000) -> dict[str, int]:
    """Sessions big enough to salt in the join back, with their salt counts; at most one per shuffle partition."""
    total = sessions.agg(F.sum("_size")).first()[0] or 0
    share = total // int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(rows_per_salt))).cast("int")
    rows = sessions.where(F.col("_size") >= max(share, min_rows)).select(F.col("_rk"), salts.alias("_salts")).collect()
    return {r[0]: int(r[1]) for r in rows}
