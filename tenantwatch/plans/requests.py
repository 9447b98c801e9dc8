"""Reports over service requests: volumes, trends, resolution times and data checks.

Every report counts a request once, however often it was landed: a
repeated ``unique_key`` always repeats the whole row, so deduplicating on
the key (a shuffle on a high-cardinality key, aggregated map-side first) is
exact. Groupings by borough, category or day then run as partial-then-final
aggregates, and windows only run on the small aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.functions import lookups as L
from tenantwatch.functions import sql_text as S
from tenantwatch.operators.ordered import epoch_micros, exact_percentiles, sessionize
from tenantwatch.session import scratch_path
from tenantwatch.sources import storage


def distinct_requests(requests: DataFrame, **derived) -> DataFrame:
    """One row per ``unique_key`` with the given derived columns (name -> Column)."""
    return requests.select(F.col("unique_key"), *[c.alias(n) for n, c in derived.items()]).dropDuplicates(
        ["unique_key"]
    )


def _parsed(sr: DataFrame, **extra) -> DataFrame:
    return distinct_requests(
        sr,
        created=X.parse_us_timestamp("created_date"),
        closed=X.parse_us_timestamp("closed_date"),
        **extra,
    )


def _closed_ok(created: str = "created", closed: str = "closed"):
    return F.col(closed).isNotNull() & (F.col(closed) >= F.col(created))


# ----------------------------------------------------------------- typing


def typed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Service requests deduplicated and typed: parsed times, category, borough, zip and coordinates."""
    sr = tables.service_requests(spark, root)
    return distinct_requests(
        sr,
        created_at=X.parse_us_timestamp("created_date"),
        closed_at=X.parse_us_timestamp("closed_date"),
        agency=F.upper(F.trim("agency")),
        complaint_category=X.categorize_complaint("complaint_type", normalize=True),
        borough=X.normalized_borough("borough"),
        zip5=X.zip5("incident_zip"),
        latitude=X.decimal_number("latitude"),
        longitude=X.decimal_number("longitude"),
        status=F.col("status"),
    )


# ----------------------------------------------------------------- volumes


def daily_borough_volume(spark: SparkSession, root: str) -> DataFrame:
    """Requests per (day, canonical borough) and how many closed the same day."""
    sr = tables.service_requests(spark, root)
    df = _parsed(sr, borough=X.normalized_borough("borough")).where(F.col("created").isNotNull())
    day = F.to_date("created")
    same_day = _closed_ok() & (F.to_date("closed") == day)
    return df.groupBy(day.alias("day"), "borough").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(same_day, F.lit(1))).alias("closed_same_day"),
    )


def monthly_category_trend(spark: SparkSession, root: str) -> DataFrame:
    """Requests per (month, category) and the category's share of the month."""
    sr = tables.service_requests(spark, root)
    df = _parsed(sr, complaint_category=X.categorize_complaint("complaint_type", normalize=True)).where(
        F.col("created").isNotNull()
    )
    counts = df.groupBy(F.trunc(F.to_date("created"), "month").alias("month"), "complaint_category").agg(
        F.count(F.lit(1)).alias("requests")
    )
    # The window runs over the aggregated table: a few rows per month.
    month_total = F.sum("requests").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("requests") / month_total)


def weekly_kpis(requests: DataFrame, problems: DataFrame) -> DataFrame:
    """Per (Monday of created week, canonical borough): requests, validated and closed within 7 days."""
    df = _parsed(requests, borough=X.normalized_borough("borough")).where(
        F.col("created").isNotNull() & F.col("borough").isNotNull()
    )
    confirmed = problems.where(F.col("unique_key").isNotNull()).select("unique_key").distinct().withColumn(
        "_confirmed", F.lit(1)
    )
    df = df.join(confirmed, "unique_key", "left")
    within = _closed_ok() & (X.seconds_between("created", "closed") < 7 * 86400)
    return df.groupBy(F.date_trunc("week", F.to_date("created")).cast("date").alias("week_start"), "borough").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("_confirmed").alias("validated"),
        F.count(F.when(within, F.lit(1))).alias("closed_within_7d"),
    )


def weekly_kpi_snapshot(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Appends the per-week, per-borough indicators to a history table and returns the history.

    The history is partitioned by ``week_start``; a rerun replaces the weeks
    it computes and leaves every other week alone.
    """
    kpis = weekly_kpis(tables.service_requests(spark, root), tables.maintenance_problems(spark, root))
    path = history_path or scratch_path(spark, "weekly-kpi-history")
    storage.replace_partitions(kpis, path, ["week_start"])
    return spark.read.schema(kpis.schema).parquet(path).select("week_start", "borough", "requests", "validated", "closed_within_7d")


# ----------------------------------------------------------- resolution time


def resolution_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of resolution hours per (borough, category)."""
    sr = tables.service_requests(spark, root)
    df = _parsed(
        sr,
        borough=X.normalized_borough("borough"),
        complaint_category=X.categorize_complaint("complaint_type", normalize=True),
    ).where(F.col("created").isNotNull() & _closed_ok())
    df = df.withColumn("hours", X.hours_between("created", "closed"))
    out = exact_percentiles(
        df, ["borough", "complaint_category"], "hours", {"p50_hours": (1, 2), "p90_hours": (9, 10)}
    )
    return out.select("borough", "complaint_category", F.col("n").alias("resolved"), "p50_hours", "p90_hours")


def approx_resolution_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of resolution hours per category, in one pass.

    ``percentile_approx`` keeps a bounded sketch per group, so even the
    largest category never holds its values in memory; its rank error is
    at most n / ``accuracy``.
    """
    sr = tables.service_requests(spark, root)
    df = _parsed(sr, complaint_category=X.categorize_complaint("complaint_type", normalize=True)).where(
        F.col("created").isNotNull() & _closed_ok()
    )
    hours = X.hours_between("created", "closed")
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy)
    return (
        df.groupBy("complaint_category")
        .agg(F.count(F.lit(1)).alias("resolved"), q.alias("_q"))
        .select("complaint_category", "resolved", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def resolution_sla_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Share of requests resolved within 1, 3, 7 and 30 days per (borough, category)."""
    sr = tables.service_requests(spark, root)
    df = _parsed(
        sr,
        borough=X.normalized_borough("borough"),
        complaint_category=X.categorize_complaint("complaint_type", normalize=True),
    ).where(F.col("created").isNotNull())
    secs = X.seconds_between("created", "closed")

    def share(days: int):
        return F.avg(F.when(_closed_ok() & (secs < days * 86400), F.lit(1.0)).otherwise(F.lit(0.0)))

    return df.groupBy("borough", "complaint_category").agg(
        F.count(F.lit(1)).alias("requests"),
        share(1).alias("within_1d"),
        share(3).alias("within_3d"),
        share(7).alias("within_7d"),
        share(30).alias("within_30d"),
    )


def open_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    """Requests still open at the end of each day, per borough, from the first to the last created day.

    Each request adds one on its created day and removes one on its closing
    day, so the backlog is a running sum over a small (borough, day) table;
    requests are never paired with days.
    """
    sr = tables.service_requests(spark, root)
    df = _parsed(sr, borough=X.normalized_borough("borough")).where(F.col("created").isNotNull())
    opened = df.groupBy("borough", F.to_date("created").alias("day")).agg(F.count(F.lit(1)).alias("_opened"))
    closed = (
        df.where(_closed_ok())
        .groupBy("borough", F.to_date("closed").alias("day"))
        .agg(F.count(F.lit(1)).alias("_closed"))
    )
    bounds = opened.agg(F.max("day").alias("last")).first()
    last_day = bounds["last"]
    if last_day is None:
        return opened.select("day", "borough", F.lit(0).cast("long").alias("open")).limit(0)
    firsts = opened.groupBy("borough").agg(F.min("day").alias("first"))
    grid = firsts.select(
        "borough", F.explode(F.sequence("first", F.lit(last_day))).alias("day")
    )
    keys = ["borough", "day"]

    def attach(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
        r = right.select(F.col("borough").alias("_b"), F.col("day").alias("_d"), col)
        cond = F.col("borough").eqNullSafe(F.col("_b")) & (F.col("day") == F.col("_d"))
        return left.join(r, cond, "left").drop("_b", "_d")

    series = attach(attach(grid, opened, "_opened"), closed, "_closed")
    w = Window.partitionBy("borough").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    delta = F.coalesce(F.col("_opened"), F.lit(0)) - F.coalesce(F.col("_closed"), F.lit(0))
    return series.select(*keys, F.sum(delta).over(w).cast("long").alias("open")).select("day", "borough", "open")


def complaint_spike_alert(spark: SparkSession, root: str, window_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Borough-days whose requests exceed mean + 3·sd of the previous 28 days (days without requests count 0)."""
    sr = tables.service_requests(spark, root)
    df = _parsed(sr, borough=X.normalized_borough("borough")).where(
        F.col("created").isNotNull() & F.col("borough").isNotNull()
    )
    daily = df.groupBy("borough", F.to_date("created").alias("day")).agg(F.count(F.lit(1)).alias("requests"))
    spans = daily.groupBy("borough").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = spans.select("borough", F.explode(F.sequence("first", "last")).alias("day"))
    series = grid.join(daily, ["borough", "day"], "left").withColumn(
        "requests", F.coalesce("requests", F.lit(0)).cast("long")
    )
    w = Window.partitionBy("borough").orderBy("day").rowsBetween(-window_days, -1)
    series = series.select(
        "day",
        "borough",
        "requests",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("requests").over(w).alias("baseline_mean"),
        F.stddev_pop("requests").over(w).alias("baseline_sd"),
    )
    flagged = series.where(
        (F.col("_n") == window_days)
        & (F.col("requests") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd"))
    )
    return flagged.select("day", "borough", "requests", "baseline_mean", "baseline_sd")


# ------------------------------------------------------------- buildings


def repeat_complaint_buildings(spark: SparkSession, root: str, days: int = 30, threshold: int = 5) -> DataFrame:
    """Lots with at least ``threshold`` requests inside some ``days``-day window, with the busiest window.

    Requests are first counted per (lot, created time). The count in
    [t, t + span) is then the requests at or after t in t's own span-long
    chunk of the timeline plus the requests of the next chunk before t +
    span: two running sums inside each (lot, chunk), never a window over a
    lot's whole history, so even the busiest building is split into one
    task per chunk, whose time is in proportion to its rows.
    """
    sr = tables.service_requests(spark, root)
    df = _parsed(sr, bbl=X.pad_lot_key("bbl")).where(F.col("bbl").isNotNull() & F.col("created").isNotNull())
    span = days * 86_400 * 1_000_000
    per_time = (
        df.groupBy("bbl", "created")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_pos", epoch_micros(F.col("created")))
        .withColumn("_chunk", F.floor(F.col("_pos") / F.lit(span)))
    )
    # Each time is an event in its own chunk and a probe, one span later, in the next.
    marks = per_time.select(
        "bbl", "created", F.expr(f"stack(2, _chunk, _pos, 1, _c, _chunk + 1, _pos + {span}, 0, 0L) AS (_chunk, _pos, _kind, _c)")
    )
    # A probe sorts before an event at the same instant, so it counts events strictly before t + span.
    chunk = Window.partitionBy("bbl", "_chunk")
    before = F.sum("_c").over(chunk.orderBy("_pos", "_kind").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")
    marks = marks.withColumns({"_before": before, "_all": F.sum("_c").over(chunk)})
    part = F.when(F.col("_kind") == 0, F.col("_before")).otherwise(F.col("_all") - F.col("_before"))
    windows = marks.groupBy("bbl", "created").agg(F.sum(part).alias("_in_window"), F.sum("_c").alias("_c"))
    per_lot = windows.groupBy("bbl").agg(
        F.max("_in_window").alias("max_30d"),
        F.sum("_c").alias("total"),
        F.min(F.struct(-F.col("_in_window"), "created"))["created"].alias("window_start"),
    )
    return per_lot.where(F.col("max_30d") >= threshold).select(
        "bbl", F.col("max_30d").cast("long"), "window_start", F.col("total").cast("long")
    )


def duplicate_request_clusters(spark: SparkSession, root: str, gap_hours: int = 24) -> DataFrame:
    """Groups requests about one lot and category into incidents when each follows the previous within a day."""
    sr = tables.service_requests(spark, root)
    df = _parsed(
        sr,
        bbl=X.pad_lot_key("bbl"),
        complaint_category=X.categorize_complaint("complaint_type", normalize=True),
    ).where(F.col("bbl").isNotNull() & F.col("created").isNotNull())
    out = sessionize(df, ["bbl", "complaint_category"], "created", "unique_key", gap_hours * 3600)
    return out.select(
        "unique_key", F.col("session_key").alias("incident_key"), F.col("session_size").cast("long").alias("incident_size")
    )


# ---------------------------------------------------------------- places


def geo_grid_hotspots(spark: SparkSession, root: str, cell_degrees: float = 0.01) -> DataFrame:
    """Requests and distinct lots per 0.01-degree grid cell."""
    sr = tables.service_requests(spark, root)
    scale = round(1 / cell_degrees)
    df = distinct_requests(
        sr,
        lat=X.decimal_number("latitude"),
        lon=X.decimal_number("longitude"),
        bbl=X.pad_lot_key("bbl"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return df.groupBy(
        (F.floor(F.col("lat") * scale) / scale).alias("cell_lat"),
        (F.floor(F.col("lon") * scale) / scale).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("bbl").alias("buildings"))


def zip_borough_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Zip codes whose requests name two or more canonical boroughs."""
    sr = tables.service_requests(spark, root)
    df = distinct_requests(sr, zip5=X.zip5("incident_zip"), borough=X.normalized_borough("borough")).where(
        F.col("zip5").isNotNull() & F.col("borough").isNotNull()
    )
    # At most five distinct boroughs per zip, so the collected set is bounded.
    out = df.groupBy("zip5").agg(
        F.array_sort(F.collect_set("borough")).alias("boroughs"), F.count(F.lit(1)).alias("requests")
    )
    return out.where(F.size("boroughs") >= 2)


def approx_distinct_buildings(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct lots with requests per canonical borough, from one HyperLogLog++ pass."""
    sr = tables.service_requests(spark, root)
    df = sr.select(X.normalized_borough("borough").alias("borough"), X.pad_lot_key("bbl").alias("bbl")).where(
        F.col("borough").isNotNull()
    )
    return df.groupBy("borough").agg(F.approx_count_distinct("bbl", rsd).cast("double").alias("buildings_est"))


def address_sketches(requests: DataFrame, tracked: int = 10_000) -> DataFrame:
    """Per day of creation: a sketch of the most frequent addresses, and the number of requests with an address.

    A sketch has a fixed size and can be stored; those of any days can be
    combined later. It overstates a count by at most 4 / ``tracked`` of the
    requests it has seen.
    """
    rows = distinct_requests(requests, address=X.collapsed_upper("incident_address"), day=X.parse_us_timestamp("created_date").cast("date"))
    sketch = F.expr(f"approx_top_k_accumulate(address, {int(tracked)})")
    return rows.where("address IS NOT NULL").groupBy("day").agg(sketch.alias("sketch"), F.count(F.lit(1)).alias("requests"))


def frequent_addresses(sketches: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Addresses with at least ``min_share`` of the requests behind ``sketches``, with their estimated share."""
    most = min(tracked, int(1.1 / min_share) + 1)  # no more addresses can have such a share
    # Grouping by a constant gives no row for no sketches, which cannot be combined.
    whole = sketches.groupBy(F.lit(1)).agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"), F.sum("requests").alias("n"))
    found = whole.select("n", F.expr(f"inline(approx_top_k_estimate(sketch, {most}))"))
    share = F.col("count") / F.col("n")
    return found.where(share >= min_share).select(F.col("item").alias("address"), share.alias("share_est"))


def heavy_hitter_addresses(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Addresses holding at least ``min_share`` of all requests, found in one pass from the sketches of all days."""
    return frequent_addresses(address_sketches(tables.service_requests(spark, root)), min_share)


def stratified_borough_sample(
    spark: SparkSession,
    root: str,
    fraction: float = 0.01,
    seed: int = 42,
    fractions: dict[str | None, float] | None = None,
) -> DataFrame:
    """A reproducible Bernoulli sample of distinct requests drawn within each borough stratum.

    Strata are the canonical boroughs (NULL is a stratum of its own); the
    sampled rows carry the request's own borough text and created date.
    Each request is kept when a seeded hash of its key falls below the
    stratum's fraction, so the draw does not depend on partitioning or on
    task retries. ``fractions`` optionally gives a stratum its own rate.
    """
    sr = tables.service_requests(spark, root)
    df = distinct_requests(
        sr, stratum=X.normalized_borough("borough"), borough=F.col("borough"), created_date=F.col("created_date")
    )
    rate = F.lit(fraction)
    if fractions:
        expr = None
        for stratum, f in fractions.items():
            cond = F.col("stratum").isNull() if stratum is None else F.col("stratum") == stratum
            expr = F.when(cond, F.lit(f)) if expr is None else expr.when(cond, F.lit(f))
        rate = expr.otherwise(rate)
    u = F.pmod(F.xxhash64(F.col("unique_key"), F.lit(seed)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return df.where(u < rate).select("unique_key", "borough", "created_date")


# ---------------------------------------------------------------- quality


QUARANTINE_REASONS = ("bad_created", "bad_closed", "closed_before_created", "unknown_borough", "unknown_type")


def quarantine_reasons(requests: DataFrame) -> DataFrame:
    """``requests`` with ``reasons``: the sorted list of validity checks each row fails."""
    created = X.parse_us_timestamp("created_date")
    closed = X.parse_us_timestamp("closed_date")
    borough = X.clean_borough("borough")
    checks = [
        F.when(created.isNull(), F.lit("bad_created")),
        F.when(F.col("closed_date").isNotNull() & closed.isNull(), F.lit("bad_closed")),
        F.when(closed < created, F.lit("closed_before_created")),
        F.when(~F.coalesce(borough.isin(*L.BOROUGHS), F.lit(False)), F.lit("unknown_borough")),
        F.when(~X.is_known_complaint_type("complaint_type"), F.lit("unknown_type")),
    ]
    return requests.withColumn("reasons", F.array_sort(F.array_compact(F.array(*checks))))


def split_quarantine(requests: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Writes rows that pass every check to ``clean_path`` and the others, with reasons, to ``quarantine_path``."""
    checked = quarantine_reasons(requests)
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_path)
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)


def complaint_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Service-request rows failing a validity check, with every reason; clean rows are written apart."""
    sr = tables.service_requests(spark, root)
    base = out or scratch_path(spark, "request-quarantine")
    split_quarantine(sr, f"{base}/clean", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").select("unique_key", "reasons")


# ------------------------------------------------------------ reference SQL
#
# DuckDB statements of what each report returns, written the direct way
# (brute force where that is clearer), used to check the Spark plans.

_US_C = S.us_timestamp("created_date")
_US_D = S.us_timestamp("closed_date")
_NB = S.normalized_borough("borough")
_CAT = S.category("complaint_type", normalize=True)

TYPED_REQUESTS_SQL = f"""
SELECT DISTINCT unique_key, {_US_C} AS created_at, {_US_D} AS closed_at, upper(trim(agency)) AS agency,
       {_CAT} AS complaint_category, {_NB} AS borough, {S.zip5('incident_zip')} AS zip5,
       {S.decimal_number('latitude')} AS latitude, {S.decimal_number('longitude')} AS longitude, status
FROM service_requests
"""

DAILY_BOROUGH_VOLUME_SQL = f"""
WITH r AS (SELECT DISTINCT unique_key, {_US_C} AS c, {_US_D} AS d, {_NB} AS borough FROM service_requests)
SELECT CAST(c AS DATE) AS day, borough, count(*) AS requests,
       count(*) FILTER (WHERE d IS NOT NULL AND d >= c AND CAST(d AS DATE) = CAST(c AS DATE)) AS closed_same_day
FROM r WHERE c IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_CATEGORY_TREND_SQL = f"""
WITH r AS (SELECT DISTINCT unique_key, {_US_C} AS c, {_CAT} AS complaint_category FROM service_requests),
m AS (SELECT CAST(date_trunc('month', c) AS DATE) AS month, complaint_category, count(*) AS requests
      FROM r WHERE c IS NOT NULL GROUP BY 1, 2)
SELECT month, complaint_category, requests, requests / sum(requests) OVER (PARTITION BY month) AS share FROM m
"""

RESOLUTION_PERCENTILES_SQL = f"""
WITH r AS (SELECT DISTINCT unique_key, {_US_C} AS c, {_US_D} AS d, {_NB} AS borough, {_CAT} AS complaint_category
           FROM service_requests),
v AS (SELECT borough, complaint_category, {S.hours_between('c', 'd')} AS h FROM r
      WHERE c IS NOT NULL AND d IS NOT NULL AND d >= c),
o AS (SELECT *, row_number() OVER (PARTITION BY borough, complaint_category ORDER BY h) AS rn,
             count(*) OVER (PARTITION BY borough, complaint_category) AS n FROM v)
SELECT borough, complaint_category, max(n) AS resolved,
       max(h) FILTER (WHERE rn = (n + 1) // 2) AS p50_hours,
       max(h) FILTER (WHERE rn = (9 * n + 9) // 10) AS p90_hours
FROM o GROUP BY borough, complaint_category
"""

RESOLUTION_SLA_BY_BOROUGH_SQL = f"""
WITH r AS (SELECT DISTINCT unique_key, {_US_C} AS c, {_US_D} AS d, {_NB} AS borough, {_CAT} AS complaint_category
           FROM service_requests)
SELECT borough, complaint_category, count(*) AS requests,
""" + ",\n".join(
    f"       avg(CASE WHEN d IS NOT NULL AND d >= c AND {S.seconds_between('c', 'd')} < {n * 86400} THEN 1.0 ELSE 0.0 END) AS within_{n}d"
    for n in (1, 3, 7, 30)
) + """
FROM r WHERE c IS NOT NULL GROUP BY borough, complaint_category
"""

OPEN_BACKLOG_DAILY_SQL = f"""
WITH r AS (SELECT DISTINCT unique_key, {_US_C} AS c, {_US_D} AS d, {_NB} AS borough FROM service_requests),
v AS (SELECT borough, CAST(c AS DATE) AS cd, CASE WHEN d IS NOT NULL AND d >= c THEN CAST(d AS DATE) END AS dd
      FROM r WHERE c IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(cd), max(cd), INTERVAL 1 DAY)) AS DATE) AS day FROM v),
b AS (SELECT borough, min(cd) AS first FROM v GROUP BY borough),
g AS (SELECT days.day, b.borough FROM days JOIN b ON days.day >= b.first)
SELECT g.day, g.borough,
       CAST(count(v.cd) AS BIGINT) AS open
FROM g LEFT JOIN v ON v.borough IS NOT DISTINCT FROM g.borough AND v.cd <= g.day AND (v.dd IS NULL OR v.dd > g.day)
GROUP BY g.day, g.borough
"""

COMPLAINT_SPIKE_ALERT_SQL = f"""
WITH r AS (SELECT DISTINCT unique_key, {_US_C} AS c, {_NB} AS borough FROM service_requests),
d AS (SELECT borough, CAST(c AS DATE) AS day, count(*) AS n FROM r
      WHERE c IS NOT NULL AND borough IS NOT NULL GROUP BY 1, 2),
span AS (SELECT borough, min(day) AS f, max(day) AS l FROM d GROUP BY borough),
grid AS (SELECT borough, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
s AS (SELECT grid.borough, grid.day, CAST(coalesce(d.n, 0) AS BIGINT) AS requests
      FROM grid LEFT JOIN d ON grid.borough = d.borough AND grid.day = d.day),
w AS (SELECT *, count(*) OVER p AS k, avg(requests) OVER p AS baseline_mean,
             stddev_pop(requests) OVER p AS baseline_sd
      FROM s WINDOW p AS (PARTITION BY borough ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, borough, requests, baseline_mean, baseline_sd FROM w
WHERE k = 28 AND requests > baseline_mean + 3 * baseline_sd
"""

WEEKLY_KPI_SNAPSHOT_SQL = f"""
WITH r AS (SELECT DISTINCT unique_key, {_US_C} AS c, {_US_D} AS d, {_NB} AS borough FROM service_requests),
k AS (SELECT DISTINCT unique_key AS key FROM maintenance_problems WHERE unique_key IS NOT NULL)
SELECT CAST(date_trunc('week', c) AS DATE) AS week_start, borough, count(*) AS requests, count(k.key) AS validated,
       count(*) FILTER (WHERE d IS NOT NULL AND d >= c AND {S.seconds_between('c', 'd')} < 604800) AS closed_within_7d
FROM r LEFT JOIN k ON r.unique_key = k.key
WHERE c IS NOT NULL AND borough IS NOT NULL GROUP BY 1, 2
"""

REPEAT_COMPLAINT_BUILDINGS_SQL = f"""
WITH r AS (SELECT DISTINCT unique_key, {S.pad_lot_key('bbl')} AS bbl, {_US_C} AS t FROM service_requests),
v AS (SELECT * FROM r WHERE bbl IS NOT NULL AND t IS NOT NULL),
w AS (SELECT a.bbl, a.t, count(*) AS n
      FROM (SELECT DISTINCT bbl, t FROM v) a JOIN v b ON a.bbl = b.bbl AND b.t >= a.t AND b.t < a.t + INTERVAL 30 DAY
      GROUP BY a.bbl, a.t),
mx AS (SELECT bbl, max(n) AS max_30d FROM w GROUP BY bbl),
ws AS (SELECT w.bbl, min(w.t) AS window_start FROM w JOIN mx ON w.bbl = mx.bbl AND w.n = mx.max_30d GROUP BY w.bbl),
tot AS (SELECT bbl, count(*) AS total FROM v GROUP BY bbl)
SELECT mx.bbl, mx.max_30d, ws.window_start, tot.total
FROM mx JOIN ws ON mx.bbl = ws.bbl JOIN tot ON mx.bbl = tot.bbl WHERE mx.max_30d >= 5
"""

DUPLICATE_REQUEST_CLUSTERS_SQL = f"""
WITH r AS (SELECT DISTINCT unique_key, {S.pad_lot_key('bbl')} AS bbl, {_CAT} AS cat, {_US_C} AS t FROM service_requests),
v AS (SELECT * FROM r WHERE bbl IS NOT NULL AND t IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS new
      FROM v WINDOW w AS (PARTITION BY bbl, cat ORDER BY t, unique_key)),
s AS (SELECT *, sum(new) OVER (PARTITION BY bbl, cat ORDER BY t, unique_key ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT unique_key, min(unique_key) OVER (PARTITION BY bbl, cat, sid) AS incident_key,
       count(*) OVER (PARTITION BY bbl, cat, sid) AS incident_size
FROM s
"""

GEO_GRID_HOTSPOTS_SQL = f"""
WITH r AS (SELECT DISTINCT unique_key, {S.decimal_number('latitude')} AS lat, {S.decimal_number('longitude')} AS lon,
                  {S.pad_lot_key('bbl')} AS bbl FROM service_requests)
SELECT floor(lat * 100) / 100 AS cell_lat, floor(lon * 100) / 100 AS cell_lon, count(*) AS requests,
       count(DISTINCT bbl) AS buildings
FROM r WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
"""

ZIP_BOROUGH_CONFLICTS_SQL = f"""
WITH r AS (SELECT DISTINCT unique_key, {S.zip5('incident_zip')} AS zip5, {_NB} AS borough FROM service_requests)
SELECT zip5, list_sort(list(DISTINCT borough)) AS boroughs, count(*) AS requests
FROM r WHERE zip5 IS NOT NULL AND borough IS NOT NULL GROUP BY zip5 HAVING count(DISTINCT borough) >= 2
"""

_FIVE = ", ".join(f"'{b}'" for b in L.BOROUGHS)
_REASONS = ", ".join(
    [
        f"CASE WHEN {_US_C} IS NULL THEN 'bad_created' END",
        f"CASE WHEN closed_date IS NOT NULL AND {_US_D} IS NULL THEN 'bad_closed' END",
        f"CASE WHEN {_US_D} < {_US_C} THEN 'closed_before_created' END",
        f"CASE WHEN NOT coalesce({S.clean_borough('borough')} IN ({_FIVE}), false) THEN 'unknown_borough' END",
        f"CASE WHEN NOT {S.known_type('complaint_type')} THEN 'unknown_type' END",
    ]
)
COMPLAINT_QUARANTINE_SQL = f"""
SELECT unique_key, reasons FROM (
  SELECT unique_key, list_sort(list_filter([{_REASONS}], lambda x: x IS NOT NULL)) AS reasons FROM service_requests)
WHERE len(reasons) > 0
"""
