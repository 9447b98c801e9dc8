"""The scale-safe operators against brute force on small, deliberately skewed inputs."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tenantwatch.operators.joins import broadcast_if_small, hot_key_salts, skew_safe_left_join
from tenantwatch.operators.ordered import exact_percentiles, sessionize
from tests.conftest import assert_same_rows


def _skewed(spark):
    rnd = random.Random(7)
    # Made-up rows: key "hot" holds about a third of them, some keys are NULL.
    left = [(i, "hot" if i % 3 == 0 else (None if i % 7 == 0 else f"k{rnd.randrange(40)}")) for i in range(600)]
    right = [(f"k{j}", j) for j in range(30)] + [("hot", 100), ("hot", 101), ("k5", 55)]
    return (
        spark.createDataFrame(left, "id long, key string"),
        spark.createDataFrame(right, "rkey string, val long"),
    )


def test_skew_safe_left_join_equals_plain_left_join(spark):
    left, right = _skewed(spark)
    plain = left.join(right, left["key"] == right["rkey"], "left").collect()
    hot = hot_key_salts(left, "key", min_rows=50, rows_per_salt=40)
    assert hot == {"hot": 5}
    salted = skew_safe_left_join(left, right, "key", "rkey", spread_by=["id"], hot=hot)
    assert salted.columns == ["id", "key", "rkey", "val"]
    assert_same_rows([tuple(r) for r in salted.collect()], [tuple(r) for r in plain])
    unsalted = skew_safe_left_join(left, right, "key", "rkey", spread_by=["id"])
    assert_same_rows([tuple(r) for r in unsalted.collect()], [tuple(r) for r in plain])


def test_broadcast_if_small_keeps_rows(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_bytes=5).count() == 10
    assert broadcast_if_small(df, max_bytes=500).count() == 10


def _nearest_rank(values, num, den):
    s = sorted(values)
    return s[(num * len(s) + den - 1) // den - 1]


def test_exact_percentiles_match_nearest_rank(spark):
    rnd = random.Random(3)
    # Made-up values: group "big" is most of the rows, with ties; one group is NULL.
    rows = [("big", float(rnd.randrange(0, 500)) / 7) for _ in range(900)]
    rows += [("small", float(x)) for x in (5, 1, 3)] + [(None, 2.5), (None, 9.0)] + [("one", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"p50": (1, 2), "p90": (9, 10)}, 3.0).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        assert got[g]["p50"] == _nearest_rank(vals, 1, 2)
        assert got[g]["p90"] == _nearest_rank(vals, 9, 10)


def _sessions_brute(rows, gap):
    out = {}
    by_group = {}
    for gid, t, i in rows:
        by_group.setdefault(gid, []).append((t, i))
    for items in by_group.values():
        items.sort()
        session = []
        prev = None
        groups = []
        for t, i in items:
            if prev is not None and (t - prev).total_seconds() <= gap:
                session.append(i)
            else:
                if session:
                    groups.append(session)
                session = [i]
            prev = t
        groups.append(session)
        for s in groups:
            for i in s:
                out[i] = (min(s), len(s))
    return out


def test_sessionize_matches_brute_force_across_chunks(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    # Made-up request times: one group is dense, spanning many chunks with gaps near the limit.
    rows = []
    t = base
    for i in range(400):
        t = t + dt.timedelta(hours=rnd.choice([1, 5, 23, 24, 25, 30]))
        rows.append(("dense", t, i))
    for i in range(400, 460):
        rows.append((f"g{i % 6}", base + dt.timedelta(hours=rnd.randrange(0, 2000)), i))
    rows.append(("dense", rows[10][1], 999))
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz, id long")
    got = {r["id"]: (r["session_key"], r["session_size"]) for r in sessionize(df, ["g"], "t", "id", 86400, chunk_seconds=3 * 86400, hot_session_rows=20).collect()}
    assert got == _sessions_brute(rows, 86400)


def test_epoch_free_of_zone(spark):
    from tenantwatch.operators.ordered import epoch_micros

    df = spark.createDataFrame([("1970-01-02T00:00:00",)], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    assert df.select(epoch_micros(F.col("t"))).first()[0] == 86_400 * 1_000_000
    assert math.isclose(86400.0, 86_400)


def test_thirty_day_window_counts_at_exact_boundaries(spark, scratch):
    import os

    from tenantwatch import tables
    from tenantwatch.plans import requests as R

    base = dt.datetime(2024, 1, 1, 8, 0, 0)
    # Made-up requests: lot A has events exactly 30 days apart and a burst; lot B is dense and crosses chunks.
    times = {
        "0000000001": [base, base + dt.timedelta(days=30), base + dt.timedelta(days=30), base + dt.timedelta(days=29, hours=23)]
        + [base + dt.timedelta(days=45, minutes=i) for i in range(5)],
        "0000000002": [base + dt.timedelta(hours=13 * i) for i in range(120)],
    }
    rows = []
    key = 1
    for bbl, ts in times.items():
        for t in ts:
            rows.append((key, t.strftime("%m/%d/%Y %I:%M:%S %p"), None, bbl))
            key += 1
    root = os.path.join(scratch, "t")
    spark.createDataFrame(rows, "unique_key long, created_date string, closed_date string, bbl string").write.parquet(
        tables.table_path(root, "service_requests")
    )
    got = {r["bbl"]: (r["max_30d"], r["window_start"], r["total"]) for r in R.repeat_complaint_buildings(spark, root).collect()}
    for bbl, ts in times.items():
        counts = [(sum(1 for u in ts if t <= u < t + dt.timedelta(days=30)), t) for t in ts]
        best = max(c for c, _ in counts)
        start = min(t for c, t in counts if c == best)
        assert got[bbl] == (best, start, len(ts))
