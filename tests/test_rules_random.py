"""The lenient integer and strict timestamp rules against plain-Python models on random text."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tenantwatch.functions import expressions as X


def _lenient_model(text):
    if text is None:
        return None
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+([.][0-9]*)?", t):
        v = int(re.match(r"[+-]?[0-9]+", t).group(0))
        return v if -(2**31) <= v < 2**31 else None
    if re.fullmatch(r"[+-]?[.][0-9]+", t):
        return 0
    return None


def _timestamp_model(text):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]", text):
        return None
    try:
        return dt.datetime.strptime(text.upper(), "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


def test_lenient_int_matches_model(spark):
    rnd = random.Random(5)
    alphabet = "0123456789+-. ,eA"
    # Made-up number-like strings: signs, dots, spaces, commas, exponents and letters in any order.
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 9))) for _ in range(3000)]
    values += [str(rnd.randrange(-(2**33), 2**33)) for _ in range(300)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(X.lenient_int("v")).collect()]
    assert got == [_lenient_model(v) for v in values]


def test_strict_timestamp_matches_model(spark):
    rnd = random.Random(9)
    values = []
    for _ in range(3000):
        m, d, y = rnd.randrange(0, 14), rnd.randrange(0, 33), rnd.choice([1999, 2024, 2023, 2100])
        h, mi, s = rnd.randrange(0, 14), rnd.randrange(0, 62), rnd.randrange(0, 62)
        ampm = rnd.choice(["AM", "PM", "am", "Pm", "XM"])
        text = f"{m:02d}/{d:02d}/{y:04d} {h:02d}:{mi:02d}:{s:02d} {ampm}"
        if rnd.random() < 0.1:
            text = text.replace("/", "-", 1)
        if rnd.random() < 0.1:
            text = " " + text
        values.append(text)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(X.parse_us_timestamp(F.col("v"))).collect()]
    assert got == [_timestamp_model(v) for v in values]
