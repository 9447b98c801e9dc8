"""Models on requests that came after those they learned from, and the status at inspection against plain Python."""

from __future__ import annotations

import json
import math
from statistics import fmean, median

import pytest
from tenantwatch.plans import models
from tests.conftest import data_dir


def test_confirmation_beats_the_base_rate(spark):
    root = data_dir("sf0.1")
    rate = models._split(spark, root)[0].selectExpr("avg(validation)").first()[0]
    rows = models.validation_classifier(spark, root).collect()

    def loss(chances):
        return -fmean(math.log(p if r["confirmed"] else 1 - p) for p, r in zip(chances, rows))

    assert loss([r["probability"] for r in rows]) < 0.97 * loss([rate] * len(rows))


def test_resolution_time_beats_one_time_for_all(spark):
    root = data_dir("sf0.1")
    known = models._split(spark, root)[0].where("closed_date > created_date").selectExpr("unix_micros(timestamp(closed_date)) - unix_micros(timestamp(created_date))")
    usual = median(r[0] for r in known.collect()) / 86400e6
    rows = [r for r in models.resolution_time_model(spark, root).collect() if r["days"] and r["days"] > 0]
    error, base = (fmean(abs(math.log(r["days"] / guess(r))) for r in rows) for guess in (lambda r: r["expected_days"], lambda r: usual))
    assert error < base
