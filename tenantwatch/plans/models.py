"""Models that learn from the requests of earlier years: will a request be confirmed, and how long will it take?"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.functions import lookups as L

TRAITS = ("complaint_category", "borough", "channel", "month", "part_of_day")
HELD_OUT_FROM = dt.date(2023, 7, 1)  # later requests of the history are kept for judging the models


def with_traits(history: DataFrame) -> DataFrame:
    """What is known of a request when it comes in, as a few text values each."""
    created = F.col("created_date")
    return history.withColumns(
        {
            "complaint_category": X.categorize_complaint("complaint_type", normalize=True),
            "borough": F.coalesce(X.normalized_borough("borough"), F.lit(L.UNKNOWN)),
            "channel": F.coalesce("open_data_channel_type", F.lit("UNKNOWN")),
            "month": F.month(created).cast("string"),
            "part_of_day": F.floor(F.hour(created) / 6).cast("string"),
        }
    )


def _encoders() -> list:
    codes = [f"{t}_code" for t in TRAITS]
    vectors = [f"{t}_vector" for t in TRAITS]
    index = StringIndexer(inputCols=list(TRAITS), outputCols=codes, handleInvalid="keep")
    return [index, OneHotEncoder(inputCols=codes, outputCols=vectors, handleInvalid="keep"), VectorAssembler(inputCols=vectors, outputCol="features")]


def fit_confirmation(history: DataFrame) -> PipelineModel:
    """A logistic regression on the traits of requests with a known ``validation``.

    Requests with equal traits and outcome are one weighted row, so training
    takes no longer on a longer history.
    """
    rows = with_traits(history).groupBy(*TRAITS, F.col("validation").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return Pipeline(stages=[*_encoders(), LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50)]).fit(rows)


def fit_resolution_time(history: DataFrame) -> PipelineModel:
    """A survival regression of the days until a request is closed.

    A request that is still open counts as taking longer than the days from its
    creation to the last creation in ``history``. Requests closed
    before they were created are left out.
    """
    last = history.agg(F.max("created_date")).first()[0]
    end = F.coalesce("closed_date", F.lit(last).cast("timestamp_ntz"))
    days = (X.seconds_between("created_date", end) / 86400).alias("label")
    rows = with_traits(history).select(*TRAITS, days, F.col("closed_date").isNotNull().cast("double").alias("censor")).where("label > 0")
    return Pipeline(stages=[*_encoders(), AFTSurvivalRegression(quantileProbabilities=[0.5], quantilesCol="quantiles")]).fit(rows)


def _split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    history = tables.read_table(spark, root, "request_history")
    recent = F.col("created_date") >= F.lit(HELD_OUT_FROM)
    return history.where(~recent), history.where(recent)


def validation_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Each held-out request with the probability that the housing department confirms it, and whether it did."""
    earlier, later = _split(spark, root)
    probability = vector_to_array("probability")[1].alias("probability")
    return fit_confirmation(earlier).transform(with_traits(later)).select("unique_key", probability, F.col("validation").alias("confirmed"))


def resolution_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Each held-out request with the days by which it is as likely closed as not, and the days it took; null while open."""
    earlier, later = _split(spark, root)
    took = (X.seconds_between("created_date", "closed_date") / 86400).alias("days")
    found = fit_resolution_time(earlier).transform(with_traits(later))
    return found.select("unique_key", vector_to_array("quantiles")[0].alias("expected_days"), took)
