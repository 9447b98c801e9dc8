"""Reports that look ahead or sum up: expected request volume, outcomes of closed requests, and a living index per borough."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.plans.layers import DEFAULT_AS_OF

# Outcomes of closing notes with the phrases that show them; the first outcome that matches counts.
OUTCOME_PHRASES = {
    "duplicate": ("duplicate of",),
    "violation issued": tuple(
        rf"(?<!\b(?:no|not|never) (?:\w{{1,15}} )?){phrase}"  # "no violations were issued", "has not yet issued a violation"
        for phrase in ("issued a violation", "violation was issued", "violations were issued", "issued violations")
    ),
    "no access": ("not able to gain access", "unable to gain access", "could not gain access", "no access"),
    "not observed": ("did not observe", "not observed", "did not find a violation", r"\bno (\w+ )?violation", r"violations? (was|were) not issued", "not (yet )?issued? (a )?violation"),
    "corrected": ("condition was corrected", "conditions were corrected", "condition was resolved", "conditions were resolved"),
    "referred": ("referred to",),
}


def daily_volume(requests: DataFrame) -> DataFrame:
    """Distinct requests per borough name and created day: borough, day, requests."""
    return (
        requests.select(
            "unique_key",
            X.normalized_borough("borough").alias("borough"),
            X.parse_us_timestamp("created_date").cast("date").alias("day"),
        )
        .where("borough IS NOT NULL AND day IS NOT NULL")
        .groupBy("borough", "day")
        .agg(F.countDistinct("unique_key").alias("requests"))
    )


def forecast_volume(daily: DataFrame, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """Expected requests of each borough on each of the ``horizon`` days after the last day of ``daily``.

    A day is expected to be like the mean of the same weekday over the last
    ``weeks`` weeks (fewer if the history is shorter); days without requests
    count as zero. No history gives no rows.
    """
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span["last"] is None:
        return daily.select("borough", "day", F.col("requests").cast("double").alias("expected_requests"))
    weeks = max(1, min(weeks, ((span["last"] - span["first"]).days + 1) // 7))
    recent = daily.where(F.col("day") > F.lit(span["last"] - dt.timedelta(days=7 * weeks)))
    weekday = recent.groupBy("borough", F.weekday("day").alias("weekday")).agg((F.sum("requests") / weeks).alias("mean"))
    ahead = F.sequence(F.lit(span["last"] + dt.timedelta(days=1)), F.lit(span["last"] + dt.timedelta(days=horizon)))
    days = daily.select("borough").distinct().select("borough", F.explode(ahead).alias("day")).withColumn("weekday", F.weekday("day"))
    return days.join(weekday, ["borough", "weekday"], "left").select(
        "borough", "day", F.coalesce("mean", F.lit(0.0)).alias("expected_requests")
    )


def complaint_volume_forecast(spark: SparkSession, root: str, horizon: int = 28) -> DataFrame:
    """Expected daily service requests per borough for the coming four weeks."""
    return forecast_volume(daily_volume(tables.service_requests(spark, root)), horizon)


def outcome_class(note: str) -> Column:
    """The outcome a closing note speaks of; ``other`` without a known phrase, ``no note`` for null or blank text."""
    text = F.lower(F.regexp_replace(note, r"\s+", " "))
    found = F.when(F.coalesce(F.trim(text), F.lit("")) == "", F.lit("no note"))
    for outcome, phrases in OUTCOME_PHRASES.items():
        found = found.when(text.rlike("|".join(phrases)), F.lit(outcome))
    return found.otherwise(F.lit("other"))


def resolution_outcome_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every request row with the outcome that its closing note speaks of."""
    requests = tables.service_requests(spark, root)
    return requests.select("unique_key", "status", outcome_class("resolution_description").alias("outcome"))


def living_index(requests: DataFrame, lots: DataFrame, affordable: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """A score from 0 to 100 per borough; more is better.

    score = 100 * ((1 - c / max c) + (1 - a / max a) + h / max h) / 3, where c is
    distinct requests per 1000 homes, a the mean building age in years and h affordable
    homes per 1000 homes. Maxima are over the boroughs. Construction years
    below 1600 are placeholders and give no age. A borough without homes or
    ages has no score.
    """
    borough = X.normalized_borough("borough").alias("borough")
    c = requests.select("unique_key", borough).groupBy("borough").agg(F.countDistinct("unique_key").alias("requests"))
    age = X.building_age(X.lenient_int("yearbuilt"), as_of, min_year=1600)
    a = lots.select(borough, X.lenient_int("unitsres").alias("homes"), age.alias("age")).groupBy("borough")
    a = a.agg(F.sum("homes").alias("homes"), F.avg("age").alias("avg_building_age"))
    h = affordable.select(borough, X.lenient_int("total_units").alias("units")).groupBy("borough").agg(F.sum("units").alias("affordable"))
    per_home = a.where("borough IS NOT NULL").join(c, "borough", "left").join(h, "borough", "left").select(
        "borough",
        F.try_divide(1000.0 * F.coalesce("requests", F.lit(0)), "homes").alias("requests_per_1000_homes"),
        "avg_building_age",
        F.try_divide(1000.0 * F.coalesce("affordable", F.lit(0)), "homes").alias("affordable_per_1000_homes"),
    )
    most = per_home.agg(*(F.max(m).alias(f"_{m}") for m in per_home.columns[1:]))  # one row

    def share(measure: str) -> Column:
        return F.when(F.col(f"_{measure}") == 0, F.lit(0.0)).otherwise(F.col(measure) / F.col(f"_{measure}"))

    score = (2 - share("requests_per_1000_homes") - share("avg_building_age") + share("affordable_per_1000_homes")) * 100 / 3
    return per_home.join(F.broadcast(most)).select(*per_home.columns, score.alias("score"))


def affordable_living_index(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Complaints, building age and affordable supply of each borough combined into one score."""
    return living_index(
        tables.service_requests(spark, root), tables.tax_lots(spark, root), tables.affordable_buildings(spark, root), as_of
    )


def forecast_months(history: DataFrame, start: dt.date, months: int = 6) -> DataFrame:
    """Expected requests per month, borough and complaint category for the ``months`` from ``start`` (the first day of a month).

    A month is expected to be like the mean of the same month in the earlier
    years of ``history``; most complaints follow the seasons. Only requests created before ``start``
    count, and each pair of borough and category that they name gets all months. A month that
    no earlier year covers takes the mean of all months. One aggregate over the history does it.
    """
    created = F.col("created_date")
    past = history.where(created < F.lit(start)).select(
        created.alias("created"), X.normalized_borough("borough").alias("borough"), X.categorize_complaint("complaint_type", normalize=True).alias("complaint_category")
    )
    first = past.agg(F.min("created")).first()[0] or start
    covered = (start.year - first.year) * 12 + start.month - first.month  # months, the first one included

    def expected(ahead: int) -> tuple[dt.date, Column]:
        month = start.month + ahead - 1
        target = dt.date(start.year + month // 12, month % 12 + 1, 1)
        years = sum(1 for back in range(12 - ahead % 12, covered + 1, 12))
        same = F.count_if(F.month("created") == target.month) / max(years, 1)
        return target, same if years else F.count(F.lit(1)) / max(covered, 1)

    rows = [F.struct(F.lit(day).alias("month"), value.cast("double").alias("requests")) for day, value in map(expected, range(months))]
    found = past.groupBy("borough", "complaint_category").agg(F.array(*rows).alias("ahead"))
    return found.select("borough", "complaint_category", F.inline("ahead")).select("month", "borough", "complaint_category", "requests")


def complaint_type_forecast(spark: SparkSession, root: str, start: dt.date = dt.date(2023, 7, 1)) -> DataFrame:
    """Half a year of monthly requests per borough and category, to plan inspections before the heating season."""
    return forecast_months(tables.read_table(spark, root, "request_history"), start)
