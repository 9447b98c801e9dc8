"""The tax lot nearest to each request's coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.functions import expressions as X
from tenantwatch.operators.joins import broadcast_if_small
from tenantwatch.plans.requests import distinct_requests
from tenantwatch.session import MEASURED_BROADCASTS, materialize, settings

EARTH_RADIUS = 6_371_000.0
COARSEST = 64.0  # degrees; each level's cells are half as wide as those before
LEVELS = 19
LOTS_PER_CELL = 4  # the grid gets no finer once cells hold so few on average
FIRST_CELLS = 64  # the search starts at the finest level with at most so many cells of lots
AXES = ("x", "y", "z")


def _on_sphere(lat: Column, lon: Column) -> dict[str, Column]:
    """The point on a sphere of radius 1. Straight distances between such points order like those along the surface."""
    a, b = F.radians(lat), F.radians(lon)
    return {"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)}


def _cell(level: int, side: str) -> list[Column]:
    width = COARSEST / 2**level
    return [F.floor(F.col(c) / width).alias(f"{side}_{c}") for c in ("lat", "lon")]


def _boxes(places: DataFrame, level: int, side: str) -> DataFrame:
    """The cells of ``places`` (lat, lon) with the smallest box around the points in each."""
    box = [f(a).alias(f"{side}_{name}_{a}") for a in AXES for name, f in (("min", F.min), ("max", F.max))]
    return places.withColumns(_on_sphere(F.col("lat"), F.col("lon"))).groupBy(*_cell(level, side)).agg(*box)


def _coarser(boxes: DataFrame, steps: int, side: str) -> DataFrame:
    """The boxes of cells ``steps`` levels up, each with the cell that holds it one level higher."""
    cell = [F.shiftright(f"{side}_{c}", steps).alias(f"{side}_{c}") for c in ("lat", "lon")]
    box = [f(f"{side}_{name}_{a}").alias(f"{side}_{name}_{a}") for a in AXES for name, f in (("min", F.min), ("max", F.max))]
    return boxes.groupBy(*cell).agg(*box).withColumns({f"{side}_above_{c}": F.shiftright(f"{side}_{c}", 1) for c in ("lat", "lon")})


def distance_metres(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half = [F.pow(F.sin(F.radians(a - b) / 2), 2) for a, b in ((lat, other_lat), (lon, other_lon))]
    h = half[0] + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half[1]
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def nearest_lots(points: DataFrame, lots: DataFrame) -> DataFrame:
    """lat, lon, nearest_bbl and metres of each point of ``points`` (distinct lat, lon); ``lots`` has bbl, lat, lon.

    Points and lots lie in a grid of nested cells. The search is for all points
    of a cell at once: it starts with a few coarse cells and goes down level by
    level. A cell of lots stays only while it may be nearer to some of the
    points than the farthest corner of another one, which surely holds a lot.
    So no nearer lot is ever left out, a point far from all lots costs about as
    much as one among them, and each point is only measured against the lots of
    a few small cells. Of equally near lots, that with the smallest bbl is taken.
    """
    lots = materialize(lots.groupBy("lat", "lon").agg(F.min("bbl").alias("bbl")), "lot-places")
    sizes = lots.agg(F.count(F.lit(1)), *(F.approx_count_distinct(F.struct(*_cell(k, "lot"))) for k in range(LEVELS))).first()
    finest = next((k for k in range(LEVELS) if sizes[0] <= LOTS_PER_CELL * sizes[k + 1]), LEVELS - 1)
    first = max((k for k in range(finest + 1) if sizes[k + 1] <= FIRST_CELLS), default=0)
    seekers = materialize(_boxes(points, finest, "point"), "point-cells")
    holders = materialize(_boxes(lots, finest, "lot"), "lot-cells")
    own, other = (["point_lat", "point_lon"], ["lot_lat", "lot_lon"])
    near = None
    for level in range(first, finest + 1):
        sought, held = _coarser(seekers, finest - level, "point"), _coarser(holders, finest - level, "lot")
        if near is None:
            met = sought.withColumns({"root": F.lit(0), "sure": F.lit(float("inf"))}).join(held.withColumn("root", F.lit(0)), "root")
        else:
            above = near.withColumnsRenamed({c: c.replace("_", "_above_") for c in own + other})
            met = above.join(sought, ["point_above_lat", "point_above_lon"]).join(held, ["lot_above_lat", "lot_above_lon"])
        low, high = ({a: (F.col(f"point_{name}_{a}"), F.col(f"lot_{name}_{a}")) for a in AXES} for name in ("min", "max"))
        gap = [F.greatest(low[a][1] - high[a][0], low[a][0] - high[a][1], F.lit(0.0)) for a in AXES]
        reach = [F.greatest(high[a][1] - low[a][0], high[a][0] - low[a][1]) for a in AXES]
        least, most = (sum((d * d for d in side), F.lit(0.0)) for side in (gap, reach))
        may_be_nearest = "least <= sure * (1 + 1e-9) + 1e-18"  # the slack is for rounding
        met = met.select(*own, *other, "sure", least.alias("least"), most.alias("most")).where(may_be_nearest)
        met = met.withColumn("sure", F.min("most").over(Window.partitionBy(*own))).where(may_be_nearest)
        near = materialize(met.select(*own, *other, "sure"), "near-cells")
    held = near.drop("sure").join(lots.select("*", *_cell(finest, "lot")), other)
    held = held.groupBy(*own).agg(F.collect_list(F.struct("lat", "lon", "bbl")).alias("lots"))

    def measured(lot: Column) -> Column:
        return F.struct(distance_metres(F.col("lat"), F.col("lon"), lot["lat"], lot["lon"]).alias("metres"), lot["bbl"].alias("bbl"))

    best = points.select("lat", "lon", *_cell(finest, "point")).join(held, own).select("lat", "lon", F.array_min(F.transform("lots", measured)).alias("best"))
    return best.select("lat", "lon", F.col("best.bbl").alias("nearest_bbl"), F.col("best.metres").alias("metres"))


def request_nearest_lot(spark: SparkSession, root: str) -> DataFrame:
    """Each request with coordinates, its nearest lot, and whether that is the lot it names."""

    def located(rows: DataFrame) -> DataFrame:
        return rows.where("lat IS NOT NULL AND lon IS NOT NULL")

    place = {"lat": X.decimal_number("latitude"), "lon": X.decimal_number("longitude")}
    requests = materialize(located(distinct_requests(tables.service_requests(spark, root), bbl=X.pad_lot_key("bbl"), **place)), "located-requests")
    lots = located(tables.tax_lots(spark, root).select(X.pad_lot_key("bbl").alias("bbl"), *(value.alias(name) for name, value in place.items())))
    with settings(spark, MEASURED_BROADCASTS):
        points = materialize(requests.select("lat", "lon").distinct(), "request-places")  # a building is searched once, however many requests it has
        found = broadcast_if_small(nearest_lots(points, lots))
    return requests.join(found, ["lat", "lon"]).select(
        "unique_key", "nearest_bbl", F.round("metres").cast("long").alias("distance_m"), (F.col("bbl") == F.col("nearest_bbl")).alias("same_lot")
    )
