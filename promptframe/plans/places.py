"""Stations that stand close together, joined into places.

Positions become points in space, which are dealt into cubes so small that all stations of a
cube are near each other.  Only cubes next to each other are compared, and what is linked in
the end are cubes, not stations.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.operators.components import components
from promptframe.plans.stations import station_directory
from promptframe.session import table_location

EARTH_RADIUS = 6_371_000.0
#: Half of the steps to cubes that can hold a near point; the other half leads back.
STEPS = [step for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)]
CUBE = ("i", "j", "k")


def near_cubes(stations: DataFrame, max_metres: float) -> tuple[DataFrame, DataFrame]:
    """The ``cube`` of each station with a position, named by its smallest station id, and links between near cubes."""
    # Distances along the sphere and straight through it grow together.
    reach = 2 * EARTH_RADIUS * math.sin(min(max_metres / EARTH_RADIUS, math.pi) / 2)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = stations.where("latitude is not null and longitude is not null").select(
        "station_id", (EARTH_RADIUS * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_RADIUS * F.sin(lat)).alias("z"))
    side = reach / math.sqrt(3)
    dealt = points.select("*", *[F.floor(F.col(c) / side).alias(n) for c, n in zip("xyz", CUBE)])
    cubes = dealt.groupBy(*CUBE).agg(F.min("station_id").alias("cube"))
    members = dealt.join(cubes, list(CUBE))
    spots = members.select(*CUBE, "cube", "x", "y", "z").distinct()
    steps = F.array(*[F.struct(*[F.lit(s).alias(f"d{n}") for s, n in zip(step, CUBE)]) for step in STEPS])
    visits = spots.select("cube", "x", "y", "z", *CUBE, F.inline(steps)).select(
        F.col("cube").alias("a"), *[F.col(c).alias(f"{c}_a") for c in "xyz"],
        *[(F.col(n) + F.col(f"d{n}")).alias(n) for n in CUBE])
    apart = sum((F.col(c) - F.col(f"{c}_a")) ** 2 for c in "xyz")
    links = visits.join(spots, list(CUBE)).where(apart <= reach ** 2).select("a", F.col("cube").alias("b")).distinct()
    return members.select("station_id", "cube"), links


def places_of(stations: DataFrame, max_metres: float = 150) -> DataFrame:
    """Each station of a directory with its place: all stations linked by steps of at most ``max_metres``.

    A place has the smallest id of its stations, the name of the one with most departures (the
    smallest id among equals) and the sums of their departures and arrivals.  A station without a
    position is a place of its own.  An empty directory gives an empty result.
    """
    if not max_metres > 0:
        raise ValueError("max_metres must be above zero")
    cubes, links = near_cubes(stations, max_metres)
    roots = components(links).withColumnRenamed("node", "cube")
    placed = stations.join(cubes.join(roots, "cube", "left"), "station_id", "left").select(
        "station_id", F.coalesce("root", "cube", "station_id").alias("place_id"),
        "station_name", "num_starts", "num_ends")
    busiest = F.min(F.struct((-F.col("num_starts")).alias("rank"), "station_id", "station_name"))
    places = placed.groupBy("place_id").agg(
        busiest["station_name"].alias("place_name"), F.count("*").alias("num_stations"),
        F.sum("num_starts").alias("num_starts"), F.sum("num_ends").alias("num_ends"))
    return placed.select("station_id", "place_id").join(places, "place_id").select(
        "station_id", "place_id", "place_name", "num_stations", "num_starts", "num_ends")


def station_places(spark: SparkSession, source: str, max_metres: float = 150) -> DataFrame:
    """The place of every station in the trip feed, so that a busy corner counts as one in reports."""
    return places_of(station_directory(spark, source, table_location(spark, "station_places", scope=source)), max_metres)
