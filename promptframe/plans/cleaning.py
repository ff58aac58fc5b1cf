"""The cleaned trips table that reports can share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.text import strip
from promptframe.plans.stations import STATION_DIRECTORY_SQL, station_directory
from promptframe.plans.trips import TRIP_COLUMNS, trips_table
from promptframe.session import table_location
from promptframe.sources.tables import write_table

#: Seconds that a usable trip lasts at least and at most.
SHORTEST, LONGEST = 60, 86_400
FIRST_BIRTH_YEAR = 1900

TRIP_CLEAN_JOB_SQL = f"""
WITH d AS ({STATION_DIRECTORY_SQL})
SELECT tripduration, starttime, stoptime, start_station_id, s.station_name AS start_station_name,
       s.latitude AS start_station_latitude, s.longitude AS start_station_longitude, end_station_id,
       e.station_name AS end_station_name, e.latitude AS end_station_latitude, e.longitude AS end_station_longitude, bikeid,
       nullif(regexp_replace(usertype, '^\\s+|\\s+$', '', 'g'), '') AS usertype,
       CASE WHEN birth_year >= 1900 THEN birth_year END AS birth_year,
       nullif(lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')), '') AS gender,
       nullif(regexp_replace(customer_plan, '^\\s+|\\s+$', '', 'g'), '') AS customer_plan, ingested_at
FROM (SELECT DISTINCT * FROM trips) t JOIN d s ON s.station_id = start_station_id JOIN d e ON e.station_id = end_station_id
WHERE tripduration BETWEEN 60 AND 86400
"""


def unusable() -> Column:
    """The first reason why a trip can't be used in reports, NULL if it can."""
    seconds = F.col("tripduration")
    return (F.when(F.col("start_station_id").isNull(), "no_start_station")
            .when(F.col("end_station_id").isNull(), "no_end_station")
            .when(seconds.isNull(), "no_duration")
            .when(seconds < SHORTEST, "short_trip")
            .when(seconds > LONGEST, "long_trip"))


def clean_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct usable trips with their stations as the directory has them, and tidy rider fields.

    Trips that become equal only by this are all kept.
    """
    known = trips.where(unusable().isNull()).distinct()
    for side in ("start", "end"):
        agreed = stations.select(F.col("station_id").alias(f"{side}_station_id"), *[
            F.col(c).alias(f"agreed_{side}_{c}") for c in ("station_name", "latitude", "longitude")])
        known = known.join(agreed, f"{side}_station_id", "left")
    tidy = {f"{side}_station_{c.removeprefix('station_')}": F.col(f"agreed_{side}_{c}")
            for side in ("start", "end") for c in ("station_name", "latitude", "longitude")}
    tidy |= {c: F.nullif(strip(F.col(c)), F.lit("")) for c in ("usertype", "customer_plan")}
    tidy["gender"] = F.nullif(F.lower(strip(F.col("gender"))), F.lit(""))
    tidy["birth_year"] = F.when(F.col("birth_year") >= FIRST_BIRTH_YEAR, F.col("birth_year"))
    return known.select(*[tidy.get(c, F.col(c)).alias(c) for c in trips.columns])


def trip_clean_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write the tables ``trips_clean`` and ``trips_set_aside``, overwriting, and return the first.

    Unusable trips are set aside as they are, each once, with a ``reason``.
    """
    folder = output or table_location(spark, "trip_clean_job", scope=source)
    trips = trips_table(spark, source, TRIP_COLUMNS)
    aside = trips.where(unusable().isNotNull()).distinct().withColumn("reason", unusable())
    write_table(aside, folder + "/trips_set_aside")
    return write_table(clean_trips(trips, station_directory(spark, source, folder + "/stations")), folder + "/trips_clean")
