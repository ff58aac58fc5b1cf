"""What stands behind the change in trips from one month to the next."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.plans.trips import trips_table

PARTS = ["start_station_id", "usertype", "gender"]


def trip_change_drivers_from(trips: DataFrame, min_share: Decimal | str = "0.01") -> DataFrame:
    """Stations, user types, genders and combinations of them whose trips changed most from month to month.

    A row tells how many trips a combination had in a month and in the calendar month before, if the
    change is at least ``min_share`` of all trips of the month before.  ``set_columns`` names the columns that the
    combination sets; a missing value there is a value like any other.

    Trips are counted once by month and all three columns, so everything after that works on counts.
    """
    month = F.trunc("starttime", "month")
    counts = trips.groupBy(month.alias("month"), *PARTS).agg(F.count("*").alias("n"))
    later = F.add_months("month", 1)
    both = counts.select("month", *PARTS, F.col("n").alias("now"), F.lit(0).alias("before")).union(
        counts.select(later, *PARTS, F.lit(0), "n"))
    # One set of rows for all trips of a month, and one for each choice of columns.
    sets = [["month"]] + [["month", *(p for i, p in enumerate(PARTS) if 1 << i & choice)] for choice in range(1, 8)]
    grouped = both.groupingSets([[F.col(c) for c in s] for s in sets], "month", *PARTS).agg(
        F.sum("now").alias("num_trips"), F.sum("before").alias("previous_trips"),
        F.concat_ws(",", *[F.when(F.grouping(p) == 0, p) for p in PARTS]).alias("set_columns"))
    totals = grouped.where("set_columns = '' AND num_trips > 0 AND previous_trips > 0").select(
        F.col("month").alias("total_month"), F.col("previous_trips").alias("total"))
    change = F.col("num_trips") - F.col("previous_trips")
    least = F.lit(Decimal(min_share)) * F.col("total")
    return grouped.where("set_columns <> ''").join(totals, F.col("month") == F.col("total_month")).where(
        (change != 0) & (F.abs(change) >= least)).select(
        "month", "set_columns", *PARTS, "num_trips", "previous_trips", change.alias("change"),
        (change / F.col("total")).alias("effect"))


def trip_change_drivers(spark: SparkSession, source: str) -> DataFrame:
    return trip_change_drivers_from(trips_table(spark, source, ["starttime", *PARTS]))


TRIP_CHANGE_DRIVERS_SQL = """
WITH t AS (SELECT CAST(date_trunc('month', starttime) AS DATE) AS month, start_station_id, usertype, gender FROM trips),
totals AS (SELECT month, count(*) AS total FROM t GROUP BY month),
g AS (
  SELECT t.month, start_station_id, usertype, gender, count(*) AS n,
         concat_ws(',', CASE WHEN grouping(start_station_id) = 0 THEN 'start_station_id' END,
                   CASE WHEN grouping(usertype) = 0 THEN 'usertype' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END) AS set_columns
  FROM t GROUP BY GROUPING SETS ((month, start_station_id), (month, usertype), (month, gender), (month, start_station_id, usertype),
    (month, start_station_id, gender), (month, usertype, gender), (month, start_station_id, usertype, gender))),
pairs AS (SELECT now.month, before.month AS previous, before.total
          FROM totals now JOIN totals before ON before.month = now.month - INTERVAL 1 MONTH),
sides AS (
  SELECT p.month, p.total, set_columns, start_station_id, usertype, gender,
         sum(CASE WHEN g.month = p.month THEN n ELSE 0 END) AS num_trips, sum(CASE WHEN g.month = p.previous THEN n ELSE 0 END) AS previous_trips
  FROM pairs p JOIN g ON g.month IN (p.month, p.previous) GROUP BY ALL)
SELECT month, set_columns, start_station_id, usertype, gender, num_trips, previous_trips,
       num_trips - previous_trips AS change, (num_trips - previous_trips) / total AS effect
FROM sides WHERE num_trips <> previous_trips AND 100 * abs(num_trips - previous_trips) >= total
"""
