"""Jobs about stations: an agreed directory, bikes needed overnight, and expected departures.

A trip touches two stations, so each row is unfolded into its start and its end in
one scan.  All counts combine in the tasks before the shuffle, so the busiest station
never reaches one task as raw rows.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptframe.functions.text import strip
from promptframe.operators.fingerprints import exact_fingerprint
from promptframe.plans.trips import TRIP_COLUMNS, dedup_rows, trips_table
from promptframe.session import materialize, table_location
from promptframe.sources.tables import write_table

# --- station_directory ------------------------------------------------------

STATION_DIRECTORY_SQL = """
WITH m AS (
  SELECT start_station_id AS station_id, start_station_name AS name, start_station_latitude AS lat,
         start_station_longitude AS lon, starttime AS seen, 1 AS starts FROM trips
  UNION ALL
  SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude,
         coalesce(stoptime, starttime), 0 FROM trips),
k AS (SELECT station_id, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name, lat, lon, seen, starts
      FROM m WHERE station_id IS NOT NULL),
names AS (SELECT station_id, name, row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, name) AS place
          FROM k WHERE name <> '' GROUP BY station_id, name),
spots AS (SELECT station_id, lat, lon, row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, lat, lon) AS place
          FROM k WHERE lat <> 0 AND lon <> 0 AND NOT isnan(lat) AND NOT isnan(lon) GROUP BY station_id, lat, lon),
totals AS (SELECT station_id, min(seen) AS first_seen, max(seen) AS last_seen,
                  sum(starts)::BIGINT AS num_starts, sum(1 - starts)::BIGINT AS num_ends FROM k GROUP BY station_id)
SELECT t.station_id, n.name AS station_name, s.lat AS latitude, s.lon AS longitude,
       first_seen, last_seen, num_starts, num_ends
FROM totals t LEFT JOIN names n ON n.station_id = t.station_id AND n.place = 1
LEFT JOIN spots s ON s.station_id = t.station_id AND s.place = 1
"""


def _side(side: str, seen: Column, is_start: bool) -> Column:
    return F.struct(
        F.col(f"{side}_station_id").alias("station_id"), strip(F.col(f"{side}_station_name")).alias("name"),
        F.col(f"{side}_station_latitude").alias("latitude"), F.col(f"{side}_station_longitude").alias("longitude"),
        seen.alias("seen"), F.lit(is_start).alias("is_start"))


def station_directory_from(trips: DataFrame) -> DataFrame:
    """One row per station id: its most frequent name and coordinate pair, when it was seen, and how often.

    Mentions are first counted per spelling and position.  Each count is then listed once
    for the name and once for the position, so a single further aggregate finds both winners.
    """
    mentions = trips.select(F.inline(F.array(
        _side("start", F.col("starttime"), True),
        _side("end", F.coalesce("stoptime", "starttime"), False)))).where(F.col("station_id").isNotNull())
    spellings = mentions.groupBy("station_id", "name", "latitude", "longitude").agg(
        F.count_if("is_start").alias("starts"), F.count_if(~F.col("is_start")).alias("ends"),
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    nothing = F.lit(None)
    listed = F.array(
        F.struct(F.lit("name").alias("of"), F.when(F.col("name") != "", F.col("name")).alias("name"),
                 nothing.cast("double").alias("latitude"), nothing.cast("double").alias("longitude")),
        F.struct(F.lit("place").alias("of"), nothing.cast("string").alias("name"),
                 F.col("latitude").alias("latitude"), F.col("longitude").alias("longitude")))
    votes = spellings.select("station_id", "starts", "ends", "first_seen", "last_seen", F.inline(listed)).groupBy(
        "station_id", "of", "name", "latitude", "longitude").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    fewest_last = (-(F.col("starts") + F.col("ends"))).alias("rank")

    def usable(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) != 0)

    by_name = F.col("of") == "name"
    best = votes.groupBy("station_id").agg(
        F.min(F.when(F.col("name").isNotNull(), F.struct(fewest_last, "name"))).alias("n"),
        F.min(F.when(usable("latitude") & usable("longitude"), F.struct(fewest_last, "latitude", "longitude"))).alias("p"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum(F.when(by_name, F.col("starts")).otherwise(0)).alias("num_starts"),
        F.sum(F.when(by_name, F.col("ends")).otherwise(0)).alias("num_ends"))
    return best.select("station_id", F.col("n.name").alias("station_name"), F.col("p.latitude").alias("latitude"),
                       F.col("p.longitude").alias("longitude"), "first_seen", "last_seen", "num_starts", "num_ends")


def station_directory(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    """Write the station table, overwriting, so that reports can join it by station id."""
    sides = [f"{side}_station_{c}" for side in ("start", "end") for c in ("id", "name", "latitude", "longitude")]
    return write_table(station_directory_from(trips_table(spark, source, ["starttime", "stoptime", *sides])),
                       location or table_location(spark, "stations", scope=source))


# --- station_bikes_needed ---------------------------------------------------

STATION_BIKES_NEEDED_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips),
e AS (SELECT start_station_id AS station_id, starttime AS moment, 1 AS taken FROM t
      UNION ALL SELECT end_station_id, stoptime, -1 FROM t),
r AS (SELECT station_id, CAST(moment AS DATE) AS day, taken,
             sum(taken) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment, taken
                              ROWS UNBOUNDED PRECEDING) AS gone
      FROM e WHERE station_id IS NOT NULL AND moment IS NOT NULL)
SELECT station_id, day, count(*) FILTER (taken = 1) AS departures, count(*) FILTER (taken = -1) AS arrivals,
       CAST(-sum(taken) AS BIGINT) AS net_change, CAST(greatest(0, max(gone)) AS BIGINT) AS bikes_needed
FROM r GROUP BY station_id, day
"""


def station_bikes_needed_from(trips: DataFrame) -> DataFrame:
    """Per station and day, the bikes that must stand there at midnight so that it never runs empty.

    That is the highest point of departures so far minus arrivals so far.  It is found
    hour by hour first and then over the day's hours, so that one day of a very busy station
    is split over several tasks.

    Of a trip's other columns only a fingerprint is shuffled, which tells trips apart that have both events in common.
    """
    distinct = dedup_rows(trips.select("start_station_id", "starttime", "end_station_id", "stoptime", *exact_fingerprint(trips)))
    events = distinct.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("starttime").alias("at"), F.lit(1).alias("taken")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("stoptime").alias("at"), F.lit(-1).alias("taken")))))
    # Arrivals come first at the same instant, so only the total after each instant can be a new high.
    instants = events.where(F.col("station_id").isNotNull() & F.col("at").isNotNull()).groupBy("station_id", "at").agg(
        F.count_if(F.col("taken") == 1).alias("departures"), F.count_if(F.col("taken") == -1).alias("arrivals"))
    timed = instants.select("station_id", F.col("at").cast("date").alias("day"), F.hour("at").alias("hour"), "at",
                            "departures", "arrivals")
    gone = F.sum(F.col("departures") - F.col("arrivals"))
    in_hour = Window.partitionBy("station_id", "day", "hour").orderBy("at")
    hours = timed.withColumn("gone", gone.over(in_hour)).groupBy("station_id", "day", "hour").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), F.max("gone").alias("peak"))
    in_day = Window.partitionBy("station_id", "day").orderBy("hour")
    before = gone.over(in_day) - (F.col("departures") - F.col("arrivals"))
    return hours.withColumn("peak", before + F.col("peak")).groupBy("station_id", "day").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        (F.sum("arrivals") - F.sum("departures")).alias("net_change"),
        F.greatest(F.max("peak"), F.lit(0)).cast("bigint").alias("bikes_needed"))


def station_bikes_needed(spark: SparkSession, source: str) -> DataFrame:
    return station_bikes_needed_from(trips_table(spark, source, TRIP_COLUMNS))


# --- station_departure_forecast ---------------------------------------------

FORECAST_DAYS = 28
#: A day's weight in the average halves over this many days.
HALF_LIFE = 90.0


@dataclass
class Forecast:
    """Expected departures, and how the same method did on the last days known (None if nothing was held out)."""

    expected: DataFrame
    error: float | None
    repeated_week_error: float | None


def daily_departures(trips: DataFrame) -> DataFrame:
    """Departures per station and day, repeated rows once; days without any have no row."""
    return (dedup_rows(trips).where(F.col("start_station_id").isNotNull())
            .groupBy(F.col("start_station_id").alias("station_id"), F.col("starttime").cast("date").alias("day"))
            .agg(F.count("*").alias("departures")))


def expected_departures(daily: DataFrame, last: datetime.date, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast ``days`` days after ``last`` for every station seen by then.

    A station's level is its average per day since it was first seen, recent days counting
    more.  The level is scaled by how busy all stations together are on that weekday.
    """
    rate = 0.5 ** (1 / HALF_LIFE)
    end = F.lit(last)

    def weight(age: Column) -> Column:
        return F.pow(F.lit(rate), age)

    known = daily.where(F.col("day") <= end).withColumn("part", weight(F.datediff(end, "day")) * F.col("departures"))
    # The weights of all days since the first add up to a geometric sum.
    all_days = (1 - weight(F.datediff(end, F.min("day")) + 1)) / (1 - rate)
    levels = known.groupBy("station_id").agg((F.sum("part") / all_days).alias("level"))
    calendar = known.agg(F.min("day").alias("first")).where(F.col("first").isNotNull()).select(
        F.explode(F.sequence(F.col("first"), end)).alias("day")).groupBy(F.weekday("day").alias("weekday")).agg(
        F.sum(weight(F.datediff(end, "day"))).alias("days"))
    busy = known.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("part").alias("part"))
    weekdays = calendar.join(busy, "weekday", "left").select(
        "weekday", F.coalesce("part", F.lit(0.0)).alias("part"), "days")
    week = Window.partitionBy()  # seven rows
    factors = weekdays.select("weekday", (
        F.col("part") / F.col("days") / (F.sum("part").over(week) / F.sum("days").over(week))).alias("factor"))
    ahead = levels.select("station_id", "level", F.explode(
        F.sequence(F.date_add(end, 1), F.date_add(end, days))).alias("day")).withColumn("weekday", F.weekday("day"))
    return ahead.join(F.broadcast(factors), "weekday", "left").select(
        "station_id", "day", (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("expected_departures"))


def backtest(daily: DataFrame, last: datetime.date, days: int = FORECAST_DAYS) -> tuple[float | None, float | None]:
    """Mean squared errors over the last ``days`` days: the forecast's, and that of repeating the week before them."""
    cut = last - datetime.timedelta(days=days)
    ahead = F.datediff("day", F.lit(cut))
    guess = expected_departures(daily, cut, days).withColumn("same_day", F.date_sub("day", (F.ceil(ahead / 7) * 7).cast("int")))
    week_before = daily.where(F.col("day") <= F.lit(cut)).select(
        "station_id", F.col("day").alias("same_day"), F.col("departures").alias("repeated"))
    tried = guess.join(daily, ["station_id", "day"], "left").join(week_before, ["station_id", "same_day"], "left")
    actual, repeated = F.coalesce("departures", F.lit(0)), F.coalesce("repeated", F.lit(0))
    row = tried.agg(F.avg(F.pow(F.col("expected_departures") - actual, 2)), F.avg(F.pow(repeated - actual, 2))).first()
    return row[0], row[1]


def forecast_departures(trips: DataFrame, days: int = FORECAST_DAYS) -> Forecast:
    """Learn from all trips what to expect after the last day; an empty feed gives an empty forecast."""
    daily = materialize(daily_departures(trips))
    last = daily.agg(F.max("day")).first()[0]
    if last is None:
        nothing = trips.sparkSession.createDataFrame([], "station_id long, day date, expected_departures double")
        return Forecast(nothing, None, None)
    return Forecast(expected_departures(daily, last, days), *backtest(daily, last, days))


def station_departure_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Expected departures for the next four weeks; prints and stores the errors on the last four."""
    forecast = forecast_departures(trips_table(spark, source, TRIP_COLUMNS))
    print(f"mean squared error {forecast.error}; repeating the last known week {forecast.repeated_week_error}")
    errors = spark.createDataFrame([(forecast.error, forecast.repeated_week_error)],
                                   "error double, repeated_week_error double")
    write_table(errors, table_location(spark, "station_forecast_errors", scope=source))
    return write_table(forecast.expected, table_location(spark, "station_forecast", scope=source))
