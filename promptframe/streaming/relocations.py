"""Bikes that start a trip elsewhere than their last one ended: what the operator's vans moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.session import table_location
from promptframe.sources.tables import write_table
from promptframe.streaming.common import batch_folder, drain, read_batches, stream_table
from promptframe.streaming.trips import row_digest

#: A bike's trips are ordered by these, missing values first.
ORDER = ("starttime", "stoptime", "start_station_id", "end_station_id")

BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips WHERE ingested_at <= starttime + INTERVAL 60 DAY),
n AS (SELECT bikeid, lag(end_station_id) OVER w AS from_station_id, lag(stoptime) OVER w AS arrived_at,
             start_station_id AS to_station_id, starttime AS left_at
      FROM t WINDOW w AS (PARTITION BY bikeid ORDER BY starttime, stoptime NULLS FIRST, start_station_id NULLS FIRST,
                          end_station_id NULLS FIRST))
SELECT * FROM n WHERE from_station_id <> to_station_id
"""


def stored_rows(trips: DataFrame, lateness_days: int = 60) -> DataFrame:
    """What is kept of each trip: its place in the bike's order, a digest of the row, and the whole row if it is late.

    A row is late when it arrived more than ``lateness_days`` after the trip began.
    """
    late = F.col("ingested_at") > F.col("starttime") + F.expr(f"INTERVAL {int(lateness_days)} DAYS")
    return trips.select("bikeid", *ORDER, row_digest(trips).alias("row_digest"), late.alias("late"),
                        F.when(late, F.struct(*trips.columns)).alias("late_row"))


def relocations(rows: DataFrame) -> DataFrame:
    """Each trip that starts at another station than the bike's trip before it ended at, both known.

    Neighbours are found within each day of a bike, then between the last trip of a day and the
    first of the bike's next one, so no task orders all trips of a bike that many rows name.
    """
    trips = rows.select("bikeid", F.to_date("starttime").alias("day"), F.struct(*ORDER).alias("trip"), "row_digest").distinct()
    day, bike = Window.partitionBy("bikeid", "day").orderBy("trip"), Window.partitionBy("bikeid").orderBy("trip")
    within = trips.select("bikeid", F.lag("trip").over(day).alias("before"), "trip", F.lead("trip").over(day).alias("after"))
    ends = within.where("before is null or after is null").select(
        "bikeid", F.lag("trip").over(bike).alias("previous"), "trip", F.col("before").isNull().alias("first"))
    between = ends.where("first").select("bikeid", F.col("previous").alias("before"), "trip")
    return within.drop("after").union(between).where("before.end_station_id <> trip.start_station_id").select(
        "bikeid", F.col("before.end_station_id").alias("from_station_id"), F.col("before.stoptime").alias("arrived_at"),
        F.col("trip.start_station_id").alias("to_station_id"), F.col("trip.starttime").alias("left_at"))


def relocation_stream(trips: DataFrame, folder: str, lateness_days: int = 60) -> DataFrame:
    """Run the stream to the end of its input and return the relocations, each once.

    Each micro-batch stores its rows in a folder of its own, which a replay after a
    restart overwrites.  A trip that arrives later can still come between two others, so
    neighbours are looked up when the input is drained; files may arrive in any order.
    ``folder`` then holds the tables ``relocations`` and ``late_trips``.
    """
    spark, sink = trips.sparkSession, folder + "/rows"
    rows = stored_rows(trips, lateness_days)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(sink, batch_id))

    drain(rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", folder + "/checkpoint")
          .queryName("bike_relocations"))
    stored = read_batches(spark, sink, T.StructType(rows.schema.fields))
    write_table(stored.where("late").select("late_row.*").distinct(), folder + "/late_trips")
    return write_table(relocations(stored.where("not late")), folder + "/relocations")


def bike_relocations(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the trip feed in ``source`` into a list of moved bikes; restarts resume from the checkpoint."""
    return relocation_stream(stream_table(spark, source, "trips", max_files_per_trigger),
                             table_location(spark, "bike_relocations", scope=source))
