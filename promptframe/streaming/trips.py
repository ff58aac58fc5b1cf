"""Hourly trips per start station from the trip feed, late arrivals counted apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.session import table_location
from promptframe.streaming.common import batch_folder, drain, read_batches, stream_table

SEEN_SCHEMA = T.StructType([
    T.StructField("row_digest", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("start_station_id", T.LongType()),
    T.StructField("late", T.BooleanType()),
])
# Every digit of a time counts when rows are compared.
FULL_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def hour_of(time: Column) -> Column:
    """The start of a wall-clock time's hour, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.dayofmonth(time), F.hour(time), F.lit(0), F.lit(0))


def row_digest(rows: DataFrame) -> Column:
    """Equal for rows that are equal in every column."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in rows.columns]), FULL_TIMES), 256)


def counted_rows(trips: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """What the count needs of each trip: a digest of the whole row, its hour, station and whether it came late.

    A row is late when it arrived more than ``lateness_hours`` after the end of its hour.
    """
    hour = hour_of(F.col("starttime"))
    late = F.col("ingested_at") > hour + F.expr(f"INTERVAL {1 + int(lateness_hours)} HOURS")
    return trips.select(row_digest(trips).alias("row_digest"), hour.alias("window_start"), "start_station_id", late.alias("late"))


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Per hour and station, distinct trips on time and late."""
    return (rows.distinct().groupBy("window_start", "start_station_id")
            .agg(F.count_if(~F.col("late")).alias("num_trips"), F.count_if("late").alias("late_trips")))


def hourly_station_stream(trips: DataFrame, sink: str, checkpoint: str, lateness_hours: int = 48) -> DataFrame:
    """Run the stream to the end of its input and return the totals.

    Each micro-batch stores its distinct rows in slim form in a folder of its own, which a replay
    overwrites.  Repeated deliveries (rows equal in every column) are dropped when the totals are
    counted, so files may arrive in any order and the stream keeps no state.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(batch_folder(sink, batch_id))

    drain(counted_rows(trips, lateness_hours).writeStream.foreachBatch(write_batch)
          .option("checkpointLocation", checkpoint).queryName("trip_hourly_station"))
    return hourly_counts(read_batches(trips.sparkSession, sink, SEEN_SCHEMA))


def trip_hourly_station_stream(spark: SparkSession, source: str, lateness_hours: int = 48,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the trip feed in ``source`` into hourly station counts; restarts resume from the checkpoint."""
    stream = stream_table(spark, source, "trips", max_files_per_trigger)
    base = table_location(spark, "trips_hourly_rows", scope=source)
    return hourly_station_stream(stream, base + "/sink", base + "/checkpoint", lateness_hours)


TRIP_HOURLY_STATION_STREAM_SQL = """
SELECT CAST(date_trunc('hour', starttime) AS TIMESTAMP) AS window_start, start_station_id,
       count(*) FILTER (WHERE ingested_at <= date_trunc('hour', starttime) + INTERVAL 49 HOUR) AS num_trips,
       count(*) FILTER (WHERE ingested_at > date_trunc('hour', starttime) + INTERVAL 49 HOUR) AS late_trips
FROM (SELECT DISTINCT * FROM trips)
GROUP BY 1, 2
"""
