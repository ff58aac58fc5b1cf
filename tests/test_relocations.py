"""Moved bikes: the stream's result doesn't depend on the order of arrival or on restarts."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from promptframe.sources.tables import read_table
from promptframe.streaming.common import stream_table
from promptframe.streaming.relocations import BIKE_RELOCATIONS_SQL, bike_relocations, relocation_stream
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_relocations_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(bike_relocations(spark, path), BIKE_RELOCATIONS_SQL, path, ["trips"])


def test_restart_with_files_out_of_order_and_repeats(spark, sf0001, scratch):
    trips = read_table(spark, sf0001, "trips").withColumn("bikeid", F.col("bikeid") % 20)
    pq.write_table(trips.toArrow(), scratch + "/trips.parquet")
    parts = [trips.where(F.crc32(F.col("starttime").cast("string")) % 3 == n) for n in range(3)]
    for n, part in enumerate([parts[2], parts[0].union(parts[2].limit(9)), parts[1]]):
        part.coalesce(1).write.parquet(f"{scratch}/land/trips.parquet/arrival={n}")
        got = relocation_stream(stream_table(spark, scratch + "/land", "trips", 1).drop("arrival"), scratch + "/out")
    assert got.count() > 100
    assert_same(got, BIKE_RELOCATIONS_SQL, scratch, ["trips"])
    late = trips.where("ingested_at > starttime + INTERVAL 60 DAYS").distinct()
    stored = spark.read.parquet(scratch + "/out/late_trips")
    assert stored.columns == trips.columns
    assert stored.exceptAll(late).count() == late.exceptAll(stored).count() == 0


def test_neighbours_within_and_across_days(spark, scratch):
    """Made-up trips of one bike."""
    def at(day, hour):
        return dt.datetime(2020, 5, day, hour)

    schema = ("bikeid long, starttime timestamp_ntz, stoptime timestamp_ntz, start_station_id long, "
              "end_station_id long, ingested_at timestamp_ntz")
    rows = [(1, at(1, 8), at(1, 9), 10, 11, at(1, 9)), (1, at(1, 10), at(1, 11), 12, 13, at(1, 11)),
            (1, at(4, 8), None, 14, 15, at(4, 9)), (1, at(4, 9), at(4, 10), 16, None, at(4, 10)),
            (1, at(5, 9), at(5, 10), 17, 18, at(5, 10)), (1, at(5, 8), at(5, 9), 1, 2, at(5, 9) + dt.timedelta(days=90))]
    spark.createDataFrame(rows + rows[:2], schema).write.parquet(scratch + "/in/trips.parquet")
    got = relocation_stream(stream_table(spark, scratch + "/in", "trips"), scratch + "/out").collect()
    assert sorted(map(tuple, got), key=lambda r: r[4]) == [
        (1, 11, at(1, 9), 12, at(1, 10)), (1, 13, at(1, 11), 14, at(4, 8)), (1, 15, None, 16, at(4, 9))]
