"""The cleaned trips table and the rows set aside."""

import pytest

from promptframe.plans.cleaning import TRIP_CLEAN_JOB_SQL, trip_clean_job
from promptframe.sources.tables import read_table
from tests.oracle import assert_same

REASONS_SQL = """
SELECT *, CASE WHEN start_station_id IS NULL THEN 'no_start_station' WHEN end_station_id IS NULL THEN 'no_end_station'
               WHEN tripduration IS NULL THEN 'no_duration' WHEN tripduration < 60 THEN 'short_trip' ELSE 'long_trip' END AS reason
FROM (SELECT DISTINCT * FROM trips)
WHERE start_station_id IS NULL OR end_station_id IS NULL OR tripduration IS NULL OR tripduration NOT BETWEEN 60 AND 86400
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_and_set_aside_trips_match_sql(spark, request, scratch, folder):
    path = request.getfixturevalue(folder)
    clean = trip_clean_job(spark, path, scratch + "/out")
    aside = spark.read.parquet(scratch + "/out/trips_set_aside")
    assert_same(clean, TRIP_CLEAN_JOB_SQL, path, ["trips"])
    assert_same(aside, REASONS_SQL, path, ["trips"])
    trips = read_table(spark, path, "trips")
    assert clean.columns == trips.columns
    assert clean.count() + aside.count() == trips.distinct().count()
