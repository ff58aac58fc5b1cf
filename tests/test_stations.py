"""The station directory, bikes needed overnight, and the forecast of departures."""

import datetime as dt
import math

import pytest

from promptframe.plans import stations as S
from promptframe.plans import trips as T
from tests.oracle import assert_same


@pytest.mark.parametrize("fn,sql", [(S.station_directory, S.STATION_DIRECTORY_SQL),
                                    (S.station_bikes_needed, S.STATION_BIKES_NEEDED_SQL)],
                         ids=["station_directory", "station_bikes_needed"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_station_report_matches_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    assert_same(fn(spark, path), sql, path, ["trips"])


def _trips(spark, rows):
    """Made-up trips of (start id, start time, end id, stop time); the bike's number keeps them apart."""
    schema = ", ".join(f"{c} {'timestamp_ntz' if 'time' in c and c != 'tripduration' else 'bigint'}"
                       for c in ("start_station_id", "starttime", "end_station_id", "stoptime", "bikeid"))
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], schema)


def test_bikes_needed_counts_arrivals_first_and_carries_over_hours(spark):
    def at(hour, minute=0):
        return dt.datetime(2020, 5, 1, hour, minute)

    rows = [(1, at(8), 2, at(9)), (1, at(8, 30), 2, at(9)), (2, at(9), 1, at(10)), (1, at(9, 5), None, None)]
    got = {r.station_id: r for r in S.station_bikes_needed_from(_trips(spark, rows)).collect()}
    assert (got[1].departures, got[1].arrivals, got[1].net_change, got[1].bikes_needed) == (3, 1, -2, 3)
    assert got[2].bikes_needed == 0


def test_bikes_needed_compares_whole_trips(spark):
    # Made-up trips with the same two events; NULLs and zeros are put where hashes could take different trips for equal.
    at = dt.datetime(2020, 5, 1, 8)
    others = [(None, "a", 0.0), ("a", None, 0.0), ("a", None, -0.0), ("a", None, 0.0), ("a", None, None), ("a", None, math.nan), ("a", None, math.nan)]
    trips = spark.createDataFrame([(1, at, 2, None, *o) for o in others], "start_station_id bigint, starttime timestamp_ntz, "
                                  "end_station_id bigint, stoptime timestamp_ntz, usertype string, gender string, start_station_latitude double")
    needed = S.station_bikes_needed_from(trips)
    assert [(r.station_id, r.departures, r.bikes_needed) for r in needed.collect()] == [(1, 4, 4)]


def test_bikes_needed_shuffles_no_other_columns(spark, sf0001):
    plan = S.station_bikes_needed(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("station_name" in line or "ingested_at" in line for line in shuffles)


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    trips = T.trips_table(spark, sf001, T.TRIP_COLUMNS)
    forecast = S.forecast_departures(trips)
    assert forecast.error <= 0.8 * forecast.repeated_week_error
    rows = forecast.expected.collect()
    stations = trips.where("start_station_id is not null").select("start_station_id").distinct().count()
    assert len(rows) == 28 * stations == len({(r.station_id, r.day) for r in rows})
    assert all(math.isfinite(r.expected_departures) and r.expected_departures >= 0 for r in rows)


def test_forecast_of_few_or_no_trips(spark):
    one = S.forecast_departures(_trips(spark, [(7, dt.datetime(2020, 5, 1), 8, None)]))
    assert one.error is None
    rows = one.expected.collect()
    assert len(rows) == 28 and all(math.isfinite(r.expected_departures) for r in rows)
    assert S.forecast_departures(_trips(spark, [])).expected.count() == 0
