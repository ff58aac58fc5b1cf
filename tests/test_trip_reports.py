import pytest

from promptframe.plans import changes as C
from promptframe.plans import trips as T
from tests.oracle import assert_same

CASES = [
    (T.top_stations, T.TOP_STATIONS_SQL),
    (T.top_routes_by_usertype, T.TOP_ROUTES_BY_USERTYPE_SQL),
    (T.top_routes_by_gender, T.TOP_ROUTES_BY_GENDER_SQL),
    (T.top_stations_by_year, T.TOP_STATIONS_BY_YEAR_SQL),
    (T.top_routes_per_usertype, T.TOP_ROUTES_PER_USERTYPE_SQL),
    (T.top_routes_per_gender, T.TOP_ROUTES_PER_GENDER_SQL),
    (T.top_routes_by_month, T.TOP_ROUTES_BY_MONTH_SQL),
    (T.trip_monthly_summary, T.TRIP_MONTHLY_SUMMARY_SQL),
    (T.trip_data_quality, T.TRIP_DATA_QUALITY_SQL),
    (T.station_name_conflicts, T.STATION_NAME_CONFLICTS_SQL),
    (C.trip_change_drivers, C.TRIP_CHANGE_DRIVERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    assert_same(fn(spark, path), sql, path, ["trips"])
