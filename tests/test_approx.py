import math

import pytest
from pyspark.sql import functions as F

from promptframe.plans import trips as T
from tests.oracle import duckdb_result


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_top_stations_within_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = duckdb_result("SELECT start_station_id, count(*) AS n FROM trips WHERE start_station_id IS NOT NULL "
                          "GROUP BY 1", path, ["trips"])
    total = int(exact.n.sum())
    true = dict(zip(exact.start_station_id.astype(int), exact.n.astype(int)))
    got = T.approx_top_stations(spark, path).collect()
    assert len(got) == min(10, len(true))
    for r in got:
        assert abs(r.approx_trips - true[r.start_station_id]) <= 0.001 * total
    tenth = sorted(true.values(), reverse=True)[min(10, len(true)) - 1]
    must = {k for k, v in true.items() if v > tenth + 0.002 * total}
    assert must <= {r.start_station_id for r in got}
    assert [r.rank for r in sorted(got, key=lambda r: r.rank)] == list(range(1, len(got) + 1))


def test_top_stations_among_very_many_alike(spark):
    trips = spark.range(300_000).select((F.col("id") % 100_000).alias("start_station_id"))
    assert [(r.start_station_id, r.approx_trips) for r in T.approx_top_stations_from(trips).orderBy("rank").collect()] == [
        (i, 3) for i in range(10)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_bikes(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = duckdb_result("SELECT start_station_id, count(DISTINCT bikeid) AS n FROM trips "
                          "WHERE start_station_id IS NOT NULL GROUP BY 1", path, ["trips"])
    want = dict(zip(exact.start_station_id.astype(int), exact.n.astype(int)))
    got = {r.start_station_id: r.approx_bikes for r in T.approx_distinct_bikes_per_station(spark, path).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantiles_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = duckdb_result("SELECT usertype, tripduration FROM trips", path, ["trips"])
    got = {r.usertype: r for r in T.approx_duration_quantiles(spark, path).collect()}
    for ut, grp in rows.groupby(rows.usertype.fillna("<NULL>"), dropna=False):
        key = None if ut == "<NULL>" else ut
        vals = sorted(int(v) for v in grp.tripduration.dropna())
        r = got[key]
        assert r.n == len(vals)
        for q, name in zip(T.QUANTILES, ["p50", "p90", "p99"]):
            v = getattr(r, name)
            if not vals:
                assert v is None
                continue
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1e-9, (key, name)
