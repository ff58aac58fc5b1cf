"""Places of stations, compared with measuring every pair, and components of links."""

import math

import pytest

from promptframe.operators.components import components
from promptframe.plans import places as P
from promptframe.plans.stations import station_directory

SCHEMA = ("station_id long, station_name string, latitude double, longitude double, num_starts long, num_ends long")


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = [(math.radians(s.latitude), math.radians(s.longitude)) for s in (a, b)]
    h = (math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2)
    return 2 * P.EARTH_RADIUS * math.asin(min(1, math.sqrt(h)))


def plain_places(stations, limit):
    """Places by measuring every pair of stations."""
    group = {s.station_id: s.station_id for s in stations}
    known = [s for s in stations if s.latitude is not None and s.longitude is not None]
    for n, a in enumerate(known):
        for b in known[:n]:
            x, y = group[a.station_id], group[b.station_id]
            if x != y and metres(a, b) <= limit:
                group = {s: min(x, y) if g in (x, y) else g for s, g in group.items()}
    rows = set()
    for s in stations:
        place = [o for o in stations if group[o.station_id] == group[s.station_id]]
        first = min(place, key=lambda o: (-o.num_starts, o.station_id))
        rows.add((s.station_id, group[s.station_id], first.station_name, len(place),
                  sum(o.num_starts for o in place), sum(o.num_ends for o in place)))
    return rows


@pytest.mark.parametrize("folder,limit", [("sf001", 150), ("sf001", 400), ("odd", 150)])
def test_places_match_measuring_every_pair(spark, request, folder, limit):
    stations = station_directory(spark, request.getfixturevalue(folder))
    got = P.places_of(stations, limit).collect()
    assert len(got) == stations.count()
    assert set(map(tuple, got)) == plain_places(stations.collect(), limit)


def test_chains_poles_and_the_date_line(spark):
    step = 100 / 111_195  # degrees in 100 metres
    rows = [(n, f"chain {n}", 40 + n * step, -74.0, n, 1) for n in range(1, 9)]
    rows += [(20, "east", 10.0, 180 - step / 2, 1, 1), (21, "west", 10.0, -180 + step / 2, 1, 1)]
    rows += [(30, "pole", 90 - step / 3, 0.0, 5, 0), (31, None, 90 - step / 3, 180.0, 5, 0), (32, "other", 90 - step / 3, 90.0, 6, 0)]
    rows += [(40, "no place", None, None, 3, 3), (41, "half a place", 40.0, None, 3, 3)]
    rows += [(n, "same spot", 50.0, 5.0, 2, 2) for n in range(50, 90)]
    stations = spark.createDataFrame(rows, SCHEMA)
    got = {r.station_id: r for r in P.places_of(stations).collect()}
    assert set(map(tuple, got.values())) == plain_places(stations.collect(), 150)
    assert got[8].place_id == 1 and got[1].place_name == "chain 8"
    assert got[21].place_id == 20 and got[89].num_stations == 40


def test_no_stations_and_a_wrong_distance(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert P.places_of(none).count() == 0
    with pytest.raises(ValueError):
        P.places_of(none, 0)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(7, n) for n in range(200, 230)] + [(3, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 100 for n in range(100, 161)} | {n: 7 for n in [7, *range(200, 230)]}
