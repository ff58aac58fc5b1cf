"""Dependencies between passenger fields and their drift, against plain restatements of both."""

import datetime as dt
import math
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from promptframe.operators.quality import MISSING_WORDS, PASSENGER_RULES
from promptframe.plans import dependencies as D
from promptframe.plans import drift

FIELDS = D.FIELDS


def _there(value):
    return value is not None and not (isinstance(value, str) and value.strip() in MISSING_WORDS)


def _same(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_passenger_dependencies(spark, request, folder, scratch):
    passengers = spark.read.parquet(f"{request.getfixturevalue(folder)}/passengers.parquet")
    rows = [dict(zip(passengers.columns, r)) for r in {tuple(map(_same, r)) for r in passengers.collect()}]
    want = {}
    for size in (1, 2):
        for determinant in combinations(FIELDS, size):
            for field in set(FIELDS) - set(determinant):
                if any(((d,), field) in want for d in determinant if size == 2):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    if all(_there(r[f]) for f in (*determinant, field)):
                        groups[tuple(r[d] for d in determinant)][r[field]] += 1
                shared = [g for g in groups.values() if g.total() > 1]
                n, breaking = sum(g.total() for g in shared), sum(g.total() - max(g.values()) for g in shared)
                if n and 100 * n >= len(rows) and 100 * breaking <= 5 * n:
                    want[determinant, field] = (n, breaking)
    got = D.passenger_dependencies_from(passengers, scratch).collect()
    assert {(tuple(r.determinant.split(",")), r.field): (r.num_rows, r.breaking_rows) for r in got} == want
    if want:
        written = Counter((tuple(r.determinant.split(",")), r.field) for r in spark.read.parquet(f"{scratch}/breaking_rows").collect())
        assert written == Counter({k: breaking for k, (_, breaking) in want.items() if breaking})


def test_dependencies_are_the_same_however_many_values_are_common(spark, scratch):
    # Numbers made up for the test: rows come in pairs that agree in most fields, and each field has 2 to 244 values.
    types = {"text": "string", "integer": "bigint", "float": "double"}
    columns = [f"cast(pmod(hash(id div 2, '{r.field}', id % {11 + i} = 0), {3 ** (i % 6) + 1}) AS {types[r.kind]}) AS {r.field}"
               for i, r in enumerate(PASSENGER_RULES)]
    passengers = spark.range(600).selectExpr("id AS passenger_id", *columns)
    results = []
    for most in (10, 20_000):
        found = D.passenger_dependencies_from(passengers, f"{scratch}/{most}", 20, rows_per_bucket=most).collect()
        results.append((Counter(found), Counter(spark.read.parquet(f"{scratch}/{most}/breaking_rows").collect())))
    assert results[0] == results[1] and all(results[0])


def test_breaking_rows_are_the_same_listed_with_the_counts_or_later(spark, sf0001, scratch, monkeypatch):
    passengers = spark.read.parquet(f"{sf0001}/passengers.parquet")

    def written(folder):
        found = D.passenger_dependencies_from(passengers, folder).collect()
        rows = Counter(map(str, spark.read.parquet(f"{folder}/breaking_rows").collect()))
        assert rows.total() == sum(r.breaking_rows for r in found) > 0
        return rows

    with monkeypatch.context() as patched:
        counts = D.bucket_counts
        patched.setattr(D, "bucket_counts", lambda wanted, _: counts(wanted, -1))
        later = written(f"{scratch}/later")
    # Here each bucket has all rows of a value, so all are listed and rows are gathered only once.
    monkeypatch.setattr(D, "bucket_breaking", None)
    assert written(f"{scratch}/listed") == later


def test_rows_are_sent_once_for_each_field(spark):
    columns = ", ".join(f"concat('{f}', id) AS {f}" for f in D.FIELDS)
    rows = D.mark_common(spark.sql(f"SELECT id, {columns} FROM range(50)"), 10)
    sent = D.in_buckets(rows, 3, lambda table: table.select(["id"]), "id bigint")
    assert sent.count() == 50 * len(D.FIELDS)


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_passenger_field_drift(spark, request, folder):
    source = request.getfixturevalue(folder)
    weeks = defaultdict(list)
    for r in spark.read.parquet(f"{source}/passengers.parquet").selectExpr("unix_micros(loaded_at) AS at", *FIELDS).collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r["at"] // 86_400_000_000)
        weeks[day - dt.timedelta(days=day.weekday())].append(r)
    want = {}
    for before, now in zip(sorted(weeks), sorted(weeks)[1:]):
        for f in FIELDS:
            values = [sorted((math.inf, 1) if _same(r[f]) == "NaN" else r[f].encode() if isinstance(r[f], str) else (r[f], 0)
                             for r in weeks[w] if _there(r[f])) for w in (now, before)]
            distance = max(abs(bisect_right(values[0], v) / len(values[0]) - bisect_right(values[1], v) / len(values[1]))
                           for v in values[0] + values[1]) if all(values) else None
            want[now, f] = (*map(len, values), *(1 - len(v) / len(weeks[w]) for v, w in zip(values, (now, before))), distance)
    got = {(r.week, r.field): tuple(r)[2:] for r in drift.passenger_field_drift(spark, source).collect()}
    assert got.keys() == want.keys() and want
    for key, row in want.items():
        assert got[key] == pytest.approx(row), key
