"""Daily latency of reply requests."""

import datetime as dt

import pytest

from promptframe.plans import latency as L
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_latency_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(L.reply_latency_daily(spark, path), L.REPLY_LATENCY_DAILY_SQL, path, ["reply_requests"])


@pytest.mark.parametrize("count", [1, 2, 19, 20, 21, 100])
def test_ranks_are_rounded_up(spark, count):
    values = spark.range(count).selectExpr("date'2024-01-01' AS day", "(id * 37 % 101) * 400000 AS micros")
    row = L.latency_quantiles(values).first()
    ordered = sorted(n * 37 % 101 * 400000 for n in range(count))
    assert (row.p50, row.p95) == (ordered[-(-count // 2) - 1], ordered[-(-95 * count // 100) - 1])


def test_day_without_successful_requests(spark):
    start = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(start, None, "timeout"), (start, start - dt.timedelta(seconds=1), "ok"),
            (start, start + dt.timedelta(seconds=29), "timeout")]
    row = L.reply_latency_daily_from(
        spark.createDataFrame(rows, "started_at timestamp, finished_at timestamp, status string")).first()
    assert tuple(row) == (dt.date(2024, 1, 1), 3, 1, 2, 1, 0, 0, 1, None, None, None)
