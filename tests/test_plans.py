"""Physical plans: native reports stay in the JVM, filters and pruning reach the scan."""

import pytest

from promptframe.plans import passengers as P
from promptframe.plans import trips as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_and_gender_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(T.top_routes_by_gender(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(gender), IsNotNull(starttime), EqualTo(gender,female)" in scan
    assert "GreaterThanOrEqual(starttime" in scan and "LessThan(starttime" in scan


def test_reports_read_only_their_columns(spark, sf001):
    plan = plan_of(T.top_stations(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert ("ReadSchema: struct<start_station_name:string,start_station_latitude:double,"
            "start_station_longitude:double>") in scan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    df = T.top_routes_per_usertype(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_quality_checks_take_one_shuffle_of_rows(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(T.trip_data_quality(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_global_top_k_does_not_sort_everything(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(T.top_stations(spark, sf001))


def test_question_sample_is_a_top_n(spark, sf001):
    from promptframe.sources.tables import first_n, read_table

    plan = plan_of(first_n(read_table(spark, sf001, "trips"), 50))
    assert "TakeOrderedAndProject(limit=50" in plan


@pytest.mark.parametrize("fn", [P.passenger_quality_rules, P.passenger_quality_summary, P.passenger_quality_daily],
                         ids=["rules", "summary", "daily"])
def test_rule_checks_use_no_lambdas(spark, sf001, fn):
    # Higher-order functions with lambdas fall back to interpreted evaluation.
    assert "lambda" not in plan_of(fn(spark, sf001))
