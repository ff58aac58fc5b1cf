import pytest

from promptframe.operators.quality import check_rules
from promptframe.plans import passengers as P
from tests.oracle import assert_same

SQL_CASES = [
    (P.passenger_quality_rules, P.PASSENGER_QUALITY_RULES_SQL),
    (P.quality_check_rules_job, P.QUALITY_CHECK_RULES_JOB_SQL),
    (P.passenger_quality_summary, P.PASSENGER_QUALITY_SUMMARY_SQL),
    (P.passenger_quality_daily, P.PASSENGER_QUALITY_DAILY_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_passenger_query_matches_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    assert_same(fn(spark, path), sql, path, ["passengers"])


def test_missing_words_and_body_minus_one(spark):
    base = dict(age=30.0, boat="4", body=-1, cabin="C22", embarked=1, fare=7.5, homedest="Town 1",
                name="A B", parch=0, pclass=1, sex=0, sibsp=0, ticket="123", survived=1)
    rows = []
    for i, word in enumerate(["Unknown", "NA", "Empty", "NULL", None, " NA ", "unknown"]):
        r = dict(base, passenger_id=i, boat=word)
        rows.append(r)
    df = spark.createDataFrame(rows)
    got = {r.passenger_id: r for r in check_rules(df).collect()}
    for i in range(6):
        assert got[i].quality.startswith("FAIL: boat="), got[i].quality
        assert got[i].violations[0].reason == "missing"
    assert got[6].quality == "OK"


def test_every_rule_fires(spark):
    # Made-up rows, each breaking exactly one rule.
    good = dict(passenger_id=0, age=30.0, boat="4", body=5, cabin="C22", embarked=1, fare=7.5, homedest="Town 1",
                name="A B", parch=0, pclass=1, sex=0, sibsp=0, ticket=" 123 ", survived=1)
    bad = dict(age=float("nan"), boat="Empty", body=None, cabin="Room12", embarked=4, fare=float("inf"),
               homedest="NA", name="NULL", parch=10, pclass=3, sex=2, sibsp=-1, ticket="PC 1", survived=7)
    rows = [good] + [dict(good, passenger_id=i + 1, **{k: v}) for i, (k, v) in enumerate(bad.items())]
    df = spark.createDataFrame(rows)
    got = {r.passenger_id: r for r in check_rules(df).collect()}
    assert got[0].quality == "OK"
    for i, field in enumerate(bad):
        v = got[i + 1].violations
        assert [x.field for x in v] == [field], (field, v)
    assert got[1].violations[0].value == "NaN"
    assert got[13].violations[0].value == "PC 1"
