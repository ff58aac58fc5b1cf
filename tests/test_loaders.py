"""Dataset loaders: flatten, quarantine bad bytes, stage as CSV, load."""

import struct

import pytest
from pyspark.sql import functions as F
from promptframe.sources.records import (
    PASSENGER_FIELDS, load_passenger_records, load_review_records,
)
from promptframe.sources.staging import split_fields
from promptframe.sources.tables import read_table


def test_review_load_round_trip(spark, odd, scratch):
    examples = read_table(spark, odd, "review_examples")
    res = load_review_records(examples, scratch + "/stage", scratch + "/dest")
    raw = examples.collect()
    want = {}
    for r in raw:
        try:
            text = bytes(r.text).decode("utf-8")
        except UnicodeDecodeError:
            continue
        want[r.example_id] = (str(r.label), text.replace(",", " "))
    got = {r.example_id: (r.label, r.text) for r in res.loaded.collect()}
    assert got == want and res.row_count == len(want)
    assert res.quarantine.count() == len(raw) - len(want)
    limited = load_review_records(examples, scratch + "/stage2", scratch + "/dest2", limit=5)
    assert sorted(r.example_id for r in limited.loaded.collect()) == sorted(want)[:5]


def test_passenger_load(spark, odd, scratch):
    examples = read_table(spark, odd, "passenger_examples")
    res = load_passenger_records(examples, scratch + "/stage", scratch + "/dest")
    got = {r.example_id: r for r in res.loaded.collect()}
    for r in examples.collect():
        f = r.features.asDict()
        texts = {k: f["home.dest" if k == "homedest" else k] for k in ["boat", "cabin", "homedest", "name", "ticket"]}
        try:
            decoded = {k: None if v is None else bytes(v).decode("utf-8") for k, v in texts.items()}
        except UnicodeDecodeError:
            assert r.example_id not in got
            continue
        g = got[r.example_id]
        for k in ("homedest", "name"):
            decoded[k] = None if decoded[k] is None else decoded[k].replace(",", " ")
        for k, v in decoded.items():
            assert getattr(g, k) == v
        if f["age"] is not None:
            assert g.age == float(repr(struct.unpack("f", struct.pack("f", f["age"]))[0])) or g.age == pytest.approx(f["age"], rel=1e-6)
        assert g.body == f["body"] and g.survived == f["survived"]
    assert res.row_count == len(got)
    assert res.loaded.columns == ["example_id"] + PASSENGER_FIELDS


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_review_dataset_load_matches_sql(spark, request, folder):
    from promptframe.plans.reviews import REVIEW_DATASET_LOAD_SQL, review_dataset_load
    from tests.oracle import assert_same

    path = request.getfixturevalue(folder)
    assert_same(review_dataset_load(spark, path), REVIEW_DATASET_LOAD_SQL, path, ["review_examples"])


def test_float_text_is_shortest(spark):
    df = spark.createDataFrame([(1, 70.4)], "id long, x float")
    assert df.select(F.col("x").cast("string").cast("double")).first()[0] == 70.4


def test_long_quoted_field_is_split(spark):
    value = "a,b" * 300_000
    row = spark.createDataFrame([(f'1,"{value}",2',)], "line string").select(split_fields(F.col("line")).alias("f")).first()
    assert row.f == ["1", f'"{value}"', "2"]
