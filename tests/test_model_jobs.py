"""Explanations, sentiment routing, model verdicts and the rating classifier."""

import os

from pyspark.sql import functions as F

from promptframe.operators.backends import RecordedBackend
from promptframe.operators.quality import check_rules
from promptframe.plans import insights as I
from promptframe.plans import judgements as J
from promptframe.plans import ratings
from promptframe.plans import trips as T
from promptframe.sources.tables import read_table


class _Count:
    def __init__(self, folder):
        self.folder = folder

    def complete(self, prompt, config):
        open(os.path.join(self.folder, f"{os.getpid()}-{id(self)}-{len(os.listdir(self.folder))}"), "a").close()
        return "A plain explanation."


class CountingBackend:
    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return _Count(self.folder)


def test_render_table_lines(spark):
    # Made-up report rows, including a NULL value.
    df = spark.createDataFrame([(2, "b", None), (1, "a", 1.5), (3, "c", 2.0)], "rank int, name string, v double")
    text = I.render_table(df, ["rank", "name", "v"], ["rank"], max_rows=10).first().table_text
    assert text.splitlines() == ["rank | name | v", "1 | a | 1.5", "2 | b | NULL", "3 | c | 2.0"]
    capped = I.render_table(df, ["rank", "name", "v"], ["rank"], max_rows=2).first().table_text
    assert len(capped.splitlines()) == 3


def test_report_explanation_calls_once(spark, sf001, scratch):
    out = I.trip_report_explained(spark, sf001, 1, backend=CountingBackend(scratch))
    rows = out.collect()
    out.collect()
    assert len(rows) == 1 and rows[0].explanation == "A plain explanation."
    assert len(os.listdir(scratch)) == 1
    lines = rows[0].table_text.splitlines()
    assert lines[0].startswith("rank | start_station_name") and len(lines) == 11
    top = T.top_stations(spark, sf001).orderBy(F.desc("num_trips")).first()
    assert lines[1].split(" | ")[-1] == str(top.num_trips)


def test_per_usertype_one_call_each(spark, sf001, scratch):
    out = I.trip_report_per_usertype_explained(spark, sf001, backend=CountingBackend(scratch)).collect()
    groups = T.top_routes_per_usertype(spark, sf001).select("usertype").distinct().count()
    assert len(out) == groups == len(os.listdir(scratch))


def test_quality_examples_follow_the_rules(spark):
    ex = spark.createDataFrame([dict(v) for v, _ in J.QUALITY_EXAMPLES])
    assert [r.quality for r in check_rules(ex).collect()] == [a for _, a in J.QUALITY_EXAMPLES]


def test_quality_prompts_equal_for_equal_rows(spark, sf001):
    df = read_table(spark, sf001, "passengers")
    dup = df.limit(5).unionByName(df.limit(5))
    prompts = [r[0] for r in dup.select(J.quality_prompt()).collect()]
    assert len(set(prompts)) <= 5
    assert all(p.count("\nage: ") == len(J.QUALITY_EXAMPLES) + 1 for p in prompts)


def test_quality_prompt_tells_null_from_the_word(spark):
    row = {name: None for name in J.VALID_RECORD} | {"boat": " NULL "}
    df = spark.createDataFrame([row], ", ".join(f"{name} string" for name in row))
    record = df.select(J.record_lines()).first()[0].splitlines()
    assert "boat: 'NULL'" in record and "cabin: NULL" in record


def test_sentiment_normalisation(spark):
    df = spark.createDataFrame([("Negative.",), ("positive",), ("It is POSITIVE, not negative",), ("meh",), (None,)],
                               "r string")
    assert [r[0] for r in df.select(J.sentiment_of(F.col("r"))).collect()] == \
        ["negative", "positive", "unknown", "unknown", "unknown"]


def test_compare_reads_model_verdicts(spark, sf001):
    p = read_table(spark, sf001, "passengers").limit(50)
    rules = {(r.passenger_id, r.loaded_at): r.quality for r in check_rules(p).collect()}
    # A recorded backend that always answers OK, to see disagreement counted.
    out = J.compare_verdicts(p, RecordedBackend(default="OK")).collect()
    for r in out:
        assert r.model_verdict == "OK"
        assert r.agree == (rules[(r.passenger_id, r.loaded_at)] == "OK")


def test_rating_classifier_beats_majority(spark, request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    trained = ratings.train_rating_model(read_table(spark, path, "review_examples"))
    assert trained.holdout_accuracy >= trained.baseline_accuracy + 0.05
    reviews = read_table(spark, path, "reviews")
    preds = ratings.rate_reviews(trained, reviews)
    assert preds.count() == reviews.where("text IS NOT NULL").count()
    assert preds.where("predicted_label NOT BETWEEN 0 AND 4").count() == 0
    again = ratings.rate_reviews(trained, reviews.repartition(5)).collect()
    assert sorted(again) == sorted(preds.collect())
