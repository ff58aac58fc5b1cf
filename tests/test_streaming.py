"""Streaming jobs: restarts from the checkpoint neither lose nor repeat rows."""

import os

from pyspark.sql import functions as F

from promptframe.operators.backends import DigestBackend, prompt_digest
from promptframe.operators.quality import check_rules
from promptframe.plans import reviews as R
from promptframe.sources.tables import read_table
from promptframe.streaming.common import stream_table
from promptframe.streaming.passengers import quality_stream
from promptframe.streaming.reviews import reply_stream
from promptframe.streaming.trips import TRIP_HOURLY_STATION_STREAM_SQL, hourly_station_stream
from tests.oracle import assert_same


def _arrive(spark, src, name, dest, parts, order_col):
    """Write table ``name`` as ``parts`` files in ``dest/name.parquet`` folders, in arrival order."""
    df = read_table(spark, src, name)
    df = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    batches = []
    for p in range(1, parts + 1):
        batches.append(df.where(F.col("_part") == p).drop("_part"))
    return batches


def _land(batch, folder, i):
    batch.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"arrival={i:03d}"))


def test_hourly_stream_restart(spark, sf001, scratch):
    landing = os.path.join(scratch, "land", "trips.parquet")
    batches = _arrive(spark, sf001, "trips", landing, 4, "ingested_at")
    # A repeated delivery inside the feed.
    batches[1] = batches[1].unionByName(batches[1].limit(5))
    batches.reverse()  # the newest rows are delivered first
    sink, ck = scratch + "/sink", scratch + "/ck"
    for i in range(2):
        _land(batches[i], landing, i)
    hourly_station_stream(stream_table(spark, os.path.join(scratch, "land"), "trips", 1), sink, ck)
    for i in range(2, 4):
        _land(batches[i], landing, i)
    result = hourly_station_stream(stream_table(spark, os.path.join(scratch, "land"), "trips", 1), sink, ck)
    assert_same(result, TRIP_HOURLY_STATION_STREAM_SQL, sf001, ["trips"])
    again = hourly_station_stream(stream_table(spark, os.path.join(scratch, "land"), "trips", 1), sink, ck)
    assert sorted(map(str, again.collect())) == sorted(map(str, result.collect()))


def test_quality_stream_exactly_once(spark, sf001, scratch):
    landing = os.path.join(scratch, "land", "passengers.parquet")
    batches = _arrive(spark, sf001, "passengers", landing, 3, "loaded_at")
    sink, ck = scratch + "/sink", scratch + "/ck"
    _land(batches[0], landing, 0)
    quality_stream(stream_table(spark, os.path.join(scratch, "land"), "passengers", 1), sink, ck)
    _land(batches[1], landing, 1)
    _land(batches[2], landing, 2)
    out = quality_stream(stream_table(spark, os.path.join(scratch, "land"), "passengers", 1), sink, ck)
    want = check_rules(read_table(spark, sf001, "passengers"))
    assert out.count() == want.count()
    assert out.select("passenger_id", "loaded_at", "quality").exceptAll(
        want.select("passenger_id", "loaded_at", "quality")).count() == 0


def test_reply_stream_one_row_per_review(spark, sf001, scratch):
    landing = os.path.join(scratch, "land", "reviews.parquet")
    batches = _arrive(spark, sf001, "reviews", landing, 2, "review_id")
    sink, ck = scratch + "/sink", scratch + "/ck"
    _land(batches[0], landing, 0)
    reply_stream(stream_table(spark, os.path.join(scratch, "land"), "reviews", 1), DigestBackend(), sink, ck)
    # The second arrival also re-delivers a review that was already answered.
    _land(batches[1].unionByName(batches[0].limit(3)), landing, 1)
    out = reply_stream(stream_table(spark, os.path.join(scratch, "land"), "reviews", 1), DigestBackend(), sink, ck)
    rows = out.collect()
    ids = [r.review_id for r in rows]
    assert len(ids) == len(set(ids)) == read_table(spark, sf001, "reviews").count()
    prompts = {r.review_id: r.prompt for r in R.review_prompts(spark, sf001).collect()}
    for r in rows:
        assert r.response == (prompt_digest(prompts[r.review_id]) if prompts[r.review_id] else None)


class _SqlModel:
    """Made-up model that always drafts the same valid count over the question's table."""

    def complete(self, prompt, config):
        table = prompt.split("View name: ", 1)[1].split("\n", 1)[0]
        return f"SELECT count(*) AS n FROM {table}"


class SqlModel:
    def __call__(self):
        return _SqlModel()


def test_question_stream_with_a_model(spark, sf0001, scratch):
    from promptframe.streaming.questions import answer_stream, model_drafts

    out = answer_stream(spark, sf0001, stream_table(spark, sf0001, "questions"),
                        model_drafts(spark, sf0001, SqlModel()), scratch + "/sink", scratch + "/ck").collect()
    known = [r for r in read_table(spark, sf0001, "questions").collect()
             if (r.table_name or "").strip().lower() in ("trips", "reviews", "passengers") and (r.question or "").strip()]
    assert {r.question_id for r in out if r.status == "ok"} == {r.question_id for r in known}
