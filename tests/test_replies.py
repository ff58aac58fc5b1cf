"""Reply-run audits, resuming from a request log, retry rounds and the CSV reply job."""

import os

import re

import pytest

from promptframe.operators.backends import DigestBackend, ModelError, prompt_digest
from promptframe.plans import replies as RL
from promptframe.plans import reviews as R
from tests.oracle import assert_same


@pytest.mark.parametrize("fn,sql", [(RL.reply_log_summary, RL.REPLY_LOG_SUMMARY_SQL),
                                    (RL.reply_log_daily, RL.REPLY_LOG_DAILY_SQL)],
                         ids=["reply_log_summary", "reply_log_daily"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_log_audits_match_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    assert_same(fn(spark, path), sql, path, ["reply_log", "reviews"])


class _Counter:
    def __init__(self, folder):
        self.folder = folder

    def complete(self, prompt, config):
        open(os.path.join(self.folder, prompt_digest(prompt + str(os.getpid()) + str(id(self)))), "a").close()
        return prompt_digest(prompt)


class CountingDigest:
    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return _Counter(self.folder)


def test_resume_reuses_log_and_second_run_makes_no_calls(spark, sf001, scratch):
    calls = os.path.join(scratch, "calls")
    os.makedirs(calls)
    reviews = R.reviews_table(spark, sf001, R.REVIEW_COLUMNS)
    log = RL.reply_log_table(spark, sf001)
    first = RL.resume_replies(reviews, log, CountingDigest(calls), scratch + "/newlog", scratch + "/out1")
    rows = {r.review_id: r for r in first.collect()}
    assert len(rows) == reviews.count()
    done = {r.review_id: r.response for r in RL.logged_replies(log).collect()}
    for rid, r in rows.items():
        if rid in done:
            assert r.source == "log" and r.response == done[rid]
        else:
            assert r.source in ("model", "skipped")
            assert (r.response is None) == (r.source == "skipped")
    n_first = len(os.listdir(calls))
    assert n_first == sum(1 for r in rows.values() if r.source == "model")
    log2 = log.unionByName(spark.read.parquet(scratch + "/newlog").select(*RL.LOG_COLUMNS))
    RL.resume_replies(reviews, log2, CountingDigest(calls), scratch + "/newlog", scratch + "/out2").count()
    assert len(os.listdir(calls)) == n_first


def test_logged_reply_choice(spark):
    # Made-up log rows: a tie on time is broken by attempt, then by the smaller response.
    import datetime as dt
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [(1, 1, "ok", "old", None, t1), (1, 2, "ok", "zeta", None, t2), (1, 2, "ok", "alpha", None, t2),
            (2, 1, "ok", "  ", None, t2), (2, 1, "error", None, "x", t2), (3, 1, "ok", "b", None, t2),
            (3, 2, "ok", "a", None, t1)]
    log = spark.createDataFrame(rows, "review_id long, attempt int, status string, response string, "
                                      "error string, finished_at timestamp")
    got = {r.review_id: r.response for r in RL.logged_replies(log).collect()}
    assert got == {1: "alpha", 3: "b"}


class _AlwaysFails:
    def complete(self, prompt, config):
        raise ModelError("down")


class FailingBackend:
    def __call__(self):
        return _AlwaysFails()


def test_retry_rounds(spark, sf001, scratch):
    named = R.add_names(R.reviews_table(spark, sf001, R.REVIEW_COLUMNS))
    ok = RL.retry_replies(named, DigestBackend(), scratch + "/log1", scratch + "/o1", max_attempts=3)
    rows = ok.collect()
    assert all((r.status == "ok" and r.attempts == 1) or (r.status == "skipped" and r.attempts == 0) for r in rows)
    bad = RL.retry_replies(named, FailingBackend(), scratch + "/log2", scratch + "/o2", max_attempts=3).collect()
    called = [r for r in bad if r.status != "skipped"]
    assert called and all(r.attempts == 3 and r.status == "error" and r.response is None for r in called)
    log = spark.read.parquet(scratch + "/log2")
    assert log.count() == 3 * len(called)


def test_reply_job_raises_when_asked_to(spark, sf0001):
    # With on_error='raise' a request that still fails after its retries fails the job.
    with pytest.raises(Exception):
        R.review_reply_job(spark, sf0001, on_error="raise", backend=FailingBackend()).count()
    recorded = R.review_reply_job(spark, sf0001, on_error="record", backend=FailingBackend()).collect()
    assert {r.error for r in recorded} <= {"invalid_label", "no_text", "model_error"}
    assert any(r.error == "model_error" for r in recorded)


class _FailsTwice:
    """Made-up model: times out, then sends a blank reply, then answers."""

    def __init__(self):
        self.asked = {}

    def complete(self, prompt, config):
        self.asked[prompt] = self.asked.get(prompt, 0) + 1
        if self.asked[prompt] == 1:
            raise ModelError("too slow", kind="timeout")
        return " " if self.asked[prompt] == 2 else "Thank you."


class FailsTwice:
    def __call__(self):
        return _FailsTwice()


def test_resume_logs_every_request(spark, scratch):
    reviews = spark.createDataFrame([(1, "4", "Good."), (2, "bad label", "Odd.")], R.REVIEW_SCHEMA)
    log = spark.createDataFrame([(1, 1, "error", None, "model_error", None)],
                                "review_id long, attempt int, status string, response string, error string, finished_at timestamp")
    out = RL.resume_replies(reviews, log, FailsTwice(), scratch + "/log", scratch + "/out")
    assert {(r.review_id, r.response, r.source) for r in out.collect()} == {(1, "Thank you.", "model"), (2, None, "skipped")}
    logged = sorted((r.attempt, r.status, r.response, r.error) for r in spark.read.parquet(scratch + "/log").collect())
    assert logged == [(2, "timeout", None, "model_error"), (3, "error", None, "model_error"), (4, "ok", "Thank you.", None)]
