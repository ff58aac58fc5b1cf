"""The batched model-call operator: alignment, retries, concurrency and call counts."""

import hashlib
import os
import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from promptframe.operators.backends import (
    BACKEND_CONF, BACKEND_VARIABLE, DigestBackend, GenerationConfig, HttpBackend, ModelError, ModelTimeout,
    backend_from_conf, prompt_digest, tgi_request,
)
from promptframe.operators.inference import CallPolicy, call_tasks, complete_all, generate
from promptframe.plans.reviews import review_reply_job


class _Flaky:
    """Fails the first ``fails`` calls for each prompt, then answers with its digest."""

    def __init__(self, fails, kind):
        self.fails, self.kind, self.seen = fails, kind, {}

    def complete(self, prompt, config):
        n = self.seen.get(prompt, 0)
        self.seen[prompt] = n + 1
        if n < self.fails:
            raise ModelTimeout() if self.kind == "timeout" else ModelError("boom")
        return prompt_digest(prompt)


class FlakyBackend:
    def __init__(self, fails=2, kind="error"):
        self.fails, self.kind = fails, kind

    def __call__(self):
        return _Flaky(self.fails, self.kind)


class _Jittery:
    """Answers after a random delay and records the most requests in flight at once."""

    def __init__(self, log_dir):
        self.lock = threading.Lock()
        self.in_flight = 0
        self.peak = 0
        self.log_dir = log_dir

    def complete(self, prompt, config):
        with self.lock:
            self.in_flight += 1
            self.peak = max(self.peak, self.in_flight)
        time.sleep(random.random() * 0.01)
        with self.lock:
            self.in_flight -= 1
        with open(os.path.join(self.log_dir, f"{os.getpid()}-{threading.get_ident()}-{id(self)}"), "w") as f:
            f.write(str(self.peak))
        return prompt_digest(prompt)


class JitteryBackend:
    def __init__(self, log_dir):
        self.log_dir = log_dir

    def __call__(self):
        return _Jittery(self.log_dir)


class _Counting:
    def __init__(self, log_dir):
        self.log_dir = log_dir

    def complete(self, prompt, config):
        with open(os.path.join(self.log_dir, hashlib.md5(f"{prompt}{time.time_ns()}{random.random()}".encode()).hexdigest()), "w"):
            pass
        return "reply"


class CountingBackend:
    def __init__(self, log_dir):
        self.log_dir = log_dir

    def __call__(self):
        return _Counting(self.log_dir)


def _prompts(spark, n=200):
    rows = [(i, None if i % 17 == 0 else f"prompt {i} with {{}} and %s") for i in range(n)]
    return spark.createDataFrame(rows, "id long, p string").repartition(4)


def test_replies_land_on_their_own_rows(spark, scratch):
    df = _prompts(spark)
    out = generate(df, "p", JitteryBackend(scratch), batch_size=16, concurrency=4).collect()
    assert len(out) == 200
    for r in out:
        assert r.response == (None if r.p is None else prompt_digest(r.p))
        assert r.error is None
    peaks = [int(open(os.path.join(scratch, f)).read()) for f in os.listdir(scratch)]
    assert peaks and max(peaks) <= 4


def test_retries_then_succeeds(spark):
    df = _prompts(spark, 40)
    out = generate(df, "p", FlakyBackend(fails=2), retries=2, backoff_seconds=0, attempts="n").collect()
    for r in out:
        if r.p is None:
            assert r.response is None and r.n == 0
        else:
            assert r.response == prompt_digest(r.p) and r.n == 3


def test_exhausted_retries_record_or_raise(spark):
    df = _prompts(spark, 20)
    recorded = generate(df, "p", FlakyBackend(fails=5, kind="timeout"), retries=1, backoff_seconds=0,
                        on_error="record").collect()
    assert all(r.response is None for r in recorded)
    assert {r.error for r in recorded if r.p is not None} == {"timeout"}
    with pytest.raises(Exception):
        generate(df, "p", FlakyBackend(fails=5), retries=1, backoff_seconds=0).collect()


def test_one_call_per_non_null_row(spark, scratch):
    df = spark.createDataFrame([(i, None if i % 3 == 0 else f"p{i}") for i in range(90)], "id long, p string")
    generate(df, "p", CountingBackend(scratch)).write.format("noop").mode("overwrite").save()
    assert len(os.listdir(scratch)) == 60


def test_keeps_columns_and_big_integers(spark):
    big = 2 ** 53 + 1
    df = spark.createDataFrame([(big, "x"), (None, None)], "id long, p string")
    out = generate(df, F.concat(F.lit("q:"), F.col("p")), DigestBackend()).collect()
    assert sorted([r.id for r in out], key=lambda v: (v is None, v)) == [big, None]
    assert {r.response for r in out} == {prompt_digest("q:x"), None}


def test_http_backend_with_injected_transport():
    sent = []

    def transport(url, payload, timeout, headers):
        sent.append((url, payload, timeout, headers))
        return 200, b'{"generated_text": "hello"}'

    # A made-up credential.
    backend = HttpBackend.at("model-host", 8080, transport=transport, headers={"Authorization": "Bearer made-up"})
    client = backend()
    cfg = GenerationConfig(0.4, 128, 40, 0.8)
    assert client.complete("hi", cfg) == "hello"
    url, payload, timeout, headers = sent[0]
    assert headers == {"Content-Type": "application/json", "Authorization": "Bearer made-up"}
    assert "made-up" not in repr(backend)
    assert url == "http://model-host:8080/generate" and timeout == 30.0
    assert b'"max_new_tokens": 128' in payload and tgi_request("hi", cfg)["inputs"] == "hi"

    def failing(url, payload, timeout, headers):
        return 503, b""

    with pytest.raises(ModelError) as e:
        HttpBackend.at("h", 1, transport=failing)().complete("x", cfg)
    assert e.value.retryable


def test_repeated_prompts_are_sent_once_per_task(spark, scratch):
    # 300 rows with only 10 distinct prompts, in one task cut into many small slices.
    df = spark.createDataFrame([(i, f"p{i % 10}") for i in range(300)], "id long, p string").coalesce(1)
    out = generate(df, "p", CountingBackend(scratch), batch_size=4, concurrency=2, num_partitions=None).collect()
    assert len(out) == 300 and {r.response for r in out} == {"reply"}
    assert len(os.listdir(scratch)) == 10


class FlakyTransport:
    """Made-up endpoint: answers 503 to the first request for each prompt, then echoes it.

    Its state is created on first use, in the task, so the object pickles.
    """

    def __init__(self):
        self.state = None

    def __call__(self, url, payload, timeout, headers):
        import json

        if self.state is None:
            self.state = ({}, threading.Lock())
        seen, lock = self.state
        prompt = json.loads(payload)["inputs"]
        with lock:
            n = seen.get(prompt, 0)
            seen[prompt] = n + 1
        if n == 0:
            return 503, b""
        return 200, json.dumps({"generated_text": "re: " + prompt}).encode()


def test_http_backend_through_generate(spark):
    df = _prompts(spark, 60)
    backend = HttpBackend.at("model-host", 8080, transport=FlakyTransport())
    out = generate(df, "p", backend, retries=2, backoff_seconds=0, attempts="n", on_error="record").collect()
    for r in out:
        if r.p is None:
            assert r.response is None and r.n == 0
        else:
            assert r.response == "re: " + r.p and r.n == 2 and r.error is None


def test_no_backend_without_a_setting(spark, monkeypatch):
    setting = spark.conf.get(BACKEND_CONF)
    monkeypatch.delenv(BACKEND_VARIABLE, raising=False)
    spark.conf.unset(BACKEND_CONF)
    try:
        with pytest.raises(ValueError, match="no model backend"):
            backend_from_conf(spark)
        monkeypatch.setenv(BACKEND_VARIABLE, "http://model-host:8080")
        assert backend_from_conf(spark) == HttpBackend("http://model-host:8080")
    finally:
        spark.conf.set(BACKEND_CONF, setting)


class _SlowFirst:
    """Answers the first prompt only once the last one was asked."""

    def __init__(self):
        self.last_asked = threading.Event()

    def complete(self, prompt, config):
        if prompt == "p99":
            self.last_asked.set()
        if prompt == "p0" and not self.last_asked.wait(20):
            raise ModelTimeout()
        return prompt


def test_a_slow_request_holds_up_no_other():
    prompts = [f"p{n}" for n in range(100)]
    with ThreadPoolExecutor(2) as pool:
        outcomes = complete_all(_SlowFirst(), prompts, GenerationConfig(), CallPolicy(batch_size=8, retries=0), pool)
    assert [o.reply for o in outcomes] == prompts


def test_small_tables_are_spread_over_all_cores(spark, sf0001, scratch):
    cores = spark.sparkContext.defaultParallelism
    spark.range(1000).repartition(1).write.parquet(scratch + "/one")
    assert call_tasks(spark.read.parquet(scratch + "/one")) == cores
    assert call_tasks(spark.range(0, 1000, 1, cores)) is None
    replies = review_reply_job(spark, sf0001, backend=DigestBackend(), output=scratch + "/out")
    assert len(replies.inputFiles()) == cores
    few = review_reply_job(spark, sf0001, backend=DigestBackend(), output=scratch + "/few", num_partitions=2)
    assert len(few.inputFiles()) == 2 and few.exceptAll(replies).count() == 0 == replies.exceptAll(few).count()
