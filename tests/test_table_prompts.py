"""Model jobs over whole tables: prompt templates, digests in rounds, release checks and explained answers."""

import os

import pytest

from promptframe.operators.backends import ModelError, RecordedBackend, prompt_digest
from promptframe.plans import answers as A
from promptframe.plans import digests as D
from promptframe.plans import judgements as J
from promptframe.plans import replies as RL
from promptframe.plans import reviews as R
from promptframe.plans import table_prompts as P
from tests.oracle import assert_same


class Scripted:
    """Replies by a function of the prompt, and notes each call as a file in a folder."""

    def __init__(self, folder, reply):
        self.folder, self.reply = folder, reply

    def __call__(self):
        return self

    def complete(self, prompt, config):
        with open(os.path.join(self.folder, os.urandom(8).hex()), "w", encoding="utf-8") as file:
            file.write(prompt)
        return self.reply(prompt)

    def prompts(self):
        return [open(os.path.join(self.folder, name), encoding="utf-8").read() for name in os.listdir(self.folder)]


@pytest.fixture
def calls(tmp_path):
    folder = tmp_path / "calls"
    folder.mkdir()
    return str(folder)


def test_values_fill_a_template_as_they_are(spark, calls):
    # Made-up rows: a value with a placeholder in it, a repeated row, and a missing value.
    rows = [(1, "{b} %s '\n", "x"), (2, "same", "y"), (3, "same", "y"), (4, None, "z")]
    df = spark.createDataFrame(rows, "a long, `te.xt` string, b string")
    got = {r.a: r for r in P.prompt_rows(df, "Say {te.xt} to {b}{}", Scripted(calls, prompt_digest)).collect()}
    assert got[1].prompt == "Say {b} %s '\n to x{}" and got[1].response == prompt_digest(got[1].prompt)
    assert got[2].response == got[3].response == prompt_digest("Say same to y{}")
    assert (got[4].prompt, got[4].response, got[4].error) == (None, None, "null_value")
    assert len(os.listdir(calls)) == 2
    with pytest.raises(ValueError, match="lacks: c"):
        P.prompt_rows(df, "{c}", Scripted(calls, prompt_digest))
    assert len(os.listdir(calls)) == 2


def test_failed_calls_are_recorded(spark):
    df = spark.createDataFrame([("hello",)], "a string")
    row = P.prompt_rows(df, "{a}", RecordedBackend({})).first()
    assert (row.response, row.error) == (None, "model_error")


def test_every_row_of_a_named_table_is_prompted(spark, sf0001):
    out = P.table_prompt_job(spark, sf0001)
    reviews = R.reviews_table(spark, sf0001)
    assert out.columns == ["review_id", "label", "text", "prompt", "response", "error"]
    assert out.select(*reviews.columns).exceptAll(reviews).isEmpty() and out.count() == reviews.count()


def test_digest_reads_every_text_in_short_prompts(spark, calls):
    # Made-up texts: many short ones, and one longer than several prompts.
    texts = [("a", i, f"<{i}>" + "word " * (i % 9)) for i in range(300)] + [("a", 300, "0123456789" * 150), ("b", 1, "alone")]
    model = Scripted(calls, lambda prompt: prompt_digest(prompt)[:20])
    got = {r.group: r.summary for r in D.digest(spark.createDataFrame(texts, "group string, id long, text string"), model, 500).collect()}
    prompts = model.prompts()
    assert set(got) == {"a", "b"} and all(len(s) == 20 for s in got.values())
    assert max(map(len, prompts)) <= 500
    assert all(sum(f"<{i}>" in p for p in prompts) == 1 for i in range(300))
    body = [p[len(D.DIGEST_INSTRUCTION):] for p in prompts]
    assert sum(c in "0123456789" for p in body if "0123456789" in p and "<" not in p for c in p) >= 1000


def test_a_failed_call_leaves_no_partial_summary(spark, calls):
    def reply(prompt):
        if "broken" in prompt:
            raise ModelError("down", retryable=False)
        return "fine"

    texts = [("a", i, "good text " * 9) for i in range(20)] + [("a", 20, "broken"), ("b", 1, "good")]
    got = {r.group: r.summary for r in D.digest(spark.createDataFrame(texts, "group string, id long, text string"),
                                                Scripted(calls, reply), 500).collect()}
    assert got == {"a": None, "b": "fine"}


def test_a_model_that_never_shortens_is_an_error(spark, calls):
    texts = spark.createDataFrame([("a", i, "text") for i in range(200)], "group string, id long, text string")
    with pytest.raises(RuntimeError, match="shorter"):
        D.digest(texts, Scripted(calls, lambda prompt: prompt_digest(prompt) * 10), 500)


def test_review_digest_has_a_row_per_route(spark, sf0001):
    rows = {r.route: r for r in D.review_digest(spark, sf0001).collect()}
    assert set(rows) == {"apology", "thanks"} and all(r.summary for r in rows.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reply_cost_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(RL.review_reply_cost_by_day(spark, path), RL.REVIEW_REPLY_COST_BY_DAY_SQL, path, ["reply_log", "reviews"])


def test_only_a_clear_answer_releases_a_reply(spark, calls):
    # Made-up reviews and replies.
    reviews = spark.createDataFrame([(1, "0", "bad"), (2, "4", "good"), (3, "4", "fine"), (4, "x", "odd"), (5, "1", None)],
                                    "review_id long, label string, text string")
    replies = spark.createDataFrame([(1, "sorry"), (2, "thanks"), (3, "hm"), (4, "a"), (5, "b"), (9, "c")],
                                    "review_id long, response string")

    def reply(prompt):
        return " Fits\n" if "sorry" in prompt else "FAILS" if "thanks" in prompt.split("Reply:")[1] else "It fits."

    got = {r.review_id: (r.verdict, r.released) for r in J.release_verdicts(reviews, replies, Scripted(calls, reply)).collect()}
    assert got == {1: ("fits", True), 2: ("fails", False), 3: ("unclear", False), 4: ("not_checked", False), 5: ("not_checked", False)}


def test_release_check_covers_every_logged_reply(spark, sf001):
    out = J.reply_release_check(spark, sf001)
    known = RL.logged_replies(RL.reply_log_table(spark, sf001)).join(R.reviews_table(spark, sf001), "review_id", "left_semi")
    assert out.count() == known.count() > 0


def test_answers_are_explained_in_the_order_of_the_query(spark, sf0001, calls, scratch):
    # Made-up questions; the model writes a safe query, a failing one or an unsafe one.
    questions = spark.createDataFrame(
        [(1, "reviews", "lowest ids?"), (2, "reviews", "fail"), (3, "trips", "drop it"), (4, "bikes", "?"), (5, "trips", " ")],
        "question_id long, table_name string, question string")

    def reply(prompt):
        if prompt.startswith(A.ANSWER_INSTRUCTION):
            return "explained"
        return ("SELECT review_id FROM reviews ORDER BY review_id DESC" if "lowest" in prompt.splitlines()[-1]
                else "SELECT 1 / 0 AS x FROM reviews" if prompt.endswith("fail") else "DROP TABLE trips")

    model = Scripted(calls, reply)
    got = {r.question_id: r for r in A.explain_answers(spark, sf0001, questions, model, scratch).collect()}
    assert {i: r.status for i, r in got.items()} == {1: "answered", 2: "query_error", 3: "rejected", 4: "unknown_table", 5: "no_question"}
    ids = sorted((r.review_id for r in R.reviews_table(spark, sf0001).collect()), reverse=True)
    assert got[1].answer_rows == len(ids) and got[2].answer_rows is None
    prompt = next(p for p in model.prompts() if p.startswith(A.ANSWER_INSTRUCTION))
    assert prompt.splitlines()[3:] == [f'{{"review_id":{i}}}' for i in ids[:50]]
    assert spark.read.parquet(scratch + "/answers_by_question").count() == len(ids)
    assert len(model.prompts()) == 4
