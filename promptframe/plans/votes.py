"""The answer that most recorded drafts of a question agree on."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.text import is_blank, squeeze_spaces
from promptframe.operators.fingerprints import result_fingerprint, row_fingerprint
from promptframe.plans.questions import (
    check_drafts, drafts_table, query_key_column, questions_table, run_queries, store_answers, table_key,
)
from promptframe.session import materialize, run_folder

QUESTION = ["table", "question_key"]


def vote_on_answers(spark: SparkSession, source: str, questions: DataFrame, drafts: DataFrame, folder: str) -> DataFrame:
    """One row for each distinct question, with the votes for its winning answer.

    Every accepted text runs once, and its rows are stored with their fingerprints, so the votes and the
    table ``winning_answers`` in ``folder`` rest on the same run.  Questions with the same winner share its rows there;
    ``winning_answers_index`` has the ``query_key`` of each question.  A question is its table and its text
    without case and spacing.  Of answers with equally many votes, the one with the smallest draft wins.
    """
    asked = questions.where(~is_blank(F.col("question"))).select(
        "question_id", table_key(F.col("table_name")).alias("table"),
        squeeze_spaces(F.lower(F.col("question"))).alias("question_key"))
    checked = materialize(check_drafts(drafts, questions).select(
        "draft_id", "question_id", "table", "query", "accepted", query_key_column().alias("query_key")))
    answers, failures = run_queries(spark, source, checked.where("accepted"), folder, fingerprint=row_fingerprint)
    results = answers.groupBy("query_key").agg(
        F.count("*").alias("answer_rows"), result_fingerprint(F.col("fingerprint")).alias("result"))
    ran = checked.where("accepted").join(failures.select("query_key").distinct(), "query_key", "left_anti").join(
        results, "query_key", "left").select(
        "draft_id", "query_key", F.coalesce("answer_rows", F.lit(0)).alias("answer_rows"),
        F.coalesce("result", F.lit("no rows")).alias("result"))
    every = asked.join(checked.select("draft_id", "question_id"), "question_id", "left").join(ran, "draft_id", "left")
    # Counts for each answer first: a question with very many drafts is never in one task as a whole.
    by_answer = every.groupBy(*QUESTION, "result").agg(
        F.count("draft_id").alias("drafts"),
        F.min(F.struct("draft_id", "answer_rows", "query_key")).alias("first"))
    finished = F.col("result").isNotNull()
    best = F.min(F.when(finished, F.struct((-F.col("drafts")).alias("order"), F.col("first.draft_id").alias("draft_id"),
                                           F.col("first.answer_rows").alias("answer_rows"), F.col("first.query_key").alias("query_key"))))
    voted = materialize(by_answer.groupBy(*QUESTION).agg(
        F.sum("drafts").alias("drafts"), F.coalesce(F.sum(F.when(finished, F.col("drafts"))), F.lit(0)).alias("finished"),
        best.alias("best")))
    winners = voted.where("best IS NOT NULL").select(*QUESTION, F.col("best.query_key").alias("query_key"))
    store_answers(answers, winners, posixpath.join(folder, "winning_answers"))
    return voted.select(*QUESTION, "drafts", "finished", F.coalesce(-F.col("best.order"), F.lit(0)).alias("votes"),
                        "best.draft_id", "best.answer_rows")


def question_answer_vote(spark: SparkSession, source: str) -> DataFrame:
    """The answer to each distinct question that most of its recorded drafts give, with its complete rows stored."""
    folder = run_folder(spark, "question_answer_vote")
    return vote_on_answers(spark, source, questions_table(spark, source), drafts_table(spark, source), folder)
