"""Questions answered in prose: draft a query, check it, run it, and explain its result."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptframe.functions.prompts import template
from promptframe.operators.backends import REPLY_SETTINGS, backend_from_conf
from promptframe.operators.inference import generate
from promptframe.plans.questions import (
    check_drafts, draft_queries, query_key_column, questions_table, run_queries, store_answers,
)
from promptframe.session import materialize, run_folder
from promptframe.sources.tables import write_table

EXPLAINED_ROWS = 50
ANSWER_INSTRUCTION = "Answer the question in plain words from the result of a query. Each line holds one row of the result."


def result_samples(answers: DataFrame, rows: int = EXPLAINED_ROWS) -> DataFrame:
    """For each query its number of rows, and the first ``rows`` of them as lines of JSON, in the query's order."""
    first = Window.partitionBy("query_key").orderBy("position")
    top = answers.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= rows)
    lines = top.groupBy("query_key").agg(F.array_sort(F.collect_list(F.struct("_n", "answer"))).alias("_rows")).select(
        "query_key", F.array_join("_rows.answer", "\n").alias("sample"))
    return answers.groupBy("query_key").agg(F.count("*").alias("answer_rows")).join(lines, "query_key")


def explain_answers(spark: SparkSession, source: str, questions: DataFrame, backend, folder: str) -> DataFrame:
    """One row for each question, with ``status``, the drafted ``query``, ``answer_rows`` and ``explanation``.

    Drafts are stored before they are checked, and only an accepted text runs.  The complete
    results are in the table ``answers_by_question`` of ``folder``, those of equal queries once;
    ``answers_by_question_index`` has the ``query_key`` of each question.
    """
    drafted = materialize(draft_queries(spark, source, questions, backend))
    drafts = drafted.where("status = 'drafted'").select(
        F.col("question_id").alias("draft_id"), "question_id", "reply", F.current_timestamp().alias("drafted_at"))
    accepted = materialize(check_drafts(drafts, questions).where("accepted").select(
        "question_id", query_key_column().alias("query_key"), "table", "query"))
    answers, failures = run_queries(spark, source, accepted, folder)
    store_answers(answers, accepted.select("question_id", "query_key"), posixpath.join(folder, "answers_by_question"))
    ran = (accepted.select("question_id", "query_key").join(questions.select("question_id", "question"), "question_id")
           .join(failures, "query_key", "left").join(result_samples(answers), "query_key", "left")
           .withColumn("answer_rows", F.when(F.col("error").isNull(), F.coalesce("answer_rows", F.lit(0)))))
    prompt = F.when(F.col("error").isNull(), template(
        F.lit(ANSWER_INSTRUCTION), F.concat(F.lit("Question: "), F.col("question")),
        F.concat(F.lit("Rows in the result: "), F.col("answer_rows").cast("string")),
        F.coalesce("sample", F.lit("")), sep="\n"))
    explained = generate(ran.select("question_id", "error", "answer_rows", prompt.alias("_prompt")), "_prompt", backend,
                         REPLY_SETTINGS, output="explanation", error="_failure", on_error="record", require_text=True)
    found = explained.select("question_id", "answer_rows", "explanation", F.when(F.col("error").isNotNull(), "query_error")
                             .when(F.col("explanation").isNotNull(), "answered").otherwise("model_error").alias("outcome"))
    status = F.when(F.col("status") != "drafted", F.col("status")).otherwise(F.coalesce("outcome", F.lit("rejected")))
    return write_table(drafted.join(found, "question_id", "left").select(
        "question_id", "table", status.alias("status"), "query", "answer_rows", "explanation"), posixpath.join(folder, "explained"))


def question_answer_explained(spark: SparkSession, source: str, backend=None) -> DataFrame:
    return explain_answers(spark, source, questions_table(spark, source), backend or backend_from_conf(spark),
                           run_folder(spark, "question_answer_explained"))
