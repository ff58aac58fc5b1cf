"""Votes on the answers of drafted queries, against results compared row by row."""
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from promptframe.operators.fingerprints import result_fingerprint, row_fingerprint
from promptframe.plans import votes


def _value(v):
    if isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
        return ("number", float(f"{float(v):.8e}")) if not isinstance(v, int) else ("number", v)
    return (type(v).__name__, str(v))


def test_winning_answer_is_stored(spark, sf0001, scratch):
    # Made-up drafts: two agree in other words, the first of all stands alone, one fails and one is refused.
    texts = ["SELECT 0 AS n", "SELECT count(*) AS n FROM trips", "SELECT sum(1.0D) AS total FROM trips", "SELECT 1 / 0", "DROP TABLE trips"]
    drafts = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "draft_id long, question_id long, reply string").withColumn(
        "drafted_at", F.current_timestamp())
    questions = spark.createDataFrame([(1, "trips", "How many?"), (2, "trips", "how  MANY? "), (3, None, "Why?")],
                                      "question_id long, table_name string, question string")
    got = {tuple(r) for r in votes.vote_on_answers(spark, sf0001, questions, drafts, scratch).collect()}
    assert got == {("trips", "how many?", 5, 3, 2, 1, 1), (None, "why?", 0, 0, 0, None, None)}
    trips = spark.read.parquet(f"{sf0001}/trips.parquet").count()
    assert [r.answer for r in spark.read.parquet(f"{scratch}/winning_answers").collect()] == [f'{{"n":{trips}}}']


def test_questions_share_the_rows_of_their_winner(spark, sf0001, scratch):
    # Made-up questions that are told apart by a word and have the same draft.
    ids = range(1, 6)
    questions = spark.createDataFrame([(i, "trips", f"Which {i}?") for i in ids], "question_id long, table_name string, question string")
    drafts = spark.createDataFrame([(i, i, "SELECT id FROM range(7)") for i in ids], "draft_id long, question_id long, reply string").withColumn(
        "drafted_at", F.current_timestamp())
    votes.vote_on_answers(spark, sf0001, questions, drafts, scratch)
    rows = spark.read.parquet(f"{scratch}/winning_answers")
    of_question = spark.read.parquet(f"{scratch}/winning_answers_index")
    assert rows.count() == 7 and of_question.join(rows, "query_key").groupBy("question_key").count().where("count = 7").count() == 5


@pytest.mark.parametrize("a,b,same", [
    ("1, 2.50", "1.0D, 2.5D", True), ("0.1D + 0.2D", "0.3", True), ("1", "'1'", False), ("NULL", "''", False), ("NULL", "CAST(NULL AS INT)", True),
    ("9007199254740993", "9007199254740992", False), ("1, 2", "2, 1", False), ("'ab', 'c'", "'a', 'bc'", False), ("1/3D", "0.333", False)])
def test_values_are_compared_by_value(spark, a, b, same):
    prints = [df.select(row_fingerprint(df).alias("r")).agg(result_fingerprint(F.col("r"))).first()[0]
              for df in (spark.sql(f"SELECT {x}") for x in (a, b))]
    assert (prints[0] == prints[1]) == same
