"""Questions answered as they arrive: draft, check, run, append."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.plans.questions import (
    answer_drafts, check_drafts, draft_queries, drafts_table, recorded_draft, stored_answers, table_contexts,
    unanswered_questions, with_answer_rows,
)
from promptframe.session import table_location
from promptframe.streaming.common import batch_folder, drain, read_batches, stream_table

OUTCOME_SCHEMA = T.StructType([
    T.StructField("draft_id", T.LongType()), T.StructField("question_id", T.LongType()),
    T.StructField("table", T.StringType()), T.StructField("query", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("answer", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("answer_draft_id", T.LongType()),
    T.StructField("run", T.StringType()), T.StructField("answer_key", T.StringType()),
])


def answer_stream(spark: SparkSession, source: str, questions: DataFrame,
                  drafter: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str) -> DataFrame:
    """For each micro-batch of questions: draft, check, run accepted queries, write answers.

    ``drafter(questions)`` returns drafts (draft_id, question_id, reply,
    drafted_at).  Rejected drafts are written with status 'rejected' and the
    reason, and questions without a draft with 'no_draft', so none is lost.

    Answer rows are written once, below ``<sink>_answers``. A batch that is run again writes them to a new folder, and
    its outcomes in ``sink``, written last, name the folder that counts.
    """
    answers_folder = sink + "_answers"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = batch_folder(sink, batch_id)
        drafts = drafter(batch)
        checked = check_drafts(drafts, batch)
        outcomes, _ = answer_drafts(spark, source, checked, posixpath.join(answers_folder, uuid.uuid4().hex))
        outcomes = outcomes.unionByName(unanswered_questions(batch, checked), allowMissingColumns=True)
        outcomes.write.mode("overwrite").parquet(target)

    drain(questions.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
          .queryName("question_answers"))
    return with_answer_rows(read_batches(spark, sink, OUTCOME_SCHEMA), stored_answers(spark, answers_folder))


def model_drafts(spark: SparkSession, source: str, backend) -> Callable[[DataFrame], DataFrame]:
    """A drafter that asks the model once per arriving question; the tables are sampled once, before the first."""
    contexts = table_contexts(spark, source)

    def drafter(batch: DataFrame) -> DataFrame:
        drafted = draft_queries(spark, source, batch, backend, contexts).where(F.col("status") == F.lit("drafted"))
        return drafted.select(F.col("question_id").alias("draft_id"), "question_id", "reply",
                              F.current_timestamp().alias("drafted_at"))

    return drafter


def question_answer_stream(spark: SparkSession, source: str, backend=None) -> DataFrame:
    """Answer arriving questions: drafted by ``backend`` when given, else by their first recorded reply."""
    if backend is not None:
        drafter = model_drafts(spark, source, backend)
    else:
        recorded = recorded_draft(drafts_table(spark, source), 1)

        def drafter(batch: DataFrame) -> DataFrame:
            return recorded.join(batch.select("question_id"), "question_id", "left_semi")

    base = table_location(spark, "questions_answer_stream", scope=source)
    stream = stream_table(spark, source, "questions")
    return answer_stream(spark, source, stream, drafter, base + "/sink", base + "/checkpoint")
