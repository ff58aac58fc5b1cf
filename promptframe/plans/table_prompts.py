"""Fill a new column of any table with a model's replies to a prompt template.

A template names the table's columns in braces, as in ``Translate this: {text}``.
The prompts are column expressions, and each distinct prompt is sent once however many
rows share it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.operators.backends import REPLY_SETTINGS, backend_from_conf
from promptframe.operators.inference import generate
from promptframe.session import materialize, stage_folder
from promptframe.sources.tables import read_table, write_stage

TRANSLATION_TEMPLATE = "Translate this review into English: {text}"
ADDED_COLUMNS = ["prompt", "response", "error"]
_PLACEHOLDER = re.compile(r"\{([^{}]+)\}")


def filled_template(template: str, columns: list[str]) -> Column:
    """The template with each ``{column}`` replaced by the row's value as text; NULL if a value is.

    Values are put in as they are, so braces in them are never filled in again.  A name that isn't
    among ``columns`` is an error.
    """
    parts = _PLACEHOLDER.split(template)
    missing = sorted(set(parts[1::2]) - set(columns))
    if missing:
        raise ValueError(f"the template names columns that the table lacks: {', '.join(missing)}")
    return F.concat(*[F.col(f"`{part.replace('`', '``')}`").cast("string") if i % 2 else F.lit(part)
                      for i, part in enumerate(parts)])


def prompt_rows(rows: DataFrame, template: str, backend, on_error: str = "record") -> DataFrame:
    """Every row with ``prompt``, ``response`` and ``error``.

    ``error`` is 'null_value' where the template needs a value that is NULL (no call is made), 'model_error'
    where the call failed after its retries, and else NULL.  With ``on_error='raise'`` a failed
    call stops the job.
    """
    taken = {c.lower() for c in rows.columns} & set(ADDED_COLUMNS)
    if taken:
        raise ValueError(f"the table already has columns named {', '.join(sorted(taken))}")
    prompted = rows.withColumn("prompt", filled_template(template, rows.columns))
    distinct = prompted.select(F.col("prompt").alias("sent")).where(F.col("sent").isNotNull()).distinct()
    replies = materialize(generate(distinct, "sent", backend, REPLY_SETTINGS, output="response", error="failure",
                                   on_error=on_error))
    error = F.when(F.col("prompt").isNull(), F.lit("null_value")).when(F.col("failure").isNotNull(), F.lit("model_error"))
    return (prompted.join(replies, F.col("prompt") == F.col("sent"), "left")
            .withColumn("error", error).select(*[f"`{c.replace('`', '``')}`" for c in rows.columns], *ADDED_COLUMNS))


def table_prompt_job(spark: SparkSession, source: str | None, table: str = "reviews",
                     template: str = TRANSLATION_TEMPLATE, on_error: str = "record", backend=None,
                     output: str | None = None) -> DataFrame:
    """Prompt the model with every row of table ``t`` and write ``t_processed``, overwriting."""
    answered = prompt_rows(read_table(spark, source, table), template, backend or backend_from_conf(spark), on_error)
    return write_stage(answered, stage_folder(spark, "table_prompt_job", source, output), table, "processed")
