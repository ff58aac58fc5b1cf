"""Model judgements on rows: review sentiment and passenger record verdicts.

Both build the prompt as a column expression and call the model through
``generate``; the reply is kept as text and only then normalised by native
expressions.  An unrecognised reply is never read as a positive answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.prompts import rating, rating_route, template
from promptframe.functions.text import strip
from promptframe.operators.backends import REPLY_SETTINGS, backend_from_conf
from promptframe.operators.inference import generate
from promptframe.operators.quality import MISSING_WORDS, PASSENGER_RULES, check_rules, value_text
from promptframe.session import materialize, stage_folder, table_location
from promptframe.sources.tables import write_stage, write_table

# --- sentiment --------------------------------------------------------------

SENTIMENT_INSTRUCTION = ("Is the sentiment of the following customer review negative or positive? "
                         "Answer with one word, negative or positive:")


def sentiment_of(reply: Column) -> Column:
    """'negative' or 'positive' when the reply names exactly one of them, else 'unknown'."""
    low = F.lower(reply)
    neg = low.rlike(r"\bnegative\b")
    pos = low.rlike(r"\bpositive\b")
    return (F.when(neg & ~pos, F.lit("negative")).when(pos & ~neg, F.lit("positive"))
            .otherwise(F.lit("unknown")))


def sentiment_routes(reviews: DataFrame, backend, location: str) -> DataFrame:
    texts = reviews.where(F.col("text").isNotNull())
    replied = generate(texts, template(F.lit(SENTIMENT_INSTRUCTION), F.col("text")), backend, REPLY_SETTINGS,
                       output="_reply", error="_err", on_error="record")
    replied = write_table(replied, location + "_replies")
    s = F.when(F.col("_reply").isNotNull(), sentiment_of(F.col("_reply"))).otherwise(F.lit("unknown"))
    route = F.when(F.col("sentiment") == "negative", F.lit("apology")).when(F.col("sentiment") == "positive", F.lit("thanks"))
    label_route = rating_route(rating(F.col("label")))
    out = (replied.withColumn("sentiment", s).withColumn("route", route)
           .withColumn("label_route", label_route)
           .select("review_id", "sentiment", "route", "label_route",
                   F.when(F.col("route").isNotNull() & F.col("label_route").isNotNull(),
                          F.col("route") == F.col("label_route")).alias("agree")))
    return write_table(out, location)


def review_sentiment_routing(spark: SparkSession, source: str, backend=None) -> DataFrame:
    from promptframe.plans.reviews import REVIEW_COLUMNS, reviews_table

    backend = backend or backend_from_conf(spark)
    return sentiment_routes(reviews_table(spark, source, REVIEW_COLUMNS), backend,
                            table_location(spark, "reviews_sentiment", scope=source))


# --- whether replies may be sent --------------------------------------------

RELEASE_INSTRUCTION = ("Below are a customer's review and a reply to it. The reply's task was: {task}. Does the reply do its "
                       "task and fit the review? Answer with one word, FITS or FAILS.")
RELEASE_TASKS = {"apology": "apologise and offer a discount", "thanks": "thank the customer"}


def release_prompt(route: Column, text: Column, response: Column) -> Column:
    """The task, the review and the reply to judge; NULL if any of them is missing."""
    asked = F.coalesce(*[F.when(route == name, F.lit(RELEASE_INSTRUCTION.replace("{task}", task)))
                         for name, task in RELEASE_TASKS.items()])
    return template(asked, F.lit("Review:"), text, F.lit("Reply:"), response, sep="\n")


def release_verdicts(reviews: DataFrame, replies: DataFrame, backend) -> DataFrame:
    """Each reply (``review_id``, ``response``) to a known review, with the model's verdict on it.

    Only a clear 'fits' releases a reply; an odd answer or a failed call holds it back.
    """
    routed = reviews.select("review_id", "text", rating_route(rating(F.col("label"))).alias("route")).join(replies, "review_id")
    judged = generate(routed.withColumn("_prompt", release_prompt(F.col("route"), F.col("text"), F.col("response"))), "_prompt",
                      backend, REPLY_SETTINGS, output="_reply", error="_err", on_error="record")
    answer = F.lower(strip(F.col("_reply"), unicode=True))
    verdict = F.when(F.col("_prompt").isNull(), F.lit("not_checked")).when(
        answer.isin("fits", "fails"), answer).otherwise(F.lit("unclear"))
    return judged.select("review_id", "route", "response", verdict.alias("verdict")).withColumn(
        "released", F.col("verdict") == "fits")


def reply_release_check(spark: SparkSession, source: str, backend=None, output: str | None = None) -> DataFrame:
    """Judge every logged reply once, and write ``replies_released`` and ``replies_held``, overwriting."""
    from promptframe.plans.replies import logged_replies, reply_log_table
    from promptframe.plans.reviews import REVIEW_COLUMNS, reviews_table

    replies = logged_replies(reply_log_table(spark, source)).select("review_id", "response")
    judged = materialize(release_verdicts(reviews_table(spark, source, REVIEW_COLUMNS), replies,
                                          backend or backend_from_conf(spark)))
    folder = stage_folder(spark, "reply_release_check", source, output)
    released = write_stage(judged.where("released"), folder, "replies", "released")
    return released.unionByName(write_stage(judged.where("not released"), folder, "replies", "held"))


# --- passenger verdicts by a model ------------------------------------------

# A made-up record that follows every rule; each example below changes what it shows.
VALID_RECORD = {"age": "8", "boat": "C", "body": "102", "cabin": "A1", "embarked": "3", "fare": "0",
                "homedest": "Port Ellen", "name": "Ines Okafor", "parch": "9", "pclass": "2", "sex": "1",
                "sibsp": "4", "ticket": "7", "survived": "0"}
# What an example shows: nothing wrong, NULL, a missing-value word, a wrong format, a value out of range.
QUALITY_EXAMPLES = [
    (VALID_RECORD, "OK"),
    (VALID_RECORD | {"homedest": None}, "FAIL: homedest=NULL"),
    (VALID_RECORD | {"name": "Unknown"}, "FAIL: name=Unknown"),
    (VALID_RECORD | {"fare": "12 pounds"}, "FAIL: fare=12 pounds"),
    (VALID_RECORD | {"sibsp": "10"}, "FAIL: sibsp=10"),
]


def _row_lines(values: dict[str, str | None]) -> str:
    """One line for each field: its name, a colon and its quoted value, or NULL without quotes."""
    return "\n".join(f"{r.field}: " + ("NULL" if values[r.field] is None else f"'{values[r.field]}'")
                     for r in PASSENGER_RULES)


def quality_prompt_head() -> str:
    """Answer format, missing-value words, the 14 rules and the worked examples."""
    words = ", ".join(f"'{w}'" for w in MISSING_WORDS)
    rules = "\n".join(f"- {r.field}: {r.description}" for r in PASSENGER_RULES)
    examples = "\n\n".join(f"Record:\n{_row_lines(vals)}\nAnswer: {answer}" for vals, answer in QUALITY_EXAMPLES)
    return (
        "Check whether a passenger record follows the field rules below. Answer OK when every field "
        "follows its rule; otherwise answer FAIL: followed by field=value for each failing field, in the "
        "order the fields are listed, separated by ' - '.\n"
        f"A field is invalid when it is missing: empty (NULL) or one of the words {words}.\n"
        f"Field rules:\n{rules}\n\n{examples}\n\nRecord:\n"
    )


def record_lines(columns: dict[str, Column] | None = None) -> Column:
    """The row as one line per field, with trimmed and quoted values; a missing one is NULL without quotes."""
    cols = columns or {}
    values = [F.when(cols.get(r.field, F.col(r.field)).isNotNull(),
                     F.concat(F.lit("'"), value_text(r, cols.get(r.field, F.col(r.field))), F.lit("'")))
              for r in PASSENGER_RULES]
    lines = [F.concat(F.lit(f"{r.field}: "), F.coalesce(v, F.lit("NULL"))) for r, v in zip(PASSENGER_RULES, values)]
    return F.concat(F.concat_ws("\n", *lines), F.lit("\nAnswer:"))


def quality_prompt() -> Column:
    return F.concat(F.lit(quality_prompt_head()), record_lines())


def model_verdicts(passengers: DataFrame, backend) -> DataFrame:
    """Every row with ``quality``: the model's raw reply (NULL when the call failed)."""
    out = generate(passengers, quality_prompt(), backend, REPLY_SETTINGS, output="quality", error="_err",
                   on_error="record")
    return out.drop("_err")


def quality_check_model_job(spark: SparkSession, source: str | None, table: str = "passengers", backend=None,
                            output: str | None = None) -> DataFrame:
    """Every row of table ``t`` with the model's raw verdict, written to ``t_processed`` (overwrite)."""
    from promptframe.plans.passengers import passengers_table

    backend = backend or backend_from_conf(spark)
    judged = model_verdicts(passengers_table(spark, source, table=table), backend)
    return write_stage(judged, stage_folder(spark, "quality_check_model_job", source, output), table, "processed")


def verdict_kind(reply: Column) -> Column:
    """'OK' or 'FAIL' when the reply starts with one of them, else 'unknown'."""
    head = F.upper(strip(reply))
    return (F.when(head.rlike(r"^FAIL\b"), F.lit("FAIL")).when(head.rlike(r"^OK\b"), F.lit("OK"))
            .otherwise(F.lit("unknown")))


def compare_verdicts(passengers: DataFrame, backend) -> DataFrame:
    """Rule verdict beside the model's, per row, and whether they agree."""
    checked = check_rules(passengers).withColumnRenamed("quality", "rule_quality")
    judged = generate(checked, quality_prompt(), backend, REPLY_SETTINGS, output="model_quality",
                      error="_err", on_error="record")
    rule_kind = F.when(F.col("rule_quality") == "OK", F.lit("OK")).otherwise(F.lit("FAIL"))
    model_kind = verdict_kind(F.col("model_quality"))
    return judged.select(
        "passenger_id", "loaded_at", "rule_quality", "model_quality",
        model_kind.alias("model_verdict"),
        F.when(model_kind != "unknown", model_kind == rule_kind).alias("agree"),
        F.when(model_kind != "unknown", F.upper(strip(F.col("model_quality"))) == F.upper(F.col("rule_quality")))
        .alias("same_fields"))


def passenger_quality_compare(spark: SparkSession, source: str, backend=None) -> DataFrame:
    from promptframe.plans.passengers import passengers_table

    backend = backend or backend_from_conf(spark)
    return write_table(compare_verdicts(passengers_table(spark, source), backend),
                       table_location(spark, "passengers_quality_compare", scope=source))
