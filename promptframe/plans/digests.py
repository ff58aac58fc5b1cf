"""Summarise more text than one prompt can hold, in rounds.

The first round summarises the texts, many to a prompt; each later round summarises the
replies of the one before, until one is left for each group.  Prompts are packed from
lengths alone: a text takes the prompt in which it starts when all texts are laid end to
end.  That needs running sums only within buckets of bounded size, so a group that holds
most of the rows is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptframe.functions.prompts import rating, rating_route
from promptframe.functions.text import code_points, is_blank
from promptframe.operators.backends import REPLY_SETTINGS, backend_from_conf
from promptframe.operators.inference import generate
from promptframe.plans.reviews import REVIEW_COLUMNS, reviews_table
from promptframe.session import materialize, table_location
from promptframe.sources.tables import write_table

DIGEST_INSTRUCTION = ("Summarise what the following customer reviews, or summaries of reviews, say. "
                      "Keep every point that several of them make:")
BETWEEN_TEXTS = "\n\n"
MAX_PROMPT = 8000
PROMPTS_PER_BUCKET = 1000


def pack_prompts(texts: DataFrame, max_prompt: int = MAX_PROMPT) -> DataFrame:
    """``group`` and ``prompt``: all ``texts`` of a group, in prompts of at most ``max_prompt`` code points.

    ``texts`` has columns ``group``, ``id`` and ``text``.  A text that doesn't fit a prompt is
    cut into consecutive parts.
    """
    room = max_prompt - len(DIGEST_INSTRUCTION)
    longest = room - len(BETWEEN_TEXTS)
    if longest < 1:
        raise ValueError(f"max_prompt must be over {max_prompt - longest}")
    starts = F.sequence(F.lit(0), F.floor((code_points(F.col("text")) - 1) / longest).cast("int"))
    parts = texts.select("group", "id", "text", F.explode(starts).alias("part")).withColumn(
        "text", F.substring(F.col("text"), F.col("part") * longest + 1, F.lit(longest))).withColumn(
        "size", code_points(F.col("text")) + len(BETWEEN_TEXTS))
    sizes = parts.groupBy("group").agg(F.ceil(F.sum("size") / (room * PROMPTS_PER_BUCKET)).alias("buckets"))
    dealt = parts.join(sizes, "group").withColumn("bucket", F.pmod(F.xxhash64("id"), F.col("buckets")))
    # Texts over half a prompt go alone.  The others start within the same half, so they end within a whole one.
    alone = F.col("size") > room / 2
    in_order = Window.partitionBy("group", "bucket", "alone").orderBy("id", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(in_order), F.lit(0))
    count = F.count("*").over(in_order)
    placed = dealt.withColumn("alone", alone).withColumn(
        "place", F.when(F.col("alone"), count).otherwise(F.floor(before / (room / 2))))
    ordered = F.array_sort(F.collect_list(F.struct("id", "part", "text")))
    return placed.groupBy("group", "bucket", "alone", "place").agg(ordered.alias("texts")).select(
        "group", F.concat(F.lit(DIGEST_INSTRUCTION + BETWEEN_TEXTS), F.array_join("texts.text", BETWEEN_TEXTS)).alias("prompt"))


def digest(texts: DataFrame, backend, max_prompt: int = MAX_PROMPT) -> DataFrame:
    """``group`` and ``summary``, one row for each group of ``texts``.

    A group in which a call still fails after its retries has no summary, rather than one that
    lacks some texts.  A model whose replies don't get shorter would never come to an end; that is an error.
    """
    done: DataFrame | None = None
    size = None
    while True:
        replied = materialize(generate(pack_prompts(texts, max_prompt), "prompt", backend, REPLY_SETTINGS,
                                       output="reply", error="failure", on_error="record", require_text=True))
        groups = replied.groupBy("group").agg(F.count("*").alias("prompts"), F.count("failure").alias("failed"),
                                              F.max("reply").alias("reply"))
        over = (F.col("prompts") == 1) | (F.col("failed") > 0)
        ended = groups.where(over).select("group", F.when(F.col("failed") == 0, F.col("reply")).alias("summary"))
        done = ended if done is None else done.unionByName(ended)
        open_groups = groups.where(~over).select("group")
        texts = replied.join(open_groups, "group", "left_semi").select(
            "group", F.xxhash64("prompt").alias("id"), F.col("reply").alias("text"))
        last, size = size, texts.agg(F.sum(code_points(F.col("text")))).first()[0]
        if size is None:
            return done
        if last is not None and size >= last:
            raise RuntimeError("the model's summaries don't get shorter")


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """``group`` (the reply route), ``id`` and ``text`` of reviews with a valid rating and some text."""
    route: Column = rating_route(rating(F.col("label")))
    return reviews.select(route.alias("group"), F.col("review_id").alias("id"), "text").where(
        F.col("group").isNotNull() & ~is_blank(F.col("text")))


def review_digest(spark: SparkSession, source: str, max_prompt: int = MAX_PROMPT, backend=None) -> DataFrame:
    """What all reviews say, complaints and praise apart: ``route``, ``num_reviews`` and ``summary``."""
    texts = usable_reviews(reviews_table(spark, source, REVIEW_COLUMNS))
    counts = texts.groupBy("group").agg(F.count("*").alias("num_reviews"))
    summaries = digest(texts, backend or backend_from_conf(spark), max_prompt)
    return write_table(counts.join(summaries, "group").select(F.col("group").alias("route"), "num_reviews", "summary"),
                       table_location(spark, "review_digest", scope=source))
