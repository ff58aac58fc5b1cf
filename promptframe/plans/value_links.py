"""Stored column values that a question mentions, so that its prompt can name the right column and spelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.plans.questions import KNOWN_TABLES, questions_table, table_key
from promptframe.session import materialize
from promptframe.sources.tables import read_table

#: Values are looked up by all their words or, if they have more, by this many at their start.
LOOKED_UP_WORDS = 8


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.transform(F.array_remove(F.split(text, r"[^\p{L}\p{Nd}]+"), ""), F.lower)


def phrase(words: Column) -> Column:
    """Words as one text; they hold no spaces, so equal texts have equal words."""
    return F.array_join(words, " ")


def column_values(table: str, rows: DataFrame) -> DataFrame:
    """Each distinct value of the text columns that has a word, with its words and number of rows."""
    texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in texts])
    counted = rows.select(F.inline(cells)).where("value IS NOT NULL").groupBy("column", "value").agg(F.count("*").alias("num_rows"))
    return counted.withColumn("value_words", words_of(F.col("value"))).where(F.size("value_words") > 0).withColumn("table", F.lit(table))


def link_values(questions: DataFrame, values: DataFrame) -> DataFrame:
    """One row for each question and value whose words stand in it one after another.

    Every place of a question is looked up in an index of values by their first words, so neither side is
    compared with all of the other.  Questions with the same words are looked up once.  ``rank`` puts values with more
    words first, then more frequent ones.
    """
    asked = materialize(questions.where(F.col("question").isNotNull()).select(
        "question_id", table_key(F.col("table_name")).alias("table"), phrase(words_of(F.col("question"))).alias("text")))
    places = asked.select("table", "text").distinct().where("text <> ''").select(
        "table", "text", F.split("text", " ").alias("words")).select("table", "text", "words", F.posexplode("words").alias("at", "_"))
    rest = F.slice("words", F.col("at") + 1, F.size("words"))
    keyed = places.select("table", "text", rest.alias("rest")).select(
        "table", "text", "rest", F.explode(F.sequence(F.lit(1), F.least(F.lit(LOOKED_UP_WORDS), F.size("rest")))).alias("n")).select(
        "table", "text", phrase(F.slice("rest", F.lit(1), F.col("n"))).alias("key"),
        F.when(F.col("n") == LOOKED_UP_WORDS, phrase(F.col("rest"))).alias("rest"))
    index = values.select("table", "column", "value", "num_rows", F.size("value_words").alias("length"),
                          phrase(F.slice("value_words", 1, LOOKED_UP_WORDS)).alias("key"))
    # Values are often far larger than their compressed files suggest, so neither side may be sent whole to all tasks.
    whole = (F.col("length") <= LOOKED_UP_WORDS) | F.startswith(
        F.concat("rest", F.lit(" ")), F.concat(phrase(words_of(F.col("value"))), F.lit(" ")))
    found = keyed.join(index.hint("merge"), ["table", "key"]).where(whole).select(
        "table", "text", "column", "value", "num_rows", "length").distinct()
    order = Window.partitionBy("question_id").orderBy(F.desc("length"), F.desc("num_rows"), "column", "value")
    return asked.join(found.hint("merge"), ["table", "text"]).select(
        "question_id", "column", "value", "num_rows", F.row_number().over(order).alias("rank"))


def question_value_links(spark: SparkSession, source: str) -> DataFrame:
    values = [column_values(t, read_table(spark, source, t)) for t in KNOWN_TABLES]
    return link_values(questions_table(spark, source), reduce(DataFrame.unionByName, values))
