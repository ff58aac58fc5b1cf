"""Find licence names and notices in documents by voting on diagonals.

Every pair of neighbouring words in a text is looked up in a table of the word pairs of
known phrases and notices, first by its hash and then by its words.  A match puts the text's
position and the template's position on a diagonal, their difference.  A passage that follows a
template collects its votes on one diagonal, or on neighbouring ones where words were added or
left out, so the diagonal with most votes takes those of its neighbours.  As a diagonal fixes where
each word of the template has to stand, matches elsewhere in the text don't disturb it.

Everything is a DataFrame expression: there is no Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.llm.batches import text_of

#: Names that count wherever their words stand one after the other, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: The telling sentence of well-known licence notices, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
}
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Pairs of a notice need a word this long: pairs of short words are everywhere and tell little.
TELLING_LETTERS = 6
#: Diagonals at most this far from the one with most votes belong to its passage.
DIAGONAL_GAP = 3
LEAST_SHARE = 0.7


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, in lower case."""
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def template_pairs(spark) -> DataFrame:
    """The word pairs of all templates with their positions: a fixed table of under 200 rows."""
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words, exact = text.split(), text in PHRASES
        pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:]))
                 if exact or max(len(a), len(b)) >= TELLING_LETTERS]
        rows += [(number, label, exact, len(pairs), i, a, b) for i, a, b in pairs]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, n_pairs int, "
                                        " template_at int, first string, second string")
    return table.withColumn("pair", F.xxhash64("first", "second"))


def passages(docs: DataFrame) -> DataFrame:
    """Passages that follow a template: the row's key, ``label``, ``exact``, ``start``, ``end`` and ``share``.

    Positions count words from 0; ``end`` is exclusive.  The key is the document's id with a hash of
    its text, so rows that share an id but not a text stay apart.
    """
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(text_of()).alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("first"), F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))).alias("second"))
    places = words.select("doc_id", "text_key", F.posexplode(pairs).alias("at", "found")).select(
        "doc_id", "text_key", "at", F.xxhash64("found.first", "found.second").alias("pair"), "found")
    key = ["doc_id", "text_key", "template", "label", "exact", "n_pairs"]
    templates = template_pairs(docs.sparkSession)
    same_words = (places["pair"] == templates["pair"]) & (places["found"]["first"] == templates["first"]) & (
        places["found"]["second"] == templates["second"])
    # No diagonal has more votes than its template has pairs, so the sets stay small.
    votes = places.join(F.broadcast(templates), same_words).groupBy(
        *key, (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        F.collect_set("template_at").alias("pairs"), F.min("at").alias("low"), F.max("at").alias("high"))
    near = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal").rangeBetween(-DIAGONAL_GAP, DIAGONAL_GAP)
    strength = F.struct(F.size("pairs").alias("votes"), (-F.col("diagonal")).alias("first"))
    merged = votes.select(*key, "low", "high", "pairs", strength.alias("own"), F.max(strength).over(near).alias("best"),
                          F.collect_list("pairs").over(near).alias("around"), F.min("low").over(near).alias("from"),
                          F.max("high").over(near).alias("to")).where("exact OR own = best")
    found = F.when(F.col("exact"), F.size("pairs")).otherwise(F.size(F.array_distinct(F.flatten("around"))))
    share = found / F.col("n_pairs")
    return merged.where(share >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE)).select(
        "doc_id", "text_key", "label", "exact", F.when(F.col("exact"), F.col("low")).otherwise(F.col("from")).alias("start"),
        (F.when(F.col("exact"), F.col("high")).otherwise(F.col("to")) + 2).alias("end"), share.alias("share"))


def license_report(docs: DataFrame) -> DataFrame:
    """Licence mentions per document.

    Returns for every row ``doc_id``, ``n_words``, ``n_base`` (places where a known name stands),
    ``first_word`` and ``last_word`` (where the first and the last of them start, NULL without
    any), ``base_labels``, ``labels`` (those of notices too) and ``score``, the largest share of
    a template found.  A missing text has no words; repeated rows get the same result each.
    """
    found = passages(docs).groupBy("doc_id", "text_key").agg(
        F.count_if("exact").alias("n_base"), F.min(F.when(F.col("exact"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).alias("last_word"),
        F.collect_set(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"), F.max("share").alias("score"))
    rows = docs.select(F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_key"),
                       F.size(words_of(text_of())).cast("long").alias("n_words"))
    joined = rows.join(found, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("text_key")), "left")

    def listed(labels: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit("")).alias(labels)

    return joined.select(F.col("own_id").alias("doc_id"), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                         F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
                         listed("base_labels"), listed("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
