"""From raw documents to a training corpus in tokens.

The stages run in order, each on all that the one before it kept:

1. quality rules drop documents that aren't worth training on;
2. of identical documents, one stays;
3. of near duplicates, one stays;
4. sources are mixed towards flatter weights, which repeats documents of small sources, and put
   in training order;
5. texts are encoded to token ids, and decoded again as proof.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from promptframe.llm import bpe, exact_dedup, mixing, quality_rules, simhash
from promptframe.session import run_folder
from promptframe.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that pass the quality rules, whose cutoffs are chosen on the labelled ones."""
    return quality_rules.keep_good(docs, read_table(spark, source, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of identical ones."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group whose fingerprints differ in a few bits."""
    return simhash.keep_one_each(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents in training order, those of small sources repeated."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """``doc_id``, token ``ids`` and the ``text`` that they decode to."""
    return bpe.encode_documents(docs, bpe.read_definition(bpe.tokenizer_file()), decoded=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Run all stages over the documents in a folder; each stage's result is a table of its own."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, source, "documents")
    for name, stage in STAGES:
        path = posixpath.join(folder, name.replace(" ", "_"))
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
