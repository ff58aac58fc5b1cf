"""The corpus operators applied to the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptframe.llm import (
    bpe,
    collocations,
    exact_dedup,
    language_model,
    licenses,
    main_text,
    mixing,
    quality_rules,
    repeats,
    secrets,
    simhash,
    token_counts,
)
from promptframe.sources.tables import read_table


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Which documents name a licence or hold its notice, and where."""
    return licenses.license_report(read_table(spark, source, "documents"))


def masked_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Tokens of each document before and after its personal data is masked."""
    definition = bpe.read_definition(bpe.tokenizer_file())
    return token_counts.count_with_masking(read_table(spark, source, "documents"), definition)


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of identical documents and which one of each stays."""
    return exact_dedup.find_duplicates(read_table(spark, source, "documents"))


def source_mixing(spark: SparkSession, source: str) -> DataFrame:
    """How often and where in the training order each document is used, for a flatter mix of sources."""
    return mixing.mixing_plan(read_table(spark, source, "documents"))


def tokenizer_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return bpe.round_trip_digests(read_table(spark, source, "documents"), bpe.read_definition(bpe.tokenizer_file()))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint and group of near duplicates of each document."""
    return simhash.near_duplicates(read_table(spark, source, "documents"), shingle=4, max_bits=4)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """How probable each document is to a model trained on four fifths of them."""
    return language_model.score_documents(read_table(spark, source, "documents"))


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Passwords, access keys, private keys and signed tokens in each document."""
    return secrets.secret_report(read_table(spark, source, "documents"))


def page_main_text(spark: SparkSession, source: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(read_table(spark, source, "pages"))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Text measurements of each document and whether it is good enough to train on."""
    return quality_rules.quality_report(read_table(spark, source, "documents"), read_table(spark, source, "labels"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more that stand earlier in the corpus."""
    return repeats.remove_repeats(read_table(spark, source, "documents"), 100).drop("kept")


def phrase_collocations(spark: SparkSession, source: str) -> DataFrame:
    """The phrases of each language that stand together far more often than by chance."""
    return collocations.collocations(read_table(spark, source, "documents"))
