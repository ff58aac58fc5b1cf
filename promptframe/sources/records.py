"""Loaders for published dataset records: flatten, stage as CSV, load, count.

Published records hold text as UTF-8 bytes and passenger fields in a nested
struct.  A loader flattens them to typed columns, sets aside records whose
bytes are not valid UTF-8 (reason ``bad_utf8``), stages the rest as headerless
quoted CSV, loads the staged files with a declared schema (overwriting) and
reports the loaded row count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.functions.prompts import scrub_delimiter
from promptframe.sources.csv import read_csv, write_csv
from promptframe.sources.tables import loaded_row_count, write_table


@dataclass
class LoadResult:
    """What a loader produced: the loaded table, its row count and the quarantine."""

    loaded: DataFrame
    row_count: int
    quarantine: DataFrame


def utf8_text(b: Column) -> Column:
    """Bytes as text, or NULL when they are not valid UTF-8."""
    s = b.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def first_valid(df: DataFrame, key: str, limit: int | None) -> DataFrame:
    """All rows, or the ``limit`` rows with the smallest ``key``."""
    return df if limit is None else df.orderBy(key).limit(int(limit))


def stage_and_load(rows: DataFrame, schema: T.StructType, staging: str, destination: str) -> DataFrame:
    """Write ``rows`` as headerless quoted CSV to ``staging``; load it into ``destination``."""
    write_csv(rows, staging, header=False)
    staged = read_csv(rows.sparkSession, staging, schema, header=False)
    return write_table(staged, destination, mode="overwrite")


# --- reviews ----------------------------------------------------------------

REVIEW_LOAD_SCHEMA = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("text", T.StringType()),
])


def flatten_review_records(examples: DataFrame) -> DataFrame:
    """example_id, label as decimal text, text decoded with commas turned into spaces; ``_ok`` marks valid bytes."""
    text = utf8_text(F.col("text"))
    return examples.select(
        F.col("example_id").cast("bigint").alias("example_id"),
        F.col("label").cast("string").alias("label"),
        scrub_delimiter(text).alias("text"),
        (text.isNotNull() | F.col("text").isNull()).alias("_ok"),
    )


def load_review_records(examples: DataFrame, staging: str, destination: str,
                        limit: int | None = None) -> LoadResult:
    flat = flatten_review_records(examples)
    quarantine = examples.where(~flat_ok(examples)).select("example_id", F.lit("bad_utf8").alias("reason"))
    good = first_valid(flat.where(F.col("_ok")).drop("_ok"), "example_id", limit)
    loaded = stage_and_load(good, REVIEW_LOAD_SCHEMA, staging, destination)
    return LoadResult(loaded, loaded_row_count(loaded), quarantine)


def flat_ok(examples: DataFrame) -> Column:
    return F.col("text").isNull() | utf8_text(F.col("text")).isNotNull()


# --- passengers -------------------------------------------------------------

PASSENGER_FIELDS = ["age", "boat", "body", "cabin", "embarked", "fare", "homedest", "name",
                    "parch", "pclass", "sex", "sibsp", "ticket", "survived"]
PASSENGER_TYPES = {
    "age": T.DoubleType(), "boat": T.StringType(), "body": T.LongType(), "cabin": T.StringType(),
    "embarked": T.LongType(), "fare": T.DoubleType(), "homedest": T.StringType(), "name": T.StringType(),
    "parch": T.LongType(), "pclass": T.LongType(), "sex": T.LongType(), "sibsp": T.LongType(),
    "ticket": T.StringType(), "survived": T.LongType(),
}
PASSENGER_SCHEMA = T.StructType([T.StructField(f, PASSENGER_TYPES[f]) for f in PASSENGER_FIELDS])
PASSENGER_LOAD_SCHEMA = T.StructType([T.StructField("example_id", T.LongType())] + list(PASSENGER_SCHEMA.fields))
# Published field names, where they differ from ours.
SOURCE_FIELD = {"homedest": "home.dest"}
TEXT_FIELDS = ["boat", "cabin", "homedest", "name", "ticket"]
SCRUBBED_FIELDS = ["homedest", "name"]


def float32_as_double(c: Column) -> Column:
    """A 32-bit float as the double nearest its shortest decimal text (70.4, not 70.4000015...)."""
    return c.cast("string").cast("double")


def flatten_passenger_records(examples: DataFrame) -> DataFrame:
    """The 14 fields in source order, typed; ``_ok`` is false when a text field is not UTF-8."""
    feats = F.col("features")
    cols = [F.col("example_id").cast("bigint").alias("example_id")]
    ok = F.lit(True)
    for f in PASSENGER_FIELDS:
        raw = feats.getField(SOURCE_FIELD.get(f, f))
        if f in TEXT_FIELDS:
            text = utf8_text(raw)
            ok = ok & (raw.isNull() | text.isNotNull())
            val = scrub_delimiter(text) if f in SCRUBBED_FIELDS else text
        elif f in ("age", "fare"):
            val = float32_as_double(raw)
        else:
            val = raw.cast("bigint")
        cols.append(val.alias(f))
    cols.append(ok.alias("_ok"))
    return examples.select(*cols)


def load_passenger_records(examples: DataFrame, staging: str, destination: str,
                           limit: int | None = None) -> LoadResult:
    flat = flatten_passenger_records(examples)
    quarantine = flat.where(~F.col("_ok")).select("example_id", F.lit("bad_utf8").alias("reason"))
    good = first_valid(flat.where(F.col("_ok")).drop("_ok"), "example_id", limit)
    loaded = stage_and_load(good, PASSENGER_LOAD_SCHEMA, staging, destination)
    return LoadResult(loaded, loaded_row_count(loaded), quarantine)
