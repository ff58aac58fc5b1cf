"""Headerless comma-separated staging lines parsed into a typed table.

Staging files arrive as text lines (``file_name, line_no, line``).  Parsing is
a per-row projection with native expressions, so every line is handled where
it was read, with no shuffle:

1. one trailing carriage return is dropped; a line then empty is *skipped*;
2. fields split on commas, except inside a field wholly enclosed in double
   quotes, where ``""`` stands for one quote;
3. the line must have exactly the declared number of fields, else reason
   ``field_count``;
4. empty fields are NULL; text fields keep their text exactly; numeric
   fields ignore surrounding spaces and must be a decimal number (floats) or
   an optional sign and ASCII digits within 64 bits (integers), else reason
   ``bad_number``.

Good lines become typed rows; the others go to a quarantine with their reason
(``split_outcomes``, applied to the parse once it is written).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.functions.text import strip

# A field starts at the line start or after a comma: either a quoted field
# followed by a comma or the end, or any run of non-commas.
# The possessive quantifiers keep long quoted fields from exhausting the stack.
_FIELD = r'(?<=^|,)("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"


@dataclass
class ParsedLines:
    """All lines with their outcome (``status``) and typed fields."""

    lines: DataFrame


def without_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.char_length(line) - F.lit(1))).otherwise(line)


def split_fields(body: Column) -> Column:
    """The line's raw fields, split on commas outside wholly quoted fields."""
    return F.regexp_extract_all(body, F.lit(_FIELD), 1)


def unquote(f: Column) -> Column:
    """A raw field's value: outer quotes removed with ``""`` read as ``"``; empty is NULL."""
    inner = F.replace(F.substring(f, F.lit(2), F.char_length(f) - F.lit(2)), F.lit('""'), F.lit('"'))
    v = F.when(f.startswith('"') & f.endswith('"') & (F.char_length(f) >= 2), inner).otherwise(f)
    return F.when(v == F.lit(""), F.lit(None).cast("string")).otherwise(v)


def parse_lines(lines: DataFrame, schema: T.StructType) -> ParsedLines:
    """Parse ``line`` of each row against ``schema``; keys ``file_name, line_no`` pass through.

    The work is laid out in successive projections (split, unquote, trim,
    read numbers, decide) so every field is unquoted, trimmed and read exactly
    once; Catalyst keeps the stages apart because each result is used more
    than once downstream.
    """
    fields = list(schema.fields)
    n = len(fields)
    numeric = [i for i, f in enumerate(fields) if isinstance(f.dataType, (T.DoubleType, T.LongType))]
    keys = ["file_name", "line_no", "line"]

    body = without_one_cr(F.col("line"))
    s1 = lines.select(*keys, body.alias("_body"), F.col("line").endswith("\r").alias("crlf"))
    s2 = s1.select("*", split_fields(F.col("_body")).alias("_fields"))
    s3 = s2.select(*keys, "crlf", "_body", (F.size("_fields") == F.lit(n)).alias("_count_ok"),
                   *[unquote(F.get(F.col("_fields"), i)).alias(f"_r{i}") for i in range(n)])
    s4 = s3.select("*", *[strip(F.col(f"_r{i}")).alias(f"_t{i}") for i in numeric])
    reads = []
    for i in numeric:
        t = F.col(f"_t{i}")
        if isinstance(fields[i].dataType, T.DoubleType):
            value = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
        else:
            value = F.when(t.rlike(_INTEGER), t.try_cast("bigint"))
        reads.append(value.alias(f"_v{i}"))
    s5 = s4.select("*", *reads)
    bad = F.lit(False)
    for i in numeric:
        present = F.col(f"_t{i}").isNotNull() & (F.col(f"_t{i}") != F.lit(""))
        bad = bad | (present & F.col(f"_v{i}").isNull())
    status = (F.when(F.col("_body") == F.lit(""), F.lit("skipped"))
              .when(~F.col("_count_ok"), F.lit("field_count"))
              .when(bad, F.lit("bad_number"))
              .otherwise(F.lit("loaded")))
    out_cols = []
    for i, f in enumerate(fields):
        src = F.col(f"_v{i}") if i in numeric else F.col(f"_r{i}")
        out_cols.append(F.when(F.col("_count_ok"), src).alias(f.name))
    return ParsedLines(s5.select(*keys, "crlf", status.alias("status"), *out_cols))


def split_outcomes(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, quarantined lines with reason) from parsed lines.

    Take them from a written (materialised) parse: a filter on ``status``
    over the lazy parse would be pushed into the parsing projections and
    repeat them.
    """
    names = [c for c in parsed.columns if c not in ("file_name", "line_no", "line", "crlf", "status")]
    loaded = parsed.where(F.col("status") == F.lit("loaded")).select("file_name", "line_no", *names)
    quarantine = (parsed.where(F.col("status").isin("field_count", "bad_number"))
                  .select("file_name", "line_no", "line", F.col("status").alias("reason")))
    return loaded, quarantine


def load_report(parsed: DataFrame) -> DataFrame:
    """Per file: lines, loaded, skipped, quarantined by reason, and whether any line ends in CR."""
    s = F.col("status")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(s == F.lit("loaded"), 1)).alias("loaded"),
        F.count(F.when(s == F.lit("skipped"), 1)).alias("skipped"),
        F.count(F.when(s == F.lit("field_count"), 1)).alias("field_count"),
        F.count(F.when(s == F.lit("bad_number"), 1)).alias("bad_number"),
        F.max(F.col("crlf")).alias("crlf"),
    )
