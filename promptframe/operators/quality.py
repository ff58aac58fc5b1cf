"""Rule-based quality checks as native column expressions.

A ``Rule`` names a field, how to read its value as text, and the predicate
that makes a present value fail.  ``check_rules`` turns a list of rules into
two columns:

* ``violations``: ``array<struct<field, value, reason>>`` in rule order, with
  reason ``missing`` (NULL or a missing-value word), ``bad_format`` or
  ``out_of_range``;
* ``quality``: ``OK``, or ``FAIL: field=value - field=value``.

Everything compiles to ``CASE WHEN`` and array functions inside one
projection: no UDF, no shuffle, one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.functions.text import strip

# Values that always count as missing, compared after trimming (case counts).
MISSING_WORDS = ["Unknown", "NA", "Empty", "NULL"]

@dataclass(frozen=True)
class Rule:
    """One field's rule.

    ``kind`` is ``text``, ``integer`` or ``float``; ``bad`` returns a predicate
    over the trimmed text and the typed value that is true when the field
    fails; ``reason`` names that failure; ``description`` states the rule in
    prose for prompts.
    """

    field: str
    kind: str
    description: str
    reason: str | None = None
    bad: Callable[[Column, Column], Column] | None = None


def value_text(rule: Rule, c: Column) -> Column:
    """The value as the trimmed text reported in a violation; NULL stays NULL."""
    if rule.kind == "float":
        return F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))
    if rule.kind == "integer":
        return c.cast("string")
    return strip(c.cast("string"))


def is_missing(rule: Rule, c: Column) -> Column:
    """Whether a value is NULL or a missing-value word."""
    return c.isNull() | F.coalesce(value_text(rule, c).isin(MISSING_WORDS), F.lit(False))


def _between(lo: int, hi: int) -> Callable[[Column, Column], Column]:
    return lambda text, value: ~value.between(lo, hi)


def _not_finite(text: Column, value: Column) -> Column:
    return F.isnan(value) | (F.abs(value) == F.lit(float("inf")))


def _pattern_not(regex: str) -> Callable[[Column, Column], Column]:
    return lambda text, value: ~text.rlike(regex)


# The fourteen passenger field rules, in source order.
PASSENGER_RULES: list[Rule] = [
    Rule("age", "float", "a floating-point number", "bad_format", _not_finite),
    Rule("boat", "text", "any text"),
    Rule("body", "integer", "an integer"),
    Rule("cabin", "text", "text that starts with one or two letters followed by a digit", "bad_format",
         _pattern_not(r"^[A-Za-z]{1,2}[0-9]")),
    Rule("embarked", "integer", "an integer from 0 to 3", "out_of_range", _between(0, 3)),
    Rule("fare", "float", "a floating-point number", "bad_format", _not_finite),
    Rule("homedest", "text", "text naming a place"),
    Rule("name", "text", "text naming a person"),
    Rule("parch", "integer", "an integer from 0 to 9", "out_of_range", _between(0, 9)),
    Rule("pclass", "integer", "an integer from 0 to 2", "out_of_range", _between(0, 2)),
    Rule("sex", "integer", "an integer from 0 to 1", "out_of_range", _between(0, 1)),
    Rule("sibsp", "integer", "an integer from 0 to 9", "out_of_range", _between(0, 9)),
    Rule("ticket", "text", "a ticket number: digits only, optionally signed", "bad_format",
         _pattern_not(r"^[+-]?[0-9]+$")),
    Rule("survived", "integer", "an integer from 0 to 1", "out_of_range", _between(0, 1)),
]


_NUMBER_TEXT = {"float": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$", "integer": r"^[+-]?[0-9]+$"}


def violation(rule: Rule, c: Column, as_text: bool = False) -> Column:
    """The field's violation struct, or NULL when it passes.

    ``as_text`` reads a numeric field held as text (as in prompts and hand
    examples): text that is not a number of the field's kind is
    ``bad_format`` before any range check.
    """
    numeric = rule.kind in _NUMBER_TEXT
    text = strip(c.cast("string")) if as_text else value_text(rule, c)
    shown = F.coalesce(text, F.lit("NULL"))
    missing = c.isNull() | text.isin(MISSING_WORDS)

    def make(reason: str) -> Column:
        return F.struct(F.lit(rule.field).alias("field"), shown.alias("value"), F.lit(reason).alias("reason"))

    out = F.when(missing, make("missing"))
    typed = c
    if as_text and numeric:
        out = out.when(~text.rlike(_NUMBER_TEXT[rule.kind]), make("bad_format"))
        typed = text.try_cast("double" if rule.kind == "float" else "bigint")
    if rule.bad is not None:
        out = out.when(rule.bad(text, typed), make(rule.reason))
    return out


def violation_columns(rules: Sequence[Rule], columns: dict[str, Column] | None = None,
                      text_fields: frozenset[str] = frozenset()) -> list[Column]:
    """One violation-or-NULL column per rule, in rule order."""
    cols = columns or {}
    return [violation(r, cols.get(r.field, F.col(r.field)), r.field in text_fields) for r in rules]


VIOLATIONS_TYPE = "array<struct<field:string,value:string,reason:string>>"


def compact(cols: Sequence[Column]) -> Column:
    """The non-NULL values of ``cols`` as an array, in order.

    Built as a flatten of one- or zero-element arrays, which Spark compiles
    into generated code, unlike a filter with a lambda.
    """
    empty = F.array().cast(VIOLATIONS_TYPE)
    return F.flatten(F.array(*[F.when(c.isNotNull(), F.array(c)).otherwise(empty) for c in cols]))


def violations(rules: Sequence[Rule], columns: dict[str, Column] | None = None,
               text_fields: frozenset[str] = frozenset()) -> Column:
    return compact(violation_columns(rules, columns, text_fields))


def _text_fields(df: DataFrame, rules: Sequence[Rule]) -> frozenset[str]:
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    return frozenset(r.field for r in rules if r.kind in _NUMBER_TEXT and types.get(r.field) == "string")


def violation_rows(df: DataFrame, rules: Sequence[Rule] = PASSENGER_RULES, keep: Sequence[str] = ()) -> DataFrame:
    """One row per violation: ``keep`` columns plus field, value and reason.

    Explodes the per-rule columns directly and drops the NULLs afterwards, so
    the work stays in generated code (no array compaction).
    """
    cols = violation_columns(rules, text_fields=_text_fields(df, rules))
    return (df.select(*keep, F.explode(F.array(*cols)).alias("_v")).where(F.col("_v").isNotNull())
            .select(*keep, "_v.field", "_v.value", "_v.reason"))


def violation_counts(df: DataFrame, rules: Sequence[Rule] = PASSENGER_RULES) -> tuple[Column, Column]:
    """(violations, missing violations) of a row as integer columns, without building arrays."""
    cols = violation_columns(rules, text_fields=_text_fields(df, rules))
    total = sum((F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols), F.lit(0))
    missing = sum((F.when(c["reason"] == F.lit("missing"), F.lit(1)).otherwise(F.lit(0)) for c in cols), F.lit(0))
    return total, missing


def verdict(cols: Sequence[Column]) -> Column:
    """'OK', or 'FAIL: ' and the failing field=value pairs joined by ' - '.

    ``concat_ws`` skips NULLs, so passing fields drop out without a lambda.
    """
    pairs = [F.concat(c["field"], F.lit("="), c["value"]) for c in cols]
    joined = F.concat_ws(" - ", *pairs)
    return F.when(joined == F.lit(""), F.lit("OK")).otherwise(F.concat(F.lit("FAIL: "), joined))


def check_rules(df: DataFrame, rules: Sequence[Rule] = PASSENGER_RULES) -> DataFrame:
    """Append ``violations`` and ``quality`` to every row.

    Numeric fields stored as strings are read as text and checked for form
    first; typed numeric columns are checked for value only.
    """
    cols = violation_columns(rules, text_fields=_text_fields(df, rules))
    return df.withColumn("violations", compact(cols)).withColumn("quality", verdict(cols))
