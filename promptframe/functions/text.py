"""Small text expressions shared by prompts, checks and loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed at both ends.  Spark's ``trim`` removes only spaces.
_OUTER_WS = r"^\s+|\s+$"
_OUTER_UNICODE_WS = r"(?U)^\s+|\s+$"


def strip(c: Column, unicode: bool = False) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(c, _OUTER_UNICODE_WS if unicode else _OUTER_WS, "")


def squeeze_spaces(c: Column) -> Column:
    """Trim and turn every run of white space (Unicode rules) into one space."""
    return F.regexp_replace(strip(c, unicode=True), r"(?U)\s+", " ")


def is_blank(c: Column) -> Column:
    """True for NULL or text made only of white space."""
    return c.isNull() | (F.regexp_replace(c, r"(?U)\s", "") == F.lit(""))


def code_points(c: Column) -> Column:
    """Length in Unicode code points; an emoji counts as one."""
    return F.char_length(c)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
