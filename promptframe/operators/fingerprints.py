"""Fingerprints of rows, and of whole results: equal for the same rows in any order and under any column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Relative difference up to which a floating-point number counts as a whole one.
ROUNDING = 1e-11


def comparable(value: Column, kind: T.DataType) -> Column:
    """A value as text: equal for equal numbers of any type, and never equal for values of different kinds.

    Fractions are compared by eleven digits, which absorbs the rounding errors of sums taken in another order.
    """
    if isinstance(kind, T.NumericType):
        number = value.cast("double")
        eleven = F.format_string("%.10e", number)
        if isinstance(kind, T.IntegralType):
            text = value.cast("string")
        elif isinstance(kind, T.DecimalType):
            text = F.when(value == F.floor(value), F.floor(value).cast("decimal(38,0)").cast("string")).otherwise(eleven)
        else:
            whole = (F.abs(number) < 1e18) & (F.abs(number - F.rint(number)) <= ROUNDING * F.greatest(F.abs(number), F.lit(1.0)))
            text = F.when(whole, F.rint(number).cast("bigint").cast("string")).otherwise(eleven)
        tag = "number"
    elif isinstance(kind, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        text, tag = F.to_json(F.struct(value.alias("v"))), "nested"
    elif isinstance(kind, T.BinaryType):
        text, tag = F.hex(value), "binary"
    else:
        text, tag = value.cast("string"), {"timestamp": "time", "timestamp_ntz": "time"}.get(kind.typeName(), kind.typeName())
    return F.coalesce(F.concat(F.lit(f"{tag} "), text), F.lit("null"))


def row_fingerprint(result: DataFrame) -> Column:
    """128 bits for each row, as two numbers; rows are compared by the position of their columns."""
    values = [comparable(F.col(f"`{f.name.replace('`', '``')}`"), f.dataType) for f in result.schema.fields]
    return F.struct(F.xxhash64(F.lit("a"), *values).alias("a"), F.xxhash64(F.lit("b"), *values).alias("b"))


def exact_fingerprint(rows: DataFrame) -> list[Column]:
    """128 bits for each row in two columns, ``a`` and ``b``, equal for rows that are equal in every column (NULLs equal).

    A hash passes over NULLs, so which values are missing is hashed too.
    """
    values = [F.col(f"`{c.replace('`', '``')}`") for c in rows.columns]
    return [F.xxhash64(F.lit(part), *values, *[v.isNull() for v in values]).alias(part) for part in ("a", "b")]


def result_fingerprint(row: Column) -> Column:
    """Aggregate of row fingerprints that doesn't depend on their order but on how often each occurs."""
    total = [F.sum(row[part].cast("decimal(20,0)")) for part in ("a", "b")]
    return F.concat_ws(" ", F.count(row), *total)
