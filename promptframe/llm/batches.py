"""Run a plain Python function over a table's Arrow batches, and small shared column helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: ASCII white space: the space and the characters from tab to carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"


def text_of(column: str = "text") -> Column:
    """The text, a missing one as an empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def map_batches(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], Iterator[dict[str, Any]]]],
                schema: str | StructType) -> DataFrame:
    """Feed each Arrow batch of ``df`` to a function and collect the columns it yields.

    ``start`` is called once per task, so what it prepares (a vocabulary, compiled
    patterns) is shared by the task's batches.  The function it returns yields
    dictionaries of equally long columns, in the order of ``schema``.  Spark bounds
    the size of each batch in rows and bytes.
    """
    kind = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            for columns in step(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, kind)


def pack(df: DataFrame) -> Column:
    """All columns of ``df`` as one value, so that helper columns can't clash with them."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns])


def map_rows(df: DataFrame, run: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, most: int = 1000) -> DataFrame:
    """Feed the rows of each task, in their order, to a generator and collect the rows it yields.

    Rows pass one by one, so a group of rows that follow each other may be larger than memory.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, most) for batch in source for at in range(0, batch.num_rows, most))
        found = run(row for part in parts for row in zip(*(c.to_pylist() for c in part.columns)))
        while rows := list(islice(found, most)):
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return df.mapInArrow(batches, schema)
