"""Table reads and stage-table writes.

A table is addressed either by a folder that holds ``<name>.parquet`` (how the
examples and tests keep their tables), by its name in the session catalog when
there is no folder, or by any format Spark has a connector for.  Reads select only the columns a job needs, so the scan prunes columns and
a missing column fails before any data is read.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``source``."""
    return posixpath.join(source, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    source: str | None,
    name: str,
    columns: Sequence[str] | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read table ``name`` from the folder ``source``; keep ``columns`` if given.

    ``fmt`` and ``options`` select another connector; with ``fmt='table'`` or
    without a ``source`` the name is looked up in the session catalog instead.
    """
    if fmt == "table" or source is None:
        df = spark.table(name)
    elif fmt == "parquet":
        df = spark.read.options(**(options or {})).parquet(table_path(source, name))
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(posixpath.join(source, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def write_table(df: DataFrame, location: str, mode: str = "overwrite", fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``location`` with an explicit mode and return the stored table.

    The returned DataFrame reads what was written, so later actions never
    recompute (or re-call a model for) the rows.
    """
    df.write.format(fmt).mode(mode).save(location)
    return df.sparkSession.read.format(fmt).load(location)


def save_table(df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the catalog table ``name`` (``saveAsTable``) and return the stored table."""
    df.write.format(fmt).mode(mode).saveAsTable(name)
    return df.sparkSession.table(name)


def stage_name(table: str, suffix: str) -> str:
    """Name of a stage table derived from ``table``: ``t_completed``, ``t_processed``."""
    return f"{table}_{suffix}"


def write_stage(df: DataFrame, folder: str | None, table: str, suffix: str) -> DataFrame:
    """Write the stage table ``<table>_<suffix>``, overwriting, and return it as stored.

    It goes to ``folder``, where ``read_table`` finds it by name, or without one to
    the session catalog.
    """
    name = stage_name(table, suffix)
    return save_table(df, name) if folder is None else write_table(df, table_path(folder, name))


def loaded_row_count(df: DataFrame) -> int:
    """Rows in a freshly loaded destination table."""
    return df.count()


def first_n(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows; with ``order`` (default: every column) the same rows on every run.

    Ordered, Spark takes them with a per-partition top-n and never sorts the
    whole table; ascending, NULL first.
    """
    from pyspark.sql import functions as F

    cols = list(order) if order is not None else df.columns
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in cols]).limit(int(n))
