"""Merge record versions into one current row per key.

The latest version (greatest version column) wins; exact repeats count once.
When two *different* rows of a key share its greatest version, the key is left
out of the current table and those rows go to a conflicts table.

The choice is made with two combinable aggregates instead of a window:

1. per (key, version): the smallest and largest whole row (struct order);
   they are equal exactly when all rows at that version are identical;
2. per key: the maximum of (version, smallest row, largest row).

Both are plain ``min``/``max`` aggregates, so Spark combines them map-side
and a key with very many versions never reaches one task as raw rows.

``merge_versions`` keeps the result a pure function of the set of rows ever
merged: the current and conflicts tables are merged back in with each new
batch, so merging again, or merging batches in any order, gives the same
tables, and an older version never replaces a newer one.  Each merge writes new folders beside
those of the last one, so a merge that stops half-way loses nothing.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.session import materialize, path_exists


@dataclass
class MergeResult:
    current: DataFrame
    conflicts: DataFrame


def latest_versions(rows: DataFrame, key: str, version: str) -> MergeResult:
    cols = rows.columns
    others = [c for c in cols if c not in (key, version)]
    whole = F.struct(*[F.col(c) for c in others])
    per_version = rows.groupBy(key, version).agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
    latest = per_version.groupBy(key).agg(F.max(F.struct(version, "_lo", "_hi")).alias("_l"))
    single = F.col("_l._lo").eqNullSafe(F.col("_l._hi"))
    current = (latest.where(single)
               .select(F.col(key), *[F.col(f"_l._lo.{c}").alias(c) for c in others], F.col(f"_l.{version}").alias(version))
               .select(*cols))
    tied = latest.where(~single).select(F.col(key), F.col(f"_l.{version}").alias(version))
    conflicts = rows.join(tied, [key, version], "left_semi").select(*cols).dropDuplicates()
    return MergeResult(current, conflicts)


def _merge_folder(location: str, number: int) -> str:
    return posixpath.join(location, f"merge-{number:06d}")


def last_merge(spark: SparkSession, location: str) -> int:
    """The number of the last complete merge at ``location``, 0 if there is none."""
    number = 0
    while path_exists(spark, posixpath.join(_merge_folder(location, number + 1), "complete")):
        number += 1
    return number


def merged_tables(spark: SparkSession, location: str, number: int) -> MergeResult:
    """The current and conflicts tables as one merge left them."""
    folder = _merge_folder(location, number)
    return MergeResult(*[spark.read.parquet(posixpath.join(folder, name)) for name in ("current", "conflicts")])


def merge_versions(batch: DataFrame, key: str, version: str, location: str) -> MergeResult:
    """Merge ``batch`` into the tables kept at ``location``; readers of the last merge's tables aren't disturbed."""
    spark = batch.sparkSession
    rows, last = batch, last_merge(spark, location)
    if last:
        before = merged_tables(spark, location, last)
        for table in (before.current, before.conflicts):
            rows = rows.unionByName(table.select(*batch.columns))
    result = latest_versions(materialize(rows), key, version)
    folder = _merge_folder(location, last + 1)
    result.current.write.mode("overwrite").parquet(posixpath.join(folder, "current"))
    result.conflicts.write.mode("overwrite").parquet(posixpath.join(folder, "conflicts"))
    # Written last: until this folder exists, the merge before this one counts.
    spark.range(1).write.mode("overwrite").parquet(posixpath.join(folder, "complete"))
    return merged_tables(spark, location, last + 1)
