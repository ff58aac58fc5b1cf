"""Top-k reports: the k largest groups overall or within each partition key.

Both keep sort and limit adjacent so Spark plans them as
``TakeOrderedAndProject`` (global) or with a partial ``WindowGroupLimit`` before
the shuffle (per group), so no task ever sorts more than k rows per group from
each input partition.  Ties are broken on the listed keys, NULL first, which
makes the result repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, tie_keys: Sequence[str]) -> list[Column]:
    return [F.col(metric).desc()] + [F.col(k).asc_nulls_first() for k in tie_keys]


def count_groups(df: DataFrame, keys: Sequence[str], metrics: dict[str, Column] | None = None,
                 count_name: str = "num_trips") -> DataFrame:
    """Row count (and optional aggregates) per group; NULL keys form groups."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [expr.alias(name) for name, expr in (metrics or {}).items()]
    return df.groupBy(*keys).agg(*aggs)


def top_k(df: DataFrame, metric: str, tie_keys: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``metric``, ties broken on ``tie_keys``."""
    return df.orderBy(*_order(metric, tie_keys)).limit(k)


def top_k_per_group(df: DataFrame, by: Sequence[str], metric: str, tie_keys: Sequence[str],
                    k: int = 10, rank_name: str = "rank") -> DataFrame:
    """The ``k`` largest rows within each ``by`` group, numbered from 1 without shared ranks."""
    w = Window.partitionBy(*by).orderBy(*_order(metric, tie_keys))
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def ranked(df: DataFrame, metric: str, tie_keys: Sequence[str], rank_name: str = "rank") -> DataFrame:
    """Number rows of a small, already limited result in report order."""
    w = Window.orderBy(*_order(metric, tie_keys))
    return df.withColumn(rank_name, F.row_number().over(w))
