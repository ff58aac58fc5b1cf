"""Connected components of links between numbered things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest value that each end of a link can reach, as columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b``.  In turn, every node hands its smallest
    neighbour to its larger neighbours and then to its smaller ones, which flattens each
    component to a star around its smallest node in a number of steps that grows with the
    logarithm of its size.  Each step is checkpointed, so a lost executor costs one step.
    """
    now = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b"), F.col("b")).distinct())
        seen = state
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = materialize(smaller.union(low.select("a", F.col("low").alias("b"))).distinct())
