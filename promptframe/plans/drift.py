"""How far passenger fields drifted from one week's loads to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptframe.functions.text import utc_day
from promptframe.operators.quality import PASSENGER_RULES, is_missing
from promptframe.plans.passengers import passengers_table
from promptframe.session import materialize

BY_FIELD = ["week", "field"]


def greatest_distance(steps: DataFrame) -> DataFrame:
    """The greatest absolute running sum of ``step`` for each week and field, values in their order.

    The rows are sorted over all tasks.  Each task sums up its own part and adds what the parts before it
    come to, so a field with very many values isn't in one task.
    """
    order = [*BY_FIELD, "number", "text"]
    parts = materialize(steps.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    sums = parts.groupBy(*BY_FIELD, "part").agg(F.sum("step").alias("step"))
    earlier = Window.partitionBy(*BY_FIELD).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*BY_FIELD, "part", F.coalesce(F.sum("step").over(earlier), F.lit(0.0)).alias("before"))
    running = F.sum("step").over(Window.partitionBy(*BY_FIELD, "part").orderBy("number", "text"))
    return parts.withColumn("running", running).groupBy(*BY_FIELD, "part").agg(
        F.min("running").alias("low"), F.max("running").alias("high")).join(offsets, [*BY_FIELD, "part"]).groupBy(*BY_FIELD).agg(
        F.max(F.greatest(F.abs(F.col("low") + F.col("before")), F.abs(F.col("high") + F.col("before")))).alias("distance"))


def passenger_field_drift_from(passengers: DataFrame) -> DataFrame:
    """One row for each week and field, compared with the latest earlier week that has rows.

    ``distance`` is the greatest difference between the two weeks' shares of values up to any value (the
    two-sample Kolmogorov-Smirnov distance), 0 for the same distribution and 1 for no overlap.  Numbers are
    ordered by size with NaN last, texts by code points.  It is missing if a week has no values.
    """
    week = F.trunc(utc_day(F.col("loaded_at")), "week").alias("week")
    fields = [F.struct(F.lit(r.field).alias("field"), is_missing(r, F.col(r.field)).alias("missing"),
                       (F.lit(None) if r.kind == "text" else F.col(r.field)).cast("double").alias("number"),
                       (F.col(r.field) if r.kind == "text" else F.lit(None)).cast("string").alias("text")) for r in PASSENGER_RULES]
    cell = ["missing", F.when(~F.col("missing"), F.col("number")).alias("number"), F.when(~F.col("missing"), F.col("text")).alias("text")]
    counts = materialize(passengers.select(week, F.inline(F.array(*fields))).select(*BY_FIELD, *cell).groupBy(
        *BY_FIELD, "missing", "number", "text").agg(F.count("*").alias("n")))
    totals = counts.groupBy(*BY_FIELD).agg(
        F.coalesce(F.sum(F.when(~F.col("missing"), F.col("n"))), F.lit(0)).alias("num_values"), F.sum("n").alias("rows"))
    missing_share = (F.col("rows") - F.col("num_values")) / F.col("rows")
    by_week = Window.partitionBy("field").orderBy("week")
    weeks = materialize(totals.withColumn("missing_share", missing_share).select(
        "*", *[F.lag(c).over(by_week).alias(f"previous_{c.removeprefix('num_')}") for c in ("num_values", "missing_share")],
        F.lag("week").over(by_week).alias("previous_week"), F.lead("week").over(by_week).alias("next_week")))
    shares = counts.where("not missing").join(weeks.select(*BY_FIELD, "num_values", "next_week"), BY_FIELD).withColumn(
        "share", F.col("n") / F.col("num_values"))
    # A value adds its share to its own week's sum and takes it from the next one's.
    steps = shares.select(*BY_FIELD, "number", "text", F.col("share").alias("step")).union(
        shares.where("next_week is not null").select("next_week", "field", "number", "text", -F.col("share"))).groupBy(
        *BY_FIELD, "number", "text").agg(F.sum("step").alias("step"))
    both = (F.col("num_values") > 0) & (F.col("previous_values") > 0)
    return weeks.where("previous_week is not null").join(greatest_distance(steps), BY_FIELD, "left").select(
        *BY_FIELD, "num_values", "previous_values", "missing_share", "previous_missing_share",
        F.when(both, F.least("distance", F.lit(1.0))).alias("distance"))


def passenger_field_drift(spark: SparkSession, source: str) -> DataFrame:
    return passenger_field_drift_from(passengers_table(spark, source, ["loaded_at", *[r.field for r in PASSENGER_RULES]]))
