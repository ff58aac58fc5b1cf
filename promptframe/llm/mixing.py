"""Mix sources towards target weights by one exponent, in shuffled blocks.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike)
and 1 (as they come), and the results are scaled to weights.  The exponent is found by
bisection: the flattest mix that repeats no source too often, or the one with a wanted
entropy.  The weights then become a token budget for each source.  It is spent in
passes over the source, each in a new random order; the last pass stops where the budget
ends.  All passes are spread evenly over blocks, so every block has nearly the target weights.

Everything is a DataFrame expression: there is no Python in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptframe.llm.batches import SPACE_CLASS, pack, text_of
from promptframe.session import materialize

#: Levels of the bisection that one aggregate settles, and how many aggregates are run.
LEVELS, PASSES = 5, 6
#: Sources whose plan is sent to every task; with more, Spark joins it as it sees fit.
MOST_SENT = 100_000


@dataclass(frozen=True)
class Target:
    """What the mix should reach: at most ``repeats`` passes over a source, or an ``entropy`` in nats.

    ``budget`` is the wanted number of tokens.  Without one it is the smallest with which
    every document is used at least once.
    """

    repeats: float = 4.0
    entropy: float | None = None
    budget: float | None = None
    block_tokens: int = 1_000_000
    seed: int = 0


def token_count(text: Column) -> Column:
    """Words parted by ASCII white space, and one for the end of the text."""
    return (F.size(F.array_remove(F.split(text, f"[{SPACE_CLASS}]+"), "")) + 1).cast("long")


def order_key(doc_id: Column, turn: Column, seed: int) -> Column:
    """A document's place in the random order of one pass."""
    return F.xxhash64(doc_id, turn, F.lit(seed))


def find_exponent(sources: DataFrame, target: Target) -> float:
    """Bisect the exponent over the table of sources, which has columns ``source`` and ``share``.

    Each aggregate tests all points that the next few halvings could ask for, so a handful of
    small jobs settles thirty halvings whatever the number of sources.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        inner = [low + (high - low) * i / (1 << LEVELS) for i in range(1, 1 << LEVELS)]
        reached = sources.agg(*[_reached(F.col("share"), e, target).alias(f"e{i}") for i, e in enumerate(inner)]).first()
        wanted = target.repeats if target.entropy is None else target.entropy
        # Both measures fall as the exponent grows: the answer lies above the last point that is too high.
        above = [e for e, value in zip(inner, reached) if value is not None and value > wanted]
        step = (high - low) / (1 << LEVELS)
        low = max(above, default=low)
        high = min(high, low + step)
    return high


def _reached(share: Column, exponent: float, target: Target) -> Column:
    if target.entropy is None:
        passes = F.pow(share, F.lit(exponent - 1.0))
        return F.max(passes) / F.min(passes)
    part = F.pow(share, F.lit(exponent))
    return F.log(F.sum(part)) - F.sum(part * F.log(share) * F.lit(exponent)) / F.sum(part)


def plan_sources(sized: DataFrame, target: Target) -> tuple[DataFrame, int, int]:
    """For each source its weight, number of whole passes and where the last pass ends.

    ``sized`` has columns ``doc_id``, ``source`` and ``n_tokens``.  Also gives the number of
    sources and of blocks.
    """
    tokens = materialize(sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens")))
    count, total = tokens.agg(F.count("*"), F.sum("tokens")).first()
    shares = tokens.withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    exponent = find_exponent(shares, target) if count else 1.0
    raised = F.pow("share", F.lit(exponent))
    scale, least = shares.agg(F.sum(raised), F.max(F.col("tokens") / raised)).first()
    budget = target.budget if target.budget is not None else (least or 0.0) * (scale or 0.0)
    passes = F.lit(budget) * F.col("weight") / F.col("tokens")
    # A source that is just used up must not lose its last document to rounding.
    planned = shares.withColumn("weight", raised / F.lit(scale or 1.0)).select(
        "source", "tokens", "weight", F.floor(passes + 1e-9).alias("whole"), passes.alias("passes"))
    planned = planned.withColumn("rest", F.greatest(F.lit(0.0), (F.col("passes") - F.col("whole")) * F.col("tokens")))
    ends = _last_pass(sized, planned, target.seed, count)
    full = planned.join(ends, planned["source"].eqNullSafe(ends["end_source"]), "left").select(
        "source", "weight", "passes", "whole", "end")
    return materialize(full), count, max(1, round(budget / target.block_tokens))


def _with_plan(rows: DataFrame, plan: DataFrame, count: int) -> DataFrame:
    """Join the plan to rows that have a ``source``."""
    named = plan.withColumnRenamed("source", "plan_source")
    return rows.join(F.broadcast(named) if count <= MOST_SENT else named,
                     F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def _last_pass(sized: DataFrame, planned: DataFrame, seed: int, count: int) -> DataFrame:
    """The first order key that the rest of each source's budget no longer pays for.

    Running sums over all documents of a source would meet in one task.  So the keys are summed
    in 65,536 ranges first, and only the range in which the budget ends is looked at closely.
    """
    keyed = _with_plan(sized, planned.select("source", "whole", "rest"), count).select(
        "source", "rest", "n_tokens", order_key(F.col("doc_id"), F.col("whole"), seed).alias("key"))
    keyed = keyed.withColumn("range", F.shiftright("key", 48))
    ranges = keyed.groupBy("source", "range").agg(F.sum("n_tokens").alias("tokens"), F.first("rest").alias("rest"))
    up_to = F.sum("tokens").over(Window.partitionBy("source").orderBy("range"))
    summed = ranges.withColumn("before", up_to - F.col("tokens")).where(
        (F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
    edge = summed.select(F.col("source").alias("edge_source"), F.col("range").alias("edge_range"), "before")
    inside = keyed.join(F.broadcast(edge) if count <= MOST_SENT else edge,
                        F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("range") == F.col("edge_range")))
    by_key = inside.groupBy("source", "range", "key").agg(
        F.sum("n_tokens").alias("tokens"), F.first("rest").alias("rest"), F.first("before").alias("before"))
    paid = F.col("before") + F.sum("tokens").over(Window.partitionBy("source").orderBy("key")) <= F.col("rest")
    # The range holds more tokens than are left to pay for, so it always has such a key.
    return by_key.withColumn("paid", paid).where("not paid").groupBy(F.col("source").alias("end_source")).agg(
        F.min("key").alias("end"))


def mix(docs: DataFrame, target: Target = Target()) -> DataFrame:
    """Every planned use of every document.

    Returns ``doc`` (the packed row), ``source``, ``n_tokens``, ``weight`` (the source's target
    share), ``turn`` (which pass over the source, from 0), ``block`` and ``slot`` (a random
    order inside the block).  A missing source is a source of its own; a missing text has one
    token, its end.  Repeated rows are used like any others.  An empty table gives an empty
    result.
    """
    sized = materialize(docs.select("doc_id", "source", token_count(text_of()).alias("n_tokens")))
    plan, count, blocks = plan_sources(sized, target)
    rows = docs.select(pack(docs).alias("doc"), F.col("doc_id").alias("own_id"), "source",
                       token_count(text_of()).alias("n_tokens"))
    last = order_key(F.col("own_id"), F.col("whole"), target.seed) < F.col("end")
    turns = F.col("whole") + F.coalesce(last, F.lit(False)).cast("long")
    used = _with_plan(rows, plan, count).withColumn("turns", turns).where("turns > 0").withColumn(
        "turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)))
    key = order_key(F.col("own_id"), F.col("turn"), target.seed)
    place = (F.col("turn") + key / F.lit(2.0 ** 64) + 0.5) / F.greatest("passes", F.lit(1e-12))
    block = F.least(F.floor(place * blocks), F.lit(blocks - 1)).cast("long")
    return used.select("doc", "source", "n_tokens", "weight", "turn", block.alias("block"),
                       F.xxhash64("own_id", "turn", F.lit(target.seed + 1)).alias("slot"))


def mixed_documents(docs: DataFrame, target: Target = Target()) -> DataFrame:
    """The documents in training order, with their own columns; a repeated document is repeated rows."""
    return mix(docs, target).repartitionByRange("block", "slot").sortWithinPartitions("block", "slot").select("doc.*")


def mixing_plan(docs: DataFrame, target: Target = Target()) -> DataFrame:
    """Every use of every document without its text."""
    return mix(docs, target).select(F.col("doc.doc_id").alias("doc_id"), "source", "n_tokens", "weight", "turn",
                                    "block", "slot")
