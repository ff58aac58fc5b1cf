"""How long the reply endpoint takes, per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptframe.functions.text import utc_day
from promptframe.sources.tables import read_table

#: Seconds after which a reply request is given up.
LIMIT = 30
MICROS = 1_000_000

REPLY_LATENCY_DAILY_SQL = """
WITH r AS (SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, status, finished_at,
                  epoch_us(finished_at) - epoch_us(started_at) AS us FROM reply_requests),
ranked AS (SELECT day, us, row_number() OVER (PARTITION BY day ORDER BY us) AS place, count(*) OVER (PARTITION BY day) AS n
           FROM r WHERE status = 'ok' AND us >= 0),
q AS (SELECT day, min(us) FILTER (2 * place >= n) / 1e6 AS p50_seconds,
             min(us) FILTER (100 * place >= 95 * n) / 1e6 AS p95_seconds, max(us) / 1e6 AS max_seconds
      FROM ranked GROUP BY day)
SELECT r.day, count(*) AS requests, count(*) FILTER (finished_at IS NULL) AS unfinished,
       count(*) FILTER (status = 'timeout') AS timeouts, count(*) FILTER (us < 0) AS clock_errors,
       count(*) FILTER (us > 30000000) AS over_limit, count(*) FILTER (us > 30000000 AND status = 'ok') AS late_ok,
       count(*) FILTER (us >= 0 AND us < 30000000 AND status = 'timeout') AS early_timeouts,
       any_value(p50_seconds) AS p50_seconds, any_value(p95_seconds) AS p95_seconds, any_value(max_seconds) AS max_seconds
FROM r LEFT JOIN q ON q.day = r.day GROUP BY r.day
"""


def _reached(below: Column, count: Column, total: Column, percent: int) -> Column:
    """Whether the value at a rank of ``percent`` of the total, rounded up, is among ``count`` values after ``below``."""
    rank = F.ceil((total * percent).cast("decimal(28,0)") / 100).cast("long")
    return (below < rank) & (rank <= below + count)


def latency_quantiles(latencies: DataFrame, percents: tuple[int, ...] = (50, 95)) -> DataFrame:
    """The exact values of ``micros`` at each percentage of a ``day``'s rows, as columns ``p50`` and so on.

    Rows are counted by whole seconds first, which tells the second that holds each rank.  Only
    the values of these seconds are then put in order, a million different ones at most.
    """
    values = latencies.groupBy("day", F.floor(F.col("micros") / MICROS).alias("second"), "micros").agg(
        F.count("*").alias("count"))
    seconds = values.groupBy("day", "second").agg(F.sum("count").alias("count"))
    of_day = Window.partitionBy("day")
    placed = seconds.select(
        "day", "second", F.col("count").alias("held"), F.sum("count").over(of_day).alias("total"),
        (F.sum("count").over(of_day.orderBy("second")) - F.col("count")).alias("before"))
    total = F.col("total")
    wanted = [_reached(F.col("before"), F.col("held"), total, p) for p in percents]
    some = wanted[0]
    for other in wanted[1:]:
        some = some | other
    ordered = values.join(placed.where(some), ["day", "second"])
    so_far = F.sum("count").over(Window.partitionBy("day", "second").orderBy("micros"))
    ranked = ordered.select("day", "micros", "count", "total", (F.col("before") + so_far - F.col("count")).alias("below"))
    return ranked.groupBy("day").agg(*[
        F.min(F.when(_reached(F.col("below"), F.col("count"), total, p), F.col("micros"))).alias(f"p{p}")
        for p in percents])


def reply_latency_daily_from(requests: DataFrame) -> DataFrame:
    """Per day of their start: requests, those beyond the limit, and latencies of successful ones in seconds.

    A request that ends before it starts counts as a clock error and has no latency.
    """
    took = F.unix_micros("finished_at") - F.unix_micros("started_at")
    timed = requests.select(utc_day(F.col("started_at")).alias("day"), "status", "finished_at", took.alias("took"),
                            F.when(took >= 0, took).alias("micros"))
    over, ok, timeout = F.col("micros") > LIMIT * MICROS, F.col("status") == "ok", F.col("status") == "timeout"
    counts = timed.groupBy("day").agg(
        F.count("*").alias("requests"), F.count_if(F.col("finished_at").isNull()).alias("unfinished"),
        F.count_if(timeout).alias("timeouts"), F.count_if(F.col("took") < 0).alias("clock_errors"),
        F.count_if(over).alias("over_limit"), F.count_if(over & ok).alias("late_ok"),
        F.count_if(timeout & (F.col("micros") < LIMIT * MICROS)).alias("early_timeouts"),
        F.max(F.when(ok, F.col("micros"))).alias("longest"))
    quantiles = latency_quantiles(timed.where(ok & F.col("micros").isNotNull()).select("day", "micros"))
    return counts.join(quantiles, "day", "left").select(
        *[c for c in counts.columns if c != "longest"], (F.col("p50") / MICROS).alias("p50_seconds"),
        (F.col("p95") / MICROS).alias("p95_seconds"), (F.col("longest") / MICROS).alias("max_seconds"))


def reply_latency_daily(spark: SparkSession, source: str) -> DataFrame:
    """Daily latency of logged reply requests, to choose the time limit and concurrency of the next run."""
    return reply_latency_daily_from(read_table(spark, source, "reply_requests", ["started_at", "finished_at", "status"]))
