"""Reply runs over time: request-log audits, resuming a stopped run, retry rounds.

A reply run logs one row per request (``review_id, attempt, status, response,
error, finished_at``).  The audits summarise that log per review and per day;
``resume_replies`` reuses successful replies from it and calls the model only
for the rest; ``retry_replies`` calls in rounds until every review succeeds or
reaches the attempt limit, logging each attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.prompts import rating, rating_route
from promptframe.functions.text import code_points, strip, utc_day
from promptframe.operators.backends import REPLY_SETTINGS
from promptframe.operators.inference import generate
from promptframe.plans.reviews import RATING_SQL, REVIEW_COLUMNS, add_names, reviews_table, with_prompt
from promptframe.session import path_exists, table_location
from promptframe.sources.tables import read_table, write_table

LOG_COLUMNS = ["review_id", "attempt", "status", "response", "error", "finished_at"]
STATUS_ORDER = {"ok": 0, "error": 1, "timeout": 2}


def reply_log_table(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "reply_log", LOG_COLUMNS)


def _status_rank(status: Column) -> Column:
    expr = F.lit(len(STATUS_ORDER))
    for name, rank in sorted(STATUS_ORDER.items(), key=lambda kv: -kv[1]):
        expr = F.when(status == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


# --- reply_log_summary ------------------------------------------------------

def reply_log_summary_from(log: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per logged review: rows, distinct rows, attempts, distinct ok replies, latest status.

    Exact repeats are collapsed by a first aggregate (map-side combined), so the
    per-review step sees each distinct log row once with its multiplicity.  The
    latest row is the maximum of (finished_at, attempt, status preference), a
    plain combinable aggregate, so a review with many rows is never sorted.
    """
    distinct_rows = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    latest_key = F.struct(F.col("finished_at"), F.col("attempt"), (-_status_rank(F.col("status"))).alias("_pref"),
                          F.col("status"))
    per_review = distinct_rows.groupBy("review_id").agg(
        F.sum("_n").alias("log_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("attempt").alias("attempts"),
        F.count_distinct(F.when(F.col("status") == F.lit("ok"), F.col("response"))).alias("ok_responses"),
        F.max(latest_key).alias("_latest"),
    )
    known = reviews.select("review_id", F.lit(True).alias("_known"))
    return (per_review.join(known, "review_id", "left")
            .select("review_id", "log_rows", "distinct_rows", "attempts", "ok_responses",
                    F.col("_latest.status").alias("latest_status"),
                    F.col("_latest.finished_at").alias("last_finished_at"),
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known_review")))


def reply_log_summary(spark: SparkSession, source: str) -> DataFrame:
    return reply_log_summary_from(reply_log_table(spark, source), reviews_table(spark, source, ["review_id"]))


REPLY_LOG_SUMMARY_SQL = """
WITH l AS (SELECT * FROM reply_log),
latest AS (
  SELECT review_id, status AS latest_status, finished_at AS last_finished_at FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY finished_at DESC, attempt DESC,
             CASE status WHEN 'ok' THEN 0 WHEN 'error' THEN 1 WHEN 'timeout' THEN 2 ELSE 3 END ASC) AS rn
    FROM l) WHERE rn = 1),
agg AS (
  SELECT review_id, count(*) AS log_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM l l2 WHERE l2.review_id = l.review_id)) AS distinct_rows,
         count(DISTINCT attempt) AS attempts,
         count(DISTINCT CASE WHEN status = 'ok' THEN response END) AS ok_responses
  FROM l GROUP BY review_id)
SELECT agg.review_id, log_rows, distinct_rows, attempts, ok_responses, latest_status, last_finished_at,
       EXISTS (SELECT 1 FROM reviews r WHERE r.review_id = agg.review_id) AS known_review
FROM agg JOIN latest USING (review_id)
"""


# --- reply_log_daily --------------------------------------------------------

def reply_log_daily_from(log: DataFrame) -> DataFrame:
    """Requests, outcomes, distinct reviews and repeated successes per UTC day."""
    day = utc_day(F.col("finished_at")).alias("day")
    ok = (F.col("status") == F.lit("ok")).cast("int")
    per_review = (log.select(day, "review_id", "status")
                  .groupBy("day", "review_id")
                  .agg(F.count(F.lit(1)).alias("_requests"),
                       F.sum(ok).alias("_ok"),
                       F.sum((F.col("status") == F.lit("error")).cast("int")).alias("_error"),
                       F.sum((F.col("status") == F.lit("timeout")).cast("int")).alias("_timeout")))
    daily = per_review.groupBy("day").agg(
        F.sum("_requests").alias("requests"),
        F.sum("_ok").cast("bigint").alias("ok"),
        F.sum("_error").cast("bigint").alias("error"),
        F.sum("_timeout").cast("bigint").alias("timeout"),
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.greatest(F.col("_ok") - F.lit(1), F.lit(0))).cast("bigint").alias("repeated_ok"),
    )
    return daily.withColumn("error_share", (F.col("error") + F.col("timeout")) / F.col("requests"))


def reply_log_daily(spark: SparkSession, source: str) -> DataFrame:
    return reply_log_daily_from(reply_log_table(spark, source))


REPLY_LOG_DAILY_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', finished_at) AS DATE) AS day, review_id, status FROM reply_log),
pr AS (SELECT day, review_id, count(*) AS requests,
              count(*) FILTER (WHERE status = 'ok') AS ok,
              count(*) FILTER (WHERE status = 'error') AS error,
              count(*) FILTER (WHERE status = 'timeout') AS timeout
       FROM d GROUP BY day, review_id)
SELECT day, sum(requests)::BIGINT AS requests, sum(ok)::BIGINT AS ok, sum(error)::BIGINT AS error,
       sum(timeout)::BIGINT AS timeout, count(*) AS reviews,
       sum(greatest(ok - 1, 0))::BIGINT AS repeated_ok,
       (sum(error) + sum(timeout)) / sum(requests) AS error_share
FROM pr GROUP BY day
"""


# --- review_reply_cost_by_day -----------------------------------------------

def reply_cost_by_day_from(log: DataFrame, reviews: DataFrame) -> DataFrame:
    """Requests, successes and reply lengths per UTC day and reply route.

    The log is added up per day and review before it meets the reviews, so a review that was
    asked about very often is one row per day in the join.
    """
    ok = F.col("status") == F.lit("ok")
    length = F.when(ok, code_points(F.col("response")))
    per_review = log.groupBy(utc_day(F.col("finished_at")).alias("day"), "review_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(ok).alias("ok"),
        F.sum(length).alias("points"), F.count(length).alias("replies"))
    routes = reviews.select("review_id", F.coalesce(rating_route(rating(F.col("label"))), F.lit("invalid")).alias("route"))
    routed = per_review.join(routes, "review_id", "left").withColumn("route", F.coalesce("route", F.lit("no_review")))
    return routed.groupBy("day", "route").agg(
        F.sum("requests").alias("requests"), F.sum("ok").alias("ok"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("reply_code_points"),
        F.try_divide(F.sum("points"), F.sum("replies")).alias("avg_reply_code_points"))


def review_reply_cost_by_day(spark: SparkSession, source: str) -> DataFrame:
    return reply_cost_by_day_from(reply_log_table(spark, source), reviews_table(spark, source, ["review_id", "label"]))


REVIEW_REPLY_COST_BY_DAY_SQL = f"""
WITH r AS (SELECT review_id, CASE WHEN rating < 3 THEN 'apology' WHEN rating >= 3 THEN 'thanks' ELSE 'invalid' END AS route
           FROM (SELECT review_id, {RATING_SQL} AS rating FROM reviews)),
l AS (SELECT CAST(timezone('UTC', finished_at) AS DATE) AS day, coalesce(route, 'no_review') AS route, status,
             CASE WHEN status = 'ok' THEN length(response) END AS n
      FROM reply_log LEFT JOIN r USING (review_id))
SELECT day, route, count(*) AS requests, count(*) FILTER (status = 'ok') AS ok,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS reply_code_points, avg(n) AS avg_reply_code_points
FROM l GROUP BY day, route
"""


# --- resume -----------------------------------------------------------------

def logged_replies(log: DataFrame) -> DataFrame:
    """Per review, the reply to reuse: latest 'ok' row with a non-blank response.

    Latest means greatest finished_at, then higher attempt, then the smaller
    response by code points.  Expressed as a max over a struct, so it
    aggregates map-side and needs no sort per review.
    """
    ok = log.where((F.col("status") == F.lit("ok")) & F.col("response").isNotNull()
                   & (strip(F.col("response")) != F.lit("")))
    # Larger finished_at and attempt win; among equals the smaller response wins,
    # which a max reaches through the minimum of the response.
    by_time = ok.groupBy("review_id", "finished_at", "attempt").agg(F.min("response").alias("response"))
    best = by_time.groupBy("review_id").agg(F.max(F.struct("finished_at", "attempt", "response")).alias("_b"))
    return best.select("review_id", F.col("_b.response").alias("response"), F.col("_b.attempt").alias("attempt"))


def resume_replies(reviews: DataFrame, log: DataFrame, backend, new_log_location: str,
                   processed_location: str, seed: int = 0, on_error: str = "record") -> DataFrame:
    """Reply only to reviews not yet answered in the log, then write the full table.

    ``log`` is every request logged so far (the stopped run's log plus earlier
    resumptions).  Every new request, retries included, is appended to ``new_log_location``; the
    processed table (review_id, name, response, source) is overwritten.
    """
    named = add_names(reviews.select(*REVIEW_COLUMNS), seed)
    done = logged_replies(log)
    last_attempt = log.groupBy("review_id").agg(F.max("attempt").alias("_last_attempt"))
    todo = (named.join(done.select("review_id"), "review_id", "left_anti")
            .join(last_attempt, "review_id", "left"))
    prompted = with_prompt(todo)
    replied = generate(prompted, "prompt", backend, REPLY_SETTINGS, output="_reply", error="_err",
                       failures="_failures", on_error=on_error, require_text=True)
    replied = write_table(replied.select("review_id", "name", "prompt", "_reply", "_failures", "_last_attempt"),
                          processed_location + "_pending")
    # One log row for each request: the failed ones, then the one that brought the reply.
    answered = F.when(F.col("_reply").isNotNull(), F.array(F.lit("ok"))).otherwise(F.array().cast("array<string>"))
    requests = (replied.where(F.col("prompt").isNotNull())
                .select("review_id", "_reply", F.coalesce(F.col("_last_attempt"), F.lit(0)).alias("_before"),
                        F.posexplode(F.concat("_failures", answered)).alias("_at", "status")))
    ok = F.col("status") == F.lit("ok")
    attempts = requests.select(
        "review_id", (F.col("_before") + F.col("_at") + F.lit(1)).cast("int").alias("attempt"), "status",
        F.when(ok, F.col("_reply")).alias("response"), F.when(~ok, F.lit("model_error")).alias("error"),
        F.current_timestamp().alias("finished_at"))
    attempts.write.mode("append").parquet(new_log_location)
    from_log = (named.select("review_id", "name").join(done, "review_id", "inner")
                .select("review_id", "name", "response", F.lit("log").alias("source")))
    from_model = replied.select(
        "review_id", "name",
        F.col("_reply").alias("response"),
        F.when(F.col("prompt").isNull(), F.lit("skipped")).otherwise(F.lit("model")).alias("source"))
    return write_table(from_log.unionByName(from_model), processed_location)


def review_reply_resume(spark: SparkSession, source: str, seed: int = 0, backend=None,
                        table: str = "reviews") -> DataFrame:
    """Resume from the given request log plus this job's own log of new attempts."""
    from promptframe.operators.backends import backend_from_conf

    backend = backend or backend_from_conf(spark)
    new_log = table_location(spark, f"{table}_reply_log_resumed", scope=source)
    log = reply_log_table(spark, source)
    if path_exists(spark, new_log):
        log = log.unionByName(spark.read.parquet(new_log).select(*LOG_COLUMNS))
    return resume_replies(reviews_table(spark, source, REVIEW_COLUMNS, table), log, backend, new_log,
                          table_location(spark, f"{table}_processed_resumed", scope=source), seed)


# --- retry rounds -----------------------------------------------------------

def retry_replies(named: DataFrame, backend, log_location: str, out_location: str,
                  max_attempts: int = 3, on_round=None) -> DataFrame:
    """Call in rounds: round 1 every callable review, later rounds only failures.

    Each round is one Spark job whose requests go to the attempt log
    (appended); the next round reads the log to find the reviews still failing.
    Stops when none fail or after ``max_attempts`` rounds.  Returns one row per
    review: attempts, final status ('ok', 'error', 'timeout' or 'skipped') and
    the successful reply.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    spark = named.sparkSession
    prompted = with_prompt(named).select("review_id", "prompt")
    pending = prompted.where(F.col("prompt").isNotNull())
    for attempt in range(1, max_attempts + 1):
        replied = generate(pending, "prompt", backend, REPLY_SETTINGS, output="response", error="_kind",
                           retries=0, on_error="record")
        logged = replied.select(
            "review_id", F.lit(attempt).cast("int").alias("attempt"),
            F.coalesce(F.col("_kind"), F.lit("ok")).alias("status"), "response",
            F.col("_kind").alias("error"), F.current_timestamp().alias("finished_at"))
        logged.write.mode("append").parquet(log_location)
        if on_round:
            on_round(attempt)
        log = spark.read.parquet(log_location)
        failed = log.where((F.col("attempt") == F.lit(attempt)) & (F.col("status") != F.lit("ok")))
        if attempt == max_attempts or failed.isEmpty():
            break
        pending = prompted.join(failed.select("review_id"), "review_id", "left_semi")
    log = spark.read.parquet(log_location)
    last = log.groupBy("review_id").agg(F.max(F.struct("attempt", "status", "response")).alias("_l"))
    out = (named.select("review_id").join(last, "review_id", "left")
           .select("review_id",
                   F.coalesce(F.col("_l.attempt"), F.lit(0)).cast("int").alias("attempts"),
                   F.coalesce(F.col("_l.status"), F.lit("skipped")).alias("status"),
                   F.when(F.col("_l.status") == F.lit("ok"), F.col("_l.response")).alias("response")))
    return write_table(out, out_location)


def review_reply_retry(spark: SparkSession, source: str, max_attempts: int = 3, seed: int = 0,
                       backend=None, table: str = "reviews") -> DataFrame:
    from promptframe.operators.backends import backend_from_conf
    from promptframe.session import run_folder

    backend = backend or backend_from_conf(spark)
    run = run_folder(spark, f"{table}_reply_retry")
    named = add_names(reviews_table(spark, source, REVIEW_COLUMNS, table), seed)
    return retry_replies(named, backend, run + "/attempts", table_location(spark, f"{table}_processed_retry", scope=source),
                         max_attempts)
