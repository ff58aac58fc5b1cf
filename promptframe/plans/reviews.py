"""Review reply jobs: names, prompts, model replies, and their audits.

The job chain follows the warehouse stage-table convention: the input table
``t`` gains a made-up customer name in ``t_completed``, and a generated reply
per review in ``t_processed``.  Both writes overwrite, so a rerun replaces
rather than appends.  ``t`` is read from a folder, or from the session catalog
when the job gets no folder; ``session.stage_folder`` tells where the results are.

Every prompt is a column expression (``functions.prompts``); only the model
call runs in Python (``operators.inference.generate``).  Rows without a valid
rating or without text never reach the model; they get an error code instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptframe.functions.names import made_up_name, made_up_name_sql
from promptframe.functions.prompts import (
    APOLOGY_INSTRUCTION, NAME_LEAD_IN, PROMPT_CAP, THANKS_INSTRUCTION, cap, capped_review_prompt, clean_prompt, rating,
    rating_route, review_prompt,
    without_zero_decimals,
)
from promptframe.functions.text import code_points
from promptframe.operators.backends import (
    REPLY_SETTINGS, SELFHOSTED_SETTINGS, GenerationConfig, HttpBackend, backend_from_conf,
)
from promptframe.operators.inference import call_tasks, generate
from promptframe.session import stage_folder, table_location
from promptframe.sources.csv import export_csv
from promptframe.sources.tables import read_table, write_stage, write_table

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("text", T.StringType()),
])
REVIEW_COLUMNS = ["review_id", "label", "text"]
REPLY_COLUMNS = REVIEW_COLUMNS + ["name", "response", "error"]


def reviews_table(spark: SparkSession, source: str | None, columns=None, table: str = "reviews") -> DataFrame:
    return read_table(spark, source, table, columns)


# --- names ------------------------------------------------------------------

def add_names(df: DataFrame, seed: int = 0, key: str = "review_id", output: str = "name") -> DataFrame:
    """Append a made-up customer name that depends only on ``seed`` and ``key``."""
    return df.withColumn(output, made_up_name(seed, F.col(key)))


def name_stage(spark: SparkSession, source: str | None, table: str, folder: str | None, seed: int = 0) -> DataFrame:
    """Write ``t_completed`` (the reviews in table ``t`` plus a name), overwriting; return it."""
    named = add_names(reviews_table(spark, source, REVIEW_COLUMNS, table), seed)
    return write_stage(named, folder, table, "completed")


def review_names(spark: SparkSession, source: str | None, seed: int = 0, table: str = "reviews",
                 output: str | None = None) -> DataFrame:
    return name_stage(spark, source, table, stage_folder(spark, "review_names", source, output), seed)


REVIEW_NAMES_SQL = f"SELECT review_id, label, text, {made_up_name_sql(0, 'review_id')} AS name FROM reviews"


# --- prompts ----------------------------------------------------------------

def with_prompt(named: DataFrame, threshold: int = 3) -> DataFrame:
    """Add ``rating``, ``route`` and ``prompt`` to reviews that carry a ``name``."""
    r = rating(F.col("label"))
    route = rating_route(r, threshold)
    return (named.withColumn("rating", r).withColumn("route", route)
            .withColumn("prompt", review_prompt(F.col("route"), F.col("text"), F.col("name"))))


def review_prompts_from(named: DataFrame) -> DataFrame:
    return with_prompt(named).select("review_id", "rating", "route", "name", "prompt")


def review_prompts(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    return review_prompts_from(add_names(reviews_table(spark, source, REVIEW_COLUMNS), seed))


RATING_SQL = ("CASE WHEN regexp_full_match(regexp_replace(label, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') "
               "THEN TRY_CAST(regexp_replace(label, '^\\s+|\\s+$', '', 'g') AS INTEGER) END")
REVIEW_PROMPTS_SQL = f"""
WITH n AS (SELECT review_id, label, text, {made_up_name_sql(0, 'review_id')} AS name FROM reviews),
r AS (SELECT *, {RATING_SQL} AS rating FROM n),
s AS (SELECT *, CASE WHEN rating < 3 THEN 'apology' WHEN rating >= 3 THEN 'thanks' END AS route FROM r)
SELECT review_id, rating, route, name,
       CASE route WHEN 'apology' THEN '{APOLOGY_INSTRUCTION}' WHEN 'thanks' THEN '{THANKS_INSTRUCTION}' END
         || ' ' || text || ' ' || '{NAME_LEAD_IN}' || ' ' || name AS prompt
FROM s
"""


def capped_prompts_from(prompts: DataFrame, n: int = PROMPT_CAP) -> DataFrame:
    """Cleaned prompt cut to ``n`` code points; flags for cut prompts and lost names."""
    cleaned = clean_prompt(F.col("prompt"))
    capped = cap(cleaned, n)
    has = F.col("prompt").isNotNull()
    return prompts.select(
        "review_id",
        capped.alias("capped_prompt"),
        F.when(has, code_points(cleaned) > F.lit(n)).alias("truncated"),
        F.when(has, ~capped.endswith(F.col("name"))).alias("name_lost"),
    )


def review_prompts_capped(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    return capped_prompts_from(review_prompts(spark, source, seed))


REVIEW_PROMPTS_CAPPED_SQL = f"""
WITH p AS ({REVIEW_PROMPTS_SQL}),
c AS (SELECT review_id, name, prompt,
             replace(replace(replace(prompt, chr(10), ''), '  ', ' '), ',', ' ') AS cleaned FROM p)
SELECT review_id, substr(cleaned, 1, 1000) AS capped_prompt,
       CASE WHEN prompt IS NOT NULL THEN length(cleaned) > 1000 END AS truncated,
       CASE WHEN prompt IS NOT NULL THEN NOT ends_with(substr(cleaned, 1, 1000), name) END AS name_lost
FROM c
"""


# --- cost estimate ----------------------------------------------------------

ROUTES = ["apology", "thanks", "invalid"]


def review_prompt_cost_from(reviews: DataFrame) -> DataFrame:
    """Reviews, calls and text sizes per reply route, in one scan with no shuffle of rows.

    One global aggregate computes every route's figures with conditional sums;
    the three result rows are then unfolded from it, so a route with no reviews
    still appears.
    """
    route = F.coalesce(rating_route(rating(F.col("label"))), F.lit("invalid"))
    length = code_points(F.col("text"))
    staged = reviews.select(route.alias("route"), length.alias("n"))
    aggs = []
    for r in ROUTES:
        mine = F.col("route") == F.lit(r)
        aggs += [
            F.count(F.when(mine, F.lit(1))).alias(f"{r}_reviews"),
            (F.count(F.when(mine & F.col("n").isNotNull(), F.lit(1))) if r != "invalid" else F.lit(0).cast("bigint")).alias(f"{r}_calls"),
            F.coalesce(F.sum(F.when(mine, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{r}_points"),
            F.max(F.when(mine, F.col("n"))).cast("bigint").alias(f"{r}_max"),
            F.count(F.when(mine & (F.col("n") > F.lit(PROMPT_CAP)), F.lit(1))).alias(f"{r}_long"),
        ]
    totals = staged.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(r).alias("route"), F.col(f"{r}_reviews").alias("num_reviews"), F.col(f"{r}_calls").alias("num_calls"),
        F.col(f"{r}_points").alias("text_code_points"), F.col(f"{r}_max").alias("max_text_code_points"),
        F.col(f"{r}_long").alias("long_texts")) for r in ROUTES])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def review_prompt_cost(spark: SparkSession, source: str) -> DataFrame:
    return review_prompt_cost_from(reviews_table(spark, source, ["label", "text"]))


REVIEW_PROMPT_COST_SQL = f"""
WITH r AS (SELECT coalesce(CASE WHEN rating < 3 THEN 'apology' WHEN rating >= 3 THEN 'thanks' END, 'invalid') AS route,
                  length(text) AS n
           FROM (SELECT {RATING_SQL} AS rating, text FROM reviews)),
routes AS (SELECT * FROM (VALUES ('apology'), ('thanks'), ('invalid')) v(route))
SELECT routes.route, count(r.route) AS num_reviews,
       CASE WHEN routes.route = 'invalid' THEN 0 ELSE count(r.n) END AS num_calls,
       coalesce(sum(r.n), 0) AS text_code_points, max(r.n) AS max_text_code_points,
       count(CASE WHEN r.n > 1000 THEN 1 END) AS long_texts
FROM routes LEFT JOIN r ON routes.route = r.route
GROUP BY routes.route
"""


# --- replies ----------------------------------------------------------------

def row_error(rating_col: Column, text: Column, model_error: Column) -> Column:
    """Why a row has no reply: bad label, no text, or a failed call (in that order)."""
    return (F.when(rating_col.isNull(), F.lit("invalid_label"))
            .when(text.isNull(), F.lit("no_text"))
            .when(model_error.isNotNull(), F.lit("model_error")))


def reply_to_named(named: DataFrame, backend, config: GenerationConfig = REPLY_SETTINGS,
                   capped: bool = False, on_error: str = "record", batch_size: int = 32,
                   concurrency: int = 8, retries: int = 2, num_partitions: int | None = None,
                   keep_name: bool = False) -> DataFrame:
    """Replies for reviews that carry a name: input columns, ``response`` and ``error``.

    ``capped`` sends the cleaned prompt cut to 1,000 code points (the
    self-hosted model's limit) instead of the full prompt; with ``keep_name``
    a long review is shortened so the customer's name survives the cut.
    """
    cols = named.columns
    prompted = with_prompt(named)
    if capped and keep_name:
        prompt = F.when(F.col("prompt").isNotNull(),
                        capped_review_prompt(F.col("route"), F.col("text"), F.col("name")))
    elif capped:
        prompt = cap(clean_prompt(F.col("prompt")))
    else:
        prompt = F.col("prompt")
    prompted = prompted.withColumn("_send", prompt)
    replied = generate(prompted, "_send", backend, config, output="_reply", error="_model_error",
                       batch_size=batch_size, concurrency=concurrency, retries=retries,
                       on_error=on_error, num_partitions=num_partitions)
    err = row_error(F.col("rating"), F.col("text"), F.col("_model_error"))
    return replied.select(*cols, F.when(err.isNull(), F.col("_reply")).alias("response"), err.alias("error"))


def _backend(spark: SparkSession, backend, host: str | None = None, port: int | str | None = None):
    if backend is not None:
        return backend
    if host is not None and port is not None:
        return HttpBackend.at(host, port, timeout=30.0)
    return backend_from_conf(spark)


def review_reply_job(spark: SparkSession, source: str | None, table: str = "reviews", seed: int = 0,
                     on_error: str = "record", backend=None, output: str | None = None,
                     num_partitions: int | None = None) -> DataFrame:
    """Names into ``t_completed``, then replies into ``t_processed``; both overwritten.

    Calls are made in ``num_partitions`` tasks; without a number, a small table is spread over all cores.
    """
    backend = _backend(spark, backend)
    folder = stage_folder(spark, "review_reply_job", source, output)
    completed = name_stage(spark, source, table, folder, seed)
    replied = reply_to_named(completed, backend, REPLY_SETTINGS, capped=False, on_error=on_error,
                             num_partitions=num_partitions or call_tasks(completed))
    return write_stage(replied.select(*REPLY_COLUMNS), folder, table, "processed")


def selfhosted_replies(completed: DataFrame, backend, on_error: str = "record", batch_size: int = 32,
                       concurrency: int = 8, retries: int = 2, num_partitions: int | None = None,
                       keep_name: bool = False) -> DataFrame:
    """Self-hosted replies over a ``t_completed`` table."""
    return reply_to_named(completed, backend, SELFHOSTED_SETTINGS, capped=True, on_error=on_error,
                          batch_size=batch_size, concurrency=concurrency, retries=retries,
                          num_partitions=num_partitions, keep_name=keep_name)


def review_reply_selfhosted_job(spark: SparkSession, source: str | None, table: str = "reviews",
                                host: str | None = None, port: int | str | None = None, seed: int = 0,
                                on_error: str = "record", backend=None, keep_name: bool = False,
                                output: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Replies from a self-hosted endpoint: cleaned prompts capped at 1,000 code points.

    Requests time out after 30 seconds and are retried before the row counts
    as failed.  Submit with ``spark.task.maxFailures=10`` to keep the task-level
    retry budget as well.
    """
    backend = _backend(spark, backend, host, port)
    folder = stage_folder(spark, "review_reply_selfhosted_job", source, output)
    completed = name_stage(spark, source, table, folder, seed)
    replied = selfhosted_replies(completed, backend, on_error, keep_name=keep_name,
                                 num_partitions=num_partitions or call_tasks(completed))
    return write_stage(replied, folder, table, "processed")


def review_reply_batched(spark: SparkSession, source: str | None, batch_size: int = 32, concurrency: int = 8,
                         host: str | None = None, port: int | str | None = None, seed: int = 0,
                         on_error: str = "record", backend=None, table: str = "reviews",
                         output: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """As the self-hosted job, sending batches with bounded concurrency per task."""
    backend = _backend(spark, backend, host, port)
    named = add_names(reviews_table(spark, source, REVIEW_COLUMNS, table), seed)
    replied = selfhosted_replies(named, backend, on_error, batch_size=batch_size, concurrency=concurrency,
                                 num_partitions=num_partitions or call_tasks(named))
    return write_stage(replied, stage_folder(spark, "review_reply_batched", source, output), table, "processed")


def reply_from_csv(spark: SparkSession, location: str, backend, out_location: str,
                   on_error: str = "record") -> DataFrame:
    """Self-hosted replies over a headered CSV of named reviews, types inferred from the file.

    Every input column is kept as it was read.  The rating is the whole number that a label
    denotes, whatever type was inferred: 3, '3' and '3.0' take the same route.
    """
    from promptframe.sources.csv import read_csv_inferred

    raw = read_csv_inferred(spark, location)
    value = F.col("label").cast("string")
    if isinstance(raw.schema["label"].dataType, T.NumericType):
        # A large number's text would have an exponent.
        value = F.when(F.col("label") == F.floor("label"), F.floor("label").cast("string")).otherwise(value)
    named = raw.withColumns({"_read": F.col("label").cast("string"), "label": without_zero_decimals(value)})
    if "review_id" in named.columns:
        named = named.withColumn("review_id", F.col("review_id").cast("bigint"))
    replied = selfhosted_replies(named, backend, on_error).withColumn("label", F.col("_read")).drop("_read")
    return write_table(replied, out_location)


# --- export -----------------------------------------------------------------

def export_reviews(reviews: DataFrame, location: str, limit: int | None = None) -> DataFrame:
    """Headerless quoted CSV of (review_id, label, text), read back with the declared schema."""
    rows = reviews.select(*REVIEW_COLUMNS)
    if limit is not None:
        rows = rows.orderBy("review_id").limit(int(limit))
    return export_csv(rows, location, REVIEW_SCHEMA)


def review_export_csv(spark: SparkSession, source: str, limit: int | None = None,
                      location: str | None = None) -> DataFrame:
    return export_reviews(reviews_table(spark, source, REVIEW_COLUMNS),
                          location or table_location(spark, "reviews_export_csv", scope=source), limit)


REVIEW_EXPORT_CSV_SQL = "SELECT review_id, label, text FROM reviews"


# --- loading published review records ---------------------------------------

def review_dataset_load(spark: SparkSession, source: str, limit: int | None = None) -> DataFrame:
    """Flatten published review records, stage as quoted CSV, load, report the count."""
    from promptframe.sources.records import load_review_records

    examples = read_table(spark, source, "review_examples", ["example_id", "label", "text"])
    result = load_review_records(examples, table_location(spark, "reviews_staging", scope=source),
                                 table_location(spark, "reviews_loaded", scope=source), limit)
    result.quarantine.write.mode("overwrite").parquet(table_location(spark, "reviews_quarantine", scope=source))
    print(f"loaded {result.row_count} review rows")
    return result.loaded


REVIEW_DATASET_LOAD_SQL = """
SELECT example_id, CAST(label AS VARCHAR) AS label, replace(try(decode(text)), ',', ' ') AS text
FROM review_examples
WHERE try(decode(text)) IS NOT NULL
"""
