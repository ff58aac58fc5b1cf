"""Passenger record quality: rule verdicts, summaries, versioned merges, model verdicts.

The rule check (``operators.quality``) is a single projection, so every job
here that only needs verdicts scans the table once with no shuffle; summaries
add one aggregate.  Jobs that write a processed table overwrite it, so a rerun
leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.text import utc_day
from promptframe.operators.quality import PASSENGER_RULES, check_rules
from promptframe.session import stage_folder, table_location
from promptframe.sources.records import PASSENGER_FIELDS
from promptframe.sources.tables import read_table, write_stage, write_table

PASSENGER_COLUMNS = ["passenger_id"] + PASSENGER_FIELDS + ["loaded_at"]


def passengers_table(spark: SparkSession, source: str | None, columns=None, table: str = "passengers") -> DataFrame:
    return read_table(spark, source, table, columns or PASSENGER_COLUMNS)


# --- passenger_quality_rules ------------------------------------------------

def passenger_quality_rules_from(passengers: DataFrame) -> DataFrame:
    return check_rules(passengers).select("passenger_id", "loaded_at", "violations", "quality")


def passenger_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    return passenger_quality_rules_from(passengers_table(spark, source))


def _t(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _v(field: str, value: str, reason: str) -> str:
    return f"{{'field': '{field}', 'value': {value}, 'reason': '{reason}'}}"


def _missing_text(c: str) -> str:
    return f"{c} IS NULL OR {_t(c)} IN ('Unknown', 'NA', 'Empty', 'NULL')"


def _float(c: str) -> str:
    shown = f"CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} AS VARCHAR) END"
    return (f"CASE WHEN {c} IS NULL THEN {_v(c, "'NULL'", 'missing')} "
            f"WHEN isnan({c}) OR isinf({c}) THEN {_v(c, shown, 'bad_format')} END")


def _int(c: str, lo: int | None = None, hi: int | None = None) -> str:
    out = f"CASE WHEN {c} IS NULL THEN {_v(c, "'NULL'", 'missing')} "
    if lo is not None:
        out += f"WHEN {c} NOT BETWEEN {lo} AND {hi} THEN {_v(c, f'CAST({c} AS VARCHAR)', 'out_of_range')} "
    return out + "END"


def _text(c: str, bad: str | None = None) -> str:
    out = f"CASE WHEN {_missing_text(c)} THEN {_v(c, f'coalesce({_t(c)}, ' + "'NULL')", 'missing')} "
    if bad:
        out += f"WHEN {bad} THEN {_v(c, _t(c), 'bad_format')} "
    return out + "END"


_VIOLATIONS_SQL = ",\n    ".join([
    _float("age"), _text("boat"), _int("body"),
    _text("cabin", f"NOT regexp_matches({_t('cabin')}, '^[A-Za-z]{{1,2}}[0-9]')"),
    _int("embarked", 0, 3), _float("fare"), _text("homedest"), _text("name"),
    _int("parch", 0, 9), _int("pclass", 0, 2), _int("sex", 0, 1), _int("sibsp", 0, 9),
    _text("ticket", f"NOT regexp_full_match({_t('ticket')}, '[+-]?[0-9]+')"),
    _int("survived", 0, 1),
])

PASSENGER_QUALITY_RULES_SQL = f"""
WITH v AS (
  SELECT passenger_id, loaded_at, list_filter([
    {_VIOLATIONS_SQL}
  ], lambda x: x IS NOT NULL) AS violations
  FROM passengers)
SELECT passenger_id, loaded_at, violations,
       CASE WHEN len(violations) = 0 THEN 'OK'
            ELSE 'FAIL: ' || array_to_string(list_transform(violations, lambda x: x.field || '=' || x.value), ' - ') END AS quality
FROM v
"""


# --- quality_check_rules_job ------------------------------------------------

def quality_check_rules_job(spark: SparkSession, source: str | None, table: str = "passengers",
                            output: str | None = None) -> DataFrame:
    """Every row of table ``t`` with its violations and verdict, written to ``t_processed`` (overwrite)."""
    checked = check_rules(passengers_table(spark, source, table=table))
    return write_stage(checked, stage_folder(spark, "quality_check_rules_job", source, output), table, "processed")


QUALITY_CHECK_RULES_JOB_SQL = f"""
WITH v AS (
  SELECT *, list_filter([
    {_VIOLATIONS_SQL}
  ], lambda x: x IS NOT NULL) AS violations
  FROM passengers)
SELECT *, CASE WHEN len(violations) = 0 THEN 'OK'
            ELSE 'FAIL: ' || array_to_string(list_transform(violations, lambda x: x.field || '=' || x.value), ' - ') END AS quality
FROM v
"""


# --- passenger_quality_summary ----------------------------------------------

def passenger_quality_summary_from(passengers: DataFrame) -> DataFrame:
    """Per field: failing and missing rows, distinct failing values, the most common one.

    Violations are exploded (at most 14 per row) and counted per (field,
    value) with a map-side combined aggregate; the per-field step then takes the
    largest count, smallest value first, as a struct minimum.  A 14-row list of
    fields on the left side of a join keeps fields that never fail.
    """
    from promptframe.operators.quality import violation_rows

    v = violation_rows(passengers)
    per_value = v.groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("reason") == F.lit("missing")).cast("long")).alias("m"))
    per_field = per_value.groupBy("field").agg(
        F.sum("n").alias("failing_rows"),
        F.sum("m").alias("missing_rows"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("_top"))
    spark = passengers.sparkSession
    fields = spark.createDataFrame([(i, r.field) for i, r in enumerate(PASSENGER_RULES)], "ord int, field string")
    return (fields.join(F.broadcast(per_field), "field", "left")
            .select("field",
                    F.coalesce(F.col("failing_rows"), F.lit(0)).cast("bigint").alias("failing_rows"),
                    F.coalesce(F.col("missing_rows"), F.lit(0)).cast("bigint").alias("missing_rows"),
                    F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
                    F.col("_top.value").alias("top_value"),
                    F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("bigint").alias("top_value_rows")))


def passenger_quality_summary(spark: SparkSession, source: str) -> DataFrame:
    return passenger_quality_summary_from(passengers_table(spark, source))


PASSENGER_QUALITY_SUMMARY_SQL = f"""
WITH r AS ({PASSENGER_QUALITY_RULES_SQL}),
v AS (SELECT u.v.field AS field, u.v.value AS value, u.v.reason AS reason FROM (SELECT unnest(violations) AS v FROM r) u),
pv AS (SELECT field, value, count(*) AS n, count(*) FILTER (WHERE reason = 'missing') AS m FROM v GROUP BY ALL),
top AS (SELECT field, value, n FROM (
          SELECT *, row_number() OVER (PARTITION BY field ORDER BY n DESC, value ASC) AS rn FROM pv) WHERE rn = 1),
pf AS (SELECT field, sum(n)::BIGINT AS failing_rows, sum(m)::BIGINT AS missing_rows, count(*) AS distinct_values
       FROM pv GROUP BY field),
f AS (SELECT * FROM (VALUES ('age'), ('boat'), ('body'), ('cabin'), ('embarked'), ('fare'), ('homedest'),
                            ('name'), ('parch'), ('pclass'), ('sex'), ('sibsp'), ('ticket'), ('survived')) t(field))
SELECT f.field, coalesce(failing_rows, 0) AS failing_rows, coalesce(missing_rows, 0) AS missing_rows,
       coalesce(distinct_values, 0) AS distinct_values, top.value AS top_value, coalesce(top.n, 0) AS top_value_rows
FROM f LEFT JOIN pf USING (field) LEFT JOIN top USING (field)
"""


# --- passenger_quality_daily ------------------------------------------------

def passenger_quality_daily_from(passengers: DataFrame) -> DataFrame:
    """Rows, failed rows, missing-only failures and fail share per UTC day of load.

    Counts a row's violations and missing violations with plain sums of the
    per-rule expressions, so no array is built per row.
    """
    from promptframe.operators.quality import violation_counts

    total, missing = violation_counts(passengers)
    failed = total > F.lit(0)
    missing_only = failed & (missing == total)
    daily = (passengers.select(utc_day(F.col("loaded_at")).alias("day"), failed.alias("f"), missing_only.alias("mo"))
             .groupBy("day")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.sum(F.col("f").cast("long")).alias("failed"),
                  F.sum(F.col("mo").cast("long")).alias("missing_only")))
    return daily.withColumn("fail_share", F.col("failed") / F.col("rows"))


def passenger_quality_daily(spark: SparkSession, source: str) -> DataFrame:
    return passenger_quality_daily_from(passengers_table(spark, source))


PASSENGER_QUALITY_DAILY_SQL = f"""
WITH r AS ({PASSENGER_QUALITY_RULES_SQL})
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE quality <> 'OK') AS failed,
       count(*) FILTER (WHERE quality <> 'OK' AND list_bool_and(list_transform(violations, lambda x: x.reason = 'missing'))) AS missing_only,
       count(*) FILTER (WHERE quality <> 'OK') / count(*) AS fail_share
FROM r GROUP BY 1
"""


# --- staging files ----------------------------------------------------------

def passenger_lines_table(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "passenger_lines", ["file_name", "line_no", "line"])


def parse_passenger_lines(lines: DataFrame):
    from promptframe.sources.records import PASSENGER_SCHEMA
    from promptframe.sources.staging import parse_lines

    return parse_lines(lines, PASSENGER_SCHEMA)


def load_passenger_lines(lines: DataFrame, destination: str, quarantine_location: str) -> DataFrame:
    """Typed table from staging lines, overwriting ``destination``; bad lines quarantined.

    Lines are parsed once into a run folder; the loaded table and the
    quarantine are both split from it.  ``load_report`` gives the counts of
    loaded, quarantined and skipped lines per file.
    """
    from promptframe.session import run_folder
    from promptframe.sources.staging import split_outcomes

    spark = lines.sparkSession
    parsed_lines = write_table(parse_passenger_lines(lines).lines, run_folder(spark, "passenger_lines_parsed"))
    loaded, quarantine = split_outcomes(parsed_lines)
    quarantine.write.mode("overwrite").parquet(quarantine_location)
    counts = {r["status"]: r["count"] for r in parsed_lines.groupBy("status").count().collect()}
    print("loaded {0}, quarantined {1}, skipped {2} lines".format(
        counts.get("loaded", 0), counts.get("field_count", 0) + counts.get("bad_number", 0), counts.get("skipped", 0)))
    return write_table(loaded, destination, mode="overwrite")


def passenger_csv_load(spark: SparkSession, source: str) -> DataFrame:
    return load_passenger_lines(passenger_lines_table(spark, source),
                                table_location(spark, "passengers_loaded", scope=source),
                                table_location(spark, "passengers_loaded_quarantine", scope=source))


def passenger_load_report(spark: SparkSession, source: str) -> DataFrame:
    from promptframe.sources.staging import load_report

    return load_report(parse_passenger_lines(passenger_lines_table(spark, source)).lines)


# --- versioned merge --------------------------------------------------------

def passenger_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Merge all passenger versions into the current table (one row per passenger)."""
    from promptframe.operators.merge import merge_versions

    return merge_versions(passengers_table(spark, source), "passenger_id", "loaded_at",
                          table_location(spark, "passengers_merged", scope=source)).current


PASSENGER_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT * FROM passengers),
m AS (SELECT passenger_id, max(loaded_at) AS loaded_at FROM d GROUP BY passenger_id),
top AS (SELECT d.* FROM d JOIN m USING (passenger_id, loaded_at)),
single AS (SELECT passenger_id FROM top GROUP BY passenger_id HAVING count(*) = 1)
SELECT top.* FROM top JOIN single USING (passenger_id)
"""


def passenger_latest_quality(spark: SparkSession, source: str) -> DataFrame:
    """Rule verdicts for the current version of each passenger."""
    from promptframe.operators.merge import latest_versions

    return passenger_quality_rules_from(latest_versions(passengers_table(spark, source), "passenger_id", "loaded_at").current)


PASSENGER_LATEST_QUALITY_SQL = PASSENGER_QUALITY_RULES_SQL.replace(
    "FROM passengers)", f"FROM ({PASSENGER_UPSERT_SQL}) passengers)")


# --- loading published passenger records ------------------------------------

def passenger_dataset_load(spark: SparkSession, source: str, limit: int | None = None) -> DataFrame:
    """Flatten published passenger records into 14 typed fields, stage, load, report the count."""
    from promptframe.sources.records import load_passenger_records

    examples = read_table(spark, source, "passenger_examples", ["example_id", "features"])
    result = load_passenger_records(examples, table_location(spark, "passengers_staging", scope=source),
                                    table_location(spark, "passengers_dataset_loaded", scope=source), limit)
    result.quarantine.write.mode("overwrite").parquet(
        table_location(spark, "passengers_dataset_quarantine", scope=source))
    print(f"loaded {result.row_count} passenger rows")
    return result.loaded
