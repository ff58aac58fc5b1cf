"""Reports over the bike-trip feed.

Every report reads only the columns it needs, filters before aggregating, and
aggregates with a partial (map-side) hash aggregate before the one shuffle on
its group keys.  Heavy stations therefore never reach a single task as raw
rows: each task sends at most one partial row per group.

Each public ``*_from`` function takes the trips DataFrame; the plain-named
function takes ``(spark, source)`` where ``source`` is the folder holding the
tables.  SQL constants beside a report state its result in plain SQL over a
view named ``trips``; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.text import strip
from promptframe.operators.topk import count_groups, ranked, top_k, top_k_per_group
from promptframe.sources.tables import read_table, write_table

STATION_KEYS = ["start_station_name", "start_station_latitude", "start_station_longitude"]
ROUTE_KEYS = ["start_station_name", "end_station_name"]

TRIP_COLUMNS = [
    "tripduration", "starttime", "stoptime",
    "start_station_id", "start_station_name", "start_station_latitude", "start_station_longitude",
    "end_station_id", "end_station_name", "end_station_latitude", "end_station_longitude",
    "bikeid", "usertype", "birth_year", "gender", "customer_plan", "ingested_at",
]


def trips_table(spark: SparkSession, source: str, columns=None) -> DataFrame:
    return read_table(spark, source, "trips", columns)


def route_label(start: Column, end: Column, sep: str = "") -> Column:
    """Start name immediately followed by end name; NULL if either is NULL."""
    return F.concat(start, F.lit(sep), end) if sep else F.concat(start, end)


def minutes(duration: Column) -> Column:
    """Trip seconds as floating-point minutes."""
    return duration / F.lit(60.0)


def year_range(ts: Column, year: int) -> Column:
    """``ts`` within the calendar year, as a half-open wall-clock range.

    Written as a range on the raw column (not ``year(ts) = y``) so the bound
    reaches the Parquet scan as a pushed filter.
    """
    lo = F.expr(f"TIMESTAMP_NTZ '{int(year):04d}-01-01 00:00:00'")
    hi = F.expr(f"TIMESTAMP_NTZ '{int(year) + 1:04d}-01-01 00:00:00'")
    return (ts >= lo) & (ts < hi)


# --- top_stations -----------------------------------------------------------

TOP_STATIONS_SQL = """
SELECT start_station_name, start_station_latitude, start_station_longitude,
       count(*) AS num_trips
FROM trips
GROUP BY start_station_name, start_station_latitude, start_station_longitude
ORDER BY num_trips DESC, start_station_name ASC NULLS FIRST,
         start_station_latitude ASC NULLS FIRST, start_station_longitude ASC NULLS FIRST
LIMIT 10
"""


def top_stations_from(trips: DataFrame, k: int = 10) -> DataFrame:
    """Ten busiest start stations by exact name and coordinates."""
    grouped = count_groups(trips.select(*STATION_KEYS), STATION_KEYS)
    return top_k(grouped, "num_trips", STATION_KEYS, k).select(*STATION_KEYS, "num_trips")


def top_stations(spark: SparkSession, source: str) -> DataFrame:
    return top_stations_from(trips_table(spark, source, STATION_KEYS))


# --- top_routes_by_usertype -------------------------------------------------

TOP_ROUTES_BY_USERTYPE_SQL = """
SELECT usertype, start_station_name || end_station_name AS route, num_trips, duration
FROM (
  SELECT start_station_name, end_station_name, usertype, count(*) AS num_trips,
         avg(tripduration / 60.0) AS duration
  FROM trips GROUP BY start_station_name, end_station_name, usertype
  ORDER BY num_trips DESC, start_station_name ASC NULLS FIRST,
           end_station_name ASC NULLS FIRST, usertype ASC NULLS FIRST
  LIMIT 10)
"""


def _route_groups(trips: DataFrame, by: list[str]) -> DataFrame:
    return count_groups(trips, ROUTE_KEYS + by, {"duration": F.avg(minutes(F.col("tripduration")))})


def top_routes_by_usertype_from(trips: DataFrame, k: int = 10) -> DataFrame:
    """Ten busiest (start, end, usertype) groups with mean minutes."""
    grouped = _route_groups(trips.select(*ROUTE_KEYS, "usertype", "tripduration"), ["usertype"])
    top = top_k(grouped, "num_trips", ROUTE_KEYS + ["usertype"], k)
    return top.select("usertype", route_label(F.col("start_station_name"), F.col("end_station_name")).alias("route"),
                      "num_trips", "duration")


def top_routes_by_usertype(spark: SparkSession, source: str) -> DataFrame:
    return top_routes_by_usertype_from(trips_table(spark, source))


# --- top_routes_by_gender ---------------------------------------------------

TOP_ROUTES_BY_GENDER_SQL = """
SELECT start_station_name || end_station_name AS route, num_trips, gender
FROM (
  SELECT start_station_name, end_station_name, gender, count(*) AS num_trips
  FROM trips
  WHERE gender = 'female'
    AND starttime >= TIMESTAMP '2016-01-01 00:00:00' AND starttime < TIMESTAMP '2017-01-01 00:00:00'
  GROUP BY start_station_name, end_station_name, gender
  ORDER BY num_trips DESC, start_station_name ASC NULLS FIRST, end_station_name ASC NULLS FIRST
  LIMIT 10)
"""


def top_routes_by_gender_from(trips: DataFrame, gender: str = "female", year: int = 2016, k: int = 10) -> DataFrame:
    """Ten busiest routes of one gender value in one calendar year."""
    kept = trips.where((F.col("gender") == F.lit(gender)) & year_range(F.col("starttime"), year))
    grouped = count_groups(kept.select(*ROUTE_KEYS, "gender"), ROUTE_KEYS + ["gender"])
    top = top_k(grouped, "num_trips", ROUTE_KEYS, k)
    return top.select(route_label(F.col("start_station_name"), F.col("end_station_name")).alias("route"),
                      "num_trips", "gender")


def top_routes_by_gender(spark: SparkSession, source: str, gender: str = "female", year: int = 2016) -> DataFrame:
    cols = ROUTE_KEYS + ["gender", "starttime"]
    return top_routes_by_gender_from(trips_table(spark, source, cols), gender, year)


# --- top_stations_by_year ---------------------------------------------------

TOP_STATIONS_BY_YEAR_SQL = """
SELECT * FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY num_trips DESC,
           start_station_name ASC NULLS FIRST, start_station_latitude ASC NULLS FIRST,
           start_station_longitude ASC NULLS FIRST) AS INTEGER) AS rank,
         start_station_name, start_station_latitude, start_station_longitude, num_trips
  FROM (SELECT CAST(year(starttime) AS INTEGER) AS year, start_station_name, start_station_latitude,
               start_station_longitude, count(*) AS num_trips
        FROM trips GROUP BY ALL))
WHERE rank <= 10
"""


def top_stations_by_year_from(trips: DataFrame, k: int = 10) -> DataFrame:
    """Per calendar year of start, the ten busiest stations."""
    with_year = trips.select(F.year("starttime").alias("year"), *STATION_KEYS)
    grouped = count_groups(with_year, ["year"] + STATION_KEYS)
    top = top_k_per_group(grouped, ["year"], "num_trips", STATION_KEYS, k)
    return top.select("year", "rank", *STATION_KEYS, "num_trips")


def top_stations_by_year(spark: SparkSession, source: str) -> DataFrame:
    return top_stations_by_year_from(trips_table(spark, source, ["starttime"] + STATION_KEYS))


# --- top_routes_per_usertype ------------------------------------------------

TOP_ROUTES_PER_USERTYPE_SQL = """
SELECT usertype, rank, start_station_name || end_station_name AS route, num_trips, duration FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY usertype ORDER BY num_trips DESC,
           start_station_name ASC NULLS FIRST, end_station_name ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT start_station_name, end_station_name, usertype, count(*) AS num_trips,
               avg(tripduration / 60.0) AS duration
        FROM trips GROUP BY ALL))
WHERE rank <= 10
"""


def top_routes_per_usertype_from(trips: DataFrame, k: int = 10) -> DataFrame:
    """Within each usertype value, the ten busiest routes with mean minutes."""
    grouped = _route_groups(trips.select(*ROUTE_KEYS, "usertype", "tripduration"), ["usertype"])
    top = top_k_per_group(grouped, ["usertype"], "num_trips", ROUTE_KEYS, k)
    return top.select("usertype", "rank",
                      route_label(F.col("start_station_name"), F.col("end_station_name")).alias("route"),
                      "num_trips", "duration")


def top_routes_per_usertype(spark: SparkSession, source: str) -> DataFrame:
    return top_routes_per_usertype_from(trips_table(spark, source, ROUTE_KEYS + ["usertype", "tripduration"]))


# --- top_routes_by_month ----------------------------------------------------

TOP_ROUTES_BY_MONTH_SQL = """
SELECT month, rank, usertype, start_station_name || end_station_name AS route, num_trips, duration FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY num_trips DESC, start_station_name ASC NULLS FIRST,
           end_station_name ASC NULLS FIRST, usertype ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', starttime) AS DATE) AS month, start_station_name, end_station_name, usertype,
               count(*) AS num_trips, avg(tripduration / 60.0) AS duration
        FROM trips GROUP BY ALL))
WHERE rank <= 10
"""


def top_routes_by_month_from(trips: DataFrame, k: int = 10) -> DataFrame:
    """In each calendar month, the ten busiest (start, end, usertype) groups with mean minutes."""
    month = F.trunc(F.to_date(F.col("starttime")), "month").alias("month")
    grouped = _route_groups(trips.select(month, *ROUTE_KEYS, "usertype", "tripduration"), ["month", "usertype"])
    top = top_k_per_group(grouped, ["month"], "num_trips", ROUTE_KEYS + ["usertype"], k)
    return top.select("month", "rank", "usertype",
                      route_label(F.col("start_station_name"), F.col("end_station_name")).alias("route"),
                      "num_trips", "duration")


def top_routes_by_month(spark: SparkSession, source: str) -> DataFrame:
    return top_routes_by_month_from(trips_table(spark, source, ROUTE_KEYS + ["usertype", "tripduration", "starttime"]))


# --- top_routes_per_gender --------------------------------------------------

TOP_ROUTES_PER_GENDER_SQL = """
SELECT gender, rank, start_station_name || end_station_name AS route, num_trips FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY gender ORDER BY num_trips DESC,
           start_station_name ASC NULLS FIRST, end_station_name ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT gender, start_station_name, end_station_name, count(*) AS num_trips
        FROM trips
        WHERE starttime >= TIMESTAMP '2016-01-01 00:00:00' AND starttime < TIMESTAMP '2017-01-01 00:00:00'
        GROUP BY ALL))
WHERE rank <= 10
"""


def top_routes_per_gender_from(trips: DataFrame, year: int = 2016, k: int = 10) -> DataFrame:
    """Within each gender value, the ten busiest routes of one calendar year."""
    kept = trips.where(year_range(F.col("starttime"), year)).select("gender", *ROUTE_KEYS)
    grouped = count_groups(kept, ["gender"] + ROUTE_KEYS)
    top = top_k_per_group(grouped, ["gender"], "num_trips", ROUTE_KEYS, k)
    return top.select("gender", "rank",
                      route_label(F.col("start_station_name"), F.col("end_station_name")).alias("route"),
                      "num_trips")


def top_routes_per_gender(spark: SparkSession, source: str, year: int = 2016) -> DataFrame:
    return top_routes_per_gender_from(trips_table(spark, source, ROUTE_KEYS + ["gender", "starttime"]), year)


# --- trip_monthly_summary ---------------------------------------------------

TRIP_MONTHLY_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', starttime) AS DATE) AS month, usertype,
       count(*) AS num_trips, avg(tripduration / 60.0) AS avg_minutes,
       sum(tripduration / 3600.0) AS total_hours
FROM trips GROUP BY 1, 2
"""


def trip_monthly_summary_from(trips: DataFrame) -> DataFrame:
    """Trips, mean minutes and total hours per calendar month and usertype."""
    month = F.trunc(F.to_date(F.col("starttime")), "month").alias("month")
    return (trips.select(month, "usertype", "tripduration")
            .groupBy("month", "usertype")
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.avg(minutes(F.col("tripduration"))).alias("avg_minutes"),
                 F.sum(F.col("tripduration") / F.lit(3600.0)).alias("total_hours")))


def trip_monthly_summary(spark: SparkSession, source: str) -> DataFrame:
    return trip_monthly_summary_from(trips_table(spark, source, ["starttime", "usertype", "tripduration"]))


# --- trip_data_quality ------------------------------------------------------

TRIP_CHECKS = [
    "no_start_station", "no_end_station", "no_duration", "short_trip", "long_trip",
    "zero_coordinates", "no_usertype", "gender_not_standard", "implausible_birth_year",
    "late_arrival", "repeated_row",
]
STANDARD_GENDERS = ["male", "female", "unknown"]

TRIP_DATA_QUALITY_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM trips GROUP BY ALL),
c AS (
  SELECT sum(n) AS total_rows,
    sum(CASE WHEN start_station_name IS NULL THEN n ELSE 0 END) AS no_start_station,
    sum(CASE WHEN end_station_name IS NULL THEN n ELSE 0 END) AS no_end_station,
    sum(CASE WHEN tripduration IS NULL THEN n ELSE 0 END) AS no_duration,
    sum(CASE WHEN tripduration < 60 THEN n ELSE 0 END) AS short_trip,
    sum(CASE WHEN tripduration > 86400 THEN n ELSE 0 END) AS long_trip,
    sum(CASE WHEN start_station_latitude = 0 OR start_station_longitude = 0
              OR end_station_latitude = 0 OR end_station_longitude = 0 THEN n ELSE 0 END) AS zero_coordinates,
    sum(CASE WHEN usertype IS NULL OR regexp_replace(usertype, '^\\s+|\\s+$', '', 'g') = '' THEN n ELSE 0 END) AS no_usertype,
    sum(CASE WHEN gender IS NULL OR gender NOT IN ('male', 'female', 'unknown') THEN n ELSE 0 END) AS gender_not_standard,
    sum(CASE WHEN birth_year < 1900 THEN n ELSE 0 END) AS implausible_birth_year,
    sum(CASE WHEN ingested_at > coalesce(stoptime, starttime) + INTERVAL 24 HOUR THEN n ELSE 0 END) AS late_arrival,
    sum(n - 1) AS repeated_row
  FROM g)
SELECT "check", failing_rows, total_rows FROM c
UNPIVOT (failing_rows FOR "check" IN (no_start_station, no_end_station, no_duration, short_trip, long_trip,
  zero_coordinates, no_usertype, gender_not_standard, implausible_birth_year, late_arrival, repeated_row))
"""


def trip_checks() -> dict[str, Column]:
    """Each plausibility check as a predicate over one trips row."""
    c = F.col
    coords = ["start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"]
    zero = None
    for name in coords:
        term = c(name) == F.lit(0.0)
        zero = term if zero is None else (zero | term)
    return {
        "no_start_station": c("start_station_name").isNull(),
        "no_end_station": c("end_station_name").isNull(),
        "no_duration": c("tripduration").isNull(),
        "short_trip": c("tripduration") < F.lit(60),
        "long_trip": c("tripduration") > F.lit(86400),
        "zero_coordinates": zero,
        "no_usertype": c("usertype").isNull() | (strip(c("usertype")) == F.lit("")),
        "gender_not_standard": c("gender").isNull() | ~c("gender").isin(STANDARD_GENDERS),
        "implausible_birth_year": c("birth_year") < F.lit(1900),
        "late_arrival": c("ingested_at") > F.coalesce(c("stoptime"), c("starttime")) + F.expr("INTERVAL 24 HOURS"),
    }


def trip_data_quality_from(trips: DataFrame) -> DataFrame:
    """Rows failing each plausibility check, in one scan and one shuffle.

    Rows are first grouped by every column, which finds exact repeats and lets
    the partial aggregate collapse them before the shuffle; the checks are then
    weighted sums over the distinct rows.
    """
    distinct_rows = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    sums = [F.sum(F.when(pred, n).otherwise(F.lit(0))).alias(name) for name, pred in trip_checks().items()]
    sums.append(F.sum(n - F.lit(1)).alias("repeated_row"))
    sums.append(F.sum(n).alias("total_rows"))
    totals = distinct_rows.agg(*sums)
    pairs = F.array(*[F.struct(F.lit(name).alias("check"), F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("failing_rows"))
                      for name in TRIP_CHECKS])
    return (totals.select(F.explode(pairs).alias("c"), F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"))
            .select("c.check", "c.failing_rows", "total_rows"))


def trip_data_quality(spark: SparkSession, source: str) -> DataFrame:
    return trip_data_quality_from(trips_table(spark, source))


# --- station_name_conflicts -------------------------------------------------

STATION_NAME_CONFLICTS_SQL = """
SELECT start_station_id,
       list_sort(list_distinct(list(start_station_name) FILTER (WHERE start_station_name IS NOT NULL))) AS names,
       count(DISTINCT CASE WHEN start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
                           THEN (start_station_latitude, start_station_longitude) END) AS n_coordinate_pairs,
       count(*) AS num_trips
FROM trips WHERE start_station_id IS NOT NULL
GROUP BY start_station_id
HAVING count(DISTINCT start_station_name) > 1 OR n_coordinate_pairs > 1
"""


def station_name_conflicts_from(trips: DataFrame) -> DataFrame:
    """Station ids seen with more than one name or coordinate pair.

    A first aggregate collapses the feed to its distinct (id, name, lat, lon)
    variants with their row counts, so the per-station step works on a handful
    of rows per station however many trips a station has.
    """
    keys = ["start_station_id", "start_station_name", "start_station_latitude", "start_station_longitude"]
    variants = (trips.select(*keys).where(F.col("start_station_id").isNotNull())
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
    pair = F.when(F.col("start_station_latitude").isNotNull() & F.col("start_station_longitude").isNotNull(),
                  F.struct("start_station_latitude", "start_station_longitude"))
    per_station = variants.groupBy("start_station_id").agg(
        F.array_sort(F.collect_set("start_station_name")).alias("names"),
        F.count_distinct(pair).alias("n_coordinate_pairs"),
        F.sum("_n").alias("num_trips"),
    )
    return per_station.where((F.size("names") > 1) | (F.col("n_coordinate_pairs") > 1))


def station_name_conflicts(spark: SparkSession, source: str) -> DataFrame:
    cols = ["start_station_id", "start_station_name", "start_station_latitude", "start_station_longitude"]
    return station_name_conflicts_from(trips_table(spark, source, cols))


# --- trip_dedup -------------------------------------------------------------

TRIP_DEDUP_SQL = "SELECT DISTINCT * FROM trips"


def dedup_rows(df: DataFrame) -> DataFrame:
    """Every distinct row once; rows equal in all columns (NULLs equal) collapse."""
    return df.dropDuplicates()


def trip_dedup_to(trips: DataFrame, location: str) -> DataFrame:
    """Write the de-duplicated feed to ``location``, overwriting, and return it."""
    return write_table(dedup_rows(trips), location, mode="overwrite")


def trip_dedup(spark: SparkSession, source: str, location: str | None = None) -> DataFrame:
    from promptframe.session import table_location
    return trip_dedup_to(trips_table(spark, source, TRIP_COLUMNS), location or table_location(spark, "trips_dedup", scope=source))


# --- trip_report ------------------------------------------------------------

REPORTS = {
    1: ("top_stations", STATION_KEYS + ["num_trips"]),
    2: ("top_routes_by_usertype", ["usertype", "route", "num_trips", "duration"]),
    3: ("top_routes_by_gender", ["route", "num_trips", "gender"]),
}
REPORT_INPUT_COLUMNS = {
    1: STATION_KEYS,
    2: ROUTE_KEYS + ["usertype", "tripduration"],
    3: ROUTE_KEYS + ["gender", "starttime"],
}


def check_report_number(report: int) -> int:
    if not isinstance(report, int) or isinstance(report, bool) or report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; choose 1, 2 or 3")
    return report


def report_rows(trips: DataFrame, report: int) -> DataFrame:
    """The chosen top-10 report with a ``rank`` column, 1 to 10 in report order."""
    check_report_number(report)
    if report == 1:
        top = count_groups(trips.select(*STATION_KEYS), STATION_KEYS)
        top = top_k(top, "num_trips", STATION_KEYS)
        out = ranked(top, "num_trips", STATION_KEYS)
        return out.select("rank", *STATION_KEYS, "num_trips")
    if report == 2:
        grouped = _route_groups(trips.select(*ROUTE_KEYS, "usertype", "tripduration"), ["usertype"])
        top = top_k(grouped, "num_trips", ROUTE_KEYS + ["usertype"])
        out = ranked(top, "num_trips", ROUTE_KEYS + ["usertype"])
        return out.select("rank", "usertype",
                          route_label(F.col("start_station_name"), F.col("end_station_name")).alias("route"),
                          "num_trips", "duration")
    kept = trips.where((F.col("gender") == F.lit("female")) & year_range(F.col("starttime"), 2016))
    grouped = count_groups(kept.select(*ROUTE_KEYS, "gender"), ROUTE_KEYS + ["gender"])
    top = top_k(grouped, "num_trips", ROUTE_KEYS)
    out = ranked(top, "num_trips", ROUTE_KEYS)
    return out.select("rank", route_label(F.col("start_station_name"), F.col("end_station_name")).alias("route"),
                      "num_trips", "gender")


def read_report_input(spark: SparkSession, source: str, report: int) -> DataFrame:
    """Trips with only the columns the chosen report needs; a missing one fails here."""
    check_report_number(report)
    return trips_table(spark, source, REPORT_INPUT_COLUMNS[report])


def report_text(rows: list, columns: list[str], sep: str = " | ") -> str:
    """A small report as text: a header line naming the columns, then one line per row."""
    lines = [sep.join(columns)]
    lines += [sep.join("NULL" if v is None else str(v) for v in r) for r in rows]
    return "\n".join(lines)


def trip_report(spark: SparkSession, source: str, report: int = 1, show: bool = True) -> DataFrame:
    """The chosen top-10 report (1 stations, 2 routes by usertype, 3 routes of female riders in 2016).

    An unknown report number fails before any data is read.  With ``show``
    the ten rows are printed as a text table.
    """
    rows = report_rows(read_report_input(spark, source, report), report)
    if show:
        print(report_text(rows.orderBy("rank").collect(), rows.columns))
    return rows


TRIP_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY num_trips DESC, start_station_name ASC NULLS FIRST,
         start_station_latitude ASC NULLS FIRST, start_station_longitude ASC NULLS FIRST) AS INTEGER) AS rank,
       start_station_name, start_station_latitude, start_station_longitude, num_trips
FROM (""" + TOP_STATIONS_SQL + ")"


# --- approximate reports ----------------------------------------------------

def approx_top_stations_from(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest start station ids, from one pass over the ids.

    Each task adds up its own trips per station before the shuffle, so the counts are exact and
    no number of similar stations can push one out.
    """
    counts = trips.where(F.col("start_station_id").isNotNull()).groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("approx_trips"))
    top = top_k(counts, "approx_trips", ["start_station_id"], k)
    return ranked(top, "approx_trips", ["start_station_id"]).select("start_station_id", "rank", "approx_trips")


def approx_top_stations(spark: SparkSession, source: str) -> DataFrame:
    return approx_top_stations_from(trips_table(spark, source, ["start_station_id"]))


def approx_distinct_bikes_per_station_from(trips: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct bikes per start station from a HyperLogLog sketch per station.

    Spark's DataSketches HLL (``hll_sketch_agg``) with 2^lg_k buckets: about
    1.04 / sqrt(2^lg_k) relative standard error (0.8 % for the default), and
    near-exact counts for small stations, whose sketches stay in their compact
    list mode.  Sketches merge map-side, so the busiest station costs one
    sketch per task.
    """
    sketch = F.expr(f"hll_sketch_estimate(hll_sketch_agg(bikeid, {int(lg_k)}))")
    return (trips.where(F.col("start_station_id").isNotNull())
            .groupBy("start_station_id")
            .agg(sketch.cast("bigint").alias("approx_bikes")))


def approx_distinct_bikes_per_station(spark: SparkSession, source: str) -> DataFrame:
    return approx_distinct_bikes_per_station_from(trips_table(spark, source, ["start_station_id", "bikeid"]))


QUANTILES = (0.5, 0.9, 0.99)


def approx_duration_quantiles_from(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile duration per usertype; rank error at most n / accuracy."""
    q = F.percentile_approx("tripduration", list(QUANTILES), accuracy)
    grouped = trips.groupBy("usertype").agg(F.count("tripduration").alias("n"), q.alias("_q"))
    return grouped.select("usertype", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                             for i, name in enumerate(["p50", "p90", "p99"])])


def approx_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return approx_duration_quantiles_from(trips_table(spark, source, ["usertype", "tripduration"]))
