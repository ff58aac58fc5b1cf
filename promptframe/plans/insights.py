"""Model-written prose about small result tables.

A report is rendered to text inside Spark: each row becomes one line, lines
are gathered per group in report order and joined under a header.  Rows are
capped per group before gathering, so a prompt never grows with the data.  The
explanation is one model call per rendered table; the result is checkpointed
so that later actions never call the model again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptframe.functions.prompts import header_line, render_lines, template
from promptframe.operators.backends import REPLY_SETTINGS, backend_from_conf
from promptframe.operators.inference import generate
from promptframe.session import materialize

# Instruction put before a rendered table.
EXPLAIN_INSTRUCTION = "Describe what the following table shows and point out its most important findings:"
REPORT_ROWS = 10


def render_table(df: DataFrame, columns: Sequence[str], order: Sequence[str], max_rows: int, by: Sequence[str] = (),
                 output: str = "table_text") -> DataFrame:
    """One row per ``by`` group (one row overall without groups) holding the group's table as text.

    The text is a header line naming ``columns`` then one line per row in
    ``order``, every value present (NULL written as NULL).  At most
    ``max_rows`` rows per group are kept, chosen by ``order``.
    """
    ordering = [F.col(c).asc_nulls_first() for c in order]
    if by:
        w = Window.partitionBy(*by).orderBy(*ordering)
        capped = df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= F.lit(max_rows))
    else:
        # A top-k first (no global sort), then positions over at most max_rows rows.
        top = df.orderBy(*ordering).limit(max_rows)
        capped = top.withColumn("_pos", F.row_number().over(Window.orderBy(*ordering)))
    lines = capped.select(*by, F.struct(F.col("_pos"), render_lines(columns).alias("line")).alias("_l"))
    gathered = lines.groupBy(*by).agg(F.array_sort(F.collect_list("_l")).alias("_ls"))
    body = F.array_join(F.transform("_ls", lambda x: x["line"]), "\n")
    return gathered.select(*by, F.concat(F.lit(header_line(columns) + "\n"), body).alias(output))


def explain_tables(tables: DataFrame, backend, instruction: str = EXPLAIN_INSTRUCTION,
                   text_col: str = "table_text") -> DataFrame:
    """Append ``explanation``: the model's reply to the instruction, one space and the table text.

    One call per row; a call that still fails after retries fails the job, and
    a blank reply counts as a failure.  The result is checkpointed.
    """
    prompt = template(F.lit(instruction), F.col(text_col))
    out = generate(tables, prompt, backend, REPLY_SETTINGS, output="explanation", error=None,
                   on_error="raise", require_text=True, concurrency=1, num_partitions=None)
    return materialize(out)


def _print_explanations(df: DataFrame, label_cols: Sequence[str] = ()) -> None:
    for row in df.collect():
        head = " ".join(f"{c}={row[c]}" for c in label_cols)
        print((head + "\n" if head else "") + row["explanation"])


def trip_report_explained(spark: SparkSession, source: str, report: int = 1, backend=None) -> DataFrame:
    """The chosen top-10 trip report, rendered and explained by a model in one call."""
    from promptframe.plans.trips import REPORTS, check_report_number, read_report_input, report_rows

    check_report_number(report)
    backend = backend or backend_from_conf(spark)
    rows = report_rows(read_report_input(spark, source, report), report)
    columns = ["rank"] + REPORTS[report][1]
    table = render_table(rows, columns, ["rank"], REPORT_ROWS)
    explained = explain_tables(table.select(F.lit(report).alias("report"), "table_text"), backend)
    _print_explanations(explained)
    return explained


def trip_report_per_usertype_explained(spark: SparkSession, source: str, backend=None) -> DataFrame:
    """One explanation per usertype of its ten busiest routes."""
    from promptframe.plans.trips import top_routes_per_usertype

    backend = backend or backend_from_conf(spark)
    top = top_routes_per_usertype(spark, source)
    tables = render_table(top, ["usertype", "rank", "route", "num_trips", "duration"], ["rank"], REPORT_ROWS,
                          by=["usertype"])
    return explain_tables(tables, backend)


def explain_quality_summary(spark: SparkSession, source: str, backend=None) -> DataFrame:
    """The 14-field quality summary rendered in field order and explained in one call."""
    from promptframe.operators.quality import PASSENGER_RULES
    from promptframe.plans.passengers import passenger_quality_summary

    backend = backend or backend_from_conf(spark)
    summary = passenger_quality_summary(spark, source)
    order = F.array_position(F.array(*[F.lit(r.field) for r in PASSENGER_RULES]), F.col("field"))
    cols = ["field", "failing_rows", "missing_rows", "distinct_values", "top_value", "top_value_rows"]
    table = render_table(summary.withColumn("_ord", order), cols, ["_ord"], max_rows=len(PASSENGER_RULES))
    explained = explain_tables(table, backend)
    _print_explanations(explained)
    return explained
