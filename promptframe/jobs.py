"""Command-line jobs, to run with ``spark-submit``.

    spark-submit --py-files promptframe.zip promptframe/jobs.py trip-report --source /data --report 2 --explain
    spark-submit --py-files promptframe.zip promptframe/jobs.py review-replies --source /data --table reviews
    spark-submit --py-files promptframe.zip promptframe/jobs.py review-replies --source /data --host 10.0.0.5 --port 8080
    spark-submit --py-files promptframe.zip promptframe/jobs.py quality-check --source /data [--model]
    spark-submit --py-files promptframe.zip promptframe/jobs.py ask --source /data --table trips --question "Busiest stations?"

``--source`` is the folder holding the tables (``<name>.parquet``); ``review-replies`` and
``quality-check`` use the session catalog without it, and write to ``--output`` if given.  The model
backend comes from ``--backend`` (``digest`` for an offline dry run, or an
``http://host:port`` text-generation endpoint) or from the session setting
``spark.promptframe.backend``; a job that needs a model stops without either.  For the self-hosted endpoint, submit with
``--conf spark.task.maxFailures=10`` to keep a task-level retry budget on top
of the per-request retries.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session(args) -> SparkSession:
    builder = SparkSession.builder.appName(f"promptframe-{args.command}")
    if args.backend:
        builder = builder.config("spark.promptframe.backend", args.backend)
    return builder.getOrCreate()


def _print_table(df, limit: int = 50) -> None:
    rows = df.limit(limit).collect()
    print(" | ".join(df.columns))
    for r in rows:
        print(" | ".join("NULL" if v is None else str(v) for v in r))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="promptframe.jobs")
    parser.add_argument("--backend", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("trip-report", help="top-10 trip report, optionally explained by a model")
    p.add_argument("--source", required=True)
    p.add_argument("--report", type=int, choices=[1, 2, 3], default=1)
    p.add_argument("--explain", action="store_true", help="have the model explain the table")

    p = sub.add_parser("review-replies", help="names into t_completed, replies into t_processed")
    p.add_argument("--source", help="folder of the table; the session catalog if left out")
    p.add_argument("--output", help="folder for the stage tables")
    p.add_argument("--table", default="reviews")
    p.add_argument("--seed", type=int, default=0)
    p.add_argument("--host")
    p.add_argument("--port")
    p.add_argument("--on-error", choices=["raise", "record"], default="record")

    p = sub.add_parser("quality-check", help="passenger verdicts into t_processed")
    p.add_argument("--source", help="folder of the table; the session catalog if left out")
    p.add_argument("--output", help="folder for the stage tables")
    p.add_argument("--table", default="passengers")
    p.add_argument("--model", action="store_true", help="ask a model instead of applying the rules")

    p = sub.add_parser("ask", help="answer one question with a checked query")
    p.add_argument("--source", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--question", required=True)

    args = parser.parse_args(argv)
    spark = _session(args)

    if args.command == "trip-report":
        from promptframe.plans import insights, trips

        trips.check_report_number(args.report)
        if args.explain:
            insights.trip_report_explained(spark, args.source, args.report)
        else:
            _print_table(trips.trip_report(spark, args.source, args.report))
    elif args.command == "review-replies":
        from promptframe.plans import reviews

        if args.host:
            out = reviews.review_reply_selfhosted_job(spark, args.source, args.table, args.host, args.port,
                                                      args.seed, args.on_error, output=args.output)
        else:
            out = reviews.review_reply_job(spark, args.source, args.table, args.seed, args.on_error, output=args.output)
        print(f"wrote {out.count()} rows to {args.table}_processed")
    elif args.command == "quality-check":
        from promptframe.plans import judgements, passengers

        job = judgements.quality_check_model_job if args.model else passengers.quality_check_rules_job
        out = job(spark, args.source, args.table, output=args.output)
        print(f"wrote {out.count()} rows to {args.table}_processed")
    elif args.command == "ask":
        from promptframe.operators.backends import backend_from_conf
        from promptframe.plans.questions import ask_table

        query, reason, answer = ask_table(spark, args.source, args.table.strip().lower(), args.question,
                                          backend_from_conf(spark))
        print(f"query: {query}")
        if answer is None:
            print(f"rejected: {reason}")
            return 1
        _print_table(answer)
    return 0


if __name__ == "__main__":
    sys.exit(main())
