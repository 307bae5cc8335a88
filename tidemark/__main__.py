"""Command line: list the jobs, or run one over a folder of tables.

    python -m tidemark list
    python -m tidemark run price_window_report --tables /data/landing --out /data/reports/windows
    python -m tidemark run top_words --tables /data/landing --show 20
    python -m tidemark tick-report --ticks /data/ticks --window "10 minutes"
    python -m tidemark word-count --host localhost --port 9999
    python -m tidemark invoice-files --input /landing --out /out/lines --checkpoint /ckpt/lines
    python -m tidemark invoice-messages --servers broker:9092 --topic pos-invoices \
        --out /out/msg-lines --checkpoint /ckpt/msg-lines

The Spark session comes from the environment (``spark-submit`` settings or
a local session); its time zone is set to UTC for the run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    report = sub.add_parser("tick-report", help="pooled window report over a folder of tick files")
    report.add_argument("--ticks", required=True)
    report.add_argument("--window", default="10 minutes")
    report.add_argument("--rows", type=int, default=20)
    words = sub.add_parser("word-count", help="running word counts of a line feed, printed per batch")
    words.add_argument("--host", default="localhost")
    words.add_argument("--port", type=int, default=9999)
    words.add_argument("--lines-dir", help="read new text files of this folder instead of a socket")
    files = sub.add_parser("invoice-files", help="flatten invoice JSON files as they arrive")
    files.add_argument("--input", required=True)
    files.add_argument("--out", required=True)
    files.add_argument("--checkpoint", required=True)
    files.add_argument("--infer-schema", action="store_true")
    files.add_argument("--clean-source", choices=["delete", "archive"])
    files.add_argument("--archive-dir")
    files.add_argument("--trigger", default="1 minute")
    msgs = sub.add_parser("invoice-messages", help="flatten invoice messages of a topic as they arrive")
    msgs.add_argument("--servers", required=True)
    msgs.add_argument("--topic", required=True)
    msgs.add_argument("--out", required=True)
    msgs.add_argument("--checkpoint", required=True)
    msgs.add_argument("--trigger", default="1 minute")
    ticks = sub.add_parser("collect-ticks", help="label quote responses as they land and keep a folder of tick files")
    ticks.add_argument("--input", required=True, help="folder in which files of landed responses appear")
    ticks.add_argument("--format", default="json", choices=["json", "parquet"])
    ticks.add_argument("--out", required=True, help="tick folder, with a subfolder per asset")
    ticks.add_argument("--state", required=True, help="folder for what a restart needs")
    ticks.add_argument("--trigger", default="1 minute")
    ticks.add_argument("--once", action="store_true", help="stop once everything that has landed is stored")
    args = parser.parse_args(argv)
    if args.command in ("collect-ticks", "tick-report", "word-count", "invoice-files", "invoice-messages"):
        return _long_running(args)

    from tidemark.plans.catalog import JOBS

    if args.command == "list":
        for name, fn in JOBS.items():
            doc = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.format(args.format).mode("errorifexists").save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


def _long_running(args: argparse.Namespace) -> int:
    """The collector-report and streaming commands."""
    from tidemark.operators.ticks import window_report, with_event_time
    from tidemark.plans.streams import keep_tick_folder
    from tidemark.schemas import QUOTE_RESPONSE_SCHEMA
    from tidemark.sinks.files import console_writer, show
    from tidemark.sources.json_files import read_tick_files
    from tidemark.sources.streams import (
        read_invoice_files,
        read_json_stream,
        read_parquet_stream,
        read_socket_lines,
        read_text_stream,
        read_topic,
    )
    from tidemark.streaming import jobs, runner

    spark = SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.command == "tick-report":
        report = window_report(with_event_time(read_tick_files(spark, args.ticks)), args.window, keys=())
        show(report.orderBy("window_start").select("StartTime", "EndTime", "Average_price", "Ups", "Downs"), args.rows)
        return 0
    if args.command == "collect-ticks":
        read = read_json_stream if args.format == "json" else read_parquet_stream
        responses = read(spark, args.input, QUOTE_RESPONSE_SCHEMA, max_files_per_trigger=None)
        writer = keep_tick_folder(responses, args.out, args.state)
        if args.once:
            runner.run_available(writer, "collect-ticks")
            return 0
        query = runner.start(writer, "collect-ticks", args.trigger)
    elif args.command == "word-count":
        lines = read_text_stream(spark, args.lines_dir) if args.lines_dir else read_socket_lines(spark, args.host, args.port)
        query = runner.start(console_writer(jobs.running_word_counts(lines)), name="word-count")
    elif args.command == "invoice-files":
        stream = read_invoice_files(
            spark, args.input, args.infer_schema, clean_source=args.clean_source, archive_dir=args.archive_dir
        )
        query = runner.start(jobs.invoice_files(stream, args.out, args.checkpoint), "invoice-files", args.trigger)
    else:
        topic = read_topic(spark, args.servers, args.topic)
        query = runner.start(jobs.invoice_messages(topic, args.out, args.checkpoint), "invoice-messages", args.trigger)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
