"""Streaming jobs cut into several micro-batches, stopped and resumed, reach the batch result."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F
import pytest

from tests.conftest import TABLES, assert_same_rows
from tests.staging import ChunkFeed
from tidemark.plans import streams
from tidemark.sources.streams import read_invoice_files, read_parquet_stream
from tidemark.streaming import jobs
from tidemark.streaming.epochs import EpochTable
from tidemark.streaming.runner import run_available, small_batches


@pytest.fixture(scope="module")
def small_duck(small_tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_tables_dir}/{t}.parquet')")
    return con


def _feed(spark, small_tables_dir, scratch, table, order, chunks=4):
    df = spark.read.parquet(f"{small_tables_dir}/{table}.parquet")
    return ChunkFeed(df, order, chunks, scratch)


def _run_twice(spark, feed, build, first=2):
    """Release some chunks, run; release the rest, run again on the same checkpoint."""
    feed.release(first)
    run_available(build(read_parquet_stream(spark, feed.source, feed.schema, max_files_per_trigger=1)))
    feed.release(feed.chunks)
    run_available(build(read_parquet_stream(spark, feed.source, feed.schema, max_files_per_trigger=1)))


def test_quotes_to_ticks_survives_restart(spark, small_tables_dir, small_duck, scratch):
    feed = _feed(spark, small_tables_dir, scratch, "quote_responses", ["seq"], chunks=5)
    ticks = EpochTable(spark, os.path.join(scratch, "ticks"), jobs.STORED_TICK_SCHEMA, fmt="json", partition_by=("asset",))
    state = EpochTable(spark, os.path.join(scratch, "state"), jobs.LABEL_STATE_SCHEMA, keep_versions=2)
    ckpt = os.path.join(scratch, "ckpt")
    _run_twice(spark, feed, lambda s: jobs.quotes_to_ticks(s, ticks, state, ckpt))
    got = ticks.read_log().select("seq", "asset", "Timestamp", "Behaviour", "Price")
    assert_same_rows(got, small_duck, streams.STREAM_QUOTES_TO_TICKS_SQL)
    assert os.path.isdir(os.path.join(scratch, "ticks", sorted(os.listdir(os.path.join(scratch, "ticks")))[-1]))


def test_labelling_reads_each_response_once(spark, small_tables_dir, scratch):
    feed = _feed(spark, small_tables_dir, scratch, "quote_responses", ["seq"], chunks=2)
    feed.release(2)
    table = lambda name, schema, **kw: EpochTable(spark, os.path.join(scratch, name), schema, **kw)
    stream = read_parquet_stream(spark, feed.source, feed.schema, max_files_per_trigger=1)
    ticks, state = table("ticks", jobs.STORED_TICK_SCHEMA, fmt="json"), table("state", jobs.LABEL_STATE_SCHEMA, keep_versions=2)
    query = run_available(jobs.quotes_to_ticks(stream, ticks, state, os.path.join(scratch, "ckpt")))
    read = sum(p["numInputRows"] for p in query.recentProgress)
    assert read == spark.read.parquet(f"{small_tables_dir}/quote_responses.parquet").count()


def test_collect_then_report_survives_restart(spark, small_tables_dir, small_duck, scratch):
    feed = _feed(spark, small_tables_dir, scratch, "quote_responses", ["seq"], chunks=5)
    ticks = EpochTable(spark, os.path.join(scratch, "ticks"), jobs.STORED_TICK_SCHEMA, fmt="json")
    state = EpochTable(spark, os.path.join(scratch, "state"), jobs.LABEL_STATE_SCHEMA, keep_versions=2)
    report = EpochTable(spark, os.path.join(scratch, "report"), jobs.REPORT_STATE_SCHEMA)
    ckpt = os.path.join(scratch, "ckpt")
    _run_twice(spark, feed, lambda s: jobs.collect_then_report(s, ticks, state, report, ckpt))
    assert_same_rows(jobs.report_from_state(report.read_log()), small_duck, streams.STREAM_COLLECT_THEN_REPORT_SQL)
    logged = ticks.read_log().select("seq", "asset", "Timestamp", "Behaviour", "Price")
    assert_same_rows(logged, small_duck, streams.STREAM_QUOTES_TO_TICKS_SQL)


def test_failure_monitor_counts_each_seq_once(spark, small_tables_dir, small_duck, scratch):
    feed = _feed(spark, small_tables_dir, scratch, "quote_responses", ["seq"], chunks=6)
    counts = EpochTable(spark, os.path.join(scratch, "counts"), jobs.POLL_COUNT_SCHEMA)
    marks = EpochTable(spark, os.path.join(scratch, "marks"), jobs.HIGH_WATER_SCHEMA)
    ckpt = os.path.join(scratch, "ckpt")
    _run_twice(spark, feed, lambda s: jobs.quote_failure_monitor(s, counts, marks, ckpt), first=3)
    got = jobs.window_totals(counts.read_log()).selectExpr("asset", "window_start", "polls", "ok", "polls - ok AS failed")
    assert_same_rows(got, small_duck, streams.STREAM_QUOTE_FAILURE_MONITOR_SQL)


def test_word_count_survives_restart(spark, small_tables_dir, small_duck, scratch):
    feed = _feed(spark, small_tables_dir, scratch, "text_lines", ["line_id"], chunks=4)
    table = EpochTable(spark, os.path.join(scratch, "counts"), spark.createDataFrame([], streams.WORD_COUNT_SCHEMA).schema)
    ckpt = os.path.join(scratch, "ckpt")
    _run_twice(spark, feed, lambda s: jobs.word_count(s, table, ckpt))
    assert_same_rows(table.read_latest(), small_duck, streams.STREAM_WORD_COUNT_SQL)


def test_tick_report_survives_restart(spark, small_tables_dir, small_duck, scratch):
    feed = _feed(spark, small_tables_dir, scratch, "tick_lines", ["line_id"], chunks=4)
    table = EpochTable(spark, os.path.join(scratch, "report"), spark.createDataFrame([], streams.TICK_REPORT_SCHEMA).schema)
    ckpt = os.path.join(scratch, "ckpt")
    _run_twice(spark, feed, lambda s: jobs.tick_window_report(s, table, ckpt))
    assert_same_rows(table.read_newest(["asset", "window_start"]), small_duck, streams.STREAM_TICK_WINDOW_REPORT_SQL)


def test_invoice_upsert_survives_restart(spark, small_tables_dir, small_duck, scratch):
    feed = _feed(spark, small_tables_dir, scratch, "invoices", ["file_time", "source_file", "source_line"], chunks=3)
    table = EpochTable(spark, os.path.join(scratch, "current"), jobs.INVOICE_VERSION_SCHEMA)
    ckpt = os.path.join(scratch, "ckpt")
    _run_twice(spark, feed, lambda s: jobs.invoice_upsert(s, table, ckpt))
    assert_same_rows(jobs.current_invoices(table), small_duck, streams.STREAM_INVOICE_UPSERT_SQL)


def test_message_jobs_survive_restart(spark, small_tables_dir, small_duck, scratch):
    feed = _feed(spark, small_tables_dir, scratch, "invoice_messages", ["partition", "offset"], chunks=3)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    windows = EpochTable(spark, os.path.join(scratch, "w"), spark.createDataFrame([], streams.MESSAGE_WINDOW_SCHEMA).schema)
    sales = EpochTable(spark, os.path.join(scratch, "s"), spark.createDataFrame([], streams.STORE_SALES_SCHEMA).schema)
    feed.release(1)

    def src():
        return read_parquet_stream(spark, feed.source, feed.schema, max_files_per_trigger=1)

    def run_all():
        run_available(jobs.invoice_messages(src(), out, ckpt))
        run_available(jobs.message_window_counts(src(), windows, ckpt + "-w"))
        run_available(jobs.store_sales(src(), sales, ckpt + "-s"))

    run_all()
    feed.release(feed.chunks)
    run_all()
    assert_same_rows(streams.read_flat_output(spark, out), small_duck, streams.STREAM_INVOICE_MESSAGES_SQL)
    assert_same_rows(windows.read_newest(["window_start"]), small_duck, streams.STREAM_MESSAGE_WINDOW_COUNTS_SQL)
    assert_same_rows(sales.read_newest(["StoreID", "hour_start"]), small_duck, streams.STREAM_STORE_SALES_SQL)


def test_windowed_word_count_emits_closed_windows_once(spark, scratch):
    # Made-up lines: hours of traffic, a late line whose window is still open, and one whose window has closed.
    rows = [
        (1, "feed-01", "2026-03-01 10:05:00", "a b"),
        (2, "feed-01", "2026-03-01 10:50:00", "a"),
        (3, "feed-01", "2026-03-01 11:20:00", "b b"),
        (4, "feed-01", "2026-03-01 10:55:00", "a"),
        (5, "feed-01", "2026-03-01 13:30:00", "c"),
        (6, "feed-01", "2026-03-01 10:10:00", "late"),
        (7, "feed-01", "2026-03-01 15:00:00", "d"),
        (8, "feed-01", "2026-03-01 16:00:00", "e"),
        (9, "feed-01", "2026-03-01 13:45:00", "gone"),
    ]
    df = spark.createDataFrame(rows, "line_id long, channel string, sent_at string, value string").selectExpr(
        "line_id", "channel", "CAST(sent_at AS TIMESTAMP) AS sent_at", "value"
    )
    feed = ChunkFeed(df, ["line_id"], 9, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for upto in (3, 9):
        feed.release(upto)
        src = read_parquet_stream(spark, feed.source, feed.schema, max_files_per_trigger=1)
        run_available(jobs.word_count_by_window(src, out, ckpt, window="1 hour", lateness="30 minutes"))
    got = sorted(
        (r.window_start.hour, r.palabra, r["count"])
        for r in spark.read.schema("window_start timestamp, window_end timestamp, palabra string, count bigint")
        .json(out)
        .collect()
    )
    # Hours 10, 11 and 13 are closed by the watermark (16:00 - 30 min); hours 15 and 16 are still open.
    # The 10:10 line still finds its hour open and counts; the 13:45 line comes after hour 13 was emitted.
    assert got == [(10, "a", 3), (10, "b", 1), (10, "late", 1), (11, "b", 2), (13, "c", 1)]


def test_small_batches_keep_their_logs_short(spark, scratch):
    # Made-up invoices, one per file.
    invoice = '{{"InvoiceNumber": "{}", "InvoiceLineItems": [{{"ItemCode": "x"}}]}}'
    source, out, ckpt = (os.path.join(scratch, name) for name in ("in", "out", "ckpt"))
    os.makedirs(source)
    before = spark.conf.get("spark.sql.streaming.minBatchesToRetain")
    for first in (0, 25):  # stopped and started again in between
        for i in range(first, first + 25):
            with open(os.path.join(source, f"{i}.json"), "w") as file:
                file.write(invoice.format(i))
        with small_batches(spark, ckpt):
            run_available(jobs.invoice_files(read_invoice_files(spark, source), out, ckpt))
    assert sorted(int(r.InvoiceNumber) for r in streams.read_flat_output(spark, out).collect()) == list(range(50))
    assert len([f for f in os.listdir(os.path.join(out, "_spark_metadata")) if not f.startswith(".")]) < 40
    assert spark.conf.get("spark.sql.streaming.minBatchesToRetain") == before


def test_state_versions_are_pruned_but_replay_base_kept(spark, small_tables_dir, small_duck, scratch):
    feed = _feed(spark, small_tables_dir, scratch, "text_lines", ["line_id"], chunks=4)
    path = os.path.join(scratch, "counts")
    table = EpochTable(spark, path, spark.createDataFrame([], streams.WORD_COUNT_SCHEMA).schema, keep_versions=2)
    feed.release(4)
    run_available(jobs.word_count(read_parquet_stream(spark, feed.source, feed.schema, 1), table, os.path.join(scratch, "ckpt")))
    versions = sorted(f for f in os.listdir(path) if f.startswith("epoch="))
    assert [v.split("-")[0] for v in versions] == ["epoch=000000000002", "epoch=000000000003"]
    assert_same_rows(table.read_latest(), small_duck, streams.STREAM_WORD_COUNT_SQL)


def test_small_batch_writes_only_what_it_changes(spark, scratch):
    # Made-up tick lines: two assets, then one more tick of the first, in a window that it already has.
    line = '{{"Timestamp": "2026-03-01 10:0{}:00", "Behaviour": "Up", "Price": {}}}'
    rows = [(1, "a", line.format(1, 10)), (2, "b", line.format(2, 50)), (3, "a", line.format(3, 20))]
    feed = ChunkFeed(spark.createDataFrame(rows, "line_id long, asset string, line string"), ["line_id"], 3, scratch)
    path = os.path.join(scratch, "report")
    table = EpochTable(spark, path, spark.createDataFrame([], streams.TICK_REPORT_SCHEMA).schema)
    _run_twice(spark, feed, lambda s: jobs.tick_window_report(s, table, os.path.join(scratch, "ckpt")))
    last = max(f for f in os.listdir(path) if spark.read.schema(table.schema).parquet(os.path.join(path, f)).count())
    assert [(r.asset, r.Ups) for r in spark.read.parquet(os.path.join(path, last)).collect()] == [("a", 2)]
    whole = table.read_newest(["asset", "window_start"]).orderBy("asset").collect()
    assert [(r.asset, r.Average_price, r.Ups) for r in whole] == [("a", 15.0, 2), ("b", 50.0, 1)]


def test_log_refuses_to_drop_versions(spark, scratch):
    rows = spark.createDataFrame([(1,)], "n long")
    with pytest.raises(ValueError):
        EpochTable(spark, os.path.join(scratch, "log"), rows.schema, keep_versions=2).append(rows, 0)


def test_processing_time_trigger_runs_until_stopped(spark, small_tables_dir, scratch):
    from tidemark.streaming.runner import start

    feed = _feed(spark, small_tables_dir, scratch, "text_lines", ["line_id"], chunks=2)
    feed.release(1)
    table = EpochTable(spark, os.path.join(scratch, "counts"), spark.createDataFrame([], streams.WORD_COUNT_SCHEMA).schema)
    src = read_parquet_stream(spark, feed.source, feed.schema, max_files_per_trigger=1)
    query = start(jobs.word_count(src, table, os.path.join(scratch, "ckpt")), name="word_count_live", processing_time="1 second")
    try:
        query.processAllAvailable()
        first = table.read_latest().agg(F.sum("count")).first()[0]
        feed.release(2)
        query.processAllAvailable()
        second = table.read_latest().agg(F.sum("count")).first()[0]
    finally:
        query.stop()
    assert query.name == "word_count_live"
    assert 0 < first < second


def test_report_state_without_prices_gives_null_average(spark):
    import datetime as dt

    state = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 1, 23, 50), 0, 0, 1, 0)], jobs.REPORT_STATE_SCHEMA
    )
    row = jobs.report_from_state(state).first()
    assert (row.StartTime, row.EndTime, row.Average_price, row.Ups) == ("23:50", "00:00", None, 1)
