"""Streaming jobs run over the tables as bounded streams.

Each job streams one table's files, processes everything available with a
checkpoint in a fresh run folder, stops, and returns what its sink holds.
Started with ``runner.start`` instead, the same jobs keep running on new
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.plans.invoices import INVOICE_LATEST_VERSION_SQL
from tidemark.plans.ledger import SALES_LEDGER_SQL, file_versions, message_versions
from tidemark.plans.messages import DECODED_CTE_SQL, INVOICE_MESSAGES_BACKFILL_SQL
from tidemark.plans.quotes import READINGS_CTE_SQL
from tidemark.plans.text import WORD_COUNT_SQL
from tidemark.plans.ticks import PRICE_WINDOW_REPORT_SQL
from tidemark.schemas import FLAT_INVOICE_SCHEMA, STORED_TICK_COLUMNS, TICK_FOLDER_SCHEMA
from tidemark.sources.streams import read_table_stream
from tidemark.streaming import jobs
from tidemark.streaming.epochs import EpochTable
from tidemark.streaming.runner import run_available
from tidemark.streaming.sales import SALES_CHANGE_SCHEMA, live_sales, store_totals
from tidemark.workspace import HadoopFs, new_run_dir

WORD_COUNT_SCHEMA = "palabra string, count bigint"
TICK_REPORT_SCHEMA = (
    "asset string, window_start timestamp, window_end timestamp, StartTime string, EndTime string, "
    "Average_price double, Ups bigint, Downs bigint"
)
MESSAGE_WINDOW_SCHEMA = "window_start timestamp, messages bigint, decoded bigint, line_rows bigint"
STORE_SALES_SCHEMA = "StoreID string, hour_start timestamp, lines bigint, quantity bigint, value double"


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def read_flat_output(spark: SparkSession, output: str) -> DataFrame:
    """Line-item rows committed to a streaming JSON output folder."""
    return spark.read.schema(FLAT_INVOICE_SCHEMA).json(output)


def stream_invoice_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice messages streamed from the earliest offset, flattened into a JSON folder."""
    run = new_run_dir(spark, "stream_invoice_messages")
    source = read_table_stream(spark, tables_dir, "invoice_messages")
    run_available(jobs.invoice_messages(source, f"{run}/out", f"{run}/checkpoint"), "invoice_messages")
    return read_flat_output(spark, f"{run}/out")


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running token counts over the streamed feed; the last whole-table snapshot."""
    run = new_run_dir(spark, "stream_word_count")
    table = EpochTable(spark, f"{run}/counts", _schema(spark, WORD_COUNT_SCHEMA), keep_versions=2)
    source = read_table_stream(spark, tables_dir, "text_lines")
    run_available(jobs.word_count(source, table, f"{run}/checkpoint"), "word_count")
    return table.read_latest()


def stream_word_count_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly token counts emitted as each hour closes under a ten-minute lateness allowance."""
    run = new_run_dir(spark, "stream_word_count_by_window")
    source = read_table_stream(spark, tables_dir, "text_lines")
    run_available(jobs.word_count_by_window(source, f"{run}/out", f"{run}/checkpoint"), "word_count_by_window")
    schema = "window_start timestamp, window_end timestamp, palabra string, count bigint"
    return spark.read.schema(schema).json(f"{run}/out")


def stream_tick_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-minute tick report kept over the streamed tick lines."""
    run = new_run_dir(spark, "stream_tick_window_report")
    table = EpochTable(spark, f"{run}/report", _schema(spark, TICK_REPORT_SCHEMA))
    source = read_table_stream(spark, tables_dir, "tick_lines")
    run_available(jobs.tick_window_report(source, table, f"{run}/checkpoint"), "tick_window_report")
    return table.read_newest(["asset", "window_start"])


def stream_quotes_to_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes labelled as they land and appended as JSON ticks; the tick log read back."""
    run = new_run_dir(spark, "stream_quotes_to_ticks")
    ticks = EpochTable(spark, f"{run}/ticks", jobs.STORED_TICK_SCHEMA, fmt="json", partition_by=("asset",))
    state = EpochTable(spark, f"{run}/label_state", jobs.LABEL_STATE_SCHEMA, keep_versions=2)
    source = read_table_stream(spark, tables_dir, "quote_responses")
    run_available(jobs.quotes_to_ticks(source, ticks, state, f"{run}/checkpoint"), "quotes_to_ticks")
    return ticks.read_log().select("seq", "asset", "Timestamp", "Behaviour", "Price")


def keep_tick_folder(responses: DataFrame, folder: str, state_dir: str) -> DataStreamWriter:
    """The stream that keeps ``folder`` filled with ticks; all that it must remember lies in ``state_dir``."""
    spark = responses.sparkSession
    staged = EpochTable(spark, f"{state_dir}/staged", TICK_FOLDER_SCHEMA, fmt="json", keep_versions=2, partition_by=("asset",))
    state = EpochTable(spark, f"{state_dir}/label_state", jobs.LABEL_STATE_SCHEMA, keep_versions=2)
    return jobs.tick_folder(responses, folder, staged, state, f"{state_dir}/checkpoint")


def read_tick_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The ticks that a plain reader of JSON lines finds in a folder with a subfolder per asset."""
    return spark.read.schema(TICK_FOLDER_SCHEMA).json(folder).select("asset", *STORED_TICK_COLUMNS)


def stream_tick_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes labelled as they land, in a tick folder that any reader of JSON lines can use."""
    run = new_run_dir(spark, "stream_tick_folder")
    HadoopFs(spark, run).mkdirs(f"{run}/ticks")
    source = read_table_stream(spark, tables_dir, "quote_responses")
    run_available(keep_tick_folder(source, f"{run}/ticks", f"{run}/state"), "tick_folder")
    return read_tick_folder(spark, f"{run}/ticks")


def stream_collect_then_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes labelled as they land, with the per-asset ten-minute report kept current."""
    run = new_run_dir(spark, "stream_collect_then_report")
    ticks = EpochTable(spark, f"{run}/ticks", jobs.STORED_TICK_SCHEMA, fmt="json", partition_by=("asset",))
    state = EpochTable(spark, f"{run}/label_state", jobs.LABEL_STATE_SCHEMA, keep_versions=2)
    report = EpochTable(spark, f"{run}/report", jobs.REPORT_STATE_SCHEMA)
    source = read_table_stream(spark, tables_dir, "quote_responses")
    run_available(
        jobs.collect_then_report(source, ticks, state, report, f"{run}/checkpoint"), "collect_then_report"
    )
    return jobs.report_from_state(report.read_log())


def stream_quote_failure_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls, successes and failures per asset and ten-minute window, kept over the stream."""
    run = new_run_dir(spark, "stream_quote_failure_monitor")
    counts = EpochTable(spark, f"{run}/counts", jobs.POLL_COUNT_SCHEMA)
    marks = EpochTable(spark, f"{run}/high_water", jobs.HIGH_WATER_SCHEMA, keep_versions=2)
    source = read_table_stream(spark, tables_dir, "quote_responses")
    run_available(jobs.quote_failure_monitor(source, counts, marks, f"{run}/checkpoint"), "quote_failure_monitor")
    return jobs.window_totals(counts.read_log()).select(
        "asset", "window_start", "polls", "ok", (F.col("polls") - F.col("ok")).alias("failed")
    )


def stream_invoice_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current invoice versions kept up to date as invoice records stream in."""
    run = new_run_dir(spark, "stream_invoice_upsert")
    table = EpochTable(spark, f"{run}/current", jobs.INVOICE_VERSION_SCHEMA)
    source = read_table_stream(spark, tables_dir, "invoices")
    run_available(jobs.invoice_upsert(source, table, f"{run}/checkpoint"), "invoice_upsert")
    return jobs.current_invoices(table)


def stream_message_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, decoded invoices and line rows per ten-minute window of append time."""
    run = new_run_dir(spark, "stream_message_window_counts")
    table = EpochTable(spark, f"{run}/counts", _schema(spark, MESSAGE_WINDOW_SCHEMA))
    source = read_table_stream(spark, tables_dir, "invoice_messages")
    run_available(jobs.message_window_counts(source, table, f"{run}/checkpoint"), "message_window_counts")
    return table.read_newest(["window_start"])


def stream_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line rows, quantity and value per store and hour, kept over the message stream."""
    run = new_run_dir(spark, "stream_store_sales")
    table = EpochTable(spark, f"{run}/sales", _schema(spark, STORE_SALES_SCHEMA))
    source = read_table_stream(spark, tables_dir, "invoice_messages")
    run_available(jobs.store_sales(source, table, f"{run}/checkpoint"), "store_sales")
    return table.read_newest(["StoreID", "hour_start"])


def live_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales of each store, kept current while invoices arrive as files and as messages."""
    run = new_run_dir(spark, "live_store_sales")
    changes = EpochTable(spark, f"{run}/changes", _schema(spark, SALES_CHANGE_SCHEMA))
    files = file_versions(read_table_stream(spark, tables_dir, "invoices"))
    messages = message_versions(read_table_stream(spark, tables_dir, "invoice_messages"))
    run_available(live_sales(files.unionByName(messages), changes, f"{run}/checkpoint"), "live_store_sales")
    return store_totals(changes)


# DuckDB: final results the streams must reach, whatever their batch cuts.
STREAM_INVOICE_MESSAGES_SQL = INVOICE_MESSAGES_BACKFILL_SQL
STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL
STREAM_TICK_WINDOW_REPORT_SQL = PRICE_WINDOW_REPORT_SQL
STREAM_INVOICE_UPSERT_SQL = INVOICE_LATEST_VERSION_SQL

LANDING_ORDER_TICKS_CTE_SQL = f"""
{READINGS_CTE_SQL},
landed AS (
    SELECT *, lag(price) OVER (PARTITION BY asset ORDER BY seq) AS landed_prev FROM readings
),
landed_ticks AS (
    SELECT seq, asset, fetched_at,
           strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') AS "Timestamp",
           CASE WHEN landed_prev IS NULL OR price = landed_prev THEN 'Same'
                WHEN price > landed_prev THEN 'Up' ELSE 'Down' END AS "Behaviour",
           CASE WHEN price > -2147483649 AND price < 2147483648 THEN trunc(price)::INTEGER END AS whole_price
    FROM landed
)
"""

STREAM_QUOTES_TO_TICKS_SQL = f"""
WITH {LANDING_ORDER_TICKS_CTE_SQL}
SELECT seq, asset, "Timestamp", "Behaviour", whole_price AS "Price" FROM landed_ticks
"""

STREAM_TICK_FOLDER_SQL = f"""
WITH {LANDING_ORDER_TICKS_CTE_SQL}
SELECT asset, "Timestamp", "Behaviour", whole_price AS "Price" FROM landed_ticks
"""

STREAM_COLLECT_THEN_REPORT_SQL = f"""
WITH {LANDING_ORDER_TICKS_CTE_SQL},
w AS (SELECT *, to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS ws FROM landed_ticks)
SELECT asset, ws AS window_start, ws + INTERVAL 600 SECOND AS window_end,
       strftime(timezone('UTC', ws), '%H:%M') AS "StartTime",
       strftime(timezone('UTC', ws + INTERVAL 600 SECOND), '%H:%M') AS "EndTime",
       avg(whole_price) AS "Average_price",
       count(*) FILTER (WHERE "Behaviour" = 'Up') AS "Ups",
       count(*) FILTER (WHERE "Behaviour" = 'Down') AS "Downs"
FROM w GROUP BY ALL
"""

STREAM_QUOTE_FAILURE_MONITOR_SQL = f"""
WITH {READINGS_CTE_SQL}
SELECT asset, to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS window_start, count(*) AS polls,
       count(price) AS ok, count(*) - count(price) AS failed
FROM polls GROUP BY ALL
"""

STREAM_MESSAGE_WINDOW_COUNTS_SQL = f"""
WITH {DECODED_CTE_SQL},
m2 AS (SELECT d.*, i.timestamp FROM docs d JOIN invoice_messages i USING (partition, "offset"))
SELECT to_timestamp(floor(epoch(timestamp) / 600) * 600) AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE ok) AS decoded, coalesce(sum(len(items)), 0)::BIGINT AS line_rows
FROM m2 GROUP BY ALL
"""

STREAM_STORE_SALES_SQL = f"""
WITH f AS ({INVOICE_MESSAGES_BACKFILL_SQL})
SELECT StoreID, timezone('UTC', epoch_ms(CreatedTime // 3600000 * 3600000)) AS hour_start, count(*) AS lines,
       sum(ItemQty)::BIGINT AS quantity, sum(TotalValue) AS value
FROM f WHERE CreatedTime IS NOT NULL GROUP BY ALL
"""

LIVE_STORE_SALES_SQL = f"""
WITH ledger AS ({SALES_LEDGER_SQL})
SELECT StoreID, CAST(epoch_ms(CreatedTime) AS DATE) AS day, count(DISTINCT InvoiceNumber) AS invoices, count(*) AS lines,
       sum(ItemQty)::BIGINT AS quantity, sum(TotalValue) AS value
FROM ledger WHERE CreatedTime IS NOT NULL GROUP BY ALL
"""
