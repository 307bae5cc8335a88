"""Streaming jobs.

Each job takes a streaming DataFrame and output locations and returns a
``DataStreamWriter``; callers start it with a trigger of their choice
(``runner.start`` for a long-running job, ``runner.run_available`` to process
what has landed and stop).  Every job keeps its progress in a checkpoint
and produces the same final output whatever the micro-batch cuts and
restarts.

* Stateless transforms go to Spark's file sink, which commits each batch
  exactly once.
* Running aggregates use Spark's own state store.  Windows are written when
  they change (``update`` mode), and readers take the newest row of each; only
  the word count re-emits its whole result (``complete`` mode).
* Results that ``foreachBatch`` adds up (current invoice versions, de-duplicated
  poll counts, a report fed by labelled ticks) are logs: each batch appends its
  own part, and ``current_invoices`` and ``window_totals`` combine the parts.
* The last price per asset and the highest seq are small tables, of which each
  batch reads the version before it and writes the next, so a replayed batch
  recomputes the same version.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tidemark.functions import DOWN, UP, clock_label, epoch_millis_to_time, floor_to, parse_event_time
from tidemark.operators.invoices import combine_versions, item_count, latest_versions
from tidemark.operators.messages import with_document
from tidemark.operators.nested import flatten_invoices
from tidemark.operators.quotes import extract_quotes, quote_price, to_ticks
from tidemark.operators.text import tokens
from tidemark.operators.ticks import parse_tick_lines, window_report, with_event_time
from tidemark.plans.messages import flatten_messages
from tidemark.schemas import STORED_TICK_COLUMNS
from tidemark.sinks.files import check_output_for_checkpoint, json_stream_writer
from tidemark.streaming.epochs import EpochTable
from tidemark.streaming.labels import LABEL_STATE_SCHEMA, label_batch, next_state
from tidemark.streaming.publish import publish_epoch

INVOICE_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNumber", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_line", T.IntegerType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("CreatedTime", T.LongType()),
        T.StructField("StoreID", T.StringType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("TotalAmount", T.DoubleType()),
        T.StructField("items", T.IntegerType()),
        T.StructField("versions", T.LongType()),
    ]
)

POLL_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("polls", T.LongType()),
        T.StructField("ok", T.LongType()),
    ]
)

HIGH_WATER_SCHEMA = T.StructType([T.StructField("max_seq", T.LongType())])

REPORT_STATE_SCHEMA = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("price_sum", T.LongType()),
        T.StructField("priced", T.LongType()),
        T.StructField("ups", T.LongType()),
        T.StructField("downs", T.LongType()),
    ]
)

STORED_TICK_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("asset", T.StringType()),
        T.StructField("Timestamp", T.StringType()),
        T.StructField("Behaviour", T.StringType()),
        T.StructField("Price", T.IntegerType()),
    ]
)


def _snapshots(result: DataFrame, table: EpochTable, checkpoint: str) -> DataStreamWriter:
    """Complete-mode output written as one snapshot per epoch."""
    return (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch: table.write(batch, epoch))
    )


def _changes(result: DataFrame, table: EpochTable, checkpoint: str) -> DataStreamWriter:
    """The rows that each batch changed; ``table.read_newest`` gives the whole result."""
    return (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch: table.append(batch, epoch))
    )


def invoice_files(stream: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Invoice records arriving as files, flattened to line items in an append-only JSON folder."""
    check_output_for_checkpoint(stream.sparkSession, output, checkpoint)
    return json_stream_writer(flatten_invoices(stream), output, checkpoint)


def invoice_messages(envelopes: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Invoice messages decoded and flattened to line items in an append-only JSON folder."""
    check_output_for_checkpoint(envelopes.sparkSession, output, checkpoint)
    return json_stream_writer(flatten_messages(envelopes), output, checkpoint)


def running_word_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Streaming count of every token over all lines so far (``palabra``, ``count``)."""
    return tokens(lines, value_col).groupBy("palabra").agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, table: EpochTable, checkpoint: str, value_col: str = "value") -> DataStreamWriter:
    """Running count of every token over all lines, re-emitted whole after each batch."""
    return _snapshots(running_word_counts(lines, value_col), table, checkpoint)


def word_count_by_window(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    window: str = "1 hour",
    lateness: str = "10 minutes",
    time_col: str = "sent_at",
) -> DataStreamWriter:
    """Token counts per event-time window, each window emitted once the watermark closes it.

    The watermark trails the newest event time by ``lateness``.  A late line
    still counts while its window is open; once an earlier batch's watermark
    has closed the window, the window has been emitted and the line is
    dropped.  This keeps the window state bounded.
    """
    toks = tokens(lines.withWatermark(time_col, lateness), keep=[time_col])
    counts = toks.groupBy(F.window(time_col, window).alias("w"), "palabra").agg(F.count(F.lit(1)).alias("count"))
    out = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "palabra", "count"
    )
    check_output_for_checkpoint(lines.sparkSession, output, checkpoint)
    return json_stream_writer(out, output, checkpoint)


def tick_window_report(
    lines: DataFrame, table: EpochTable, checkpoint: str, duration: str = "10 minutes"
) -> DataStreamWriter:
    """The tick report kept over arriving tick lines; no tick is dropped for being late."""
    ticks = with_event_time(parse_tick_lines(lines))
    return _changes(window_report(ticks, duration), table, checkpoint)


@contextmanager
def _labelled(responses: DataFrame, previous: DataFrame) -> Iterator[DataFrame]:
    """The valid readings of a batch of responses, labelled, and kept until the batch is written.

    Labelling passes over the readings twice, so they are kept as well: on
    disk, where they take no memory from the labels.  The count fills that
    copy; otherwise both passes start at once and parse the same bodies.
    """
    readings = extract_quotes(responses, distinct=False).persist(StorageLevel.DISK_ONLY)
    readings.count()
    labelled = label_batch(readings, previous).persist()
    try:
        yield labelled
    finally:
        labelled.unpersist()
        readings.unpersist()


def quotes_to_ticks(
    responses: DataFrame, ticks: EpochTable, state: EpochTable, checkpoint: str
) -> DataStreamWriter:
    """Label quotes as they land and append them as JSON ticks, one folder per asset and batch.

    The last labelled price per asset is carried in ``state``; each batch's
    ticks form one committed entry of the ``ticks`` log.
    """

    def each_batch(batch: DataFrame, epoch: int) -> None:
        previous = state.read_before(epoch)
        with _labelled(batch, previous) as labelled:
            ticks.append(to_ticks(labelled), epoch)
            state.write(next_state(previous, labelled), epoch)

    return responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)


def tick_folder(
    responses: DataFrame, folder: str, staged: EpochTable, state: EpochTable, checkpoint: str
) -> DataStreamWriter:
    """Label quotes as they land and add them to a folder of tick files that any reader can use.

    ``folder`` has a subfolder per asset with one JSON line per tick, holding
    the stored tick fields only.  ``staged`` takes each batch's files until
    they are moved there; with two versions kept, it drops those of earlier
    batches.
    """

    def each_batch(batch: DataFrame, epoch: int) -> None:
        if staged.folder_of(epoch) is None or state.folder_of(epoch) is None:
            previous = state.read_before(epoch)
            with _labelled(batch, previous) as labelled:
                ticks = to_ticks(labelled).select(*STORED_TICK_COLUMNS, "asset")
                staged.write(ticks.hint("rebalance", "asset"), epoch)
                state.write(next_state(previous, labelled), epoch)
        publish_epoch(staged, epoch, folder)

    return responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)


def _report_partials(ticks: DataFrame, width_seconds: int) -> DataFrame:
    return ticks.groupBy("asset", floor_to(F.col("event_time"), width_seconds).alias("window_start")).agg(
        F.sum("Price").cast("long").alias("price_sum"),
        F.count("Price").alias("priced"),
        F.count_if(F.col("Behaviour") == UP).alias("ups"),
        F.count_if(F.col("Behaviour") == DOWN).alias("downs"),
    )


def window_totals(parts: DataFrame, keys: Sequence[str] = ("asset", "window_start")) -> DataFrame:
    """Add up the counts and sums that single batches logged per asset and window."""
    return parts.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in parts.columns if c not in keys])


def collect_then_report(
    responses: DataFrame,
    ticks: EpochTable,
    state: EpochTable,
    report: EpochTable,
    checkpoint: str,
    width_seconds: int = 600,
) -> DataStreamWriter:
    """Label quotes as they land, log the ticks and what they add to the per-asset window report.

    The labelled batch is persisted: it feeds the tick log, the label state
    and the report.
    """

    def each_batch(batch: DataFrame, epoch: int) -> None:
        previous = state.read_before(epoch)
        with _labelled(batch, previous) as labelled:
            stored = to_ticks(labelled)
            ticks.append(stored, epoch)
            timed = stored.withColumn("event_time", parse_event_time(F.col("Timestamp")))
            report.append(_report_partials(timed, width_seconds), epoch)
            state.write(next_state(previous, labelled), epoch)

    return responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)


def report_from_state(parts: DataFrame, width_seconds: int = 600) -> DataFrame:
    """The window report columns from what all batches logged."""
    end = F.timestamp_seconds(F.unix_seconds("window_start") + F.lit(width_seconds))
    return window_totals(parts).select(
        "asset",
        "window_start",
        end.alias("window_end"),
        clock_label(F.col("window_start")).alias("StartTime"),
        clock_label(end).alias("EndTime"),
        F.when(F.col("priced") > 0, F.col("price_sum") / F.col("priced")).alias("Average_price"),
        F.col("ups").alias("Ups"),
        F.col("downs").alias("Downs"),
    )


def quote_failure_monitor(
    responses: DataFrame, counts: EpochTable, high_water: EpochTable, checkpoint: str, width_seconds: int = 600
) -> DataStreamWriter:
    """Polls and successful readings per asset and window, each landed seq counted once.

    The stream arrives in seq order, so a copy of a seq is never above the
    highest seq already counted; that high-water mark is all the
    de-duplication state needed.
    """

    def each_batch(batch: DataFrame, epoch: int) -> None:
        previous_mark = high_water.read_before(epoch)
        mark = previous_mark.agg(F.max("max_seq")).first()[0]
        ok = F.when(F.col("status") == 200, quote_price(F.col("body"), F.col("asset"))).isNotNull()
        fresh = batch.select("seq", "asset", "fetched_at", ok.alias("ok")).distinct()
        if mark is not None:
            fresh = fresh.where(F.col("seq") > F.lit(mark))
        fresh = fresh.persist()
        try:
            window_start = floor_to(F.col("fetched_at"), width_seconds).alias("window_start")
            partial = fresh.groupBy("asset", window_start).agg(
                F.count(F.lit(1)).alias("polls"), F.count_if(F.col("ok")).alias("ok")
            )
            counts.append(partial, epoch)
            seen = previous_mark.unionByName(fresh.select(F.col("seq").alias("max_seq")))
            high_water.write(seen.agg(F.max("max_seq").alias("max_seq")), epoch)
        finally:
            fresh.unpersist()

    return responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)


def invoice_upsert(invoices: DataFrame, table: EpochTable, checkpoint: str) -> DataStreamWriter:
    """Log the last-landed version of each invoice in a batch; ``current_invoices`` gives the current ones."""

    def each_batch(batch: DataFrame, epoch: int) -> None:
        staged = batch.withColumn("items", item_count())
        incoming = latest_versions(
            staged, carry=["CreatedTime", "StoreID", "PaymentMethod", "TotalAmount", "items"]
        ).select(*INVOICE_VERSION_SCHEMA.fieldNames())
        table.append(incoming, epoch)

    return invoices.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)


def current_invoices(table: EpochTable) -> DataFrame:
    """One current record per invoice number, from the versions that ``invoice_upsert`` logged."""
    return combine_versions(table.read_log())


def message_window_counts(
    envelopes: DataFrame, table: EpochTable, checkpoint: str, width: str = "10 minutes"
) -> DataStreamWriter:
    """Messages, decoded invoices and line rows per window of append time; nothing dropped as late."""
    docs = with_document(envelopes.select("timestamp", "value"))
    items = F.col("doc.InvoiceLineItems")
    line_rows = F.when(F.col("ok") & items.isNotNull(), F.size(items)).otherwise(F.lit(0))
    counts = docs.groupBy(F.window("timestamp", width).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("ok")).alias("decoded"),
        F.sum(line_rows).cast("long").alias("line_rows"),
    )
    return _changes(counts.select(F.col("w.start").alias("window_start"), "messages", "decoded", "line_rows"), table, checkpoint)


def store_sales(envelopes: DataFrame, table: EpochTable, checkpoint: str) -> DataStreamWriter:
    """Line rows, quantity and value per store and hour of invoice creation; nothing dropped as late."""
    lines = flatten_messages(envelopes).where(F.col("CreatedTime").isNotNull())
    hours = F.window(epoch_millis_to_time(F.col("CreatedTime")), "1 hour").alias("w")
    sales = lines.groupBy("StoreID", hours).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ItemQty").cast("long").alias("quantity"),
        F.sum("TotalValue").alias("value"),
    )
    return _changes(sales.select("StoreID", F.col("w.start").alias("hour_start"), "lines", "quantity", "value"), table, checkpoint)
