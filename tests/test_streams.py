"""Streaming jobs over whole tables equal their batch results."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tidemark.plans import streams

CASES = [
    ("stream_invoice_messages", streams.stream_invoice_messages, streams.STREAM_INVOICE_MESSAGES_SQL),
    ("stream_word_count", streams.stream_word_count, streams.STREAM_WORD_COUNT_SQL),
    ("stream_tick_window_report", streams.stream_tick_window_report, streams.STREAM_TICK_WINDOW_REPORT_SQL),
    ("stream_quotes_to_ticks", streams.stream_quotes_to_ticks, streams.STREAM_QUOTES_TO_TICKS_SQL),
    ("live_store_sales", streams.live_store_sales, streams.LIVE_STORE_SALES_SQL),
    ("stream_tick_folder", streams.stream_tick_folder, streams.STREAM_TICK_FOLDER_SQL),
    ("stream_collect_then_report", streams.stream_collect_then_report, streams.STREAM_COLLECT_THEN_REPORT_SQL),
    ("stream_quote_failure_monitor", streams.stream_quote_failure_monitor, streams.STREAM_QUOTE_FAILURE_MONITOR_SQL),
    ("stream_invoice_upsert", streams.stream_invoice_upsert, streams.STREAM_INVOICE_UPSERT_SQL),
    ("stream_message_window_counts", streams.stream_message_window_counts, streams.STREAM_MESSAGE_WINDOW_COUNTS_SQL),
    ("stream_store_sales", streams.stream_store_sales, streams.STREAM_STORE_SALES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, duck, name, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)
