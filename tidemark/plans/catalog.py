"""Named jobs of the library, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import invoices, ledger, markets, messages, model, quotes, streams, text, tick_store, ticks

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "price_window_report": ticks.price_window_report,
    "price_window_report_pooled": ticks.price_window_report_pooled,
    "tick_json_scan": ticks.tick_json_scan,
    "event_time_parse": ticks.event_time_parse,
    "window_average": ticks.window_average_report,
    "window_move_counts": ticks.window_move_counts,
    "window_sliding": ticks.window_sliding,
    "window_half_hour_report": ticks.window_half_hour_report,
    "window_hourly_report": ticks.window_hourly_report,
    "window_fractional_average": ticks.window_fractional_average,
    "window_average_rounded": ticks.window_average_rounded,
    "window_first_n": ticks.window_first_n,
    "tick_file_quality": ticks.tick_file_quality,
    "tick_label_audit": ticks.tick_label_audit,
    "quote_extract": quotes.quote_extract,
    "quotes_to_ticks": quotes.quotes_to_ticks,
    "previous_price": quotes.previous_price,
    "price_direction_initial_label": quotes.price_direction_initial_label,
    "multi_currency_ticks": quotes.multi_currency_ticks,
    "asset_daily_summary": quotes.asset_daily_summary,
    "asset_hourly_ohlc": quotes.asset_hourly_ohlc,
    "quote_failure_summary": quotes.quote_failure_summary,
    "quote_gap_report": quotes.quote_gap_report,
    "direction_streaks": quotes.direction_streaks,
    "late_landing_report": quotes.late_landing_report,
    "approx_window_price_quantiles": quotes.approx_window_price_quantiles,
    "collect_then_report": quotes.collect_then_report,
    "tokenize": text.tokenize_lines,
    "word_count": text.word_count,
    "word_count_by_channel": text.word_count_by_channel,
    "top_words": text.top_words,
    "word_count_hourly": text.word_count_hourly,
    "trending_words": text.trending_words,
    "distinct_token_count": text.distinct_token_count,
    "approx_distinct_tokens": text.approx_distinct_tokens,
    "approx_top_words": text.approx_top_words,
    "invoice_flatten": invoices.invoice_flatten,
    "invoice_delivery_projection": invoices.invoice_delivery_projection,
    "invoice_consistency_check": invoices.invoice_consistency_check,
    "invoice_quarantine": invoices.invoice_quarantine,
    "invoice_latest_version": invoices.invoice_latest_version,
    "current_invoice_lines": invoices.current_invoice_lines,
    "store_hourly_sales": invoices.store_hourly_sales,
    "top_items_by_value": invoices.top_items_by_value,
    "delivery_city_summary": invoices.delivery_city_summary,
    "payment_mix_by_store": invoices.payment_mix_by_store,
    "prime_customer_spend": invoices.prime_customer_spend,
    "store_daily_tax_totals": invoices.store_daily_tax_totals,
    "approx_distinct_items_per_store": invoices.approx_distinct_items_per_store,
    "message_decode": messages.message_decode,
    "message_quarantine": messages.message_quarantine,
    "message_duplicates": messages.message_duplicates,
    "invoice_messages_backfill": messages.invoice_messages_backfill,
    "message_schema_inference": messages.message_schema_inference,
    "stream_invoice_messages": streams.stream_invoice_messages,
    "stream_word_count": streams.stream_word_count,
    "stream_tick_window_report": streams.stream_tick_window_report,
    "stream_quotes_to_ticks": streams.stream_quotes_to_ticks,
    "stream_collect_then_report": streams.stream_collect_then_report,
    "stream_quote_failure_monitor": streams.stream_quote_failure_monitor,
    "stream_invoice_upsert": streams.stream_invoice_upsert,
    "stream_message_window_counts": streams.stream_message_window_counts,
    "stream_store_sales": streams.stream_store_sales,
    "stream_word_count_by_window": streams.stream_word_count_by_window,
    "tick_quote_crosscheck": tick_store.tick_quote_crosscheck,
    "tick_archive": tick_store.tick_archive,
    "late_quote_corrections": tick_store.late_quote_corrections,
    "sales_ledger": ledger.sales_ledger,
    "invoice_change_history": ledger.invoice_change_history,
    "items_bought_together": ledger.items_bought_together,
    "store_sales_forecast": ledger.store_sales_forecast,
    "asset_return_correlation": markets.asset_return_correlation,
    "market_index": markets.market_index,
    "asset_drawdowns": markets.asset_drawdowns,
    "stream_tick_folder": streams.stream_tick_folder,
    "live_store_sales": streams.live_store_sales,
    "next_direction_model": model.next_direction_model,
}
