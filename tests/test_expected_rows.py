"""Jobs on small tables made up for the test, with their rows written out by hand."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.operators.quotes import quote_price
from tidemark.plans import messages, quotes, ticks

DAY = dt.datetime(2026, 3, 1)


def _at(minute: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minute)


def _responses(spark, folder):
    """Six polls of one asset: the third landed twice, the fourth failed, the last landed late."""
    usd = lambda price: json.dumps({"coin": {"usd": price}})
    rows = [
        (1, "coin", _at(0), 200, usd(10.5)), (2, "coin", _at(1), 200, usd(12)), (3, "coin", _at(10), 200, usd(11)),
        (3, "coin", _at(10), 200, usd(11)), (4, "coin", _at(11), 500, "busy"), (5, "coin", _at(61), 200, usd(11)),
        (6, "coin", _at(60), None, None),
    ]
    spark.createDataFrame(rows, "seq long, asset string, fetched_at timestamp, status int, body string").write.parquet(f"{folder}/quote_responses.parquet")


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_quote_reports(spark, scratch):
    _responses(spark, scratch)
    gap = F.col("gap_seconds").cast("int")
    assert _rows(quotes.quote_gap_report(spark, scratch), "asset", gap) == [("coin", 540), ("coin", 3060)]
    hours = quotes.asset_hourly_ohlc(spark, scratch)
    assert _rows(hours, F.hour("hour_start"), "open", "high", "low", "close", "readings") == [(0, 10.5, 12.0, 10.5, 11.0, 3), (1, 11.0, 11.0, 11.0, 11.0, 1)]
    failures = quotes.quote_failure_summary(spark, scratch)
    assert _rows(failures, F.hour("hour_start"), "polls", "ok", "connection_failed", "http_error", "bad_body") == [(0, 4, 3, 0, 1, 0), (1, 2, 1, 1, 0, 0)]
    assert _rows(quotes.late_landing_report(spark, scratch), "responses", "late", "max_late_seconds") == [(6, 1, 60.0)]
    assert _rows(quotes.quotes_to_ticks(spark, scratch), "seq", "Timestamp", "Behaviour", "Price") == [
        (1, "2026-03-01 00:00:00", "Same", 10), (2, "2026-03-01 00:01:00", "Up", 12),
        (3, "2026-03-01 00:10:00", "Down", 11), (5, "2026-03-01 01:01:00", "Same", 11),
    ]


def test_price_needs_a_real_object(spark):
    bodies = {
        '{"coin":{"usd":5}}': 5.0, '{"coin":"{\\"usd\\":5}"}': None, '{"note":"{x}","coin":{"usd":5}}': 5.0,
        '{"coin":"\\u007b\\"usd\\":5}"}': None, '{"coin":{"usd":"5"}}': 5.0, '{"coin":null}': None,
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", quote_price(F.col("body"), F.lit("coin")).alias("price")).collect()
    assert {r.body: r.price for r in rows} == bodies


def test_each_currency_is_a_series(spark, scratch):
    prices = [{"usd": 10.5, "eur": "9"}, {"usd": 10.2, "eur": "n/a"}, {"usd": 10.2, "eur": 9.7}]
    rows = [(i, "coin", _at(i), 200, json.dumps({"coin": p})) for i, p in enumerate(prices, 1)]
    spark.createDataFrame(rows, "seq long, asset string, fetched_at timestamp, status int, body string").write.parquet(f"{scratch}/quote_responses.parquet")
    assert _rows(quotes.multi_currency_ticks(spark, scratch), "seq", "currency", "Behaviour", "Price", "raw_price") == [
        (1, "eur", "Same", 9, 9.0), (1, "usd", "Same", 10, 10.5), (2, "usd", "Down", 10, 10.2), (3, "eur", "Up", 9, 9.7), (3, "usd", "Same", 10, 10.2),
    ]


def test_tick_file_reports(spark, scratch):
    """One file with a repeated line, a fall labelled Up, a rise labelled Same and lines that hold no usable tick."""
    tick = lambda minute, label, price: json.dumps({"Timestamp": f"2026-03-01 10:{minute:02}:00", "Behaviour": label, "Price": price}) + ","
    lines = [
        "[", tick(1, "Same", 10), tick(4, "Up", 11), tick(7, "Down", 11), tick(7, "Down", 11), tick(12, "Up", 9), tick(13, "Same", 12), tick(14, "Up", 13),
        '{"Timestamp": "soon", "Behaviour": "flat", "Price": null}', "   ", "oops", "]",
    ]
    rows = [(i, "coin", "ticks.json", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, asset string, file_name string, line_no int, line string").write.parquet(f"{scratch}/tick_lines.parquet")
    counts = ("lines", "blank", "bracket", "not_json", "bad_time", "null_price", "other_label", "repeats")
    assert _rows(ticks.tick_file_quality(spark, scratch), *counts) == [(12, 1, 2, 1, 1, 1, 1, 1)]
    assert _rows(ticks.tick_label_audit(spark, scratch), "ticks", "compared", "contradictions", "restarts") == [(8, 6, 1, 1)]
    assert _rows(ticks.window_sliding(spark, scratch), "StartTime", "EndTime", F.round("Average_price", 4), "Ups", "Downs") == [
        ("09:55", "10:05", 10.5, 1, 0), ("10:00", "10:10", 10.75, 1, 2), ("10:05", "10:15", 11.2, 2, 2), ("10:10", "10:20", 11.3333, 2, 0),
    ]
    assert _rows(ticks.window_average_rounded(spark, scratch), "StartTime", "Average_price") == [("10:00", 10.75), ("10:10", 11.33)]


def _invoice(number, total, items, city="Pune"):
    return {
        "InvoiceNumber": number, "CreatedTime": 1_772_323_200_000, "StoreID": "S1", "TotalAmount": total, "DeliveryType": "HOME-DELIVERY",
        "DeliveryAddress": {"City": city, "State": "MH"},
        "InvoiceLineItems": [{"ItemCode": code, "ItemQty": n, "ItemPrice": 2.0, "TotalValue": 2.0 * n} for code, n in items],
    }


def test_repeated_messages(spark, scratch):
    one, junk = b'{"InvoiceNumber":"1"}', b"\xff"
    rows = [(0, 5, one), (0, 7, one), (1, 1, b'{"InvoiceNumber":"2"}'), (1, 2, junk), (0, 9, junk), (1, 3, None), (1, 4, None), (1, 5, b""), (1, 6, b"")]
    spark.createDataFrame(rows, "partition int, offset long, value binary").write.parquet(f"{scratch}/invoice_messages.parquet")
    found = {tuple(r) for r in messages.message_duplicates(spark, scratch).collect()}
    assert found == {(0, 5, "1", 2), (0, 9, None, 2)}
