"""Ledger, history and basket jobs against SQL and hand-written rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidemark.plans import ledger
from tidemark.schemas import INVOICE_SCHEMA

CASES = [
    ("sales_ledger", ledger.sales_ledger, ledger.SALES_LEDGER_SQL),
    ("invoice_change_history", ledger.invoice_change_history, ledger.INVOICE_CHANGE_HISTORY_SQL),
    ("items_bought_together", ledger.items_bought_together, ledger.ITEMS_BOUGHT_TOGETHER_SQL),
]
DAY = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, duck, name, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


def _record(number, *codes, **fields):
    items = None if codes == (None,) else [c and {"ItemCode": c, "ItemQty": 1, "TotalValue": 2.0} for c in codes]
    return {"InvoiceNumber": number, "StoreID": "S1", "TotalAmount": 2.0 * len(codes), "InvoiceLineItems": items} | fields


def _invoices(spark, folder, landed):
    """Write records as (hour, file, line, record)."""
    rows = [(json.dumps(r), DAY + dt.timedelta(hours=h), file, line) for h, file, line, r in landed]
    texts = spark.createDataFrame(rows, "t string, file_time timestamp, source_file string, source_line int")
    texts.select(F.from_json("t", INVOICE_SCHEMA).alias("r"), "source_file", "source_line", "file_time").select("r.*", "source_file", "source_line", "file_time").write.parquet(f"{folder}/invoices.parquet")


def _messages(spark, folder, landed):
    """Write messages as (hour, partition, offset, text)."""
    rows = [(text and text.encode(), "pos-invoices", part, number, DAY + dt.timedelta(hours=h)) for h, part, number, text in landed]
    spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp").write.parquet(f"{folder}/invoice_messages.parquet")


def test_ledger_takes_the_version_that_landed_last(spark, scratch):
    message = lambda *args: json.dumps(_record(*args))
    _invoices(spark, scratch, [
        (1, "f1", 1, _record("A", "x")), (3, "f2", 1, _record("A", "y", None)),  # corrected by a later file
        (1, "f1", 2, _record("B", "x")), (5, "f3", 1, _record("C", "x")), (5, "f3", 2, _record("C", "z")),
        (1, "f1", 3, _record("D", "x", "x")), (1, "f1", 4, _record("E", "x")), (9, "f4", 1, _record("F", None)),
    ])
    _messages(spark, scratch, [
        (2, 0, 1, message("A", "early")), (1, 0, 2, message("B", "same time")), (6, 1, 1, message("E")),  # E loses its items
        (7, 1, 2, message("G", "g")), (7, 1, 3, message("G", "h")), (8, 1, 4, message("G", "torn")[:-1]), (8, 1, 5, message(None, "x")), (8, 1, 6, None),
        (2, 0, 3, message("F", "old")),
    ])
    rows = ledger.sales_ledger(spark, scratch).select("InvoiceNumber", "position", "ItemCode", "source").collect()
    assert sorted(map(tuple, rows)) == [
        ("A", 0, "y", "file"), ("A", 1, None, "file"), ("B", 0, "same time", "message"), ("C", 0, "z", "file"),
        ("D", 0, "x", "file"), ("D", 1, "x", "file"), ("G", 0, "h", "message"),
    ]


def test_history_folds_in_resent_records(spark, scratch):
    _invoices(spark, scratch, [
        (1, "f1", 1, _record("A", "x")), (2, "f2", 1, _record("A", "x")), (3, "f3", 1, _record("A", "x", "y")), (3, "f3", 2, _record("A", "y", "x")),
        (4, "f4", 1, _record("A", "x", TotalAmount=None)), (5, "f5", 1, _record("A", "x")), (2, "f2", 2, _record("B", None)), (9, "f9", 1, _record("B")),
    ])
    hour = lambda c: F.hour(c)
    got = ledger.invoice_change_history(spark, scratch).select(
        "InvoiceNumber", "version", "source_file", "source_line", hour("valid_from"), hour("valid_to"), "records", "TotalAmount", "amount_change"
    )
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        ("A", 1, "f1", 1, 1, 3, 2, 2.0, None), ("A", 2, "f3", 1, 3, 3, 1, 4.0, 2.0), ("A", 3, "f3", 2, 3, 4, 1, 4.0, 0.0),
        ("A", 4, "f4", 1, 4, 5, 1, None, None), ("A", 5, "f5", 1, 5, None, 1, 2.0, None),
        ("B", 1, "f2", 2, 2, 9, 1, 2.0, None), ("B", 2, "f9", 1, 9, None, 1, 0.0, -2.0),
    ]


def test_pairs_of_items(spark, scratch):
    _invoices(spark, scratch, [
        (1, "f1", 1, _record("A", "a", "b", "b", None)), (1, "f1", 2, _record("B", "b", "a", "é")), (1, "f1", 3, _record("C", "a")),
        (1, "f1", 4, _record("D", "old", "a")), (2, "f2", 1, _record("D", "é")), (2, "f2", 2, _record("E", None)),
    ])
    got = sorted(map(tuple, ledger.items_bought_together(spark, scratch).collect()))
    assert got == [("a", "b", 2, 3, 2, 2 * 4 / 6), ("a", "é", 1, 3, 2, 4 / 6), ("b", "é", 1, 2, 2, 1.0)]


def test_forecast_knows_nothing_of_the_held_out_days(spark):
    start = dt.date(2026, 3, 1)
    rows = [("even", start + dt.timedelta(d), 10.0) for d in range(28)]
    rows += [("weekly", start + dt.timedelta(d), 70.0) for d in range(0, 28, 7)] + [("late", start + dt.timedelta(19), 6.0), ("new", start + dt.timedelta(23), 5.0)]
    sales = spark.createDataFrame(rows, "shop string, day date, value double")
    got = {(r.shop, r.day.day): (r.actual, r.naive, r.forecast) for r in ledger.forecast_daily(sales, "shop", "day", "value").collect()}
    assert len(got) == 21 and got["even", 25] == (10.0, 10.0, 10.0)
    assert got["weekly", 22] == (70.0, 70.0, 40.0) and got["weekly", 23] == (0.0, 0.0, 5.0)
    assert got["late", 27] == (0.0, 6.0, 4.5) and got["late", 24] == (0.0, 0.0, 3.0)
    changed = sales.withColumn("value", F.when(F.col("day") >= "2026-03-22", 999.0).otherwise(F.col("value")))
    again = {(r.shop, r.day.day): r.forecast for r in ledger.forecast_daily(changed, "shop", "day", "value").collect()}
    assert again == {k: v[2] for k, v in got.items()}
    assert ledger.forecast_daily(sales.limit(0), "shop", "day", "value").count() == 0


def test_forecast_is_closer_than_last_week(spark):
    rng = random.Random(2)
    rows = [(shop, dt.date(2026, 3, 1) + dt.timedelta(d), shop * rng.lognormvariate(0, 0.6)) for shop in range(1, 30) for d in range(28)]
    found = ledger.forecast_daily(spark.createDataFrame(rows, "shop long, day date, value double"), "shop", "day", "value")
    error = lambda c: F.sum(F.abs(F.col(c) - F.col("actual")))
    forecast, naive = found.agg(error("forecast"), error("naive")).first()
    assert forecast < 0.85 * naive


def test_forecasts_of_the_table(spark, tables_dir):
    rows = ledger.store_sales_forecast(spark, tables_dir).collect()
    assert len({(r.StoreID, r.day) for r in rows}) == len(rows) == 7 * len({r.StoreID for r in rows}) > 0
    assert all(r.forecast >= 0 and r.actual >= 0 and r.naive >= 0 for r in rows)
