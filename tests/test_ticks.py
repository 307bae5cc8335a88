"""Tick-file jobs: parsing rules, windows and reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidemark.operators.ticks import parse_tick_lines, window_report, with_event_time
from tidemark.plans import ticks

CASES = [
    ("tick_json_scan", ticks.tick_json_scan, ticks.TICK_JSON_SCAN_SQL),
    ("event_time_parse", ticks.event_time_parse, ticks.EVENT_TIME_PARSE_SQL),
    ("price_window_report", ticks.price_window_report, ticks.PRICE_WINDOW_REPORT_SQL),
    ("price_window_report_pooled", ticks.price_window_report_pooled, ticks.PRICE_WINDOW_REPORT_POOLED_SQL),
    ("window_first_n", ticks.window_first_n, ticks.WINDOW_FIRST_N_SQL),
    ("window_average", ticks.window_average_report, ticks.WINDOW_AVERAGE_SQL),
    ("window_move_counts", ticks.window_move_counts, ticks.WINDOW_MOVE_COUNTS_SQL),
    ("window_sliding", ticks.window_sliding, ticks.WINDOW_SLIDING_SQL),
    ("window_half_hour_report", ticks.window_half_hour_report, ticks.WINDOW_HALF_HOUR_REPORT_SQL),
    ("window_hourly_report", ticks.window_hourly_report, ticks.WINDOW_HOURLY_REPORT_SQL),
    ("window_fractional_average", ticks.window_fractional_average, ticks.WINDOW_FRACTIONAL_AVERAGE_SQL),
    ("window_average_rounded", ticks.window_average_rounded, ticks.WINDOW_AVERAGE_ROUNDED_SQL),
    ("tick_file_quality", ticks.tick_file_quality, ticks.TICK_FILE_QUALITY_SQL),
    ("tick_label_audit", ticks.tick_label_audit, ticks.TICK_LABEL_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, duck, name, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, "a", r) for i, r in enumerate(rows)], "line_id long, asset string, line string"
    )


def test_line_shapes_and_field_rules(spark):
    rows = [
        "[",
        '  {"Timestamp": "2024-03-01 23:40:00", "Behaviour": "Same", "Price": 100},',
        '{"Timestamp":"2024-03-01 23:55:00","Behaviour":"Up","Price":101.5}',
        '{"Timestamp": "2024-03-01 23:56:00", "Behaviour": " Up", "Price": "105", "Currency": "usd"}',
        '{"Timestamp": "2024-03-01 23:57:00", "Price": 3000000000}',
        '{"Timestamp": "2024-03',
        "",
        "]",
    ]
    got = {r.line_id: r for r in parse_tick_lines(_lines(spark, rows)).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert (got[1].Behaviour, got[1].Price) == ("Same", 100)
    assert (got[2].Behaviour, got[2].Price) == ("Up", None)
    assert (got[3].Behaviour, got[3].Price) == (" Up", None)
    assert (got[4].Behaviour, got[4].Price) == (None, None)


def test_event_time_rejects_other_layouts(spark):
    texts = [
        "2026-03-01 10:20:30",
        "2026-03-01T10:20:30",
        "2026-03-01 10:20:30Z",
        "2026-03-01 10:20",
        "2026-3-01 10:20:30",
        "2026-02-30 10:00:00",
        "2026-03-01 25:00:00",
        "2026-03-01 10:00:60",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "Timestamp string")
    got = [r.event_time for r in with_event_time(df).collect()]
    assert got[0] == dt.datetime(2026, 3, 1, 10, 20, 30)
    assert got[1:] == [None] * (len(texts) - 1)


def test_report_windows_are_half_open_and_labels_repeat(spark):
    # Hand-made ticks around window bounds and midnight.
    rows = [
        ("2024-03-01 23:40:00", "Same", 100),
        ("2024-03-01 23:49:59", "Up", 103),
        ("2024-03-01 23:50:00", "Down", 101),
        ("2024-03-01 23:55:00", "Up", None),
        ("2024-03-01 23:56:00", "up", 105),
        ("2024-03-02 23:41:00", "Down", 90),
        ("yesterday", "Up", 999),
    ]
    df = spark.createDataFrame(rows, "Timestamp string, Behaviour string, Price int")
    df = df.withColumn("asset", F.lit("a"))
    got = [
        (r.StartTime, r.EndTime, r.Average_price, r.Ups, r.Downs)
        for r in window_report(with_event_time(df)).orderBy("window_start").collect()
    ]
    assert got == [("23:40", "23:50", 101.5, 1, 0), ("23:50", "00:00", 103.0, 1, 1), ("23:40", "23:50", 90.0, 0, 1)]


def test_report_is_ordered_by_window_start(spark, tables_dir):
    rows = ticks.price_window_report(spark, tables_dir).collect()
    keys = [(r.window_start, r.asset) for r in rows]
    assert keys == sorted(keys)


def test_pooled_report_rows_come_in_window_order(spark, tables_dir):
    first = ticks.window_first_n(spark, tables_dir).collect()
    starts = [r.window_start for r in first]
    assert len(first) == 20 and starts == sorted(starts)
    pooled = ticks.price_window_report_pooled(spark, tables_dir).collect()
    assert [tuple(r) for r in pooled[:20]] == [tuple(r)[1:] for r in first]


def test_trailing_junk_is_not_an_object(spark):
    rows = ['{"Timestamp": "2024-03-01 23:40:00", "Behaviour": "Up", "Price": 1} junk', '{"Price": 2}']
    got = [r.line_id for r in parse_tick_lines(_lines(spark, rows)).collect()]
    assert got == [1]
