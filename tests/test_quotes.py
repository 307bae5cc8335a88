"""Quote-response jobs: extraction, labelling and summaries."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidemark.operators.quotes import extract_quotes
from tidemark.operators.series import label_series, longest_runs
from tidemark.plans import quotes

CASES = [
    ("quote_extract", quotes.quote_extract, quotes.QUOTE_EXTRACT_SQL),
    ("quotes_to_ticks", quotes.quotes_to_ticks, quotes.QUOTES_TO_TICKS_SQL),
    ("previous_price", quotes.previous_price, quotes.PREVIOUS_PRICE_SQL),
    ("price_direction_initial_label", quotes.price_direction_initial_label, quotes.PRICE_DIRECTION_INITIAL_LABEL_SQL),
    ("asset_daily_summary", quotes.asset_daily_summary, quotes.ASSET_DAILY_SUMMARY_SQL),
    ("asset_hourly_ohlc", quotes.asset_hourly_ohlc, quotes.ASSET_HOURLY_OHLC_SQL),
    ("quote_failure_summary", quotes.quote_failure_summary, quotes.QUOTE_FAILURE_SUMMARY_SQL),
    ("quote_gap_report", quotes.quote_gap_report, quotes.QUOTE_GAP_REPORT_SQL),
    ("direction_streaks", quotes.direction_streaks, quotes.DIRECTION_STREAKS_SQL),
    ("late_landing_report", quotes.late_landing_report, quotes.LATE_LANDING_REPORT_SQL),
    ("collect_then_report", quotes.collect_then_report, quotes.COLLECT_THEN_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, duck, name, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


def _responses(spark, rows):
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    data = [
        (seq, "p-1", "coin", base + dt.timedelta(seconds=10 * seq), status, body, 50)
        for seq, status, body in rows
    ]
    return spark.createDataFrame(
        data,
        "seq long, collector string, asset string, fetched_at timestamp, status int, body string, elapsed_ms int",
    )


def test_failures_are_invisible_and_labels_compare_untruncated(spark):
    rows = [
        (1, 200, '{"coin":{"usd":100.2}}'),
        (2, 200, '{"coin":{"usd":100.9}}'),
        (3, 429, '{"coin":{"usd":500}}'),
        (4, 200, "<html>"),
        (5, 200, '{"coin":{"eur":93}}'),
        (6, None, None),
        (7, 200, '{"coin":{"usd":100.9}}'),
        (8, 200, '{"coin":{"usd":"99.5"}}'),
        (9, 200, '{"coin":{"usd":"NaN"}}'),
        (10, 200, '{"coin":{"usd":0}}'),
        (11, 200, '{"coin":{"usd":"n/a"}}'),
        (12, 200, '{"coin":{"usd":1.2'),
        (13, 200, '{"other":{"usd":1},"coin":{"usd":"1e2"}}'),
        (14, 200, '\n  { "coin" : { "usd" : 2.5e+00 } }\n'),
    ]
    df = _responses(spark, rows)
    df = df.unionByName(df.where("seq = 7"))  # seq 7 landed twice
    labelled = label_series(extract_quotes(df, distinct=False))
    got = {r.seq: (r.Behaviour, r.price) for r in labelled.collect()}
    assert got == {
        1: ("Same", 100.2),
        2: ("Up", 100.9),
        7: ("Same", 100.9),
        8: ("Down", 99.5),
        10: ("Down", 0.0),
        13: ("Up", 100.0),
        14: ("Down", 2.5),
    }


def test_labels_cross_bucket_boundaries(spark):
    # One reading per 25 minutes across several hours: most previous readings lie in an earlier hour.
    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    prices = [5, 5, 7, 6, 6, 9, 1, 1, 2, 8, 8, 3]
    data = [
        (i, "p", "coin", base + dt.timedelta(minutes=25 * i), 200, f'{{"coin":{{"usd":{p}}}}}', 1)
        for i, p in enumerate(prices)
    ]
    df = spark.createDataFrame(
        data, "seq long, collector string, asset string, fetched_at timestamp, status int, body string, elapsed_ms int"
    )
    got = [r.Behaviour for r in label_series(extract_quotes(df, distinct=False)).orderBy("seq").collect()]
    want = ["Same"]
    for a, b in zip(prices, prices[1:]):
        want.append("Same" if a == b else ("Up" if b > a else "Down"))
    assert got == want


def test_quantiles_are_within_rank_tolerance(spark, tables_dir):
    got = quotes.approx_window_price_quantiles(spark, tables_dir)
    readings = quotes.quote_extract(spark, tables_dir).withColumn(
        "hour_start", F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    )
    prices = readings.groupBy("asset", "hour_start").agg(F.sort_array(F.collect_list("price")).alias("ps"))
    joined = got.join(prices, ["asset", "hour_start"]).collect()
    assert joined
    for r in joined:
        ps = r.ps
        n = len(ps)
        assert r.readings == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            lo = ps.index(v) + 1
            hi = n - ps[::-1].index(v)
            assert lo - tol <= target <= hi + tol


def test_streaks_cross_hour_buckets(spark):
    # Made-up series of labels, one tick every 20 minutes so runs span several hours of one day.
    from tidemark.functions import hour_start

    labels = ["Same", "Up", "Up", "Up", "Up", "Up", "Down", "Up", "Down", "Down", "Down", "Down", "Up"]
    base = dt.datetime(2026, 3, 1, 0, 5, 0)
    rows = [("a", base + dt.timedelta(minutes=20 * i), i, lab) for i, lab in enumerate(labels)]
    df = spark.createDataFrame(rows, "asset string, fetched_at timestamp, seq long, Behaviour string")
    got = longest_runs(
        df.withColumn("day", F.to_date("fetched_at")),
        keys=["asset", "day"],
        order=["fetched_at", "seq"],
        label_col="Behaviour",
        labels=["Up", "Down"],
        out_names=["longest_up", "longest_down"],
        bucket=hour_start("fetched_at"),
    ).collect()
    assert [(r.longest_up, r.longest_down) for r in got] == [(5, 4)]


def test_streaks_match_brute_force_on_random_series(spark):
    import random

    from tidemark.functions import hour_start

    rng = random.Random(7)
    rows, want = [], {}
    for s in range(40):
        n = rng.randint(1, 60)
        labels = [rng.choice(["Up", "Down", "Same"]) for _ in range(n)]
        base = dt.datetime(2026, 3, 1, 0, 0, 0)
        times = sorted(rng.sample(range(0, 86_000, 7), n))
        rows += [(f"s{s}", base + dt.timedelta(seconds=t), i, lab) for i, (t, lab) in enumerate(zip(times, labels))]
        best = {}
        for lab in ("Up", "Down"):
            run = top = 0
            for x in labels:
                run = run + 1 if x == lab else 0
                top = max(top, run)
            best[lab] = top
        want[f"s{s}"] = (best["Up"], best["Down"])
    df = spark.createDataFrame(rows, "asset string, fetched_at timestamp, seq long, Behaviour string")
    got = longest_runs(
        df.withColumn("day", F.to_date("fetched_at")),
        keys=["asset", "day"],
        order=["fetched_at", "seq"],
        label_col="Behaviour",
        labels=["Up", "Down"],
        out_names=["longest_up", "longest_down"],
        bucket=hour_start("fetched_at"),
    ).collect()
    assert {r.asset: (r.longest_up, r.longest_down) for r in got} == want


def test_quotes_to_ticks_appends_json_ticks_per_asset(spark, tables_dir, scratch):
    import os

    folder = os.path.join(scratch, "ticks")
    first = quotes.quotes_to_ticks(spark, tables_dir, folder)
    assert sorted(os.listdir(folder))[0].startswith("asset=") or "_SUCCESS" in os.listdir(folder)
    n = first.count()
    quotes.quotes_to_ticks(spark, tables_dir, folder)
    stored = spark.read.schema("Timestamp string, Behaviour string, Price int, asset string").json(folder)
    assert stored.count() == 2 * n
    assert set(spark.read.json(folder).columns) == {"Timestamp", "Behaviour", "Price", "asset"}
