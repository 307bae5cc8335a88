"""Tick archive, check against quotes and label corrections, against SQL and hand-written rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidemark.operators.asof import with_latest_event
from tidemark.plans import tick_store

CASES = [
    ("tick_quote_crosscheck", tick_store.tick_quote_crosscheck, tick_store.TICK_QUOTE_CROSSCHECK_SQL),
    ("tick_archive", tick_store.tick_archive, tick_store.TICK_ARCHIVE_SQL),
    ("late_quote_corrections", tick_store.late_quote_corrections, tick_store.LATE_QUOTE_CORRECTIONS_SQL),
]
DAY = dt.datetime(2026, 3, 1)
LINES = "line_id long, asset string, file_name string, line_no int, line string"
RESPONSES = "seq long, asset string, fetched_at timestamp, status int, body string"


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, duck, name, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


def _tick(seconds, price, label="Same"):
    return json.dumps({"Timestamp": str(DAY + dt.timedelta(seconds=seconds)), "Behaviour": label, "Price": price})


def test_ticks_beside_the_latest_quote(spark, scratch):
    texts = [("coin", _tick(59, 1)), ("coin", _tick(60, 10)), ("coin", _tick(60, 10)), ("coin", _tick(7300, 12)), ("Coin", _tick(60, 5)), ("coin", _tick(70, None))]
    rows = [(i, asset, "f", i, text) for i, (asset, text) in enumerate(texts)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{scratch}/tick_lines.parquet")
    quote = lambda seq, seconds, price, status=200: (seq, "coin", DAY + dt.timedelta(seconds=seconds), status, json.dumps({"coin": {"usd": price}}))
    quotes = [quote(4, 60.2, 9.5), quote(3, 60.9, 10.5), quote(2, 60.9, 10.25), quote(1, 61, 99), quote(5, 100, 11.5), quote(5, 100, 11.5), quote(6, 200, 1, 500)]
    spark.createDataFrame(quotes, RESPONSES).write.parquet(f"{scratch}/quote_responses.parquet")
    got = tick_store.tick_quote_crosscheck(spark, scratch).select("line_id", "Price", "quote_seq", "quote_price", "age_seconds", "difference")
    assert sorted(map(tuple, got.collect())) == [
        (0, 1, None, None, None, None), (1, 10, 3, 10.5, 0, -0.5), (2, 10, 3, 10.5, 0, -0.5), (3, 12, 5, 11.5, 7200, 0.5), (4, 5, None, None, None, None),
    ]


def test_latest_event_equals_a_plain_search(spark):
    rng = random.Random(1)
    at = lambda: DAY + dt.timedelta(seconds=rng.randrange(1500))
    rows = [(i, rng.choice("ab"), at()) for i in range(300)]
    events = [(i, rng.choice("ab"), at()) for i in range(60)]
    found = with_latest_event(
        spark.createDataFrame(rows, "id long, key string, t timestamp"), spark.createDataFrame(events, "n long, key string, t timestamp"),
        keys=["key"], row_time="t", event_time="t", order=["n"], values=["n"],
    )
    want = {i: max(((when, n) for n, k, when in events if k == key and when <= t), default=(None, None))[1] for i, key, t in rows}
    assert {r.id: r.n for r in found.collect()} == want


def test_archive_accounts_for_every_line(spark, scratch):
    # Lines made up for the test.
    texts = [
        "[", _tick(1, 5, "Up") + ",", _tick(1, 5, "Up"), _tick(1, 6, "Up"), _tick(90_000, 7, "Down"), " ", "]", "torn {", _tick(1, None), _tick(1, 5, "up"),
        '{"Timestamp":"soon","Behaviour":"Up","Price":1}',
    ]
    rows = [(i, "007", "f", i, text) for i, text in enumerate(texts)] + [(50, "007", "g", 0, texts[1])]
    counts = tick_store.archive_ticks(spark.createDataFrame(rows, LINES), f"{scratch}/archive", f"{scratch}/refused")
    assert counts == {"kept": 4, "repeats": 1, "quarantined": 4, "blank": 1, "brackets": 2}
    kept = tick_store.read_archive(spark, f"{scratch}/archive").select("line_id", "asset", F.dayofmonth("day"), "Price")
    assert sorted(map(tuple, kept.collect())) == [(1, "007", 1, 5), (3, "007", 1, 6), (4, "007", 2, 7), (50, "007", 1, 5)]
    refused = spark.read.parquet(f"{scratch}/refused").select("line_id", "reason").collect()
    assert dict(map(tuple, refused)) == {7: "not_json", 8: "no_price", 9: "other_label", 10: "bad_time"}


def test_only_listed_labels_are_corrected(spark, scratch):
    usd = lambda price: json.dumps({"coin": {"usd": price}})
    polls = [(1, 0, 10), (2, 20, 12), (3, 10, 14), (4, 30, 13), (4, 30, 13)]  # seq 3 landed late
    rows = [(seq, "coin", DAY + dt.timedelta(seconds=s), 200, usd(p)) for seq, s, p in polls]
    spark.createDataFrame(rows, RESPONSES).write.parquet(f"{scratch}/quote_responses.parquet")
    got = tick_store.late_quote_corrections(spark, scratch, corrected=f"{scratch}/ticks").collect()
    assert sorted((r.seq, r.streamed, r.settled) for r in got) == [(2, "Up", "Down"), (4, "Down", "Up")]
    corrected = spark.read.parquet(f"{scratch}/ticks").select("seq", "Behaviour", "Price").collect()
    assert sorted(map(tuple, corrected)) == [(1, "Same", 10), (2, "Down", 12), (3, "Up", 14), (4, "Up", 13)]
