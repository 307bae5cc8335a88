"""Jobs over all assets, against SQL and hand-written rows."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidemark.plans import markets

CASES = [
    ("asset_return_correlation", markets.asset_return_correlation, markets.ASSET_RETURN_CORRELATION_SQL),
    ("asset_drawdowns", markets.asset_drawdowns, markets.ASSET_DRAWDOWNS_SQL),
    ("market_index", markets.market_index, markets.MARKET_INDEX_SQL),
]
DAY = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, duck, name, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


def _quotes(spark, folder, series):
    """Write one price per minute given, for each asset."""
    polls = sorted((minute, asset, price) for asset, prices in series.items() for minute, price in prices.items())
    rows = [(i, a, DAY + dt.timedelta(minutes=m), 200, json.dumps({a: {"usd": p}})) for i, (m, a, p) in enumerate(polls)]
    spark.createDataFrame(rows, "seq long, asset string, fetched_at timestamp, status int, body string").write.parquet(f"{folder}/quote_responses.parquet")


def test_correlation_over_shared_hours_only(spark, scratch):
    _quotes(spark, scratch, {
        "a": {0: 10, 60: 20, 120: 20, 180: 30, 300: 5}, "b": {0: 1, 59: 2, 60: 4, 120: 4, 180: 6}, "c": {0: 4, 60: 4, 120: 4, 180: 4},
        "d": {0: 1, 60: 2, 180: 3}, "e": {0: 8, 60: 4, 120: 4, 180: 2}, "f": {0: 0, 60: 1, 120: 2},
    })
    got = {(r.asset_a, r.asset_b): (r.hours, r.correlation) for r in markets.asset_return_correlation(spark, scratch).collect()}
    assert set(got) == {(x, y) for x in "abce" for y in "abce" if x < y}
    assert got["a", "b"] == (3, pytest.approx(1.0)) and got["a", "c"] == (3, None)
    assert got["a", "e"] == (3, pytest.approx(-math.sqrt(3) / 2))


def test_index_moves_with_the_mean_change(spark, scratch):
    _quotes(spark, scratch, {"a": {1: 10, 9: 20, 25: 40, 61: 40}, "b": {12: 5, 29: 5}, "c": {33: 0, 34: 7}})
    got = markets.market_index(spark, scratch).select(F.minute("window_start"), "assets", "updated", F.round("index_value", 6)).collect()
    root = round(100 * math.sqrt(2), 6)
    assert [tuple(r) for r in got] == [(0, 1, 1, 100.0), (10, 2, 1, 100.0), (20, 2, 2, root), (30, 3, 1, root), (40, 3, 0, root), (50, 3, 0, root), (0, 3, 1, root)]


def test_deepest_fall(spark, scratch):
    _quotes(spark, scratch, {"a": {0: 10, 70: 10, 80: 8, 90: 5, 100: 5, 200: 9, 300: 10, 310: 12, 320: 7}, "b": {0: 1, 9: 1, 99: 2}, "c": {1: 4, 2: 0, 3: 1}})
    minutes = lambda c: ((F.unix_seconds(c) - int(DAY.replace(tzinfo=dt.timezone.utc).timestamp())) / 60).cast("int")
    got = markets.asset_drawdowns(spark, scratch).select("asset", "drawdown", minutes("peak_at"), "peak_price", minutes("trough_at"), "trough_price", minutes("recovered_at"))
    assert sorted(map(tuple, got.collect())) == [("a", 0.5, 70, 10.0, 90, 5.0, 300), ("b", 0.0, None, None, None, None, None), ("c", 0.75, 1, 4.0, 3, 1.0, None)]
