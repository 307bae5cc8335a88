"""Next-direction model: held-out accuracy on series with and without signal."""

from __future__ import annotations

import datetime as dt

from tidemark.plans.model import series_features, train_and_score


def _series(spark, prices, labels, asset="a"):
    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    rows = [(asset, base + dt.timedelta(seconds=10 * i), i, float(p), lab) for i, (p, lab) in enumerate(zip(prices, labels))]
    df = spark.createDataFrame(rows, "asset string, event_time timestamp, seq long, price double, Behaviour string")
    return df


def test_learns_an_alternating_series(spark):
    # A made-up series whose direction alternates: the next label follows from the current one.
    n = 600
    prices = [10 + (i % 2) for i in range(n)]
    labels = ["Same"] + ["Up" if i % 2 else "Down" for i in range(1, n)]
    rows = series_features(_series(spark, prices, labels), "asset", ["event_time", "seq"])
    summary = {r.asset: r for r in train_and_score(rows).collect()}
    overall = summary[None]
    assert overall.test_rows > 100
    assert overall.accuracy > 0.95
    assert overall.majority_baseline < 0.6


def test_features_only_look_back(spark):
    prices = [1, 2, 4, 8, 16]
    labels = ["Same", "Up", "Up", "Up", "Up"]
    rows = series_features(_series(spark, prices, labels), "asset", ["event_time", "seq"]).orderBy("event_time").collect()
    assert len(rows) == 4
    assert rows[0].change_1 == 0.0 and rows[1].change_1 == 1.0 and rows[2].change_2 == 1.0
    assert [r.target for r in rows] == [0.0, 0.0, 0.0, 0.0]
    assert [r.last_label for r in rows] == ["Same", "Up", "Up", "Up"]
