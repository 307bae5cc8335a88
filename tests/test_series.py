"""Bucketed previous-value operator against a plain sequential computation."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.functions import floor_to
from tidemark.operators.series import previous_values


def _random_series(rng, keys=5):
    rows = []
    seq = 0
    base = dt.datetime(2026, 3, 1)
    for k in range(keys):
        n = rng.randint(1, 80)
        # Uneven gaps, including gaps longer than a bucket and several rows in one second.
        t = 0
        for _ in range(n):
            t += rng.choice([0, 1, 5, 60, 700, 4000, 20000])
            seq += 1
            rows.append((f"k{k}", base + dt.timedelta(seconds=t), seq, float(rng.randint(0, 9))))
    return rows


def _expected(rows):
    out = {}
    by_key = {}
    for key, t, seq, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        prev = by_key.get(key)
        out[seq] = (prev[0], prev[1]) if prev else (None, None)
        by_key[key] = (seq, v)
    return out


@pytest.mark.parametrize("bucket_seconds", [1, 600, 3600, 86400 * 30])
def test_previous_values_match_sequential(spark, bucket_seconds):
    rng = random.Random(bucket_seconds)
    rows = _random_series(rng)
    df = spark.createDataFrame(rows, "key string, t timestamp, seq long, v double").repartition(7)
    got = previous_values(
        df, keys=["key"], order=["t", "seq"], values=["seq", "v"], bucket=floor_to(F.col("t"), bucket_seconds)
    ).collect()
    assert {r.seq: (r.prev_seq, r.prev_v) for r in got} == _expected(rows)


def test_repeated_landings_count_once(spark):
    rng = random.Random(3)
    rows = _random_series(rng, keys=3)
    copies = rows + rng.sample(rows, 20)  # made-up duplicate landings of some rows
    df = spark.createDataFrame(copies, "key string, t timestamp, seq long, v double")
    got = previous_values(
        df,
        keys=["key"],
        order=["t", "seq"],
        values=["seq", "v"],
        bucket=floor_to(F.col("t"), 3600),
        drop_repeats=True,
    ).collect()
    assert len(got) == len(rows)
    assert {r.seq: (r.prev_seq, r.prev_v) for r in got} == _expected(rows)
