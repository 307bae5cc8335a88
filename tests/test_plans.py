"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from tidemark.plans import messages, quotes, ticks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_are_shuffled_by_key_and_time_bucket(spark, tables_dir):
    plan = _plan(quotes.price_direction_initial_label(spark, tables_dir))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # The series rows are shuffled by asset and time bucket, so a hot asset spreads over its hours;
    # a shuffle by asset alone only carries the small table of per-bucket last rows.
    assert any(s.startswith("asset") and "_bucket" in s for s in shuffles)


@pytest.mark.parametrize(
    "job,partial",
    [
        (messages.message_duplicates, "partial_count"),
        (ticks.price_window_report, "partial_avg"),
    ],
)
def test_hot_keys_are_reduced_before_the_shuffle(spark, tables_dir, job, partial):
    assert partial in _plan(job(spark, tables_dir))


@pytest.mark.parametrize(
    "job",
    [ticks.price_window_report, quotes.quote_extract, messages.message_decode],
)
def test_batch_plans_run_no_python(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    assert "Python" not in plan and "InPandas" not in plan
