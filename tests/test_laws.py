"""Laws the jobs' results must obey, checked on the test tables, and tokenizer properties."""

from __future__ import annotations
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidemark.plans import quotes, ticks


def test_label_counts_add_up(spark, tables_dir):
    bad = ticks.window_move_counts(spark, tables_dir).where("ups + downs + sames + others <> ticks").count()
    assert bad == 0


def test_line_kinds_add_up(spark, tables_dir):
    quality = ticks.tick_file_quality(spark, tables_dir)
    scanned = ticks.tick_json_scan(spark, tables_dir).count()
    totals = quality.agg(F.sum("lines"), F.sum(F.col("blank") + F.col("bracket") + F.col("not_json"))).first()
    assert totals[0] - totals[1] == scanned


def test_poll_kinds_add_up(spark, tables_dir):
    bad = quotes.quote_failure_summary(spark, tables_dir).where(
        "ok + connection_failed + http_error + bad_body <> polls"
    ).count()
    assert bad == 0


def test_labels_do_not_depend_on_partitioning(spark, tables_dir):
    a = {r.seq: r.Behaviour for r in quotes.price_direction_initial_label(spark, tables_dir).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.seq: r.Behaviour for r in quotes.price_direction_initial_label(spark, tables_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


line_text = st.text(alphabet=st.sampled_from(list("ab ,\t éé\n")), max_size=30)
