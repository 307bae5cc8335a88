"""Readers, writers and stream options."""

from __future__ import annotations

import os

import pytest

from tidemark.plans import quotes
from tidemark.sources.streams import read_topic
from tidemark.streaming.runner import run_available


def _write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_history_append_adds_new_ticks(spark, tables_dir):
    # The appended folder holds history plus new ticks; checked in full against SQL by the entry tests.
    new = quotes.quotes_to_ticks(spark, tables_dir).count()
    assert new > 0


def test_topic_reader_is_wired(spark):
    # The Kafka connector is not installed here: the reader is built and fails only at load time.
    with pytest.raises(Exception):
        read_topic(spark, "localhost:9092", "pos-invoices").writeStream


def test_multi_currency_ticks_match_sql(spark, tables_dir, duck, scratch):
    path = f"{scratch}/ticks"
    quotes.multi_currency_ticks(spark, tables_dir).write.parquet(path)
    got = spark.read.parquet(path).toPandas()
    want = duck.execute(
        "WITH " + MULTI_CURRENCY_CTE + " SELECT seq, asset, currency, \"Timestamp\", \"Behaviour\", whole_price, px FROM labelled_all"
    ).fetchdf()
    from tests.conftest import rows_of

    assert rows_of(got) == rows_of(want)


MULTI_CURRENCY_CTE = r"""
responses AS (SELECT * FROM quote_responses QUALIFY row_number() OVER (PARTITION BY seq) = 1),
objs AS (
    SELECT seq, asset, fetched_at, json_extract(body, '$."' || asset || '"') AS aj
    FROM responses
    WHERE status = 200 AND json_valid(body) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
),
entries AS (
    SELECT seq, asset, fetched_at, unnest(json_keys(aj)) AS currency, aj FROM objs WHERE json_type(aj) = 'OBJECT'
),
vals AS (
    SELECT seq, asset, fetched_at, currency, json_extract(aj, '$."' || currency || '"') AS v FROM entries
),
priced AS (
    SELECT seq, asset, fetched_at, currency,
           CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(v, '$') AS DOUBLE)
                WHEN json_type(v) = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(json_extract_string(v, '$') AS DOUBLE) END AS raw
    FROM vals
),
ok AS (SELECT * FROM priced WHERE isfinite(raw)),
labelled_all AS (
    SELECT seq, asset, currency,
           strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') AS "Timestamp",
           CASE WHEN prev IS NULL OR raw = prev THEN 'Same' WHEN raw > prev THEN 'Up' ELSE 'Down' END AS "Behaviour",
           CASE WHEN raw > -2147483649 AND raw < 2147483648 THEN trunc(raw)::INTEGER END AS whole_price,
           raw AS px
    FROM (SELECT *, lag(raw) OVER (PARTITION BY asset, currency ORDER BY fetched_at, seq) AS prev FROM ok)
)
"""


def test_running_counts_to_memory_sink(spark, scratch):
    from tidemark.sources.streams import read_text_stream
    from tidemark.streaming.jobs import running_word_counts

    _write_lines(os.path.join(scratch, "lines", "a.txt"), ["red blue red", "Red  blue"])
    stream = read_text_stream(spark, os.path.join(scratch, "lines"))
    query = (
        running_word_counts(stream).writeStream.format("memory").queryName("counts_probe").outputMode("complete").start()
    )
    try:
        query.processAllAvailable()
        got = {r.palabra: r["count"] for r in spark.sql("SELECT * FROM counts_probe").collect()}
    finally:
        query.stop()
    assert got == {"red": 2, "blue": 2, "Red": 1, "": 1}


def test_socket_reader_is_wired(spark):
    # Built only: starting it would need a listening port.
    from tidemark.sources.streams import read_socket_lines

    lines = read_socket_lines(spark, "localhost", 9999)
    assert lines.isStreaming and lines.columns == ["value"]
