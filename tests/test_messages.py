"""Topic-message jobs: decoding, quarantine, retries and backfill."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tidemark.operators.messages import with_document
from tidemark.plans import messages
from tidemark.plans.messages import flatten_messages, quarantined_messages

CASES = [
    ("message_decode", messages.message_decode, messages.MESSAGE_DECODE_SQL),
    ("message_quarantine", messages.message_quarantine, messages.MESSAGE_QUARANTINE_SQL),
    ("message_duplicates", messages.message_duplicates, messages.MESSAGE_DUPLICATES_SQL),
    ("invoice_messages_backfill", messages.invoice_messages_backfill, messages.INVOICE_MESSAGES_BACKFILL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, duck, name, job, sql):
    assert_same_rows(job(spark, tables_dir), duck, sql)


def _envelopes(spark, values):
    rows = [(None if v is None else b"k", v, "pos-invoices", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows,
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )


def test_malformed_messages_vanish_without_error(spark):
    good = b'{"InvoiceNumber":"A","Unknown":1,"InvoiceLineItems":[{"ItemCode":"x","ItemQty":1.5,"TotalValue":2.0}]}'
    values = [
        good,
        good,  # the same message at a second offset
        b"not json at all",
        b"\xc3\x28\xff",  # invalid UTF-8 bytes
        b"",
        None,
        b'{"InvoiceNumber":"B"}',
        b'{"InvoiceNumber":"C","InvoiceLineItems":[]}',
        b'{"InvoiceNumber":"D","InvoiceLineItems":[null]}',
    ]
    env = _envelopes(spark, values)
    rows = flatten_messages(env).collect()
    assert sorted((r.InvoiceNumber, r.ItemCode, r.ItemQty, r.TotalValue) for r in rows) == [
        ("A", "x", None, 2.0),
        ("A", "x", None, 2.0),
        ("D", None, None, None),
    ]
    reasons = {r.offset: r.reason for r in quarantined_messages(env).collect()}
    assert reasons == {2: "not_json", 3: "not_json", 4: "empty_value", 5: "null_value", 6: "no_items", 7: "no_items"}
    ok = {r.offset: r.ok for r in with_document(env).collect()}
    assert [ok[i] for i in range(9)] == [True, True, False, False, False, False, True, True, True]


def test_one_parse_per_payload(spark, tables_dir):
    df = flatten_messages(spark.read.parquet(f"{tables_dir}/invoice_messages.parquet"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("from_json(") == 1
    assert "Exchange" not in text


def test_schema_inference_lists_fields(spark, tables_dir):
    rows = {r.field_path: (r.inferred_type, r.declared_type) for r in messages.message_schema_inference(spark, tables_dir).collect()}
    assert rows["InvoiceNumber"] == ("string", "string")
    assert rows["CreatedTime"] == ("bigint", "bigint")
    assert rows["InvoiceLineItems[].ItemQty"][1] == "int"


def test_quoted_nan_and_infinity_are_no_numbers(spark):
    # A message made up for the test.
    text = '{"InvoiceNumber":"1","TotalAmount":"Infinity","CGST":1.5,"InvoiceLineItems":[{"ItemPrice":"NaN","TotalValue":"-Infinity","ItemQty":2}]}'
    doc = with_document(_envelopes(spark, [text.encode()])).select("doc.*").first()
    assert doc.TotalAmount is None and doc.CGST == 1.5
    assert tuple(doc.InvoiceLineItems[0]) == (None, None, None, 2, None)
