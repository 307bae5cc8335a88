"""Topic messages carrying invoices as JSON: decoding, reasons for dropping, retries.

A message decodes when its value is non-null, valid UTF-8 and a JSON object.
The object is then read with the declared invoice schema in one
``from_json``: unknown fields are ignored, absent fields are null, and a
field whose value does not fit its type becomes null while the rest
survive.  Anything else (null, empty, junk text, invalid bytes) decodes to
nothing and never fails the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import is_json_object
from tidemark.operators.common import evaluate_once
from tidemark.schemas import INVOICE_SCHEMA

#: Quoted ``NaN`` and ``Infinity`` are text, not numbers.
NUMBER_OPTIONS = {"allowNonNumericNumbers": "false"}

REASON_NULL_VALUE = "null_value"
REASON_EMPTY_VALUE = "empty_value"
REASON_NOT_JSON = "not_json"
REASON_NO_ITEMS = "no_items"


def payload_text(value: str = "value") -> Column:
    """Message bytes as text; the cast does not validate, so check with ``decodable``."""
    return F.col(value).cast("string")


def decodable(value: str = "value") -> Column:
    """True when the value is non-null valid UTF-8 text holding a JSON object."""
    text = payload_text(value)
    return F.coalesce(F.col(value).isNotNull() & F.is_valid_utf8(text) & is_json_object(text), F.lit(False))


def decode(value: str = "value", schema: T.StructType = INVOICE_SCHEMA) -> Column:
    """The decoded document, null when the value does not decode."""
    return F.when(decodable(value), F.from_json(payload_text(value), schema, NUMBER_OPTIONS))


def with_document(messages: DataFrame, value: str = "value", schema: T.StructType = INVOICE_SCHEMA) -> DataFrame:
    """Add ``ok`` and ``doc``; the payload is parsed once, whatever filters follow."""
    with_ok = evaluate_once(messages, {"ok": decodable(value)})
    return evaluate_once(with_ok, {"doc": F.when(F.col("ok"), F.from_json(payload_text(value), schema, NUMBER_OPTIONS))})


def item_list_size(doc: str = "doc") -> Column:
    """Elements of the decoded item list, null when the list is null or absent."""
    items = F.col(doc).getField("InvoiceLineItems")
    return F.when(items.isNotNull(), F.size(items)).cast("int")


def drop_reason(value: str = "value", doc: str = "doc") -> Column:
    """Why a message yields no line items; null when it yields some."""
    v = F.col(value)
    items = F.col(doc).getField("InvoiceLineItems")
    return (
        F.when(v.isNull(), F.lit(REASON_NULL_VALUE))
        .when(F.length(v) == 0, F.lit(REASON_EMPTY_VALUE))
        .when(~F.col("ok"), F.lit(REASON_NOT_JSON))
        .when(items.isNull() | (F.size(items) == 0), F.lit(REASON_NO_ITEMS))
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads delivered two or more times, with the first (partition, offset) and copies.

    Payloads are told apart by their SHA-256 digest, and the invoice number
    is read before grouping, so no payload is sorted or shuffled.  The
    aggregate is partial: one retried many times is reduced before the shuffle.
    """
    present = messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    number = F.when(decodable("value"), F.from_json(payload_text("value"), "InvoiceNumber string"))
    narrow = present.select(
        F.sha2("value", 256).alias("digest"), "partition", "offset", number.getField("InvoiceNumber").alias("InvoiceNumber")
    )
    grouped = narrow.groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("partition", "offset", "InvoiceNumber")).alias("_first")
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("_first.InvoiceNumber").alias("InvoiceNumber"),
        "copies",
    )
