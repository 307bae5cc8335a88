"""Jobs over invoice messages of a topic (the ``invoice_messages`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.messages import (
    drop_reason,
    duplicate_payloads,
    item_list_size,
    with_document,
)
from tidemark.operators.nested import flatten_invoices
from tidemark.schemas import FLAT_INVOICE_SCHEMA, INVOICE_SCHEMA
from tidemark.sources.json_files import infer_json_schema
from tidemark.workspace import new_run_dir, read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's messages, spread over the task slots before their payloads are parsed."""
    return read_table(spark, tables_dir, "invoice_messages")


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message decoded against the declared invoice schema."""
    docs = with_document(_messages(spark, tables_dir).select("partition", "offset", "value"))
    return docs.select(
        "partition",
        "offset",
        "ok",
        F.col("doc.InvoiceNumber").alias("InvoiceNumber"),
        F.col("doc.CreatedTime").alias("CreatedTime"),
        F.col("doc.StoreID").alias("StoreID"),
        item_list_size().alias("items"),
    )


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Line-item rows of decoded messages; malformed messages give none."""
    return flatten_invoices(with_document(messages.select("value")), record_col="doc")


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages yielding no line items, with the reason."""
    docs = with_document(messages.select("partition", "offset", "key", "value"))
    flagged = docs.select(
        "partition", "offset", F.col("key").cast("string").alias("key"), drop_reason().alias("reason")
    )
    return flagged.where(F.col("reason").isNotNull())


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages, written to a table of their own and read back."""
    path = new_run_dir(spark, "message_quarantine")
    quarantined_messages(_messages(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def message_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once, as producer retries do."""
    return duplicate_payloads(_messages(spark, tables_dir))


def invoice_messages_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message in the topic flattened once, written as JSON to its own folder and read back."""
    path = new_run_dir(spark, "invoice_messages_backfill")
    flatten_messages(_messages(spark, tables_dir)).write.json(path)
    return spark.read.schema(FLAT_INVOICE_SCHEMA).json(path)


def message_schema_inference(spark: SparkSession, tables_dir: str, sampling_ratio: float = 1.0) -> DataFrame:
    """The nested schema inferred from the decodable payloads, one row per field path.

    Inference is Spark's own distributed JSON schema inference over the
    payload texts; each inferred leaf is listed with its type and the type
    the declared invoice schema gives it.
    """
    docs = with_document(_messages(spark, tables_dir).select("value"))
    texts = docs.where("ok").select(F.col("value").cast("string").alias("value"))
    inferred = infer_json_schema(texts, sampling_ratio=sampling_ratio)
    declared = dict(schema_paths(INVOICE_SCHEMA))
    rows = [(path, dtype, declared.get(path)) for path, dtype in schema_paths(inferred)]
    out = T.StructType(
        [
            T.StructField("field_path", T.StringType()),
            T.StructField("inferred_type", T.StringType()),
            T.StructField("declared_type", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, out)


def schema_paths(schema: T.DataType, prefix: str = "") -> list[tuple[str, str]]:
    """Leaf paths of a schema with their simple type names; array elements are marked ``[]``."""
    if isinstance(schema, T.StructType):
        out: list[tuple[str, str]] = []
        for f in schema.fields:
            out.extend(schema_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name))
        return out
    if isinstance(schema, T.ArrayType):
        return schema_paths(schema.elementType, prefix + "[]")
    return [(prefix, schema.simpleString())]


# DuckDB: messages decoded with explicit JSON type checks per field.
DECODED_CTE_SQL = r"""
m AS (SELECT *, TRY(decode(value)) AS t FROM invoice_messages),
d AS (
    SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS ok FROM m
),
docs AS (
    SELECT partition, "offset", key, value, ok,
           CASE WHEN ok THEN json_extract_string(t, '$.InvoiceNumber') END AS InvoiceNumber,
           CASE WHEN ok AND json_type(t, '$.CreatedTime') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(t, '$.CreatedTime') AS BIGINT) END AS CreatedTime,
           CASE WHEN ok THEN json_extract_string(t, '$.StoreID') END AS StoreID,
           CASE WHEN ok THEN json_extract_string(t, '$.PosID') END AS PosID,
           CASE WHEN ok THEN json_extract_string(t, '$.CustomerType') END AS CustomerType,
           CASE WHEN ok THEN json_extract_string(t, '$.PaymentMethod') END AS PaymentMethod,
           CASE WHEN ok THEN json_extract_string(t, '$.DeliveryType') END AS DeliveryType,
           CASE WHEN ok THEN json_extract_string(t, '$.DeliveryAddress.City') END AS City,
           CASE WHEN ok THEN json_extract_string(t, '$.DeliveryAddress.State') END AS State,
           CASE WHEN ok THEN json_extract_string(t, '$.DeliveryAddress.PinCode') END AS PinCode,
           CASE WHEN ok AND json_type(t, '$.InvoiceLineItems') = 'ARRAY'
                THEN json_extract(t, '$.InvoiceLineItems[*]') END AS items
    FROM d
)
"""

MESSAGE_DECODE_SQL = f"""
WITH {DECODED_CTE_SQL}
SELECT partition, "offset", ok, InvoiceNumber, CreatedTime, StoreID, len(items)::INTEGER AS items FROM docs
"""

MESSAGE_QUARANTINE_SQL = f"""
WITH {DECODED_CTE_SQL}
SELECT partition, "offset", TRY(decode(key)) AS key,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN octet_length(value) = 0 THEN 'empty_value'
            WHEN NOT ok THEN 'not_json'
            ELSE 'no_items' END AS reason
FROM docs WHERE value IS NULL OR NOT ok OR items IS NULL OR len(items) = 0
"""

MESSAGE_DUPLICATES_SQL = f"""
WITH {DECODED_CTE_SQL},
g AS (SELECT value, count(*) AS copies, arg_min(partition, (partition, "offset")) AS first_partition,
             arg_min("offset", (partition, "offset")) AS first_offset FROM docs
      WHERE value IS NOT NULL AND octet_length(value) > 0 GROUP BY value HAVING count(*) >= 2)
SELECT first_partition, first_offset,
       (SELECT any_value(d.InvoiceNumber) FROM docs d WHERE d.value = g.value) AS InvoiceNumber, copies
FROM g
"""

INVOICE_MESSAGES_BACKFILL_SQL = f"""
WITH {DECODED_CTE_SQL},
e AS (SELECT docs.*, unnest(items) AS it FROM docs WHERE items IS NOT NULL)
SELECT InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod, DeliveryType, City, State, PinCode,
       json_extract_string(it, '$.ItemCode') AS ItemCode,
       json_extract_string(it, '$.ItemDescription') AS ItemDescription,
       CASE WHEN json_type(it, '$.ItemPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(it, '$.ItemPrice') AS DOUBLE) END AS ItemPrice,
       CASE WHEN json_type(it, '$.ItemQty') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(it, '$.ItemQty') AS INTEGER) END AS ItemQty,
       CASE WHEN json_type(it, '$.TotalValue') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(it, '$.TotalValue') AS DOUBLE) END AS TotalValue
FROM e
"""
