"""Invoice records: current versions, consistency flags and quarantine reasons.

An invoice number may land several times (re-sent, identical or corrected).
The current version is the record that landed last, by (file_time,
source_file, source_line).  It is found with one grouped ``max`` over a
struct whose first fields are that landing order: the aggregate is partial,
so re-sent hot invoices are reduced before the shuffle, and the carried
fields come along without a join back to the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANDING_ORDER = ("file_time", "source_file", "source_line")

REASON_ITEMS_NULL = "items_null"
REASON_ITEMS_EMPTY = "items_empty"
REASON_NULL_ITEM = "null_item"

TOLERANCE = 0.005


def item_count(items: str = "InvoiceLineItems") -> Column:
    """Number of list elements, 0 for a null list."""
    return F.when(F.col(items).isNull(), F.lit(0)).otherwise(F.size(F.col(items))).cast("int")


def latest_versions(
    invoices: DataFrame, carry: Sequence[str], key: str = "InvoiceNumber", versions: str = "versions"
) -> DataFrame:
    """One row per invoice number: the carried fields of its last-landed record and its record count."""
    order = [c for c in LANDING_ORDER]
    rest = [c for c in carry if c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    grouped = invoices.groupBy(key).agg(latest, F.count(F.lit(1)).alias(versions))
    return grouped.select(key, *[F.col(f"_latest.{c}").alias(c) for c in order + rest], versions)


def combine_versions(found: DataFrame, key: str = "InvoiceNumber") -> DataFrame:
    """Combine what ``latest_versions`` found in separate batches of records.

    The rows begin with the key and the landing-order fields and end with
    the ``versions`` count; the later landing wins and the counts add up.
    """
    cols = [c for c in found.columns if c not in (key, "versions")]
    merged = found.groupBy(key).agg(
        F.max(F.struct(*[F.col(c) for c in cols])).alias("_latest"), F.sum("versions").alias("versions")
    )
    return merged.select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols], "versions")


def consistency_flags(invoices: DataFrame) -> DataFrame:
    """Records whose item count, total amount or line values disagree with their items."""
    items = F.col("InvoiceLineItems")
    n = item_count()
    line_total = F.coalesce(
        F.aggregate(items, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.getField("TotalValue"), F.lit(0.0))),
        F.lit(0.0),
    )
    bad = F.filter(
        items,
        lambda x: x.getField("ItemPrice").isNotNull()
        & x.getField("ItemQty").isNotNull()
        & x.getField("TotalValue").isNotNull()
        & (F.abs(x.getField("TotalValue") - x.getField("ItemPrice") * x.getField("ItemQty")) > F.lit(TOLERANCE)),
    )
    bad_lines = F.coalesce(F.size(bad), F.lit(0)).cast("int")
    count_mismatch = F.col("NumberOfItems").isNull() | (n != F.col("NumberOfItems"))
    amount_mismatch = F.col("TotalAmount").isNull() | (F.abs(F.col("TotalAmount") - line_total) > F.lit(TOLERANCE))
    flagged = invoices.select(
        "source_file",
        "source_line",
        "InvoiceNumber",
        count_mismatch.alias("count_mismatch"),
        amount_mismatch.alias("amount_mismatch"),
        F.when(items.isNull(), F.lit(0)).otherwise(bad_lines).alias("bad_lines"),
    )
    return flagged.where(F.col("count_mismatch") | F.col("amount_mismatch") | (F.col("bad_lines") > 0))


def quarantine_reason(items: str = "InvoiceLineItems") -> Column:
    """Why flattening drops a record or makes empty item rows of it; null when it does neither."""
    arr = F.col(items)
    return (
        F.when(arr.isNull(), F.lit(REASON_ITEMS_NULL))
        .when(F.size(arr) == 0, F.lit(REASON_ITEMS_EMPTY))
        .when(F.exists(arr, lambda x: x.isNull()), F.lit(REASON_NULL_ITEM))
    )


def item_measures(items: str = "InvoiceLineItems") -> list[Column]:
    """Per-record line count, quantity sum and value sum over the item list.

    Sums are null when no element carries the field, as an SQL sum over the
    flattened rows would be.
    """
    arr = F.col(items)

    def null_aware_sum(field: str, zero):
        return F.aggregate(
            arr,
            F.lit(None).cast(zero),
            lambda acc, x: F.when(x.getField(field).isNull(), acc).otherwise(
                F.coalesce(acc, F.lit(0).cast(zero)) + x.getField(field).cast(zero)
            ),
        )

    return [
        item_count(items).alias("_lines"),
        null_aware_sum("ItemQty", "long").alias("_quantity"),
        null_aware_sum("TotalValue", "double").alias("_value"),
    ]
