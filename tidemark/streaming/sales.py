"""Daily sales per store, kept current while invoice versions stream in from several sources.

Spark's state store remembers of each invoice the newest version and what it
adds to the totals.  Each batch logs this for the invoices that it holds, so it
costs the same however many came before.  ``store_totals`` adds up what was
logged last of each invoice: a newer version thereby takes back all that the
one before it added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.functions import epoch_millis_to_time, utc_day
from tidemark.operators.invoices import item_measures
from tidemark.streaming.epochs import EpochTable

_ADDED = ("StoreID", "day", "lines", "quantity", "value")
#: What the newest version of an invoice adds to the totals, logged by each batch that holds the invoice.
SALES_CHANGE_SCHEMA = "InvoiceNumber string, StoreID string, day date, lines long, quantity long, value double"


def _parts(versions: DataFrame) -> DataFrame:
    """What each version adds to its store and day, beside its landing order; item lists stay behind."""
    lines, quantity, value = item_measures("InvoiceLineItems")
    content = versions.select("InvoiceNumber", "landed", "content.CreatedTime", "content.StoreID", "content.InvoiceLineItems")
    day = utc_day(epoch_millis_to_time(F.col("CreatedTime"))).alias("day")
    return content.select("InvoiceNumber", "landed", "StoreID", day, lines, quantity, value).toDF("InvoiceNumber", "landed", *_ADDED)


def live_sales(versions: DataFrame, changes: EpochTable, checkpoint: str) -> DataStreamWriter:
    """Log what arriving invoice versions change in the daily sales of each store.

    ``versions`` holds InvoiceNumber, landed and content, from any number of
    sources in any order; a version that arrives after a newer one, or again,
    changes nothing.
    """
    newest = _parts(versions).groupBy("InvoiceNumber").agg(F.max(F.struct("landed", *_ADDED)).alias("newest"))

    def each_batch(batch: DataFrame, epoch: int) -> None:
        changes.append(batch, epoch)

    added = newest.select("InvoiceNumber", *[F.col(f"newest.{name}").alias(name) for name in _ADDED])
    return added.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(each_batch)


def store_totals(changes: EpochTable) -> DataFrame:
    """The sales of each store and day after all batches so far; invoices without lines or day add nothing."""
    current = changes.read_newest(["InvoiceNumber"]).where("lines > 0 AND day IS NOT NULL")
    totals = (F.sum(name).alias(name) for name in ("lines", "quantity", "value"))
    return current.groupBy("StoreID", "day").agg(F.count(F.lit(1)).alias("invoices"), *totals)
