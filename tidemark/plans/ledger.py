"""Jobs over all versions of invoices: one ledger of both sources, histories, baskets and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import epoch_millis_to_time, utc_day
from tidemark.operators.invoices import LANDING_ORDER, latest_versions
from tidemark.operators.messages import with_document
from tidemark.operators.nested import flatten_invoices
from tidemark.plans.invoices import CURRENT_LINES_CTE_SQL, FLAT_SELECT_SQL, current_invoice_lines
from tidemark.plans.messages import DECODED_CTE_SQL
from tidemark.schemas import FLAT_INVOICE_COLUMNS, INVOICE_SCHEMA
from tidemark.workspace import materialize, read_table

#: Fields that a flattened invoice needs.
_LEDGER_FIELDS = ("CreatedTime", "StoreID", "PosID", "CustomerType", "PaymentMethod", "DeliveryType", "DeliveryAddress", "InvoiceLineItems")


def file_versions(invoices: DataFrame) -> DataFrame:
    """Invoice records as versions: InvoiceNumber, when and where they landed, and their content."""
    landed = F.struct(
        F.col("file_time").alias("at"),
        F.lit(0).alias("by_message"),
        F.col("source_file").alias("place"),
        F.col("source_line").alias("part"),
        F.lit(0).cast("long").alias("number"),
    )
    return invoices.select("InvoiceNumber", landed.alias("landed"), F.struct(*_LEDGER_FIELDS).alias("content"))


def message_versions(messages: DataFrame) -> DataFrame:
    """Decoded invoice messages in the shape of ``file_versions``; others give no row."""
    docs = with_document(messages.select("topic", "partition", "offset", "timestamp", "value"))
    landed = F.struct(
        F.col("timestamp").alias("at"),
        F.lit(1).alias("by_message"),
        F.col("topic").alias("place"),
        F.col("partition").alias("part"),
        F.col("offset").alias("number"),
    )
    content = F.struct(*[F.col(f"doc.{name}").alias(name) for name in _LEDGER_FIELDS])
    found = docs.where(F.col("ok")).select(F.col("doc.InvoiceNumber").alias("InvoiceNumber"), landed.alias("landed"), content.alias("content"))
    return found.where(F.col("InvoiceNumber").isNotNull())


def ledger_lines(versions: DataFrame) -> DataFrame:
    """Line items of the version of each invoice that landed last, with position and source.

    At equal times a message beats a file record.  The newest version is
    found by a partial aggregate, so re-sent invoices shrink before the
    shuffle; an invoice whose newest version has no items has no lines.
    """
    newest = versions.groupBy("InvoiceNumber").agg(F.max_by(F.struct("landed", "content"), "landed").alias("newest"))
    source = F.when(F.col("newest.landed.by_message") == 1, "message").otherwise("file")
    current = newest.select("InvoiceNumber", "newest.content.*", source.alias("source"))
    lines = flatten_invoices(current, position="position", keep=["source"])
    return lines.select(*FLAT_INVOICE_COLUMNS, "position", "source")


def sales_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current line items of all invoices, whether they came as files or as messages, in one written table."""
    files = file_versions(read_table(spark, tables_dir, "invoices"))
    messages = message_versions(read_table(spark, tables_dir, "invoice_messages"))
    return materialize(ledger_lines(files.unionByName(messages)), "sales_ledger")


def version_history(invoices: DataFrame) -> DataFrame:
    """Every version of each invoice, with the span in which it was the current one.

    A record equal to the one landed before it is a re-send and counts with
    it.  Content is compared by a digest of all invoice fields, so item lists
    stay out of the shuffle, and all steps share one partitioning.
    """
    digest = F.sha2(F.to_json(F.struct(*INVOICE_SCHEMA.fieldNames())), 256)
    narrow = invoices.select("InvoiceNumber", *LANDING_ORDER, "TotalAmount", digest.alias("digest"))
    landed = Window.partitionBy("InvoiceNumber").orderBy(*LANDING_ORDER)
    changed = ~F.col("digest").eqNullSafe(F.lag("digest").over(landed))
    numbered = narrow.withColumn("changed", changed).withColumn("version", F.sum(F.col("changed").cast("int")).over(landed).cast("int"))
    versions = numbered.groupBy("InvoiceNumber", "version").agg(
        F.min(F.struct(*LANDING_ORDER, "TotalAmount")).alias("first"), F.count(F.lit(1)).alias("records")
    )
    order = Window.partitionBy("InvoiceNumber").orderBy("version")
    return versions.select(
        "InvoiceNumber",
        "version",
        "first.source_file",
        "first.source_line",
        F.col("first.file_time").alias("valid_from"),
        F.lead("first.file_time").over(order).alias("valid_to"),
        "records",
        "first.TotalAmount",
        (F.col("first.TotalAmount") - F.lag("first.TotalAmount").over(order)).alias("amount_change"),
    )


def invoice_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each invoice, when it was current and what it changed in the total."""
    return version_history(read_table(spark, tables_dir, "invoices"))


def pair_counts(baskets: DataFrame, items: str = "items") -> DataFrame:
    """How many baskets hold each pair of items, each item, and how much more than by chance.

    ``items`` is a sorted array of different items.  Pairs are made inside
    each basket and added up before the shuffle, so an item found in most
    baskets needs no join with itself; every pair is kept.
    """
    total = baskets.count()
    singles = baskets.select(F.explode(items).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    first = baskets.select(items, F.posexplode(items).alias("at", "item_a"))
    pairs = first.select("item_a", F.explode(F.slice(items, F.col("at") + 2, F.size(items))).alias("item_b"))
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
    named = lambda end: singles.select(F.col("item").alias(f"item_{end}"), F.col("baskets").alias(f"baskets_{end}"))
    lift = F.col("together").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    joined = counted.join(named("a"), "item_a").join(named("b"), "item_b")
    return joined.select("item_a", "item_b", "together", "baskets_a", "baskets_b", lift.alias("lift"))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of item codes that share a current invoice, with how often and how surprisingly."""
    codes = F.array_sort(F.array_distinct(F.filter(F.col("InvoiceLineItems.ItemCode"), lambda code: code.isNotNull())))
    coded = read_table(spark, tables_dir, "invoices").withColumn("items", codes)
    baskets = latest_versions(coded, carry=["items"]).where(F.size("items") > 0)
    return pair_counts(materialize(baskets.select("items"), "baskets"))


def forecast_daily(sales: DataFrame, key: str, day: str, value: str, held_out: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast each series for the last ``held_out`` days from the days before them only.

    ``sales`` has one row per series and day; days without a row are 0.  The
    forecast lies halfway between the mean of the series' last ``weeks``
    weeks, from its first day on, and its mean on that weekday.  Also returns
    ``actual`` and ``naive``, the value seven days before.  Series without a
    day before the held-out ones have no row.
    """
    end = F.lit(sales.agg(F.max(day)).first()[0]).cast("date")
    first_held = F.date_sub(end, held_out - 1)
    known = sales.where(F.col(day) < first_held)
    began = known.groupBy(key).agg(F.greatest(F.min(day), F.date_sub(first_held, 7 * weeks)).alias("_began"))

    def filled(first, last) -> DataFrame:
        """The value on every day from first to last, 0 where there is none."""
        days = began.select(key, F.explode(F.sequence(first, last)).alias(day))
        return days.join(sales.select(key, day, value), [key, day], "left").withColumn(value, F.coalesce(value, F.lit(0.0)))

    past = filled(F.col("_began"), F.date_sub(first_held, 1)).withColumn("_weekday", F.dayofweek(day))
    by_weekday = past.groupBy(key, "_weekday").agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_days"))
    series = Window.partitionBy(key)
    level = F.sum("_sum").over(series) / F.sum("_days").over(series)
    means = by_weekday.select(key, "_weekday", level.alias("_level"), (F.col("_sum") / F.col("_days")).alias("_mean"))
    overall = means.select(key, "_level").distinct()

    held = filled(first_held, end).withColumnRenamed(value, "actual").withColumn("_weekday", F.dayofweek(day))
    before = sales.select(key, F.date_add(day, 7).alias(day), F.col(value).alias("naive"))
    found = held.join(before, [key, day], "left").join(overall, key).join(means.drop("_level"), [key, "_weekday"], "left")
    forecast = (F.col("_level") + F.coalesce("_mean", "_level")) / 2
    return found.select(key, day, "actual", F.coalesce("naive", F.lit(0.0)).alias("naive"), forecast.alias("forecast"))


def store_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's sales on the last seven days beside a forecast made without them."""
    lines = current_invoice_lines(spark, tables_dir).where(F.col("CreatedTime").isNotNull() & F.col("StoreID").isNotNull())
    days = lines.groupBy("StoreID", utc_day(epoch_millis_to_time("CreatedTime")).alias("day"))
    sales = days.agg(F.coalesce(F.sum("TotalValue"), F.lit(0.0)).alias("value"))
    return forecast_daily(materialize(sales, "store_days"), "StoreID", "day", "value")


# DuckDB: the same results from the raw tables.
SALES_LEDGER_SQL = f"""
WITH f AS (SELECT InvoiceNumber, file_time AS landed_at, 0 AS msg, source_file AS place, source_line AS part, 0::BIGINT AS num,
                  coalesce(len(InvoiceLineItems), 0) AS n FROM invoices),
{DECODED_CTE_SQL.strip()},
g AS (SELECT d.InvoiceNumber, i.timestamp AS landed_at, 1 AS msg, i.topic AS place, partition AS part, "offset" AS num, coalesce(len(d.items), 0) AS n
      FROM docs d JOIN invoice_messages i USING (partition, "offset") WHERE ok AND d.InvoiceNumber IS NOT NULL),
newest AS (SELECT * FROM (SELECT * FROM f UNION ALL SELECT * FROM g)
           QUALIFY row_number() OVER (PARTITION BY InvoiceNumber ORDER BY landed_at DESC, msg DESC, place DESC, part DESC, num DESC) = 1),
from_files AS (SELECT {FLAT_SELECT_SQL.replace("it.", "InvoiceLineItems[i].").replace("InvoiceNumber,", "r.InvoiceNumber,", 1)},
                      (i - 1)::INTEGER AS position, 'file' AS source
               FROM newest JOIN invoices r ON newest.InvoiceNumber = r.InvoiceNumber AND place = r.source_file AND part = r.source_line,
                    unnest(generate_series(1, len(InvoiceLineItems))) AS u(i) WHERE msg = 0),
e AS (SELECT docs.*, unnest(generate_series(1, len(items))) AS i FROM docs JOIN newest ON msg = 1 AND part = partition AND num = "offset"),
from_messages AS (
    SELECT InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod, DeliveryType, City, State, PinCode,
           json_extract_string(items[i], '$.ItemCode') AS ItemCode,
           json_extract_string(items[i], '$.ItemDescription') AS ItemDescription,
           CASE WHEN json_type(items[i], '$.ItemPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract_string(items[i], '$.ItemPrice') AS DOUBLE) END AS ItemPrice,
           CASE WHEN json_type(items[i], '$.ItemQty') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(items[i], '$.ItemQty') AS INTEGER) END AS ItemQty,
           CASE WHEN json_type(items[i], '$.TotalValue') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract_string(items[i], '$.TotalValue') AS DOUBLE) END AS TotalValue,
           (i - 1)::INTEGER AS position, 'message' AS source FROM e)
SELECT * FROM from_files UNION ALL SELECT * FROM from_messages
"""

INVOICE_CHANGE_HISTORY_SQL = """
WITH r AS (SELECT *, {'a': InvoiceNumber, 'b': CreatedTime, 'c': StoreID, 'd': PosID, 'e': CashierID, 'f': CustomerType, 'g': CustomerCardNo,
                      'h': TotalAmount, 'i': NumberOfItems, 'j': PaymentMethod, 'k': CGST, 'l': SGST, 'm': CESS, 'n': DeliveryType,
                      'o': DeliveryAddress, 'p': InvoiceLineItems} AS content FROM invoices),
c AS (SELECT *, lag(content) OVER w IS DISTINCT FROM content AS changed FROM r
      WINDOW w AS (PARTITION BY InvoiceNumber ORDER BY file_time, source_file, source_line)),
v AS (SELECT *, sum(changed::INTEGER) OVER (PARTITION BY InvoiceNumber ORDER BY file_time, source_file, source_line)::INTEGER AS version FROM c),
g AS (SELECT InvoiceNumber, version, count(*) AS records, arg_min({'f': source_file, 'l': source_line, 't': file_time, 'a': TotalAmount},
             (file_time, source_file, source_line)) AS first FROM v GROUP BY ALL)
SELECT InvoiceNumber, version, first.f AS source_file, first.l AS source_line, first.t AS valid_from, lead(first.t) OVER w AS valid_to,
       records, first.a AS "TotalAmount", first.a - lag(first.a) OVER w AS amount_change
FROM g WINDOW w AS (PARTITION BY InvoiceNumber ORDER BY version)
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {CURRENT_LINES_CTE_SQL},
b AS (SELECT DISTINCT InvoiceNumber, ItemCode FROM lines WHERE ItemCode IS NOT NULL),
s AS (SELECT ItemCode, count(*) AS baskets FROM b GROUP BY 1),
p AS (SELECT x.ItemCode AS item_a, y.ItemCode AS item_b, count(*) AS together
      FROM b x JOIN b y ON x.InvoiceNumber = y.InvoiceNumber AND x.ItemCode < y.ItemCode GROUP BY ALL)
SELECT item_a, item_b, together, sa.baskets AS baskets_a, sb.baskets AS baskets_b,
       together::DOUBLE * (SELECT count(DISTINCT InvoiceNumber) FROM b) / (sa.baskets::DOUBLE * sb.baskets) AS lift
FROM p JOIN s sa ON item_a = sa.ItemCode JOIN s sb ON item_b = sb.ItemCode
"""
