"""Quote responses: picking prices out of landed payloads and shaping ticks.

A response body is expected to look like ``{"<asset>": {"<currency>":
<price>, ...}}``.  The body is parsed once as ``map<string,string>``: Spark
keeps each value's JSON text, so the asset's object is parsed again as a
map and the currency's value is checked as decimal-number text.  Anything
else (HTTP errors, HTML, cut-off JSON, other assets only, a missing
currency, ``"n/a"``, ``NaN`` or infinite values) gives no reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import finite_number, is_json_object, stamp_seconds, whole_price
from tidemark.operators.common import evaluate_once

KIND_OK = "ok"
KIND_CONNECTION_FAILED = "connection_failed"
KIND_HTTP_ERROR = "http_error"
KIND_BAD_BODY = "bad_body"


def asset_quotes(body: Column, asset: Column) -> Column:
    """The asset's currency map of a body, as ``map<string,string>``, or null.

    Text that merely holds an object inside a string gives null.  Only bodies
    with a string that may begin like an object are parsed again to tell.
    """
    outer = F.when(is_json_object(body), F.from_json(body, "map<string,string>"))
    kind = F.schema_of_variant(F.try_element_at(F.from_json(body, "map<string,variant>"), asset))
    is_object = F.when(body.rlike(r':\s*"\s*[{\\]'), F.startswith(kind, F.lit("OBJECT"))).otherwise(True)
    return F.when(is_object, F.from_json(F.try_element_at(outer, asset), "map<string,string>"))


def quote_text(body: Column, asset: Column, currency: str = "usd") -> Column:
    """JSON text of the asset's price in the currency, or null."""
    return F.try_element_at(asset_quotes(body, asset), F.lit(currency))


def quote_price(body: Column, asset: Column, currency: str = "usd") -> Column:
    """Finite price of the asset in the currency, or null."""
    return finite_number(quote_text(body, asset, currency))


def _with_price(df: DataFrame, currency: str, when: Column | None = None) -> DataFrame:
    """Add ``price``: the body is parsed once per row, then the text is checked as a number."""
    text = quote_text(F.col("body"), F.col("asset"), currency)
    if when is not None:
        text = F.when(when, text)
    staged = evaluate_once(df, {"_price_text": text})
    return staged.withColumn("price", finite_number(F.col("_price_text"))).drop("_price_text")


def with_quote_price(responses: DataFrame, currency: str = "usd") -> DataFrame:
    """Add ``price`` (null unless the response is a valid reading) and ``kind``."""
    priced = _with_price(responses, currency, when=F.col("status") == 200)
    kind = (
        F.when(F.col("status").isNull(), F.lit(KIND_CONNECTION_FAILED))
        .when(F.col("status") != 200, F.lit(KIND_HTTP_ERROR))
        .when(F.col("price").isNull(), F.lit(KIND_BAD_BODY))
        .otherwise(F.lit(KIND_OK))
    )
    return priced.withColumn("kind", kind)


def extract_quotes(responses: DataFrame, currency: str = "usd", distinct: bool = True) -> DataFrame:
    """Valid readings: one row per seq with ``seq, asset, fetched_at, price``.

    Responses landed twice are the same row, so they are collapsed after
    the cheap filter, when the data is smallest; a plain ``distinct`` on the
    narrow reading keeps the de-duplication a hash aggregate.
    """
    polled = responses.where(F.col("status") == 200).select("seq", "asset", "fetched_at", "body")
    readings = _with_price(polled, currency).where(F.col("price").isNotNull()).drop("body")
    return readings.distinct() if distinct else readings


def extract_all_currencies(responses: DataFrame) -> DataFrame:
    """Valid readings for every currency of the asset: ``seq, asset, currency, fetched_at, price``."""
    entries = responses.where(F.col("status") == 200).select(
        "seq",
        "asset",
        "fetched_at",
        F.explode(asset_quotes(F.col("body"), F.col("asset"))).alias("currency", "_text"),
    )
    return (
        entries.select("seq", "asset", "currency", "fetched_at", finite_number(F.col("_text")).alias("price"))
        .where(F.col("price").isNotNull())
        .distinct()
    )


def to_ticks(
    labelled: DataFrame,
    keys: tuple[str, ...] = ("seq", "asset"),
    time_col: str = "fetched_at",
    price_col: str = "price",
    keep_price: bool = False,
) -> DataFrame:
    """Stored tick fields: second-resolution UTC text time, label, whole-number price.

    ``keep_price`` adds the untruncated price as ``raw_price``.
    """
    cols = [
        *keys,
        stamp_seconds(F.col(time_col)).alias("Timestamp"),
        F.col("Behaviour"),
        whole_price(F.col(price_col)).alias("Price"),
    ]
    if keep_price:
        cols.append(F.col(price_col).alias("raw_price"))
    return labelled.select(*cols)
