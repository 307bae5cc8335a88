"""Jobs that compare assets with each other and with their own past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import floor_to
from tidemark.operators.quotes import extract_quotes
from tidemark.plans.quotes import ASSET_HOURLY_OHLC_SQL, READINGS_CTE_SQL, asset_hourly_ohlc
from tidemark.workspace import materialize, read_table


def hourly_returns(closes: DataFrame) -> DataFrame:
    """Return of each asset in each hour against the hour directly before; missing hours give none."""
    series = Window.partitionBy("asset").orderBy("hour_start")
    before = F.struct("hour_start", "close")
    staged = closes.select("asset", "hour_start", "close", F.lag(before).over(series).alias("before"))
    follows = F.unix_seconds("hour_start") - F.unix_seconds("before.hour_start") == 3600
    change = F.when(follows & (F.col("before.close") != 0), F.col("close") / F.col("before.close") - 1)
    returns = staged.select("asset", "hour_start", change.alias("change"))
    return returns.where(F.col("change").isNotNull() & ~F.isnan("change") & (F.abs("change") < float("inf")))


def pairwise_correlation(values: DataFrame, key: str, at: str, value: str, least: int = 2) -> DataFrame:
    """Pearson correlation of every two series over the times that both have.

    Pairs meet by time and are added up before the shuffle, in one pass that
    is stable for values of any size.  The result is null where either
    series is constant over the shared times; pairs with fewer than
    ``least`` of them have no row.
    """
    side = lambda end: values.select(at, F.col(key).alias(f"{key}_{end}"), F.col(value).alias(end))
    met = side("a").join(side("b"), at).where(F.col(f"{key}_a") < F.col(f"{key}_b"))
    sums = met.groupBy(f"{key}_a", f"{key}_b").agg(
        F.count(F.lit(1)).alias("shared"),
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("r"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("varies"),
    )
    r = F.when(F.col("varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r"))))
    return sums.where(F.col("shared") >= least).select(f"{key}_a", f"{key}_b", "shared", r.alias("correlation"))


def asset_return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the hourly returns of every two assets move together."""
    returns = materialize(hourly_returns(asset_hourly_ohlc(spark, tables_dir)), "hourly_returns")
    return pairwise_correlation(returns, "asset", "hour_start", "change").withColumnRenamed("shared", "hours")


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_quotes(read_table(spark, tables_dir, "quote_responses")).where(F.col("price") > 0)


def window_index(readings: DataFrame, width_seconds: int = 600) -> DataFrame:
    """An index over all assets per window: 100 at first, then moved by their mean relative change.

    An asset's price in a window is its last one so far.  Only assets with a
    reading in a window can have moved, so a window's change is the sum of
    their logarithms' changes over the number of assets priced before; no
    row is made for the assets that stood still.
    """
    last = readings.groupBy("asset", floor_to("fetched_at", width_seconds).alias("window_start")).agg(
        F.max_by("price", F.struct("fetched_at", "seq")).alias("price")
    )
    series = Window.partitionBy("asset").orderBy("window_start")
    moved = last.withColumn("change", F.log("price") - F.log(F.lag("price").over(series)))
    busy = moved.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("updated"), F.count_if(F.col("change").isNull()).alias("new"), F.sum("change").alias("change")
    )
    # From here on a row per window, whatever the number of assets.
    bounds = busy.agg(F.min("window_start").alias("a"), F.max("window_start").alias("b")).where(F.col("a").isNotNull())
    step = F.expr(f"INTERVAL {width_seconds} SECONDS")
    windows = bounds.select(F.explode(F.sequence("a", "b", step)).alias("window_start")).join(busy, "window_start", "left")
    so_far: Column = Window.orderBy("window_start")
    counted = windows.withColumn("assets", F.sum(F.coalesce("new", F.lit(0))).over(so_far))
    step_change = F.coalesce(F.col("change") / F.nullif(F.col("assets") - F.coalesce("new", F.lit(0)), F.lit(0)), F.lit(0.0))
    stepped = counted.withColumn("step_change", step_change)
    return stepped.select(
        "window_start", "assets", F.coalesce("updated", F.lit(0)).alias("updated"), (100 * F.exp(F.sum("step_change").over(so_far))).alias("index_value")
    )


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ten-minute index over all assets, each quoted at its own times."""
    return window_index(_priced(spark, tables_dir))


def deepest_falls(readings: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each asset's deepest fall from a high so far: how deep, from when to when, and when made good.

    The highest price so far comes from a reading's own time bucket and, for
    all earlier ones, from a table with a row per asset and bucket, so a long
    series is shared by many tasks.  ``readings`` are read three times.
    """
    order = ["fetched_at", "seq"]
    cut = readings.withColumn("_bucket", floor_to("fetched_at", bucket_seconds))
    earlier = Window.partitionBy("asset").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    highs = cut.groupBy("asset", "_bucket").agg(F.max("price").alias("_high")).withColumn("_before", F.max("_high").over(earlier)).drop("_high")
    inside = Window.partitionBy("asset", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = cut.withColumn("_here", F.max("price").over(inside)).join(highs, ["asset", "_bucket"])
    high = F.greatest("_here", "_before")
    fall = 1 - F.col("price") / high
    first_deepest = F.min(F.struct((-fall).alias("rise"), *order, "price", high.alias("high")))
    troughs = placed.groupBy("asset").agg(first_deepest.alias("trough")).withColumn("fell", F.col("trough.rise") < 0)

    here, trough = F.struct(*order), F.struct("trough.fetched_at", "trough.seq")
    around = readings.join(troughs, "asset")
    is_peak = (here < trough) & (F.col("price") == F.col("trough.high"))
    made_good = (here > trough) & (F.col("price") >= F.col("trough.high"))
    found = around.groupBy("asset", "trough", "fell").agg(
        F.max(F.when(is_peak, F.col("fetched_at"))).alias("peak_at"), F.min(F.when(made_good, F.col("fetched_at"))).alias("recovered_at")
    )
    told = lambda name, value: F.when(F.col("fell"), F.col(value)).alias(name)
    return found.select(
        "asset",
        F.when(F.col("fell"), -F.col("trough.rise")).otherwise(0.0).alias("drawdown"),
        told("peak_at", "peak_at"),
        told("peak_price", "trough.high"),
        told("trough_at", "trough.fetched_at"),
        told("trough_price", "trough.price"),
        told("recovered_at", "recovered_at"),
    )


def asset_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What holding each asset could have cost: its deepest fall, and when the price recovered."""
    return deepest_falls(materialize(_priced(spark, tables_dir), "priced_readings"))


# DuckDB: the same results from the raw tables.
ASSET_DRAWDOWNS_SQL = f"""
WITH {READINGS_CTE_SQL},
h AS (SELECT *, max(price) OVER (PARTITION BY asset ORDER BY fetched_at, seq ROWS UNBOUNDED PRECEDING) AS high FROM readings WHERE price > 0),
t AS (SELECT *, 1 - price / high AS fall FROM h
      QUALIFY row_number() OVER (PARTITION BY asset ORDER BY 1 - price / high DESC, fetched_at, seq) = 1)
SELECT t.asset, t.fall AS drawdown, CASE WHEN fall > 0 THEN max(h.fetched_at) FILTER (WHERE (h.fetched_at, h.seq) < (t.fetched_at, t.seq) AND h.price = t.high) END AS peak_at,
       CASE WHEN fall > 0 THEN t.high END AS peak_price, CASE WHEN fall > 0 THEN t.fetched_at END AS trough_at, CASE WHEN fall > 0 THEN t.price END AS trough_price,
       CASE WHEN fall > 0 THEN min(h.fetched_at) FILTER (WHERE (h.fetched_at, h.seq) > (t.fetched_at, t.seq) AND h.price >= t.high) END AS recovered_at
FROM t JOIN h ON t.asset = h.asset GROUP BY t.asset, t.fall, t.high, t.fetched_at, t.seq, t.price
"""

ASSET_RETURN_CORRELATION_SQL = f"""
WITH c AS ({ASSET_HOURLY_OHLC_SQL}),
r AS (SELECT c.asset, c.hour_start, c.close / p.close - 1 AS change
      FROM c JOIN c p ON c.asset = p.asset AND c.hour_start = p.hour_start + INTERVAL 1 HOUR WHERE p.close <> 0),
f AS (SELECT * FROM r WHERE isfinite(change))
SELECT a.asset AS asset_a, b.asset AS asset_b, count(*) AS hours,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM f a JOIN f b ON a.hour_start = b.hour_start AND a.asset < b.asset GROUP BY ALL HAVING count(*) >= 2
"""

MARKET_INDEX_SQL = f"""
WITH {READINGS_CTE_SQL},
p AS (SELECT asset, to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS w, arg_max(price, (fetched_at, seq)) AS price
      FROM readings WHERE price > 0 GROUP BY ALL),
windows AS (SELECT unnest(generate_series((SELECT min(w) FROM p), (SELECT max(w) FROM p), INTERVAL 10 MINUTE)) AS w),
every AS (SELECT windows.w, a.asset FROM windows, (SELECT DISTINCT asset FROM p) a),
filled AS (SELECT e.w, e.asset, p.price IS NOT NULL AS fresh,
                  last_value(p.price IGNORE NULLS) OVER (PARTITION BY e.asset ORDER BY e.w) AS price
           FROM every e LEFT JOIN p ON e.w = p.w AND e.asset = p.asset),
moved AS (SELECT *, ln(price / lag(price) OVER (PARTITION BY asset ORDER BY w)) AS change FROM filled),
steps AS (SELECT w, count(price) AS assets, count(*) FILTER (WHERE fresh) AS updated, coalesce(avg(change), 0) AS step FROM moved GROUP BY w)
SELECT w AS window_start, assets, updated, 100 * exp(sum(step) OVER (ORDER BY w)) AS index_value FROM steps
"""
