"""Jobs over landed quote responses (the ``quote_responses`` table).

Valid readings are picked out of the payloads, labelled Up / Down / Same
against the previous valid reading of the asset's series, stored as ticks
and summarised per hour and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import DOWN, SAME, UP, floor_to, hour_start, parse_event_time, utc_day
from tidemark.operators.quotes import (
    KIND_BAD_BODY,
    KIND_CONNECTION_FAILED,
    KIND_HTTP_ERROR,
    KIND_OK,
    extract_all_currencies,
    extract_quotes,
    to_ticks,
    with_quote_price,
)
from tidemark.operators.series import label_series, longest_runs, previous_values
from tidemark.operators.ticks import window_report
from tidemark.schemas import TICK_FOLDER_SCHEMA
from tidemark.sinks.files import append_ticks
from tidemark.workspace import materialize, new_run_dir, read_table

GAP_SECONDS = 300


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed responses, spread over the task slots before their bodies are parsed."""
    return read_table(spark, tables_dir, "quote_responses")


def parsed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings, parsed once and written to the run folder.

    Labelling reads the readings twice (the series itself and its small
    per-bucket tail table); reading a compact written table twice is cheaper
    than parsing every response body twice, and it cuts the lineage.
    """
    return materialize(extract_quotes(_responses(spark, tables_dir), distinct=False), "quote_readings")


def labelled_readings(spark: SparkSession, tables_dir: str, first_label: str = SAME) -> DataFrame:
    """Valid readings with ``prev_seq``, ``prev_price`` and ``Behaviour``."""
    return label_series(parsed_readings(spark, tables_dir), keys=["asset"], first_label=first_label)


def quote_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid reading: the asset's usd price out of the response."""
    return extract_quotes(_responses(spark, tables_dir))


def derive_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings as stored ticks: UTC second text time, label, whole price."""
    return to_ticks(labelled_readings(spark, tables_dir))


def quotes_to_ticks(spark: SparkSession, tables_dir: str, tick_folder: str | None = None) -> DataFrame:
    """Ticks of the quote responses, appended to a tick folder and returned with their seq.

    The ticks are appended as ``{Timestamp, Behaviour, Price}`` JSON lines,
    one sub-folder per asset, to ``tick_folder`` (a fresh run folder when not
    given); files already there stay untouched.  They are computed once and
    written to the run folder first, so the append and the returned rows
    share one computation.
    """
    ticks = materialize(derive_ticks(spark, tables_dir), "quote_ticks")
    append_ticks(ticks, tick_folder or new_run_dir(spark, "quotes_to_ticks") + "/ticks")
    return ticks


def collect_ticks(spark: SparkSession, tables_dir: str, tick_folder: str) -> str:
    """Append the ticks of the quote responses to a tick folder, one sub-folder per asset."""
    append_ticks(derive_ticks(spark, tables_dir), tick_folder)
    return tick_folder


def previous_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid reading with the previous valid reading's seq and price."""
    return labelled_readings(spark, tables_dir).select("seq", "asset", "price", "prev_seq", "prev_price")


def price_direction_initial_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction labels where each series starts with ``Initial``."""
    return labelled_readings(spark, tables_dir, first_label="Initial").select("seq", "asset", "Behaviour")


def multi_currency_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks for every quoted currency, one labelled series per asset and currency."""
    readings = materialize(extract_all_currencies(_responses(spark, tables_dir)), "currency_readings")
    labelled = label_series(readings, keys=["asset", "currency"])
    return to_ticks(labelled, keys=("seq", "asset", "currency"), keep_price=True)


def asset_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset and UTC day: counts, first, last, low, high and label counts."""
    labelled = labelled_readings(spark, tables_dir)
    order = F.struct("fetched_at", "seq")
    return labelled.groupBy("asset", utc_day("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_if(F.col("Behaviour") == UP).alias("ups"),
        F.count_if(F.col("Behaviour") == DOWN).alias("downs"),
        F.count_if(F.col("Behaviour") == SAME).alias("sames"),
    )


def asset_hourly_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low and close per asset and UTC hour."""
    readings = extract_quotes(_responses(spark, tables_dir))
    order = F.struct("fetched_at", "seq")
    return readings.groupBy("asset", hour_start("fetched_at").alias("hour_start")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("readings"),
    )


def quote_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset and UTC hour: polls, successes and failures by kind.

    Responses are classified before copies collapse, so no body is shuffled.
    """
    landed = _responses(spark, tables_dir).select("seq", "asset", "fetched_at", "status", "body")
    polls = with_quote_price(landed).select("seq", "asset", "fetched_at", "kind").distinct()
    kind = F.col("kind")
    return polls.groupBy("asset", hour_start("fetched_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(kind == KIND_OK).alias("ok"),
        F.count_if(kind == KIND_CONNECTION_FAILED).alias("connection_failed"),
        F.count_if(kind == KIND_HTTP_ERROR).alias("http_error"),
        F.count_if(kind == KIND_BAD_BODY).alias("bad_body"),
    )


def quote_gap_report(spark: SparkSession, tables_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Gaps longer than ``gap_seconds`` between consecutive valid readings of an asset."""
    readings = parsed_readings(spark, tables_dir)
    with_prev = previous_values(
        readings,
        keys=["asset"],
        order=["fetched_at", "seq"],
        values=["fetched_at"],
        bucket=floor_to(F.col("fetched_at"), 60),
        drop_repeats=True,
    )
    seconds = (F.unix_micros("fetched_at") - F.unix_micros("prev_fetched_at")) / F.lit(1_000_000.0)
    return with_prev.select(
        "asset",
        F.col("prev_fetched_at").alias("gap_start"),
        F.col("fetched_at").alias("gap_end"),
        seconds.alias("gap_seconds"),
    ).where(F.col("gap_seconds") > gap_seconds)


def direction_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest Up run and longest Down run per asset and UTC day."""
    labelled = labelled_readings(spark, tables_dir).withColumn("day", utc_day("fetched_at"))
    return longest_runs(
        labelled,
        keys=["asset", "day"],
        order=["fetched_at", "seq"],
        label_col="Behaviour",
        labels=[UP, DOWN],
        out_names=["longest_up", "longest_down"],
        bucket=floor_to(F.col("fetched_at"), 60),
    )


def late_landing_report(spark: SparkSession, tables_dir: str, seq_bucket: int = 1 << 16) -> DataFrame:
    """Per asset and UTC day: responses, late landings and the largest lateness.

    A response is late when an earlier-landed (smaller seq) response of the
    asset was polled later.  The running maximum of poll times along the
    landing order is computed per (asset, seq range) and carried across
    ranges through the small table of per-range maxima.
    """
    responses = _responses(spark, tables_dir).select("seq", "asset", "fetched_at").distinct()
    b = F.floor(F.col("seq") / F.lit(seq_bucket))
    staged = responses.withColumn("_bucket", b)
    inner = Window.partitionBy("asset", "_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    within = staged.withColumn("_max_before", F.max("fetched_at").over(inner))
    per_bucket = staged.groupBy("asset", "_bucket").agg(F.max("fetched_at").alias("_bucket_max"))
    across = Window.partitionBy("asset").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("asset", "_bucket", F.max("_bucket_max").over(across).alias("_carried"))
    joined = within.join(carried, ["asset", "_bucket"], "left")
    latest_before = F.greatest(F.col("_max_before"), F.col("_carried"))
    lateness = (F.unix_micros(latest_before) - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    flagged = joined.select(
        "asset",
        utc_day("fetched_at").alias("day"),
        F.when(latest_before > F.col("fetched_at"), lateness).alias("_late_by"),
    )
    return flagged.groupBy("asset", "day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.col("_late_by")).alias("late"),
        F.max("_late_by").alias("max_late_seconds"),
    )


def approx_window_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of the price per asset and UTC hour.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial and hot assets do not pile up in one task.  Its
    rank error is at most ``n / accuracy``.
    """
    readings = extract_quotes(_responses(spark, tables_dir))
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (
        readings.groupBy("asset", hour_start("fetched_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("asset", "hour_start", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def collect_then_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect quotes into JSON tick files, then report them per asset and ten minutes."""
    folder = collect_ticks(spark, tables_dir, new_run_dir(spark, "collect_then_report") + "/ticks")
    stored = spark.read.schema(TICK_FOLDER_SCHEMA).json(folder)
    timed = stored.withColumn("event_time", parse_event_time(F.col("Timestamp")))
    return window_report(timed, "10 minutes").orderBy("window_start", "asset")


# DuckDB: valid readings by the same rules (status 200, object body, the
# asset's object, a finite number or decimal-number text under the currency).
READINGS_CTE_SQL = r"""
responses AS (
    SELECT * FROM quote_responses QUALIFY row_number() OVER (PARTITION BY seq) = 1
),
asset_obj AS (
    SELECT *,
           CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                THEN json_extract(body, '$."' || asset || '"') END AS aj
    FROM responses
),
currency_val AS (
    SELECT *, CASE WHEN json_type(aj) = 'OBJECT' THEN json_extract(aj, '$.usd') END AS uj FROM asset_obj
),
priced AS (
    SELECT *,
           CASE WHEN json_type(uj) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(uj, '$') AS DOUBLE)
                WHEN json_type(uj) = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(uj, '$'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(json_extract_string(uj, '$') AS DOUBLE) END AS raw_price
    FROM currency_val
),
polls AS (
    SELECT *, CASE WHEN isfinite(raw_price) THEN raw_price END AS price FROM priced
),
readings AS (
    SELECT seq, asset, fetched_at, price FROM polls WHERE price IS NOT NULL
),
labelled AS (
    SELECT *,
           lag(seq) OVER s AS prev_seq,
           lag(price) OVER s AS prev_price
    FROM readings WINDOW s AS (PARTITION BY asset ORDER BY fetched_at, seq)
),
quote_ticks AS (
    SELECT *,
           CASE WHEN prev_price IS NULL OR price = prev_price THEN 'Same'
                WHEN price > prev_price THEN 'Up' ELSE 'Down' END AS "Behaviour",
           strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') AS "Timestamp",
           CASE WHEN price > -2147483649 AND price < 2147483648 THEN trunc(price)::INTEGER END AS whole_price
    FROM labelled
)
"""

QUOTE_EXTRACT_SQL = f"WITH {READINGS_CTE_SQL} SELECT seq, asset, fetched_at, price FROM readings"

QUOTES_TO_TICKS_SQL = f'WITH {READINGS_CTE_SQL} SELECT seq, asset, "Timestamp", "Behaviour", whole_price AS "Price" FROM quote_ticks'

PREVIOUS_PRICE_SQL = f"WITH {READINGS_CTE_SQL} SELECT seq, asset, price, prev_seq, prev_price FROM labelled"

PRICE_DIRECTION_INITIAL_LABEL_SQL = f"""
WITH {READINGS_CTE_SQL}
SELECT seq, asset, CASE WHEN prev_price IS NULL THEN 'Initial' ELSE "Behaviour" END AS "Behaviour" FROM quote_ticks
"""

ASSET_DAILY_SUMMARY_SQL = f"""
WITH {READINGS_CTE_SQL}
SELECT asset, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS readings,
       arg_min(price, (fetched_at, seq)) AS first_price, arg_max(price, (fetched_at, seq)) AS last_price,
       min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (WHERE "Behaviour" = 'Up') AS ups,
       count(*) FILTER (WHERE "Behaviour" = 'Down') AS downs,
       count(*) FILTER (WHERE "Behaviour" = 'Same') AS sames
FROM quote_ticks GROUP BY ALL
"""

ASSET_HOURLY_OHLC_SQL = f"""
WITH {READINGS_CTE_SQL}
SELECT asset, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       arg_min(price, (fetched_at, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (fetched_at, seq)) AS close, count(*) AS readings
FROM readings GROUP BY ALL
"""

QUOTE_FAILURE_SUMMARY_SQL = f"""
WITH {READINGS_CTE_SQL}
SELECT asset, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS polls,
       count(*) FILTER (WHERE price IS NOT NULL) AS ok,
       count(*) FILTER (WHERE status IS NULL) AS connection_failed,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_error,
       count(*) FILTER (WHERE status = 200 AND price IS NULL) AS bad_body
FROM polls GROUP BY ALL
"""

QUOTE_GAP_REPORT_SQL = f"""
WITH {READINGS_CTE_SQL},
g AS (SELECT asset, lag(fetched_at) OVER (PARTITION BY asset ORDER BY fetched_at, seq) AS gap_start,
             fetched_at AS gap_end FROM readings)
SELECT asset, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 300000000
"""

DIRECTION_STREAKS_SQL = f"""
WITH {READINGS_CTE_SQL},
d AS (SELECT asset, CAST(timezone('UTC', fetched_at) AS DATE) AS day, fetched_at, seq, "Behaviour" FROM quote_ticks),
i AS (SELECT *, row_number() OVER (PARTITION BY asset, day ORDER BY fetched_at, seq)
               - row_number() OVER (PARTITION BY asset, day, "Behaviour" ORDER BY fetched_at, seq) AS island FROM d),
r AS (SELECT asset, day, "Behaviour", island, count(*) AS len FROM i GROUP BY ALL)
SELECT asset, day,
       coalesce(max(len) FILTER (WHERE "Behaviour" = 'Up'), 0)::INTEGER AS longest_up,
       coalesce(max(len) FILTER (WHERE "Behaviour" = 'Down'), 0)::INTEGER AS longest_down
FROM r GROUP BY ALL
"""

LATE_LANDING_REPORT_SQL = f"""
WITH {READINGS_CTE_SQL},
m AS (SELECT asset, seq, fetched_at,
             max(fetched_at) OVER (PARTITION BY asset ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM responses),
f AS (SELECT asset, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
             CASE WHEN before > fetched_at THEN (epoch_us(before) - epoch_us(fetched_at)) / 1e6 END AS late_by FROM m)
SELECT asset, day, count(*) AS responses, count(late_by) AS late, max(late_by) AS max_late_seconds
FROM f GROUP BY ALL
"""

COLLECT_THEN_REPORT_SQL = f"""
WITH {READINGS_CTE_SQL},
t AS (SELECT asset, "Behaviour", whole_price, to_timestamp(floor(epoch(fetched_at))) AS event_time FROM quote_ticks),
w AS (SELECT *, to_timestamp(floor(epoch(event_time) / 600) * 600) AS ws FROM t)
SELECT asset, ws AS window_start, ws + INTERVAL 600 SECOND AS window_end,
       strftime(timezone('UTC', ws), '%H:%M') AS "StartTime",
       strftime(timezone('UTC', ws + INTERVAL 600 SECOND), '%H:%M') AS "EndTime",
       avg(whole_price) AS "Average_price",
       count(*) FILTER (WHERE "Behaviour" = 'Up') AS "Ups",
       count(*) FILTER (WHERE "Behaviour" = 'Down') AS "Downs"
FROM w GROUP BY ALL
"""
