"""Jobs over the collector's tick files (the ``tick_lines`` table).

Each job takes a Spark session and the folder holding the tables and
returns a DataFrame.  The SQL constants state the same results for DuckDB
over the same tables and serve as checks of the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import DOWN, SAME, UP
from tidemark.operators.ticks import (
    exact_rounded_mean,
    line_quality,
    move_counts,
    parse_tick_lines,
    window_average,
    window_report,
    with_event_time,
)
from tidemark.schemas import TICK_SCHEMA_FRACTIONAL
from tidemark.workspace import materialize, read_table

REPORT_COLUMNS = ("StartTime", "EndTime", "Average_price", "Ups", "Downs")


def tick_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick-file lines, spread over the task slots before they are parsed."""
    return read_table(spark, tables_dir, "tick_lines")


def timed_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks of the tick-file lines with their parsed event time."""
    lines = tick_lines(spark, tables_dir)
    return with_event_time(parse_tick_lines(lines))


def tick_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks read with the declared three-field schema, one row per tick line."""
    lines = tick_lines(spark, tables_dir)
    return parse_tick_lines(lines)


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick's ``Timestamp`` text parsed as a UTC event time, or null."""
    return timed_ticks(spark, tables_dir).select("line_id", "event_time")


def price_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute report per asset: mean stored price and Up / Down counts."""
    report = window_report(timed_ticks(spark, tables_dir), "10 minutes")
    return report.orderBy("window_start", "asset")


def price_window_report_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-column report over all assets pooled, in window order."""
    report = window_report(timed_ticks(spark, tables_dir), "10 minutes", keys=())
    return report.orderBy("window_start").select(*REPORT_COLUMNS)


def window_first_n(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` earliest pooled ten-minute windows, as the report display shows them."""
    report = window_report(timed_ticks(spark, tables_dir), "10 minutes", keys=())
    return report.orderBy("window_start").limit(n).select("window_start", *REPORT_COLUMNS)


def window_average_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick count, priced count and mean stored price per asset and ten minutes."""
    return window_average(timed_ticks(spark, tables_dir), "10 minutes")


def window_move_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-label counts per asset and ten minutes."""
    return move_counts(timed_ticks(spark, tables_dir), "10 minutes")


def window_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over ten-minute windows sliding every five minutes."""
    return window_report(timed_ticks(spark, tables_dir), "10 minutes", "5 minutes")


def window_half_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with thirty-minute tumbling windows."""
    return window_report(timed_ticks(spark, tables_dir), "30 minutes")


def window_hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with one-hour tumbling windows."""
    return window_report(timed_ticks(spark, tables_dir), "1 hour")


def window_fractional_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute mean price with prices read as fractional numbers."""
    lines = tick_lines(spark, tables_dir)
    ticks = with_event_time(parse_tick_lines(lines, schema=TICK_SCHEMA_FRACTIONAL))
    return window_average(ticks, "10 minutes", with_ticks=False)


def window_average_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-minute report with the mean rounded exactly to two decimals."""
    return window_report(timed_ticks(spark, tables_dir), "10 minutes", average=exact_rounded_mean("Price", 2))


def tick_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick file, counts of lines a reader skips or that carry unusable fields."""
    from tidemark.operators.series import previous_values

    lines = tick_lines(spark, tables_dir).select("line_id", "file_name", "line_no", "line")
    with_prev = previous_values(
        lines,
        keys=["file_name"],
        order=["line_no"],
        values=["line"],
        bucket=F.floor(F.col("line_no") / F.lit(65536)),
    )
    classified = with_event_time(line_quality(with_prev))
    is_tick = F.col("kind") == "tick"
    known = F.coalesce(F.col("Behaviour").isin(UP, DOWN, SAME), F.lit(False))
    repeat = (F.col("kind") != "blank") & F.coalesce(F.col("line") == F.col("prev_line"), F.lit(False))
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(F.col("kind") == "bracket").alias("bracket"),
        F.count_if(F.col("kind") == "not_json").alias("not_json"),
        F.count_if(is_tick & F.col("event_time").isNull()).alias("bad_time"),
        F.count_if(is_tick & F.col("Price").isNull()).alias("null_price"),
        F.count_if(is_tick & ~known).alias("other_label"),
        F.count_if(repeat).alias("repeats"),
    )


def tick_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick file, stored labels that the stored prices rule out.

    The collector labels untruncated prices and stores whole ones, so equal
    stored prices may carry any label.  But a stored price above the previous
    tick's means the untruncated price rose too, so its label must be ``Up``;
    below means ``Down``.  ``contradictions`` counts ticks labelled the other
    way; ``restarts`` counts ``Same`` after a change, which a collector
    restart inside the file produces.  Ticks are compared with the previous
    tick of the same file (line order) when both prices are known.
    """
    from tidemark.operators.series import previous_values

    parsed = parse_tick_lines(tick_lines(spark, tables_dir), keep=("line_id", "file_name", "line_no"))
    ticks = materialize(parsed.select("file_name", "line_no", "Behaviour", "Price"), "tick_label_audit")
    with_prev = previous_values(
        ticks,
        keys=["file_name"],
        order=["line_no"],
        values=["Price"],
        bucket=F.floor(F.col("line_no") / F.lit(65536)),
    )
    known = F.col("Price").isNotNull() & F.col("prev_Price").isNotNull()
    rose = known & (F.col("Price") > F.col("prev_Price"))
    fell = known & (F.col("Price") < F.col("prev_Price"))
    label = F.col("Behaviour")
    return with_prev.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(known).alias("compared"),
        F.count_if((rose & (label == DOWN)) | (fell & (label == UP))).alias("contradictions"),
        F.count_if((rose | fell) & (label == SAME)).alias("restarts"),
    )


# DuckDB: tick lines parsed with the same rules (trim, one trailing comma,
# object check, declared field types) and their event time.
TICKS_CTE_SQL = r"""
trimmed AS (
    SELECT line_id, asset, file_name, line_no, line,
           regexp_replace(line, '^\s+|\s*,?\s*$', '', 'g') AS t
    FROM tick_lines
),
ticks AS (
    SELECT line_id, asset, file_name, line_no,
           json_extract_string(t, '$.Timestamp') AS "Timestamp",
           json_extract_string(t, '$.Behaviour') AS "Behaviour",
           CASE WHEN json_type(t, '$.Price') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(t, '$.Price') AS INTEGER) END AS "Price",
           CASE WHEN json_type(t, '$.Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN TRY_CAST(json_extract_string(t, '$.Price') AS DOUBLE) END AS price_fractional
    FROM trimmed
    WHERE (CASE WHEN json_valid(t) THEN json_type(t) END) = 'OBJECT'
),
timed AS (
    SELECT *,
           CASE WHEN regexp_full_match("Timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                THEN timezone('UTC', try_strptime("Timestamp", '%Y-%m-%d %H:%M:%S')) END AS event_time
    FROM ticks
)
"""


def _report_sql(width_seconds: int, keyed: bool = True, slide_seconds: int | None = None) -> str:
    key = "asset, " if keyed else ""
    if slide_seconds is None:
        starts = f"SELECT *, to_timestamp(floor(epoch(event_time) / {width_seconds}) * {width_seconds}) AS ws FROM timed WHERE event_time IS NOT NULL"
    else:
        k = width_seconds // slide_seconds
        starts = (
            f"SELECT t.*, to_timestamp((floor(epoch(event_time) / {slide_seconds}) - s.i) * {slide_seconds}) AS ws "
            f"FROM timed t, range(0, {k}) s(i) WHERE event_time IS NOT NULL"
        )
    return f"""
WITH {TICKS_CTE_SQL},
w AS ({starts})
SELECT {key}ws AS window_start, ws + INTERVAL {width_seconds} SECOND AS window_end,
       strftime(timezone('UTC', ws), '%H:%M') AS "StartTime",
       strftime(timezone('UTC', ws + INTERVAL {width_seconds} SECOND), '%H:%M') AS "EndTime",
       avg("Price") AS "Average_price",
       count(*) FILTER (WHERE "Behaviour" = 'Up') AS "Ups",
       count(*) FILTER (WHERE "Behaviour" = 'Down') AS "Downs"
FROM w GROUP BY {key}ws
"""


TICK_JSON_SCAN_SQL = f"""
WITH {TICKS_CTE_SQL}
SELECT line_id, asset, "Timestamp", "Behaviour", "Price" FROM ticks
"""

EVENT_TIME_PARSE_SQL = f"""
WITH {TICKS_CTE_SQL}
SELECT line_id, event_time FROM timed
"""

PRICE_WINDOW_REPORT_SQL = _report_sql(600)

PRICE_WINDOW_REPORT_POOLED_SQL = f"""
SELECT "StartTime", "EndTime", "Average_price", "Ups", "Downs" FROM ({_report_sql(600, keyed=False)})
"""

WINDOW_FIRST_N_SQL = f"""
SELECT window_start, "StartTime", "EndTime", "Average_price", "Ups", "Downs"
FROM ({_report_sql(600, keyed=False)}) ORDER BY window_start LIMIT 20
"""

WINDOW_SLIDING_SQL = _report_sql(600, slide_seconds=300)
WINDOW_HALF_HOUR_REPORT_SQL = _report_sql(1800)
WINDOW_HOURLY_REPORT_SQL = _report_sql(3600)

WINDOW_AVERAGE_SQL = f"""
WITH {TICKS_CTE_SQL}
SELECT asset, to_timestamp(floor(epoch(event_time) / 600) * 600) AS window_start,
       to_timestamp(floor(epoch(event_time) / 600) * 600 + 600) AS window_end,
       count(*) AS ticks, count("Price") AS priced, avg("Price") AS avg_price
FROM timed WHERE event_time IS NOT NULL GROUP BY ALL
"""

WINDOW_FRACTIONAL_AVERAGE_SQL = f"""
WITH {TICKS_CTE_SQL}
SELECT asset, to_timestamp(floor(epoch(event_time) / 600) * 600) AS window_start,
       to_timestamp(floor(epoch(event_time) / 600) * 600 + 600) AS window_end,
       count(price_fractional) AS priced, avg(price_fractional) AS avg_price
FROM timed WHERE event_time IS NOT NULL GROUP BY ALL
"""

WINDOW_MOVE_COUNTS_SQL = f"""
WITH {TICKS_CTE_SQL}
SELECT asset, to_timestamp(floor(epoch(event_time) / 600) * 600) AS window_start,
       count(*) FILTER (WHERE "Behaviour" = 'Up') AS ups,
       count(*) FILTER (WHERE "Behaviour" = 'Down') AS downs,
       count(*) FILTER (WHERE "Behaviour" = 'Same') AS sames,
       count(*) FILTER (WHERE "Behaviour" IS NULL OR "Behaviour" NOT IN ('Up', 'Down', 'Same')) AS others,
       count(*) AS ticks
FROM timed WHERE event_time IS NOT NULL GROUP BY ALL
"""

WINDOW_AVERAGE_ROUNDED_SQL = f"""
WITH {TICKS_CTE_SQL},
w AS (SELECT *, to_timestamp(floor(epoch(event_time) / 600) * 600) AS ws FROM timed WHERE event_time IS NOT NULL)
SELECT asset, ws AS window_start, ws + INTERVAL 600 SECOND AS window_end,
       strftime(timezone('UTC', ws), '%H:%M') AS "StartTime",
       strftime(timezone('UTC', ws + INTERVAL 600 SECOND), '%H:%M') AS "EndTime",
       CASE WHEN count("Price") > 0 THEN
            sign(sum("Price")) * ((abs(sum("Price")::HUGEINT) * 200 + count("Price")) // (2 * count("Price"))) / 100.0
       END::DOUBLE AS "Average_price",
       count(*) FILTER (WHERE "Behaviour" = 'Up') AS "Ups",
       count(*) FILTER (WHERE "Behaviour" = 'Down') AS "Downs"
FROM w GROUP BY ALL
"""

TICK_FILE_QUALITY_SQL = f"""
WITH {TICKS_CTE_SQL},
lines AS (
    SELECT l.file_name, l.line_no, l.line,
           CASE WHEN regexp_full_match(l.line, '\\s*') THEN 'blank'
                WHEN regexp_replace(l.line, '^\\s+|\\s+$', '', 'g') IN ('[', ']') THEN 'bracket'
                WHEN t.line_id IS NOT NULL THEN 'tick' ELSE 'not_json' END AS kind,
           t.event_time, t."Price", t."Behaviour",
           lag(l.line) OVER (PARTITION BY l.file_name ORDER BY l.line_no) AS prev_line
    FROM tick_lines l LEFT JOIN timed t USING (line_id)
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank,
       count(*) FILTER (WHERE kind = 'bracket') AS bracket,
       count(*) FILTER (WHERE kind = 'not_json') AS not_json,
       count(*) FILTER (WHERE kind = 'tick' AND event_time IS NULL) AS bad_time,
       count(*) FILTER (WHERE kind = 'tick' AND "Price" IS NULL) AS null_price,
       count(*) FILTER (WHERE kind = 'tick' AND ("Behaviour" IS NULL OR "Behaviour" NOT IN ('Up', 'Down', 'Same'))) AS other_label,
       count(*) FILTER (WHERE kind <> 'blank' AND line = prev_line) AS repeats
FROM lines GROUP BY file_name
"""

TICK_LABEL_AUDIT_SQL = f"""
WITH {TICKS_CTE_SQL},
p AS (SELECT file_name, "Price", "Behaviour",
             lag("Price") OVER (PARTITION BY file_name ORDER BY line_no) AS prev FROM ticks)
SELECT file_name, count(*) AS ticks,
       count(*) FILTER (WHERE "Price" IS NOT NULL AND prev IS NOT NULL) AS compared,
       count(*) FILTER (WHERE ("Price" > prev AND "Behaviour" = 'Down') OR ("Price" < prev AND "Behaviour" = 'Up')) AS contradictions,
       count(*) FILTER (WHERE "Price" <> prev AND "Behaviour" = 'Same') AS restarts
FROM p GROUP BY file_name
"""
