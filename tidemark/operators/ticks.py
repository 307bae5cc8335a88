"""Tick records: parsing tick-file lines and summarising ticks over time windows.

A tick file is written by the collector as JSON lines; some files are a
bracketed array with a comma after each object.  Both shapes are read line
by line: a line is a tick when, trimmed of white space and one trailing
comma, it is a JSON object.  Fields are read with the declared schema, so a
fractional, quoted or out-of-range ``Price`` becomes null while the other
fields survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import (
    DOWN,
    SAME,
    UP,
    clock_label,
    is_blank,
    is_json_object,
    parse_event_time,
    trim_json_line,
)
from tidemark.operators.common import evaluate_once
from tidemark.schemas import TICK_SCHEMA


def parse_tick_lines(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("line_id", "asset"),
    schema: T.StructType = TICK_SCHEMA,
) -> DataFrame:
    """One row per tick line: the kept columns plus the schema's fields.

    Quoted ``NaN`` and ``Infinity`` are not numbers here, so a fractional
    price read from them is null like any other quoted price.
    """
    options = {"allowNonNumericNumbers": "false"}
    text = F.col("_tick_text")
    trimmed = lines.select(*keep, trim_json_line(F.col(line_col)).alias("_tick_text"))
    parsed = evaluate_once(
        trimmed, {"_is_tick": is_json_object(text), "_tick": F.from_json(text, schema, options)}
    )
    return parsed.where(F.col("_is_tick")).select(
        *keep, *[F.col(f"_tick.{f.name}").alias(f.name) for f in schema.fields]
    )


def with_event_time(ticks: DataFrame, text_col: str = "Timestamp", out: str = "event_time") -> DataFrame:
    """Add the tick's parsed UTC event time; unparseable text gives null."""
    return ticks.withColumn(out, parse_event_time(F.col(text_col)))


def _label_count(label: str) -> Column:
    return F.count_if(F.col("Behaviour") == F.lit(label))


def window_groups(
    ticks: DataFrame,
    duration: str = "10 minutes",
    slide: str | None = None,
    keys: Sequence[str] = ("asset",),
    time_col: str = "event_time",
):
    """Group timed ticks by keys and epoch-aligned window; null times are dropped."""
    win = F.window(F.col(time_col), duration, slide) if slide else F.window(F.col(time_col), duration)
    return ticks.where(F.col(time_col).isNotNull()).groupBy(*keys, win.alias("window"))


def window_report(
    ticks: DataFrame,
    duration: str = "10 minutes",
    slide: str | None = None,
    keys: Sequence[str] = ("asset",),
    time_col: str = "event_time",
    average: Column | None = None,
) -> DataFrame:
    """Average stored price and Up / Down counts per key and window.

    Labels are counted as stored (exact text), never recomputed; the mean
    is unrounded unless ``average`` supplies another measure.
    """
    avg_expr = average if average is not None else F.avg("Price")
    grouped = window_groups(ticks, duration, slide, keys, time_col).agg(
        avg_expr.alias("Average_price"), _label_count(UP).alias("Ups"), _label_count(DOWN).alias("Downs")
    )
    return grouped.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        clock_label(F.col("window.start")).alias("StartTime"),
        clock_label(F.col("window.end")).alias("EndTime"),
        "Average_price",
        "Ups",
        "Downs",
    )


def exact_rounded_mean(values: str = "Price", decimals: int = 2) -> Column:
    """Mean of whole numbers rounded half away from zero, free of floating error.

    Sum and count are combined as exact decimals with an integral division;
    the result is the double nearest the rounded decimal value, null when
    there is no value.
    """
    scale = 10**decimals
    v = f"`{values}`"
    return F.expr(
        f"CASE WHEN count({v}) > 0 THEN signum(sum({v})) * "
        f"((abs(CAST(sum({v}) AS DECIMAL(38,0))) * {2 * scale} + count({v})) div (2 * count({v})))"
        f" / {float(scale)} END"
    )


def move_counts(ticks: DataFrame, duration: str = "10 minutes", keys: Sequence[str] = ("asset",)) -> DataFrame:
    """Exact-label counts per key and window; other labels, null included, count as others."""
    known = F.col("Behaviour").isin(UP, DOWN, SAME)
    return window_groups(ticks, duration, None, keys).agg(
        _label_count(UP).alias("ups"),
        _label_count(DOWN).alias("downs"),
        _label_count(SAME).alias("sames"),
        F.count_if(~F.coalesce(known, F.lit(False))).alias("others"),
        F.count(F.lit(1)).alias("ticks"),
    ).select(*keys, F.col("window.start").alias("window_start"), "ups", "downs", "sames", "others", "ticks")


def window_average(
    ticks: DataFrame, duration: str = "10 minutes", keys: Sequence[str] = ("asset",), with_ticks: bool = True
) -> DataFrame:
    """Tick count, priced count and unrounded mean price per key and window."""
    aggs = [F.count(F.col("Price")).alias("priced"), F.avg("Price").alias("avg_price")]
    if with_ticks:
        aggs.insert(0, F.count(F.lit(1)).alias("ticks"))
    out = window_groups(ticks, duration, None, keys).agg(*aggs)
    cols = ["ticks", "priced", "avg_price"] if with_ticks else ["priced", "avg_price"]
    return out.select(
        *keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *cols
    )


def line_quality(lines: DataFrame) -> DataFrame:
    """Per-line classification used by file quality reports.

    Adds ``kind`` (blank, bracket, not_json or tick) and the parsed tick
    fields for tick lines.
    """
    ws_trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    text = F.col("_tick_text")
    staged = evaluate_once(
        lines.withColumn("_tick_text", trim_json_line(F.col("line"))),
        {
            "_blank": is_blank("line"),
            "_bracket": ws_trimmed.isin("[", "]"),
            "_is_tick": is_json_object(text),
            "_tick": F.from_json(text, TICK_SCHEMA, {"allowNonNumericNumbers": "false"}),
        },
    )
    kind = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_bracket"), F.lit("bracket"))
        .when(F.col("_is_tick"), F.lit("tick"))
        .otherwise(F.lit("not_json"))
    )
    tick = F.when(kind == "tick", F.col("_tick"))
    return staged.select(
        *lines.columns,
        kind.alias("kind"),
        tick.getField("Timestamp").alias("Timestamp"),
        tick.getField("Behaviour").alias("Behaviour"),
        tick.getField("Price").alias("Price"),
    )
