"""Jobs that keep stored ticks right: archiving raw files, checking them against quotes, correcting labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import DOWN, SAME, UP, floor_to, parse_event_time, utc_day
from tidemark.operators.asof import with_latest_event
from tidemark.operators.ticks import line_quality, parse_tick_lines, with_event_time
from tidemark.plans.quotes import READINGS_CTE_SQL, labelled_readings, parsed_readings
from tidemark.plans.streams import LANDING_ORDER_TICKS_CTE_SQL, stream_quotes_to_ticks
from tidemark.plans.ticks import TICKS_CTE_SQL
from tidemark.workspace import materialize, new_run_dir, read_table

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("Behaviour", T.StringType()),
        T.StructField("Price", T.IntegerType()),
        T.StructField("asset", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)


def tick_quote_crosscheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each priced tick beside the latest valid quote of its asset at that second.

    The collector stamps ticks with the second of the quote, so a stored
    price that differs from that quote's, or a quote much older than its
    tick, shows where the tick files and the landed quotes disagree.
    """
    ticks = with_event_time(parse_tick_lines(read_table(spark, tables_dir, "tick_lines")))
    usable = ticks.where(F.col("Price").isNotNull() & F.col("event_time").isNotNull())
    ticks = materialize(usable.select("line_id", "asset", "event_time", "Price"), "crosscheck_ticks")
    quotes = parsed_readings(spark, tables_dir).select(
        "asset",
        "fetched_at",
        floor_to("fetched_at", 1).alias("quote_second"),
        F.col("seq").alias("quote_seq"),
        F.col("price").alias("quote_price"),
    )
    found = with_latest_event(
        ticks,
        quotes,
        keys=["asset"],
        row_time="event_time",
        event_time="quote_second",
        order=["fetched_at", "quote_seq"],
        values=["quote_seq", "quote_price", "quote_second"],
    )
    return found.select(
        "line_id",
        "asset",
        "event_time",
        "Price",
        "quote_seq",
        "quote_price",
        (F.unix_seconds("event_time") - F.unix_seconds("quote_second")).alias("age_seconds"),
        (F.col("Price") - F.col("quote_price")).alias("difference"),
    )


def refusal_reason() -> Column:
    """Why a classified line holds no usable tick; null when it does, or holds nothing to lose."""
    return (
        F.when(F.col("kind").isin("blank", "bracket"), None)
        .when(F.col("kind") == "not_json", F.lit("not_json"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(F.col("Price").isNull(), F.lit("no_price"))
        .when(~F.coalesce(F.col("Behaviour").isin(UP, DOWN, SAME), F.lit(False)), F.lit("other_label"))
    )


class UnbalancedArchiveError(RuntimeError):
    """The lines of an archive run don't add up to the lines that it read."""


def archive_ticks(lines: DataFrame, archive: str, quarantine: str) -> dict[str, int]:
    """Write usable ticks to ``archive`` and refused lines, with the reason, to ``quarantine``.

    The archive is split by asset and UTC day.  Equal ticks of one file are
    one reading written more than once, of which the first line is kept.
    Returns how many lines were kept, repeats, quarantined, blank and
    brackets; raises ``UnbalancedArchiveError`` unless these, counted in what
    was written, add up to all lines.
    """
    spark = lines.sparkSession
    timed = line_quality(lines.select("line_id", "asset", "file_name", "line")).withColumn("event_time", parse_event_time("Timestamp"))
    judged = materialize(timed.withColumn("reason", refusal_reason()), "archive_lines")

    usable = judged.where((F.col("kind") == "tick") & F.col("reason").isNull())
    readings = usable.groupBy("file_name", "event_time", "Behaviour", "Price").agg(
        F.min(F.struct("line_id", "asset")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    kept = readings.select("first.*", "file_name", "event_time", "Behaviour", "Price", utc_day("event_time").alias("day"))
    kept.select(*ARCHIVE_SCHEMA.fieldNames()).hint("rebalance", "asset", "day").write.partitionBy("asset", "day").parquet(archive)
    judged.where(F.col("reason").isNotNull()).select("line_id", "asset", "file_name", "line", "reason").write.parquet(quarantine)

    kinds = {r["kind"]: r["count"] for r in judged.groupBy("kind").count().collect()}
    counts = {
        "kept": read_archive(spark, archive).count(),
        "repeats": readings.agg(F.sum(F.col("copies") - 1)).first()[0] or 0,
        "quarantined": spark.read.parquet(quarantine).count(),
        "blank": kinds.get("blank", 0),
        "brackets": kinds.get("bracket", 0),
    }
    total = lines.count()
    if sum(counts.values()) != total:
        raise UnbalancedArchiveError(f"{total} lines were read, but {counts} were accounted for")
    return counts


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The ticks of an archive, with the day that each is filed under."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)


def tick_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick files archived as typed ticks, one row per reading, unusable lines set apart."""
    run = new_run_dir(spark, "tick_archive")
    archive_ticks(read_table(spark, tables_dir, "tick_lines"), f"{run}/archive", f"{run}/quarantine")
    return read_archive(spark, f"{run}/archive").select("line_id", "asset", "file_name", "event_time", "Behaviour", "Price")


def label_corrections(stored: DataFrame, settled: DataFrame) -> DataFrame:
    """Stored ticks whose label differs from the settled one of the same seq."""
    right = settled.select("seq", F.col("Behaviour").alias("settled"))
    both = stored.select("seq", "asset", "Timestamp", F.col("Behaviour").alias("streamed")).join(right, "seq")
    return both.where(F.col("streamed") != F.col("settled"))


def correct_labels(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Stored ticks with the settled label where one is listed, and otherwise as they were."""
    listed = corrections.select("seq", "settled")
    return stored.join(listed, "seq", "left").withColumn("Behaviour", F.coalesce("settled", "Behaviour")).select(*stored.columns)


def late_quote_corrections(spark: SparkSession, tables_dir: str, corrected: str | None = None) -> DataFrame:
    """Labels that the stream gave before all quotes had landed, and what they should have been.

    A stream compares a quote with the one that landed before it.  Once late
    quotes are in, each belongs beside the one polled before it.  The changes
    are written first; the streamed ticks with these changes then become the
    table ``corrected`` (in the run folder when not given).
    """
    run = new_run_dir(spark, "late_quote_corrections")
    stored = stream_quotes_to_ticks(spark, tables_dir)
    label_corrections(stored, labelled_readings(spark, tables_dir)).write.parquet(f"{run}/corrections")
    corrections = spark.read.parquet(f"{run}/corrections")
    correct_labels(stored, corrections).write.parquet(corrected or f"{run}/ticks")
    return corrections.select("seq", "asset", "Timestamp", "streamed", "settled")


# DuckDB: the same results from the raw tables.
_PARSED_SQL = TICKS_CTE_SQL.replace("ticks AS (", "ticks AS MATERIALIZED (")

TICK_QUOTE_CROSSCHECK_SQL = f"""
WITH {_PARSED_SQL}, {READINGS_CTE_SQL},
t AS (SELECT line_id, asset, event_time, "Price" FROM timed WHERE "Price" IS NOT NULL AND event_time IS NOT NULL),
q AS (SELECT asset, seq, price, date_trunc('second', fetched_at) AS quote_second,
             row_number() OVER (PARTITION BY asset, date_trunc('second', fetched_at) ORDER BY fetched_at DESC, seq DESC) AS n FROM readings),
last_of_second AS (SELECT * FROM q WHERE n = 1)
SELECT t.line_id, t.asset, t.event_time, t."Price", q.seq AS quote_seq, q.price AS quote_price,
       (epoch(t.event_time) - epoch(q.quote_second))::BIGINT AS age_seconds, t."Price" - q.price AS difference
FROM t ASOF LEFT JOIN last_of_second q ON t.asset = q.asset AND t.event_time >= q.quote_second
"""

TICK_ARCHIVE_SQL = f"""
WITH {_PARSED_SQL}
SELECT min(line_id) AS line_id, asset, file_name, event_time, "Behaviour", "Price"
FROM timed
WHERE event_time IS NOT NULL AND "Price" IS NOT NULL AND "Behaviour" IN ('Up', 'Down', 'Same')
GROUP BY ALL
"""

LATE_QUOTE_CORRECTIONS_SQL = f"""
WITH {LANDING_ORDER_TICKS_CTE_SQL}
SELECT seq, l.asset, l."Timestamp", l."Behaviour" AS streamed, q."Behaviour" AS settled
FROM landed_ticks l JOIN quote_ticks q USING (seq) WHERE l."Behaviour" <> q."Behaviour"
"""
