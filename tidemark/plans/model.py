"""A model of the next tick's direction, learnt from labelled price series.

Series come from two places: the quote responses (one series per asset,
labelled by this library) and the collector's tick files (one series per
file, labels as the collector stored them).  For every tick after the first
of its series, the features are the last ``LAGS`` relative price changes and
the last ``LAGS`` labels before it (+1 Up, -1 Down, 0 otherwise); the target
is its own label.  A multinomial logistic regression is
trained with Spark ML on the earlier part of the time range and scored on
the later part, so no future tick informs a prediction of the past.

The result is one row per asset (and one with a null asset for all) with
held-out accuracy beside two naive baselines: always predicting the most
frequent training label, and predicting the current tick's label again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import DOWN, SAME, UP, floor_to
from tidemark.operators.series import previous_rows
from tidemark.operators.ticks import parse_tick_lines, with_event_time
from tidemark.plans.quotes import labelled_readings
from tidemark.plans.ticks import tick_lines
from tidemark.workspace import materialize

LAGS = 3
LABELS = (UP, DOWN, SAME)
HOLD_OUT_SHARE = 0.2


def _label_code(c) -> F.Column:
    return F.when(c == UP, 1.0).when(c == DOWN, -1.0).otherwise(0.0)


def _label_index(c) -> F.Column:
    return F.when(c == UP, 0.0).when(c == DOWN, 1.0).when(c == SAME, 2.0)


def series_features(
    series: DataFrame, key: str, order: list[str], lags: int = LAGS, bucket: F.Column | None = None
) -> DataFrame:
    """Features from the ticks before each tick, and its own label as the target.

    Every tick but the first of its series gives a row.  ``bucket`` cuts a
    series into pieces that don't decrease along ``order`` (minutes of event
    time unless given), so that a long one is spread over many tasks; the
    ticks before a piece are carried into it.  Changes and labels from before
    the start of a series count as no change.
    """
    bucket = floor_to(F.col("event_time"), 60) if bucket is None else bucket
    known = previous_rows(series, key, order, ["price", "Behaviour"], lags + 1, bucket)
    back = lambda i, field: F.try_element_at("previous", F.lit(-i)).getField(field)
    cols = []
    for i in range(1, lags + 1):
        older = back(i + 1, "price")
        change = F.when(older != 0, (back(i, "price") - older) / F.abs(older))
        cols.append(F.coalesce(change, F.lit(0.0)).alias(f"change_{i}"))
        cols.append(_label_code(back(i, "Behaviour")).alias(f"label_{i}"))
    return known.where(F.size("previous") > 0).select(
        "asset", "event_time", back(1, "Behaviour").alias("last_label"), *cols, _label_index(F.col("Behaviour")).alias("target")
    )


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows from the quote series and the tick-file series."""
    quotes = labelled_readings(spark, tables_dir).select(
        "asset", F.col("fetched_at").alias("event_time"), "seq", "price", "Behaviour"
    )
    from_quotes = series_features(quotes, "asset", ["event_time", "seq"])
    lines = tick_lines(spark, tables_dir)
    ticks = with_event_time(parse_tick_lines(lines, keep=("line_id", "asset", "file_name", "line_no")))
    usable = ticks.where(
        F.col("event_time").isNotNull() & F.col("Price").isNotNull() & F.col("Behaviour").isin(*LABELS)
    ).select("asset", "file_name", "line_no", "event_time", F.col("Price").cast("double").alias("price"), "Behaviour")
    from_files = series_features(usable, "file_name", ["line_no"], bucket=F.floor(F.col("line_no") / 1000))
    return from_quotes.unionByName(from_files)


def next_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the next-direction model per asset and overall."""
    rows = materialize(training_rows(spark, tables_dir), "next_direction_rows")
    return train_and_score(rows)


def train_and_score(rows: DataFrame, hold_out_share: float = HOLD_OUT_SHARE) -> DataFrame:
    """Fit on the earlier rows, score the later ones, and summarise accuracy per asset and overall."""
    rows = rows.withColumn("_t", F.unix_seconds("event_time"))
    cutoff = rows.approxQuantile("_t", [1 - hold_out_share], 0.001)[0]
    train = rows.where(F.col("_t") < F.lit(cutoff))
    test = rows.where(F.col("_t") >= F.lit(cutoff))
    features = [f"{kind}_{i}" for i in range(1, LAGS + 1) for kind in ("change", "label")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            LogisticRegression(labelCol="target", family="multinomial", maxIter=25, tol=1e-4, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    most_common = train.groupBy("target").count().orderBy(F.col("count").desc(), "target").first()
    if most_common is None:
        raise ValueError("no training rows before the hold-out cut; the series are too short to model")
    top = most_common["target"]
    judged = model.transform(test).select(
        "asset",
        (F.col("prediction") == F.col("target")).cast("int").alias("hit"),
        (F.lit(top) == F.col("target")).cast("int").alias("majority_hit"),
        (_label_index(F.col("last_label")) == F.col("target")).cast("int").alias("repeat_hit"),
    )
    return judged.rollup("asset").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("hit").alias("accuracy"),
        F.avg("majority_hit").alias("majority_baseline"),
        F.avg("repeat_hit").alias("repeat_baseline"),
    )
