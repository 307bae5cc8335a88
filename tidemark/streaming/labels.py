"""Labelling quotes as they land, with the last price per asset carried across micro-batches.

Streams reject ``lag``, so each micro-batch is labelled as a table: inside the
batch, every valid reading takes the previous reading of its asset in seq
(landing) order from the bucketed ``previous_values`` operator, which spreads
a hot asset over many tasks.  The first reading of an asset in the batch
takes the asset's last labelled price from a small state table (one row per
asset: last seq and last price), kept as an epoch-versioned table so that a
replayed batch starts from the same state.  Readings whose seq is not above
the stored one (copies landed again) are skipped, so the labels do not
depend on where the micro-batches are cut or on restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import direction
from tidemark.operators.series import previous_values

LABEL_STATE_SCHEMA = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("last_price", T.DoubleType()),
    ]
)

SEQ_BUCKET = 1 << 16


def label_batch(readings: DataFrame, state: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Label one batch of valid readings (``seq, asset, fetched_at, price``) in landing order.

    ``state`` holds the last labelled seq and price per asset from earlier
    batches.  The result adds ``prev_price`` and ``Behaviour``.
    """
    known = readings.join(state, "asset", "left")
    fresh = known.where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
    with_prev = previous_values(
        fresh,
        keys=["asset"],
        order=["seq"],
        values=["price"],
        bucket=F.floor(F.col("seq") / F.lit(seq_bucket)),
        drop_repeats=True,
    )
    prev_price = F.coalesce(F.col("prev_price"), F.col("last_price"))
    return with_prev.select(
        "seq",
        "asset",
        "fetched_at",
        "price",
        prev_price.alias("prev_price"),
        direction(F.col("price"), prev_price).alias("Behaviour"),
    )


def next_state(state: DataFrame, labelled: DataFrame) -> DataFrame:
    """The state after a batch: per asset, the seq and price of its last labelled reading."""
    latest = labelled.select("asset", F.col("seq").alias("last_seq"), F.col("price").alias("last_price"))
    both = state.unionByName(latest)
    merged = both.groupBy("asset").agg(F.max_by(F.struct("last_seq", "last_price"), F.col("last_seq")).alias("s"))
    return merged.select("asset", "s.last_seq", "s.last_price")
