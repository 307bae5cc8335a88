"""As-of joins: each row beside the latest event of its series at or before it.

Rows and events of a series are cut into time buckets, so one long series is
shared by many tasks.  Within a bucket the latest event is carried down in
order; rows before their bucket's first event take the last one of an earlier
bucket, from a small table with a row per series and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import floor_to


def with_latest_event(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    order: Sequence[str],
    values: Sequence[str],
    bucket_seconds: int = 60,
) -> DataFrame:
    """Add ``values`` of the latest event whose ``event_time`` is at or before ``row_time``.

    Events with equal times come in ``order``.  Rows without an earlier event
    in their series (equal ``keys``) get nulls.  Times are not null.  Both
    sides are read twice, so costly ones should be written tables.
    """
    keys, bucket = list(keys), "_bucket"
    event = F.struct(*[F.col(v) for v in values])
    # At equal times an event comes before a row: false sorts before true.
    left = rows.select(*keys, F.col(row_time).alias("_at"), F.lit(True).alias("_is_row"), F.struct(*rows.columns).alias("_row"))
    right = events.select(*keys, F.col(event_time).alias("_at"), F.lit(False).alias("_is_row"), F.struct(*order).alias("_order"), event.alias("_event"))
    both = left.unionByName(right, allowMissingColumns=True).withColumn(bucket, floor_to("_at", bucket_seconds))

    inside = Window.partitionBy(*keys, bucket).orderBy("_at", "_is_row", "_order").rowsBetween(Window.unboundedPreceding, 0)
    nearest = both.withColumn("_here", F.last("_event", ignorenulls=True).over(inside)).where("_is_row")

    last = F.max_by("_event", F.when(~F.col("_is_row"), F.struct("_at", "_order"))).alias("_last")
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*keys, bucket).agg(last).select(*keys, bucket, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))

    found = nearest.join(carried, [*keys, bucket]).withColumn("_event", F.coalesce("_here", "_carried"))
    return found.select("_row.*", *[F.col(f"_event.{v}").alias(v) for v in values])
