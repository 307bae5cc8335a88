"""Ordered series: previous values and direction labels without one-task hot keys.

A plain ``lag`` over ``Window.partitionBy(key)`` sends a whole series to
one task, and one asset may hold a large share of all rows.  Here every
series is cut into buckets (for example hours of its event time) that are
monotone in the series order.  ``lag`` runs inside each (key, bucket)
partition; the first row of a bucket takes its previous value from the last
row of the nearest earlier non-empty bucket, found on the small table of
per-bucket last rows (one row per key and bucket, by a partial aggregate).  Spark's adaptive
planner broadcasts that table when its measured size allows, otherwise it is
joined by sort-merge on the partitioning the window already produced.

The per-bucket table is planned as a second read of the input, so callers
whose input is costly to compute (parsed payloads) write it once as a
compact table first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import SAME, direction, floor_to


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
    drop_repeats: bool = False,
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: its value on the previous row of the series.

    ``keys`` identify a series and ``order`` sorts it; ``bucket`` must not
    decrease along that order.  The first row of a series gets nulls.  With
    ``drop_repeats``, rows equal to the previous row on ``order`` (copies of
    one landing) are kept once; this reuses the window's own partitioning
    instead of a separate de-duplicating shuffle.  Otherwise ties in
    ``order`` must not occur.
    """
    keys = list(keys)
    order = list(order)
    values = list(values)
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    last_rows = staged.groupBy(*keys, b).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    if drop_repeats:
        here = F.struct(*order)
        repeated = F.coalesce(here == F.lag(here).over(inner), F.lit(False))
        staged = staged.withColumn("_repeat", repeated).where(~F.col("_repeat")).drop("_repeat")
    lagged = staged.select(
        "*",
        (F.row_number().over(inner) == 1).alias("_first_in_bucket"),
        *[F.lag(v).over(inner).alias(f"_lag_{v}") for v in values],
    )
    across = Window.partitionBy(*keys).orderBy(b)
    carried = last_rows.select(*keys, b, F.lag("_last").over(across).alias("_carried"))
    joined = lagged.join(carried, on=keys + [b], how="left")
    prev_cols = [
        F.when(F.col("_first_in_bucket"), F.col(f"_carried.{v}")).otherwise(F.col(f"_lag_{v}")).alias(f"{prefix}{v}")
        for v in values
    ]
    return joined.select(*df.columns, *prev_cols)


def previous_rows(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], most: int, bucket: Column) -> DataFrame:
    """Add ``previous``: ``values`` of up to ``most`` rows before each row of its series, the nearest last.

    ``bucket`` must not decrease along ``order``.  Each bucket's last rows
    are carried into the buckets after it, so no task holds a whole series.
    """
    staged = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    here = F.collect_list(F.struct(*values)).over(inner.rowsBetween(-most, -1))
    ends = staged.withColumn("_end", F.lead(F.lit(1), most).over(inner).isNull()).where("_end").groupBy(key, "_bucket").agg(
        F.array_sort(F.collect_list(F.struct(*order, F.struct(*values).alias("_values")))).alias("_rows")
    )
    across = Window.partitionBy(key).orderBy("_bucket").rowsBetween(-most, -1)
    carried = ends.select(key, "_bucket", F.flatten(F.collect_list("_rows._values").over(across)).alias("_carried"))
    every = F.concat("_carried", "previous")
    last = F.slice(every, F.greatest(F.size(every) - most + 1, F.lit(1)), F.lit(most))
    return staged.withColumn("previous", here).join(carried, [key, "_bucket"]).withColumn("previous", last).drop("_carried", "_bucket")


def label_series(
    df: DataFrame,
    keys: Sequence[str] = ("asset",),
    time_col: str = "fetched_at",
    tie_col: str = "seq",
    price_col: str = "price",
    first_label: str = SAME,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Add ``prev_seq``, ``prev_price`` and ``Behaviour`` to an ordered price series.

    Each key is one series, ordered by (time, tie-break).  Only valid
    readings should be passed: the previous price is that of the previous
    row given.  Copies of one reading (same time and tie-break) count once.
    """
    with_prev = previous_values(
        df,
        keys=keys,
        order=[time_col, tie_col],
        values=[tie_col, price_col],
        bucket=floor_to(F.col(time_col), bucket_seconds),
        drop_repeats=True,
    )
    return with_prev.withColumn(
        "Behaviour", direction(F.col(price_col), F.col(f"prev_{price_col}"), first_label)
    )


def longest_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    label_col: str,
    labels: Sequence[str],
    out_names: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Longest run of consecutive rows carrying each label, per key group.

    ``bucket`` cuts each group into ordered pieces (for example hours of a
    day); it must not decrease along ``order``.  Runs are found inside each
    (group, bucket) with gaps and islands: the difference of a row's rank in
    the bucket and its rank among rows of the same label is constant along a
    run.  Each bucket is summarised by its size and, per label, the run at
    its start, the run at its end and its longest run.  The summaries of a
    group, at most one per bucket, are then folded in bucket order: a run
    may continue across buckets that hold nothing else.
    """
    keys = list(keys)
    order = list(order)
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    in_bucket = Window.partitionBy(*keys, b).orderBy(*order)
    same_label = Window.partitionBy(*keys, b, label_col).orderBy(*order)
    ranked = staged.select(
        *keys,
        b,
        label_col,
        F.row_number().over(in_bucket).alias("_rn"),
        (F.row_number().over(in_bucket) - F.row_number().over(same_label)).alias("_island"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys, b)).alias("_n"),
    )
    runs = ranked.groupBy(*keys, b, label_col, "_island").agg(
        F.count(F.lit(1)).alias("_len"),
        F.min("_rn").alias("_first"),
        F.max("_rn").alias("_last"),
        F.max("_n").alias("_n"),
    )
    per_label = []
    for i, lab in enumerate(labels):
        is_lab = F.col(label_col) == F.lit(lab)
        per_label += [
            F.coalesce(F.max(F.when(is_lab & (F.col("_first") == 1), F.col("_len"))), F.lit(0)).alias(f"_pre{i}"),
            F.coalesce(F.max(F.when(is_lab & (F.col("_last") == F.col("_n")), F.col("_len"))), F.lit(0)).alias(f"_suf{i}"),
            F.coalesce(F.max(F.when(is_lab, F.col("_len"))), F.lit(0)).alias(f"_best{i}"),
        ]
    buckets = runs.groupBy(*keys, b).agg(F.max("_n").alias("_n"), *per_label)
    pieces = buckets.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(b, "_n", *[c for i in range(len(labels)) for c in (f"_pre{i}", f"_suf{i}", f"_best{i}")]))).alias("_pieces")
    )

    def fold(i: int) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("best"), F.lit(0).cast("long").alias("cur"))

        def step(acc, p):
            whole = p.getField(f"_pre{i}") == p.getField("_n")
            best = F.greatest(acc.getField("best"), p.getField(f"_best{i}").cast("long"), acc.getField("cur") + p.getField(f"_pre{i}"))
            cur = F.when(whole, acc.getField("cur") + p.getField("_n")).otherwise(p.getField(f"_suf{i}").cast("long"))
            return F.struct(best.alias("best"), cur.alias("cur"))

        return F.aggregate(F.col("_pieces"), start, step).getField("best").cast("int")

    return pieces.select(*keys, *[fold(i).alias(name) for i, name in enumerate(out_names)])
