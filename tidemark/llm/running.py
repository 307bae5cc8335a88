"""Running totals over groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts, about.
CHUNK_ROWS = 20_000


def shuffled_chunks(rank: Column, n: int) -> Column:
    """Ranges of a random 64-bit ``rank`` that hold about ``CHUNK_ROWS`` of ``n`` rows."""
    bits = max(0, math.ceil(math.log2(max(n, 1) / CHUNK_ROWS)))
    return F.shiftright(rank, 64 - bits) if bits else F.lit(0).cast("long")


def with_total_before(rows: DataFrame, group: str, amount: str, name: str, order: list[str], chunk: Column) -> DataFrame:
    """Add ``name``: the total ``amount`` of the rows before each row of its ``group``, by ``order``.

    ``chunk`` numbers consecutive ranges of that order.  They are summed
    first and then added up within themselves, so no task takes a whole group.
    ``group`` holds no nulls, and ``order`` no ties.
    """
    cut = rows.withColumn("_chunk", chunk)
    first = (Window.unboundedPreceding, -1)
    inside = F.sum(amount).over(Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(*first))
    earlier = F.sum("_sum").over(Window.partitionBy(group).orderBy("_chunk").rowsBetween(*first))
    starts = cut.groupBy(group, "_chunk").agg(F.sum(amount).alias("_sum")).select(group, "_chunk", F.coalesce(earlier, F.lit(0)).alias("_start"))
    return (
        cut.withColumn(name, F.coalesce(inside, F.lit(0))).join(starts, [group, "_chunk"])
        .withColumn(name, F.col(name) + F.col("_start")).drop("_chunk", "_start")
    )
