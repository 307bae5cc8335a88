"""Shards of equal size that keep equal texts together."""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.running import shuffled_chunks, with_total_before
from tidemark.llm.scratch import Scratch, with_small_side

#: Texts whose copies fill more than this share of a shard are placed one by one.
LARGE = 0.001
#: Share by which a shard may be overfilled to keep a text's copies together.
SLACK = 0.005


def place_large(groups: list[tuple[int, int, int]], shards: int, capacity: float) -> tuple[dict[int, list[tuple[int, int]]], list[float]]:
    """Deal groups (same, documents, bytes) of equal texts to shards, the largest first.

    Each goes to the least filled shard.  A group without room there has
    none anywhere; it fills that shard and goes on in the next one.  Returns
    the parts (shard, documents) of each group, and the bytes in each shard.
    """
    filled = [(0.0, k) for k in range(shards)]
    parts: dict[int, list[tuple[int, int]]] = {}
    for same, n, total in sorted(groups, key=lambda g: (-g[2], g[0])):
        size, parts[same] = total / n, []
        while n:
            used, k = filled[0]
            fits = used + n * size <= capacity * (1 + SLACK)
            here = n if fits else min(n, max(1, int((capacity - used) / size)))
            heapq.heapreplace(filled, (used + here * size, k))
            parts[same].append((k, here))
            n -= here
    return parts, [used for used, _ in sorted(filled, key=lambda x: x[1])]


def _levels(sizes: list[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """Fill level of each size class (class, bytes, largest), the largest groups first.

    A new level begins once the smaller groups can even out what the larger
    ones leave uneven.
    """
    levels, level, largest, below = {}, 0, 0, sum(b for _, b, _ in sizes)
    for kind, total, most in sorted(sizes, reverse=True):
        if largest and below >= 2 * shards * largest:
            level, largest = level + 1, 0
        levels[kind], largest, below = level, max(largest, most), below - total
    return levels


def _shares(used: list[float], more: float) -> list[float]:
    """Cumulative shares of ``more`` that bring the least filled shards to a common height."""
    height, order = 0.0, sorted(used)
    for n in range(1, len(order) + 1):
        height = (more + sum(order[:n])) / n
        if n == len(order) or height <= order[n]:
            break
    ends, total = [], 0.0
    for bytes_there in used:
        total += max(0.0, height - bytes_there)
        ends.append(total)
    return ends


def shard_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 24) -> DataFrame:
    """Deal documents to ``shards`` shards of nearly equal bytes, equal texts together where they fit.

    Returns one row per input row: ``key``, ``size`` (UTF-8 bytes plus 8),
    ``text_crc32``, ``shard`` and ``slot``, which numbers a shard's rows from
    0.  A null text has no bytes and is linked with nothing; repeated rows
    are documents of their own with equal texts.  Other columns are ignored.

    Equal texts are one group, which is only divided if no shard has room for
    all of it.  The large groups are placed first, one by one.  The others
    then fill the shards to one height, in levels: each level evens out what
    the one before left.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "sharding")
    data = F.col(text).cast("string").cast("binary")
    rows = docs.select(
        F.col(key).alias("key"), (F.coalesce(F.octet_length(data), F.lit(0)).cast("long") + 8).alias("size"),
        F.coalesce(F.crc32(data), F.lit(0)).cast("long").alias("text_crc32"), F.when(data.isNotNull(), F.xxhash64(data)).alias("same"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = scratch.keep(rows.withColumn("same", F.coalesce("same", F.xxhash64(F.lit("null"), "row"))))
    groups = scratch.keep(rows.groupBy("same").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")))
    n, total = groups.agg(F.sum("n"), F.sum("bytes")).first()
    capacity = (total or 0) / shards
    is_large = F.col("bytes") > capacity * LARGE
    parts, used = place_large([tuple(r) for r in groups.where(is_large).collect()], shards, capacity)  # at most shards / LARGE rows

    small, kind = groups.where(~is_large), F.length(F.bin("bytes"))
    sizes = [tuple(r) for r in small.groupBy(kind.alias("kind")).agg(F.sum("bytes"), F.max("bytes")).collect()]  # a row per power of two
    levels = _levels(sizes, shards)
    level = F.lit(0)
    for k, at in levels.items():
        level = F.when(kind == k, at).otherwise(level)
    rank = F.xxhash64(F.lit("fill"), "same")
    queue = small.select("same", "bytes", level.alias("level"), rank.alias("rank"))
    queue = scratch.keep(with_total_before(queue, "level", "bytes", "before", ["rank", "same"], shuffled_chunks(F.col("rank"), n or 0)))
    shard = F.lit(0)
    for at in sorted(set(levels.values())):
        more = sum(b for k, b, _ in sizes if levels[k] == at)
        ends = F.array(*map(F.lit, _shares(used, more)[:-1]))
        here = F.size(F.filter(ends, lambda end: end <= F.col("before") + F.col("bytes") / 2))
        shard = F.when(F.col("level") == at, here).otherwise(shard)
        for r in queue.where(F.col("level") == at).groupBy(here.alias("shard")).agg(F.sum("bytes").alias("bytes")).collect():
            used[r["shard"]] += r["bytes"]

    whole = spark.createDataFrame([(same, p[0][0]) for same, p in parts.items() if len(p) == 1], "same long, shard int")
    dealt = with_small_side(rows, scratch.keep(queue.select("same", shard.alias("shard")).union(whole)), ["same"], "inner").drop("same")
    divided = [(same, [k for k, _ in p], list(accumulate(m for _, m in p))[:-1]) for same, p in parts.items() if len(p) > 1]
    if divided:
        copies = rows.join(F.broadcast(spark.createDataFrame(divided, "same long, shards array<int>, ends array<long>")), "same")
        copies = copies.withColumn("one", F.lit(1).cast("long")).withColumn("rank", F.xxhash64(F.lit("part"), "row"))
        copies = with_total_before(copies, "same", "one", "copy", ["rank", "row"], shuffled_chunks(F.col("rank"), n))
        part = F.size(F.filter("ends", lambda end: end <= F.col("copy"))) + 1
        dealt = dealt.unionByName(copies.select("key", "size", "text_crc32", "row", F.element_at("shards", part).alias("shard")))
    dealt = scratch.keep(dealt.withColumn("one", F.lit(1).cast("long")).withColumn("rank", F.xxhash64(F.lit("slot"), "row")))
    numbered = with_total_before(dealt, "shard", "one", "slot", ["rank", "row"], shuffled_chunks(F.col("rank"), n or 0))
    return numbered.select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")
