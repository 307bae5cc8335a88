"""Mix sources to target weights by a low-discrepancy schedule of equal blocks, exact to the word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.running import CHUNK_ROWS, shuffled_chunks, with_total_before
from tidemark.llm.scratch import Scratch, with_small_side

GOLDEN = 0.6180339887498949
#: Words that a source gives at each of its turns.
BLOCK_WORDS = 4096


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``number`` and ``target`` to one row per source (source, source_size).

    Sources by name, null last, take the ``weights`` in turn and divide
    ``share`` of all words by them.  No target exceeds ``most`` times its
    source's size; the excess goes to the others by weight.  In order of the
    level at which sources fill up, the common level is the highest that the
    words left over reach with the weights left over.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long") - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("number", number).withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("reached", left / F.sum("weight").over(rest))
    return rows.withColumn("target", F.least("limit", F.col("weight") * F.max("reached").over(everything))).drop("limit", "weight", "reached")


def wanted_words() -> Column:
    """The ``target`` of a source in whole words."""
    return F.round("target").cast("long")


def schedule(sources: DataFrame, words: int = BLOCK_WORDS) -> DataFrame:
    """Deal the turns of the mix to the sources (number, target), ``words`` words each.

    Returns (number, block, turn): the blocks of a source are numbered from 0,
    and ``turn`` numbers those of all sources from 0.  A source with n blocks
    has one in every n-th part of the mix, so any stretch of turns holds the
    sources near their targets, and the smallest source has a turn.  Where in
    its part a block stands follows from multiples of the golden ratio, which
    spreads sources of equal size evenly.
    """
    blocks = F.ceil(wanted_words() / words)
    wanted = sources.where(wanted_words() > 0).select("number", blocks.alias("blocks"), (F.col("number") * GOLDEN % 1).alias("shift"))
    total = wanted.agg(F.sum("blocks")).first()[0] or 0
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1, F.lit(CHUNK_ROWS).cast("long")))
    stretches = wanted.withColumn("first", first).repartition("number", "first")
    block = F.explode(F.sequence("first", F.least(F.col("first") + CHUNK_ROWS, "blocks") - 1))
    dealt = stretches.withColumn("block", block).select(
        "number", "block", ((F.col("block") + F.col("shift")) / F.col("blocks")).alias("place"), F.lit(0).alias("mix"), F.lit(1).alias("one")
    )
    chunk = F.floor(F.col("place") * (total // CHUNK_ROWS + 1))
    return with_total_before(dealt, "mix", "one", "turn", ["place", "number"], chunk).select("number", "block", "turn")


def mix_sources(
    docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: int = 2,
) -> DataFrame:
    """Decide how many words of each document a weighted mix of all sources takes.

    Returns one row per input row: ``key``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words the mix should take of the source; see
    ``source_targets``), ``taken``, which counts repeats, and ``turn``, when the
    mix first comes to the document (null if never).  Rows without words have
    size and taken 0; a null source is one of the sources; repeated rows are
    documents of their own.  Other columns are ignored.

    The turns of the mix are dealt to the sources by ``schedule``.  At each of
    its turns a source gives the next block of its shuffled words, and starts
    again after the last one, until its target, rounded to whole words, is met.
    The order depends on the keys alone, so the same documents give the same
    mix however they are stored or split.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    counted = docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), word_count(text).alias("size"))
    rows = scratch.keep(counted.withColumn("row", F.monotonically_increasing_id()))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = scratch.keep(source_targets(sizes, list(weights), share, most))
    n = sources.agg(F.sum("n")).first()[0]

    named = with_small_side(rows.withColumnRenamed("source", "name"), sources.drop("n"), F.col("name").eqNullSafe(F.col("source")), "inner").drop("name")
    rank = F.xxhash64(F.lit("mix"), "key")  # not by row, whose number depends on how the input was split
    placed = scratch.keep(with_total_before(named.withColumn("rank", rank), "number", "size", "start", ["rank", "size", "row"], shuffled_chunks(F.col("rank"), n or 0)))

    div = lambda a, b: F.call_function("div", a, b)
    given = placed.where("size > 0").withColumn("wanted", wanted_words()).where("start < wanted")
    begin = F.explode(F.sequence("start", F.col("wanted") - 1, "source_size"))  # once in each pass over the source
    given = given.select("row", "number", "size", "wanted", begin.alias("begin")).withColumn("end", F.least(F.col("begin") + F.col("size"), "wanted"))
    words = F.lit(BLOCK_WORDS).cast("long")
    pieces = given.withColumn("block", F.explode(F.sequence(div(F.col("begin"), words), div(F.col("end") - 1, words))))
    inside = F.least("end", (F.col("block") + 1) * words) - F.greatest("begin", F.col("block") * words)
    taken = (
        pieces.select("row", "number", "block", inside.alias("words")).join(schedule(sources), ["number", "block"])
        .groupBy("row").agg(F.sum("words").alias("taken"), F.min("turn").alias("turn"))
    )
    return placed.join(taken, "row", "left").select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "turn"
    )
