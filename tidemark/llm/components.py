"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label the nodes of ``links`` (a long, b long) so that connected nodes share a label.

    Returns (node, component), one row per node that has a link; a label is a
    node of the component.  Randomised
    contraction: each round every node moves to the lowest-ranked node among
    itself and its neighbours, under an order drawn anew by hashing, and links
    are redrawn between the places reached.  A constant share of the nodes
    vanishes each round whatever the shape of the graph, so long chains and
    very large groups both take a logarithmic number of joins.
    """
    both = lambda df: df.select("a", "b").union(df.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    links = scratch.keep(both(links.where("a != b")))
    moves = []
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(len(moves))).alias("rank"), c.alias("node"))
        moved = scratch.keep(
            links.groupBy("a").agg(F.min(rank(F.col("b"))).alias("near"))
            .select(F.col("a").alias("node"), F.least("near", rank(F.col("a")))["node"].alias("to"))
        )
        to = lambda end: moved.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to"))
        shorter = scratch.keep(
            links.join(to("a"), "a").join(to("b"), "b").where("a_to != b_to")
            .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct()
        )
        scratch.drop(links)
        moves.append(moved)
        links = shorter
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    reached = moves[0]
    for moved in moves[1:]:
        step = moved.select(F.col("node").alias("to"), F.col("to").alias("next"))
        reached = reached.join(step, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    return scratch.keep(reached.withColumnRenamed("to", "component"))
