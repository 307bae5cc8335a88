"""Similarity join of documents on the Jaccard index of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.scratch import Scratch, with_small_side
from tidemark.llm.words import mix, shingles_of, slices, texts_of

#: Shingles held by more document classes than this are indexed in pairs, rarer ones singly.
FREQUENT = 32
#: Ranges of hashes by which pairs are ruled out before their sets are compared.
RANGES = 128


def _needed(size, percent: int):
    """Smallest overlap that a set of ``size`` shares with a partner."""
    return -(-size * percent // 100)


def _digests(width: int, share: float):
    """Per document: size and hash of its set, and its shingles; of these only the lowest ``share`` of hashes."""
    limit = np.uint64(min(2**64 - 1, int(share * 2**64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                sizes, owners, kept = [], [], []
                for text in texts_of(piece.column(1)):
                    found = shingles_of(text, width)
                    sizes.append(len(found))
                    owners.append(xxhash.xxh3_64_intdigest(found.tobytes()))
                    kept.append(found[: np.searchsorted(found, limit, "right")])
                ends = pa.array(np.cumsum([0, *map(len, kept)]), pa.int32())
                values = pa.array(np.concatenate([*kept, np.empty(0, np.uint64)]).view(np.int64))
                yield pa.record_batch(
                    [piece.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(owners, np.uint64).view(np.int64)),
                     pa.ListArray.from_arrays(ends, values)],
                    ["doc", "size", "owner", "shingles"],
                )

    return run


def _signatures(percent: int):
    """Signatures of each document from its shared shingles, rarest first.

    A partner lacks at most ``size - needed`` of a document's shingles.  The
    prefix therefore grows until that many losses cannot break all of its
    signatures: a rare shingle is a signature by itself, and frequent ones
    fall into hashed groups whose pairs are signatures, so a group of m
    shingles withstands m - 2 losses.  Shingles of no other document come
    first in the order and use up losses without needing a signature.
    The number of groups follows the power of two below the size; near the
    next power a document is also indexed as the next size class is.
    """

    def of(size: int, counts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        spare = size - _needed(size, percent) + 1 - (size - len(tokens))
        if spare <= 0:
            return np.empty(0, np.uint64)
        order = np.lexsort((tokens, counts))
        counts, tokens = counts[order], tokens[order].view(np.uint64)
        rare = int(np.searchsorted(counts, FREQUENT, "right"))
        if rare >= spare:
            return tokens[:spare]
        out = [tokens[:rare]]
        level = size.bit_length()
        for band in {level, (size * 100 // percent).bit_length()}:
            groups = max(1, int((1 - percent / 100) * 0.4 * 2**band))
            group = (mix(tokens[rare:] + np.uint64(band)) % np.uint64(groups)).astype(np.int64)
            first = np.zeros(len(group), bool)
            first[np.unique(group, return_index=True)[1]] = True
            strength = np.cumsum(~first)
            end = int(np.searchsorted(strength, spare - rare)) + 1
            by_group = np.argsort(group[:end], kind="stable")
            group, chosen = group[:end][by_group], tokens[rare : rare + end][by_group]
            for step in range(1, end):
                same = group[step:] == group[:-step]
                if not same.any():
                    break
                out.append(mix(chosen[:-step][same] * np.uint64(3) + chosen[step:][same] + np.uint64(band)))
        return np.concatenate(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, sizes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            shared, ends = batch.column(2).values, batch.column(2).offsets.to_numpy()
            counts, tokens = shared.field(0).to_numpy(), shared.field(1).to_numpy()
            found = [of(int(n), counts[i:j], tokens[i:j]) for n, i, j in zip(sizes, ends, ends[1:])]
            n = [len(x) for x in found]
            yield pa.record_batch(
                [pa.array(np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)), pa.array(np.repeat(owners, n)), pa.array(np.repeat(sizes, n)), pa.array(np.repeat(np.diff(ends), n), pa.int64())],
                ["signature", "owner", "size", "shared"],
            )

    return run


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of each set lie in each of ``RANGES`` ranges of hashes."""
    for batch in batches:
        ends, tokens = batch.column(1).offsets.to_numpy(), batch.column(1).values.to_numpy().view(np.uint64)
        ranges = (tokens // np.uint64(2**64 // RANGES)).astype(np.int64)
        counts = [np.bincount(ranges[i:j], minlength=RANGES) for i, j in zip(ends, ends[1:])]
        yield pa.record_batch([batch.column(0), pa.array(counts, pa.list_(pa.int32()))], ["owner", "profile"])


def _without_lonely(sets: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Leave out the sets that hold more shingles of their own than any partner could lack."""
    own = (
        shingles.groupBy("shingle").agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
        .where("owner = last").groupBy("owner").agg(F.count("*").alias("own"))
    )
    may_lack = F.col("size") - F.ceil(F.col("size") * percent / 100)
    return sets.join(own, "owner", "left").where(F.coalesce("own", F.lit(0)) <= may_lack).drop("own")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose sets are similar enough."""
    side = lambda end: sets.select(F.col("owner").alias(end), F.col("shingles").alias(f"{end}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .select("a", "b", common.alias("common"), (F.size("a_set") + F.size("b_set")).alias("sizes"))
        .where(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent).select("a", "b")
    )


def _links(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links that connect what all pairs of similar ``sets`` would connect."""
    shingles = sets.select("owner", "size", F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("count")).where("count > 1")
    shared = shingles.join(counts, "shingle").groupBy("owner", "size").agg(F.collect_list(F.struct("count", "shingle")).alias("shared"))
    found = scratch.keep(shared.mapInArrow(_signatures(percent), "signature long, owner long, size long, shared long"))

    def alike(most_common: Column, a: str, b: str) -> Column:
        """Whether sets of sizes a and b are similar if they have that many shingles in common."""
        return most_common * (100 + percent) >= (F.col(a) + F.col(b)) * percent

    hubs = found.groupBy("signature").agg(F.min(F.struct("owner", "size", "shared")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    to_hub = (
        found.join(hubs, "signature").where((F.col("owner") != F.col("hub.owner")) & alike(F.least("shared", "hub.shared"), "size", "hub.size"))
        .select(F.col("hub.owner").alias("a"), F.col("owner").alias("b")).distinct()
    )
    links = scratch.keep(_linked(to_hub, sets, percent))

    places = connected_components(links, scratch).withColumnRenamed("node", "owner")
    placed = found.join(places, "owner", "left").withColumn("place", F.coalesce("component", "owner"))
    split = placed.groupBy("signature").agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low != high")
    apart = scratch.keep(placed.join(split, "signature").select("signature", "owner", "size", "shared", "place"))
    profiles = sets.join(apart.select("owner").distinct(), "owner", "left_semi").select("owner", "shingles").mapInArrow(_profiles, "owner long, profile array<int>")
    indexed = apart.groupBy("owner").agg(F.collect_set("signature").alias("signatures"))
    apart = scratch.keep(apart.join(profiles, "owner").join(indexed, "owner"))
    left, right = (apart.select("signature", *(F.col(c).alias(f"{c}_{end}") for c in ("owner", "size", "shared", "place", "profile", "signatures"))) for end in "ab")
    most_common = F.aggregate(F.zip_with("profile_a", "profile_b", lambda a, b: F.least(a, b)), F.lit(0), lambda total, n: total + n)
    may_link = F.when(alike(F.least("shared_a", "shared_b"), "size_a", "size_b"), alike(most_common, "size_a", "size_b"))
    first_common = F.array_min(F.array_intersect("signatures_a", "signatures_b"))  # so that a pair comes up once
    may_link = F.when(may_link, F.col("signature") == first_common)
    rest = (
        left.join(right, "signature").where((F.col("place_a") < F.col("place_b")) & may_link)
        .select(F.col("owner_a").alias("a"), F.col("owner_b").alias("b"))
    )
    return links.union(_linked(rest, sets, percent))


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, percent: int = 90) -> DataFrame:
    """Group documents connected by pairs whose word shingles have a Jaccard index of ``percent`` or more.

    Returns one row per input row: ``key``, ``n_shingles`` (distinct runs of
    ``width`` words) and ``component_id``, the smallest key reachable by
    links.  Rows without words or text have no shingles and stay alone; a
    text shorter than ``width`` words is one shingle; repeated rows and equal
    sets always share a component.  Other columns are ignored.  Sets and
    shingles are told apart by 64-bit hashes.

    1. Equal sets collapse to one class, whatever the number of copies.
    2. A class is left out once it holds more shingles of its own than a
       partner may lack: first judged on a random range of the hashes, which
       settles nearly all unrelated texts, then on all shingles.
    3. The rest are indexed by token-combination prefixes.  Each signature's
       holders are verified against one hub; only holders that are still in
       different components are then compared with each other, and only if
       the counts of their shingles by range of hashes allow for a link, so a
       group of near copies isn't expanded into all its pairs.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    schema = "doc long, size long, owner long, shingles array<long>"
    share = min(1.0, 2.5 * (1 - percent / 100))
    read = scratch.keep(rows.mapInArrow(_digests(width, share), schema))

    least = percent / (100 - percent)  # smaller sets are similar to equal ones only
    classes = read.where(F.col("size") >= least).groupBy("owner").agg(F.min("doc").alias("doc"), F.max("size").alias("size"))
    some = read.where(F.col("size") >= least).select("owner", F.explode("shingles").alias("shingle"))
    open_classes = scratch.keep(_without_lonely(classes, some, percent))
    texts = with_small_side(rows, open_classes.select("doc").distinct(), ["doc"], "left_semi")
    sets = scratch.keep(texts.mapInArrow(_digests(width, 1.0), schema).dropDuplicates(["owner"]).drop("doc"))
    close = scratch.keep(_without_lonely(sets, sets.select("owner", F.explode("shingles").alias("shingle")), percent))
    scratch.drop(sets)

    components = connected_components(_links(close, percent, scratch), scratch).withColumnRenamed("node", "owner")
    labels = scratch.keep(
        read.where("size > 0").groupBy("owner").agg(F.min("doc").alias("doc"))
        .join(components, "owner", "left").withColumn("component", F.coalesce("component", "owner"))
    )
    lowest = labels.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = labels.join(lowest, "component").select("owner", "component_id")
    return read.select("doc", "size", "owner").join(named, "owner", "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")
    )
