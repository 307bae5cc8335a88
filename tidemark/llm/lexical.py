"""Rank documents for short texts by their shared terms, reading impact-sorted lists only as far as needed."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch
from tidemark.llm.words import slices, texts_of

#: Text of the items that one pass over the documents looks for.
BLOCK_BYTES = 4 << 20
#: Entries of each list that are read first; every further read is twice as long.
FIRST_READ = 128
#: Fixed and length-dependent share of a document's damping, in hundredths.
FIXED, BY_LENGTH = 10, 90
#: Stands for a null key while documents are compared; it comes first.
_NO_KEY = -(1 << 63)
_TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.lower().translate(_TERM_BYTES).split() if text else []


def _postings(vocabulary: dict[bytes, int]):
    """Each document's number of terms, and which terms of the vocabulary it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                sizes, terms, counts = [], [], []
                for words in map(terms_of, texts_of(piece.column(1))):
                    held = Counter(filter(vocabulary.__contains__, words))
                    sizes.append(len(words))
                    terms.append([vocabulary[w] for w in held])
                    counts.append(list(held.values()))
                yield pa.record_batch(
                    [piece.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                    ["key", "size", "terms", "counts"],
                )

    return run


class Lists(NamedTuple):
    """For each term, its documents and what it adds to their scores, the largest first."""

    starts: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_terms: int) -> Lists:
        order = np.lexsort([-impacts, terms])
        return cls(np.searchsorted(terms[order], np.arange(n_terms + 1)), documents[order], impacts[order])


def resolve(lists: Lists, terms: np.ndarray, n: int, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best of ``n`` for the terms, with their exact scores.

    All lists are read in step, from the top.  What was read is a document's
    lower bound; its upper bound adds, for every list in which it hasn't come
    up, the next entry there.  Reading ends when each document whose upper
    bound reaches the k-th best lower bound, ``floor`` at least, has equal
    bounds; ties with the k-th are all returned.  Once no unread document can
    come in, entries of documents that fell behind are passed over.
    """
    at, ends = lists.starts[terms], lists.starts[terms + 1]
    lower = np.zeros(n, np.int64)
    seen_documents, seen_lists = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    wanted, depth = None, FIRST_READ
    while True:
        stop = np.minimum(at + depth, ends)
        sizes = stop - at
        of_list = np.repeat(np.arange(len(terms)), sizes)
        entries = np.arange(sizes.sum()) + np.repeat(at - (np.cumsum(sizes) - sizes), sizes)
        documents, impacts = lists.documents[entries], lists.impacts[entries]
        if wanted is not None:
            still = wanted[documents]
            documents, impacts, of_list = documents[still], impacts[still], of_list[still]
        np.add.at(lower, documents, impacts)
        seen_documents.append(documents)
        seen_lists.append(of_list)
        at, depth = stop, 2 * depth
        ahead = np.where(at < ends, lists.impacts[np.minimum(at, len(lists.impacts) - 1)], 0) if len(lists.impacts) else np.zeros(len(terms), np.int64)
        left = np.full(n, ahead.sum())
        np.subtract.at(left, np.concatenate(seen_documents), ahead[np.concatenate(seen_lists)])
        least = max(floor, int(np.partition(lower, n - k)[n - k]) if n >= k else 0, 1)
        contends = lower + left >= least
        if not left[contends].any():
            found = np.flatnonzero(contends)
            return found, lower[found]
        if ahead.sum() < least:
            wanted = contends


def _best(items: list[np.ndarray], weights: np.ndarray, n_documents: int, n_terms: int, k: int):
    """The ``k`` best documents of a task for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for batch in batches:
            keys, size, terms, counts = batch.columns
            held = np.diff(terms.offsets.to_numpy())
            tf, term = counts.flatten().to_numpy(), terms.flatten().to_numpy()
            damping = FIXED + BY_LENGTH * size.to_numpy() * n_documents // max(n_terms, 1)
            impacts = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(damping, held)))
            lists = Lists.of(term, np.repeat(np.arange(len(held)), held), impacts, len(weights))
            keys = keys.to_numpy()
            for mine, wanted in zip(best, items, strict=True):
                found, scores = resolve(lists, wanted, len(keys), k, -mine[-1][0] if len(mine) == k else 0)
                mine[:] = sorted(mine + list(zip((-scores).tolist(), keys[found].tolist(), strict=True)))[:k]
        rows = [(i, key, -score) for i, mine in enumerate(best) for score, key in mine]
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        yield pa.record_batch([pa.array(list(c), pa.int64()) for c in columns], ["number", "key", "score"])

    return run


def rank_documents(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", k: int = 10,
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    Returns ``item``, ``rank`` from 1, ``key`` and ``score``; equal scores go
    by ascending ``key``, a whole number.  A term that a document holds tf
    times adds w * (10**9 tf div (1000 tf + 8 m)), where w falls with the
    share of documents that hold the term, and m grows with the document's
    length against the mean one.  An item's terms count once each.

    Documents and items without terms, among them null and empty ones, have
    no rows.  Repeated documents are ranked each by itself; items with equal
    ids are one item with the terms of all.  Other columns are ignored.

    One pass over the texts keeps the counts of the items' terms.  Each task
    then sorts those of its documents by impact and resolves its own best
    (see ``resolve``), of which the best overall are taken.  Items beyond
    ``BLOCK_BYTES`` of text are taken in blocks, each with its own passes.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "lexical")
    wanted = items.select(F.col(item).alias("item"), F.col(item_text).cast("string").alias("text")).dropna(subset=["text"])
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY)).alias("key"), F.col(text).cast("string").alias("text"))
    parts = []
    for block in range(blocks):
        texts = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()  # about BLOCK_BYTES
        terms: dict[object, set[bytes]] = {}
        for r in texts:
            terms.setdefault(r["item"], set()).update(terms_of(r["text"].encode()))
        ids = [i for i, held in terms.items() if held]
        vocabulary = {w: i for i, w in enumerate(sorted(set().union(*terms.values())))}
        if not ids:
            continue
        postings = scratch.keep(rows.mapInArrow(_postings(vocabulary), "key long, size long, terms array<int>, counts array<long>"))
        n, total = postings.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
        held = {r["term"]: r["count"] for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}  # a row per term
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
        lists = [np.array(sorted(vocabulary[w] for w in terms[i]), np.int64) for i in ids]
        found = postings.where(F.size("terms") > 0).mapInArrow(_best(lists, weights, n, total or 0, k), "number long, key long, score long")
        names = spark.createDataFrame(list(enumerate(ids)), f"number long, item {items.schema[item].dataType.simpleString()}")
        order = Window.partitionBy("number").orderBy(F.desc("score"), "key")
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        parts.append(top.join(F.broadcast(names), "number").select("item", "rank", F.nullif("key", F.lit(_NO_KEY)).alias("key"), "score"))
    if not parts:
        parts = [wanted.limit(0).select("item", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("score"))]
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
