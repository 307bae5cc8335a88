"""Nearest vectors by cross-polytope hashing with several probes and exact reranking."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch

#: Rows of a bucket that are compared in one task, about.
PART_ROWS = 8_000
#: Rows that a bucket should hold, about; the axes of larger tables are cut into cells, up to a limit.
BUCKET_ROWS, MOST_CELLS = 256, 128


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles, filled up with zeros to ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = column.offsets.to_numpy()
    sizes, flat = np.diff(ends), column.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]]
    out = np.zeros((len(sizes), width))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(flat)) - np.repeat(ends[:-1] - ends[0], sizes)] = flat
    return out


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation: three rounds of random signs and a fast Hadamard transform."""
    n, width = vectors.shape
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, width)):
        vectors = vectors * signs
        half = 1
        while half < width:
            pairs = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
            half *= 2
        vectors = vectors / math.sqrt(width)
    return vectors


class _Hashes:
    """Buckets of vectors: in each table the nearest signed axis after a random rotation, cut into ``cells``.

    The cells of an axis are the nearest signed axes of a second rotation,
    among its first ``cells`` / 2, so that buckets can multiply with the table.
    Vectors become unit vectors in such a way that the order of inner
    products is kept: rows of the index get one more component that brings
    them to the ``longest`` norm, queries a zero there.
    """

    def __init__(self, tables: int, width: int, cells: int, longest: float):
        self.tables, self.width, self.cells, self.longest = tables, width, cells, longest
        self.buckets = tables * 2 * width * cells

    def _turned(self, vectors: np.ndarray, query: bool) -> tuple[np.ndarray, np.ndarray]:
        """Closeness to the axes and to the cells of every table: rows x tables x 2 width, rows x tables x cells."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit = np.zeros((len(vectors), self.width))
        unit[:, : vectors.shape[1]] = vectors / (norms if query else self.longest)
        if not query and vectors.shape[1] < self.width:
            unit[:, vectors.shape[1]] = np.sqrt(np.maximum(0, 1 - (norms[:, 0] / self.longest) ** 2))
        signed = lambda seeds, axes: (lambda x: np.concatenate([x, -x], 2))(np.stack([rotate(unit, seed)[:, :axes] for seed in seeds], 1))
        first = signed(range(self.tables), self.width)
        if self.cells == 1:
            return first, np.zeros((len(vectors), self.tables, 1))
        return first, signed(range(self.tables, 2 * self.tables), self.cells // 2)

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in every table."""
        axes, cells = self._turned(vectors, False)
        return (np.arange(self.tables) * 2 * self.width + axes.argmax(2)) * self.cells + cells.argmax(2)

    def order(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """All buckets for each query, the most promising first."""
        step = max(1, (8 << 20) // self.buckets)
        for start in range(0, len(queries), step):
            axes, cells = self._turned(queries[start : start + step], True)
            yield from np.argsort(-(axes[..., None] + cells[:, :, None]).reshape(len(axes), -1), 1, kind="stable")


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def _best(queries: pa.Table, rows: pa.Table, width: int, k: int) -> pa.Table:
    """The ``k`` best rows of one part of a bucket for each query that probes it."""
    names = ["query_id", "vec_id", "score"]
    if not queries.num_rows or not rows.num_rows:
        return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
    ids = rows["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], _matrix(rows["vector"], width)[order]
    # equal vectors are scored once, so that rounding can't order them; k + 1 leaves room for the query itself
    _, first, copy_of = np.unique(vectors.view(f"V{8 * width}").ravel(), return_index=True, return_inverse=True)
    by_copy = np.argsort(copy_of, kind="stable")
    begin = np.searchsorted(copy_of[by_copy], np.arange(len(first) + 1))
    found: list[list[np.ndarray]] = []
    asked, wanted = queries["id"].to_numpy(), _matrix(queries["vector"], width)
    for start in range(0, len(asked), 256):
        scores = wanted[start : start + 256] @ vectors[first].T
        keep = min(k + 1, len(first))
        top = np.argpartition(-scores, keep - 1, 1)[:, :keep]
        for q, chosen in enumerate(top, start):
            members = [by_copy[begin[c] : begin[c + 1]][: k + 1] for c in chosen]
            near = np.concatenate(members)
            exact = np.repeat((vectors[first[chosen]] * wanted[q]).sum(1), list(map(len, members)))
            near, exact = near[other := ids[near] != asked[q]], exact[other]
            best = np.lexsort((ids[near], -exact))[:k]
            found.append([np.full(len(best), asked[q]), ids[near[best]], exact[best]])
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names)


def _probes(placed: DataFrame, asked: DataFrame, hashes: _Hashes, size: int, k: int, sample: int, recall: float) -> int:
    """How many buckets queries must probe to find ``recall`` of their true neighbours, measured on a few of them."""
    drawn = asked.orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()
    ids, wanted = drawn["id"].to_numpy(), _matrix(drawn["vector"], size)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = wanted @ _matrix(batch.column(1), size).T
            scores[ids[:, None] == batch.column(0).to_numpy()] = -np.inf
            top = np.argsort(-scores, 1, kind="stable")[:, :k]
            query = np.repeat(np.arange(len(ids)), top.shape[1])
            found = pa.record_batch([pa.array(query), pa.array(np.take_along_axis(scores, top, 1).ravel()), batch.column(2).take(pa.array(top.ravel()))], ["query", "score", "buckets"])
            yield found.filter(pc.is_finite(found["score"]))

    near = placed.mapInArrow(best, "query long, score double, buckets array<long>")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "buckets"))
    places = [np.argsort(order) for order in hashes.order(wanted)]
    needed = sorted(int(places[r["query"]][r["buckets"]].min()) + 1 for r in near.withColumn("rank", rank).where(F.col("rank") <= k).collect())
    return needed[min(len(needed) - 1, math.ceil(recall * len(needed)))] if needed else 1


def nearest(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
    k: int = 20, tables: int = 4, recall: float = 0.97, sample: int = 100, least: int = 40_000,
) -> DataFrame:
    """Find for each query the ``k`` vectors with the largest inner product.

    Returns (query_id, rank from 1, vec_id, score), ties to the smaller id; a
    query's own id is no candidate.  With fewer than ``k`` candidates all are
    returned.  Vectors that are null, zero or hold a null or non-finite
    component take no part; shorter vectors count as filled up with zeros.
    Keys are whole numbers; repeated keys count once per pair; other columns
    are ignored.

    Every vector is hashed in each of ``tables`` random rotations to its
    nearest signed axis; in larger tables the axes are cut further, so that
    buckets stay small.  ``sample`` queries are compared with all vectors, to
    measure how many buckets must be probed for ``recall`` of the true
    neighbours: few if vectors lie in clusters, many if they don't.  A query
    probes so many, and until its buckets hold ``least`` rows.  Buckets are
    scored exactly, in parts, so that no task takes a whole one, and each part
    returns its best rows only.
    """
    scratch = Scratch(vectors.sparkSession, "nearest")
    chosen = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    rows, asked = chosen(vectors), chosen(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size, longest, shortest, n = rows.agg(F.max(F.size("vector")), F.max(norm), F.min(norm), F.count("*")).first()
    size, longest = max(size or 1, asked.agg(F.max(F.size("vector"))).first()[0] or 1), longest or 1.0
    width = 1 << math.ceil(math.log2(size + (shortest is not None and shortest < longest * 0.999)))
    cells = 1 << max(0, int(math.log2(max(1, n / (2 * width * BUCKET_ROWS)))))
    hashes = _Hashes(tables, width, min(cells, 2 * width, MOST_CELLS), longest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = hashes.of_rows(_matrix(batch.column(1), size))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(list(codes), pa.list_(pa.int64()))], ["id", "vector", "buckets"])

    schema = "id long, vector array<double>, buckets array<long>"
    placed = scratch.keep(rows.mapInArrow(place, schema))
    probes = _probes(placed, asked, hashes, size, k, sample, recall)
    by_bucket = lambda df: df.select("id", "vector", F.explode("buckets").alias("bucket"))
    counts = np.zeros(hashes.buckets, np.int64)
    for r in by_bucket(placed).groupBy("bucket").count().collect():  # a row per bucket, of which there is a fixed number at most
        counts[r["bucket"]] = r["count"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = []
            for order in hashes.order(_matrix(batch.column(1), size)):
                held = counts[order]
                buckets.append(order[((np.cumsum(held) - held < least) | (np.arange(len(order)) < probes)) & (held > 0)])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(buckets, pa.list_(pa.int64()))], ["id", "vector", "buckets"])

    probing = scratch.keep(asked.mapInArrow(probe, schema))
    parts = lambda count, most: F.greatest(F.lit(1), F.ceil(count / most)).cast("long")
    held = by_bucket(placed).groupBy("bucket").agg(parts(F.count("*"), PART_ROWS).alias("parts"))
    asking = by_bucket(probing).groupBy("bucket").agg(parts(F.count("*"), 4 * PART_ROWS).alias("query_parts"))
    cut = F.broadcast(scratch.keep(held.join(asking, "bucket")))  # a row per bucket at most
    spread = lambda df, own, other: by_bucket(df).join(cut, "bucket").select(
        "id", "vector", "bucket", F.pmod(F.xxhash64("id"), f"{own}s").alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other)
    )
    by = ["bucket", "part", "query_part"]
    left, right = spread(probing, "query_part", "part").groupBy(*by), spread(placed, "part", "query_part").groupBy(*by)
    found = left.cogroup(right).applyInArrow(lambda q, r: _best(q, r, size, k), "query_id long, vec_id long, score double")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
