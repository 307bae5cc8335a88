"""Toxicity of texts by a factorization machine over hashed terms."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch
from tidemark.llm.words import coded_words, hash_words, slices, texts_of

#: Lengths, in bytes, of the beginnings of words that are terms beside the words themselves.
STEMS = range(4, 9)
#: Terms are hashed into so many buckets; every bucket is a feature.
BUCKETS = 1 << 18
#: Rows of one step of the fit.
BATCH = 64
_LETTERS = bytes(b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256))


class Model(NamedTuple):
    intercept: float
    weights: np.ndarray | None  # per bucket its linear weight and its factors; None: the intercept is all


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the distinct buckets that its words and their beginnings fall into.

    A word is hashed once, however many of the texts hold it.
    """
    letters = [t.decode("utf-8", "replace").lower().encode().translate(_LETTERS) if t else b"" for t in texts_of(texts)]
    counts, codes, distinct = coded_words(pa.array(letters, pa.string()))
    sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
    own = hash_words([w + b" " for w in distinct]) % BUCKETS
    buckets = np.repeat(own.astype(np.int32)[:, None], 1 + len(STEMS), 1)  # words too short for a beginning repeat their own bucket
    for column, n in enumerate(STEMS, 1):
        buckets[sizes >= n, column] = hash_words([w[:n] for w in distinct if len(w) >= n]) % BUCKETS
    for end, count in zip(np.cumsum(counts), counts, strict=True):
        found = np.sort(buckets[codes[end - count : end]], None)
        yield found[np.diff(found, prepend=-1) > 0]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch):
            yield pa.record_batch([pa.array(list(_terms(piece.column(0))), pa.list_(pa.int32())), piece.column(1)], ["terms", "label"])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that hold each bucket, by label."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        ends, buckets = batch.column(0).offsets.to_numpy(), batch.column(0).values.to_numpy()[: batch.column(0).offsets[-1].as_py()]
        labels = np.repeat(batch.column(1).to_numpy(), np.diff(ends))
        for label in (0, 1):
            counts[label] += np.bincount(buckets[ends[0] :][labels == label], minlength=BUCKETS)
    held = np.flatnonzero(counts.sum(0))
    yield pa.record_batch([pa.array(held), pa.array(counts[0, held]), pa.array(counts[1, held])], ["bucket", "clean", "toxic"])


def _evidence(counts: pa.Table, clean: int, toxic: int) -> np.ndarray:
    """The value that each bucket has as a feature where a text holds it.

    It grows with the squared correlation of bucket and label over all
    labelled rows.  No bucket has none, so a term that says little by itself
    can still count beside another.
    """
    held = counts["bucket"].to_numpy()
    in_clean, in_toxic = (counts[c].to_numpy() for c in ("clean", "toxic"))
    share = (in_clean + in_toxic + 1) / (clean + toxic + 2)
    spread = share * (1 - share) * (1 / clean + 1 / toxic) * (clean + toxic)
    values = np.full(BUCKETS, 0.02)
    values[held] += 32 * (in_toxic / toxic - in_clean / clean) ** 2 / spread
    return np.minimum(values, 1.0)


def fit(terms: list[np.ndarray], labels: np.ndarray, values: np.ndarray, factors: int, steps: int, rate: float = 0.1, shrink: float = 1e-4) -> Model:
    """Fit the machine to rows of buckets in ``steps`` small batches, with a step size of its own for each weight."""
    random = np.random.default_rng(1)
    weights = np.zeros((len(values), factors + 1))
    weights[:, 1:] = random.normal(0, 0.05, (len(values), factors))
    slopes, slope = np.full(weights.shape, 1e-6), 1e-6
    intercept = math.log(labels.mean() / (1 - labels.mean()))
    rows = np.concatenate([random.permutation(len(terms)) for _ in range(-(-steps * BATCH // len(terms)))])
    for start in range(0, steps * BATCH, BATCH):
        chosen = rows[start : start + BATCH]
        sizes = np.array([len(terms[i]) for i in chosen])
        row, buckets = np.repeat(np.arange(len(chosen)), sizes), np.concatenate([terms[i] for i in chosen])
        value = values[buckets][:, None]
        parts = weights[buckets] * value
        sums = np.zeros((len(chosen), factors + 1))
        sums[sizes > 0] = np.add.reduceat(parts, (np.cumsum(sizes) - sizes)[sizes > 0], 0) if len(parts) else 0
        pairs = (sums[:, 1:] ** 2).sum(1) - np.bincount(row, (parts[:, 1:] ** 2).sum(1), len(chosen))
        off = 1 / (1 + np.exp(-np.clip(intercept + sums[:, 0] + pairs / 2, -30, 30))) - labels[chosen]
        change = np.concatenate([np.ones_like(value), sums[row, 1:] - parts[:, 1:]], 1) * value * off[row][:, None]
        touched, at = np.unique(buckets, return_inverse=True)
        change = np.stack([np.bincount(at, c, len(touched)) for c in change.T], 1) + shrink * weights[touched]
        slopes[touched] += change**2
        weights[touched] -= rate * change / np.sqrt(slopes[touched])
        slope += off.sum() ** 2
        intercept -= rate * off.sum() / math.sqrt(slope)
    return Model(float(intercept), (weights * values[:, None]).astype(np.float32))


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", factors: int = 4, steps: int = 400, most_rows: int = 25_600) -> Model:
    """Learn from the rows with a label of 0 or 1.

    All terms of all these rows are hashed and counted by label.  The machine
    itself is fitted, in one task, to about ``most_rows`` of them, drawn at
    random if there are more.  A model without both labels scores every text
    by the share of toxic rows.
    """
    scratch = Scratch(labelled.sparkSession, "toxicity")
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    hashed = scratch.keep(rows.mapInArrow(_hashed, "terms array<int>, label int"))
    toxic, n = hashed.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if toxic in (0, n):
        share = toxic / n if n else 0.0
        return Model(math.log((share + 1e-6) / (1 - share + 1e-6)), None)
    counts = hashed.mapInArrow(_counts, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    values = _evidence(counts.toArrow(), n - toxic, toxic)  # a row per bucket at most

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = [(label, terms.astype(np.int32)) for b in batches for label, terms in zip(b.column(1).to_pylist(), b.column(0).to_numpy(zero_copy_only=False), strict=True)]
        drawn.sort(key=lambda row: (row[0], row[1].tobytes()))  # so that the order of arrival doesn't matter
        labels = np.array([label for label, _ in drawn], float)
        if 0 < labels.sum() < len(labels):
            model = fit([terms for _, terms in drawn], labels, values, factors, steps)
            yield pa.record_batch([pa.array([model.intercept]), pa.array([model.weights.tobytes()])], ["intercept", "weights"])

    drawn = hashed if n <= most_rows else hashed.sample(most_rows / n, seed=1)
    model = drawn.repartition(1).mapInArrow(fitted, "intercept double, weights binary").first()
    if model is None:
        return Model(math.log(toxic / (n - toxic)), None)
    return Model(model.intercept, np.frombuffer(model.weights, np.float32).reshape(BUCKETS, factors + 1))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text from 0 to 1; higher means that a toxic label is likelier.

    Returns ``key`` and ``score``, one row per input row.  A text's score adds
    the weights of all its terms and the products of their factors, pair by
    pair.  Null and empty texts have no terms and get the score that the model
    gives to none.  Other columns are ignored.
    """

    def value(terms: np.ndarray) -> float:
        if model.weights is None:
            return model.intercept
        parts = model.weights[terms].astype(float)
        sums = parts.sum(0)
        return model.intercept + sums[0] + ((sums[1:] ** 2).sum() - (parts[:, 1:] ** 2).sum()) / 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                values = np.array(list(map(value, _terms(piece.column(1)))), float)
                yield pa.record_batch([piece.column(0), pa.array(1 / (1 + np.exp(-np.clip(values, -500, 500))))], ["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, score double").withColumnRenamed("key", key)
