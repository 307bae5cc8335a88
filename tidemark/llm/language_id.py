"""Language of documents, with the spans of mixed-language text."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix, slices, texts_of, words_of

#: Hashed letter sequences per language.
BUCKETS = 1 << 16
#: Longest letter sequence, in bytes.
LONGEST = 5
#: A language is a candidate for a script that at least this share of its words use.
SCRIPT_SHARE = 0.001
#: What a word costs in a language that doesn't use its script.
WRONG_SCRIPT = -20.0
#: Words whose scores a task remembers.
REMEMBERED = 200_000


class Model(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # BUCKETS x languages: log-likelihood, less the mean of all languages
    scripts: dict[str, np.ndarray]  # by script: 0 for each candidate language, else WRONG_SCRIPT


def script_of(word: bytes) -> str:
    """The script of a word's first letter, by its range of code points; empty if it has no letter."""
    if word.isalpha():
        return "LATIN"
    for c in word.decode("utf-8", "replace"):
        if c.isalpha():
            return "LATIN" if c < "ɐ" else unicodedata.name(c, "OTHER").split()[0].split("-")[0]
    return ""


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of every letter sequence of the words, ends marked by a space."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    gaps = np.cumsum(data == 32)
    owners, buckets = [], []
    code = data
    for n in range(2, LONGEST + 1):
        code = code[:-1] * np.uint64(256) + data[n - 1 :]
        inside = gaps[n - 2 : len(data) - 1] == gaps[: len(code)]  # no gap but at the ends
        owners.append(gaps[: len(code)][inside] - 1)
        buckets.append((mix(code[inside] + np.uint64(n << 56)) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter sequences and scripts by language: (lang, script or null, bucket or null, n)."""
    words: dict[str, Counter[bytes]] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, counted in words.items():
            named = [(w, n, s) for w, n in counted.items() if (s := script_of(w))]
            scripts: Counter[str] = Counter()
            for _, n, s in named:
                scripts[s] += n
            yield _counts(lang, list(scripts), None, list(scripts.values()))
            if named:
                owner, bucket = _grams([w for w, _, _ in named])
                total = np.bincount(bucket, np.array([n for _, n, _ in named], float)[owner], BUCKETS)
                seen = np.flatnonzero(total)
                yield _counts(lang, None, seen, total[seen].astype(np.int64))
        words.clear()

    for batch in batches:
        for piece in slices(batch):
            for lang, text in zip(piece.column(0).to_pylist(), texts_of(piece.column(1)), strict=True):
                words[lang].update(words_of(text))
            if sum(map(len, words.values())) > REMEMBERED:
                yield from flush()
    yield from flush()


def _counts(lang: str, scripts, buckets, n) -> pa.RecordBatch:
    rows = len(n)
    scripts = pa.nulls(rows, pa.string()) if scripts is None else pa.array(scripts, pa.string())
    buckets = pa.nulls(rows, pa.int64()) if buckets is None else pa.array(buckets, pa.int64())
    return pa.record_batch([pa.array([lang] * rows, pa.string()), scripts, buckets, pa.array(n, pa.int64())], ["lang", "script", "bucket", "n"])


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Learn from all rows with a text and a language.

    What comes to Spark's driver is one number per language and bucket.
    """
    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).dropna()
    counts = rows.mapInArrow(_count, "lang string, script string, bucket long, n long")
    table = counts.groupBy("lang", "script", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    column = {x: i for i, x in enumerate(languages)}
    grams = table[table["bucket"].notna()]
    seen = np.full((BUCKETS, len(languages)), 0.5)
    np.add.at(seen, (grams["bucket"].astype(int).to_numpy(), grams["lang"].map(column).to_numpy(int)), grams["n"].to_numpy(float))
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), {})
    logs = np.log(seen / seen.sum(0, keepdims=True))
    scripts = {}
    named = table[table["script"].notna()]
    words = named.groupby("lang")["n"].sum()
    for script, part in named.groupby("script"):
        fits = np.full(len(languages), WRONG_SCRIPT, np.float32)
        for x, n in zip(part["lang"], part["n"], strict=True):
            if n >= SCRIPT_SHARE * words[x]:
                fits[column[x]] = 0
        if fits.any() and not fits.all():
            scripts[script] = fits
    return Model(languages, (logs - logs.mean(1, keepdims=True)).astype(np.float32), scripts)


class _Scorer:
    """Scores of words by language, remembered from one batch to the next."""

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.ids: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)), np.float32)
        self.letters = np.zeros(0, bool)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """The numbers of the words in ``scores`` and ``letters``."""
        if len(self.ids) > REMEMBERED:
            self.forget()
        new = list(set(words).difference(self.ids))
        if new:
            self.ids.update(zip(new, range(len(self.ids), len(self.ids) + len(new)), strict=True))
            owner, bucket = _grams(new)
            n = len(self.model.languages)
            scores = np.stack([np.bincount(owner, self.model.grams[bucket, k], len(new)) for k in range(n)], 1) / (LONGEST - 1)
            scripts = list(map(script_of, new))
            letters = np.array([bool(s) for s in scripts])
            for script, fits in self.model.scripts.items():
                scores[np.array([s == script for s in scripts])] += fits
            scores[~letters] = 0
            self.scores = np.concatenate([self.scores, scores.astype(np.float32)])
            self.letters = np.concatenate([self.letters, letters])
        return np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))


def best_path(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the rows of ``scores``, which hold one text after the other.

    All texts advance together, one word a step; the longest come first, so
    that those still running are always a leading part.
    """
    starts = (np.cumsum(sizes) - sizes)[order := np.argsort(-sizes, kind="stable")]
    sizes = sizes[order]
    came_from = np.zeros(scores.shape, np.int16)
    labels = np.zeros(len(scores), np.int16)
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    running = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
    stay = np.arange(scores.shape[1], dtype=np.int16)
    for step, n in enumerate(running):
        at, now = starts[:n] + step, total[:n]
        if step:
            best = now.argmax(1)
            switched = np.take_along_axis(now, best[:, None], 1) - penalty
            came_from[at] = np.where(switched > now, best[:, None], stay)
            np.maximum(now, switched, out=now)
        now += scores[at]
    last = total.argmax(1)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at = starts[:n] + step
        labels[at] = last[:n]
        last[:n] = came_from[at, last[:n]]
    return labels


def identify(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", penalty: float = 8.0) -> DataFrame:
    """Label every text with its language and the spans of each language in it.

    Returns one row per input row: ``key``, ``lang_pred``, ``score`` and
    ``spans``, an array of (start, end, lang) in words.  The script of a word
    narrows its candidate languages, its letter sequences score them, and the
    best labelling overall pays ``penalty`` for each change of language.  The
    language of most words names the text, ties going to the first by name;
    ``score`` is its share.  Null, empty and letterless texts give ``und``, 0
    and no spans.  If the model knows no language, all others give null, 0 and
    no spans.  Other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        names = np.array(model.languages)
        for batch in batches:
            for piece in slices(batch):
                texts = list(map(words_of, texts_of(piece.column(1))))
                sizes = np.array(list(map(len, texts)), np.int64)
                ids = scorer([w for words in texts for w in words])
                letters = scorer.letters[ids]
                labels = best_path(scorer.scores[ids], sizes, penalty)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                votes = np.bincount(owner[letters] * len(names) + labels[letters], minlength=len(sizes) * len(names)).reshape(len(sizes), -1)
                most, all_words = votes.argmax(1), votes.sum(1)
                starts = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (labels[1:] != labels[:-1])][: len(owner)])
                starts = starts[all_words[owner[starts]] > 0]
                first = (np.cumsum(sizes) - sizes)[owner[starts]]
                ends = np.minimum(np.r_[starts[1:], len(owner)][: len(starts)], first + sizes[owner[starts]])
                spans = pa.StructArray.from_arrays(
                    [pa.array(starts - first), pa.array(ends - first), pa.array(names[labels[starts]], pa.string())], ["start", "end", "lang"]
                )
                offsets = np.r_[0, np.cumsum(np.bincount(owner[starts], minlength=len(sizes)))]
                known = all_words > 0
                yield pa.record_batch(
                    [piece.column(0), pa.array(np.where(known, names[most], "und"), pa.string()),
                     pa.array(np.where(known, votes.max(1) / np.maximum(all_words, 1), 0.0)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)],
                    ["key", "lang_pred", "score", "spans"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    if not model.languages:
        empty = F.lit(None).cast("array<struct<start:long,end:long,lang:string>>")
        unknown = F.when(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)), None).otherwise("und")
        return rows.select(F.col("key").alias(key), unknown.alias("lang_pred"), F.lit(0.0).alias("score"), F.coalesce(empty, F.array()).alias("spans"))
    found = rows.mapInArrow(run, f"key {kind}, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>")
    return found.withColumnRenamed("key", key)
