"""Find stretches of words that repeat with a fixed period, such as looped sentences, and cut them to one turn."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import hash_words, mix, slices, texts_of

#: Words whose suffixes are sorted at a time; a longer text is sorted by itself.
SORTED_WORDS = 1 << 18


class WaveletTree:
    """Order statistics of an array of whole numbers below its length, over any range of places."""

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(len(values).bit_length())):
            zero = (values >> bit) & 1 == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(zero)]).astype(np.int32)))
            values = np.concatenate([values[zero], values[~zero]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in [low, high) are smaller than ``limit``."""
        total = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one = (limit >> bit) & 1 == 1
            a, b = zeros[low], zeros[high]
            total += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return total

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` smaller ones in [low, high)."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = n >= b - a
            n = np.where(one, n - (b - a), n)
            value += one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value


class Blocks:
    """Names of all blocks of 1, 2, 4, ... words: the number of suffixes that sort before a block.

    ``words`` begins, ends and is divided by words that occur once, so no
    repeated block crosses from one text into the next.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.names: list[np.ndarray] = []
        different = self._name(words)
        while different < n:
            size, last = 1 << (len(self.names) - 1), self.names[-1].astype(np.int64)
            key = last * (n + 1)
            key[:-size] += last[size:] + 1
            different = self._name(key)
        suffixes = np.empty(n, np.int64)
        suffixes[self.names[-1]] = np.arange(n)
        self.suffixes = WaveletTree(suffixes)

    def _name(self, key: np.ndarray) -> int:
        order = np.argsort(key)
        ordered = key[order]
        first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        names = np.empty(len(key), np.int32)
        names[order] = np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
        self.names.append(names)
        return int(first.sum())

    def common(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words agree before places ``a`` and ``b``, and from them on."""
        before, after = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names) - 1)):
            names, size = self.names[k], 1 << k
            after += size * (names[a + after] == names[b + after])
            x, y = a - before - size, b - before - size
            before += size * ((x >= 0) & (names[np.maximum(x, 0)] == names[np.maximum(y, 0)]))
        return before, after

    def extent(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch around ``at`` that has the period."""
        before, after = self.common(at, at + period)
        return at - before, at + period + after


def _candidates(blocks: Blocks, level: int, stride: int, shifts: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) pairs that cover the periods in ``shifts`` of all runs that hold a block and its next turn.

    The places where a block recurs within its own length of places form one
    progression.  Up to two of them are candidates themselves.  More show
    that the block itself has the progression's step as a period; then a
    longer period moves an end of the stretch with that step onto an end of
    the other one, or, where the two stretches touch, it may be any of them.
    """
    names, size, tree = blocks.names[level], 1 << level, blocks.suffixes
    counts = np.bincount(names, minlength=len(names))
    every = np.arange(0, len(names), stride)
    every = every[counts[names[every]] > 1]
    for shift in range(shifts.start, shifts.stop, size):
        low = names[every].astype(np.int64)
        high = low + counts[low]
        start, stop = (np.minimum(every + s, len(names)) for s in (shift, shift + size))
        rank, end = tree.below(low, high, start), tree.below(low, high, stop)
        some = end > rank
        at, low, high, rank, end = (x[some] for x in (every, low, high, rank, end))
        first, last = tree.nth(low, high, rank), tree.nth(low, high, end - 1)
        yield at, first - at
        yield at, last - at
        many = end - rank > 2
        at, first, last, n = at[many], first[many], last[many], (end - rank)[many]
        if not len(at):
            continue
        step = (last - first) // (n - 1)
        yield at, step
        (a, b), (c, d) = blocks.extent(at, step), blocks.extent(first, step)
        other = a != c
        at, first, step, n, a, b, c, d = (x[other] for x in (at, first, step, n, a, b, c, d))
        yield at, d - b
        yield at, c - a
        most = np.minimum(np.minimum(b - a, d - c), (d - a) // 2)
        n = np.where(b >= c, np.clip((most - (first - at)) // step + 1, 0, n), 0)
        turn = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(at, n), np.repeat(first - at, n) + turn * np.repeat(step, n)


def runs_of(words: np.ndarray, least: int) -> np.ndarray:
    """(start, end, period) of every run in ``words``, by start, then period.

    A run is a stretch of ``least`` words or more that holds its smallest
    period at least twice and can't be extended.  Runs with a period from
    2 B to 4 B hold a block of B words that begins at a multiple of B, and
    its next turn; short periods are covered by the smallest blocks.
    """
    blocks = Blocks(words)
    level = max(k for k in range(least.bit_length()) if (1 << k) + max(1, (1 << k) // 2) - 1 <= max(1, least // 2))
    found = [np.empty((0, 3), np.int64)]
    smallest = level
    while level < len(blocks.names) - 1:
        size = 1 << level
        stride, shifts = (max(1, size // 2), range(1, 4 * size)) if level == smallest else (size, range(2 * size, 4 * size))
        for at, period in _candidates(blocks, level, stride, shifts):
            real = (period > 0) & (at + period < len(words))
            at, period = at[real], period[real]
            start, end = blocks.extent(at, period)
            run = end - start >= np.maximum(least, 2 * period)
            found.append(np.unique(np.stack([start[run], end[run], period[run]], 1), axis=0))
        level += 1
    runs = np.unique(np.concatenate(found), axis=0)
    smallest_period = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])[: len(runs)]
    runs = runs[smallest_period]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _recurring(words: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """The texts in which some ``width`` consecutive words recur; no other one has a run."""
    n = len(words) - width + 1
    if n < 2:
        return np.empty(0, np.int64)
    key = np.zeros(n, np.uint64)
    for i in range(width):
        key = mix(key + words[i : i + n])
    key = mix(key ^ owner[:n].astype(np.uint64))
    whole = owner[:n] == owner[width - 1 :]
    key, texts = key[whole], owner[:n][whole]
    ordered = np.sort(key)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(again, key), len(again) - 1)
    return np.unique(texts[again[place] == key])


def _runs_by_text(texts: list[np.ndarray], least: int) -> dict[int, np.ndarray]:
    """Runs of each text that has any, with places counted from the text's first word."""
    sizes = np.array([len(t) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    chosen = _recurring(np.concatenate(texts) if texts else np.empty(0, np.uint64), owner, (least + 1) // 2)
    found, group, total = {}, [], 0
    for i in [*chosen.tolist(), None]:
        if group and (i is None or total + sizes[i] > SORTED_WORDS):
            bounds = np.arange(len(group) + 1, dtype=np.uint64)[:, None]  # no word has so small a hash
            runs = runs_of(np.concatenate([bounds[0], *(x for turn, k in enumerate(group, 1) for x in (texts[k], bounds[turn]))]), least)
            starts = np.cumsum([1, *(sizes[k] + 1 for k in group[:-1])])
            place = np.searchsorted(starts, runs[:, 0], "right") - 1
            for turn, k in enumerate(group):
                mine = runs[place == turn]
                if len(mine):
                    found[k] = mine - [starts[turn], starts[turn], 0]
            group, total = [], 0
        if i is not None:
            group.append(i)
            total += sizes[i]
    return found


def find_repetitions(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """List the periodic runs of every text and give the text without their repeats.

    Words stand between ASCII white space; case counts.  A run is a stretch
    of at least ``least`` words, and at least two periods, in which words one
    period apart are equal and which no neighbouring word extends; its period
    is the smallest possible.  Returns one row per input row: ``key``,
    ``n_words``, ``runs``, an array of (start, length, period) by start, then
    period, and ``collapsed``: the words joined by single spaces, without
    those that lie in a run beyond its first period.

    Null, empty and blank texts have no words, no runs and an empty
    ``collapsed``.  Repeated rows are treated each by itself; other columns
    are ignored.  Texts are never cut: a very long one is one task's work,
    with memory in proportion to its length.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                texts = [(t or b"").split() for t in texts_of(piece.column(1))]
                found = _runs_by_text([hash_words(t) for t in texts], least)
                sizes, runs = [len(t) for t in texts], [[] for _ in texts]
                for i, mine in found.items():
                    runs[i] = [{"start": a, "length": b - a, "period": p} for a, b, p in mine.tolist()]
                    begins, ends = (np.bincount(x, minlength=sizes[i] + 1) for x in (mine[:, 0] + mine[:, 2], mine[:, 1]))
                    texts[i] = [texts[i][k] for k in np.flatnonzero(np.cumsum(begins - ends)[:-1] == 0)]
                collapsed = pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())
                yield pa.record_batch(
                    [piece.column(0), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(run_type)), collapsed],
                    ["key", "n_words", "runs", "collapsed"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    found = rows.mapInArrow(search, f"key {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("key", key)
