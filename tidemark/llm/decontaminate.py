"""Find benchmark passages in documents, also when a share of their characters was edited."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import slices, texts_of

#: Bytes in a q-gram, which fit one 64-bit number, for items of at least so many bytes.  Shorter ones allow no edit.
Q_FROM = {32: 8, 12: 6}
#: Benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 1 << 20
#: Characters of texts, and costs, that are aligned at a time.
CELLS = 1 << 22
_SPREAD, _BITS = np.uint64(0x9E3779B97F4A7C15), 22


def _plain(text: bytes | None) -> bytes:
    """A text in lower case with single spaces."""
    return " ".join(text.decode("utf-8", "replace").lower().split()).encode() if text else b""


def _grams(data: bytes, q: int) -> np.ndarray:
    """Every run of ``q`` bytes as a number."""
    grams = np.ndarray(max(0, len(data) - q + 1), "<u8", data + bytes(8 - q), strides=(1,))
    return grams if q == 8 else grams & np.uint64((1 << 8 * q) - 1)


def _budget(size: int, rate: float, q: int) -> int:
    """Edits allowed in an item: ``rate`` of its bytes, as long as one q-gram is sure to survive them."""
    return min(int(size * rate), (size - q) // q)


def align(items: list[bytes], texts: list[bytes], shifts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits that turn each item into a part of its text: (edits, start, end).

    Only the first ``shifts`` diagonals (place in the text less place in the
    item) count.  All pairs advance together, one character of the item a
    step, the longest items first, so that those still running are always a
    leading part.  Costs carry their start in the low bits, so that ties go
    to the first one.
    """
    sizes = np.array(list(map(len, items)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    longest = int(sizes.max(initial=0))
    table = lambda rows, width: np.frombuffer(b"".join(rows[i][:width].ljust(width, b"\0") for i in order), np.uint8).reshape(-1, width)
    wanted, chars = table(items, longest), table(texts, longest + shifts)
    one, shift = np.int64(1 << 32), np.arange(shifts, dtype=np.int64)
    along = shift * one
    costs = np.tile(shift, (len(items), 1))
    for at, n in enumerate(np.searchsorted(-sizes[order], -np.arange(longest), "left")):
        stepped = costs[:n] + one * (chars[:n, at : at + shifts] != wanted[:n, at : at + 1])
        np.minimum(stepped[:, :-1], costs[:n, 1:] + one, out=stepped[:, :-1])
        costs[:n] = np.minimum.accumulate(stepped - along, 1) + along
    best, place = costs.argmin(1), np.argsort(order)
    found = costs[np.arange(len(items)), best]
    return (found >> 32)[place], (found & 0xFFFFFFFF)[place], best[place] + sizes


class _ShortItems:
    """Benchmark items that count only where they stand unchanged, as whole words."""

    def __init__(self, ids: list[int], texts: list[bytes]):
        self.ids, self.gap, self.found = ids, 2, ahocorasick.Automaton()
        same: dict[bytes, list[int]] = {}
        for i, text in enumerate(texts):
            same.setdefault(text, []).append(i)
        for text, owners in same.items():
            self.found.add_word(text.decode("latin-1"), (len(text), owners))
        self.found.make_automaton()

    def matches(self, data: bytes) -> list[tuple[int, int, int, int]]:
        """(start, end, item, 0) of all occurrences in ``data``."""
        return [
            (end + 1 - n, end + 1, i, 0)
            for end, (n, owners) in self.found.iter(data.decode("latin-1"))
            if data[end - n] in b" \0" and data[end + 1] in b" \0"
            for i in owners
        ]


class _Items:
    """The q-grams of one block of benchmark items, with their places."""

    def __init__(self, ids: list[int], texts: list[bytes], rate: float, q: int):
        self.ids, self.texts, self.q = ids, texts, q
        sizes = np.array([len(t) for t in texts], np.int64)
        self.budgets = np.array([_budget(len(t), rate, q) for t in texts], np.int64)
        self.gap = 2 * int(self.budgets.max()) + 2  # zero bytes between texts searched together, more than any edits span
        self.least = sizes - q + 1 - self.budgets * q
        grams = np.concatenate([_grams(t, q) for t in texts])
        counts = sizes - q + 1
        owner = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.place = grams[order], owner[order], place[order]
        self.known = np.zeros(1 << _BITS, bool)
        self.known[(self.grams * _SPREAD) >> np.uint64(64 - _BITS)] = True

    def regions(self, data: bytes) -> list[tuple[int, int]]:
        """(item, first diagonal) of the bands with enough common q-grams.

        An occurrence with k edits keeps all but k q of the item's q-grams,
        on diagonals at most k apart.  Bands of 2 k diagonals that start every
        k therefore hold all of them in one band.
        """
        grams = _grams(data, self.q)
        at = np.flatnonzero(self.known[(grams * _SPREAD) >> np.uint64(64 - _BITS)])
        low, high = np.searchsorted(self.grams, grams[at]), np.searchsorted(self.grams, grams[at], "right")
        n = high - low
        hit = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        item = self.owner[hit]
        width = np.maximum(self.budgets[item], 1)
        band = (np.repeat(at, n) - self.place[hit] + self.gap) // width
        span = np.int64(len(data) + 2 * self.gap)
        keys, counts = np.unique(np.concatenate([item * span + band, item * span + band - 1]), return_counts=True)
        item, band = keys // span, keys % span
        enough = counts >= self.least[item]
        return [(int(i), int(b * max(self.budgets[i], 1) - self.gap)) for i, b in zip(item[enough], band[enough], strict=True)]

    def matches(self, data: bytes) -> list[tuple[int, int, int, int]]:
        """(start, end, item, edits) of the occurrences in ``data``, the best of those that overlap."""
        regions = sorted(self.regions(data), key=lambda region: -len(self.texts[region[0]]))
        found: set[tuple[int, int, int, int]] = set()
        while regions:
            longest = regions[0][0]
            shifts = 4 * int(self.budgets[longest]) + 4
            n = max(1, CELLS // (len(self.texts[longest]) + shifts))
            some, regions = regions[:n], regions[n:]
            budgets = [int(self.budgets[i]) for i, _ in some]
            lows = [max(0, diagonal - budget) for (_, diagonal), budget in zip(some, budgets, strict=True)]
            items = [self.texts[i] for i, _ in some]
            edits, starts, ends = align(items, [data[low : low + len(t) + shifts] for low, t in zip(lows, items, strict=True)], shifts)
            found.update(
                (i, int(e), low + int(a), low + int(b))
                for (i, _), budget, low, e, a, b in zip(some, budgets, lows, edits, starts, ends, strict=True) if e <= budget
            )
        kept: list[tuple[int, int, int, int]] = []
        for i, edits, start, end in sorted(found):
            if not any(i == other and start < e and s < end for s, e, other, _ in kept[::-1]):
                kept.append((start, end, i, edits))
        return sorted(kept)


def _prepared(items: list[tuple[int, bytes]], rate: float) -> list[_Items | _ShortItems]:
    """The items, by the way in which their length lets them be found."""
    groups: dict[int, list[tuple[int, bytes]]] = {}
    for i, text in items:
        if text:
            groups.setdefault(next((q for least, q in Q_FROM.items() if len(text) >= least), 0), []).append((i, text))
    ways = {q: tuple(map(list, zip(*some, strict=True))) for q, some in groups.items()}
    return [_Items(*way, rate, q) if q else _ShortItems(*way) for q, way in ways.items()]


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", rate: float = 0.1,
) -> DataFrame:
    """Find the places where documents hold a benchmark item with few edits.

    Returns one row per occurrence: ``key``, ``item``, ``start`` and ``end``
    in words, and ``edits``, the bytes inserted, deleted or replaced, at most
    ``rate`` of the item's.  Case and the kind and amount of white space
    don't count.  Documents without an occurrence, among them null and
    empty ones, have no row; repeated rows are searched each by itself.
    Items shorter than 12 bytes are found where they stand unchanged between
    spaces; null and blank ones are nowhere.  Other columns are ignored.

    The benchmark is taken in blocks of bounded size, each small enough for
    every task, and all documents are searched for each block.
    """
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(item_text).cast("string").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {docs.schema[key].dataType.simpleString()}, item long, start long, end long, edits long"

    def search(items: list[tuple[int, bytes]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = _prepared(items, rate)
            gap = max(some.gap for some in wanted)
            for batch in batches:
                for piece in slices(batch, 4 << 20):
                    found = [_plain(t) for t in texts_of(piece.column(1))]
                    starts = np.cumsum([gap, *(len(t) + gap for t in found)])
                    data = b"\0" * gap + (b"\0" * gap).join(found) + b"\0" * gap
                    out = []
                    for start, end, i, edits in sorted((start, end, some.ids[i], edits) for some in wanted for start, end, i, edits in some.matches(data)):
                        row = int(np.searchsorted(starts, start + gap // 2, "right")) - 1
                        first = int(starts[row])
                        before = data.count(b" ", first, max(start, first))
                        out.append((row, i, before, before + 1 + data.count(b" ", max(start, first), end), edits))
                    rows_found, *columns = zip(*out, strict=True) if out else [[]] * 5
                    yield pa.record_batch([piece.column(0).take(pa.array(rows_found, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)], ["key", "item", "start", "end", "edits"])

        return run

    result = None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        texts = [(r["item"], _plain(r["text"].encode())) for r in mine]
        found = rows.mapInArrow(search(texts), schema) if any(t for _, t in texts) else rows.sparkSession.createDataFrame([], schema)
        result = found if result is None else result.union(found)
    return result.select(F.col("key").alias(key), F.col("item").alias(item), "start", "end", "edits")
