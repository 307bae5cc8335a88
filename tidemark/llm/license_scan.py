"""Find licence statements in documents with a positional index of their rare words."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import slices, texts_of


class Notice(NamedTuple):
    """A statement to look for, and the phrase in it without which it doesn't count."""

    label: str
    text: str
    must: str


#: Exact phrases, each the whole of its notice.
PHRASES = [
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
]

#: Usual wordings of licence notices, in lower case without punctuation.
NOTICES = [
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("gpl-3.0", "this work is licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("gpl-2.0", "this program is licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial license", "creative commons attribution noncommercial"),
    Notice("cc0", "to the extent possible under law the author has waived all copyright", "possible under law"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license version 2 0", "mozilla public license"),
    Notice("public-domain", "this work is in the public domain", "in the public domain"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so",
        "deal in the software without restriction",
    ),
    Notice(
        "apache-2.0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at "
        "http www apache org licenses license 2 0 unless required by applicable law or agreed to in writing software distributed "
        "under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
        "unless required by applicable law or agreed to in writing",
    ),
    Notice(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
        "as published by the free software foundation either version 3 of the license or at your option any later version",
        "gnu general public license as published by the free software foundation",
    ),
    Notice(
        "bsd",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
        "in the documentation and or other materials provided with the distribution",
        "must reproduce the above copyright notice",
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
        "for any purpose with or without fee is hereby granted",
    ),
]

#: A word may stand off its place by one word for every so many between it and the key phrase.
STRETCH = 5

_WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256))


def _words(text: bytes | None) -> list[bytes]:
    return text.lower().translate(_WORD_BYTES).split() if text else []


def _document_counts(vocabulary: frozenset[bytes]):
    """How many documents hold each licence word; the empty word counts all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for piece in slices(batch):
                for text in texts_of(piece.column(0)):
                    counts.update(vocabulary.intersection(_words(text)))
                    counts[b""] += 1
        yield pa.record_batch([pa.array([w.decode() for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return run


class _Template(NamedTuple):
    words: list[bytes]
    weights: list[float]
    must: list[bytes]
    at: int  # place of the key phrase
    anchor: int  # place of its rarest word
    rare: list[int]  # places of the other indexed words
    slack: list[int]  # how far each word may stand off its place


class _Index:
    """Positions of the rarest words of each notice.

    Of each notice the rarest word of its key phrase is indexed, and as many
    of its other words, the rarest first, as hold more than ``1 - least`` of
    its weight.  A statement with ``least`` of the weight therefore always has
    a second indexed word in place.
    """

    def __init__(self, notices: list[Notice], weights: dict[bytes, float], least: float):
        self.least, self.templates, self.anchors, self.indexed = least, [], {}, set()
        for k, notice in enumerate(notices):
            words, must = notice.text.encode().split(), notice.must.encode().split()
            at = next(i for i in range(len(words)) if words[i : i + len(must)] == must)
            weighs = [weights[w] for w in words]
            anchor = max(range(at, at + len(must)), key=weighs.__getitem__)
            rare, held = [], 0.0
            for i in sorted(set(range(len(words))) - {anchor}, key=lambda i: -weighs[i]):
                if held > (1 - least) * sum(weighs):
                    break
                rare.append(i)
                held += weighs[i]
            slack = [max(at - i, i - at - len(must) + 1, 0) // STRETCH for i in range(len(words))]
            self.templates.append(_Template(words, weighs, must, at, anchor, rare, slack))
            self.anchors.setdefault(words[anchor], []).append(k)
            self.indexed.update(words[i] for i in (anchor, *rare))

    def places(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(notice, start, score) of all statements in a text, by start."""
        postings: dict[bytes, list[int]] = {}
        for at, word in enumerate(words):
            if word in self.indexed:
                postings.setdefault(word, []).append(at)

        def meets(t: _Template, i: int, start: int) -> bool:
            places = postings.get(t.words[i], ())
            first = bisect_left(places, start + i - t.slack[i])
            return first < len(places) and places[first] <= start + i + t.slack[i]

        found = []
        for k, t, start in ((k, self.templates[k], at - self.templates[k].anchor) for word in postings for k in self.anchors.get(word, ()) for at in postings[word]):
            if t.rare and not any(meets(t, i, start) for i in t.rare):
                continue
            if start + t.at < 0 or words[start + t.at : start + t.at + len(t.must)] != t.must:
                continue
            near = lambda i: words[max(0, start + i - t.slack[i]) : max(0, start + i + t.slack[i] + 1)]
            score = sum(weight for i, weight in enumerate(t.weights) if t.words[i] in near(i)) / sum(t.weights)
            if score >= self.least:
                found.append((k, max(start, 0), min(score, 1.0)))
        return sorted(found, key=lambda x: (x[1], x[0]))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", notices: list[Notice] | None = None, least: float = 0.5) -> DataFrame:
    """List the licence statements in every text.

    Returns one row per input row: ``key``, ``n_words`` and ``places``, an
    array of (notice, label, start, score) ordered by start.  ``notice``
    numbers the given notices, ``start`` the words from 0.  Null, empty and
    wordless texts have 0 words and no places; other columns are ignored.

    Words are runs of a-z, 0-9 and characters beyond ASCII after lower-casing
    A-Z.  A first pass counts in how many documents each licence word stands.
    The rarest words of each notice then form a positional index.  A place of
    the rarest word of its key phrase is a candidate if another of its rare
    words stands at the right distance.  It counts if the whole key phrase
    stands there and the words found in place hold at least ``least`` of the
    notice's rarity.  Away from the key phrase, words may be a little off
    their place, so reworded notices are found too.
    """
    notices = PHRASES + NOTICES if notices is None else notices
    vocabulary = frozenset(w for n in notices for w in n.text.encode().split())
    texts = docs.select(F.col(text).cast("string").alias("text"))
    counts = texts.mapInArrow(_document_counts(vocabulary), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    n = {row.word.encode(): row.n for row in counts.collect()}  # a row per licence word at most
    weights = {w: 1 + math.log((1 + n.get(b"", 0)) / (1 + n.get(w, 0))) for w in vocabulary}
    index = _Index(notices, weights, least)

    place = pa.struct([("notice", pa.int32()), ("label", pa.string()), ("start", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                sizes, places = [], []
                for words in map(_words, texts_of(piece.column(1))):
                    sizes.append(len(words))
                    places.append([{"notice": k, "label": notices[k].label, "start": at, "score": score} for k, at, score in index.places(words)])
                yield pa.record_batch([piece.column(0), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(place))], ["key", "n_words", "places"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    found = rows.mapInArrow(run, f"key {kind}, n_words long, places array<struct<notice:int,label:string,start:long,score:double>>")
    return found.withColumnRenamed("key", key)
