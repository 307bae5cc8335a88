"""Corpus operators on small tables made up for the tests, against plain Python."""

from __future__ import annotations

import hashlib
import io
import random
import re
import zipfile
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import decontaminate, language_id, license_scan, mixing, nearest, ngram_join, sharding, toxicity, warc_zip
from tidemark.llm.components import connected_components
from tidemark.llm.scratch import Scratch
from tidemark.llm.words import coded_words

SCHEMA = "doc_id long, text string, source string, lang string, key string, size string, row string, owner string"


def documents(spark, texts, source=None, lang=None):
    """Documents with extra columns named like those the operators use inside."""
    pick = lambda values, i: None if values is None else values[i]
    return spark.createDataFrame([(i, t, pick(source, i), pick(lang, i), "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components_by_brute_force(texts, width, percent):
    """The sets of shingles, and the smallest text that each is linked to."""
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and (common := len(sets[a] & sets[b])) * 100 >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return sets, [find(i) for i in range(len(texts))]


def test_similarity_join_of_many_texts_near_the_threshold(spark):
    rng = random.Random(6)
    base, texts = [f"w{i}" for i in range(200)], []
    for i in range(900):
        copy = list(base)
        for place in rng.sample(range(200), rng.choice([2, 3, 4, 4, 4])):
            copy[place] = f"x{i}-{place}"
        texts.append(" ".join(copy))
    sets, components = components_by_brute_force(texts, 3, 90)
    assert 50 < len(set(components)) < 850
    got = ngram_join.link_similar(documents(spark, texts), width=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), components[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similarity_join_equals_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(ngram_join, "FREQUENT", 3)  # so that small groups use pairs of shingles
    rng = random.Random(5)
    texts = [None, "", " \t", "one", "One", "one two", "a b c", "a b c"]
    for _ in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([12, 60, 130, 400]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(4000)}"
            texts.append(" ".join(copy))
    sets, components = components_by_brute_force(texts, width, percent)
    got = ngram_join.link_similar(documents(spark, texts), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), components[i]) for i, s in enumerate(sets)}


def test_components_of_a_chain(spark):
    links = spark.range(60).selectExpr("id a", "id + 1 b").union(spark.range(100, 103).selectExpr("100L a", "id b"))
    places = {r.node: r.component for r in connected_components(links, Scratch(spark, "test")).collect()}
    assert len({places[i] for i in range(61)}) == 1 and places[100] == places[102] != places[0]


def test_mix_meets_targets(spark):
    texts = ["a b c " * (i % 40) for i in range(300)] + [None, ""]
    sources = [("x", "y", None)[i % 3] if i < 200 else "x" for i in range(302)]
    rows = mixing.mix_sources(documents(spark, texts, sources)).toPandas().fillna({"source": "~"})
    assert (rows["size"] == [len((texts[i] or "").split()) for i in rows.doc_id]).all()
    assert (rows.taken <= 2 * rows["size"]).all()
    sums = rows.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert sums.target.sum() == pytest.approx(1.5 * sums["size"].sum()) and (sums.target <= 2 * sums["size"]).all()
    assert (abs(sums.taken - sums.target) <= 0.01 * sums.target + 2).all()


def test_every_stretch_of_the_mix_is_near_the_targets(spark):
    targets = [500_000.0, 200_000.0, 100_000.0, 3.0, 0.0]
    sources = spark.createDataFrame(list(enumerate(targets)), "number long, target double")
    dealt = mixing.schedule(sources, words=500).toPandas().sort_values("turn")
    assert list(dealt.turn) == list(range(1601)) and dealt.groupby("number").size().to_dict() == {0: 1000, 1: 400, 2: 200, 3: 1}
    for first in range(0, 1500, 7):
        part = dealt.number[first : first + 100]
        assert all(abs((part == i).sum() - 100 * target / sum(targets)) <= 3 for i, target in enumerate(targets))


def test_documents_come_in_the_turns_of_their_source(spark):
    docs = spark.range(900).selectExpr("id doc_id", "repeat('a ', 5000) text", "element_at(array('x', 'y', 'z'), cast(id % 3 + 1 as int)) source")
    mix = mixing.mix_sources(docs).toPandas()
    assert mix.turn[mix.taken > 0].notna().all() and mix.turn[mix.taken == 0].isna().all()
    early = mix[mix.turn < 200].groupby("source").size() * 5000 / (200 * mixing.BLOCK_WORDS)
    shares = mix.groupby("source").target.first() / mix.groupby("source").target.first().sum()
    assert (abs(early - shares) < 0.05).all()


def test_mix_meets_the_targets_of_tiny_sources(spark):
    words = spark.range(60).selectExpr("id doc_id", "repeat('a ', 100000) text", "'large' source")
    tiny = spark.createDataFrame([(100, "a b c", "tiny"), (101, "a", "tinier")], "doc_id long, text string, source string")
    rows = mixing.mix_sources(words.union(tiny), weights=(1.0,)).toPandas().set_index("doc_id")
    assert rows.taken[100] == 6 and rows.taken[101] == 2
    assert rows.taken.sum() == pytest.approx(rows.groupby("source").target.first().sum(), abs=1)


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(3)
    texts = [None, "", "é"] + ["copy " * 30] * 6 + ["x" * rng.randrange(2000) for _ in range(600)]
    rows = sharding.shard_documents(documents(spark, texts), shards=5).toPandas()
    assert (rows["size"] == [len((texts[i] or "").encode()) + 8 for i in rows.doc_id]).all()
    sums = rows.groupby("shard")["size"].sum()
    assert len(sums) == 5 and sums.max() < 1.01 * sums.mean()
    assert rows[rows.doc_id.between(3, 8)]["shard"].nunique() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])


def test_shards_keep_pairs_together_when_nearly_all_are_pairs(spark):
    texts = [f"{i // 2 if i < 3840 else i:08}" for i in range(4000)]
    rows = sharding.shard_documents(documents(spark, texts), shards=24).toPandas()
    assert (rows.groupby("text_crc32")["shard"].nunique() == 1).all()
    assert rows.groupby("shard")["size"].sum().max() < 1.01 * rows["size"].sum() / 24


def test_a_hot_text_leaves_pairs_together(spark):
    texts = [f"{0 if i < 1300 else i // 2 if i < 3300 else i:08}" for i in range(4000)]
    rows = sharding.shard_documents(documents(spark, texts), shards=24).toPandas()
    hot = rows.doc_id < 1300
    assert (rows[~hot].groupby("text_crc32")["shard"].nunique() == 1).all()
    assert rows[hot]["shard"].nunique() == 8  # 7.8 shards' worth
    assert rows.groupby("shard")["size"].sum().max() < 1.01 * rows["size"].sum() / 24


def test_licence_phrases_and_notices(spark):
    texts = [None, "", "!!", "All rights\nreserved. x. CC-BY 4", "Released under the MIT License.", "general public licence", "rights reserved all"]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert [(p.label, p.start) for p in rows[3].places] == [("reserved", 0), ("cc-by", 4)]
    assert [p.label for p in rows[4].places] == ["mit"]
    assert not any(rows[i].places for i in (0, 1, 2, 5, 6)) and rows[0].n_words == 0


def test_a_notice_without_its_rarest_words(spark):
    text = "free of charge to any person obtaining a copy of this software"
    assert [p.label for p in license_scan.scan_licenses(documents(spark, [text])).first().places] == ["mit"]


def test_reworded_licence_headers(spark):
    mit = """Permission is granted, at no cost, to anyone who obtains a copy of this software and its associated documentation files
        (the "Software"), to deal in the Software without restriction, including without any limitation the right to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software."""
    apache = """You may not use these files except in compliance with the License. You can obtain a copy of it at
        http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, all software distributed
        under this License is distributed on an "AS IS" basis, without warranties of any kind."""
    neither = "Unless required by applicable law or agreed to in writing, the tenant keeps a copy of the keys without restriction."
    rows = license_scan.scan_licenses(documents(spark, [mit, apache, neither])).orderBy("doc_id").collect()
    assert [{p.label for p in r.places} for r in rows] == [{"mit"}, {"apache-2.0"}, set()]


def test_licence_phrases_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["cc", "by", "general", "public", "license", "all", "rights", "reserved", "x"], k=rng.randrange(60))) for _ in range(80)]
    found = license_scan.scan_licenses(documents(spark, texts), notices=license_scan.PHRASES).collect()
    for row in found:
        words = texts[row.doc_id].split()
        places = {(n.label, i) for n in license_scan.PHRASES for i in range(len(words)) if words[i : i + len(n.must.split())] == n.must.split()}
        assert sorted((p.label, p.start) for p in row.places) == sorted(places)


def test_languages_and_spans(spark):
    words = {"en": "the house with green windows and old doors", "de": "das haus mit grünen fenstern und alten türen", "ru": "дом с зелёными окнами и старыми дверями"}
    texts = [w for w in words.values() for _ in range(5)]
    model = language_id.train(documents(spark, texts, lang=[k for k in words for _ in range(5)]))
    mixed = f"{words['en']} {words['en']} {words['de']}"
    got = {r.doc_id: r for r in language_id.identify(documents(spark, [*words.values(), mixed, None, "", "12 !?"]), model).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["en", "de", "ru", "en", "und", "und", "und"]
    assert [(s.start, s.end, s.lang) for s in got[3].spans] == [(0, 16, "en"), (16, 24, "de")]


def test_texts_pass_when_no_language_could_be_learned(spark):
    docs = documents(spark, ["plain words", "слова", None, "", "12 !?"])
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 1]
    found = language_id.identify(docs, language_id.train(docs)).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score, r.spans) for r in found] == [(None, 0.0, [])] * 2 + [("und", 0.0, [])] * 3


def test_best_path_equals_exhaustive_search():
    scores = np.random.default_rng(2).normal(size=(6, 3)).astype(np.float32)
    value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
    best = max(np.ndindex(*[3] * 6), key=value)
    assert tuple(language_id.best_path(scores, np.array([6]), 0.7)) == best


#: Nulls, texts without words, every ASCII character between letters, white space and letters beyond ASCII, repeats.
ODD_TEXTS = [None, "", " \n ", *[f"a{chr(c)}B" for c in range(128)], " Été\u00a0ÉTÉ İstanbul\u2003ΣΑΣ ", "again and again", "again and again", None]


def test_coded_words_are_the_words_of_each_text():
    for texts in (ODD_TEXTS, ODD_TEXTS[::-1], [None], []):
        counts, codes, distinct = coded_words(pa.array(texts, pa.string()))
        want = [t.encode().split() if t else [] for t in texts]
        assert counts.tolist() == list(map(len, want))
        assert [distinct[c] for c in codes] == [w for words in want for w in words]
        assert len(distinct) == len(set(distinct))


def test_toxicity_terms_are_whole_words_and_their_beginnings():
    def plain(text):
        words = re.sub(rb"[^a-zA-Z\x80-\xff]", b" ", (text or "").lower().encode()).split()
        terms = {t for w in words for t in (w + b" ", *(w[:n] for n in range(4, 9) if n <= len(w)))}
        return sorted({xxhash.xxh3_64_intdigest(t) % toxicity.BUCKETS for t in terms})

    texts = [*ODD_TEXTS, "abc abcd abcdefghij"]
    batch = pa.record_batch([pa.array(texts, pa.string()), pa.array([0] * len(texts), pa.int32())], ["text", "label"])
    got = [terms for found in toxicity._hashed(iter([batch])) for terms in found.column(0).to_pylist()]
    assert got == list(map(plain, texts))


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(4)
    text = lambda toxic: " ".join([rng.choice(["lamp", "river", "stone", "cloud", "paper"]) for _ in range(20)] + ["awfulword"] * toxic)
    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    got = {r.doc_id: r.score for r in toxicity.score(documents(spark, [text(1), text(0), None, ""]), model).collect()}
    assert got[0] >= 0.5 > max(got[1], got[2], got[3])


def test_words_that_are_toxic_only_together(spark):
    rng = random.Random(5)
    text = lambda *words: " ".join(rng.sample([*rng.choices(["lamp", "river", "stone", "cloud", "paper"], k=8), *words], 8 + len(words)))
    kinds = [((), 0), (("dumb",), 0), (("tribe",), 0), (("dumb", "tribe"), 1)]
    model = toxicity.train(spark.createDataFrame([(text(*words), toxic) for words, toxic in kinds * 150], "text string, toxic int"))
    got = {r.doc_id: r.score for r in toxicity.score(documents(spark, [text(*words) for words, _ in kinds]), model).collect()}
    assert got[3] >= 0.5 > max(got[0], got[1], got[2])


def test_every_toxic_word_counts(spark):
    words = [hashlib.md5(str(i).encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop")) for i in range(6000)]  # made-up words
    rows = [(" ".join(words[i : i + 4]), int(i < 3000)) for i in range(0, 6000, 2)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    again = toxicity.score(documents(spark, [f"{words[i]} {words[i + 1500]}" for i in (*range(1500), *range(3000, 4500))]), model)
    right = again.where((F.col("score") >= 0.5) == (F.col("doc_id") < 1500)).count()
    assert right > 2700


def test_benchmark_passages_with_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards watch from the hill."
    edited = item.replace("quick", "quikc").replace("wizards", "wizard")
    texts = [None, "", f"before it {item.upper()} after", f"one two {edited} three", item[:40], "nothing here"]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "shorter")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_benchmark(documents(spark, texts), bench).collect()}
    assert set(got) == {2, 3} and got[2].edits == 0 and 0 < got[3].edits <= 8
    assert (got[2].start, got[2].end, got[2].item_id) == (2, 18, 7)


def test_long_benchmark_passages_may_have_a_tenth_edited(spark):
    item = "".join(random.Random(6).choices("abcdefghij", k=12_000))
    edited = "".join("z" if i % 11 == 5 else c for i, c in enumerate(item))
    bench = spark.createDataFrame([(7, item), (8, "a short passage of text")], "item_id long, text string")
    got = decontaminate.find_benchmark(documents(spark, ["x", f"one {edited} two", "y"]), bench).collect()
    assert [(r.doc_id, r.item_id, r.start, r.end, r.edits) for r in got] == [(1, 7, 1, 2, edited.count("z"))]


def test_short_benchmark_items(spark):
    items = [(1, "Ten  bytes"), (2, "abcdefghij klmnopqrs"), (3, "x"), (4, " "), (5, "ten"), (6, "ten"), (7, "thirty bytes of text to look at")]
    texts = ["only ten\nBYTES here", "ten bytess", "abcXefghij klmXopqrs", "abcXefghij kXmXopqrs", "x x", "xx", "thirtX bytes of tXxt to Xook at", None, ""]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.start, r.end, r.edits) for r in decontaminate.find_benchmark(documents(spark, texts), bench).collect())
    assert got == [
        (0, 1, 1, 3, 0), (0, 5, 1, 2, 0), (0, 6, 1, 2, 0), (1, 5, 0, 1, 0), (1, 6, 0, 1, 0), (2, 2, 0, 2, 2), (4, 3, 0, 1, 0), (4, 3, 1, 2, 0), (6, 7, 0, 7, 3),
    ]


def test_mix_is_the_same_however_documents_are_split(spark):
    docs = documents(spark, ["a b c " * (i % 40) for i in range(300)], [("x", "y", None)[i % 3] for i in range(300)])
    one, seven = (sorted(map(tuple, mixing.mix_sources(docs.repartition(n)).select("doc_id", "taken").collect())) for n in (1, 7))
    assert one == seven


def test_two_hundred_languages():
    scores = np.full((200, 200), -5, np.float32) + 9 * np.eye(200, dtype=np.float32)
    assert language_id.best_path(scores, np.ones(200, int), 1.0).tolist() == list(range(200))


def test_archives_are_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc_zip, "RANGE_BYTES", 300)
    pages = spark.createDataFrame([(i, "u", f"{i} page " * 50) for i in range(400)], "page_id long, url string, html string")
    read = warc_zip.read_archives(warc_zip.write_archives(pages, Scratch(spark, "test")))
    assert read.count() == 400 and read.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_nearest_equals_brute_force(spark):
    data = np.random.default_rng(1).normal(size=(300, 12)).astype(np.float32).astype(float)
    data[5] = data[6]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest(frame, frame.where("vec_id % 20 = 0"), k=5).toPandas()
    for query, rows in got.groupby("query_id"):
        scores = data @ data[query]
        want = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert rows.sort_values("rank").vec_id.tolist() == want
    assert sorted(got.query_id.unique()) == list(range(0, 300, 20))


@pytest.mark.parametrize("bucket_rows", [256, 8])
def test_nearest_in_clusters_by_hashing_alone(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(nearest, "BUCKET_ROWS", bucket_rows)
    compared, best = spark.sparkContext.accumulator(0), nearest._best
    monkeypatch.setattr(nearest, "_best", lambda q, r, *rest: (compared.add(q.num_rows * r.num_rows), best(q, r, *rest))[1])
    rng = np.random.default_rng(2)
    data = np.repeat(rng.normal(size=(100, 16)), 40, 0) + 0.1 * rng.normal(size=(4000, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = nearest.nearest(frame, frame.where("vec_id % 20 = 0"), k=5, least=0).toPandas()
    scores = data[::20] @ data.T
    scores[np.arange(200), np.arange(200) * 20] = -np.inf
    want = {(20 * q, i) for q, row in enumerate(np.argsort(-scores, 1)[:, :5]) for i in row}
    assert len(want & set(zip(got.query_id, got.vec_id, strict=True))) >= 0.9 * len(want)
    assert compared.value < 0.5 * 200 * 4000


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ü", "<p>é</p>"), (2, None, None), (3, "u", "<p>é</p>"), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\nbody")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {int(r.record_id.rpartition(":")[2]): r for r in warc_zip.read_archives(warc_zip.write_archives(frame, Scratch(spark, "test"))).collect()}
    assert {k: r.record_type for k, r in rows.items()} == {1: "response", 2: "response", 3: "revisit", 4: "revisit", 5: "response"}
    assert bytes(rows[5].payload).decode() == pages[4][2] and rows[3].payload_bytes == len("<p>é</p>".encode())
    assert rows[3].refers_to.endswith(":1") and rows[3].payload_digest == rows[1].payload_digest


def test_zip_directories():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        archive.writestr("a.txt", b"first")
        with archive.open("b.txt", "w", force_zip64=True) as member:
            member.write(b"second")
        for i in range(70_000):  # more members than a plain directory can count
            archive.writestr(f"{i}", b"")
    raw = data.getvalue()
    members = {m.name: m for m in warc_zip.stored_members(lambda n, at: raw[at : at + n], len(raw))}
    assert len(members) == 70_002
    assert [raw[members[n].start :][: members[n].size] for n in ("a.txt", "b.txt")] == [b"first", b"second"]
    with pytest.raises(ValueError):
        warc_zip.stored_members(lambda n, at: b"x" * n, 100)


def test_digest_is_sha1():
    assert warc_zip._digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and hashlib.sha1(b"").hexdigest().startswith("da39")


def test_empty_tables(spark):
    docs, vectors = documents(spark, []), spark.createDataFrame([], "vec_id long, embedding array<double>")
    bench = spark.createDataFrame([], "item_id long, text string")
    model = language_id.train(docs)
    for result in (
        ngram_join.link_similar(docs), mixing.mix_sources(docs), sharding.shard_documents(docs), license_scan.scan_licenses(docs),
        language_id.identify(docs, model), decontaminate.find_benchmark(docs, bench), nearest.nearest(vectors, vectors),
        toxicity.score(docs, toxicity.train(docs.selectExpr("text", "1 toxic"))),
    ):
        assert result.count() == 0
