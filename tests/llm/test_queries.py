"""The corpus jobs over a small folder of tables made up for the test, and each stage of the pipeline."""

from __future__ import annotations

import base64
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import queries

ITEM = "the quick brown fox jumps over the lazy dog while seven wizards watch from the hill"
PROSE = "a long walk by the river with old friends and their dogs made all of us happy again in the cold spring of that year"
TEXTS = {
    1: PROSE, 2: PROSE, 3: PROSE.replace("cold", "warm"), 4: f"before {ITEM} after", 5: None, 6: "", 7: "12 34",
    8: "All rights reserved. Text under CC-BY, all rights\nreserved", 9: "der Hund und die Katze liegen vor der Tür und schlafen", 10: "der alte Mann und das Meer und die See",
    11: "the cat and the dog sleep in front of the door", 12: "you awful stupid thing",
}
LANGS = {i: "de" if i in (9, 10) else "en" for i in TEXTS}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": ([(i, t, LANGS[i], "ab"[i % 2], len(t or "")) for i, t in TEXTS.items()], "doc_id long, text string, lang string, source string, n_chars int"),
        "benchmark": ([(7, ITEM), (8, None)], "item_id long, text string"),
        "labels": ([(i, 1, int(i == 12)) for i in TEXTS], "doc_id long, quality int, toxic int"),
        "pages": ([(1, "u", "<p>é</p>"), (2, "v", None), (3, None, "<p>é</p>"), (4, "w", f"<nav><a>x</a></nav><article><p>{PROSE}</p><p>é</p></article>")], "page_id long, url string, html string"),
        "embeddings": ([(i, [float(i), 1.0]) for i in range(41)] + [(60, None)], "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_licence_columns(spark, folder):
    rows = by_id(queries.document_licenses(spark, folder))
    got = rows[8]
    assert (got.n_words, got.n_base, got.first_word, got.last_word, got.base_labels, got.labels) == (10, 3, 0, 7, "cc-by,reserved", "cc-by,reserved")
    for i in (1, 5, 6):
        assert (rows[i].n_base, rows[i].first_word, rows[i].last_word, rows[i].base_labels, rows[i].labels, rows[i].score) == (0, None, None, "", "", 0)


def test_folds_and_predictions(spark, folder):
    share = lambda i, n: zlib.crc32(str(i).encode()) % n
    languages = by_id(queries.document_languages(spark, folder))
    assert {i: r.held_out for i, r in languages.items()} == {i: share(i, 3) == 1 for i in TEXTS}
    assert {languages[i].lang_pred for i in (5, 6, 7)} == {"und"} and languages[1].lang_pred == "en"
    toxic = by_id(queries.document_toxicity(spark, folder))
    assert {i: r.held_out for i, r in toxic.items()} == {i: share(i, 5) == 0 for i in TEXTS}
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in toxic.values())


def test_archived_pages(spark, folder):
    rows = by_id(queries.archived_pages(spark, folder), "page_id")
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert tuple(rows[1])[:5] == (1, 9, digest("<p>é</p>"), "response", None)
    assert tuple(rows[3])[:5] == (3, 9, digest("<p>é</p>"), "revisit", 1)
    assert tuple(rows[2])[:5] == (2, 0, digest(""), "response", None)


def test_shards_and_mix(spark, folder):
    rows = by_id(queries.sharded_documents(spark, folder))
    assert {i: (r["size"], r.text_crc32) for i, r in rows.items()} == {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in TEXTS.items()}
    assert {r.law for r in rows.values()} == {"bytes"}
    mix = by_id(queries.mixed_documents(spark, folder))
    assert {i: r["size"] for i, r in mix.items()} == {i: len((t or "").split()) for i, t in TEXTS.items()}


def test_searches(spark, folder):
    found = queries.nearest_vectors(spark, folder).where("query_id = 20 and rank <= 2").orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(40, 801.0), (39, 781.0)]
    assert queries.nearest_vectors(spark, folder).select("query_id").distinct().count() == 3
    assert [(r.doc_id, r.item_id, r.start, r.edits) for r in queries.benchmark_leaks(spark, folder).collect()] == [(4, 7, 1, 0)]
    assert queries.documents_for_benchmark(spark, folder).where("rank = 1").first().doc_id == 4
    assert by_id(queries.similar_documents(spark, folder))[2].component_id == 1


def test_page_texts(spark, folder):
    rows = by_id(queries.page_texts(spark, folder), "page_id")
    assert tuple(rows[4]) == (4, "w", f"{PROSE} é", len(PROSE) + 2) and tuple(rows[2]) == (2, "v", "", 0)


def test_each_stage_of_the_pipeline(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = lambda stage, some=docs: sorted(r.doc_id for r in stage(spark, some, folder).collect())
    every = sorted(TEXTS)
    assert kept(corpus_pipeline.known_language) == [i for i in every if i not in (5, 6, 7)]
    assert kept(corpus_pipeline.one_of_each) == [i for i in every if i != 2]
    assert kept(corpus_pipeline.without_benchmark) == [i for i in every if i != 4]
    words = {i: len((t or "").split()) for i, t in TEXTS.items()}
    mixed = kept(corpus_pipeline.mixed)
    assert set(mixed) <= {i for i, n in words.items() if n} and max(map(mixed.count, every)) <= 2
    assert sum(words[i] for i in mixed) == pytest.approx(1.5 * sum(words.values()), rel=0.25)
    for stage in (corpus_pipeline.known_language, corpus_pipeline.one_of_each, corpus_pipeline.without_benchmark, corpus_pipeline.mixed):
        assert stage(spark, docs, folder).columns == docs.columns and kept(stage, docs.limit(0)) == []
    twice = docs.union(docs)
    assert kept(corpus_pipeline.without_benchmark, twice) == sorted(2 * [i for i in every if i != 4])
    assert kept(corpus_pipeline.sharded, twice) == sorted(2 * every)


def test_the_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder)
    found = {r.doc_id for r in rows.collect()}
    assert 1 in found and not found & {2, 4, 5, 6, 7}
    assert rows.where(F.col("shard").between(0, 23)).count() == rows.count()
