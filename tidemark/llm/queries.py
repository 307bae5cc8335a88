"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, language_id, lexical, license_scan, main_text, mixing, nearest, ngram_join, repetitions, sharding, toxicity, warc_zip
from tidemark.llm.page_examples import example_pages
from tidemark.llm.scratch import Scratch, with_small_side
from tidemark.workspace import read_table


def _fold(key: str, folds: int) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard index of 0.9 or more on three-word shingles."""
    return ngram_join.link_similar(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of each document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from the two thirds of the labelled ones that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(_fold("doc_id", 3) != 1))
    found = language_id.identify(docs, model)
    return found.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "spans")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    found = license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))
    base = F.filter("places", lambda p: p["notice"] < len(license_scan.PHRASES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select("*", base.alias("base")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base.start")).alias("first_word"), F.array_max(F.col("base.start")).alias("last_word"),
        labels("base").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(F.col("places.score")), F.lit(0.0)).alias("score"),
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    found = sharding.shard_documents(read_table(spark, tables_dir, "documents"), shards=24)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to ZIP-packaged web archives and read back from them."""
    paths = warc_zip.write_archives(read_table(spark, tables_dir, "pages"), Scratch(spark, "archives"))
    number = lambda uri: F.regexp_extract(uri, r"(-?\d+)$", 1).try_cast("long")
    return warc_zip.read_archives(paths).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "url"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where documents hold a benchmark passage, up to a tenth of it edited."""
    return decontaminate.find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the four fifths of the labelled ones that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(F.col("toxic").isNotNull() & (_fold("doc_id", 5) != 0))
    model = toxicity.train(with_small_side(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"), ["doc_id"], "inner"))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Longest periodic run of each document, and digests of all its runs and of the text without repeats."""
    found = repetitions.find_repetitions(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    top = found.withColumn("top", longest)
    length, period = F.col("top.length"), -F.col("top.col3")
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.col2")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page, with its length in code points."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_text(pages, main_text.train(spark, example_pages())).withColumn("n_chars", F.length("text").cast("long"))
