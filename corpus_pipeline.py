"""From raw documents to the shards of a training corpus.

``STAGES`` are applied in order; each works on the documents that the one
before it kept.  ``run`` applies them to a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, language_id, mixing, ngram_join, sharding
from tidemark.llm.scratch import Scratch, with_small_side
from tidemark.workspace import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in ``rejected``."""
    listed = Scratch(docs.sparkSession, "rejected").keep(rejected.select("doc_id").distinct())
    return with_small_side(docs, listed, ["doc_id"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in which no language is found: null, empty and letterless ones."""
    found = language_id.identify(docs, language_id.train(docs))
    return _without(docs, found.where("lang_pred = 'und'"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of copies and near copies."""
    groups = ngram_join.link_similar(docs, width=5, percent=80)
    return _without(docs, groups.where("component_id != doc_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return _without(docs, decontaminate.find_benchmark(docs, read_table(spark, sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Hold each document as often as the mix of sources takes it, to the nearest whole number of times."""
    taken = mixing.mix_sources(docs).where("size > 0").groupBy("doc_id").agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times"))
    taken = Scratch(spark, "taken").keep(taken.where("times > 0"))
    repeated = with_small_side(docs, taken, ["doc_id"], "inner").withColumn("times", F.explode(F.sequence(F.lit(1), "times")))
    return repeated.select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to 24 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(docs, shards=24)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
