"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import slices
from tidemark.workspace import HadoopFs

#: How GPT-2 cuts text before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, ranks_file: str, version: str, key: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """Count the tokens of every text with a byte-pair vocabulary.

    ``ranks_file`` holds a token in base 64 and its rank on each line.
    Returns one row per input row: doc_id, source, lang, tokenizer (the
    ``version``) and tokens.  Null and empty texts have 0 tokens; special
    tokens written out in a text are ordinary text; other columns are ignored.
    """
    with open(ranks_file, "rb") as file:
        lines = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        encoding = tiktoken.Encoding(version, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            for piece in slices(batch):
                counts = [len(encoding.encode_ordinary(t)) if t else 0 for t in piece.column(3).to_pylist()]
                yield pa.record_batch([*piece.columns[:3], pa.array(counts, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    rows = docs.select(F.col(key).alias("doc_id"), *(F.col(c).cast("string").alias(n) for c, n in ((source, "source"), (lang, "lang"), (text, "text"))))
    kind = docs.schema[key].dataType.simpleString()
    counted = rows.mapInArrow(run, f"doc_id {kind}, source string, lang string, tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens")


class TokenTotals:
    """Totals in a folder that hold the sum of all committed batches of changes.

    A batch is stored as its net change per source, language and tokenizer
    version, so totals are sums and never need the documents again.  A batch
    appears under its own name in one rename.  Committing a name again
    changes nothing, so a job that doesn't know how far it came can start over.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.files = spark, folder.rstrip("/"), HadoopFs(spark, folder)

    def commit(self, batch: str, inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
        """Add the counts (see ``count_tokens``) of inserted documents, take away those of deleted ones.

        A revised document is in both, with its old and its new count.
        Returns whether the batch was new.
        """
        place = f"{self.folder}/batch={batch}"
        if self.files.exists(place):
            return False
        signed = [df.select(*GROUP, F.lit(sign).alias("documents"), (F.col("tokens") * sign).alias("tokens")) for df, sign in ((inserted, 1), (deleted, -1)) if df is not None]
        if not signed:
            raise ValueError("a batch needs inserted or deleted documents")
        changes = signed[0] if len(signed) == 1 else signed[0].union(signed[1])
        attempt = f"{self.folder}/_attempt-{uuid.uuid4().hex}"
        net = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        net.where("documents != 0 or tokens != 0").write.parquet(attempt)
        path = self.files._path_cls
        if self.files.exists(place) or not self.files.fs.rename(path(attempt), path(place)):
            self.files.delete_tree(attempt)
            return False
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; groups without documents are left out."""
        batches = self.spark.read.option("basePath", self.folder).schema(
            "source string, lang string, tokenizer string, documents long, tokens long"
        ).parquet(f"{self.folder}/batch=*")
        return batches.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
