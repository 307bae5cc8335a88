"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.workspace import HadoopFs, new_run_dir


class Scratch:
    """Tables written by one run of an operator.

    A written table cuts the lineage and outlives lost executors.  ``drop``
    removes a table that no later step reads; it only ever removes folders
    that the same object wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self._kept: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._kept)}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._kept.append((kept, path))
        return kept

    def drop(self, *tables: DataFrame) -> None:
        for kept, path in self._kept:
            if any(kept is table for table in tables):
                HadoopFs(self.spark, path).delete_tree(path)


def with_small_side(rows: DataFrame, side: DataFrame, on: list[str] | Column, how: str, most: int = 2_000_000) -> DataFrame:
    """Join ``rows`` with a narrow ``side``, broadcast only when counted to have at most ``most`` rows.

    A larger side is joined by a shuffle; the result is the same.
    """
    return rows.join(F.broadcast(side) if side.count() <= most else side, on, how)
