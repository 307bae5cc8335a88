"""Cut a table into ordered chunk files and release them into a stream's source folder."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class ChunkFeed:
    """Chunks of a table, cut by row position along an order, each one Parquet file."""

    def __init__(self, df: DataFrame, order: list[str], chunks: int, root: str):
        self.holding = os.path.join(root, "holding")
        self.source = os.path.join(root, "source")
        os.makedirs(self.source, exist_ok=True)
        self.schema = df.schema
        rn = F.row_number().over(Window.orderBy(*order))
        total = df.count()
        staged = df.withColumn("_chunk", F.floor((rn - 1) * chunks / F.lit(total)).cast("int"))
        staged.coalesce(1).write.partitionBy("_chunk").parquet(self.holding)
        self.released = 0
        self.chunks = chunks

    def release(self, upto: int) -> None:
        """Copy chunks up to (not including) ``upto`` into the source folder, in order."""
        for i in range(self.released, upto):
            files = sorted(glob.glob(os.path.join(self.holding, f"_chunk={i}", "*.parquet")))
            for j, f in enumerate(files):
                dest = os.path.join(self.source, f"chunk-{i:04d}-{j:02d}.parquet")
                shutil.copyfile(f, dest)
                os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))
        self.released = max(self.released, upto)
