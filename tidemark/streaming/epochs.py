"""Tables written once per micro-batch, for exactly-once ``foreachBatch`` outputs.

Each micro-batch ``epoch`` writes a complete Parquet table into its own
folder ``epoch=<n>-<attempt>``.  Spark writes ``_SUCCESS`` only when the
write has finished, so readers take the newest epoch with that marker and
never see a half-written table.  A batch replayed after a restart finds its
epoch written and leaves it as it is, so that plain readers of the folder
see its rows once; only after an unfinished write is there a new attempt.  Incremental state is kept the same way: a batch
reads the newest version older than itself, merges its rows in and writes
the next version, so a replay recomputes from the same starting point.

State that only grows is appended instead: a batch adds its own rows or sums,
and readers combine those of all epochs (``read_log``) or take the newest row
of each key (``read_newest``), so a small batch writes little however large
the table is.
"""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.workspace import HadoopFs

_EPOCH_DIR = re.compile(r"^epoch=(\d+)-[0-9a-f]+$")


class EpochTable:
    """A folder of per-epoch table versions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        fmt: str = "parquet",
        keep_versions: int | None = None,
        partition_by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fmt = fmt
        self.keep_versions = keep_versions
        self.partition_by = partition_by
        self._written: list[tuple[int, str]] = []

    def _committed(self) -> list[tuple[int, str]]:
        fs = HadoopFs(self.spark, self.path)
        found = []
        for name in fs.list_names(self.path):
            m = _EPOCH_DIR.match(name)
            if m and fs.exists(f"{self.path}/{name}/_SUCCESS"):
                found.append((int(m.group(1)), name))
        return sorted(found)

    def _attempt(self, epoch: int) -> tuple[str, bool]:
        """The folder that holds the rows of ``epoch``, or else a free one for them, and which it is.

        Only the folders of this epoch are looked at, so a batch costs the
        same however many came before.
        """
        fs, attempt = HadoopFs(self.spark, self.path), 0
        while fs.exists(folder := f"{self.path}/epoch={epoch:012d}-{attempt:x}"):
            if fs.exists(f"{folder}/_SUCCESS"):
                return folder, True
            attempt += 1
        return folder, False

    def folder_of(self, epoch: int) -> str | None:
        """Where the rows of ``epoch`` are, once they are written."""
        folder, written = self._attempt(epoch)
        return folder if written else None

    def write(self, df: DataFrame, epoch: int) -> None:
        """Write the version of ``epoch``, then drop this table's own versions no longer needed."""
        fs = HadoopFs(self.spark, self.path)
        folder, written = self._attempt(epoch)
        if written:
            return
        writer = df.write.format(self.fmt)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save(folder)
        self._written.append((epoch, folder))
        if self.keep_versions:
            oldest_needed = epoch - max(self.keep_versions - 1, 1)
            stale = [(e, f) for e, f in self._written if e < oldest_needed]
            for _, f in stale:
                fs.delete_tree(f)
            self._written = [(e, f) for e, f in self._written if e >= oldest_needed]

    def append(self, df: DataFrame, epoch: int) -> None:
        """Add the rows of ``epoch`` to a log, which needs the rows of every epoch."""
        if self.keep_versions:
            raise ValueError(f"{self.path} drops old versions, so it can't hold a log")
        self.write(df, epoch)

    def read_before(self, epoch: int) -> DataFrame:
        """The newest committed version older than ``epoch``; an empty table if none."""
        folder = self.folder_of(epoch - 1) if epoch else None
        if folder is None:  # the first epoch, or one that follows a gap
            older = [name for e, name in self._committed() if e < epoch] if epoch else []
            if not older:
                return self.spark.createDataFrame([], self.schema)
            folder = f"{self.path}/{older[-1]}"
        return self.spark.read.format(self.fmt).schema(self.schema).load(folder).select(*self.schema.fieldNames())

    def read_latest(self) -> DataFrame:
        """The newest committed version; an empty table if none."""
        return self.read_before(1 << 62)

    def _read_all(self) -> DataFrame:
        """The rows of all epochs, each with its ``epoch`` as zero-padded text."""
        schema = T.StructType([*self.schema.fields, T.StructField("epoch", T.StringType())])
        chosen: dict[int, str] = {}
        for e, name in self._committed():
            chosen.setdefault(e, name)
        if not chosen:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path}/{chosen[e]}" for e in sorted(chosen)]
        return self.spark.read.format(self.fmt).schema(schema).option("basePath", self.path).load(paths)

    def read_log(self) -> DataFrame:
        """All epochs' outputs as one table, one committed attempt per epoch (an append-only log)."""
        return self._read_all().select(*self.schema.fieldNames())

    def read_newest(self, keys: Sequence[str]) -> DataFrame:
        """The row that the newest epoch holding it gives for each of ``keys``."""
        names = self.schema.fieldNames()
        newest = self._read_all().groupBy(*keys).agg(F.max_by(F.struct(*[n for n in names if n not in keys]), "epoch").alias("_row"))
        return newest.select(*[F.col(n if n in keys else f"_row.{n}").alias(n) for n in names])
