"""Where jobs keep their outputs, checkpoints and lineage cuts.

Jobs that write (sinks, streaming checkpoints, staged state) work under the
shared folder the cluster names in ``spark.checkpoint.dir``.  The setting is
read from the session.  Only a local-mode session without it gets a folder of
its own, so that tests and notebooks run unchanged; a cluster session without
it is refused, since a machine-local folder would not be shared.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        own = tempfile.mkdtemp(prefix="tidemark-ckpt-")
        sc.setCheckpointDir(own)
        return sc.getCheckpointDir() or own
    raise RuntimeError(
        "spark.checkpoint.dir is not set: jobs that write need a folder shared by the cluster"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, under the checkpoint root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark).rstrip('/')}/tidemark/{name}/{stamp}-{uuid.uuid4().hex[:10]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


class HadoopFs:
    """Minimal access to the cluster file system through the JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._jvm = jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(conf)

    def is_local(self) -> bool:
        return self.fs.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._path_cls(path)))

    def is_folder(self, path: str) -> bool:
        return bool(self.fs.getFileStatus(self._path_cls(path)).isDirectory())

    def list_names(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self._path_cls(path))

    def write_text(self, path: str, text: str) -> None:
        out = self.fs.create(self._path_cls(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def delete_tree(self, path: str) -> None:
        self.fs.delete(self._path_cls(path), True)

    def list_files(self, path: str) -> list[str]:
        """Paths of all files under a folder, relative to it, in order."""
        root, found = self._path_cls(path), []
        base = self.fs.getFileStatus(root).getPath().toUri().getPath().rstrip("/") + "/"
        files = self.fs.listFiles(root, True)
        while files.hasNext():
            found.append(files.next().getPath().toUri().getPath().removeprefix(base))
        return sorted(found)

    def move(self, source: str, target: str) -> None:
        """Move a file to a new place whose folder may not exist yet."""
        to = self._path_cls(target)
        self.fs.mkdirs(to.getParent())
        if not self.fs.rename(self._path_cls(source), to):
            raise OSError(f"{source} could not be moved to {target}")

    def set_times(self, path: str, mtime_ms: int) -> None:
        self.fs.setTimes(self._path_cls(path), int(mtime_ms), -1)


def materialize(df, name: str):
    """Write a DataFrame as Parquet in a fresh run folder and read it back.

    Used to cut long lineages before several passes over the same rows, in
    the shared checkpoint folder so that lost executors do not lose it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
