"""Starting streaming queries, and running them over what is available now."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.workspace import HadoopFs

#: Spark lists the logs of its file source and file sink in every micro-batch; by default it keeps
#: those that are merged into a later one for ten minutes, and at least a hundred.
_SHORT_LOGS = {
    "spark.sql.streaming.fileSource.log.cleanupDelay": "1s",
    "spark.sql.streaming.fileSink.log.cleanupDelay": "1s",
    "spark.sql.streaming.minBatchesToRetain": "10",
}
#: Spark's default starts several shell commands for each checkpoint file in a local folder.
_LOCAL_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


@contextmanager
def small_batches(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Session settings for a run of thousands of small micro-batches, each as quick as the first.

    The session's own settings are back afterwards.
    """
    settings = _SHORT_LOGS | (_LOCAL_CHECKPOINTS if HadoopFs(spark, checkpoint).is_local() else {})
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start(writer: DataStreamWriter, name: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start a named query, with a processing-time trigger when one is given."""
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_available(writer: DataStreamWriter, name: str | None = None) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source's limits make, then stop.

    Failures of the query are raised here.
    """
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {failure}")
    return query
