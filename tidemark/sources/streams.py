"""Streaming sources: JSON file folders, Parquet tables, text lines, topics and sockets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.schemas import INVOICE_SCHEMA
from tidemark.sources.json_files import infer_schema as infer_folder_schema
from tidemark.workspace import HadoopFs, table_path


#: Spark's file sources skip files older than this, next to the newest one seen; its own default is a week.
MAX_FILE_AGE = "36500d"


def _files(spark: SparkSession, schema: T.StructType | None = None, max_files_per_trigger: int | None = None):
    """A reader of all files of a folder, however old, at most so many per micro-batch."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def read_json_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = 1,
    clean_source: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Pick up each new JSON file of a folder once.

    ``max_files_per_trigger`` caps the files admitted per micro-batch.
    ``clean_source`` (``"delete"`` or ``"archive"``) removes or moves input
    files after they are committed; it is off by default because it destroys
    input, and Spark applies it one batch late.
    """
    reader = _files(spark, schema, max_files_per_trigger)
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
        if clean_source == "archive":
            if not archive_dir:
                raise ValueError("archiving processed files needs archive_dir")
            reader = reader.option("sourceArchiveDir", archive_dir)
    return reader.json(folder)


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of one table of a folder of tables.

    A table may be one file or a folder of files; new files appearing in
    the folder are picked up by later micro-batches.
    """
    path = table_path(tables_dir, name)
    reader = _files(spark, spark.read.parquet(path).schema, max_files_per_trigger)
    if HadoopFs(spark, path).is_folder(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a folder with a declared schema."""
    reader = _files(spark, schema, max_files_per_trigger)
    return reader.parquet(folder)


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new text files of a folder as a ``value`` column (replayable line feed)."""
    reader = _files(spark, None, max_files_per_trigger)
    return reader.text(folder)


def read_socket_lines(spark: SparkSession, host: str = "localhost", port: int = 9999) -> DataFrame:
    """Lines received on a TCP socket as a ``value`` column.

    The socket source runs on the driver and cannot replay after a failure;
    use ``read_text_stream`` where restarts must not lose lines.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Subscribe to one topic with Spark's Kafka source.

    ``starting_offsets`` applies to a fresh query only: on restart the
    checkpoint's offsets take precedence.  Records have Spark's Kafka schema
    (key, value, topic, partition, offset, timestamp, timestampType).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_invoice_files(
    spark: SparkSession,
    folder: str,
    infer_schema: bool = False,
    max_files_per_trigger: int | None = 1,
    clean_source: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream invoice JSON files with the declared invoice schema, one new file per micro-batch.

    With ``infer_schema`` the schema is inferred once from the files present
    now instead (whole numbers then read as ``bigint``, and fields seen in no
    file are absent; flattening fills those with nulls).
    """
    schema = infer_folder_schema(spark, folder) if infer_schema else INVOICE_SCHEMA
    return read_json_stream(spark, folder, schema, max_files_per_trigger, clean_source, archive_dir)
