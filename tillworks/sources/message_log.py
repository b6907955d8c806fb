"""Batch and streaming readers for the message log, a Parquet table of messages from all topics."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillworks.schema import MESSAGE_SCHEMA
from tillworks.sources import files

LOG_NAME = "inbound_messages.parquet"

# Process a backlog in micro-batches of about this many bytes, so that an interruption loses little work.
BYTES_PER_BATCH = 16 * 2**30


def get_log_path(folder: str) -> str:
    """Return the path of the message log in a folder of shop tables."""
    return files.join(folder, LOG_NAME)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all messages logged so far."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_log(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the log, limiting micro-batches to ``max_files_per_trigger`` if set, otherwise ``BYTES_PER_BATCH``."""
    if max_files_per_trigger is None:
        return stream_files(
            spark, path, MESSAGE_SCHEMA, maxBytesPerTrigger=BYTES_PER_BATCH
        )
    return stream_files(
        spark, path, MESSAGE_SCHEMA, maxFilesPerTrigger=max_files_per_trigger
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, **options: int
) -> DataFrame:
    """Read Parquet as a stream. ``path`` is a folder to watch for new files, or a single file."""
    reader = spark.readStream.schema(schema).options(**options)
    # By default Spark skips files over a week older than the newest one, such as restored files.
    reader = reader.option("maxFileAge", "36500d")
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so rewrite the file name as a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)


def start_stream(
    writer: DataStreamWriter, checkpoint_location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_location``.

    It triggers every ``interval`` (e.g. ``"1 minute"``) if set; otherwise it processes the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )
