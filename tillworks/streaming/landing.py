"""Ingest broker records into the message log exactly once.

A broker does not guarantee ordering across partitions or topics, but consumers need a total order to tell whether
a parent arrived before its child. Records are therefore numbered by batch and timestamp, preserving offset order
within each partition even when producer clocks go backwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_dt_interval,
    min_by,
    struct,
    try_validate_utf8,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructType

from tillworks.operators.joins import skew_join
from tillworks.operators.ordering import with_row_number, with_running_max
from tillworks.schema import MESSAGE_SCHEMA
from tillworks.sources import files
from tillworks.sources.message_log import start_stream
from tillworks.sources.scratch import ScratchSpace
from tillworks.sources.tables import empty_frame

RECORD_COLUMNS = """
    delivery_id bigint, batch_no bigint, topic string, partition_no int, offset_no bigint, sent_at timestamp_ntz,
    value binary
"""
RECORDS_PER_BATCH = 50_000_000

_PARTITION_KEY = ["topic", "partition_no"]
_RECORD_KEY = [*_PARTITION_KEY, "offset_no"]
_LANDED_SCHEMA = (
    StructType([*MESSAGE_SCHEMA])
    .add("partition_no", IntegerType())
    .add("offset_no", LongType())
)


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topics: Iterable[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Kafka topics from the earliest offsets. Requires Spark's Kafka connector on the classpath."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": RECORDS_PER_BATCH,
    }
    return from_kafka(
        spark.readStream.format("kafka")
        .options(**{**defaults, **(options or {})})
        .load()
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to ``RECORD_COLUMNS``. Each micro-batch is treated as one batch of records."""
    since_epoch = make_dt_interval(
        secs=unix_micros("timestamp").cast("decimal(18,0)") / 1_000_000
    )
    new_cols = dict.fromkeys(("delivery_id", "batch_no"), lit(0))
    new_cols["sent_at"] = expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
    return records.withColumns(new_cols).withColumnsRenamed(
        {"partition": "partition_no", "offset": "offset_no"}
    )


def land_records(
    records: DataFrame,
    topics: Iterable[str],
    log_path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append records from the given topics to the log. The stream must deliver complete batches in order.

    Arrival numbers continue from the end of the log without gaps. Duplicates are dropped, keeping the first
    delivery, and a value that is not valid UTF-8 becomes a null payload. Other topics' values are never written.
    """
    spark = records.sparkSession

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        landed = read_landed(spark, log_path)
        last_arrival_no = _get_last_arrival_no_before(batch_id, landed, checkpoint_dir)
        with ScratchSpace(spark) as scratch:
            new_records = _exclude_landed(
                scratch.keep(_deduplicate_deliveries(batch_df)),
                landed.filter(f"arrival_no <= {last_arrival_no}"),
                scratch,
            )
            # A failed attempt would have assigned the same arrival numbers, and may have written some or all of them.
            missing = _assign_arrival_numbers(new_records, last_arrival_no).join(
                landed.filter(f"arrival_no > {last_arrival_no}"),
                "arrival_no",
                "left_anti",
            )
            missing.select(*_LANDED_SCHEMA.names).write.mode("append").parquet(log_path)

    subscribed = records.filter(col("topic").isin(list(topics)))
    return start_stream(
        subscribed.writeStream.foreachBatch(append_batch), checkpoint_dir, interval
    )


def read_landed(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the message log, including each message's ``partition_no`` and ``offset_no``."""
    return (
        spark.read.schema(_LANDED_SCHEMA).parquet(log_path)
        if files.exists(spark, log_path)
        else empty_frame(spark, _LANDED_SCHEMA)
    )


def _get_last_arrival_no_before(
    batch_id: int, landed: DataFrame, checkpoint_dir: str
) -> int:
    """Return the log's last arrival number as of the batch's first attempt, persisting it for retries."""
    spark = landed.sparkSession
    state_path = files.join(checkpoint_dir, "numbers", f"{batch_id}.json")
    if not files.exists(spark, state_path):
        files.create_json(
            spark, state_path, landed.agg(F.max("arrival_no")).first()[0] or 0
        )
    return files.read_json(spark, state_path)


def _deduplicate_deliveries(records: DataFrame) -> DataFrame:
    payload = try_validate_utf8(col("value").cast("string")).alias("payload")
    content = struct("batch_no", col("sent_at").alias("arrived_at"), payload)
    first_delivery = min_by(content, struct("batch_no", "delivery_id")).alias("first")
    return (
        records.groupBy(*_RECORD_KEY)
        .agg(first_delivery)
        .select(*_RECORD_KEY, "first.*")
    )


def _exclude_landed(
    records: DataFrame, landed: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Drop records already in the log, comparing only the part of the log that overlaps the batch's offsets."""
    min_offsets = scratch.keep(
        records.groupBy(*_PARTITION_KEY).agg(F.min("offset_no").alias("lowest"))
    )
    overlap = skew_join(
        landed.select(*_RECORD_KEY), min_offsets, _PARTITION_KEY
    ).filter("offset_no >= lowest")
    return records.join(scratch.keep(overlap), _RECORD_KEY, "left_anti")


def _assign_arrival_numbers(records: DataFrame, last_arrival_no: int) -> DataFrame:
    """Assign consecutive arrival numbers after ``last_arrival_no``, keeping payloads out of the sort."""
    metadata = records.drop("payload")
    with_max_ts = with_running_max(
        metadata, "latest", "arrived_at", ["offset_no"], ["batch_no", *_PARTITION_KEY]
    )
    numbered = with_row_number(
        with_max_ts, "position", ["batch_no", "latest", *_RECORD_KEY]
    )
    return records.join(
        numbered.select(
            *_RECORD_KEY, (col("position") + last_arrival_no).alias("arrival_no")
        ),
        _RECORD_KEY,
    )
