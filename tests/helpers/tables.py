"""Helpers for building shop tables and messages from test rows."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.schema import MESSAGE_SCHEMA, STORED_TABLES, TABLES, FieldKind
from tillworks.streaming.topics import Topic

MESSAGE_LOG_TABLE = "inbound_messages"
FOLDER_TABLES = [*(table.name for table in STORED_TABLES), MESSAGE_LOG_TABLE]
ARRIVED_AT = datetime(2024, 3, 5, 12)


def uid(number: int) -> str:
    """Return a valid UUID string that sorts in the same order as ``number``."""
    return f"abcdef00-0000-4000-8000-{number:012d}"


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of a shop table or the message log. Omitted columns are null."""
    schema = MESSAGE_SCHEMA if name == MESSAGE_LOG_TABLE else TABLES[name].spark_schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows),
        MESSAGE_SCHEMA if name == MESSAGE_LOG_TABLE else TABLES[name].spark_schema,
    )


def write_shop(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all stored tables and the message log to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in FOLDER_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_shop(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in FOLDER_TABLES
    }


def append_messages(log_folder: Path, messages: Iterable[dict]) -> None:
    """Add a file of messages to a log folder atomically, since a streaming query may be reading from it."""
    log_folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(MESSAGE_LOG_TABLE, messages), log_folder / ".draft")
    (log_folder / ".draft").rename(
        log_folder / f"{len(list(log_folder.iterdir())):04d}.parquet"
    )


def make_message(
    topic: Topic, arrival_no: int, row_id: int, **overrides: object
) -> dict:
    """Build a message log row for a topic. Omitted fields get a valid default if required, otherwise null."""
    defaults = {
        FieldKind.ID: uid(0),
        FieldKind.TIME: "2024-03-01T00:00:00",
        FieldKind.TEXT: "text",
    }
    fields = {
        field.name: defaults.get(field.kind, 1) if field.required else None
        for field in topic.fields
    }
    return make_raw_message(
        topic, arrival_no, json.dumps({**fields, topic.key: uid(row_id), **overrides})
    )


def make_raw_message(topic: Topic, arrival_no: int, payload: str | None) -> dict:
    return {
        "arrival_no": arrival_no,
        "topic": topic.name,
        "arrived_at": ARRIVED_AT,
        "payload": payload,
    }
