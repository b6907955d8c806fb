"""Pure-Python reference implementation of the consumers that processes messages sequentially."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Collection
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.helpers.tables import MESSAGE_LOG_TABLE
from tillworks.schema import TABLES, Field, FieldKind, Table
from tillworks.streaming.topics import LOAD_TOPICS, TOPICS, USERS, Topic

_PATTERNS_BY_KIND = {
    FieldKind.ID: r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    FieldKind.TIME: r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?",
    FieldKind.INT: r"-?\d+",
    FieldKind.SECONDS: r"-?\d+",
    FieldKind.MONEY: r"-?\d+(\.\d+)?",
    FieldKind.BOOL: "true|false",
}


class MalformedMessageError(Exception):
    """Raised when a message fails validation. The arguments are the field name and the reason."""


def parse_message(topic: Topic, payload: str | None, arrived_at: datetime) -> dict:
    """Parse a message into a table row, raising :class:`MalformedMessageError` if it is invalid."""
    try:
        raw_fields = json.loads(
            payload or "", parse_int=str, parse_float=str, parse_constant=int
        )
    except ValueError:
        raw_fields = None
    if not isinstance(raw_fields, dict):
        raise MalformedMessageError(None, "not_object")

    defaults = {
        "is_active": True,
        **dict.fromkeys(("registration_date", "created_at", "updated_at"), arrived_at),
    }
    row = {}
    for field in topic.fields:
        if field.name in raw_fields:
            row[field.name] = _parse_field(field, raw_fields[field.name])
        elif topic in LOAD_TOPICS and not field.required:
            row[field.name] = defaults.get(field.name)
        else:
            raise MalformedMessageError(field.name, "absent")
    if topic is USERS:
        row["password_hash"] = hashlib.sha256(row.pop("password").encode()).hexdigest()
        row["created_at"] = row["registration_date"]
        row["updated_at"] = row["last_login"] or row["registration_date"]
    return row


def consume(
    shop: dict[str, list[dict]],
    topics: Collection[Topic],
    constrained: Collection[Topic] = (),
) -> tuple[dict[str, dict[str, dict]], dict[int, str]]:
    """Apply all messages of the given topics. Return the tables, indexed by primary key, and each message's outcome."""
    tables = {
        name: {row[table.key]: dict(row) for row in shop.get(name, ())}
        for name, table in TABLES.items()
    }
    outcomes = {}
    for arrival_no, message in sorted(
        {message["arrival_no"]: message for message in shop[MESSAGE_LOG_TABLE]}.items()
    ):
        topic = TOPICS[message["topic"]]
        if topic not in topics:
            continue
        try:
            row = parse_message(topic, message["payload"], message["arrived_at"])
        except MalformedMessageError:
            outcomes[arrival_no] = "malformed"
        else:
            outcomes[arrival_no] = _apply_row(
                row, topic.table, tables, topic in constrained
            )
    return tables, outcomes


def retry_orphans(
    shop: dict[str, list[dict]], topics: Collection[Topic]
) -> tuple[dict, dict[int, str]]:
    """Consume the log, then retry messages with a missing parent topic by topic. Return the tables and retry outcomes."""
    tables, outcomes = consume(shop, topics, constrained=topics)
    messages = {message["arrival_no"]: message for message in shop[MESSAGE_LOG_TABLE]}
    retry_outcomes = {}
    for topic in topics:
        existing_keys = set(tables[topic.table.name])
        for arrival_no, outcome in outcomes.items():
            if (
                outcome == "missing_parent"
                and messages[arrival_no]["topic"] == topic.name
            ):
                row = parse_message(
                    topic,
                    messages[arrival_no]["payload"],
                    messages[arrival_no]["arrived_at"],
                )
                retry_outcomes[arrival_no] = (
                    "ignored"
                    if row[topic.key] in existing_keys
                    else _apply_row(row, topic.table, tables, True)
                )
    return tables, retry_outcomes


def _apply_row(
    row: dict,
    table: Table,
    tables: dict[str, dict[str, dict]],
    enforce_constraints: bool,
) -> str:
    target = tables[table.name]
    if row[table.key] in target:
        target[row[table.key]].update({column: row[column] for column in table.mutable})
        return "updated" if table.mutable else "ignored"
    if enforce_constraints:
        unique_key = [row[column] for column in table.second_key]
        existing_unique_keys = (
            [existing_row[column] for column in table.second_key]
            for existing_row in target.values()
        )
        if unique_key and None not in unique_key and unique_key in existing_unique_keys:
            return "key_clash"
        if any(
            row[fk.name] is not None and row[fk.name] not in tables[fk.parent]
            for fk in table.foreign_keys
        ):
            return "missing_parent"
    target[row[table.key]] = row
    return "inserted"


def _parse_field(field: Field, value: object) -> object:
    if value is None:
        if field.required:
            raise MalformedMessageError(field.name, "null_required")
        return None
    text = json.dumps(value) if isinstance(value, bool) else value
    if not isinstance(text, str):
        raise MalformedMessageError(field.name, "bad_value")
    if field.kind is FieldKind.TEXT:
        if field.width and len(text) > field.width:
            raise MalformedMessageError(field.name, "too_long")
        return text
    try:
        return _cast_text(field.kind, text)
    except ValueError:
        raise MalformedMessageError(field.name, "bad_value") from None


def _cast_text(kind: FieldKind, text: str) -> object:
    if not re.fullmatch(_PATTERNS_BY_KIND[kind], text, re.ASCII):
        raise ValueError(text)
    if kind is FieldKind.ID:
        return text.lower()
    if kind is FieldKind.TIME:
        return datetime.fromisoformat(text)
    if kind is FieldKind.BOOL:
        return text == "true"
    if kind is FieldKind.MONEY and Decimal(text).copy_abs() < Decimal("99999999.995"):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if kind is not FieldKind.MONEY and -(2**31) <= int(text) < 2**31:
        return int(text)
    raise ValueError(text)
