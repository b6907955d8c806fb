"""Decode messages into typed, validated rows, and encode rows as messages.

A message is well-formed if its payload is a single JSON object that contains every field of its topic, with no
nulls in required fields and every non-null value valid for its field kind. Values are validated as text, quoted
or not. Extra fields are ignored. Encoding and decoding are projections, so they also work on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, from_json, inline, struct, to_json
from pyspark.sql.types import StructField, StructType

from tillworks.functions.json_text import NULL_MARKER, SCALAR_PREFIX, with_json_fields
from tillworks.schema import Field, FieldKind
from tillworks.streaming.topics import Topic

# Expected text format of each field kind. The subsequent cast rejects invalid dates and overflows.
_FORMAT_PATTERNS = {
    FieldKind.ID: r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}",
    FieldKind.TIME: r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?",
    FieldKind.INT: r"-?\d+",
    FieldKind.SECONDS: r"-?\d+",
    FieldKind.MONEY: r"-?\d+(?:\.\d+)?",
    FieldKind.BOOL: r"(?:true|false)",
}

_WIRE_FORMAT = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Use a generator to block predicate pushdown, which would duplicate every field check in filters on these columns.
_VALIDATION_RESULT_SQL = f"""inline(array(struct(
    if(_sent IS NULL, NULL, _fault.name) AS field_name,
    CASE WHEN _sent IS NULL THEN 'not_object'
         WHEN _fault IS NULL THEN NULL
         WHEN _fault.sent IS NULL THEN 'absent'
         WHEN _fault.sent = '{NULL_MARKER}' THEN 'null_required'
         WHEN _fault.is_text AND startswith(_fault.sent, '{SCALAR_PREFIX}') THEN 'too_long'
         ELSE 'bad_value' END AS reason)))"""


def decode(messages: DataFrame, topic: Topic) -> DataFrame:
    """Decode each of the topic's messages into log columns, table columns, ``field_name`` and ``reason``.

    The last two describe the first validation error; ``reason`` is null for a well-formed message.
    IDs are lowercased and amounts are rounded to whole cents.
    """
    topic_messages = messages.filter(col("topic") == topic.name)
    parsed = with_json_fields(
        topic_messages, "payload", [field.name for field in topic.fields], "_sent"
    )
    typed = parsed.selectExpr(
        "*",
        *(
            f"{_typed_value_sql(field, topic)} AS {field.name}"
            for field in topic.fields
        ),
    )
    error_clauses = " ".join(_field_error_sql(field, topic) for field in topic.fields)
    return typed.selectExpr("*", f"CASE {error_clauses} END AS _fault").selectExpr(
        "arrival_no",
        "topic",
        "arrived_at",
        "CAST(NULL AS string) AS payload" if topic.holds_secret else "payload",
        *(f"{topic.derived.get(name, name)} AS {name}" for name in topic.columns),
        _VALIDATION_RESULT_SQL,
    )


def decode_distinct(messages: DataFrame, topic: Topic) -> DataFrame:
    """Like :func:`decode`, but deduplicate messages that were delivered more than once."""
    if topic.holds_secret:
        # Decoding first keeps the secret out of the shuffle files.
        return decode(messages, topic).distinct()
    return decode(messages.distinct(), topic)


def filter_well_formed(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("reason").isNull())


def malformed(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("reason").isNotNull())


def get_earliest_messages(messages: DataFrame, topic: Topic) -> DataFrame:
    """Decode a topic's messages and return the earliest well-formed one for each primary key.

    Each column is aggregated separately, so Spark can prune unused columns before the shuffle.
    """
    valid_df = filter_well_formed(decode(messages, topic)).drop("field_name", "reason")
    agg_exprs = (
        f"min_by({name}, arrival_no) AS {name}"
        for name in valid_df.columns
        if name != topic.key
    )
    return valid_df.groupBy(topic.key).agg(*map(expr, agg_exprs))


def encode(topic: Topic) -> Column:
    """Serialize a row to a single-line JSON payload with all of the topic's fields, including nulls."""
    return to_json(struct(*(field.name for field in topic.fields)), _WIRE_FORMAT)


def read_encoded(payloads: DataFrame, topic: Topic) -> DataFrame:
    """Add the parsed, unvalidated fields to each ``payload``. This is the exact inverse of :func:`encode`."""
    schema = StructType(
        [StructField(field.name, field.spark_type) for field in topic.fields]
    )
    return payloads.select(
        inline(array(from_json("payload", schema, _WIRE_FORMAT))), "payload"
    )


def _typed_value_sql(field: Field, topic: Topic) -> str:
    """Build the SQL expression for a field's typed value, which is null if the raw value is invalid."""
    raw = f"_sent.{field.name}"
    text = f"substr({raw}, {len(SCALAR_PREFIX) + 1})"
    if field.kind is FieldKind.TEXT:
        length_check = (
            f" AND length({raw}) <= {field.width + len(SCALAR_PREFIX)}"
            if field.width
            else ""
        )
        is_valid = f"startswith({raw}, '{SCALAR_PREFIX}'){length_check}"
        value = text
    else:
        is_valid = rf"{raw} RLIKE r'\A{SCALAR_PREFIX}{_FORMAT_PATTERNS[field.kind]}\z'"
        cast = f"try_cast({text} AS {field.spark_type.simpleString()})"
        value = f"lower({text})" if field.kind is FieldKind.ID else cast
    default = (topic.defaults or {}).get(field.name)
    fallback = (
        f" WHEN {raw} IS NULL THEN {default}" if default and not field.required else ""
    )
    return f"CASE WHEN {is_valid} THEN {value}{fallback} END"


def _field_error_sql(field: Field, topic: Topic) -> str:
    """Build a SQL ``WHEN`` clause that returns error details if the field's typed value is unexpectedly null."""
    raw = f"_sent.{field.name}"
    if field.required:
        null_allowed = "false"
    elif topic.defaults is None:
        null_allowed = f"{raw} <=> '{NULL_MARKER}'"
    else:
        null_allowed = f"{raw} IS NULL OR {raw} = '{NULL_MARKER}'"
    error_struct = f"named_struct('name', '{field.name}', 'sent', {raw}, 'is_text', {field.kind is FieldKind.TEXT})"
    return f"WHEN {field.name} IS NULL AND NOT ({null_allowed}) THEN {error_struct}"
