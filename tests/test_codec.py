"""Tests for message encoding and decoding. All payloads are synthetic, and many are deliberately corrupt."""

import json
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest

from tests.helpers import one_by_one
from tests.helpers.results import assert_same_rows, collect_sorted_rows
from tests.helpers.tables import (
    ARRIVED_AT,
    MESSAGE_LOG_TABLE,
    make_dataframe,
    make_message,
    make_raw_message,
    read_shop,
    uid,
)
from tillworks.streaming import codec, publish, queries, topics

# Raw JSON values as they appear in a payload. Each is tested in every field of a topic.
RAW_JSON_VALUES = [
    *"null true false 0 -0 7 2.0 1.10 1e2 1E-2 0.005 -0.005 0.0049999999999999999999 01 +1 .5 5. NaN tru".split(),
    *"2147483647 2147483648 -2147483648 99999999.99 99999999.994 99999999.995 12345678.9".split(),
    *(
        '""',
        '"null"',
        '"true"',
        '"TRUE"',
        '" 7"',
        '"7\\n"',
        '"007"',
        '"-1.005"',
        '"1,5"',
        '"٣"',
        '"=x"',
        '"null="',
    ),
    *(
        "{}",
        "[]",
        '{"a": {"b": [1, ":", null]}}',
        '["x", ": 1"]',
        '"{}"',
        '"[1]"',
        '"a\\": 1, \\"b"',
        '"$1\\\\"',
    ),
    *(
        '"2024-02-29T23:59:59"',
        '"2023-02-29T00:00:00"',
        '"2024-03-10 02:30:00.5"',
        '"2024-01-01T24:00:00"',
    ),
    *(
        '"2024-01-01T00:00:60"',
        '"2024-01-01T00:00:00Z"',
        '"2024-01-01"',
        '"2024-01-01T00:00:00.1234567"',
    ),
    *(
        '"0000-01-01T00:00:00"',
        '"1582-10-10T00:00:00"',
        '"9999-12-31 23:59:59.999999"',
        '"2024-1-1T00:00:00"',
    ),
    *(
        f'"{uid(1).upper()}"',
        f'"{uid(1)} "',
        f'"{uid(1)[:-1]}g"',
        "'x'",
        '"raw\ttab"',
        '"\\q"',
    ),
    *(json.dumps("😀" * length) for length in (20, 21, 50, 51)),
]


def decode_messages(spark, topic, messages):
    return (
        codec.decode(make_dataframe(spark, MESSAGE_LOG_TABLE, messages), topic)
        .orderBy("arrival_no")
        .collect()
    )


def assert_decode_matches_reference(spark, topic, payloads):
    rows = decode_messages(
        spark,
        topic,
        (
            make_raw_message(topic, arrival_no, payload)
            for arrival_no, payload in enumerate(payloads)
        ),
    )
    for payload, row in zip(payloads, rows, strict=True):
        try:
            expected = one_by_one.parse_message(topic, payload, ARRIVED_AT)
        except one_by_one.MalformedMessageError as error:
            assert (row.field_name, row.reason) == error.args, payload
        else:
            assert row.reason is None, payload
            assert {
                column: row[column] for column in topic.columns
            } == expected, payload


@pytest.mark.parametrize(
    "topic",
    [topics.ORDERS, topics.PRODUCT_VIEWS, topics.PRODUCTS, topics.USERS],
    ids=repr,
)
def test_decode_matches_reference_for_raw_values_in_every_field(spark, topic):
    valid = make_message(topic, 0, 1)["payload"]
    payloads = [
        f'{valid[:-1]}, "{field.name}" :{value}}}'
        for field in topic.fields
        for value in RAW_JSON_VALUES
    ]
    payloads += [
        valid.replace(f'"{field.name}"', f'"{field.name.upper()}"')
        for field in topic.fields
    ]
    assert_decode_matches_reference(spark, topic, payloads)


def test_decode_matches_reference_for_fuzzed_payloads(spark):
    rng = random.Random(5)
    valid = make_message(
        topics.CARTS, 0, 1, extra={"a": [1.5, "x:", None], "b": 'q"\\'}, more=-2
    )["payload"]
    payloads = []
    for _ in range(3000):
        start = rng.randrange(len(valid) + 1)
        noise = "".join(rng.choices('{}[]":,\\ 0-.en', k=rng.randrange(3)))
        payloads.append(valid[:start] + noise + valid[start + rng.randrange(3) :])
    assert_decode_matches_reference(spark, topics.CARTS, payloads)


def test_rejects_payload_that_is_not_single_json_object(spark):
    valid = make_message(topics.CARTS, 0, 1)["payload"]
    payloads = [
        None,
        "",
        " ",
        "null",
        "17",
        '"text"',
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid + "x",
        valid + valid,
    ]
    payloads += [
        f"{valid},{valid}",
        f"{valid}]",
        f'{valid},{{"cart_id":0}}]',
        f'{valid},{{"cart_id":"0"}}]',
    ]
    rows = decode_messages(
        spark,
        topics.CARTS,
        (
            make_raw_message(topics.CARTS, *indexed_payload)
            for indexed_payload in enumerate(payloads)
        ),
    )
    assert [(row.payload, row.field_name, row.reason) for row in rows] == [
        (p, None, "not_object") for p in payloads
    ]


def test_reports_first_invalid_field(spark):
    (row,) = decode_messages(
        spark,
        topics.CARTS,
        [make_message(topics.CARTS, 1, 1, updated_at="soon", status="x" * 21)],
    )
    assert (row.field_name, row.reason) == ("status", "too_long")


def test_long_text_is_not_truncated(spark):
    text = 'line "one"\n\\ and 二: 2, ' * 50_000
    (row,) = decode_messages(
        spark,
        topics.TICKET_MESSAGES,
        [make_message(topics.TICKET_MESSAGES, 1, 1, message_text=text)],
    )
    assert row.message_text == text


def test_load_topic_defaults_missing_fields_and_preserves_nulls(spark):
    key_only_message = make_raw_message(
        topics.PRODUCTS, 1, json.dumps({"product_id": uid(1)})
    )
    default_row, null_row = decode_messages(
        spark, topics.PRODUCTS, [key_only_message, make_message(topics.PRODUCTS, 2, 2)]
    )
    assert (
        default_row.is_active,
        default_row.created_at,
        default_row.updated_at,
        default_row.sku,
    ) == (True, ARRIVED_AT, ARRIVED_AT, None)
    assert (null_row.reason, null_row.is_active, null_row.created_at) == (
        None,
        None,
        None,
    )


@pytest.mark.parametrize("folder", ["sample_folder", "odd_folder", "empty_folder"])
def test_published_orders_round_trip(request, spark, folder):
    folder = request.getfixturevalue(folder)
    orders = {order["order_id"]: order for order in read_shop(folder)["shop_orders"]}
    events = queries.publish_order_events(spark, folder).collect()
    assert_same_rows(
        (event[:-1] for event in events), (order.values() for order in orders.values())
    )
    for event in events:
        fields = json.loads(event.payload, parse_float=Decimal)
        for name in ("created_at", "updated_at"):
            assert fields[name] is None or re.fullmatch(
                r"[\d-]{10}T[\d:]{8}\.\d{6}", fields[name]
            )
            fields[name] = fields[name] and datetime.fromisoformat(fields[name])
        assert fields == orders[event.order_id]


def test_published_records_decode_to_original_rows(spark):
    topic = topics.TICKET_MESSAGES
    original_df = codec.decode(
        make_dataframe(
            spark,
            MESSAGE_LOG_TABLE,
            [make_message(topic, 1, 7, message_text='a\r\n"b"\u2028\x00')],
        ),
        topic,
    )
    (record,) = publish.to_kafka_records(original_df, topic).collect()
    round_trip_df = codec.decode(
        make_dataframe(
            spark, MESSAGE_LOG_TABLE, [make_raw_message(topic, 2, record.value)]
        ),
        topic,
    )
    assert record.key == uid(7) and "\n" not in record.value
    assert collect_sorted_rows(
        round_trip_df, *topic.columns, "reason"
    ) == collect_sorted_rows(original_df, *topic.columns, "reason")
