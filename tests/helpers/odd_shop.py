"""Generate a small synthetic shop dataset with a high rate of edge cases.

IDs and timestamps are drawn from small pools, so duplicate, conflicting and orphaned keys are common. Every foreign
key is skewed, with one value in a third of the rows. Amounts are boundary values, and some payloads are
deliberately corrupted.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.helpers.tables import MESSAGE_LOG_TABLE, uid
from tillworks.quality.expectations import DOMAINS
from tillworks.schema import STORED_TABLES, Field, FieldKind, Table
from tillworks.streaming.topics import TOPICS, Topic

NUM_STORED_IDS = 24
NUM_TOTAL_IDS = 40
MESSAGES_PER_TOPIC = 70

_LARGE_TABLE_ROW_COUNTS = {
    "product_views": 150,
    "cart_items": 90,
    "order_items": 90,
    "user_addresses": 50,
}
_EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30, 0, 500000),
    datetime(2023, 11, 30, 23, 59, 59, 999999),
    datetime(2023, 12, 1),
    datetime(2024, 2, 29, 18),
    datetime(2024, 3, 10, 1, 59, 59),
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(minutes=5),
    timedelta(minutes=30),
    timedelta(days=1),
]
_VALUES_BY_KIND = {
    FieldKind.INT: [-2, 0, 1, 1, 2, 3, 5, 6, 9, 10, 11, 14, 300, 301, 2**31 - 1],
    FieldKind.MONEY: [
        Decimal(text)
        for text in "-0.01 0.00 0.01 4.99 5.00 10.01 20.00 50.00 100.00 99999999.99".split()
    ],
    FieldKind.BOOL: [True, True, True, False],
    FieldKind.RATINGS: [[], [None], [5], [1, None, 4, 4], [2**31 - 1, 2**31 - 1]],
}
_STRINGS_BY_FIELD = {
    "name": [
        "Home & Kitchen",
        "Electronics & Computers, Home & Kitchen",
        " écharpes\tlégères x",
        "Spares",
        "",
    ],
    "sku": [
        "H&-0123ABCD",
        "H&-0123abcd",
        "ÉL-0123ABCD",
        "S-0123ABCD\n",
        "-0123ABCD",
        *map(str, range(40)),
    ],
    "email": [
        f"user{number}@shop.example"
        for number in range(NUM_STORED_IDS - 2, NUM_TOTAL_IDS)
    ],
    "os_info": ["iOS 16", "Windows 11", "Android 13"],
    "browser_info": ["Chrome", "Mobile Safari"],
    "referral_source": ["google", "newsletter"],
    "utm_source": ["google", "google_ads", "newsletter"],
    "utm_medium": ["organic", "cpc", "email"],
    "utm_campaign": [
        "email_a-1_202312",
        "email_a_202313",
        "paid_search_x_202301",
        "paid_search_x_202301\n",
    ],
    "preferences": [
        '{"language": "en", "theme": 5, "email_notifications": "true", "marketing": {"promotions": true}}',
        '{"language": ["en"], "currency": "{}", "marketing": "{\\"newsletters\\": true}"}',
        '{"currency": {"theme": "dark"}, "email_notifications": 1, "marketing": [{"promotions": true}]}',
        '[{"language": "en"}]',
        '{"language": "en"',
    ],
}


def generate_edge_case_shop(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every stored table and the message log, keyed by table name."""
    rng = random.Random(seed)
    shop = {table.name: _generate_table_rows(rng, table) for table in STORED_TABLES}
    topics = [topic for topic in TOPICS.values() for _ in range(MESSAGES_PER_TOPIC)]
    arrival_numbers = rng.sample(range(100 * len(topics)), len(topics))
    messages = [
        {
            "arrival_no": arrival_no,
            "topic": topic.name,
            "arrived_at": datetime(2024, 3, rng.randint(1, 31), 2, 30),
            "payload": _generate_payload(rng, topic),
        }
        for arrival_no, topic in zip(arrival_numbers, topics)
    ]
    messages += rng.choices(messages, k=len(messages) // 10)
    rng.shuffle(messages)
    return {**shop, MESSAGE_LOG_TABLE: messages}


def _generate_table_rows(rng: random.Random, table: Table) -> list[dict]:
    extra_ids = range(1000, 1000 + _LARGE_TABLE_ROW_COUNTS.get(table.name, 0))
    rows = []
    for row_id in (*range(NUM_STORED_IDS), *extra_ids):
        row = {
            field.name: (
                None if rng.random() < 0.1 else _generate_value(rng, table, field)
            )
            for field in table.fields
        }
        row[table.key] = uid(row_id)
        if "email" in row:
            row.update(
                email=f"user{row_id}@shop.example", password_hash="not a real hash"
            )
        rows.append(row)
    return rows


def _generate_value(rng: random.Random, table: Table, field: Field) -> object:
    if field.kind is FieldKind.ID:
        return uid(1 if rng.random() < 1 / 3 else rng.randrange(NUM_TOTAL_IDS))
    if field.kind is FieldKind.TIME:
        return rng.choice(_EDGE_CASE_TIMESTAMPS) + rng.choice(_TIME_OFFSETS)
    if field.kind is FieldKind.DEMOGRAPHICS:
        return rng.choice(
            [
                {},
                {
                    "demographic_id": uid(rng.randrange(NUM_TOTAL_IDS)),
                    "age_range": rng.choice("ab"),
                },
            ]
        )
    if field.kind is not FieldKind.TEXT:
        return rng.choice(
            _VALUES_BY_KIND.get(field.kind, _VALUES_BY_KIND[FieldKind.INT])
        )
    text = rng.choice(
        DOMAINS.get(table.name, {}).get(field.name)
        or _STRINGS_BY_FIELD.get(field.name, "ab")
    )
    max_length_text = "😀" * (field.width or 300)
    return (
        text
        if rng.random() < 0.85
        else rng.choice(
            [
                text.upper(),
                f" {text}",
                "",
                "REFUNDED",
                max_length_text,
                max_length_text + "x",
            ]
        )
    )


def _generate_payload(rng: random.Random, topic: Topic) -> str | None:
    fields = {
        field.name: _generate_value(rng, topic.table, field) for field in topic.fields
    }
    fields[topic.key] = rng.choice([str.lower, str.upper])(
        uid(rng.randrange(NUM_STORED_IDS - 3, NUM_TOTAL_IDS + 5))
    )
    field_to_corrupt = rng.choice(topic.fields).name
    random_draw = rng.random()
    if random_draw < 0.04:
        del fields[field_to_corrupt]
    elif random_draw < 0.12:
        fields[field_to_corrupt] = None
    elif random_draw < 0.16:
        fields[field_to_corrupt] = rng.choice(["soon", "", [1], {"a": 1}, "1.005"])
    payload = json.dumps(fields, default=str, ensure_ascii=rng.random() < 0.5)
    return (
        payload
        if rng.random() < 0.97
        else rng.choice([None, "", "null", payload[:-1], f"[{payload}]"])
    )
