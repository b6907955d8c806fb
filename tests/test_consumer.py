"""Consumer results match sequential message processing, regardless of batching, redelivery or restarts."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.helpers import one_by_one
from tests.helpers.results import assert_same_rows, collect_sorted_rows
from tests.helpers.tables import (
    MESSAGE_LOG_TABLE,
    append_messages,
    make_dataframe,
    make_message,
    make_raw_message,
    read_shop,
    uid,
)
from tillworks.plans.compaction import compact
from tillworks.sources.message_log import read_log, stream_log
from tillworks.sources.store import Store
from tillworks.sources.tables import TableFolder
from tillworks.streaming import ledger, queries
from tillworks.streaming.consumer import Consumer
from tillworks.streaming.replay import replay_quarantine
from tillworks.streaming.topics import (
    CARTS,
    EVENT_TOPICS,
    ORDERS,
    PRODUCT_VIEWS,
    SESSIONS,
    USERS,
    WISHLISTS,
)


def collect_outcomes(version, topics):
    return dict(
        collect_sorted_rows(
            ledger.read_outcomes(version, topics), "arrival_no", "outcome"
        )
    )


def assert_matches_reference(version, shop, topics):
    tables, outcomes = one_by_one.consume(shop, topics, constrained=topics)
    assert collect_sorted_rows(
        ledger.read_outcomes(version, topics), "arrival_no", "outcome"
    ) == sorted(outcomes.items())
    for topic in topics:
        expected = (row.values() for row in tables[topic.table.name].values())
        assert_same_rows(version.table(topic.table.name).collect(), expected)


@pytest.mark.parametrize("folder", ["sample_folder", "empty_folder"])
def test_outcomes_match_sequential_inserts_for_all_topics(request, spark, folder):
    folder = request.getfixturevalue(folder)
    _, expected = one_by_one.consume(
        read_shop(folder), EVENT_TOPICS, constrained=EVENT_TOPICS
    )
    assert collect_sorted_rows(
        queries.ingest_all_topics(spark, folder), "arrival_no", "outcome"
    ) == sorted(expected.items())


def test_out_of_order_batches_match_reference(spark, tmp_path, odd_folder):
    shop = read_shop(odd_folder)
    messages = sorted(shop[MESSAGE_LOG_TABLE], key=lambda row: row["arrival_no"])
    late_messages = random.Random(2).sample(
        messages[len(messages) // 3 :], len(messages) // 4
    )
    append_messages(
        tmp_path / "log", [row for row in messages if row not in late_messages]
    )
    append_messages(tmp_path / "log", late_messages + messages[:50])

    consumer = Consumer(
        Store(spark, tmp_path / "store", odd_folder),
        EVENT_TOPICS,
        constrained=EVENT_TOPICS,
    )
    version = consumer.run(
        str(tmp_path / "log"), str(tmp_path / "progress"), max_files_per_trigger=1
    )
    assert version.number == 2
    assert len(set(collect_outcomes(version, EVENT_TOPICS).values())) == 6
    assert_matches_reference(version, shop, EVENT_TOPICS)


def test_salting_hot_keys_preserves_outcomes(spark, tmp_path, odd_folder, as_if_large):
    shop = read_shop(odd_folder)
    consumer = Consumer(
        Store(spark, tmp_path, odd_folder), [ORDERS], constrained=[ORDERS]
    )
    assert_matches_reference(
        consumer.load(
            make_dataframe(spark, MESSAGE_LOG_TABLE, shop[MESSAGE_LOG_TABLE])
        ),
        shop,
        [ORDERS],
    )


def test_upsert_applies_latest_arrival_to_mutable_columns_only(spark, store):
    first = make_message(
        ORDERS,
        1,
        1,
        status="pending",
        shipping_amount=5,
        updated_at="2024-03-09T00:00:00",
    )
    latest = make_message(
        ORDERS,
        3,
        1,
        status="cancelled",
        total_amount="7.005",
        shipping_amount=9,
        payment_method="paypal",
    )
    consumer = Consumer(store, [ORDERS])
    consumer.load(make_dataframe(spark, MESSAGE_LOG_TABLE, [first]))
    orders_df = consumer.load(
        make_dataframe(
            spark,
            MESSAGE_LOG_TABLE,
            [latest, make_message(ORDERS, 2, 1, status="completed")],
        )
    ).table("shop_orders")
    assert collect_sorted_rows(
        orders_df,
        "status",
        "total_amount",
        "updated_at",
        "shipping_amount",
        "payment_method",
    ) == [("cancelled", Decimal("7.01"), datetime(2024, 3, 1), Decimal(5), None)]


def test_restart_resumes_from_checkpoint_and_replay_is_idempotent(
    spark, tmp_path, store
):
    def run_consumer(checkpoint_dir):
        return Consumer(Store(spark, store.root), [WISHLISTS]).run(
            str(tmp_path / "log"), str(tmp_path / checkpoint_dir)
        )

    append_messages(tmp_path / "log", [make_message(WISHLISTS, 1, 1, notes="kept")])
    first_version = run_consumer("progress")
    append_messages(
        tmp_path / "log",
        [
            make_message(WISHLISTS, 2, 1, notes="changed"),
            make_message(WISHLISTS, 3, 2, notes="new"),
        ],
    )
    second_version = run_consumer("progress")

    assert collect_sorted_rows(first_version.table("wishlists"), "notes") == [("kept",)]
    assert collect_sorted_rows(second_version.table("wishlists"), "notes") == [
        ("kept",),
        ("new",),
    ]
    assert (
        run_consumer("progress")
        == run_consumer("progress from scratch")
        == second_version
    )


def test_running_consumer_processes_new_files(spark, tmp_path, store):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    stream = Consumer(store, [CARTS]).start(
        stream_log(spark, str(log_dir)), str(tmp_path / "progress"), "100 milliseconds"
    )
    try:
        for arrival_no, status in enumerate(["active", "completed"]):
            append_messages(
                log_dir, [make_message(CARTS, arrival_no, 1, status=status)]
            )
            stream.processAllAvailable()
            assert collect_sorted_rows(store.current().table("carts"), "status") == [
                (status,)
            ]
    finally:
        stream.stop()


def test_rejected_messages_are_quarantined_with_payload_and_reason(spark, store):
    messages = [
        make_message(SESSIONS, 1, 1),
        make_message(SESSIONS, 2, 1),
        make_message(SESSIONS, 3, 2),
        make_message(SESSIONS, 4, 3, user_id=uid(9)),
        make_message(SESSIONS, 5, 4, user_id=None),
    ]
    version = Consumer(store, [SESSIONS], constrained=[SESSIONS]).load(
        make_dataframe(spark, MESSAGE_LOG_TABLE, messages)
    )
    assert collect_sorted_rows(
        version.quarantine("sessions"),
        "arrival_no",
        "outcome",
        "field_name",
        "reason",
        "payload",
    ) == [
        (2, "ignored", "session_id", "known_id", messages[1]["payload"]),
        (
            3,
            "key_clash",
            "user_id,timestamp_start",
            "key_clash",
            messages[2]["payload"],
        ),
        (4, "missing_parent", "user_id", "missing_parent", messages[3]["payload"]),
        (5, "malformed", "user_id", "null_required", messages[4]["payload"]),
    ]


def test_view_durations_are_written_as_intervals(spark, store):
    view = make_message(PRODUCT_VIEWS, 1, 1, view_duration=-90)
    version = Consumer(store, [PRODUCT_VIEWS]).load(
        make_dataframe(spark, MESSAGE_LOG_TABLE, [view])
    )
    written_df = spark.read.parquet(*version.folders("tables/product_views"))
    assert collect_sorted_rows(written_df, "view_duration") == [
        (timedelta(seconds=-90),)
    ]
    assert collect_sorted_rows(version.table("product_views"), "view_duration") == [
        (-90,)
    ]


def test_quarantine_replay_recovers_rows_with_late_arriving_parents(spark, store):
    topics = [SESSIONS, CARTS, ORDERS]
    messages = [
        make_message(ORDERS, 1, 1, cart_id=uid(1)),
        make_message(CARTS, 2, 1, session_id=uid(1)),
        make_message(CARTS, 3, 1, session_id=uid(1), status="completed"),
        make_message(CARTS, 4, 2, session_id=uid(9)),
        make_raw_message(CARTS, 5, ""),
        make_message(SESSIONS, 6, 1),
    ]
    Consumer(store, topics, constrained=topics).load(
        make_dataframe(spark, MESSAGE_LOG_TABLE, messages)
    )

    assert collect_sorted_rows(
        replay_quarantine(store, topics), "arrival_no", "outcome"
    ) == list(enumerate(["inserted", "inserted", "updated", "missing_parent"], start=1))
    assert collect_sorted_rows(
        ledger.read_outcomes(store.current(), topics), "arrival_no", "outcome"
    ) == list(
        enumerate(
            [
                "inserted",
                "inserted",
                "updated",
                "missing_parent",
                "malformed",
                "inserted",
            ],
            start=1,
        )
    )
    assert collect_sorted_rows(
        store.current().quarantine("carts"), "arrival_no", "field_name"
    ) == [(4, "session_id"), (5, None)]
    assert collect_sorted_rows(store.current().table("carts"), "cart_id", "status") == [
        (uid(1), "completed")
    ]


def test_reopened_store_retains_base_tables(spark, tmp_path, store):
    store.create_table(CARTS.table)
    reopened = Store(spark, store.root).current()
    assert "products" in reopened.names() and reopened.table("products").count() == 1
    with pytest.raises(LookupError, match="no table wishlists"):
        reopened.table("wishlists")
    with pytest.raises(ValueError, match="starts from"):
        Store(spark, store.root, tmp_path)
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path / "new", tmp_path / "misspelled")


def test_initially_empty_table_ignores_files_added_to_base_folder(spark, store):
    version = Consumer(store, [WISHLISTS]).load(
        make_dataframe(spark, MESSAGE_LOG_TABLE, [make_message(WISHLISTS, 1, 1)])
    )
    TableFolder(spark, store.stored).overwrite("wishlists", version.table("wishlists"))
    assert store.current().table("wishlists").count() == 1


def test_compaction_preserves_data_and_allows_further_loads(spark, store):
    consumer = Consumer(store, [CARTS])
    consumer.load(
        make_dataframe(
            spark,
            MESSAGE_LOG_TABLE,
            [make_message(CARTS, 10, 1, status="a"), make_raw_message(CARTS, 11, "")],
        )
    )
    before = consumer.load(
        make_dataframe(
            spark,
            MESSAGE_LOG_TABLE,
            [
                make_message(CARTS, 20, 1, status="b"),
                make_message(CARTS, 21, 2, status="c"),
            ],
        )
    )
    compact(store, [CARTS])
    after = store.current()
    assert len(after.folders("tables/carts")) == 1
    assert collect_sorted_rows(after.table("carts")) == collect_sorted_rows(
        before.table("carts")
    )

    final = consumer.load(
        make_dataframe(
            spark,
            MESSAGE_LOG_TABLE,
            [make_message(CARTS, 15, 2, status="d"), make_raw_message(CARTS, 11, "")],
        )
    )
    assert collect_sorted_rows(final.table("carts"), "cart_id", "status") == [
        (uid(1), "b"),
        (uid(2), "c"),
    ]
    assert collect_sorted_rows(ledger.read_outcomes(final, [CARTS]), "arrival_no") == [
        (10,),
        (11,),
        (15,),
        (20,),
        (21,),
    ]


@pytest.mark.parametrize(
    ("topics", "options"),
    [
        ([CARTS], {"on_error": "retry"}),
        ([CARTS], {"constrained": [ORDERS]}),
        ([USERS], {}),
    ],
)
def test_rejects_invalid_options(store, topics, options):
    with pytest.raises(ValueError):
        Consumer(store, topics, **options)
