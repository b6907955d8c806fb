"""Tests that late messages reprocess only the affected keys and that no committed row is lost."""

import re

import pyarrow.parquet as pq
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
from tillworks.sources import files, keys
from tillworks.sources.scratch import ScratchSpace
from tillworks.sources.store import Batch, StaleBatchError, Store
from tillworks.streaming import codec, constraints, ledger, recall
from tillworks.streaming.consumer import Consumer
from tillworks.streaming.replay import replay_quarantine
from tillworks.streaming.topics import CART_ITEMS, CARTS, EVENT_TOPICS, SESSIONS


def load(store, messages, topics=(CARTS,), **options):
    return Consumer(store, topics, **options).load(
        make_dataframe(store.spark, MESSAGE_LOG_TABLE, messages)
    )


def find_shuffled_scans(df):
    """Return the space-separated paths of Parquet scans that are shuffled before any join filters them."""

    def visit(node, is_shuffled):
        if node.nodeName().startswith("Scan parquet") and is_shuffled:
            yield node.relation().location().rootPaths().mkString(" ")
        is_shuffled = "Join" not in node.nodeName() and (
            is_shuffled or node.nodeName() == "Exchange"
        )
        for index in range(node.children().size()):
            yield from visit(node.children().apply(index), is_shuffled)

    return " ".join(visit(df._jdf.queryExecution().executedPlan().initialPlan(), False))


def test_interleaved_files_match_single_batch_with_low_write_amplification(
    spark, tmp_path, odd_folder
):
    shop = read_shop(odd_folder)
    topics = [SESSIONS, CARTS]
    messages = {
        row["arrival_no"]: row
        for row in shop[MESSAGE_LOG_TABLE]
        if row["topic"] in ("sessions", "carts")
    }
    for file_index in range(8):
        append_messages(
            tmp_path / "log", map(messages.get, sorted(messages)[file_index::8])
        )
    consumer = Consumer(
        Store(spark, tmp_path / "store", odd_folder), topics, constrained=topics
    )
    version = consumer.run(
        str(tmp_path / "log"), str(tmp_path / "progress"), max_files_per_trigger=1
    )

    expected_tables, outcomes = one_by_one.consume(shop, topics, constrained=topics)
    assert version.number == 8
    assert collect_sorted_rows(
        ledger.read_outcomes(version, topics), "arrival_no", "outcome"
    ) == sorted(outcomes.items())
    rejected = [
        (arrival_no, messages[arrival_no]["payload"])
        for arrival_no, outcome in outcomes.items()
        if outcome not in ledger.APPLIED_OUTCOMES
    ]
    assert (
        collect_sorted_rows(ledger.quarantine(version, topics), "arrival_no", "payload")
        == rejected
    )
    for table_name in (topic.table.name for topic in topics):
        assert_same_rows(
            version.table(table_name).collect(),
            (row.values() for row in expected_tables[table_name].values()),
        )
    assert sum(
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "store").rglob("*.parquet")
    ) < 2 * len(messages)


def test_late_message_reevaluates_entire_conflict_chain(store, monkeypatch):
    monkeypatch.setattr(recall, "FOLLOWED_LINKS", 1)
    chain = [
        make_message(
            SESSIONS, n, (n + 1) // 2, timestamp_start=f"2024-03-01T00:00:0{n // 2}"
        )
        for n in range(6)
    ]
    load(store, chain[1:], [SESSIONS], constrained=[SESSIONS])
    version = load(store, chain[:1], [SESSIONS], constrained=[SESSIONS])
    assert collect_sorted_rows(version.changes("shop_sessions"), "arrival_no") == [
        (0,),
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(
        version.quarantine("sessions"), "arrival_no", "outcome"
    ) == [(n, "key_clash") for n in (1, 3, 5)]


def test_late_message_materializes_only_dependent_keys(store, monkeypatch):
    topics = [SESSIONS, CARTS]
    load(
        store,
        [make_message(CARTS, n, n, session_id=uid(n)) for n in range(10, 30)],
        topics,
        constrained=topics,
    )
    original_keep = ScratchSpace.keep
    materialized_arrival_nos = set()

    def spy_keep(scratch, *args):
        materialized_df = original_keep(scratch, *args)
        materialized_arrival_nos.update(
            row.arrival_no
            for row in materialized_df.collect()
            if "shop_sessions:" in str(row)
        )
        return materialized_df

    monkeypatch.setattr(ScratchSpace, "keep", spy_keep)
    version = load(store, [make_message(SESSIONS, 1, 17)], topics, constrained=topics)
    assert collect_sorted_rows(version.table("carts"), "cart_id") == [(uid(17),)]
    assert materialized_arrival_nos == {1, 17}


def test_superseded_row_is_quarantined_with_original_payload(store):
    superseded_message = make_message(
        CART_ITEMS, 2, 1, unit_price="7.005", cart_id=uid(3).upper(), extra=1
    )
    load(store, [superseded_message], [CART_ITEMS])
    version = load(store, [make_message(CART_ITEMS, 1, 1, quantity=4)], [CART_ITEMS])
    assert collect_sorted_rows(
        version.quarantine("cart_items"), "arrival_no", "payload"
    ) == [(2, superseded_message["payload"])]
    assert collect_sorted_rows(version.table("cart_items"), "quantity") == [(4,)]


def test_replayed_rows_are_preserved_after_late_message_and_second_replay(store):
    topics = [SESSIONS, CARTS]
    load(
        store,
        [make_message(CARTS, 10, 1, session_id=uid(1)), make_message(SESSIONS, 20, 1)],
        topics,
        constrained=topics,
    )
    replay_quarantine(store, topics)
    late_messages = [
        make_message(SESSIONS, 5, 2, timestamp_start="2024-03-02T00:00:00"),
        make_message(CARTS, 6, 1, status="older"),
    ]
    load(store, late_messages, topics, constrained=topics)
    assert replay_quarantine(store, topics).isEmpty()
    assert collect_sorted_rows(store.current().table("carts"), "cart_id", "status") == [
        (uid(1), "text")
    ]


def test_stop_mode_preserves_commits_after_skipped_or_new_failures(store):
    messages = [
        make_message(CARTS, 10, 1),
        make_raw_message(CARTS, 20, ""),
        make_message(CARTS, 30, 3),
        make_message(CARTS, 40, 4),
    ]
    load(store, messages, on_error="stop")
    load(store, messages, on_error="skip")
    version = load(store, [*messages, make_message(CARTS, 15, 5)], on_error="stop")
    assert version.table("carts").count() == 4 and not ledger.get_failures(
        version, [CARTS]
    )
    version = load(
        store,
        [make_raw_message(CARTS, 5, ""), make_message(CARTS, 6, 6)],
        on_error="stop",
    )
    assert version.table("carts").count() == 4 and [
        row.arrival_no for row in ledger.get_failures(version, [CARTS])
    ] == [5]


def test_stale_batch_is_rejected_while_non_conflicting_batch_commits(spark, store):
    stale_batch = Batch(store)
    unrelated_batch = Batch(store)
    committed_version = load(store, [make_message(CARTS, 1, 1)])
    stale_batch.write_changes(
        CARTS.table, committed_version.changes("carts").replace(uid(1), uid(2))
    )
    with pytest.raises(StaleBatchError, match="carts"):
        stale_batch.commit()
    unrelated_batch.write("results/other", spark.range(1))
    unrelated_batch.commit()
    version = store.current()
    assert collect_sorted_rows(version.table("carts"), "cart_id") == [
        (uid(1),)
    ] and version.folders("results/other")


def test_opening_store_reads_single_commit_file(spark, store, monkeypatch):
    for _ in range(50):
        Batch(store).commit()
    read_paths = []
    original_read_json = files.read_json
    monkeypatch.setattr(
        files,
        "read_json",
        lambda session, path: read_paths.append(path)
        or original_read_json(session, path),
    )
    assert Store(spark, store.root).current().number == 50 and len(read_paths) == 1


def test_stored_keys_and_compacted_rows_are_not_shuffled(
    spark, tmp_path, odd_folder, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    store = Store(spark, tmp_path / "store", odd_folder)
    bucketed_path_pattern = f"{re.escape(odd_folder)}|/keys/|/bases/"

    def make_cart_message(arrival_no, status):
        return make_message(
            CARTS, arrival_no, 90, user_id=uid(1), session_id=uid(1), status=status
        )

    load(
        store,
        [make_cart_message(10, "first"), make_cart_message(30, "last")],
        constrained=[CARTS],
    )
    compact(store, [CARTS])
    version = load(
        store,
        [make_cart_message(5, "late"), make_cart_message(20, "between")],
        constrained=[CARTS],
    )
    assert collect_sorted_rows(
        version.table("carts").filter(f"cart_id = '{uid(90)}'"), "status"
    ) == [("last",)]

    key_refs_df = constraints.extract_key_references(
        codec.decode(
            make_dataframe(spark, MESSAGE_LOG_TABLE, [make_cart_message(40, "next")]),
            CARTS,
        ),
        CARTS,
        True,
    )
    existing_keys_df = keys.exclude_keys_claimed_by(
        constraints.find_existing_keys(key_refs_df, version, [CARTS], [CARTS]),
        key_refs_df,
    )
    for df in (version.table("carts"), existing_keys_df):
        shuffled_paths = find_shuffled_scans(df)
        assert (
            shuffled_paths
            and not re.search(bucketed_path_pattern, shuffled_paths)
            and version.folders("tables/carts")[0] not in shuffled_paths
        )
