"""Tests that live results match their reference SQL over all consumed messages after each batch, in any batch order."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers.results import (
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb_query,
)
from tests.helpers.tables import (
    MESSAGE_LOG_TABLE,
    make_dataframe,
    make_message,
    read_shop,
    uid,
    write_shop,
)
from tillworks.operators.frames import literal_rows
from tillworks.operators.joins import skew_join
from tillworks.plans.compaction import compact
from tillworks.sources.store import Batch, Store
from tillworks.streaming import dashboards, sql
from tillworks.streaming.consumer import Consumer
from tillworks.streaming.dashboards import LIVE_RESULTS, HourlyRevenue, LowStockAlerts
from tillworks.streaming.topics import ORDER_ITEMS, SUPPORT_TICKETS, TICKET_MESSAGES

# Maps each result name to its reference SQL and whether it is initialized from the stored tables.
REFERENCE_QUERIES = {
    "hourly_revenue": (sql.STREAM_HOURLY_REVENUE, False),
    "cart_status": (sql.STREAM_CART_STATUS, False),
    "conversion_funnel": (sql.STREAM_CONVERSION_FUNNEL, True),
    "low_stock_alerts": (sql.STREAM_LOW_STOCK_ALERTS, True),
    "ticket_first_response": (sql.STREAM_TICKET_FIRST_RESPONSE, False),
}


@pytest.mark.parametrize("name", LIVE_RESULTS)
def test_result_matches_reference_sql_after_each_batch(
    spark, tmp_path, odd_folder, name
):
    result, (query, uses_stored_tables) = LIVE_RESULTS[name], REFERENCE_QUERIES[name]
    shop = read_shop(odd_folder)
    messages = sorted(shop[MESSAGE_LOG_TABLE], key=lambda row: row["arrival_no"])
    quarter = len(messages) // 4
    on_time_messages = messages[quarter::2]
    batches = [
        messages[:quarter] + on_time_messages[:quarter],
        on_time_messages[quarter:],
        messages[quarter + 1 :: 2],
    ]

    consumed_messages = []
    for batch in batches:
        store = Store(
            spark, tmp_path / "store", odd_folder if uses_stored_tables else None
        )
        version = Consumer(store, result.topics, results=[result]).load(
            make_dataframe(spark, MESSAGE_LOG_TABLE, batch)
        )
        consumed_messages += batch
        _, expected = run_duckdb_query(
            write_shop(
                tmp_path / "so far", **{**shop, MESSAGE_LOG_TABLE: consumed_messages}
            ),
            query,
        )
        assert expected
        assert_same_rows(result.read(version).collect(), expected)


def test_result_added_later_is_backfilled_and_survives_compaction(
    spark, tmp_path, odd_folder
):
    result = HourlyRevenue()
    store = Store(spark, tmp_path)
    messages = sorted(
        read_shop(odd_folder)[MESSAGE_LOG_TABLE], key=lambda row: row["arrival_no"]
    )
    for batch, results in (
        (messages[:300], []),
        (messages[300:600], [result]),
        (messages[600:900], []),
    ):
        Consumer(store, result.topics, results=results).load(
            make_dataframe(spark, MESSAGE_LOG_TABLE, batch)
        )
    Consumer(store, result.topics, results=[result]).load(
        make_dataframe(spark, MESSAGE_LOG_TABLE, messages[900:])
    )
    compact(store, result.topics, [result])
    assert_same_rows(
        result.read(store.current()).collect(),
        run_duckdb_query(odd_folder, sql.STREAM_HOURLY_REVENUE)[1],
    )


def test_late_return_retracts_low_stock_alert(spark, tmp_path):
    shop_dir = write_shop(
        tmp_path / "stored", products=[{"product_id": uid(0), "stock_quantity": 12}]
    )
    alerts = LowStockAlerts()
    consumer = Consumer(
        Store(spark, tmp_path / "store", shop_dir), alerts.topics, results=[alerts]
    )

    def load_sale_and_get_alerts(arrival_no, quantity):
        message = make_message(ORDER_ITEMS, arrival_no, arrival_no, quantity=quantity)
        return collect_sorted_rows(
            alerts.read(
                consumer.load(make_dataframe(spark, MESSAGE_LOG_TABLE, [message]))
            ),
            "arrival_no",
            "stock_left",
        )

    assert load_sale_and_get_alerts(5, quantity=3) == [(5, 9)]
    assert load_sale_and_get_alerts(4, quantity=-1) == []
    assert load_sale_and_get_alerts(6, quantity=11) == [(6, -1)]


def test_skewed_ticket_messages_are_distributed_across_partitions(
    spark, tmp_path, as_if_large, monkeypatch
):
    result = LIVE_RESULTS["ticket_first_response"]
    max_partition_shares = []

    def spy_skew_join(*args):
        joined_df = skew_join(*args)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        max_partition_shares.append(max(partition_sizes) / sum(partition_sizes))
        assert "Exchange" not in args[0]._jdf.queryExecution().executedPlan().toString()
        return joined_df

    monkeypatch.setattr(dashboards, "skew_join", spy_skew_join)
    tickets = [make_message(SUPPORT_TICKETS, n, n) for n in range(300)]
    replies = [
        make_message(TICKET_MESSAGES, n, n, ticket_id=uid(n % 300 if n % 3 else 0))
        for n in range(300, 3300)
    ]
    consumer = Consumer(Store(spark, tmp_path), result.topics, results=[result])
    version = consumer.load(make_dataframe(spark, MESSAGE_LOG_TABLE, tickets + replies))
    assert max_partition_shares[0] < 0.25 and max(
        collect_sorted_rows(result.read(version), "message_count")
    ) == (1000,)


def test_latest_rows_merges_only_affected_keys_from_earlier_batches(spark, store):
    result = LIVE_RESULTS["conversion_funnel"]
    for view_count in (1, 2):
        batch = Batch(store)
        batch.write(
            result.part,
            literal_rows(
                spark,
                [("touched", view_count, 0, 0), ("idle", view_count, 0, 0)],
                result.columns,
            ),
        )
        batch.commit()
    latest_df = result.latest_rows(
        store.current(), literal_rows(spark, [("touched",)], "product_id string")
    )
    plan = latest_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_rows(latest_df) == [("touched", 2, 0, 0)] and plan.index(
        "Aggregate"
    ) < plan.index("LeftSemi")
