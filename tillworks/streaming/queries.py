"""Run the consumers against a folder containing the shop's tables and the message log.

Each call streams the whole log into a new store in the cluster's shared folder. For a persistent, resumable
store, use :class:`~tillworks.streaming.consumer.Consumer` or ``python -m tillworks consume``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.operators.joins import skew_join
from tillworks.schema import MESSAGE_SCHEMA, Outcome
from tillworks.sources import files
from tillworks.sources.message_log import get_log_path, read_log, stream_files
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.store import Store, Version
from tillworks.sources.tables import read_table
from tillworks.streaming import dashboards, landing, replay, topics
from tillworks.streaming.consumer import STOP, Consumer
from tillworks.streaming.ledger import read_outcomes, quarantine
from tillworks.streaming.live_result import LiveResult
from tillworks.streaming.publish import publish_to_folder, read_published
from tillworks.streaming.topics import EVENT_TOPICS, Topic


def ingest_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest sessions and return the table, keeping the first message per id."""
    return _ingest_topic(spark, sf_dir, topics.SESSIONS)


def ingest_wishlists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the wishlist table from its topic. Later updates to an entry are ignored."""
    return _ingest_topic(spark, sf_dir, topics.WISHLISTS)


def ingest_carts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert carts and return the table. Status and update time come from the latest message."""
    return _ingest_topic(spark, sf_dir, topics.CARTS)


def ingest_cart_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest cart items and return the table, keeping the first message per id."""
    return _ingest_topic(spark, sf_dir, topics.CART_ITEMS)


def ingest_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert orders and return the table. Status, total, tax and update time come from the latest message."""
    return _ingest_topic(spark, sf_dir, topics.ORDERS)


def ingest_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest order items and return the table, keeping the first message per id."""
    return _ingest_topic(spark, sf_dir, topics.ORDER_ITEMS)


def ingest_support_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest support tickets and return the table. Later status updates are ignored."""
    return _ingest_topic(spark, sf_dir, topics.SUPPORT_TICKETS)


def ingest_ticket_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the ticket message table from its topic, without truncating message text."""
    return _ingest_topic(spark, sf_dir, topics.TICKET_MESSAGES)


def ingest_product_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest product views with all constraints enforced and return the table.

    Sessions are consumed too, because a view may reference a session that has only just arrived.
    """
    views = topics.PRODUCT_VIEWS
    return _consume(
        spark, sf_dir, sf_dir, [topics.SESSIONS, views], constrained=[views]
    ).table(views.table.name)


def ingest_all_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume the nine event topics together with all constraints enforced and return each message's outcome."""
    return read_outcomes(
        _consume(spark, sf_dir, sf_dir, EVENT_TOPICS, constrained=EVENT_TOPICS),
        EVENT_TOPICS,
    )


def ingest_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the malformed events quarantined by the skip policy, each with its first validation error."""
    quarantined_df = quarantine(
        _consume(spark, sf_dir, None, EVENT_TOPICS), EVENT_TOPICS
    )
    malformed_df = quarantined_df.filter(col("outcome") == Outcome.MALFORMED)
    return malformed_df.select("arrival_no", "topic", "payload", "field_name", "reason")


def replay_late_parents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the event topics and return the wave, if any, in which each new row's foreign keys all resolve."""
    return replay.replay(
        Store(spark, new_scratch_path(spark, "replay"), sf_dir),
        read_log(spark, get_log_path(sf_dir)),
    )


def land_broker_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the event topics' broker records and return the message log, numbered without gaps."""
    work_dir = new_scratch_path(spark, "landing")
    records_df = stream_files(
        spark, files.join(sf_dir, "broker_records.parquet"), landing.RECORD_COLUMNS
    )
    topic_names = [topic.name for topic in EVENT_TOPICS]
    landing.land_records(
        records_df,
        topic_names,
        get_log_path(work_dir),
        files.join(work_dir, "progress"),
    ).awaitTermination()
    return landing.read_landed(spark, get_log_path(work_dir)).selectExpr(
        "topic",
        "partition_no",
        "offset_no",
        "arrival_no AS log_position",
        "arrival_no",
        "arrived_at",
        "payload",
    )


def publish_order_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every order as an event and read it back as a consumer would receive it."""
    root = new_scratch_path(spark, "topics")
    publish_to_folder(read_table(spark, sf_dir, "shop_orders"), topics.ORDERS, root)
    return read_published(spark, topics.ORDERS, root)


def stream_hourly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate revenue from incoming order items by hour."""
    return _compute_live_result(spark, sf_dir, None, dashboards.HourlyRevenue())


def stream_cart_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute status counts and the abandonment rate of incoming carts by creation date."""
    return _compute_live_result(spark, sf_dir, None, dashboards.CartStatus())


def stream_conversion_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's conversion funnel, seeded from the stored tables and updated from three topics."""
    return _compute_live_result(spark, sf_dir, sf_dir, dashboards.ConversionFunnel())


def stream_low_stock_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one alert for each product that incoming order items leave low on stock."""
    return _compute_live_result(spark, sf_dir, sf_dir, dashboards.LowStockAlerts())


def stream_ticket_first_response(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the time to first agent response for each incoming ticket."""
    return _compute_live_result(spark, sf_dir, None, dashboards.TicketFirstResponse())


def _ingest_topic(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    return _consume(spark, data_dir, data_dir, [topic]).table(topic.table.name)


def _compute_live_result(
    spark: SparkSession, data_dir: str, seed_dir: str | None, result: LiveResult
) -> DataFrame:
    return result.read(
        _consume(spark, data_dir, seed_dir, result.topics, results=[result])
    )


def _consume(
    spark: SparkSession,
    data_dir: str,
    seed_dir: str | None,
    input_topics: Sequence[Topic],
    **options: Any,
) -> Version:
    work_dir = new_scratch_path(spark, "consumer")
    store = Store(spark, files.join(work_dir, "store"), seed_dir)
    return Consumer(store, input_topics, **options).run(
        get_log_path(data_dir), files.join(work_dir, "progress")
    )
