"""Nightly master data loads: categories, products, accounts, demographics and addresses.

Each load is a single consumer batch that validates records, enforces key constraints and quarantines
rejected records. Loads are idempotent and insert-only: existing rows are never updated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, uuid

from tillworks import schema
from tillworks.functions.times import moment
from tillworks.reports import accounts, assortment
from tillworks.schema import Outcome
from tillworks.session import run_concurrently
from tillworks.sources.store import Batch, Store, Version
from tillworks.sources.tables import TableSource
from tillworks.streaming import topics
from tillworks.streaming.consumer import Consumer
from tillworks.streaming.topics import LOAD_TOPICS, Topic

# Maps each topic to its post-load report function and that function's input tables.
_REPORTS = {
    topics.PRODUCT_CATEGORIES: (assortment.category_tree, ("product_categories",)),
    topics.PRODUCTS: (
        assortment.products_per_category,
        ("product_categories", "products"),
    ),
    topics.USERS: (accounts.user_statistics, ("shop_users",)),
    topics.USER_DEMOGRAPHICS: (
        accounts.demographics_distribution,
        ("user_demographics",),
    ),
    topics.USER_ADDRESSES: (accounts.address_distribution, ("user_addresses",)),
}


def load_records(
    store: Store,
    messages_df: DataFrame,
    load_topics: Sequence[Topic] = LOAD_TOPICS,
    checkpoint_dir: str | None = None,
) -> Version:
    """Insert new records from the given topics into their tables and refresh each table's report.

    ``messages_df`` is a static DataFrame, or a streaming one with a ``checkpoint_dir`` so that nightly runs
    skip messages already processed. Reports are written to ``<store>/reports/<topic>``.
    """
    consumer = Consumer(store, load_topics, constrained=load_topics, reorder=False)
    if checkpoint_dir is None:
        consumer.load(messages_df)
    else:
        consumer.start(messages_df, checkpoint_dir).awaitTermination()
    version = store.current()

    def write_report(topic: Topic) -> None:
        build_load_report(version, topic).write.mode("overwrite").parquet(
            store.report_folder(topic.name)
        )

    run_concurrently(store.spark, write_report, load_topics)
    return version


def build_load_report(source: TableSource, topic: Topic) -> DataFrame:
    """Build the summary report used to sanity-check a topic's table after a load."""
    report_fn, input_tables = _REPORTS[topic]
    return report_fn(*map(source.table, input_tables))


def backfill_demographics(store: Store, load_time: datetime) -> DataFrame:
    """Insert an empty demographics record for each account without one, and return all backfilled records.

    The random IDs are generated once at write time, and the result is read back from the table so they
    stay stable. Reruns find the existing records and insert nothing.
    """
    demographics = schema.USER_DEMOGRAPHICS
    store.create_table(schema.SHOP_USERS)
    store.create_table(demographics)

    batch = Batch(store)
    existing_ids_df = batch.base.table(demographics.name).select("user_id").distinct()
    unmatched_users_df = batch.base.table(schema.SHOP_USERS.name).join(
        existing_ids_df, "user_id", "left_anti"
    )
    new_records_df = unmatched_users_df.select(
        uuid().alias("demographic_id"),
        "user_id",
        moment(load_time).alias("created_at"),
        moment(load_time).alias("updated_at"),
        lit(Outcome.INSERTED).alias("outcome"),
    )
    batch.write_changes(demographics, new_records_df)
    batch.commit()
    backfilled_df = (
        store.current().changes(demographics.name).filter("arrival_no IS NULL")
    )
    return backfilled_df.select("user_id", "demographic_id", "created_at", "updated_at")
