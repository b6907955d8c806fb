"""Compaction of the small batch directories that consumers accumulate in a store."""

from __future__ import annotations

from collections.abc import Sequence

from tillworks.session import run_concurrently
from tillworks.sources.store import Batch, Store
from tillworks.streaming.ledger import get_topic_parts
from tillworks.streaming.live_result import LiveResult
from tillworks.streaming.topics import Topic


def compact(
    store: Store, topics: Sequence[Topic], results: Sequence[LiveResult] = ()
) -> None:
    """Compact the topics' changes, quarantined records and results into one batch. Stop their consumer first.

    All keys are bucketed, as are carts and orders with their updates applied, so later batches and readers
    shuffle only data added since. Query results are unchanged. Superseded directories are no longer read,
    but are retained for readers still on an older version.
    """
    for result in results:
        result.catch_up(store)
    batch = Batch(store)
    topics = [topic for topic in topics if topic.table.name in batch.base.names()]
    batch.replace(*get_topic_parts(topics), *(result.part for result in results))

    def compact_topic(topic: Topic) -> None:
        table = topic.table
        batch.write_changes(table, batch.base.changes(table.name).hint("rebalance"))
        batch.write_quarantine(
            topic.name,
            batch.base.quarantine(topic.name, table).hint("rebalance"),
            table,
        )
        batch.write_buckets(table)

    run_concurrently(store.spark, compact_topic, topics)
    for result in results:
        batch.write(result.part, result.latest_rows(batch.base).hint("rebalance"))
    batch.commit()
