"""Apply topic messages to their tables exactly once, in arrival order.

Every consumed message is recorded in either its table's change log or its topic's quarantine. This ledger
makes redeliveries, batch retries and full replays idempotent. It also lets the consumer apply a late message
in the correct order by reprocessing only the keys it affects.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.frames import union_all
from tillworks.operators.joins import fits_broadcast
from tillworks.schema import Outcome, Table
from tillworks.session import run_concurrently
from tillworks.sources import keys
from tillworks.sources.message_log import start_stream, stream_log
from tillworks.sources.scratch import ScratchSpace
from tillworks.sources.store import Batch, Store, Version, keys_part
from tillworks.streaming import codec, constraints, ledger, recall
from tillworks.streaming.live_result import LiveResult
from tillworks.streaming.topics import Topic

logger = logging.getLogger(__name__)

SKIP = "skip"
STOP = "stop"

FramesByTopic = dict[Topic, DataFrame]


class _ArrivalRange(NamedTuple):
    """The range of arrival numbers for one topic within a batch."""

    first: int
    last: int
    first_malformed: int | None


class Consumer:
    """Consumes ``topics`` into their tables in a store.

    A message with a new primary key is inserted. One with an existing key updates the table's mutable columns,
    or is ignored if the table has none.

    :param constrained: the topics whose secondary keys and foreign keys are also enforced.
    :param on_error: ``"skip"`` quarantines a malformed message and continues. ``"stop"`` halts only the affected
        topic at that message, without rolling back earlier batches; to resume, consume the log again with
        ``"skip"`` and a new checkpoint directory.
    :param reorder: how to handle a late message that precedes messages already applied. By default the affected
        messages are re-evaluated together with it, so the result does not depend on batch boundaries. With
        ``reorder=False`` it is applied after them.
    :param results: live results to update in the same commit as the tables.
    :param before_commit: called with each finished batch, and again if the batch is retried after a crash.
    """

    def __init__(
        self,
        store: Store,
        topics: Sequence[Topic],
        *,
        constrained: Collection[Topic] = (),
        on_error: str = SKIP,
        reorder: bool = True,
        results: Sequence[LiveResult] = (),
        before_commit: Callable[[Batch], None] = lambda batch: None,
    ):
        if on_error not in (SKIP, STOP):
            raise ValueError(f"on_error must be {SKIP!r} or {STOP!r}, not {on_error!r}")
        required_topics = {
            *constrained,
            *(topic for result in results for topic in result.topics),
        }
        if not required_topics <= set(topics):
            raise ValueError(
                f"these topics must be consumed too: {required_topics - set(topics)}"
            )
        if reorder and any(topic.holds_secret for topic in topics):
            raise ValueError(
                "messages that hold a secret are not kept, so they cannot be reordered"
            )
        self.spark = store.spark
        self.store = store
        self.topics = topics
        self.constrained = constrained
        self.on_error = on_error
        self.reorder = reorder
        self.results = results
        self.before_commit = before_commit

    def run(
        self,
        log_path: str,
        checkpoint_dir: str,
        max_files_per_trigger: int | None = None,
    ) -> Version:
        """Consume messages added to the log since the last checkpoint and return the resulting store version."""
        self.start(
            stream_log(self.spark, log_path, max_files_per_trigger), checkpoint_dir
        ).awaitTermination()
        return self.store.current()

    def start(
        self, messages: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a message stream until caught up, or indefinitely if a trigger ``interval`` is given."""
        self._prepare()
        writer = self._own(messages).writeStream.foreachBatch(
            lambda batch_df, _: self._apply(batch_df)
        )
        return start_stream(writer, checkpoint_dir, interval)

    def load(self, messages: DataFrame) -> Version:
        """Apply a static DataFrame of messages as one batch and return the resulting store version."""
        self._prepare()
        self._apply(self._own(messages))
        return self.store.current()

    def _own(self, messages: DataFrame) -> DataFrame:
        return messages.filter(col("topic").isin([topic.name for topic in self.topics]))

    def _prepare(self) -> None:
        tables = {topic.table for topic in self.topics}
        tables.update(
            parent for topic in self.constrained for parent in topic.table.parents
        )
        tables.update(table for result in self.results for table in result.also_reads)
        for table in tables:
            self.store.create_table(table)
        self._put_in_buckets(tables)
        for result in self.results:
            result.catch_up(self.store)

    def _put_in_buckets(self, tables: Collection[Table]) -> None:
        """Bucket tables that are too large to broadcast, so they are shuffled once instead of in every batch."""
        batch = Batch(self.store)
        unbucketed = [
            table for table in tables if not batch.base.folders(keys_part(table.name))
        ]
        large = [
            t
            for t in unbucketed
            if (df := batch.base.table(t.name)).inputFiles() and not fits_broadcast(df)
        ]
        if large:
            run_concurrently(self.spark, batch.write_buckets, large)
            batch.commit()

    def _apply(self, messages: DataFrame) -> None:
        batch = Batch(self.store)
        with ScratchSpace(self.spark) as scratch:
            pending = self._decode(messages, scratch)
            ranges = _get_arrival_ranges(pending)
            if self._reaches_back(ranges, batch.base):
                pending = self._without_redelivered(
                    pending, ranges, batch.base, scratch
                )
                ranges = _get_arrival_ranges(pending)
            if self.on_error == STOP:
                ranges = self._until_failure(ranges, batch.base)
            if not ranges:
                return

            pending = {
                topic: pending[topic].filter(f"arrival_no <= {bounds.last}")
                for topic, bounds in ranges.items()
            }
            later = {}
            if self.reorder and self._reaches_back(ranges, batch.base):
                is_later = col("arrival_no") > _min_arrival_no(ranges)
                later = {
                    topic: ledger.read_messages_with_prior_verdicts(
                        batch.base, topic
                    ).filter(is_later)
                    for topic in self.topics
                }
            self._write(
                batch, *self._judge(pending, later, batch.base, scratch), scratch
            )
            for result in self.results:
                result.update(batch)
            self.before_commit(batch)
            batch.commit(max(bounds.last for bounds in ranges.values()))

    def _decode(self, messages: DataFrame, scratch: ScratchSpace) -> FramesByTopic:
        decode = codec.decode_distinct
        if len(self.topics) > 1 and not any(
            topic.holds_secret for topic in self.topics
        ):
            # Partition the batch by topic in one pass, so each topic reads only its own partition.
            messages, decode = scratch.keep(messages.distinct(), "topic"), codec.decode
        return run_concurrently(
            self.spark, lambda topic: scratch.keep(decode(messages, topic)), self.topics
        )

    def _reaches_back(
        self, ranges: Mapping[Topic, _ArrivalRange], version: Version
    ) -> bool:
        """Check if a batch starts at or before the last consumed message. Most don't, and can skip the ledger read."""
        last_consumed = version.last_arrival(ledger.get_topic_parts(self.topics))
        return (
            bool(ranges)
            and last_consumed is not None
            and _min_arrival_no(ranges) <= last_consumed
        )

    def _without_redelivered(
        self,
        pending: FramesByTopic,
        ranges: Mapping[Topic, _ArrivalRange],
        version: Version,
        scratch: ScratchSpace,
    ) -> FramesByTopic:
        """Drop messages already in the ledger. Skip mode reprocesses those that halted a topic, which unblocks it."""
        in_range = col("arrival_no").between(
            _min_arrival_no(ranges), max(bounds.last for bounds in ranges.values())
        )
        delivered = union_all(df.select("arrival_no") for df in pending.values())
        # A semi join would be pushed down into every branch of the ledger, rescanning the whole batch for each.
        processed = scratch.keep(
            ledger.read_outcomes(version, ranges)
            .filter(in_range)
            .join(delivered, "arrival_no")
        )
        if processed.isEmpty():
            return pending
        prior_verdicts = processed.select(
            "arrival_no", ledger.verdict(lit(None), lit(None)).alias("former")
        )
        should_process = isnull("former") | (
            (col("former.outcome") == Outcome.STOPPED) & lit(self.on_error == SKIP)
        )

        def filter_unprocessed(topic: Topic) -> DataFrame:
            return scratch.keep(
                pending[topic]
                .join(prior_verdicts, "arrival_no", "left")
                .filter(should_process)
            )

        return run_concurrently(self.spark, filter_unprocessed, self.topics)

    def _until_failure(
        self, ranges: Mapping[Topic, _ArrivalRange], version: Version
    ) -> dict[Topic, _ArrivalRange]:
        """Drop halted topics and truncate each remaining range at its first malformed message."""
        halted = {
            failure.topic for failure in ledger.get_failures(version, self.topics)
        }
        active_ranges = {}
        for topic, bounds in ranges.items():
            if topic.name in halted:
                continue
            if bounds.first_malformed is not None:
                logger.error(
                    "topic %s stops at the malformed message %d",
                    topic.name,
                    bounds.first_malformed,
                )
                bounds = bounds._replace(last=bounds.first_malformed)
            active_ranges[topic] = bounds
        return active_ranges

    def _judge(
        self,
        pending: FramesByTopic,
        later: FramesByTopic,
        version: Version,
        scratch: ScratchSpace,
    ) -> tuple[FramesByTopic, DataFrame]:
        """Return the messages to write (new ones and ``later`` ones whose verdict changed) and the verdicts."""
        find_affected = recall.displaced_rows
        check_constraints = constraints.judge_ids
        if self.constrained:
            find_affected = recall.dependent_messages
            check_constraints = constraints.judge_all
        incoming = self._keyed(
            {
                topic: codec.filter_well_formed(messages)
                for topic, messages in pending.items()
            }
        )
        if not later:
            key_refs = constraints.explode_key_references(incoming)
            existing_keys = constraints.find_existing_keys(
                key_refs, version, self.topics, self.constrained
            )
            return pending, check_constraints(
                key_refs, existing_keys, self.topics, scratch
            )

        incoming = scratch.keep(incoming)
        to_recheck = find_affected(incoming, self._keyed(later, "former"), scratch)
        key_refs = constraints.explode_key_references(
            incoming.unionByName(to_recheck.drop("former"))
        )
        existing_keys = keys.exclude_keys_claimed_by(
            constraints.find_existing_keys(
                key_refs, version, self.topics, self.constrained
            ),
            to_recheck,
        )
        verdicts = check_constraints(key_refs, existing_keys, self.topics, scratch)

        changed_verdicts = scratch.keep(
            ledger.find_changed_verdicts(to_recheck, verdicts)
        )
        affected_topics = {
            name for (name,) in changed_verdicts.select("topic").distinct().collect()
        }
        messages = dict(pending)
        for topic in (topic for topic in self.topics if topic.name in affected_topics):
            changed = later[topic].join(
                changed_verdicts, ["topic", "arrival_no"], "left_semi"
            )
            messages[topic] = (
                changed.unionByName(pending[topic], allowMissingColumns=True)
                if topic in pending
                else changed
            )
        return messages, verdicts

    def _keyed(self, dfs: FramesByTopic, *extra_cols: str) -> DataFrame:
        return union_all(
            constraints.select_constraint_keys(
                dfs[t], t, t in self.constrained, *extra_cols
            )
            for t in dfs
        )

    def _write(
        self,
        batch: Batch,
        messages: FramesByTopic,
        verdicts: DataFrame,
        scratch: ScratchSpace,
    ) -> None:
        malformed_outcome = (
            Outcome.STOPPED if self.on_error == STOP else Outcome.MALFORMED
        )

        def write_topic(topic: Topic) -> None:
            df = ledger.with_verdicts(
                messages[topic],
                verdicts.filter(col("topic") == topic.name),
                malformed_outcome,
            )
            ledger.write_messages_by_verdict(
                batch, topic, df.withColumn("is_final", lit(not self.reorder)), scratch
            )

        run_concurrently(self.spark, write_topic, messages)


def _get_arrival_ranges(pending: FramesByTopic) -> dict[Topic, _ArrivalRange]:
    """Return the arrival number range of each topic that has messages."""
    topics_by_name = {topic.name: topic for topic in pending}
    messages = union_all(
        df.select("topic", "arrival_no", "reason") for df in pending.values()
    )
    ranges_df = messages.groupBy("topic").agg(
        F.min("arrival_no"),
        F.max("arrival_no"),
        expr("min(arrival_no) FILTER (WHERE reason IS NOT NULL)"),
    )
    return {
        topics_by_name[name]: _ArrivalRange(*bounds)
        for name, *bounds in sorted(ranges_df.collect())
    }


def _min_arrival_no(ranges: Mapping[Topic, _ArrivalRange]) -> int:
    return min(bounds.first for bounds in ranges.values())
