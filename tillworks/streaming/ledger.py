"""Track message outcomes in a store. Every consumed message is either in a table's change log or in quarantine."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, struct, when

from tillworks.operators.frames import union_all
from tillworks.schema import MESSAGE_SCHEMA, Outcome
from tillworks.session import run_concurrently
from tillworks.sources.scratch import ScratchSpace
from tillworks.sources.store import Batch, Version, quarantine_part, table_part
from tillworks.streaming.topics import Topic

APPLIED_OUTCOMES = (Outcome.INSERTED, Outcome.UPDATED)


def get_topic_parts(topics: Collection[Topic]) -> list[str]:
    """Return the names of the store's table and quarantine parts for the given topics."""
    return [
        part
        for topic in topics
        for part in (table_part(topic.table.name), quarantine_part(topic.name))
    ]


def read_outcomes(version: Version, topics: Collection[Topic]) -> DataFrame:
    """Return the ``arrival_no``, ``topic`` and ``outcome`` of every consumed message."""
    outcome_dfs = []
    for topic in topics:
        applied_df = version.changes(topic.table.name).filter("arrival_no IS NOT NULL")
        outcome_dfs.append(
            applied_df.selectExpr("arrival_no", f"'{topic.name}' AS topic", "outcome")
        )
        outcome_dfs.append(
            version.quarantine(topic.name).select("arrival_no", "topic", "outcome")
        )
    return union_all(outcome_dfs)


def quarantine(version: Version, topics: Collection[Topic]) -> DataFrame:
    """Return the quarantined messages of the given topics."""
    return union_all(version.quarantine(topic.name) for topic in topics)


def get_failures(version: Version, topics: Collection[Topic]) -> list[Row]:
    """Return the failing message and error for each stopped topic, excluding messages that were later skipped."""
    stopped_df = quarantine(version, topics).filter(col("outcome") == Outcome.STOPPED)
    return stopped_df.select("topic", "arrival_no", "field_name", "reason").collect()


def verdict(field_name: Column, reason: Column) -> Column:
    """Build a verdict struct from a message's ``outcome``, failing field and error reason."""
    return struct(
        "outcome",
        field_name.cast("string").alias("field_name"),
        reason.cast("string").alias("reason"),
    )


def read_messages_with_prior_verdicts(version: Version, topic: Topic) -> DataFrame:
    """Read a topic's well-formed messages, with raw and decoded fields and the prior verdict in ``former``."""
    applied_df = (
        version.changes(topic.table.name)
        .filter("is_final IS NOT TRUE")
        .withColumn("topic", lit(topic.name))
    )
    quarantined_df = version.quarantine(topic.name, topic.table)
    well_formed_df = quarantined_df.filter(
        ~col("outcome").isin(Outcome.MALFORMED, Outcome.STOPPED)
    )
    prior_verdict = verdict(col("field_name"), col("reason")).alias("former")
    null_error_columns = (
        lit(None).cast("string").alias(name) for name in ("field_name", "reason")
    )
    combined_df = well_formed_df.unionByName(applied_df, allowMissingColumns=True)
    return combined_df.select(
        *MESSAGE_SCHEMA.names, *topic.columns, *null_error_columns, prior_verdict
    )


def find_changed_verdicts(
    reprocessed_df: DataFrame, verdicts_df: DataFrame
) -> DataFrame:
    """Return the ``topic`` and ``arrival_no`` of messages whose new verdict differs from ``former``."""
    joined_df = reprocessed_df.join(verdicts_df, ["topic", "arrival_no"], "left")
    is_unchanged = coalesce(
        col("verdict") == col("former"), col("former.outcome") == Outcome.INSERTED
    )
    return joined_df.filter(~is_unchanged).select("topic", "arrival_no")


def with_verdicts(
    df: DataFrame,
    verdicts_df: DataFrame,
    malformed_outcome: Outcome = Outcome.MALFORMED,
) -> DataFrame:
    """Join verdicts onto decoded messages. Well-formed messages without a verdict default to ``INSERTED``."""
    assigned_df = verdicts_df.selectExpr("arrival_no", "verdict AS given")
    default_outcome = when(isnull("reason"), Outcome.INSERTED).otherwise(
        malformed_outcome
    )
    error_columns = {
        name: coalesce(f"given.{name}", name) for name in ("field_name", "reason")
    }
    joined_df = df.join(assigned_df, "arrival_no", "left")
    return joined_df.withColumns(
        {"outcome": coalesce("given.outcome", default_outcome), **error_columns}
    ).drop("given")


def write_messages_by_verdict(
    batch: Batch, topic: Topic, df: DataFrame, scratch: ScratchSpace
) -> None:
    """Route messages to the change log or quarantine, skipping those whose verdict still matches ``former``."""
    writes = []
    if "former" in df.columns:
        df = scratch.keep(
            df.filter(
                ~verdict(col("field_name"), col("reason")).eqNullSafe(col("former"))
            )
        )
        was_applied = col("former.outcome").isin(*APPLIED_OUTCOMES)
        has_retractions, has_releases = df.agg(
            bool_or(was_applied), bool_or(~was_applied)
        ).first()
        if has_retractions:
            retracted_df = df.filter(was_applied).withColumn(
                "outcome", col("former.outcome")
            )
            writes.append(partial(batch.withdraw_changes, topic.table, retracted_df))
        if has_releases:
            writes.append(partial(batch.release, topic.name, df.filter(~was_applied)))

    is_applied = col("outcome").isin(*APPLIED_OUTCOMES)
    table_schema = None if topic.holds_secret else topic.table
    writes.append(partial(batch.write_changes, topic.table, df.filter(is_applied)))
    writes.append(
        partial(
            batch.write_quarantine, topic.name, df.filter(~is_applied), table_schema
        )
    )
    run_concurrently(batch.store.spark, operator.call, writes)
