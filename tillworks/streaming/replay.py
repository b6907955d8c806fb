"""Recover events that arrived before their parent rows. Stop the consumers before running a replay.

A consumer rejects a child row whose parent has not arrived yet. A replay reprocesses these messages once the
parents exist. Topics are processed in dependency order, so a single pass is enough. Rows inserted by a replay
are final: late messages never cause them to be re-evaluated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from tillworks.operators.frames import union_all
from tillworks.operators.joins import skew_join
from tillworks.schema import Outcome, Table
from tillworks.session import run_concurrently
from tillworks.sources import keys
from tillworks.sources.scratch import ScratchSpace
from tillworks.sources.store import Batch, Store, Version, quarantine_part
from tillworks.streaming import codec, constraints, ledger, lookups
from tillworks.streaming.topics import EVENT_TOPICS, Topic, group_by_dependency_level


def replay_quarantine(
    store: Store, topics: Sequence[Topic] = EVENT_TOPICS
) -> DataFrame:
    """Retry messages quarantined for a missing parent, in arrival order and under the consumers' rules.

    A message whose id was already in the table is ignored, so it cannot overwrite a row with stale data. Accepted
    messages leave quarantine and the rest stay with an updated reason. The replay is idempotent. Returns the
    ``arrival_no``, ``topic``, ``row_id`` and ``outcome`` of each retry.
    """
    spark = store.spark
    batch = _begin_replay(store, topics)
    with ScratchSpace(spark) as scratch:

        def read_orphans(topic: Topic) -> DataFrame:
            is_orphan = col("former.outcome") == Outcome.MISSING_PARENT
            return scratch.keep(
                ledger.read_messages_with_prior_verdicts(batch.base, topic).filter(
                    is_orphan
                )
            )

        orphans = run_concurrently(spark, read_orphans, topics)
        verdicts_df = scratch.keep(_retry_orphans(orphans, batch.base, scratch))

        def write_outcomes(topic: Topic) -> DataFrame:
            retried_df = ledger.with_verdicts(orphans[topic], verdicts_df)
            ledger.write_messages_by_verdict(
                batch,
                topic,
                retried_df.withColumn("is_final", col("outcome") == Outcome.INSERTED),
                scratch,
            )
            return retried_df.selectExpr(
                "arrival_no", "topic", f"{topic.key} AS row_id", "outcome"
            )

        return _commit_replay(
            batch,
            "retries",
            union_all(run_concurrently(spark, write_outcomes, topics).values()),
        )


def replay(
    store: Store, log_df: DataFrame, topics: Sequence[Topic] = EVENT_TOPICS
) -> DataFrame:
    """Replay the earliest well-formed message for each id missing from its table, regardless of parent arrival order.

    Wave 1 inserts rows whose parents all exist in the tables, and each later wave inserts rows whose parents were
    inserted earlier. Secondary keys are not checked. Inserted rows leave quarantine; the rest are quarantined with
    their unmatched foreign key. Returns the ``topic``, ``row_id``, ``arrival_no`` and ``wave`` of each
    candidate, with a null wave if it can never be inserted.
    """
    spark = store.spark
    batch = _begin_replay(store, topics)
    with ScratchSpace(spark) as scratch:
        earliest = run_concurrently(
            spark,
            lambda topic: scratch.keep(codec.get_earliest_messages(log_df, topic)),
            topics,
        )
        candidates: dict[Topic, DataFrame] = {}

        def assign_waves(topic: Topic) -> DataFrame:
            return scratch.keep(
                _find_replay_candidates(
                    earliest[topic], topic.table, batch.base, candidates
                )
            )

        for level in group_by_dependency_level(topics, topics):
            candidates.update(run_concurrently(spark, assign_waves, level))
        run_concurrently(
            spark, lambda topic: _write(batch, topic, candidates[topic]), topics
        )
        wave_dfs = (
            candidates[topic].selectExpr(
                "topic", f"{topic.key} AS row_id", "arrival_no", "wave"
            )
            for topic in topics
        )
        return _commit_replay(batch, "replay_waves", union_all(wave_dfs))


def _retry_orphans(
    orphans: Mapping[Topic, DataFrame], version: Version, scratch: ScratchSpace
) -> DataFrame:
    """Recompute orphan verdicts in topic dependency order, treating every existing row as an available parent."""
    key_refs_df = union_all(
        constraints.extract_key_references(df, topic, True)
        for topic, df in orphans.items()
    )
    existing_df = constraints.find_existing_keys(
        key_refs_df, version, orphans, orphans
    ).selectExpr("key", "bigint(NULL) AS held")
    existing_df = scratch.keep(existing_df)
    topic_names = ", ".join(
        repr(topic.name)
        for level in group_by_dependency_level(orphans, orphans)
        for topic in level
    )
    order_expr = f"struct(array_position(array({topic_names}), topic), arrival_no)"
    verdicts_df = constraints.judge_all(
        key_refs_df, existing_df, orphans, scratch, order_expr
    )

    duplicates_df = skew_join(
        key_refs_df.filter(col("rank") == constraints.ID_RANK), existing_df, "key"
    ).select("arrival_no", "key")
    ignored = when(
        isnotnull("key"), col("verdict").withField("outcome", lit(Outcome.IGNORED))
    )
    return verdicts_df.join(duplicates_df, "arrival_no", "left").withColumn(
        "verdict", coalesce(ignored, "verdict")
    )


def _begin_replay(store: Store, topics: Sequence[Topic]) -> Batch:
    for table in {
        table for topic in topics for table in (topic.table, *topic.table.parents)
    }:
        store.create_table(table)
    return Batch(store)


def _commit_replay(batch: Batch, report_name: str, report_df: DataFrame) -> DataFrame:
    """Commit a replay with its report, overwriting the previous report, and return the persisted copy."""
    part = f"results/{report_name}"
    batch.replace(part)
    batch.write(part, report_df)
    written_df = batch.preview().read(part, report_df.schema).drop("batch_no")
    batch.commit(written_df.agg(F.max("arrival_no")).first()[0])
    return written_df


def _find_replay_candidates(
    df: DataFrame, table: Table, version: Version, candidates: Mapping[Topic, DataFrame]
) -> DataFrame:
    """Return rows with a new id, each with its ``wave`` or the ``field_name`` of its first unmatched foreign key."""
    key_exprs = {"id": keys.primary_key_sql(table), **keys.foreign_keys_sql(table)}
    keys_df = lookups.explode_lookup_keys(df, key_exprs)
    lookup_dfs = [
        version.keys(source, keys_df, ids_only=True).withColumn("held", lit(0))
        for source in {table, *table.parents}
    ]
    lookup_dfs += [
        keys.explode_keys(
            parent_df.filter("wave IS NOT NULL"),
            [keys.primary_key_sql(topic.table)],
            "wave AS held",
        )
        for topic, parent_df in candidates.items()
        if topic.table in table.parents
    ]
    new_df = lookups.with_lookup_results(df, key_exprs, lookup_dfs).filter("NOT has_id")
    return new_df.withColumn(
        "field_name", expr(lookups.first_missing_parent_sql(table))
    ).selectExpr(
        *df.columns,
        "field_name",
        "if(field_name IS NULL, coalesce(last_held, 0) + 1, NULL) AS wave",
    )


def _write(batch: Batch, topic: Topic, candidates_df: DataFrame) -> None:
    accepted_columns = {"outcome": lit(Outcome.INSERTED), "is_final": lit(True)}
    rejected_columns = dict.fromkeys(("outcome", "reason"), lit(Outcome.MISSING_PARENT))
    if batch.base.folders(quarantine_part(topic.name)):
        batch.release(topic.name, candidates_df)
    batch.write_changes(
        topic.table,
        candidates_df.filter("wave IS NOT NULL").withColumns(accepted_columns),
    )
    batch.write_quarantine(
        topic.name,
        candidates_df.filter("wave IS NULL").withColumns(rejected_columns),
        topic.table,
    )
