"""Check key constraints for a whole batch, with the same results as row-by-row inserts into a database.

An order references six keys: its primary key, secondary key, account, cart and two addresses. Six joins would
shuffle the batch six times, each on a potentially skewed key, and this would be repeated for all nine topics.
Instead, each key reference is exploded into a row, and a few shared joins check all topics using only their keys.

Both ``judge_*`` functions return only the messages that are *not* inserted: ``arrival_no``, ``topic`` and ``verdict``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillworks.operators.admission import violations
from tillworks.operators.frames import union_all
from tillworks.operators.joins import skew_join
from tillworks.schema import Outcome, Table
from tillworks.sources import keys
from tillworks.sources.scratch import ScratchSpace
from tillworks.sources.store import Version
from tillworks.streaming.topics import Topic

# A key reference's rank is its precedence: primary key, then secondary key, then foreign keys.
ID_RANK = 0
SECOND_KEY_RANK = 1
IS_CLAIM = "rank < 2"


def select_constraint_keys(
    df: DataFrame, topic: Topic, is_constrained: bool, *extra_cols: str
) -> DataFrame:
    """Select ``arrival_no``, ``topic`` and the enforced ``keys``, in rank order, from well-formed messages."""
    table = topic.table
    key_exprs = [
        keys.primary_key_sql(table),
        keys.second_key(table),
        *keys.foreign_keys_sql(table).values(),
    ]
    array_expr = (
        f"array({', '.join(key_exprs if is_constrained else key_exprs[:1])}) AS keys"
    )
    return df.selectExpr("arrival_no", "topic", array_expr, *extra_cols)


def explode_key_references(messages: DataFrame) -> DataFrame:
    """Explode ``keys`` from :func:`select_constraint_keys` into one ``rank`` and ``key`` row per non-null key."""
    return (
        messages.selectExpr("*", "posexplode(keys) AS (rank, key)")
        .drop("keys")
        .filter("key IS NOT NULL")
    )


def extract_key_references(
    df: DataFrame, topic: Topic, is_constrained: bool, *extra_cols: str
) -> DataFrame:
    """Return ``arrival_no``, ``topic``, ``rank`` and ``key`` for each enforced key in well-formed messages."""
    return explode_key_references(
        select_constraint_keys(df, topic, is_constrained, *extra_cols)
    )


def find_existing_keys(
    mentions: DataFrame,
    version: Version,
    topics: Collection[Topic],
    constrained: Collection[Topic],
) -> DataFrame:
    """Return the referenced keys that exist in the tables. ``held`` is the arrival number from which each exists."""
    constrained_tables = {topic.table for topic in constrained}
    tables = dict.fromkeys(
        [
            *(topic.table for topic in topics),
            *(p for t in constrained for p in t.table.parents),
        ]
    )
    return version.keys_of(
        tables, mentions, ids_only=tables.keys() - constrained_tables
    )


def judge_ids(
    mentions: DataFrame,
    held: DataFrame,
    topics: Collection[Topic],
    scratch: ScratchSpace,
) -> DataFrame:
    """Check primary keys only: a message is inserted if it is the first with a key that does not exist yet."""
    inserted = (
        mentions.groupBy("key")
        .agg(F.min("arrival_no").alias("arrival_no"))
        .join(held, "key", "left_anti")
    )
    duplicates = mentions.join(inserted, "arrival_no", "left_anti")
    return scratch.keep(
        duplicates.select("arrival_no", "topic", _violation_for_rank(topics))
    )


def judge_all(
    mentions: DataFrame,
    held: DataFrame,
    topics: Collection[Topic],
    scratch: ScratchSpace,
    turn: str = "arrival_no",
) -> DataFrame:
    """Check all referenced keys, ordering the messages by the SQL expression ``turn``.

    A row with a ``held`` arrival number satisfies foreign keys only for messages that arrived after it.
    """
    candidates = _find_potential_conflicts(mentions, held).selectExpr(
        "*", f"{turn} AS turn"
    )
    first_errors = (
        violations(candidates, scratch)
        .groupBy("arrival_no", "topic")
        .agg(F.min("rank").alias("rank"))
    )
    return scratch.keep(
        first_errors.select("arrival_no", "topic", _violation_for_rank(topics))
    )


def _find_potential_conflicts(mentions: DataFrame, held: DataFrame) -> DataFrame:
    """Return references that may fail or affect another message, with ``is_claim``, ``is_held`` and a short ``key``.

    Most do neither: they are foreign keys to an existing row, or new unique keys that nothing else references.
    The rest are shuffled once per step of a dependency chain, so their keys are replaced with short surrogate
    keys derived from the first message that tries to insert them.
    """
    references = mentions.selectExpr(
        "key", "1 AS mention", f"if({IS_CLAIM}, arrival_no, NULL) AS claimant"
    )
    existing = held.selectExpr("key", "held", "held IS NULL AS always")
    aggs = (
        "count(mention) AS uses",
        "min(claimant) AS claimant",
        "min(held) AS since",
        "bool_or(always) AS always",
    )
    key_stats = (
        references.unionByName(existing, allowMissingColumns=True)
        .groupBy("key")
        .agg(*map(expr, aggs))
    )
    enriched = skew_join(mentions, key_stats.hint("shuffle_hash"), "key").selectExpr(
        "arrival_no",
        "topic",
        "rank",
        "uses",
        f"coalesce(claimant || if(rank = {SECOND_KEY_RANK}, '+', ''), arrival_no || '?') AS key",
        f"{IS_CLAIM} AS is_claim",
        f"(if({IS_CLAIM}, always IS NOT NULL, always OR since < arrival_no)) IS TRUE AS is_held",
    )
    return enriched.filter("if(is_claim, is_held OR uses > 1, NOT is_held)").drop(
        "uses"
    )


def _violation_for_rank(topics: Collection[Topic]) -> Column:
    """Build the ``verdict`` column from a message's ``topic`` and the ``rank`` of the violated constraint."""
    to_sql = "named_struct('outcome', '{}', 'field_name', '{}', 'reason', '{}')".format
    by_rank = {
        topic.name: ", ".join(
            to_sql(*failure) for failure in _list_violation_outcomes(topic.table)
        )
        for topic in topics
    }
    by_topic = ", ".join(
        f"'{name}', array({verdicts})" for name, verdicts in by_rank.items()
    )
    return expr(f"map({by_topic})[topic][rank] AS verdict")


def _list_violation_outcomes(table: Table) -> list[tuple[str, str, str]]:
    return [
        (Outcome.UPDATED if table.mutable else Outcome.IGNORED, table.key, "known_id"),
        (Outcome.KEY_CLASH, ",".join(table.second_key), Outcome.KEY_CLASH),
        *(
            (Outcome.MISSING_PARENT, name, Outcome.MISSING_PARENT)
            for name in keys.foreign_keys_sql(table)
        ),
    ]
