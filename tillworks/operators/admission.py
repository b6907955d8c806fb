"""Unique and foreign key constraint checks with row-by-row insert semantics.

A candidate row *claims* its unique keys and *references* its parents' keys. It is accepted if no earlier accepted
row has a key it claims and every key it references exists. A rejected row causes no conflicts and cannot be a parent,
so deduplicating by ID and then by key would be incorrect: each decision can depend on a chain of earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number

from tillworks.operators.components import connected_components
from tillworks.operators.frames import union_all
from tillworks.operators.joins import hint_hash_join, skew_join
from tillworks.sources.scratch import ScratchSpace

# Typical workloads resolve within this many passes; only long conflict chains need more.
PARALLEL_PASSES = 10
# After that, this many of the earliest pending rows per chain are resolved sequentially before each parallel pass.
SEQUENTIAL_ROWS = 200_000


def violations(mentions: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the ``mentions`` that violate a constraint at insert time: duplicate unique keys and missing parent keys.

    Each mention is one use of a key by a candidate row. It holds the row's insert order (``turn``), the ``key``,
    ``is_claim`` (true for a unique key, false for a foreign key) and ``is_held`` (the key is already in the tables).

    Each pass resolves, in parallel, every row whose keys are not claimed by an earlier pending row, and leaves the
    rest to the next pass. That advances a conflict chain by only one row, so later passes also process each chain
    sequentially. Chains that share no key are processed in parallel.
    """
    state = scratch.keep(
        mentions.withColumns(
            {"accepted": lit(None).cast("boolean"), "settled": lit(False)}
        )
    )
    pass_results, chains = [], None
    for pass_no in count(1):
        pass_results.append(state := scratch.keep(_resolve_earliest(state)))
        if state.filter("NOT settled").isEmpty():
            return (
                union_all(pass_results)
                .filter("settled AND is_held = is_claim")
                .select(*mentions.columns)
            )
        if pass_no >= PARALLEL_PASSES:
            conflicts = state.filter("accepted IS NOT FALSE AND NOT is_held")
            chains = (
                _find_conflict_chains(conflicts, scratch) if chains is None else chains
            )
            with_decisions = state.join(
                scratch.keep(_decide_in_sequence(conflicts, chains)), "turn", "left"
            )
            state = with_decisions.withColumn(
                "accepted", coalesce("accepted", "decision")
            ).select(*state.columns)


def _resolve_earliest(state: DataFrame) -> DataFrame:
    """Run one parallel pass, returning the previously unresolved mentions updated from the decisions so far."""
    claims_by_key = state.filter("is_claim AND accepted IS NOT FALSE").groupBy("key")
    first_claims = claims_by_key.agg(
        F.min("turn").alias("claimed"),
        expr("min(turn) FILTER (WHERE accepted) AS taken"),
    )
    pending = skew_join(
        state.filter("NOT settled"), hint_hash_join(first_claims), "key", "left"
    )
    pending = pending.withColumn("is_held", expr("(is_held OR taken < turn) IS TRUE"))

    is_key_resolved = "(is_held OR (claimed < turn) IS NOT TRUE)"
    resolved = f"bool_and({is_key_resolved}) OVER (PARTITION BY turn)"
    rejected = (
        f"bool_or({is_key_resolved} AND is_held = is_claim) OVER (PARTITION BY turn)"
    )
    accepted = (
        f"CASE WHEN {rejected} THEN false WHEN {resolved} THEN true ELSE accepted END"
    )
    return pending.withColumns(
        {"accepted": expr(accepted), "settled": expr(resolved)}
    ).select(*state.columns)


def _find_conflict_chains(mentions: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label rows connected by shared keys with their earliest ``turn`` as ``chain``, omitting the earliest row."""
    edges = skew_join(
        mentions, mentions.groupBy("key").agg(F.min("turn").alias("root")), "key"
    )
    edges_to_earlier = edges.selectExpr("turn AS node", "root").filter("node > root")
    return connected_components(edges_to_earlier, scratch).toDF("turn", "chain")


def _decide_in_sequence(mentions: DataFrame, chains: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need to import this package.
    def check_constraints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        inserted_keys = set()
        for batch in batches:
            decisions = []
            for step, unique_keys, foreign_keys in zip(
                *(batch[name].to_pylist() for name in ("step", "claims", "needs"))
            ):
                if step == 1:
                    inserted_keys.clear()
                decisions.append(
                    inserted_keys.isdisjoint(unique_keys)
                    and inserted_keys.issuperset(foreign_keys)
                )
                if decisions[-1]:
                    inserted_keys.update(unique_keys)
            yield batch.select(["turn"]).append_column(
                "decision", pa.array(decisions, pa.bool_())
            )

    candidates = mentions.groupBy("turn").agg(
        expr("collect_list(key) FILTER (WHERE is_claim) AS claims"),
        expr("collect_list(key) FILTER (WHERE NOT is_claim) AS needs"),
    )
    with_chains = candidates.join(chains, "turn", "left").withColumn(
        "chain", coalesce("chain", "turn")
    )
    ranked = with_chains.withColumn(
        "step", row_number().over(Window.partitionBy("chain").orderBy("turn"))
    )
    earliest = ranked.filter(col("step") <= SEQUENTIAL_ROWS).sortWithinPartitions(
        "chain", "turn"
    )
    return earliest.mapInArrow(
        check_constraints,
        earliest.selectExpr("turn", "boolean(NULL) AS decision").schema,
    )
