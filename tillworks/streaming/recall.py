"""Find stored messages whose verdict a late batch may change, so that only those are reprocessed.

Both search functions take the ``new`` messages and the stored ``later`` messages, each with a ``keys`` array, and
return a subset of ``later``. Parquet statistics prune the scan of ``later`` to the newest files.

Keys are compared by 64-bit hash. A collision only causes unnecessary reprocessing, as constraint checks use full keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from tillworks.operators.joins import hint_hash_join, skew_join
from tillworks.schema import Outcome
from tillworks.sources.scratch import ScratchSpace
from tillworks.streaming.constraints import SECOND_KEY_RANK

# Maximum depth of the key dependency traversal. For longer chains it is cheaper to reprocess all later messages.
FOLLOWED_LINKS = 12


def displaced_rows(
    new: DataFrame, later: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return later inserts that share an id with a new message. Without constraints, only these are affected."""
    inserted_df = later.filter(col("former.outcome") == Outcome.INSERTED)
    return _fetch_matched_messages(
        later,
        scratch.keep(
            _find_dependent_messages(_hash_keys(inserted_df), _hash_keys(new))
        ),
        scratch,
    )


def dependent_messages(
    new: DataFrame, later: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return later messages that share or reference a new message's unique keys, plus their transitive dependents."""
    hashed_df = scratch.keep(_hash_keys(later))
    visited_df = hashed_df.select("arrival_no").limit(0)
    frontier_df = _hash_keys(new)
    for _ in range(FOLLOWED_LINKS):
        frontier_df = scratch.keep(
            _find_dependent_messages(hashed_df, frontier_df).join(
                visited_df, "arrival_no", "left_anti"
            )
        )
        if frontier_df.isEmpty():
            return _fetch_matched_messages(later, visited_df, scratch)
        visited_df = visited_df.union(frontier_df.select("arrival_no"))
    return scratch.keep(later)


def _hash_keys(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "arrival_no",
        "transform(keys, key -> if(key IS NULL, NULL, xxhash64(key))) AS hashes",
    )


def _find_dependent_messages(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Find messages that use a unique key after it first appears in ``earlier``, with their own unique key hashes."""
    unique_hashes = F.slice("hashes", 1, SECOND_KEY_RANK + 1)
    unique_keys_df = earlier.select(
        "arrival_no", explode(unique_hashes).alias("hash")
    ).dropna()
    first_seen_df = unique_keys_df.groupBy("hash").agg(
        F.min("arrival_no").alias("since")
    )
    key_refs_df = later.select(
        "arrival_no", unique_hashes.alias("claims"), explode("hashes").alias("hash")
    )
    matches_df = skew_join(
        key_refs_df.filter("hash IS NOT NULL"), hint_hash_join(first_seen_df), "hash"
    ).filter("arrival_no > since")
    return matches_df.selectExpr("arrival_no", "claims AS hashes").distinct()


def _fetch_matched_messages(
    later: DataFrame, matches_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    # Use an inner join, because a semi join would be pushed down into every branch of the ledger's query plan.
    return scratch.keep(
        later.join(
            hint_hash_join(matches_df.select("arrival_no").distinct()), "arrival_no"
        )
    )
