"""Equi-joins on skewed keys.

Most queries avoid skew by aggregating before they join. :func:`skew_join` is for those that need row-level
output, such as the sessions of a very active account or the order lines of a best-selling product.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

# Sampling only determines which keys are salted. It never affects the result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

# Hot keys are split into salt buckets much smaller than a partition, because several may hash to the same partition.
_PIECES_PER_PARTITION = 8


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``rows.join(other, on, how)``, salting any hot keys in ``rows``.

    If either side is within the session's broadcast threshold, skew cannot overload a task and a plain join is
    used. Otherwise an extra pass over ``rows`` detects hot keys. Their rows are salted across many partitions,
    and only the matching rows of ``other`` are replicated for each salt. The salt is a hash of the ``spread_by``
    columns, or of all columns by default, so the rows should include a unique ID.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"the join type {how!r} would keep the copies of unmatched partners"
        )
    keys = _listed(on)
    if (
        fits_broadcast(other)
        or fits_broadcast(rows)
        or (num_salts := compute_salt_counts(rows, keys)) is None
    ):
        return rows.join(other, keys, how)
    salted = _add_deterministic_salt(rows, "_salt", num_salts, spread_by)
    return salted.join(
        _replicate_per_salt(other, "_salt", num_salts), [*keys, "_salt"], how
    ).drop("_salt")


def many_to_many_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left :func:`skew_join` where ``other`` may also have hot keys."""
    if how not in ("inner", "left"):
        raise ValueError(
            f"the join type {how!r} needs no more than the distinct keys of the other side"
        )
    keys = _listed(on)
    other = other.dropna(subset=keys)
    if fits_broadcast(other) or (num_salts := compute_salt_counts(other, keys)) is None:
        return skew_join(rows, other, keys, how)
    salted_other = _add_deterministic_salt(other, "_piece", num_salts).withColumn(
        "_is_partner", lit(True)
    )
    joined = skew_join(
        _replicate_per_salt(rows, "_piece", num_salts),
        salted_other,
        [*keys, "_piece"],
        how,
    )
    # A hot key always has matches, so drop replicas that hit an empty salt bucket; they are not unmatched rows.
    return joined.filter(col("_is_partner") | (num_salts == 1)).drop(
        "_piece", "_is_partner"
    )


def hint_hash_join(other: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting, unless ``other`` can be broadcast. Expects one row per key."""
    return other if fits_broadcast(other) else other.hint("shuffle_hash")


def compute_salt_counts(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salt buckets per key, or ``None`` if there are no hot keys.

    A key is hot if it would fill at least half a partition; all other keys get one bucket. There can be at most
    twice as many hot keys as partitions, so the limit never drops one.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hashes = rows.select(xxhash64(*keys).alias("key_hash")).sample(
        SAMPLE_FRACTION, seed=0
    )
    counts = dict(
        hashes.rollup("key_hash")
        .count()
        .orderBy(desc("count"))
        .limit(2 * num_partitions + 1)
        .collect()
    )
    rows_per_partition = counts.pop(None, 0) / num_partitions
    map_entries = ", ".join(
        f"{key_hash}L, {math.ceil(_PIECES_PER_PARTITION * count / rows_per_partition)}"
        for key_hash, count in counts.items()
        if count >= max(rows_per_partition / 2, MIN_SAMPLED_ROWS)
    )
    if not map_entries:
        return None
    return coalesce(
        try_element_at(expr(f"map({map_entries})"), xxhash64(*keys)), lit(1)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the auto-broadcast threshold, using the same check as Spark."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _listed(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _add_deterministic_salt(
    rows: DataFrame, name: str, num_salts: Column, hash_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a hash-based salt column. Unlike a random salt, it sends each row to the same partition on task retry."""
    return rows.withColumn(name, pmod(F.hash(*(hash_cols or rows.columns)), num_salts))


def _replicate_per_salt(rows: DataFrame, name: str, num_salts: Column) -> DataFrame:
    return rows.withColumn(name, explode(sequence(lit(0), num_salts - 1)))
