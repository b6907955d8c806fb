"""DataFrame helpers shared by several operators: materialisation and skew-resistant prefix sums."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from tillworks.operators.joins import get_shuffle_partitions
from tillworks.sources.scratch import ScratchSpace

# Ranges are hash-partitioned, so each partition needs several of them to balance the load.
RANGES_PER_PARTITION = 8
# Number of leading hash bits used to salt the rows of a hot key.
_TIEBREAK_BITS = 12


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the cluster's shared scratch directory and return a scan of the result."""
    return ScratchSpace(df.sparkSession).keep(df)


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct to avoid name collisions with working columns, and add ``columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Reverse :func:`pack_rows` and append ``extra_columns``, which replace any columns of the same name."""
    row_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in row_columns), *extra_columns
    )


def assign_range_bucket(df: DataFrame, key: str) -> Column:
    """Bucket an integer column into ranges with roughly equal row counts, numbered in order with nulls last.

    The bounds are embedded in the query plan, so they are the same for every consumer and every task retry.
    """
    return _find_range_bucket(_compute_range_bounds(df, key), key)


def assign_salted_range_bucket(
    df: DataFrame, key: str, tiebreak_hash: Column
) -> Column:
    """Like :func:`assign_range_bucket`, but order by ``key`` and then a 64-bit hash that salts nulls and hot keys."""
    quantiles = _compute_range_bounds(df, key)
    hot_keys = sorted(
        {value for value, next_value in pairwise(quantiles) if value == next_value}
    )
    needs_salt = col(key).isNull() | col(key).isin(hot_keys)
    # A hot key is the lower bound of its range, so the rest of the range sorts after all of its salted buckets.
    salt = when(needs_salt, shiftright(tiebreak_hash, 64 - _TIEBREAK_BITS)).otherwise(
        1 << _TIEBREAK_BITS
    )
    return struct(
        _find_range_bucket(quantiles, key).alias("range"), salt.alias("piece")
    )


def with_prefix_sum(
    df: DataFrame,
    name: str,
    amount: Column,
    bucket: Column,
    order_by: Sequence[Column | str],
    group: str | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each ``group``, ordered by ``bucket`` and then ``order_by``.

    Running sums are computed per bucket rather than over a whole group, then offset by the totals of the preceding
    buckets. The DataFrame is scanned twice, the second time with unused columns pruned.
    """
    group_key = col(group) if group else lit(0)
    bucketed = df.withColumn(
        "_piece", struct(group_key.alias("group"), bucket.alias("section"))
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)

    bucket_totals = bucketed.groupBy("_piece").agg(F.sum(amount).alias("_total"))
    preceding_buckets = preceding_rows.partitionBy("_piece.group").orderBy(
        "_piece.section"
    )
    bucket_offsets = bucket_totals.select(
        "_piece", F.sum("_total").over(preceding_buckets).alias("_shift")
    )

    local_sums = bucketed.withColumn(
        "_within",
        F.sum(amount).over(preceding_rows.partitionBy("_piece").orderBy(*order_by)),
    )
    prefix_sum = zeroifnull("_shift") + zeroifnull("_within")
    return local_sums.join(bucket_offsets, "_piece").select(
        *df.columns, prefix_sum.alias(name)
    )


def _compute_range_bounds(df: DataFrame, key: str) -> list[int]:
    n_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    probabilities = expr(
        f"array({', '.join(f'{i / n_ranges}D' for i in range(n_ranges))})"
    )
    return df.agg(percentile_approx(key, probabilities, 10 * n_ranges)).first()[0] or [
        0
    ]


def _find_range_bucket(quantiles: list[int], key: str) -> Column:
    bounds = sorted(set(quantiles))
    bounds_array = expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")
    strides = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) <= col(key), index + stride
        ).otherwise(index)

    return when(col(key).isNull(), len(bounds) + 1).otherwise(
        aggregate(strides, lit(0), binary_search_step)
    )
