"""Row numbers and running aggregates that scale to arbitrarily large groups.

A window function sends each group to a single task, or all rows if the window is unpartitioned. These operators
range-partition by the grouping and ordering columns instead, so a large group spans many partitions. Each
partition is counted or aggregated locally, then offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillworks.sources.scratch import checkpoint

# Mask for the lower 33 bits of ``monotonically_increasing_id``, which hold the row index within a partition.
_POSITION_BITS = 2**33 - 1


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must break all ties; null keys form their own group."""
    if group_by:
        return with_running_total(df, name, lit(1), order_by, group_by)

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = _materialize_range_partitions(
        sorted_df.withColumn(
            name, monotonically_increasing_id().bitwiseAND(_POSITION_BITS)
        )
    )
    row_counts = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), "_slice"
    )
    return partitioned_df.withColumn(name, partition_offset + col(name)).drop("_slice")


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column | str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
) -> DataFrame:
    """Add the running sum of ``value`` per group, including the current row. Nulls count as zero."""

    def add_offset(local_col: str, offset_col: str) -> Column:
        return zeroifnull(local_col) + zeroifnull(offset_col)

    return _with_running_aggregate(
        F.sum, add_offset, df, name, value, order_by, group_by
    )


def with_running_max(
    df: DataFrame,
    name: str,
    value: Column | str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
) -> DataFrame:
    """Add the running maximum of ``value`` per group, including the current row. Nulls are ignored."""
    return _with_running_aggregate(F.max, greatest, df, name, value, order_by, group_by)


def with_running_min(
    df: DataFrame,
    name: str,
    value: Column | str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
) -> DataFrame:
    """Add the running minimum of ``value`` per group, including the current row. Nulls are ignored."""
    return _with_running_aggregate(F.min, least, df, name, value, order_by, group_by)


def _with_running_aggregate(
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[str, str], Column],
    df: DataFrame,
    name: str,
    value: Column | str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
) -> DataFrame:
    # Wrap the grouping columns in a struct to make the join null-safe.
    partitioned_df = _materialize_range_partitions(
        df.repartitionByRange(*group_by, *order_by)
    ).withColumn("_group", struct(*group_by))
    partition_keys = ["_group", "_slice"]

    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = partitioned_df.groupBy(*partition_keys).agg(
        aggregate(value).alias("_total")
    )
    offsets_df = totals_df.select(
        *partition_keys, aggregate("_total").over(offset_window).alias("_shift")
    )

    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_agg_df = partitioned_df.withColumn(name, aggregate(value).over(local_window))
    return local_agg_df.join(offsets_df, partition_keys).select(
        *df.columns, combine(name, "_shift").alias(name)
    )


def _materialize_range_partitions(df: DataFrame) -> DataFrame:
    """Tag rows with their partition ID and checkpoint them, since range bounds are resampled on each evaluation."""
    return checkpoint(df.withColumn("_slice", spark_partition_id()))
