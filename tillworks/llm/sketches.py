"""Mergeable quantile sketches stored as rows of logarithmic bucket counts (DDSketch; Masson et al., 2019).

Sketches from different tasks, groups or runs are merged by summing their bucket counts. Unlike sampling-based
sketches, they are independent of merge order, so quantile estimates are reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, ln, when

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values are clamped to one bucket. The range from this value to 2^63 needs fewer than 3,000 buckets.
MIN_INDEXABLE_VALUE = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of a non-negative column per key, ignoring nulls. Return the keys, ``bucket`` and ``count``."""
    bucket = ceil(
        ln(greatest(value_col, lit(MIN_INDEXABLE_VALUE)))
        / math.log(BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's total ``count`` and one estimate column per named quantile (between 0 and 1)."""
    window = Window.partitionBy(*keys)
    cumulative_df = sketches_df.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("bucket")),
            "total": F.sum("count").over(window),
        }
    )
    bucket_value = (
        2 * F.pow(lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_cols = (
        F.min(when(col("so_far") >= q * col("total"), bucket_value)).alias(name)
        for name, q in quantiles.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
