"""Deterministic pagination over a table or the cross join of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    raise_error,
    row_number,
)

from tillworks.operators.ordering import with_row_number

# Maximum number of rows to fetch with a top-k, which avoids a shuffle. Larger requests use a distributed sort.
TOP_K_ROWS = 10_000


def paginate(df: DataFrame, key: str, page_size: int) -> DataFrame:
    """Paginate all rows ordered by a unique key, adding 1-based ``page_no`` and ``row_in_page`` columns."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    return with_row_number(df, "_row", [key]).select(
        *df.columns,
        expr(f"(_row - 1) div {page_size:d} + 1").alias("page_no"),
        expr(f"int((_row - 1) % {page_size:d} + 1)").alias("row_in_page"),
    )


def pair_page(
    left_df: DataFrame,
    left_key: str,
    right_df: DataFrame,
    right_key: str,
    limit: int,
    offset: int = 0,
) -> DataFrame:
    """Return one page of the cross join of two DataFrames, ordered by their unique keys.

    The cross join is never computed. With ``n`` right rows, pair ``i`` consists of left row ``i div n`` and
    right row ``i mod n``, so a page takes two positional lookups at any offset. Adds a 1-based ``pair_no``
    and ``total_pairs``, which is a decimal because the count may overflow 64 bits.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    spark = left_df.sparkSession
    count_subqueries = (df.select(count("*")).scalar() for df in (left_df, right_df))
    left_count, right_count = (
        spark.range(1, numPartitions=1).select(*count_subqueries).first()
    )
    pair_count = left_count * right_count
    end = min(offset + limit, pair_count)
    stride = max(right_count, 1)

    positions_df = spark.range(min(offset, end), end).selectExpr(
        "id + 1 AS pair_no",
        f"id div {stride} + 1 AS _left_row",
        f"id % {stride} + 1 AS _right_row",
    )
    total_pairs = lit(str(pair_count)).cast("decimal(38,0)")
    return (
        positions_df.join(
            _take_first_rows(left_df, left_key, "_left_row", end // stride + 1),
            "_left_row",
        )
        .join(
            _take_first_rows(right_df, right_key, "_right_row", min(end, stride)),
            "_right_row",
        )
        .select(
            "pair_no",
            *left_df.columns,
            *right_df.columns,
            total_pairs.alias("total_pairs"),
        )
    )


def with_bigint_total(page_df: DataFrame) -> DataFrame:
    """Cast ``total_pairs`` in a :func:`pair_page` result to bigint for callers that need it. Fails on overflow."""
    total = col("total_pairs")
    overflow = raise_error(
        format_string(
            "%s pairs do not fit a bigint; use pair_page", total.cast("string")
        )
    )
    return page_df.withColumn(
        "total_pairs", coalesce(total.try_cast("bigint"), overflow)
    )


def _take_first_rows(df: DataFrame, key: str, name: str, min_rows: int) -> DataFrame:
    """Return at least the first ``min_rows`` rows in key order, with a 1-based row number."""
    if min_rows > TOP_K_ROWS:
        return with_row_number(df, name, [key])
    return (
        df.orderBy(key)
        .limit(min_rows)
        .withColumn(name, row_number().over(Window.orderBy(key)))
    )
