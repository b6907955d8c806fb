"""Product insights: scorecards, reach and market basket analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tillworks.functions.arithmetic import line_revenue, percent, ratio, revenue_or_zero
from tillworks.functions.labels import rating_count, rating_sum
from tillworks.kpis.products import LOW_STOCK_THRESHOLD, count_rows_per_product
from tillworks.operators.cooccurrence import find_frequent_pairs
from tillworks.operators.joins import skew_join
from tillworks.operators.ordering import with_row_number
from tillworks.sources.scratch import ScratchSpace, checkpoint

# HyperLogLog sketches with 2^13 buckets have a relative error of about 1.2%. They start in list mode, so the
# sketch for a product with few views is small and nearly exact.
SKETCH_BITS = 13


def product_scorecard(
    products: DataFrame, views: DataFrame, cart_items: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return funnel counts, sales, rating, low-stock flag and category rank per product, including unsold ones."""
    sales = order_items.groupBy("product_id").agg(
        count("*").alias("purchases"),
        F.sum("quantity").alias("units_sold"),
        F.sum(line_revenue()).alias("revenue"),
    )
    catalog = products.select(
        "product_id",
        "category_id",
        ratio(rating_sum(), rating_count()).alias("average_rating"),
        coalesce(col("stock_quantity") < LOW_STOCK_THRESHOLD, lit(False)).alias(
            "low_stock"
        ),
    )
    count_cols = ["views", "cart_adds", "purchases", "units_sold"]
    scorecards = (
        catalog.join(count_rows_per_product(views, "views"), "product_id", "left")
        .join(count_rows_per_product(cart_items, "cart_adds"), "product_id", "left")
        .join(sales, "product_id", "left")
        .fillna(0, count_cols)
        .select(
            "product_id",
            "category_id",
            *count_cols,
            revenue_or_zero("revenue").alias("revenue"),
            percent("purchases", "views").alias("conversion_rate"),
            "average_rating",
            "low_stock",
        )
    )
    return with_row_number(
        scorecards, "category_rank", [desc("revenue"), "product_id"], ["category_id"]
    )


def product_reach(views: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the exact view count and approximate distinct session and user counts per product."""
    valid_views = views.select("product_id", "session_id", "view_id").filter(
        "product_id IS NOT NULL"
    )
    return (
        skew_join(
            valid_views, sessions.select("session_id", "user_id"), "session_id", "left"
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("views"),
            _approx_count_distinct("session_id").alias("approx_sessions"),
            _approx_count_distinct("user_id").alias("approx_users"),
        )
    )


def bought_together(order_items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders. A ``lift`` above 1 means more often than by chance."""
    basket_items = order_items.selectExpr(
        "order_id AS basket", "product_id AS item"
    ).dropna()
    with ScratchSpace(order_items.sparkSession) as scratch:
        deduped = scratch.keep(basket_items.distinct())
        item_counts = deduped.groupBy("item").count()
        pairs = find_frequent_pairs(deduped, scratch).toDF(
            "product_a", "product_b", "shared_orders"
        )
        for product_col, count_col in (
            ("product_a", "orders_a"),
            ("product_b", "orders_b"),
        ):
            pairs = skew_join(
                scratch.keep(pairs),
                item_counts.toDF(product_col, count_col),
                product_col,
            )

        expected_count = ratio(
            "orders_a", deduped.select(count_distinct("basket")).scalar()
        ) * col("orders_b")
        lift = ratio("shared_orders", expected_count).alias("lift")
        return checkpoint(
            pairs.select(
                "product_a", "product_b", "shared_orders", "orders_a", "orders_b", lift
            )
        )


def _approx_count_distinct(column: str) -> Column:
    # HLL sketches ignore empty strings, so hash the values first.
    return hll_sketch_estimate(
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)
    )
