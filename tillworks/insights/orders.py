"""Order insights: order total reconciliation and wishlist conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    isnull,
    when,
    zeroifnull,
)

from tillworks.functions.arithmetic import line_revenue, percent, ratio, revenue_or_zero
from tillworks.functions.times import seconds_between
from tillworks.operators.joins import skew_join
from tillworks.operators.ordering import with_running_min


def reconcile_order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Reconcile order totals with line totals by order ID, including unmatched IDs and lines with a null ID."""
    line_totals = order_items.groupBy("order_id").agg(
        count("*").alias("lines"),
        count(line_revenue()).alias("priced"),
        F.sum(line_revenue()).alias("amount"),
    )
    joined = orders.selectExpr("order_id", "total_amount", "true AS is_order").join(
        line_totals, "order_id", "full"
    )
    difference = col("total_amount") - revenue_or_zero("amount")
    reconciliation_status = (
        when(isnull("is_order"), "no_order")
        .when(isnull("lines"), "no_lines")
        .when(isnull("total_amount") | (col("priced") < col("lines")), "incomplete")
        .when(difference == 0, "match")
        .otherwise("differs")
    )
    return joined.select(
        "order_id",
        "total_amount",
        zeroifnull("lines").alias("line_count"),
        revenue_or_zero("amount").alias("line_total"),
        difference.alias("difference"),
        reconciliation_status.alias("verdict"),
    )


def wishlist_conversion(
    wishlists: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute wishlist entries, conversions by the same user and average time to first purchase per product.

    To avoid joining each entry to every later purchase, both are unioned into one timeline per user and product.
    A running minimum in descending time order then finds the next purchase for each entry.
    """
    key_cols = ["user_id", "product_id"]
    order_lines = skew_join(
        order_items.select("order_item_id", "order_id", "product_id"),
        orders,
        "order_id",
    )
    purchases = order_lines.selectExpr(
        *key_cols, "created_at AS time", "created_at AS ordered_at"
    ).dropna()
    wishlist_adds = wishlists.selectExpr(
        *key_cols, "added_timestamp AS time", "wishlist_id"
    )
    events = wishlist_adds.unionByName(purchases.distinct(), allowMissingColumns=True)
    sort_order = [desc("time"), asc_nulls_first("wishlist_id")]
    entries = with_running_min(
        events, "bought_at", "ordered_at", sort_order, key_cols
    ).filter("ordered_at IS NULL")

    converted_count = count("bought_at")
    return entries.groupBy("product_id").agg(
        count("*").alias("entry_count"),
        converted_count.alias("bought_count"),
        percent(converted_count, count("*")).alias("conversion_rate"),
        ratio(
            F.sum(seconds_between("time", "bought_at")), 3600 * converted_count
        ).alias("avg_wait_hours"),
    )
