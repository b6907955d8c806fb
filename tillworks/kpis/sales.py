"""Sales KPIs: revenue and payments.

Revenue is unit price times quantity summed over order lines, regardless of order status or discounts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tillworks.functions.arithmetic import REVENUE_TYPE, line_revenue, percent, ratio
from tillworks.functions.labels import has_status
from tillworks.functions.times import moment

GROWTH_CUTOFF = datetime(2023, 12, 1)
REFUND_STATUS = "Refunded"


def order_values(order_items: DataFrame) -> DataFrame:
    """Sum line revenue per ``order_id`` as ``order_value``, which is null if no line has both price and quantity."""
    return order_items.groupBy("order_id").agg(
        F.sum(line_revenue()).alias("order_value")
    )


def total_revenue(order_items: DataFrame) -> DataFrame:
    """Return one row with the total revenue of all order lines."""
    return order_items.agg(F.sum(line_revenue()).alias("total_revenue"))


def average_order_value(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return one row with the average value of ``orders`` that have lines. Null values count in the denominator."""
    matched_orders = order_values(order_items).join(orders, "order_id", "left_semi")
    return matched_orders.agg(
        ratio(F.sum("order_value"), count("*")).alias("average_order_value")
    )


def revenue_growth(
    order_items: DataFrame,
    cutoff: datetime = GROWTH_CUTOFF,
    start: datetime | None = None,
) -> DataFrame:
    """Return one row with revenue on or after ``cutoff``, revenue before it, and the growth rate as a fraction.

    The previous period covers all earlier lines by default. Pass ``start`` to get periods of comparable length.
    """
    created_at = col("created_at")
    if start is not None:
        order_items = order_items.filter(created_at >= moment(start))
    period_totals = order_items.agg(
        F.sum(when(created_at >= moment(cutoff), line_revenue())).alias(
            "current_revenue"
        ),
        F.sum(when(created_at < moment(cutoff), line_revenue())).alias(
            "previous_revenue"
        ),
    )
    change = col("current_revenue") - col("previous_revenue")
    return period_totals.withColumn(
        "revenue_growth_rate", ratio(change, "previous_revenue")
    )


def refund_rate(orders: DataFrame, refund_status: str = REFUND_STATUS) -> DataFrame:
    """Return one row with the percentage of orders whose status matches ``refund_status`` (case-insensitive)."""
    return orders.agg(
        percent(count_if(has_status(refund_status)), count("*")).alias("refund_rate")
    )


def sales_by_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue per ``category_id``, pre-aggregating by product to avoid join skew from best sellers."""
    product_revenue = order_items.groupBy("product_id").agg(
        F.sum(line_revenue()).alias("revenue")
    )
    return (
        product_revenue.join(products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"))
    )


def payment_method_usage(orders: DataFrame) -> DataFrame:
    """Count orders per payment method, without normalizing the values."""
    return orders.groupBy("payment_method").agg(count("*").alias("usage_count"))
