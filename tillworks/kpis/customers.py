"""Customer KPIs: cart abandonment and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillworks.functions.arithmetic import percent
from tillworks.functions.labels import has_status


def abandoned_cart_rate(
    carts: DataFrame, cart_items: DataFrame | None = None
) -> DataFrame:
    """Return one row with the percentage of carts abandoned and, if ``cart_items`` is given, of items abandoned."""
    is_abandoned = has_status("abandoned")
    rates = carts.agg(
        percent(count_if(is_abandoned), count("*")).alias("abandoned_cart_rate")
    )
    if cart_items is None:
        return rates

    abandoned = carts.filter(is_abandoned).select(
        "cart_id", lit(True).alias("abandoned")
    )
    item_counts = (
        cart_items.groupBy("cart_id")
        .agg(count("*").alias("items"))
        .join(abandoned, "cart_id", "left")
    )
    abandoned_items = F.sum(when(col("abandoned"), col("items")).otherwise(0))
    item_rate = item_counts.agg(percent(abandoned_items, F.sum("items")))
    return rates.withColumn("abandoned_item_rate", item_rate.scalar())


def churn_rate(orders: DataFrame) -> DataFrame:
    """Return one row with one-time buyers as a percentage of orders and as a percentage of customers.

    The monthly report uses the order-based rate. All orders with a null ``user_id`` count as one customer.
    """
    order_counts = orders.groupBy("user_id").agg(count("*").alias("orders"))
    one_time_buyers = count_if(col("orders") == 1)
    return order_counts.agg(
        percent(one_time_buyers, F.sum("orders")).alias("churn_rate"),
        percent(one_time_buyers, count("*")).alias("customer_churn_rate"),
    )
