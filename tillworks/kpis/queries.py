"""Entry points that run the KPI queries against a directory of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.kpis import customers, products, sales
from tillworks.sources.tables import read_table, read_tables


def total_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total revenue of all order lines."""
    return sales.total_revenue(read_table(spark, sf_dir, "order_items"))


def average_order_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the average order value, computed from order lines."""
    return sales.average_order_value(
        *read_tables(spark, sf_dir, "shop_orders", "order_items")
    )


def revenue_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare revenue on or after the report's cutoff with all revenue before it."""
    return sales.revenue_growth(read_table(spark, sf_dir, "order_items"))


def refund_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the percentage of orders that were refunded."""
    return sales.refund_rate(read_table(spark, sf_dir, "shop_orders"))


def abandoned_cart_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the percentages of carts and cart items that were abandoned."""
    return customers.abandoned_cart_rate(
        *read_tables(spark, sf_dir, "carts", "cart_items")
    )


def top_selling_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all products with sales by units sold."""
    return products.top_selling_products(
        *read_tables(spark, sf_dir, "order_items", "products")
    )


def low_stock_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return products with stock below the reorder threshold."""
    return products.low_stock_products(read_table(spark, sf_dir, "products"))


def product_conversion_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order lines as a percentage of views per product."""
    return products.product_conversion_rate(
        *read_tables(spark, sf_dir, "product_views", "order_items")
    )


def sales_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue per category, excluding subcategories."""
    return sales.sales_by_category(
        *read_tables(spark, sf_dir, "order_items", "products")
    )


def customer_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rating statistics per product."""
    return products.customer_reviews(read_table(spark, sf_dir, "products"))


def payment_method_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orders per payment method."""
    return sales.payment_method_usage(read_table(spark, sf_dir, "shop_orders"))


def churn_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one-time buyers as a percentage of orders and of customers."""
    return customers.churn_rate(read_table(spark, sf_dir, "shop_orders"))


def conversion_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the view, cart and purchase funnel for products that reach all three stages."""
    return products.conversion_funnel(
        *read_tables(spark, sf_dir, "product_views", "cart_items", "order_items")
    )
