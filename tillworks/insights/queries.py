"""Entry points that run the dashboard queries against a directory of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.insights import customers, orders, products, revenue, support, traffic
from tillworks.sources.tables import read_table, read_tables
from tillworks.streaming import topics
from tillworks.streaming.logged_tables import FolderWithLog


def revenue_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the revenue trend by day, week and month."""
    return revenue.revenue_by_period(read_table(spark, sf_dir, "order_items"))


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 order value per month."""
    return revenue.order_value_quantiles(
        *read_tables(spark, sf_dir, "shop_orders", "order_items")
    )


def category_margins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's margin after discounts and cost of goods sold."""
    return revenue.category_margins(
        *read_tables(spark, sf_dir, "order_items", "products")
    )


def category_revenue_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's revenue, including all descendant categories."""
    return revenue.category_revenue_rollup(
        *read_tables(spark, sf_dir, "product_categories", "products", "order_items")
    )


def product_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row of summary metrics per product."""
    table_names = ("products", "product_views", "cart_items", "order_items")
    return products.product_scorecard(*read_tables(spark, sf_dir, *table_names))


def approx_product_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct sessions and users that viewed each product."""
    return products.product_reach(
        *read_tables(spark, sf_dir, "product_views", "shop_sessions")
    )


def bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return product pairs that are repeatedly ordered together, as cross-sell candidates."""
    return products.bought_together(read_table(spark, sf_dir, "order_items"))


def customer_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row of summary metrics per user."""
    table_names = (
        "shop_users",
        "shop_sessions",
        "carts",
        "shop_orders",
        "order_items",
        "support_tickets",
    )
    return customers.customer_summary(*read_tables(spark, sf_dir, *table_names))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly customer retention by first-order cohort."""
    return customers.cohort_retention(read_table(spark, sf_dir, "shop_orders"))


def user_preference_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count users and marketing opt-ins by language, currency and theme."""
    return customers.preference_segments(read_table(spark, sf_dir, "shop_users"))


def channel_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the session conversion funnel by traffic medium and device type."""
    table_names = (
        "shop_sessions",
        "product_views",
        "carts",
        "shop_orders",
        "order_items",
    )
    return traffic.channel_funnel(*read_tables(spark, sf_dir, *table_names))


def peak_hour_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return session traffic by month and hour of day."""
    return traffic.peak_hour_traffic(read_table(spark, sf_dir, "shop_sessions"))


def support_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ticket backlog, resolution time and satisfaction by issue type and priority."""
    return support.support_performance(read_table(spark, sf_dir, "support_tickets"))


def reconcile_order_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each order's total with its order lines, which are the only source for revenue metrics."""
    return orders.reconcile_order_totals(
        *read_tables(spark, sf_dir, "shop_orders", "order_items")
    )


def wishlist_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return wishlist conversion rate and time to purchase per product, using both stored rows and log records."""
    source_topics = (topics.WISHLISTS, topics.ORDERS, topics.ORDER_ITEMS)
    tables = FolderWithLog(spark, sf_dir, source_topics)
    return orders.wishlist_conversion(
        *(tables.table(topic.table.name) for topic in source_topics)
    )
