"""Entry points that run the data quality checks on a directory containing the shop's tables and message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.quality import audits, master_data, orders, traffic
from tillworks.sources.tables import TableFolder, read_table, read_tables
from tillworks.streaming.logged_tables import FolderWithLog
from tillworks.streaming.topics import TOPICS


def check_order_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders with an invalid tax, discount or shipping amount."""
    return orders.check_order_amounts(read_table(spark, sf_dir, "shop_orders"))


def check_item_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find cart and order line items with an invalid quantity, price or discount."""
    return orders.check_item_lines(
        *read_tables(spark, sf_dir, "cart_items", "order_items", "products")
    )


def check_ticket_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find tickets whose satisfaction score is out of range or inconsistent with their resolution state."""
    return orders.check_ticket_scores(read_table(spark, sf_dir, "support_tickets"))


def check_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sessions and product views with an out-of-range duration."""
    return traffic.check_durations(
        *read_tables(spark, sf_dir, "shop_sessions", "product_views")
    )


def check_device_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sessions whose operating system or browser is invalid for their device type."""
    return traffic.check_device_profiles(read_table(spark, sf_dir, "shop_sessions"))


def check_traffic_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sessions with inconsistent referral and UTM tags."""
    return traffic.check_traffic_tags(read_table(spark, sf_dir, "shop_sessions"))


def check_product_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products whose price, cost or stock is outside the expected range for their category."""
    return master_data.check_product_patterns(
        *read_tables(spark, sf_dir, "products", "product_categories")
    )


def check_sku_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products whose SKU does not match the expected format."""
    return master_data.check_sku_prefixes(
        *read_tables(spark, sf_dir, "products", "product_categories")
    )


def check_category_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find categories that are orphaned or nested more than two levels deep."""
    return master_data.check_category_tree(
        *read_tables(spark, sf_dir, "product_categories", "products")
    )


def check_user_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find users with no addresses, too many addresses, or a missing, duplicate or non-billing default."""
    return master_data.check_user_addresses(
        *read_tables(spark, sf_dir, "shop_users", "user_addresses")
    )


def check_required_and_widths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find not-null and maximum length violations in all stored tables."""
    return audits.check_required_and_widths(TableFolder(spark, sf_dir))


def check_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rows in the stored tables whose foreign key references a missing parent."""
    return audits.check_references(TableFolder(spark, sf_dir))


def check_second_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate secondary keys, including those that applying the message log unchecked would introduce."""
    return audits.check_secondary_keys(FolderWithLog(spark, sf_dir, TOPICS.values()))


def check_value_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find invalid categorical values, including in wishlists and ticket messages from the message log."""
    return audits.check_value_domains(FolderWithLog(spark, sf_dir))


def check_time_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rows with out-of-order timestamps, including wishlists from the message log."""
    return audits.check_time_order(FolderWithLog(spark, sf_dir))


def check_value_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each categorical column's drift from its expected distribution."""
    return audits.check_value_shares(TableFolder(spark, sf_dir))
