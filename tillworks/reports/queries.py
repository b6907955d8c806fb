"""Entry points that run the master data reports on a directory containing the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.reports import accounts, assortment
from tillworks.sources.tables import extract_demographics, read_table, read_tables


def user_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize user counts, activity and the registration date range."""
    return accounts.user_statistics(read_table(spark, sf_dir, "shop_users"))


def demographics_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the age range distribution of users who have a demographics record."""
    return accounts.demographics_distribution(
        extract_demographics(read_table(spark, sf_dir, "shop_users"))
    )


def address_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count addresses and distinct users per address type."""
    return accounts.address_distribution(read_table(spark, sf_dir, "user_addresses"))


def products_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return product count, average price and total stock per category name."""
    return assortment.products_per_category(
        *read_tables(spark, sf_dir, "product_categories", "products")
    )


def category_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each root category with its direct subcategories."""
    return assortment.category_tree(read_table(spark, sf_dir, "product_categories"))
