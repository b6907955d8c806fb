"""Summary reports on categories and their products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillworks.functions.arithmetic import ratio


def products_per_category(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Return product count, average price and total stock per category, merging categories with the same name."""
    category_totals = products.groupBy("category_id").agg(
        count("*").alias("products"),
        count("price").alias("prices"),
        F.sum("price").alias("price_sum"),
        F.sum("stock_quantity").alias("stock"),
    )
    return (
        categories.join(category_totals, "category_id", "left")
        .groupBy("name")
        .agg(
            zeroifnull(F.sum("products")).alias("product_count"),
            ratio(F.sum("price_sum"), F.sum("prices")).alias("avg_price"),
            F.sum("stock").alias("total_stock"),
        )
    )


def category_tree(categories: DataFrame) -> DataFrame:
    """Join each root category to its direct subcategories. A root with no subcategories appears once."""
    roots = categories.filter(col("parent_category_id").isNull()).select(
        col("category_id").alias("root_id"), col("name").alias("main_category")
    )
    children = categories.select(
        col("parent_category_id").alias("root_id"),
        col("category_id").alias("child_id"),
        col("name").alias("subcategory"),
        "description",
    )
    return roots.join(children, "root_id", "left")
