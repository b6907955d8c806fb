"""Product KPIs: sales, stock, reviews and conversion.

Views and line items are always pre-aggregated to one row per product, so best sellers do not cause
join skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last

from tillworks.functions.arithmetic import percent, ratio
from tillworks.functions.labels import rating_count, rating_sum
from tillworks.operators.ordering import with_row_number

LOW_STOCK_THRESHOLD = 10


def top_selling_products(
    order_items: DataFrame, products: DataFrame, n: int | None = None
) -> DataFrame:
    """Rank sold products by units and add their catalog data. If ``n`` is given, return the top ``n`` in order."""
    units_sold = order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("total_sales")
    )
    product_sales = units_sold.join(products, "product_id", "left_semi")
    sort_order = [desc_nulls_last("total_sales"), "product_id"]
    if n is not None:
        product_sales = product_sales.orderBy(*sort_order).limit(n)
    # Join the catalog after ranking to keep its large text columns out of the sort.
    ranked = with_row_number(product_sales, "sales_rank", sort_order).join(
        products.drop("ratings"), "product_id"
    )
    return ranked if n is None else ranked.orderBy("sales_rank")


def low_stock_products(
    products: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return products, active or not, whose stock quantity is non-null and below ``threshold``."""
    return products.filter(col("stock_quantity") < threshold).drop("ratings")


def customer_reviews(products: DataFrame) -> DataFrame:
    """Compute the sum, count and average of each product's ratings."""
    totals = products.select(
        "product_id",
        rating_sum().alias("total_ratings"),
        rating_count().alias("num_ratings"),
    )
    return totals.withColumn("average_rating", ratio("total_ratings", "num_ratings"))


def product_conversion_rate(
    views: DataFrame, order_items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Compute order lines as a percentage of views per product. For ``how``, see :func:`conversion_funnel`."""
    counts = _count_funnel_stages({"views": views, "orders": order_items}, how)
    return counts.withColumn("conversion_rate", percent("orders", "views"))


def conversion_funnel(
    views: DataFrame, cart_items: DataFrame, order_items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Count views, cart additions and purchases per product, with the conversion rates between stages.

    ``how`` is the join type: ``"inner"`` keeps products present in every stage, ``"left"`` all viewed products,
    and ``"full"`` products present in any stage. Missing stage counts are filled with 0.
    """
    stages = {"views": views, "cart_adds": cart_items, "purchases": order_items}
    return with_funnel_rates(_count_funnel_stages(stages, how))


def with_funnel_rates(counts: DataFrame) -> DataFrame:
    """Add cart and purchase conversion percentages from the ``views``, ``cart_adds`` and ``purchases`` columns."""
    return counts.withColumns(
        {
            "cart_conversion": percent("cart_adds", "views"),
            "purchase_conversion": percent("purchases", "cart_adds"),
        }
    )


def count_rows_per_product(df: DataFrame, count_col: str) -> DataFrame:
    """Count rows per non-null ``product_id`` into a column named ``count_col``."""
    return (
        df.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(count("*").alias(count_col))
    )


def _count_funnel_stages(stages: Mapping[str, DataFrame], how: str) -> DataFrame:
    counts = (count_rows_per_product(df, name) for name, df in stages.items())
    return reduce(
        lambda left, right: left.join(right, "product_id", how), counts
    ).fillna(0, list(stages))
