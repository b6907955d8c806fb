"""Entry points that run the models on a directory of shop tables. Each trains only on data before a cutoff."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import abandonment, churn, recommender
from tillworks.sources.tables import read_tables

CUTOFF = datetime(2023, 12, 1)


def predict_cart_abandonment(
    spark: SparkSession, sf_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the abandonment probability of each cart created at or after the cutoff."""
    tables = read_tables(spark, sf_dir, "carts", "shop_sessions", "cart_items")
    return abandonment.predict_cart_abandonment(*tables, cutoff)


def predict_customer_churn(
    spark: SparkSession, sf_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of placing no order in the 90 days starting at the cutoff."""
    return churn.predict_customer_churn(
        *read_tables(spark, sf_dir, "shop_orders", "shop_sessions"), cutoff
    )


def recommend_products(
    spark: SparkSession, sf_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the top ten unseen products for each user's recommendations page."""
    tables = read_tables(spark, sf_dir, "product_views", "shop_sessions", "products")
    return recommender.recommend_products(*tables, cutoff)
