"""Data quality checks for products, categories and addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    struct,
    substr,
    when,
)

from tillworks.functions.arithmetic import is_out_of_range
from tillworks.functions.labels import sku_prefix
from tillworks.operators.joins import skew_join
from tillworks.quality import expectations as expected
from tillworks.quality.findings import find_violations


def check_product_patterns(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Find products whose price, cost or stock is outside the expected range for their category."""
    matches = (
        when(
            col("name").contains(pattern_name),
            _pattern_to_struct(pattern_name, pattern),
        )
        for pattern_name, pattern in expected.PRODUCT_PATTERNS.items()
    )
    patterns = categories.select("category_id", coalesce(*matches).alias("pattern"))
    product_metrics = products.select(
        "product_id", "category_id", "price", "cost", "stock_quantity"
    )
    products_with_pattern = skew_join(
        product_metrics, patterns, "category_id", "left"
    ).withColumn(
        "pattern",
        coalesce(
            "pattern", _pattern_to_struct("default", expected.DEFAULT_PRODUCT_PATTERN)
        ),
    )

    price, bounds = col("price"), col("pattern")
    conditions = {
        "price": is_out_of_range(price, bounds.min_price, bounds.max_price),
        "cost": is_out_of_range(
            "cost",
            price * bounds.min_cost_ratio - expected.CENT,
            price * bounds.max_cost_ratio + expected.CENT,
        ),
        "stock": is_out_of_range("stock_quantity", bounds.min_stock, bounds.max_stock),
    }
    rules = (
        (is_violated, {"rule_name": name, "pattern_name": bounds.phrase})
        for name, is_violated in conditions.items()
    )
    return find_violations(products_with_pattern, ["product_id"], rules)


def check_sku_prefixes(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Find products whose SKU does not match ``<category initials>-<eight hex digits>``."""
    prefixes = categories.dropna(subset="name").select(
        "category_id", sku_prefix("name").alias("expected_prefix")
    )
    skus = products.select("product_id", "sku", "category_id").dropna()
    sku = col("sku")
    prefix = col("expected_prefix")
    is_valid_sku = sku.startswith(prefix) & substr(sku, length(prefix) + 1).rlike(
        rf"\A{expected.SKU_SUFFIX}\z"
    )
    return (
        skew_join(skus, prefixes, "category_id")
        .filter(~is_valid_sku)
        .drop("category_id")
    )


def check_category_tree(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Find categories whose parent is missing (``orphan``) or not a root (``too_deep``), with product counts."""
    parents = categories.select(
        col("category_id").alias("parent_category_id"),
        isnull("parent_category_id").alias("parent_is_root"),
    )
    children = categories.select("category_id", "parent_category_id").dropna()
    rule_name = when(isnull("parent_is_root"), "orphan").when(
        ~col("parent_is_root"), "too_deep"
    )
    invalid_categories = (
        skew_join(children, parents, "parent_category_id", "left")
        .select("category_id", rule_name.alias("rule_name"))
        .filter("rule_name IS NOT NULL")
    )
    product_counts = products.groupBy("category_id").agg(
        count("*").alias("product_count")
    )
    return invalid_categories.join(product_counts, "category_id", "left").fillna(
        {"product_count": 0}
    )


def check_user_addresses(users: DataFrame, addresses: DataFrame) -> DataFrame:
    """Find users who do not have one to three addresses with exactly one default, which must be a billing address."""
    address_counts = addresses.groupBy("user_id").agg(
        count("*").alias("address_count"),
        count_if("is_default").alias("default_count"),
        count_if(col("is_default") & (col("address_type") == "billing")).alias(
            "default_billing_count"
        ),
    )
    per_user = users.select("user_id").join(address_counts, "user_id", "left").fillna(0)
    return per_user.filter(
        "NOT (address_count BETWEEN 1 AND 3 AND default_count = 1 AND default_billing_count = 1)"
    )


def _pattern_to_struct(pattern_name: str, pattern: expected.ProductPattern) -> Column:
    """Convert a pattern to a struct with its name in ``phrase`` and ``min_``/``max_`` fields for each range."""
    bound_columns = (
        lit(value).alias(f"{prefix}_{name}")
        for name, bounds in pattern._asdict().items()
        for prefix, value in zip(("min", "max"), bounds)
    )
    return struct(lit(pattern_name).alias("phrase"), *bound_columns)
