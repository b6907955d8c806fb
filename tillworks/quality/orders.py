"""Data quality checks for orders, line items and support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, when

from tillworks.functions.arithmetic import line_revenue, is_out_of_range
from tillworks.operators.joins import skew_join
from tillworks.quality import expectations as expected
from tillworks.quality.findings import (
    find_violations,
    build_named_rules,
    row_identity_columns,
)


def check_order_amounts(orders: DataFrame) -> DataFrame:
    """Find orders with an invalid tax, discount or shipping amount, and report that amount."""
    total = col("total_amount")
    max_discount = least(
        lit(expected.MAX_ORDER_DISCOUNT), total * expected.MAX_DISCOUNT_SHARE
    )
    conditions = {
        "tax": F.abs(col("tax_amount") - total * expected.TAX_RATE) > expected.CENT,
        "discount": is_out_of_range("discount_amount", 0, max_discount),
        "shipping": is_out_of_range("shipping_amount", *expected.SHIPPING_RANGE),
    }
    rules = (
        (is_violated, {"rule_name": name, "amount": col(f"{name}_amount")})
        for name, is_violated in conditions.items()
    )
    return find_violations(orders, ["order_id"], rules)


def check_item_lines(
    cart_items: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Find cart and order line items with an out-of-range quantity or discount, or a catalog price mismatch."""
    common_cols = ("product_id", "quantity", "unit_price")
    line_items = cart_items.select(
        *row_identity_columns("cart_items"), *common_cols
    ).unionByName(
        order_items.select(
            *row_identity_columns("order_items"), *common_cols, "discount_amount"
        ),
        allowMissingColumns=True,
    )
    rules = build_named_rules(
        quantity=is_out_of_range("quantity", *expected.QUANTITY_RANGE),
        price=col("unit_price") != col("price"),
        discount=is_out_of_range(
            "discount_amount", 0, line_revenue() * expected.MAX_DISCOUNT_SHARE
        ),
    )
    items_with_price = skew_join(
        line_items, products.select("product_id", "price"), "product_id", "left"
    )
    return find_violations(items_with_price, ["table_name", "row_id"], rules)


def check_ticket_scores(tickets: DataFrame) -> DataFrame:
    """Find unresolved tickets that have a satisfaction score and resolved tickets that lack a valid one."""
    score = col("satisfaction_score")
    rule_name = (
        when(isnull("resolved_at"), when(score.isNotNull(), "score_unresolved"))
        .when(score.isNull(), "score_missing")
        .when(is_out_of_range(score, *expected.SCORE_RANGE), "score_range")
    )
    return tickets.select("ticket_id", score, rule_name.alias("rule_name")).filter(
        "rule_name IS NOT NULL"
    )
