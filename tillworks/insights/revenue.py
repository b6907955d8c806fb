"""Revenue insights: trends, order value quantiles, category margins and category rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    get,
    greatest,
    lag,
    least,
    percentile_approx,
    when,
    zeroifnull,
)

from tillworks.functions.arithmetic import (
    REVENUE_TYPE,
    line_revenue,
    percent,
    ratio,
    revenue_or_zero,
)
from tillworks.functions.times import month_start
from tillworks.kpis.sales import order_values, sales_by_category
from tillworks.operators.hierarchy import ancestry
from tillworks.sources.scratch import ScratchSpace, checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def revenue_by_period(order_items: DataFrame) -> DataFrame:
    """Compute revenue, order count and growth for every day, week and month that has order lines.

    Growth is relative to the previous calendar period, so it is null if that period has no order lines.
    """
    day = col("created_at").cast("date").alias("day")
    per_order_day = order_items.filter("created_at IS NOT NULL").groupBy(
        day, "order_id"
    )
    period_starts = expr(
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))"
    )
    period_totals = (
        per_order_day.agg(F.sum(line_revenue()).alias("revenue"))
        .select(period_starts.alias("grain", "period_start"), "order_id", "revenue")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
            count_distinct("order_id").alias("order_count"),
        )
    )

    # Each window partition has one row per period, so partitions stay small.
    window = Window.partitionBy("grain").orderBy("period_start")
    prev_period_start = expr(
        "if(grain = 'day', period_start - 1, trunc(period_start - 1, grain))"
    )
    prev = when(
        lag("period_start").over(window) == prev_period_start,
        lag("revenue").over(window),
    )
    return period_totals.withColumns(
        {
            "revenue_per_order": ratio("revenue", "order_count"),
            "growth_rate": ratio(col("revenue") - prev, prev),
        }
    )


def order_value_quantiles(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month using mergeable sketches."""
    order_months = orders.select(
        "order_id", month_start("created_at").alias("order_month")
    )
    monthly_stats = (
        order_months.join(order_values(order_items), "order_id")
        .dropna()
        .groupBy("order_month")
        .agg(
            count("*").alias("order_count"),
            F.min("order_value").alias("lowest"),
            F.max("order_value").alias("highest"),
            percentile_approx(
                "order_value", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    # Clamp to the exact min and max: floating-point rounding in the sketch can push very large values out of range.
    quantile_cols = (
        least(greatest(get("estimates", index), "lowest"), "highest").alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return monthly_stats.select("order_month", "order_count", *quantile_cols)


def category_margins(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue net of line discounts, cost of goods sold at catalog cost, and margin per category.

    Lines with a null price, quantity or product cost are excluded, so revenue and cost cover the same lines.
    """
    net_revenue = line_revenue() - zeroifnull("discount_amount")
    per_product = order_items.filter(net_revenue.isNotNull()).groupBy("product_id")
    totals = (
        per_product.agg(
            F.sum(net_revenue).alias("net"), F.sum("quantity").alias("units")
        )
        .join(products.filter("cost IS NOT NULL"), "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("net").cast(REVENUE_TYPE).alias("net_revenue"),
            F.sum(col("units") * col("cost")).cast(REVENUE_TYPE).alias("cost_of_goods"),
        )
    )
    return totals.withColumn(
        "margin_pct", percent(col("net_revenue") - col("cost_of_goods"), "net_revenue")
    )


def category_revenue_rollup(
    categories: DataFrame, products: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute each category's direct revenue and the size and revenue of its subtree, to any depth."""
    sales = sales_by_category(order_items, products).withColumnRenamed(
        "category_id", "member"
    )
    own_revenue = when(col("member") == col("ancestor"), col("total_revenue"))
    with ScratchSpace(categories.sparkSession) as scratch:
        closure_table = checkpoint(
            ancestry(categories, "category_id", "parent_category_id", scratch)
        )
    subtree_totals = (
        closure_table.join(sales, "member", "left")
        .groupBy(col("ancestor").alias("category_id"))
        .agg(
            count("*").alias("subtree_size"),
            revenue_or_zero(F.sum(own_revenue)).alias("own_revenue"),
            revenue_or_zero(F.sum("total_revenue")).alias("subtree_revenue"),
        )
    )
    return categories.select("category_id", "name").join(subtree_totals, "category_id")
