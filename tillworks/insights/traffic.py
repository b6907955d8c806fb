"""Traffic insights: conversion funnels by channel and sessions by hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillworks.functions.arithmetic import percent, revenue_or_zero
from tillworks.functions.times import year_month
from tillworks.kpis.sales import order_values

# First and last hour of the evening peak, inclusive.
PEAK_HOURS = (18, 22)


def channel_funnel(
    sessions: DataFrame,
    views: DataFrame,
    carts: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
) -> DataFrame:
    """Compute the session funnel (total, view, cart, order) and revenue by traffic medium and device type.

    Lines are pre-aggregated by order, orders by cart and carts by session, so every join is one-to-one.
    This avoids double counting and skew from high-volume sessions such as crawlers.
    """
    cart_totals = (
        orders.join(order_values(order_items), "order_id", "left")
        .groupBy("cart_id")
        .agg(count("*").alias("orders"), F.sum("order_value").alias("revenue"))
    )
    session_totals = (
        carts.join(cart_totals, "cart_id", "left")
        .groupBy("session_id")
        .agg(
            count("*").alias("carts"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    view_counts = views.groupBy("session_id").agg(count("*").alias("views"))
    channel_totals = (
        sessions.join(view_counts, "session_id", "left")
        .join(session_totals, "session_id", "left")
        .groupBy("utm_medium", "device_type")
        .agg(
            count("*").alias("session_count"),
            count("views").alias("viewing_sessions"),
            count("carts").alias("cart_sessions"),
            count("orders").alias("ordering_sessions"),
            revenue_or_zero(F.sum("revenue")).alias("revenue"),
        )
    )
    return channel_totals.withColumn(
        "conversion_rate", percent("ordering_sessions", "session_count")
    )


def peak_hour_traffic(sessions: DataFrame) -> DataFrame:
    """Count sessions and distinct users by month and hour of day, with each hour's share of monthly sessions."""
    hour = F.hour("timestamp_start")
    hourly_counts = (
        sessions.filter("timestamp_start IS NOT NULL")
        .groupBy(
            year_month("timestamp_start").alias("year_month"), hour.alias("hour_of_day")
        )
        .agg(
            count("*").alias("session_count"),
            count_distinct("user_id").alias("unique_users"),
        )
    )
    return hourly_counts.select(
        "year_month",
        "hour_of_day",
        col("hour_of_day").between(*PEAK_HOURS).alias("is_peak"),
        "session_count",
        "unique_users",
        percent(
            "session_count",
            F.sum("session_count").over(Window.partitionBy("year_month")),
        ).alias("share_pct"),
    )
