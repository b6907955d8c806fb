"""Customer insights: per-user summaries, cohort retention and preference segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, months_between, when

from tillworks.functions.arithmetic import percent, revenue_or_zero
from tillworks.functions.json_text import (
    parse_nested_fields,
    extract_scalar_text,
    with_json_fields,
)
from tillworks.functions.labels import has_status, is_open_ticket
from tillworks.functions.times import month_start, whole_days_between
from tillworks.kpis.sales import order_values

# Fields of the user preferences JSON: the segment dimensions, and the consent flags nested under "marketing".
SEGMENT_FIELDS = ("language", "currency", "theme")
MARKETING_CONSENTS = ("promotions", "newsletters", "product_updates")


def customer_summary(
    users: DataFrame,
    sessions: DataFrame,
    carts: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    tickets: DataFrame,
) -> DataFrame:
    """Return one row per user with session, abandoned cart, order, revenue and support metrics.

    Each table is pre-aggregated to one row per user, so the joins share one partitioning and have no hot keys.
    """
    session_counts = sessions.groupBy("user_id").agg(count("*").alias("session_count"))
    cart_stats = (
        carts.filter(has_status("abandoned"))
        .groupBy("user_id")
        .agg(count("*").alias("abandoned_carts"))
    )
    order_stats = (
        orders.join(order_values(order_items), "order_id", "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("order_value").alias("revenue"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    ticket_stats = tickets.groupBy("user_id").agg(
        count_if(is_open_ticket()).alias("open_tickets"),
        avg("satisfaction_score").alias("avg_satisfaction"),
    )

    summary = users.select(
        "user_id",
        "demographics.age_range",
        whole_days_between("registration_date", "last_login").alias("login_days"),
    )
    for user_stats in (session_counts, cart_stats, order_stats, ticket_stats):
        summary = summary.join(user_stats, "user_id", "left")
    return summary.fillna(
        0, ["session_count", "order_count", "abandoned_carts", "open_tickets"]
    ).select(
        "user_id",
        "age_range",
        "login_days",
        "session_count",
        "order_count",
        "abandoned_carts",
        revenue_or_zero("revenue").alias("revenue"),
        "open_tickets",
        "last_order_at",
        "avg_satisfaction",
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month."""
    # Both windows have at most one row per month in each partition, so partitions stay small.
    user_months = (
        orders.select("user_id", month_start("created_at").alias("month"))
        .dropna()
        .distinct()
    )
    cohorts = user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
    )
    month_offset = (
        months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    cohort_activity = cohorts.groupBy("cohort_month", month_offset).agg(
        count("*").alias("active_users")
    )
    # Every member is active in the cohort's first month, so the maximum active user count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_users"),
        "active_users",
        percent("active_users", cohort_size).alias("retention_pct"),
    )


def preference_segments(users: DataFrame) -> DataFrame:
    """Count users and opt-ins by language, currency and theme. A field of the wrong type does not affect the others.

    Many users have identical preferences, so each distinct JSON document is parsed only once.
    """
    preference_counts = users.groupBy("preferences").agg(count("*").alias("accounts"))
    top_level_fields = (*SEGMENT_FIELDS, "email_notifications", "marketing")
    settings = (
        with_json_fields(preference_counts, "preferences", top_level_fields, "settings")
        .withColumn(
            "consents",
            parse_nested_fields(col("settings.marketing"), MARKETING_CONSENTS),
        )
        .select("accounts", "settings.*", "consents.*")
    )
    opt_in_counts = (
        F.sum(
            when(extract_scalar_text(col(name)) == "true", col("accounts")).otherwise(0)
        ).alias(name)
        for name in ("email_notifications", *MARKETING_CONSENTS)
    )
    segment_cols = (
        extract_scalar_text(col(name)).alias(name) for name in SEGMENT_FIELDS
    )
    return settings.groupBy(*segment_cols).agg(
        F.sum("accounts").alias("user_count"), *opt_in_counts
    )
