"""Summary reports on user accounts, demographics and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tillworks.functions.arithmetic import rounded_percent
from tillworks.operators.frames import grand_total


def user_statistics(users: DataFrame) -> DataFrame:
    """Return a single-row summary of total, active and ever-logged-in users and the registration date range."""
    total = count("*")
    active = count_if("is_active")
    logged_in = count("last_login")
    return users.agg(
        total.alias("total_users"),
        active.alias("active_users"),
        logged_in.alias("logged_in_users"),
        rounded_percent(active, total, 1).alias("active_pct"),
        rounded_percent(logged_in, total, 1).alias("logged_in_pct"),
        F.min("registration_date").alias("earliest_registration"),
        F.max("registration_date").alias("latest_registration"),
    )


def compute_distribution(df: DataFrame, column: str) -> DataFrame:
    """Compute the row count, distinct user count and percentage of rows per value of ``column``, including null.

    Spark prunes any aggregates that are not selected downstream.
    """
    value_counts = df.groupBy(column).agg(
        count("*").alias("row_count"), count_distinct("user_id").alias("unique_users")
    )
    counts_with_total = value_counts.withColumn(
        "all_rows", grand_total(value_counts, "row_count")
    )
    return counts_with_total.withColumn(
        "percentage", rounded_percent("row_count", "all_rows", 2)
    ).drop("all_rows")


def demographics_distribution(demographics: DataFrame) -> DataFrame:
    """Return the count and percentage of demographics records in each age range."""
    distribution = compute_distribution(demographics, "age_range")
    return distribution.select(
        "age_range", col("row_count").alias("user_count"), "percentage"
    )


def address_distribution(addresses: DataFrame) -> DataFrame:
    """Count addresses and distinct users per address type."""
    distribution = compute_distribution(addresses, "address_type")
    return distribution.select(
        "address_type", col("row_count").alias("address_count"), "unique_users"
    )
