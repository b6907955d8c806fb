"""Select the users, products, carts, orders and tickets that new events may reference.

Statuses are matched exactly, and a null ``is_active`` or ``is_default`` is treated as false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.functions.labels import is_open_ticket
from tillworks.operators.joins import many_to_many_join, skew_join


def active_users(users: DataFrame) -> DataFrame:
    """Return the IDs of active users, who are eligible to start a session."""
    return users.filter("is_active").select("user_id")


def active_products(products: DataFrame) -> DataFrame:
    """Return the ID and price of each active product."""
    return products.filter("is_active").select("product_id", "price")


def active_carts(carts: DataFrame) -> DataFrame:
    """Return active carts with their user and session IDs."""
    return carts.filter(col("status") == "active").select(
        "cart_id", "user_id", "session_id"
    )


def completed_orders(orders: DataFrame) -> DataFrame:
    """Return completed orders with their user IDs."""
    return orders.filter(col("status") == "completed").select("order_id", "user_id")


def open_tickets(tickets: DataFrame) -> DataFrame:
    """Return the IDs of open tickets, which still accept messages."""
    return tickets.filter(is_open_ticket()).select("ticket_id")


def active_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the sessions that belong to active users."""
    session_users = sessions.select("session_id", "user_id")
    return skew_join(session_users, active_users(users), "user_id", "left_semi").select(
        *session_users.columns
    )


def completed_order_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Return the completed orders whose ``user_id`` exists in ``users``."""
    completed = completed_orders(orders)
    return skew_join(completed, users.select("user_id"), "user_id", "left_semi").select(
        *completed.columns
    )


def cart_checkout_addresses(
    carts: DataFrame, users: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the active carts of existing users with their default billing and shipping addresses.

    A missing default yields null. Multiple defaults of the same type yield one row per combination.
    """
    checkout_carts = skew_join(
        active_carts(carts).drop("session_id"),
        users.select("user_id"),
        "user_id",
        "left_semi",
    )
    for address_type in ("billing", "shipping"):
        checkout_carts = many_to_many_join(
            checkout_carts,
            _default_addresses(addresses, address_type),
            "user_id",
            "left",
        )
    return checkout_carts.select(
        "cart_id", "user_id", "billing_address_id", "shipping_address_id"
    )


def unused_skus(candidates: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct candidate SKUs that are not yet assigned to a product."""
    return (
        candidates.select("sku").dropna().distinct().join(products, "sku", "left_anti")
    )


def _default_addresses(addresses: DataFrame, address_type: str) -> DataFrame:
    defaults = addresses.filter(
        col("is_default") & (col("address_type") == address_type)
    )
    return defaults.select(
        "user_id", col("address_id").alias(f"{address_type}_address_id")
    )
