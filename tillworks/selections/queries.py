"""Full and paginated eligibility queries over a directory of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.paging import paginate, pair_page, with_bigint_total
from tillworks.selections import eligible
from tillworks.sources.message_log import get_log_path, read_log
from tillworks.sources.tables import read_table, read_tables
from tillworks.streaming import topics
from tillworks.streaming.codec import decode, filter_well_formed

PAGE_SIZE = 100


def distinct_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per user, active or not. All users are eligible for demographics and addresses."""
    return read_table(spark, sf_dir, "shop_users").select("user_id")


def category_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the categories available to new products, each with its parent category ID."""
    return read_table(spark, sf_dir, "product_categories").select(
        "category_id", "name", "parent_category_id"
    )


def new_skus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SKUs in incoming product records that are not yet in the product catalog."""
    incoming_products = filter_well_formed(
        decode(read_log(spark, get_log_path(sf_dir)), topics.PRODUCTS)
    )
    return eligible.unused_skus(
        incoming_products, read_table(spark, sf_dir, "products")
    )


def active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the users eligible to start a session."""
    return eligible.active_users(read_table(spark, sf_dir, "shop_users"))


def active_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return active users' sessions, which are eligible for product views."""
    return eligible.active_sessions(
        *read_tables(spark, sf_dir, "shop_sessions", "shop_users")
    )


def active_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products that can be viewed and purchased."""
    return eligible.active_products(read_table(spark, sf_dir, "products")).select(
        "product_id"
    )


def cart_checkout_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the carts eligible for checkout, with their default addresses."""
    return eligible.cart_checkout_addresses(
        *read_tables(spark, sf_dir, "carts", "shop_users", "user_addresses")
    )


def completed_order_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orders that a support ticket may reference, with their user IDs."""
    return eligible.completed_order_users(
        *read_tables(spark, sf_dir, "shop_orders", "shop_users")
    )


def open_tickets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the support tickets that are open or in progress."""
    return eligible.open_tickets(read_table(spark, sf_dir, "support_tickets"))


def session_user_pages(
    spark: SparkSession, sf_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return all sessions of active users, each with a deterministic page number and row position."""
    return paginate(active_sessions(spark, sf_dir), "session_id", page_size)


def active_cart_product_page(
    spark: SparkSession,
    sf_dir: str,
    limit: int = PAGE_SIZE,
    offset: int = 2 * PAGE_SIZE,
) -> DataFrame:
    """Return a page (the third by default) of candidate cart items: active carts paired with active products."""
    carts, products = read_tables(spark, sf_dir, "carts", "products")
    eligible_products = eligible.active_products(products)
    return with_bigint_total(
        pair_page(
            eligible.active_carts(carts),
            "cart_id",
            eligible_products,
            "product_id",
            limit,
            offset,
        )
    )


def completed_order_product_page(
    spark: SparkSession, sf_dir: str, limit: int = PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return a page of candidate order lines: completed orders paired with active products."""
    orders, products = read_tables(spark, sf_dir, "shop_orders", "products")
    completed = eligible.completed_orders(orders).select("order_id")
    eligible_products = eligible.active_products(products)
    return with_bigint_total(
        pair_page(completed, "order_id", eligible_products, "product_id", limit, offset)
    )


def user_product_page(
    spark: SparkSession, sf_dir: str, limit: int = PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return a page of candidate wishlist entries: active users paired with active products."""
    users = active_users(spark, sf_dir)
    products = active_products(spark, sf_dir)
    return with_bigint_total(
        pair_page(users, "user_id", products, "product_id", limit, offset)
    )
