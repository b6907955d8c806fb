"""Tests for KPIs and summary reports using small datasets with hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.helpers.results import collect_sorted_rows
from tests.helpers.tables import make_dataframe
from tillworks.kpis import customers, products, sales
from tillworks.reports import accounts


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        ("o1", "p1", 2, Decimal("10.05"), datetime(2023, 1, 1)),
        ("o1", "p2", -1, Decimal("0.10"), datetime(2023, 11, 30, 23, 59, 59, 999999)),
        ("o2", "p3", None, Decimal("99.00"), datetime(2023, 11, 2)),
        ("unknown", "p2", 3, Decimal("10.00"), datetime(2023, 12, 1)),
        (None, "unknown", 9, Decimal("1.00"), None),
    ]
    columns = ("order_id", "product_id", "quantity", "unit_price", "created_at")
    return make_dataframe(
        spark, "order_items", (dict(zip(columns, row)) for row in rows)
    )


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        ("o1", "u1", "REFUNDED"),
        ("o2", None, "refunded "),
        ("o3", None, None),
        ("o4", "u2", "cancelled"),
    ]
    return make_dataframe(
        spark,
        "shop_orders",
        (dict(zip(("order_id", "user_id", "status"), row)) for row in rows),
    )


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        ("p1", "c", 9, [5, None, 4]),
        ("p2", "c", 10, []),
        ("p3", None, None, [None]),
        ("p4", "d", -1, None),
    ]
    columns = ("product_id", "category_id", "stock_quantity", "ratings")
    return make_dataframe(spark, "products", (dict(zip(columns, row)) for row in rows))


def test_total_revenue_includes_orphaned_items_and_returns(lines):
    assert collect_sorted_rows(sales.total_revenue(lines)) == [(Decimal("59.00"),)]


def test_average_order_value_counts_null_totals_and_excludes_empty_orders(
    orders, lines
):
    assert collect_sorted_rows(sales.average_order_value(orders, lines)) == [(10.0,)]


def test_revenue_growth_splits_at_cutoff_with_microsecond_precision(lines):
    assert collect_sorted_rows(sales.revenue_growth(lines)) == [(30, 20, 0.5)]
    assert collect_sorted_rows(
        sales.revenue_growth(lines, start=datetime(2023, 11, 1)), "previous_revenue"
    ) == [(Decimal("-0.1"),)]
    assert collect_sorted_rows(
        sales.revenue_growth(lines, cutoff=datetime(2020, 1, 1))
    ) == [(50, None, None)]


def test_refund_rate_matches_status_case_insensitively_without_trimming(orders):
    assert collect_sorted_rows(sales.refund_rate(orders)) == [(25.0,)]
    assert collect_sorted_rows(sales.refund_rate(orders, "returned")) == [(0.0,)]


def test_churn_rate_counts_null_user_ids_as_one_customer(orders):
    assert collect_sorted_rows(customers.churn_rate(orders)) == [(50.0, 200 / 3)]


def test_abandoned_cart_rate_counts_orphaned_items_only_in_denominator(spark):
    carts_df = make_dataframe(
        spark, "carts", [{"cart_id": "a", "status": "Abandoned"}, {"cart_id": "b"}]
    )
    cart_items_df = make_dataframe(
        spark,
        "cart_items",
        ({"cart_id": cart_id} for cart_id in ("a", "b", "unknown", None)),
    )
    assert collect_sorted_rows(
        customers.abandoned_cart_rate(carts_df, cart_items_df)
    ) == [(50.0, 25.0)]
    assert collect_sorted_rows(customers.abandoned_cart_rate(carts_df)) == [(50.0,)]


def test_top_selling_products_breaks_ties_by_id_and_ranks_nulls_last(lines, catalog):
    expected = [("p1", 2, 1), ("p2", 2, 2), ("p3", None, 3)]
    for n in (None, 1):
        top_products_df = products.top_selling_products(lines, catalog, n)
        assert (
            collect_sorted_rows(
                top_products_df, "product_id", "total_sales", "sales_rank"
            )
            == expected[:n]
        )
    assert [
        row.sales_rank
        for row in products.top_selling_products(lines, catalog, 3).collect()
    ] == [1, 2, 3]


def test_sales_by_category_includes_null_category(lines, catalog):
    assert collect_sorted_rows(sales.sales_by_category(lines, catalog)) == [
        ("c", 50),
        (None, None),
    ]


def test_low_stock_threshold_is_exclusive(catalog):
    assert collect_sorted_rows(products.low_stock_products(catalog), "product_id") == [
        ("p1",),
        ("p4",),
    ]
    assert collect_sorted_rows(
        products.low_stock_products(catalog, threshold=0), "product_id"
    ) == [("p4",)]


def test_unrated_products_have_null_average_rating(catalog):
    unrated = [(product_id, None, 0, None) for product_id in ("p2", "p3", "p4")]
    assert collect_sorted_rows(products.customer_reviews(catalog)) == [
        ("p1", 9, 2, 4.5),
        *unrated,
    ]


def test_conversion_funnel_left_join_keeps_products_with_missing_stages(spark, lines):
    views_df = make_dataframe(
        spark,
        "product_views",
        ({"product_id": product_id} for product_id in ("p1", "p1", "p4", None)),
    )
    cart_items_df = make_dataframe(spark, "cart_items", [{"product_id": "p1"}, {}])
    full_funnel_row = ("p1", 2, 1, 1, 50.0, 100.0)
    assert collect_sorted_rows(
        products.conversion_funnel(views_df, cart_items_df, lines)
    ) == [full_funnel_row]
    assert collect_sorted_rows(
        products.conversion_funnel(views_df, cart_items_df, lines, "left")
    ) == [full_funnel_row, ("p4", 1, 0, 0, 0.0, None)]
    assert collect_sorted_rows(
        products.product_conversion_rate(views_df, lines, "left")
    ) == [("p1", 2, 1, 50.0), ("p4", 1, 0, 0.0)]


def test_percentages_round_half_up(spark):
    demographics_df = make_dataframe(
        spark, "user_demographics", [{"age_range": "18-24"}, *[{}] * 31]
    )
    assert collect_sorted_rows(accounts.demographics_distribution(demographics_df)) == [
        ("18-24", 1, Decimal("3.13")),
        (None, 31, Decimal("96.88")),
    ]
    users_df = make_dataframe(spark, "shop_users", [{"is_active": True}, *[{}] * 15])
    assert collect_sorted_rows(
        accounts.user_statistics(users_df), "active_pct", "logged_in_pct"
    ) == [(Decimal("6.3"), 0)]
