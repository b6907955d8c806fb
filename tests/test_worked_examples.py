"""Check queries against hand-calculated results on a small shop dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.helpers.results import assert_same_rows
from tests.helpers.tables import make_message, make_raw_message, uid, write_shop
from tillworks.insights import queries as insights
from tillworks.plans import queries as plans
from tillworks.reports import queries as reports
from tillworks.selections import queries as selections
from tillworks.streaming import topics

ANN, BOB, CY, PEN, INK, CUP = map(uid, range(1, 7))
DECEMBER = datetime(2023, 12, 31, 18)
FEBRUARY = datetime(2024, 2, 1, 18)


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("tiny"),
        product_categories=rows(
            "category_id parent_category_id name description",
            ("a", None, "Office", None),
            ("b", "a", "Desk", "on it"),
            ("c", "b", "Office", None),
            ("d", None, None, None),
        ),
        products=rows(
            "product_id sku category_id price cost stock_quantity is_active ratings",
            (PEN, "P", "a", Decimal(2), Decimal(1), 9, True, [5, None, 2]),
            (INK, "I", "a", Decimal(5), None, 10, None, []),
            (CUP, "C", "c", None, Decimal(4), None, False, None),
        ),
        shop_users=rows(
            "user_id is_active demographics",
            (ANN, True, {"demographic_id": uid(20), "age_range": "18-24"}),
            (BOB, None, None),
            (CY, False, None),
        ),
        user_addresses=rows(
            "address_id user_id address_type",
            ("1", ANN, "billing"),
            ("2", ANN, "billing"),
            ("3", None, "Billing"),
        ),
        shop_sessions=rows(
            "session_id user_id timestamp_start",
            ("1", ANN, DECEMBER),
            ("2", BOB, DECEMBER),
            ("3", None, DECEMBER),
            ("4", CY, DECEMBER.replace(hour=23)),
            ("5", ANN, None),
        ),
        product_views=rows("view_id product_id", *((str(n), PEN) for n in range(8))),
        cart_items=rows("cart_item_id product_id", ("1", CUP)),
        shop_orders=rows(
            "order_id user_id status total_amount created_at",
            ("1", ANN, "completed", Decimal(16), DECEMBER),
            ("2", ANN, "Completed", Decimal(3), FEBRUARY),
            ("3", BOB, "completed", Decimal(1), DECEMBER),
            ("4", None, "completed", None, FEBRUARY),
        ),
        order_items=rows(
            "order_item_id order_id product_id quantity unit_price discount_amount",
            ("1", "1", PEN, 3, Decimal(2), Decimal(3)),
            ("2", "1", INK, 2, Decimal(5), None),
            ("3", "2", PEN, 1, Decimal(2), None),
            ("4", "3", INK, None, Decimal(5), None),
            ("5", None, None, 1, Decimal(7), None),
        ),
        support_tickets=rows(
            "ticket_id issue_type priority status created_at resolved_at satisfaction_score",
            ("1", "Late", "High", "Resolved", DECEMBER, DECEMBER.replace(hour=21), 4),
            ("2", "Late", "High", "In Progress", DECEMBER, DECEMBER, 9),
            ("3", "Late", "High", "open", FEBRUARY, DECEMBER, None),
        ),
        inbound_messages=[
            make_message(topics.PRODUCTS, 1, 10, sku="P"),
            make_message(topics.PRODUCTS, 2, 11, sku="N"),
            make_message(topics.PRODUCTS, 3, 12, sku="N"),
            make_message(topics.USER_DEMOGRAPHICS, 4, 20, user_id=BOB, age_range="65+"),
            make_message(
                topics.USER_DEMOGRAPHICS, 5, 21, user_id=uid(99), age_range="65+"
            ),
            make_message(
                topics.USER_DEMOGRAPHICS, 6, 21, user_id=ANN, age_range="18-24"
            ),
            make_message(topics.USER_DEMOGRAPHICS, 7, 22),
            make_message(
                topics.USER_ADDRESSES, 8, 30, user_id=BOB, address_type="billing"
            ),
            make_raw_message(topics.USER_ADDRESSES, 9, "{}"),
            make_message(
                topics.WISHLISTS,
                10,
                40,
                user_id=ANN,
                product_id=PEN,
                added_timestamp="2023-12-31T18:00:00",
            ),
            make_message(
                topics.WISHLISTS,
                11,
                41,
                user_id=ANN,
                product_id=PEN,
                added_timestamp="2024-02-01T15:00:00",
            ),
            make_message(
                topics.WISHLISTS,
                12,
                42,
                user_id=ANN,
                product_id=PEN,
                added_timestamp="2024-02-02T00:00:00",
            ),
            make_message(
                topics.WISHLISTS,
                13,
                43,
                user_id=BOB,
                product_id=PEN,
                added_timestamp="2023-01-01T00:00:00",
            ),
            make_message(topics.WISHLISTS, 14, 44, user_id=ANN, product_id=CUP),
        ],
    )


EXPECTED = {
    insights.cohort_retention: [
        (date(2023, 12, 1), 0, 2, 2, 100),
        (date(2023, 12, 1), 2, 2, 1, 50),
    ],
    insights.peak_hour_traffic: [
        ("202312", 18, True, 3, 2, 75),
        ("202312", 23, False, 1, 1, 25),
    ],
    insights.product_scorecard: [
        (PEN, "a", 8, 0, 2, 4, 8, 25, 3.5, True, 2),
        (INK, "a", 0, 0, 2, 2, 10, None, None, False, 1),
        (CUP, "c", 0, 1, 0, 0, 0, None, None, False, 1),
    ],
    insights.category_margins: [("a", 5, 4, 20)],
    insights.support_performance: [("Late", "High", 3, 1, 1.5, 4)],
    insights.reconcile_order_totals: [
        ("1", 16, 2, 16, 0, "match"),
        ("2", 3, 1, 2, 1, "differs"),
        ("3", 1, 1, 0, 1, "incomplete"),
        ("4", None, 0, 0, None, "no_lines"),
        (None, None, 1, 7, None, "no_order"),
    ],
    insights.wishlist_conversion: [(PEN, 4, 2, 50, 1.5), (CUP, 1, 0, 0, None)],
    reports.products_per_category: [
        ("Office", 3, 3.5, 19),
        ("Desk", 0, None, None),
        (None, 0, None, None),
    ],
    reports.category_tree: [
        ("a", "Office", "b", "Desk", "on it"),
        ("d", None, None, None, None),
    ],
    reports.address_distribution: [("billing", 2, 1), ("Billing", 1, 0)],
    plans.load_demographics_and_addresses: [
        ("age_range", "18-24", 2, 1, Decimal("66.67")),
        ("age_range", None, 1, 0, Decimal("33.33")),
        ("address_type", "billing", 3, 2, 75),
        ("address_type", "Billing", 1, 0, 25),
    ],
    selections.new_skus: [("N",)],
    selections.active_users: [(ANN,)],
    selections.active_products: [(PEN,)],
    selections.active_sessions: [("1", ANN), ("5", ANN)],
    selections.completed_order_users: [("1", ANN), ("3", BOB)],
    selections.open_tickets: [("2",)],
    selections.distinct_users: [(ANN,), (BOB,), (CY,)],
    selections.category_list: [
        ("a", "Office", None),
        ("b", "Desk", "a"),
        ("c", "Office", "b"),
        ("d", None, None),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, shop, query):
    assert_same_rows(query(spark, shop).collect(), EXPECTED[query])
