"""Tests for dashboard and selection queries using small datasets with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.helpers.results import collect_sorted_rows
from tests.helpers.tables import make_dataframe, write_shop
from tillworks.insights import customers, products, queries, revenue
from tillworks.selections import queries as selections


def line(order_id, product_id="p", price=10, **overrides):
    return {
        "order_id": order_id,
        "product_id": product_id,
        "quantity": 1,
        "unit_price": Decimal(price),
        **overrides,
    }


def test_growth_rate_compares_to_previous_calendar_period(spark):
    sunday = datetime(2023, 12, 31, 23, 59)
    sales = ((0, 10), (1, 15), (3, 30))
    order_items = (
        line(f"o{days}", price=price, created_at=sunday + timedelta(days))
        for days, price in sales
    )
    revenue_df = revenue.revenue_by_period(
        make_dataframe(spark, "order_items", order_items)
    )
    assert collect_sorted_rows(revenue_df, "grain", "period_start", "growth_rate") == [
        ("day", date(2023, 12, 31), None),
        ("day", date(2024, 1, 1), 0.5),
        ("day", date(2024, 1, 3), None),
        ("month", date(2023, 12, 1), None),
        ("month", date(2024, 1, 1), 3.5),
        ("week", date(2023, 12, 25), None),
        ("week", date(2024, 1, 1), 3.5),
    ]


def test_bought_together_ignores_duplicate_order_items(spark):
    baskets = {"o1": "aab", "o2": "ab", "o3": "ccdd", "o4": "a", None: "cd"}
    order_items = (
        line(order_id, product_id)
        for order_id, items in baskets.items()
        for product_id in items
    )
    assert collect_sorted_rows(
        products.bought_together(make_dataframe(spark, "order_items", order_items))
    ) == [("a", "b", 2, 3, 2, 4 / 3)]


def test_channel_funnel_counts_session_with_multiple_carts_and_orders_once(
    spark, tmp_path
):
    shop_dir = write_shop(
        tmp_path,
        shop_sessions=[{"session_id": "s"}, {"session_id": "idle"}],
        product_views=[{"session_id": "s"}] * 3,
        carts=[{"cart_id": cart_id, "session_id": "s"} for cart_id in "ab"],
        shop_orders=[{"order_id": order_id, "cart_id": "a"} for order_id in "xy"],
        order_items=[line("x"), line("x"), line("y"), line("unknown")],
    )
    assert collect_sorted_rows(queries.channel_funnel(spark, shop_dir)) == [
        (None, None, 2, 1, 1, 1, 30, 50.0)
    ]


def test_login_days_counts_full_24_hour_periods(spark, tmp_path):
    # Daylight saving time starts the following night in the session time zone.
    registered_at = datetime(2024, 3, 9, 12)
    epsilon = timedelta(microseconds=1)
    login_offsets = {
        "a": -epsilon,
        "b": timedelta(days=1) - epsilon,
        "c": timedelta(days=1),
    }
    users = (
        {
            "user_id": user_id,
            "registration_date": registered_at,
            "last_login": registered_at + offset,
        }
        for user_id, offset in login_offsets.items()
    )
    summary_df = queries.customer_summary(spark, write_shop(tmp_path, shop_users=users))
    assert collect_sorted_rows(summary_df, "user_id", "login_days", "revenue") == [
        ("a", -1, 0),
        ("b", 0, 0),
        ("c", 1, 0),
    ]


def test_preference_segments_extracts_json_values_as_text(spark):
    documents = [
        '{"language": "de", "language": "en", "theme": 1.50, "marketing": {"promotions": "true", "newsletters": 1}}',
        '{"theme": "1.50", "currency": [], "language": "en", "email_notifications": true, "promotions": true}',
        '{"language": "en"} and more',
        None,
    ]
    users_df = make_dataframe(
        spark, "shop_users", ({"preferences": document} for document in documents)
    )
    assert collect_sorted_rows(customers.preference_segments(users_df)) == [
        ("en", None, "1.50", 2, 1, 1, 0, 0),
        (None, None, None, 2, 0, 0, 0, 0),
    ]


def test_checkout_returns_all_default_addresses_and_keeps_unmatched_carts(
    spark, tmp_path
):
    default_flags = {"a": True, "b": True, "c": None}
    shop_dir = write_shop(
        tmp_path,
        shop_users=[{"user_id": "u"}, {"user_id": "v"}],
        carts=[
            {"cart_id": user_id, "user_id": user_id, "status": "active"}
            for user_id in ("u", "v", "unknown")
        ],
        user_addresses=[
            {
                "address_id": address_id,
                "user_id": "u",
                "address_type": "billing",
                "is_default": is_default,
            }
            for address_id, is_default in default_flags.items()
        ],
    )
    expected = [("u", "u", "a", None), ("u", "u", "b", None), ("v", "v", None, None)]
    assert (
        collect_sorted_rows(selections.cart_checkout_addresses(spark, shop_dir))
        == expected
    )


def test_pagination_sorts_ids_by_code_point(spark, tmp_path):
    sessions = [{"session_id": session_id, "user_id": "u"} for session_id in "é😀aZ￿"]
    shop_dir = write_shop(
        tmp_path,
        shop_users=[{"user_id": "u", "is_active": True}],
        shop_sessions=sessions,
    )
    pages = collect_sorted_rows(
        selections.session_user_pages(spark, shop_dir, page_size=2),
        "page_no",
        "row_in_page",
        "session_id",
    )
    assert pages == [(1, 1, "Z"), (1, 2, "a"), (2, 1, "é"), (2, 2, "￿"), (3, 1, "😀")]
