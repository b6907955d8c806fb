"""Boundary tests for the data quality rules: rows on a limit pass, and rows just beyond it are reported."""

from datetime import datetime, timedelta
from decimal import Decimal

from tests.helpers.results import collect_sorted_rows
from tests.helpers.tables import make_dataframe, make_message, uid, write_shop
from tillworks.quality import audits, master_data, orders, traffic
from tillworks.schema import SHOP_ORDERS
from tillworks.sources.tables import TableFolder
from tillworks.streaming.logged_tables import FolderWithLog
from tillworks.streaming.topics import WISHLISTS

NOON = datetime(2024, 1, 1, 12)
ONE_MICROSECOND = timedelta(microseconds=1)


def table(spark, name, columns, rows):
    return make_dataframe(
        spark, name, (dict(zip(columns.split(), row)) for row in rows)
    )


def money(amounts):
    return [None if amount == "null" else Decimal(amount) for amount in amounts.split()]


def test_order_amounts(spark):
    rows = [
        ("on the limits", *money("100.00 10.01 20.00 20.00")),
        ("beyond", *money("100.00 10.02 20.01 4.99")),
        ("no total", *money("null 1.00 50.01 null")),
    ]
    orders_df = table(
        spark,
        "shop_orders",
        "order_id total_amount tax_amount discount_amount shipping_amount",
        rows,
    )
    assert collect_sorted_rows(orders.check_order_amounts(orders_df)) == [
        ("beyond", "discount", Decimal("20.01")),
        ("beyond", "shipping", Decimal("4.99")),
        ("beyond", "tax", Decimal("10.02")),
        ("no total", "discount", Decimal("50.01")),
    ]


def test_rule_supports_streaming_input(spark, tmp_path):
    write_shop(
        tmp_path / "in", shop_orders=[{"order_id": "o", "shipping_amount": Decimal(21)}]
    )
    stream = spark.readStream.schema(SHOP_ORDERS.spark_schema).parquet(
        f"{tmp_path}/in/shop_orders.*"
    )
    writer = orders.check_order_amounts(stream).writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("o", "shipping", 21)
    ]


def test_item_lines(spark):
    products = table(spark, "products", "product_id price", [("p", Decimal(10))])
    cart_items = table(
        spark,
        "cart_items",
        "cart_item_id product_id quantity unit_price",
        [("a", "q", 0, Decimal(1))],
    )
    rows = [("b", "p", 5, *money("10.00 10.00")), ("c", "p", 1, *money("9.99 2.00"))]
    order_items = table(
        spark,
        "order_items",
        "order_item_id product_id quantity unit_price discount_amount",
        rows,
    )
    violations = orders.check_item_lines(cart_items, order_items, products)
    assert collect_sorted_rows(violations, "row_id", "rule_name") == [
        ("a", "quantity"),
        ("c", "discount"),
        ("c", "price"),
    ]


def test_ticket_scores(spark):
    rows = [
        ("a", NOON, 5),
        ("b", None, None),
        ("c", None, 9),
        ("d", NOON, None),
        ("e", NOON, 0),
    ]
    tickets = table(
        spark, "support_tickets", "ticket_id resolved_at satisfaction_score", rows
    )
    violations = collect_sorted_rows(
        orders.check_ticket_scores(tickets), "ticket_id", "rule_name"
    )
    assert violations == [
        ("c", "score_unresolved"),
        ("d", "score_missing"),
        ("e", "score_range"),
    ]


def test_durations(spark):
    end = NOON + timedelta(minutes=30)
    rows = [
        ("a", "mobile", NOON, end),
        ("b", "mobile", NOON, end + ONE_MICROSECOND),
        ("c", None, NOON, end + ONE_MICROSECOND),
    ]
    sessions = table(
        spark,
        "shop_sessions",
        "session_id device_type timestamp_start timestamp_end",
        rows,
    )
    views = table(
        spark,
        "product_views",
        "view_id view_duration",
        [("d", 10), ("e", 9), ("f", None)],
    )
    violations = traffic.check_durations(sessions, views)
    assert collect_sorted_rows(violations, "row_id", "length_seconds") == [
        ("b", 1800.000001),
        ("e", 9.0),
    ]


def test_device_profiles(spark):
    rows = [
        ("a", "tablet", "Android 13", None),
        ("b", "tablet", "Android 14", "Chrome"),
        ("c", "Tablet", "DOS", "?"),
    ]
    sessions = table(
        spark, "shop_sessions", "session_id device_type os_info browser_info", rows
    )
    assert collect_sorted_rows(traffic.check_device_profiles(sessions)) == [
        ("b", "os_info", "tablet", "Android 14")
    ]


def test_traffic_tags(spark):
    rows = [
        ("direct", None, None, None, None),
        ("mail", "newsletter", "newsletter", "email", "email_spring-2_202412"),
        ("wrong", "", None, "cpc", None),
    ]
    sessions = table(
        spark,
        "shop_sessions",
        "session_id referral_source utm_source utm_medium utm_campaign",
        rows,
    )
    violations = collect_sorted_rows(traffic.check_traffic_tags(sessions))
    assert violations == [
        ("wrong", "campaign"),
        ("wrong", "medium"),
        ("wrong", "referral"),
    ]


def test_product_patterns_use_first_listed_matching_phrase(spark):
    categories = table(
        spark,
        "product_categories",
        "category_id name",
        [("c", "Home & Kitchen, Clothing & Fashion")],
    )
    rows = [
        ("a", "c", *money("20.00 10.01"), 200),
        ("b", "c", *money("20.00 10.02"), 10),
        ("c", "x", None, None, 101),
    ]
    products = table(
        spark, "products", "product_id category_id price cost stock_quantity", rows
    )
    violations = collect_sorted_rows(
        master_data.check_product_patterns(products, categories)
    )
    assert violations == [
        ("b", "cost", "Clothing & Fashion"),
        ("c", "stock", "default"),
    ]


def test_sku_prefixes(spark):
    categories = table(
        spark,
        "product_categories",
        "category_id name",
        [("c", " études\t& more"), ("d", None)],
    )
    rows = [
        ("a", "c", "É&-0123ABCD"),
        ("b", "c", "É&-0123ABCDE"),
        ("c", "c", None),
        ("d", "d", "?"),
    ]
    products = table(spark, "products", "product_id category_id sku", rows)
    assert collect_sorted_rows(
        master_data.check_sku_prefixes(products, categories)
    ) == [("b", "É&-0123ABCDE", "É&")]


def test_category_tree(spark):
    rows = [
        ("root", None),
        ("child", "root"),
        ("deep", "child"),
        ("loop", "loop"),
        ("stray", "gone"),
    ]
    categories = table(
        spark, "product_categories", "category_id parent_category_id", rows
    )
    violations = master_data.check_category_tree(
        categories, table(spark, "products", "category_id", [("deep",)])
    )
    assert collect_sorted_rows(violations) == [
        ("deep", "too_deep", 1),
        ("loop", "too_deep", 0),
        ("stray", "orphan", 0),
    ]


def test_user_addresses(spark):
    rows = [("a", "billing", True), ("a", "shipping", None), ("b", "shipping", True)]
    addresses = table(spark, "user_addresses", "user_id address_type is_default", rows)
    violations = master_data.check_user_addresses(
        table(spark, "shop_users", "user_id", "abc"), addresses
    )
    assert collect_sorted_rows(violations) == [("b", 1, 1, 0), ("c", 0, 0, 0)]


def test_audits_across_tables(spark, tmp_path):
    cart = {
        "cart_id": "c",
        "user_id": "u",
        "status": "😀" * 20,
        "created_at": NOON,
        "updated_at": NOON,
    }
    products = [{"product_id": product_id, "sku": "x" * 51} for product_id in "pq"]
    wishlist_message = make_message(
        WISHLISTS, 1, 1, notes="gift idea", removed_timestamp="2024-03-01T00:00:00"
    )
    source = FolderWithLog(
        spark,
        write_shop(
            tmp_path,
            carts=[cart],
            products=products,
            inbound_messages=[wishlist_message],
        ),
    )

    assert collect_sorted_rows(audits.check_required_and_widths(source)) == [
        ("carts", "c", "session_id", "null_required", None),
        *(("products", product_id, "sku", "too_long", 51) for product_id in "pq"),
    ]
    assert collect_sorted_rows(audits.check_references(source)) == [
        ("carts", "c", "user_id", "u")
    ]
    assert collect_sorted_rows(audits.check_secondary_keys(source)) == [
        ("products", "sku", "x" * 51, 2, "p")
    ]
    assert collect_sorted_rows(
        audits.check_value_domains(source), "row_id", "column_name"
    ) == [(uid(1), "notes"), ("c", "status")]
    assert collect_sorted_rows(audits.check_time_order(source), "table_name") == [
        ("wishlists",)
    ]


def test_share_at_tolerance_limit_is_not_flagged_as_drift(spark, tmp_path):
    carts = [
        {"status": status}
        for status in ["active"] * 58 + ["abandoned"] * 27 + [None] * 15
    ]
    shares = audits.check_value_shares(
        TableFolder(spark, write_shop(tmp_path, carts=carts))
    )
    actual = collect_sorted_rows(
        shares.filter("table_name = 'carts'"), "label", "observed_pct", "drifted"
    )
    assert actual == [
        ("abandoned", 27.0, True),
        ("active", 58.0, False),
        ("completed", 0.0, True),
    ]
