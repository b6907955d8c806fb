"""Check the table schemas against an independent spec, since validation and its test model both rely on them."""

import pytest

from tillworks.schema import TABLES

# A column's type follows the colon and defaults to text. (n) is the max length, * means required, > names the parent table.
EXPECTED_COLUMN_SPECS = {
    "product_categories": """category_id:id* parent_category_id:id>product_categories name(100) description
        created_at:time updated_at:time""",
    "products": """product_id:id* sku(50) name(255) description category_id:id>product_categories price:money
        cost:money stock_quantity:int is_active:bool created_at:time updated_at:time ratings:ratings""",
    "shop_users": """user_id:id* email(255)* password_hash(255)* first_name(50) last_name(50) registration_date:time
        last_login:time is_active:bool preferences created_at:time updated_at:time demographics:demographics""",
    "user_demographics": """demographic_id:id* user_id:id>shop_users age_range(20) gender(20) income_bracket(20)
        occupation(100) created_at:time updated_at:time""",
    "user_addresses": """address_id:id* user_id:id>shop_users address_type(20) street_address city(255) state(100)
        country(100) postal_code(100) is_default:bool created_at:time updated_at:time""",
    "shop_sessions": """session_id:id* user_id:id*>shop_users timestamp_start:time* timestamp_end:time*
        device_type(50) os_info(50) browser_info(50) ip_address(50) referral_source(50) utm_source(50) utm_medium(50)
        utm_campaign(50) created_at:time*""",
    "product_views": """view_id:id* session_id:id>shop_sessions product_id:id>products view_timestamp:time
        view_duration:seconds source_page(255)""",
    "wishlists": """wishlist_id:id* user_id:id*>shop_users product_id:id*>products added_timestamp:time*
        removed_timestamp:time notes""",
    "carts": """cart_id:id* user_id:id*>shop_users session_id:id*>shop_sessions status(20)* created_at:time*
        updated_at:time*""",
    "cart_items": """cart_item_id:id* cart_id:id*>carts product_id:id*>products quantity:int* added_timestamp:time*
        removed_timestamp:time unit_price:money*""",
    "shop_orders": """order_id:id* user_id:id*>shop_users cart_id:id*>carts status(20)* total_amount:money*
        tax_amount:money* shipping_amount:money discount_amount:money payment_method(50) delivery_method(50)
        billing_address_id:id>user_addresses shipping_address_id:id>user_addresses created_at:time* updated_at:time*""",
    "order_items": """order_item_id:id* order_id:id*>shop_orders product_id:id*>products quantity:int*
        unit_price:money* discount_amount:money created_at:time*""",
    "support_tickets": """ticket_id:id* user_id:id*>shop_users order_id:id>shop_orders issue_type(50) priority(20)
        status(20) created_at:time* resolved_at:time satisfaction_score:int""",
    "ticket_messages": "message_id:id* ticket_id:id*>support_tickets sender_type(20) message_text created_at:time*",
}
SECONDARY_KEYS = {
    "products": "sku",
    "shop_users": "email",
    "shop_sessions": "user_id timestamp_start",
    "product_views": "session_id view_timestamp",
    "cart_items": "cart_id added_timestamp",
    "shop_orders": "user_id created_at",
    "support_tickets": "user_id created_at",
}
MUTABLE_COLUMNS = {
    "carts": "status updated_at",
    "shop_orders": "status total_amount tax_amount updated_at",
}


def marks_of(field):
    kind = f":{field.kind.name.lower()}".replace(":text", "")
    width = f"({field.width})" if field.width else ""
    return f"{field.name}{kind}{width}{'*' * field.required}{f'>{field.parent}' if field.parent else ''}"


@pytest.mark.parametrize("name", TABLES)
def test_table_schema_matches_expected_spec(name):
    table = TABLES[name]
    assert list(map(marks_of, table.fields)) == EXPECTED_COLUMN_SPECS[name].split()
    assert " ".join(table.second_key) == SECONDARY_KEYS.get(name, "") and " ".join(
        table.mutable
    ) == MUTABLE_COLUMNS.get(name, "")
