"""DuckDB SQL equivalents of the selection queries, used as an independent reference in tests."""

from tillworks.streaming import topics
from tillworks.streaming.sql import well_formed_messages_sql

DISTINCT_USERS = "SELECT DISTINCT user_id FROM shop_users"

CATEGORY_LIST = "SELECT category_id, name, parent_category_id FROM product_categories"

NEW_SKUS = f"SELECT sku FROM ({well_formed_messages_sql(topics.PRODUCTS)}) WHERE sku IS NOT NULL EXCEPT SELECT sku FROM products"

ACTIVE_USERS = "SELECT user_id FROM shop_users WHERE is_active"

ACTIVE_SESSIONS = "SELECT session_id, user_id FROM shop_sessions JOIN shop_users USING (user_id) WHERE is_active"

ACTIVE_PRODUCTS = "SELECT product_id FROM products WHERE is_active"

CART_CHECKOUT_ADDRESSES = """
SELECT cart_id, c.user_id, b.address_id AS billing_address_id, s.address_id AS shipping_address_id
FROM carts c
JOIN shop_users u ON u.user_id = c.user_id
LEFT JOIN user_addresses b ON b.user_id = c.user_id AND b.address_type = 'billing' AND b.is_default
LEFT JOIN user_addresses s ON s.user_id = c.user_id AND s.address_type = 'shipping' AND s.is_default
WHERE status = 'active'
"""

COMPLETED_ORDER_USERS = """
SELECT order_id, user_id FROM shop_orders JOIN shop_users USING (user_id) WHERE status = 'completed'
"""

OPEN_TICKETS = (
    "SELECT ticket_id FROM support_tickets WHERE status IN ('Open', 'In Progress')"
)

SESSION_USER_PAGES = f"""
SELECT session_id, user_id, n // 100 + 1 AS page_no, (n % 100 + 1)::INT AS row_in_page
FROM (SELECT *, row_number() OVER (ORDER BY session_id) - 1 AS n FROM ({ACTIVE_SESSIONS}))
"""

# These queries paginate a full cross join, which is only feasible on small tables.
ACTIVE_CART_PRODUCT_PAGE = """
SELECT row_number() OVER (ORDER BY cart_id, product_id) AS pair_no,
       cart_id, user_id, session_id, product_id, price, count(*) OVER () AS total_pairs
FROM carts, products WHERE status = 'active' AND is_active
QUALIFY pair_no BETWEEN 201 AND 300
"""

COMPLETED_ORDER_PRODUCT_PAGE = """
SELECT row_number() OVER (ORDER BY order_id, product_id) AS pair_no,
       order_id, product_id, price, count(*) OVER () AS total_pairs
FROM shop_orders, products WHERE status = 'completed' AND is_active
QUALIFY pair_no <= 100
"""

USER_PRODUCT_PAGE = """
SELECT row_number() OVER (ORDER BY user_id, product_id) AS pair_no,
       user_id, product_id, count(*) OVER () AS total_pairs
FROM shop_users, products WHERE shop_users.is_active AND products.is_active
QUALIFY pair_no <= 100
"""
