"""DuckDB reference queries that the tests use to independently verify the data quality checks."""

from tillworks.quality.expectations import DOMAINS, EXPECTED_SHARES
from tillworks.schema import STORED_TABLES, Table
from tillworks.streaming.sql import (
    INGEST_TICKET_MESSAGES,
    INGEST_WISHLISTS,
    new_rows_sql,
)
from tillworks.streaming.topics import TOPICS

CHECK_ORDER_AMOUNTS = """
SELECT order_id, 'tax' AS rule_name, tax_amount AS amount FROM shop_orders
WHERE abs(10 * tax_amount - total_amount) > 0.1
UNION ALL
SELECT order_id, 'discount', discount_amount FROM shop_orders
WHERE discount_amount < 0 OR discount_amount > 50 OR 5 * discount_amount > total_amount
UNION ALL
SELECT order_id, 'shipping', shipping_amount FROM shop_orders WHERE shipping_amount NOT BETWEEN 5 AND 20
"""

CHECK_ITEM_LINES = """
WITH lines AS (
    SELECT 'cart_items' AS table_name, cart_item_id AS row_id, * FROM cart_items
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, order_item_id AS row_id, * FROM order_items
)
SELECT table_name, row_id, 'quantity' AS rule_name FROM lines WHERE quantity NOT BETWEEN 1 AND 5
UNION ALL
SELECT table_name, row_id, 'price' FROM lines JOIN products USING (product_id) WHERE unit_price <> price
UNION ALL
SELECT table_name, row_id, 'discount' FROM lines
WHERE discount_amount < 0 OR 5 * discount_amount > unit_price::DECIMAL(21,2) * quantity
"""

CHECK_TICKET_SCORES = """
SELECT ticket_id, satisfaction_score, 'score_unresolved' AS rule_name FROM support_tickets
WHERE resolved_at IS NULL AND satisfaction_score IS NOT NULL
UNION ALL
SELECT ticket_id, satisfaction_score, 'score_missing' FROM support_tickets
WHERE resolved_at IS NOT NULL AND satisfaction_score IS NULL
UNION ALL
SELECT ticket_id, satisfaction_score, 'score_range' FROM support_tickets
WHERE resolved_at IS NOT NULL AND satisfaction_score NOT BETWEEN 1 AND 5
"""

CHECK_DURATIONS = """
SELECT 'shop_sessions' AS table_name, session_id AS row_id,
       (epoch_us(timestamp_end) - epoch_us(timestamp_start)) / 1000000 AS length_seconds
FROM shop_sessions
WHERE if(device_type = 'mobile', length_seconds NOT BETWEEN 300 AND 1800, length_seconds NOT BETWEEN 900 AND 7200)
UNION ALL
SELECT 'product_views', view_id, view_duration FROM product_views WHERE view_duration NOT BETWEEN 10 AND 300
"""

CHECK_DEVICE_PROFILES = """
WITH profiles(device_type, systems, browsers) AS (VALUES
    ('mobile', ['iOS 16', 'iOS 17', 'Android 13', 'Android 14'],
     ['Mobile Safari', 'Chrome Mobile', 'Samsung Internet']),
    ('desktop', ['Windows 11', 'macOS 13', 'macOS 14', 'Ubuntu 22.04'], ['Chrome', 'Firefox', 'Safari', 'Edge']),
    ('tablet', ['iPadOS 16', 'iPadOS 17', 'Android 13'], ['Mobile Safari', 'Chrome', 'Samsung Internet']))
SELECT session_id, 'os_info' AS column_name, device_type, os_info AS bad_value
FROM shop_sessions JOIN profiles USING (device_type) WHERE NOT list_contains(systems, os_info)
UNION ALL
SELECT session_id, 'browser_info', device_type, browser_info
FROM shop_sessions JOIN profiles USING (device_type) WHERE NOT list_contains(browsers, browser_info)
"""

CHECK_TRAFFIC_TAGS = """
SELECT session_id, 'referral' AS rule_name FROM shop_sessions WHERE referral_source IS DISTINCT FROM utm_source
UNION ALL
SELECT session_id, 'medium' FROM shop_sessions
ANTI JOIN (VALUES ('google', 'organic'), ('google_ads', 'cpc'), ('facebook', 'social'), ('instagram', 'social'),
                  ('twitter', 'social'), ('newsletter', 'email'), (NULL, NULL)) channel(source, medium)
ON source IS NOT DISTINCT FROM utm_source AND medium IS NOT DISTINCT FROM utm_medium
UNION ALL
SELECT session_id, 'campaign' FROM shop_sessions
WHERE CASE utm_medium
      WHEN 'cpc' THEN regexp_full_match(utm_campaign, 'paid_search_[a-z0-9-]+_[0-9]{4}(0[1-9]|1[0-2])')
      WHEN 'email' THEN regexp_full_match(utm_campaign, 'email_[a-z0-9-]+_[0-9]{4}(0[1-9]|1[0-2])')
      ELSE utm_campaign IS NULL END IS NOT TRUE
"""

CHECK_PRODUCT_PATTERNS = """
WITH patterns(position, pattern_name, price_low, price_high, cost_low, cost_high, stock_low, stock_high) AS (VALUES
    (1, 'Electronics & Computers', 100, 2000, 0.6, 0.8, 5, 100),
    (2, 'Clothing & Fashion', 20, 200, 0.3, 0.5, 10, 200),
    (3, 'Home & Kitchen', 30, 500, 0.4, 0.6, 15, 150),
    (4, 'Sports & Outdoors', 25, 400, 0.4, 0.7, 10, 100),
    (5, 'default', 10, 100, 0.4, 0.6, 10, 100)),
judged AS (
    SELECT product_id, price, cost, stock_quantity, patterns.*
    FROM products LEFT JOIN product_categories c USING (category_id)
    JOIN patterns ON position = 5 OR contains(c.name, pattern_name)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY position) = 1)
SELECT product_id, 'price' AS rule_name, pattern_name FROM judged WHERE price NOT BETWEEN price_low AND price_high
UNION ALL
SELECT product_id, 'cost', pattern_name FROM judged
WHERE cost < price * cost_low - 0.01 OR cost > price * cost_high + 0.01
UNION ALL
SELECT product_id, 'stock', pattern_name FROM judged WHERE stock_quantity NOT BETWEEN stock_low AND stock_high
"""

CHECK_SKU_PREFIXES = r"""
SELECT product_id, sku, upper(concat(words[1][1], words[2][1])) AS expected_prefix
FROM products
JOIN (SELECT category_id, regexp_extract_all(name, '[^ \t\n\v\f\r]+') AS words
      FROM product_categories WHERE name IS NOT NULL) USING (category_id)
WHERE NOT (left(sku, -9) = expected_prefix AND regexp_full_match(right(sku, 9), '-[0-9A-F]{8}'))
"""

CHECK_CATEGORY_TREE = """
SELECT c.category_id, if(parent.category_id IS NULL, 'orphan', 'too_deep') AS rule_name,
       (SELECT count(*) FROM products WHERE category_id = c.category_id) AS product_count
FROM product_categories c LEFT JOIN product_categories parent ON parent.category_id = c.parent_category_id
WHERE c.parent_category_id IS NOT NULL AND (parent.category_id IS NULL OR parent.parent_category_id IS NOT NULL)
"""

CHECK_USER_ADDRESSES = """
SELECT user_id, count(address_id) AS address_count, count(*) FILTER (is_default) AS default_count,
       count(*) FILTER (is_default AND address_type = 'billing') AS default_billing_count
FROM shop_users LEFT JOIN user_addresses USING (user_id)
GROUP BY user_id HAVING address_count NOT BETWEEN 1 AND 3 OR default_count <> 1 OR default_billing_count <> 1
"""

CHECK_REQUIRED_AND_WIDTHS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {table.key} AS row_id, '{field.name}' AS column_name,
               if({field.name} IS NULL, 'null_required', 'too_long') AS rule_name,
               length({field.name}::VARCHAR)::INT AS text_length
        FROM {table.name} WHERE ({field.required} AND {field.name} IS NULL) OR text_length > {field.width or "NULL"}"""
    for table in STORED_TABLES
    for field in table.fields
    if field.required or field.width
)

CHECK_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {table.key} AS row_id, '{fk.name}' AS column_name,
               {fk.name} AS missing_id
        FROM {table.name} WHERE {fk.name} IS NOT NULL AND {fk.name} NOT IN (SELECT #1 FROM {fk.parent})"""
    for table in STORED_TABLES
    for fk in table.foreign_keys
)


def _duplicate_keys_sql(table: Table, source_sql: str) -> str:
    key_value = " || ', ' || ".join(f"{column}::VARCHAR" for column in table.second_key)
    return f"""SELECT '{table.name}' AS table_name, '{", ".join(table.second_key)}' AS key_columns,
                      {key_value} AS key_value, count(*) AS row_count, min({table.key}) AS first_row_id
               FROM ({source_sql}) WHERE key_value IS NOT NULL GROUP BY key_value HAVING row_count > 1"""


CHECK_SECOND_KEYS = " UNION ALL ".join(
    _duplicate_keys_sql(
        topic.table, f"FROM {topic.table.name} UNION ALL BY NAME {new_rows_sql(topic)}"
    )
    for topic in TOPICS.values()
    if topic.table.second_key
)

_WITH_LOGGED_TABLES = f"WITH wishlists AS ({INGEST_WISHLISTS}), ticket_messages AS ({INGEST_TICKET_MESSAGES}) "

CHECK_VALUE_DOMAINS = _WITH_LOGGED_TABLES + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, #1 AS row_id, '{column}' AS column_name, {column} AS bad_value
        FROM {table} WHERE {column} NOT IN {allowed}"""
    for table, domains in DOMAINS.items()
    for column, allowed in domains.items()
)

CHECK_TIME_ORDER = f"""{_WITH_LOGGED_TABLES}
SELECT * FROM (
    SELECT 'shop_sessions', session_id, timestamp_start, timestamp_end FROM shop_sessions
    UNION ALL SELECT 'cart_items', cart_item_id, added_timestamp, removed_timestamp FROM cart_items
    UNION ALL SELECT 'wishlists', wishlist_id, added_timestamp, removed_timestamp FROM wishlists
    UNION ALL SELECT 'support_tickets', ticket_id, created_at, resolved_at FROM support_tickets
    UNION ALL SELECT 'carts', cart_id, created_at, updated_at FROM carts
    UNION ALL SELECT 'shop_users', user_id, registration_date, last_login FROM shop_users
) times(table_name, row_id, first_time, second_time)
WHERE second_time < first_time OR (second_time = first_time AND table_name NOT IN ('carts', 'shop_users'))
"""

CHECK_VALUE_SHARES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{label}' AS label, {share} AS expected_pct,
               count(*) FILTER ({column}::VARCHAR = '{label}') AS row_count,
               100 * row_count / nullif(count(*), 0) AS observed_pct,
               abs(100 * row_count - {share} * count(*)) > 2 * nullif(count(*), 0) AS drifted
        FROM {table}"""
    for table, columns in EXPECTED_SHARES.items()
    for column, shares in columns.items()
    for label, share in shares.items()
)
