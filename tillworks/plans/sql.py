"""DuckDB reference queries that compute each batch job's expected output from its input, for use in tests."""

from tillworks.kpis import sql as kpis
from tillworks.quality import sql as checks
from tillworks.schema import STORED_TABLES
from tillworks.streaming import sql as consumed
from tillworks.streaming import topics

DAILY_KPIS_JOB = f"""
SELECT 'total_revenue' AS kpi, NULL::VARCHAR AS product_id, total_revenue::DOUBLE AS value FROM ({kpis.TOTAL_REVENUE})
UNION ALL SELECT 'aov', NULL, average_order_value FROM ({kpis.AVERAGE_ORDER_VALUE})
UNION ALL SELECT 'revenue_growth', NULL, revenue_growth_rate FROM ({kpis.REVENUE_GROWTH})
UNION ALL SELECT 'refund_rate', NULL, refund_rate FROM ({kpis.REFUND_RATE})
UNION ALL SELECT 'abandoned_cart_rate', NULL, abandoned_cart_rate FROM ({kpis.ABANDONED_CART_RATE})
UNION ALL SELECT 'top_selling_products', product_id, total_sales FROM ({kpis.TOP_SELLING_PRODUCTS})
UNION ALL SELECT 'low_stock_products', product_id, stock_quantity FROM ({kpis.LOW_STOCK_PRODUCTS})
UNION ALL SELECT 'product_conversion_rate', product_id, conversion_rate FROM ({kpis.PRODUCT_CONVERSION_RATE})
"""

WEEKLY_KPIS_JOB = f"""
SELECT 'sales_by_category' AS kpi, category_id AS group_key, total_revenue::DOUBLE AS value
FROM ({kpis.SALES_BY_CATEGORY})
UNION ALL SELECT 'customer_reviews', product_id, average_rating FROM ({kpis.CUSTOMER_REVIEWS})
UNION ALL SELECT 'payment_method_usage', payment_method, usage_count FROM ({kpis.PAYMENT_METHOD_USAGE})
"""

MONTHLY_KPIS_JOB = f"""
SELECT 'churn_rate' AS kpi, NULL::VARCHAR AS product_id, 'churn_rate' AS metric, churn_rate AS value
FROM ({kpis.CHURN_RATE})
UNION ALL
SELECT 'conversion_funnel', product_id,
       unnest(['views', 'cart_adds', 'purchases', 'cart_conversion', 'purchase_conversion']),
       unnest([views, cart_adds, purchases, cart_conversion, purchase_conversion])
FROM ({kpis.CONVERSION_FUNNEL})
"""

KPI_RUN_ALL_PERIODS = " UNION ALL ".join(
    f"SELECT '{run_type}' AS run_type, '{kpi}' AS kpi, count(*) AS row_count FROM ({statement})"
    for run_type, kpi, statement in (
        ("daily", "total_revenue", kpis.TOTAL_REVENUE),
        ("daily", "aov", kpis.AVERAGE_ORDER_VALUE),
        ("daily", "revenue_growth", kpis.REVENUE_GROWTH),
        ("daily", "refund_rate", kpis.REFUND_RATE),
        ("daily", "abandoned_cart_rate", kpis.ABANDONED_CART_RATE),
        ("daily", "top_selling_products", kpis.TOP_SELLING_PRODUCTS),
        ("daily", "low_stock_products", kpis.LOW_STOCK_PRODUCTS),
        ("daily", "product_conversion_rate", kpis.PRODUCT_CONVERSION_RATE),
        ("weekly", "sales_by_category", kpis.SALES_BY_CATEGORY),
        ("weekly", "customer_reviews", kpis.CUSTOMER_REVIEWS),
        ("weekly", "payment_method_usage", kpis.PAYMENT_METHOD_USAGE),
        ("monthly", "churn_rate", kpis.CHURN_RATE),
        ("monthly", "conversion_funnel", kpis.CONVERSION_FUNNEL),
    )
)

MONTHLY_SALES_EXPORT = """
SELECT year(created_at)::INT AS year, month(created_at)::INT AS month, count(*) AS item_count,
       sum(quantity)::BIGINT AS total_quantity, sum(unit_price::DECIMAL(21,2) * quantity)::DECIMAL(31,2) AS revenue
FROM order_items GROUP BY ALL
"""

_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS n FROM {table.name}"
    for table in STORED_TABLES
)

SNAPSHOT_MIGRATION = f"""
SELECT table_name, n AS source_rows, n AS target_rows, row_number() OVER (ORDER BY n DESC, table_name)::INT AS size_rank
FROM ({_TABLE_SIZES})
"""

CATALOG_REGISTRATION = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,
               '{field.spark_type.simpleString()}' AS data_type, count(*) AS row_count,
               count({field.name}) AS filled_count
        FROM {table.name}"""
    for table in STORED_TABLES
    for ordinal, field in enumerate(table.fields, start=1)
)

QUALITY_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS findings FROM ({statement})"
    for name, statement in {
        "order_amounts": checks.CHECK_ORDER_AMOUNTS,
        "item_lines": checks.CHECK_ITEM_LINES,
        "ticket_scores": checks.CHECK_TICKET_SCORES,
        "durations": checks.CHECK_DURATIONS,
        "device_profiles": checks.CHECK_DEVICE_PROFILES,
        "traffic_tags": checks.CHECK_TRAFFIC_TAGS,
        "product_patterns": checks.CHECK_PRODUCT_PATTERNS,
        "sku_prefixes": checks.CHECK_SKU_PREFIXES,
        "category_tree": checks.CHECK_CATEGORY_TREE,
        "user_addresses": checks.CHECK_USER_ADDRESSES,
        "required_and_widths": checks.CHECK_REQUIRED_AND_WIDTHS,
        "references": checks.CHECK_REFERENCES,
        "second_keys": checks.CHECK_SECOND_KEYS,
        "value_domains": checks.CHECK_VALUE_DOMAINS,
        "time_order": checks.CHECK_TIME_ORDER,
        "value_shares": f"FROM ({checks.CHECK_VALUE_SHARES}) WHERE drifted",
    }.items()
)

DATABASE_ROUND_TRIP = "SELECT * FROM order_items"

LOAD_CATEGORIES = consumed.upserted_table_sql(topics.PRODUCT_CATEGORIES)

_KNOWN_CATEGORY = (
    "category_id IS NULL OR category_id IN (SELECT category_id FROM product_categories)"
)
_KNOWN_USER = "user_id IS NULL OR user_id IN (SELECT user_id FROM shop_users)"

LOAD_PRODUCTS = f"""
SELECT * EXCLUDE (ratings) FROM products
UNION ALL
SELECT product_id, sku, name, description, category_id, price, cost, stock_quantity, is_active, created_at, updated_at
FROM ({consumed.sequential_dedup_sql(topics.PRODUCTS, _KNOWN_CATEGORY)})
"""

LOAD_USERS = f"""
SELECT * EXCLUDE (demographics) FROM shop_users
UNION ALL
SELECT user_id, email, sha256(password), first_name, last_name, registration_date, last_login, is_active,
       preferences, registration_date, coalesce(last_login, registration_date)
FROM ({consumed.sequential_dedup_sql(topics.USERS)})
"""

LOAD_DEMOGRAPHICS_AND_ADDRESSES = f"""
WITH stored AS (SELECT user_id, demographics.* FROM shop_users WHERE demographics IS NOT NULL),
records AS (
    SELECT 'age_range' AS report, age_range AS bucket, user_id FROM stored
    UNION ALL
    SELECT 'age_range', age_range, user_id
    FROM ({consumed.first_arrivals_sql(topics.USER_DEMOGRAPHICS, _KNOWN_USER)}) ANTI JOIN stored USING (demographic_id)
    UNION ALL
    SELECT 'address_type', address_type, user_id FROM user_addresses
    UNION ALL
    SELECT 'address_type', address_type, user_id
    FROM ({consumed.first_arrivals_sql(topics.USER_ADDRESSES, _KNOWN_USER)}) ANTI JOIN user_addresses USING (address_id)
)
SELECT * EXCLUDE (total), ((20000 * row_count + total) // (2 * total) * 0.01)::DECIMAL(5,2) AS percentage
FROM (SELECT report, bucket, count(*) AS row_count, count(DISTINCT user_id) AS unique_users,
             sum(count(*)) OVER (PARTITION BY report) AS total
      FROM records GROUP BY report, bucket)
"""

TOPICS_TO_KPIS = f"""
WITH final_carts AS ({consumed.INGEST_CARTS}),
final_orders AS ({consumed.INGEST_ORDERS}),
final_items AS (SELECT *, unit_price::DECIMAL(21,2) * quantity AS revenue FROM ({consumed.INGEST_ORDER_ITEMS}))
SELECT (SELECT sum(revenue)::DECIMAL(31,2) FROM final_items) AS total_revenue,
       (SELECT sum(revenue)::DOUBLE / nullif(count(DISTINCT order_id), 0)
        FROM final_items JOIN final_orders USING (order_id)) AS average_order_value,
       (SELECT 100 * count(*) FILTER (lower(status) = 'refunded') / nullif(count(*), 0)
        FROM final_orders) AS refund_rate,
       (SELECT 100 * count(*) FILTER (lower(status) = 'abandoned') / nullif(count(*), 0)
        FROM final_carts) AS abandoned_cart_rate,
       (SELECT 100 * count(*) FILTER (n = 1) / sum(n)
        FROM (SELECT count(*) AS n FROM final_orders GROUP BY user_id)) AS churn_rate
"""

_ALL_ROWS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, {table.key} AS row_id FROM {table.name}"
    for table in STORED_TABLES
)
_ALL_REFERENCES = " UNION ALL ".join(
    f"SELECT '{table.name}', {table.key}, '{fk.parent}', {fk.name} FROM {table.name} WHERE {fk.name} NOT NULL"
    for table in STORED_TABLES
    for fk in table.foreign_keys
)

RELOAD_DATABASE = f"""
WITH RECURSIVE all_rows AS ({_ALL_ROWS}), links(child_table, child_id, table_name, row_id) AS ({_ALL_REFERENCES}),
refused(table_name, row_id, outcome) AS (
    SELECT child_table, child_id, 'missing_parent' FROM links ANTI JOIN all_rows USING (table_name, row_id)
    UNION SELECT child_table, child_id, 'parent_refused' FROM links JOIN refused USING (table_name, row_id))
SELECT table_name, row_id, coalesce(min(outcome), 'copied') AS outcome
FROM all_rows LEFT JOIN refused USING (table_name, row_id) GROUP BY ALL
"""


def _main_columns_sql(topic: topics.Topic) -> str:
    columns = "user_id product_id quantity status total_amount tax_amount payment_method created_at updated_at".split()
    projection = ", ".join(
        name if name in topic.columns else f"NULL AS {name}" for name in columns
    )
    query = (
        consumed.upserted_table_sql(topic)
        if topic.table in STORED_TABLES
        else consumed.first_arrivals_sql(topic)
    )
    return f"SELECT '{topic.name}' AS topic, {topic.key} AS row_id, {projection} FROM ({query})"


INGEST_INTO_DATABASE = " UNION ALL ".join(map(_main_columns_sql, topics.EVENT_TOPICS))
