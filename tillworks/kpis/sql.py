"""DuckDB SQL versions of the KPI queries, used as an independent reference in tests."""

TOTAL_REVENUE = "SELECT sum(unit_price::DECIMAL(21,2) * quantity)::DECIMAL(31,2) AS total_revenue FROM order_items"

AVERAGE_ORDER_VALUE = """
SELECT sum(unit_price::DECIMAL(21,2) * quantity)::DOUBLE / nullif(count(DISTINCT order_id), 0) AS average_order_value
FROM order_items JOIN shop_orders USING (order_id)
"""

REVENUE_GROWTH = """
WITH lines AS (SELECT created_at, unit_price::DECIMAL(21,2) * quantity AS revenue FROM order_items)
SELECT (sum(revenue) FILTER (created_at >= '2023-12-01'))::DECIMAL(31,2) AS current_revenue,
       (sum(revenue) FILTER (created_at < '2023-12-01'))::DECIMAL(31,2) AS previous_revenue,
       (current_revenue - previous_revenue)::DOUBLE / nullif(previous_revenue, 0)::DOUBLE AS revenue_growth_rate
FROM lines
"""

REFUND_RATE = """
SELECT 100 * count(*) FILTER (lower(status) = 'refunded') / nullif(count(*), 0) AS refund_rate FROM shop_orders
"""

ABANDONED_CART_RATE = """
SELECT (SELECT 100 * count(*) FILTER (lower(status) = 'abandoned') / nullif(count(*), 0)
        FROM carts) AS abandoned_cart_rate,
       (SELECT 100 * count(*) FILTER (lower(status) = 'abandoned') / nullif(count(*), 0)
        FROM cart_items LEFT JOIN carts USING (cart_id)) AS abandoned_item_rate
"""

TOP_SELLING_PRODUCTS = """
SELECT product_id, total_sales,
       row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product_id) AS sales_rank,
       products.* EXCLUDE (product_id, ratings)
FROM (SELECT product_id, sum(quantity)::BIGINT AS total_sales FROM order_items GROUP BY product_id)
JOIN products USING (product_id)
"""

LOW_STOCK_PRODUCTS = (
    "SELECT * EXCLUDE (ratings) FROM products WHERE stock_quantity < 10"
)

PRODUCT_CONVERSION_RATE = """
SELECT product_id, views, orders, 100 * orders / views AS conversion_rate
FROM (SELECT product_id, count(*) AS views FROM product_views GROUP BY product_id)
JOIN (SELECT product_id, count(*) AS orders FROM order_items GROUP BY product_id) USING (product_id)
"""

SALES_BY_CATEGORY = """
SELECT category_id, sum(unit_price::DECIMAL(21,2) * quantity)::DECIMAL(31,2) AS total_revenue
FROM order_items JOIN products USING (product_id)
GROUP BY category_id
"""

CUSTOMER_REVIEWS = """
SELECT product_id, sum(stars)::BIGINT AS total_ratings, count(stars) AS num_ratings, avg(stars) AS average_rating
FROM products LEFT JOIN (SELECT product_id, unnest(ratings) AS stars FROM products) USING (product_id)
GROUP BY product_id
"""

PAYMENT_METHOD_USAGE = "SELECT payment_method, count(*) AS usage_count FROM shop_orders GROUP BY payment_method"

CHURN_RATE = """
SELECT 100 * count(*) FILTER (n = 1) / sum(n) AS churn_rate,
       100 * count(*) FILTER (n = 1) / nullif(count(*), 0) AS customer_churn_rate
FROM (SELECT count(*) AS n FROM shop_orders GROUP BY user_id)
"""

CONVERSION_FUNNEL = """
SELECT product_id, views, cart_adds, purchases,
       100 * cart_adds / views AS cart_conversion, 100 * purchases / cart_adds AS purchase_conversion
FROM (SELECT product_id, count(*) AS views FROM product_views GROUP BY product_id)
JOIN (SELECT product_id, count(*) AS cart_adds FROM cart_items GROUP BY product_id) USING (product_id)
JOIN (SELECT product_id, count(*) AS purchases FROM order_items GROUP BY product_id) USING (product_id)
"""
