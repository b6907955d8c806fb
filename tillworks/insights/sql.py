"""DuckDB SQL versions of the dashboard queries, used as an independent reference in tests."""

from tillworks.streaming import topics
from tillworks.streaming.sql import first_arrivals_sql, new_rows_sql

_ORDER_LINES_SUBQUERY = (
    "(SELECT *, unit_price::DECIMAL(21,2) * quantity AS amount FROM order_items)"
)

REVENUE_BY_PERIOD = f"""
WITH periods AS (
    SELECT grain, date_trunc(grain, created_at)::DATE AS period_start, sum(amount)::DECIMAL(31,2) AS revenue,
           count(DISTINCT order_id) AS order_count
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {_ORDER_LINES_SUBQUERY})
    WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT now.*, now.revenue::DOUBLE / nullif(now.order_count, 0) AS revenue_per_order,
       (now.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0)::DOUBLE AS growth_rate
FROM periods now LEFT JOIN periods earlier
ON earlier.grain = now.grain AND earlier.period_start = now.period_start - ('1 ' || now.grain)::INTERVAL
"""

CATEGORY_MARGINS = f"""
SELECT category_id, sum(amount - coalesce(discount_amount, 0))::DECIMAL(31,2) AS net_revenue,
       sum(cost::DECIMAL(21,2) * quantity)::DECIMAL(31,2) AS cost_of_goods,
       100 * (net_revenue - cost_of_goods)::DOUBLE / nullif(net_revenue, 0)::DOUBLE AS margin_pct
FROM {_ORDER_LINES_SUBQUERY} JOIN products USING (product_id) WHERE amount IS NOT NULL AND cost IS NOT NULL GROUP BY category_id
"""

CATEGORY_REVENUE_ROLLUP = f"""
WITH RECURSIVE subtree(category_id, member) AS (
    SELECT category_id, category_id FROM product_categories
    UNION
    SELECT subtree.category_id, child.category_id
    FROM subtree JOIN product_categories child ON child.parent_category_id = member),
sales AS (SELECT category_id AS member, sum(amount) AS amount FROM {_ORDER_LINES_SUBQUERY} JOIN products USING (product_id) GROUP BY 1)
SELECT category_id, name, count(*) AS subtree_size,
       coalesce(sum(amount) FILTER (member = category_id), 0)::DECIMAL(31,2) AS own_revenue,
       coalesce(sum(amount), 0)::DECIMAL(31,2) AS subtree_revenue
FROM product_categories JOIN subtree USING (category_id) LEFT JOIN sales USING (member)
GROUP BY category_id, name
"""

PRODUCT_SCORECARD = f"""
WITH cards AS (
    SELECT product_id, category_id,
           (SELECT count(*) FROM product_views WHERE product_id = p.product_id) AS views,
           (SELECT count(*) FROM cart_items WHERE product_id = p.product_id) AS cart_adds,
           (SELECT count(*) FROM order_items WHERE product_id = p.product_id) AS purchases,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM order_items WHERE product_id = p.product_id) AS units_sold,
           (SELECT coalesce(sum(amount), 0)::DECIMAL(31,2) FROM {_ORDER_LINES_SUBQUERY} WHERE product_id = p.product_id) AS revenue
    FROM products p)
SELECT cards.*, 100 * purchases / nullif(views, 0) AS conversion_rate, list_avg(ratings) AS average_rating,
       coalesce(stock_quantity < 10, false) AS low_stock,
       row_number() OVER (PARTITION BY cards.category_id ORDER BY revenue DESC, product_id) AS category_rank
FROM cards JOIN products USING (product_id)
"""

BOUGHT_TOGETHER = """
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM entries) / (a.orders * b.orders) AS lift
FROM entries a JOIN entries b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 2
"""

CUSTOMER_SUMMARY = f"""
SELECT user_id, demographics.age_range,
       floor((epoch_us(last_login) - epoch_us(registration_date)) / 86400000000)::INT AS login_days,
       (SELECT count(*) FROM shop_sessions WHERE user_id = u.user_id) AS session_count,
       (SELECT count(*) FROM shop_orders WHERE user_id = u.user_id) AS order_count,
       (SELECT count(*) FROM carts WHERE user_id = u.user_id AND lower(status) = 'abandoned') AS abandoned_carts,
       (SELECT coalesce(sum(amount), 0)::DECIMAL(31,2) FROM shop_orders JOIN {_ORDER_LINES_SUBQUERY} USING (order_id)
        WHERE user_id = u.user_id) AS revenue,
       (SELECT count(*) FROM support_tickets
        WHERE user_id = u.user_id AND status IN ('Open', 'In Progress')) AS open_tickets,
       (SELECT max(created_at) FROM shop_orders WHERE user_id = u.user_id) AS last_order_at,
       (SELECT avg(satisfaction_score) FROM support_tickets WHERE user_id = u.user_id) AS avg_satisfaction
FROM shop_users u
"""

COHORT_RETENTION = """
WITH dated AS (
    SELECT user_id, date_trunc('month', created_at)::DATE AS month,
           date_trunc('month', min(created_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS month_offset, cohort_users,
       count(DISTINCT user_id) AS active_users, 100 * active_users / cohort_users AS retention_pct
FROM dated JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""


def _build_preference_sql(path: str) -> str:
    return f"if(json_type(doc, '$.{path}') IN ('OBJECT', 'ARRAY'), NULL, json_extract_string(doc, '$.{path}'))"


USER_PREFERENCE_SEGMENTS = f"""
SELECT {_build_preference_sql("language")} AS language, {_build_preference_sql("currency")} AS currency, {_build_preference_sql("theme")} AS theme,
       count(*) AS user_count,
       count(*) FILTER ({_build_preference_sql("email_notifications")} = 'true') AS email_notifications,
       count(*) FILTER ({_build_preference_sql("marketing.promotions")} = 'true') AS promotions,
       count(*) FILTER ({_build_preference_sql("marketing.newsletters")} = 'true') AS newsletters,
       count(*) FILTER ({_build_preference_sql("marketing.product_updates")} = 'true') AS product_updates
FROM (SELECT if(json_valid(preferences), preferences, NULL) AS doc FROM shop_users) GROUP BY 1, 2, 3
"""

CHANNEL_FUNNEL = f"""
WITH placed AS (SELECT session_id, order_id FROM carts JOIN shop_orders USING (cart_id)),
visits AS (
    SELECT utm_medium, device_type,
           session_id IN (SELECT session_id FROM product_views) AS has_view,
           session_id IN (SELECT session_id FROM carts) AS has_cart,
           session_id IN (SELECT session_id FROM placed) AS has_order,
           (SELECT sum(amount) FROM placed JOIN {_ORDER_LINES_SUBQUERY} USING (order_id) WHERE session_id = s.session_id) AS amount
    FROM shop_sessions s)
SELECT utm_medium, device_type, count(*) AS session_count, count(*) FILTER (has_view) AS viewing_sessions,
       count(*) FILTER (has_cart) AS cart_sessions, count(*) FILTER (has_order) AS ordering_sessions,
       coalesce(sum(amount), 0)::DECIMAL(31,2) AS revenue, 100 * ordering_sessions / session_count AS conversion_rate
FROM visits GROUP BY utm_medium, device_type
"""

PEAK_HOUR_TRAFFIC = """
SELECT *, 100 * session_count / sum(session_count) OVER (PARTITION BY year_month) AS share_pct
FROM (SELECT strftime(timestamp_start, '%Y%m') AS year_month, hour(timestamp_start)::INT AS hour_of_day,
             hour(timestamp_start) BETWEEN 18 AND 22 AS is_peak,
             count(*) AS session_count, count(DISTINCT user_id) AS unique_users
      FROM shop_sessions WHERE timestamp_start IS NOT NULL GROUP BY 1, 2, 3)
"""

SUPPORT_PERFORMANCE = """
SELECT issue_type, priority, count(*) AS ticket_count,
       count(*) FILTER (status IN ('Open', 'In Progress')) AS open_tickets,
       avg(epoch_us(resolved_at) - epoch_us(created_at)) FILTER (resolved_at >= created_at) / 3600000000
           AS avg_hours_to_resolve,
       avg(satisfaction_score) FILTER (satisfaction_score BETWEEN 1 AND 5) AS avg_satisfaction
FROM support_tickets GROUP BY issue_type, priority
"""

# Exact baselines for validating the two approximate queries.
EXACT_PRODUCT_REACH = """
SELECT product_id, count(*) AS views, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM product_views LEFT JOIN shop_sessions USING (session_id) WHERE product_id IS NOT NULL GROUP BY product_id
"""

SORTED_ORDER_VALUES = f"""
SELECT date_trunc('month', created_at)::DATE AS order_month, list(value ORDER BY value) AS order_values
FROM shop_orders JOIN (SELECT order_id, sum(amount) AS value FROM {_ORDER_LINES_SUBQUERY} GROUP BY order_id) USING (order_id)
WHERE value IS NOT NULL AND created_at IS NOT NULL GROUP BY order_month
"""

RECONCILE_ORDER_TOTALS = f"""
WITH lines AS (
    SELECT order_id, count(*) AS n, count(amount) AS priced, sum(amount) AS amount FROM {_ORDER_LINES_SUBQUERY} GROUP BY order_id)
SELECT coalesce(o.order_id, lines.order_id) AS order_id, total_amount, coalesce(n, 0) AS line_count,
       coalesce(amount, 0)::DECIMAL(31,2) AS line_total, total_amount - line_total AS difference,
       CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN n IS NULL THEN 'no_lines'
            WHEN total_amount IS NULL OR priced < n THEN 'incomplete'
            WHEN difference = 0 THEN 'match' ELSE 'differs' END AS verdict
FROM shop_orders o FULL JOIN lines ON o.order_id = lines.order_id
"""

WISHLIST_CONVERSION = f"""
WITH all_orders AS (FROM shop_orders UNION ALL BY NAME {new_rows_sql(topics.ORDERS)}),
all_lines AS (FROM order_items UNION ALL BY NAME {new_rows_sql(topics.ORDER_ITEMS)}),
entries AS (
    SELECT product_id, (SELECT min(epoch_us(o.created_at)) FROM all_orders o JOIN all_lines line USING (order_id)
                        WHERE o.user_id = wish.user_id AND line.product_id = wish.product_id
                          AND o.created_at >= wish.added_timestamp) - epoch_us(added_timestamp) AS wait
    FROM ({first_arrivals_sql(topics.WISHLISTS)}) wish)
SELECT product_id, count(*) AS entry_count, count(wait) AS bought_count,
       100 * count(wait) / count(*) AS conversion_rate, avg(wait) / 3600e6 AS avg_wait_hours
FROM entries GROUP BY product_id
"""
