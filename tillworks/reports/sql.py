"""DuckDB reference queries that the tests use to independently verify the master data reports."""

USER_STATISTICS = """
SELECT count(*) AS total_users, count(*) FILTER (is_active) AS active_users, count(last_login) AS logged_in_users,
       ((2000 * active_users + total_users) // nullif(2 * total_users, 0) * 0.1)::DECIMAL(4,1) AS active_pct,
       ((2000 * logged_in_users + total_users) // nullif(2 * total_users, 0) * 0.1)::DECIMAL(4,1) AS logged_in_pct,
       min(registration_date) AS earliest_registration, max(registration_date) AS latest_registration
FROM shop_users
"""

DEMOGRAPHICS_DISTRIBUTION = """
SELECT age_range, n AS user_count, ((20000 * n + total) // (2 * total) * 0.01)::DECIMAL(5,2) AS percentage
FROM (SELECT demographics.age_range, count(*) AS n, sum(count(*)) OVER () AS total
      FROM shop_users WHERE demographics IS NOT NULL GROUP BY 1)
"""

ADDRESS_DISTRIBUTION = """
SELECT address_type, count(*) AS address_count, count(DISTINCT user_id) AS unique_users
FROM user_addresses GROUP BY address_type
"""

PRODUCTS_PER_CATEGORY = """
SELECT c.name, count(product_id) AS product_count, sum(price)::DOUBLE / count(price) AS avg_price,
       sum(stock_quantity)::BIGINT AS total_stock
FROM product_categories c LEFT JOIN products USING (category_id)
GROUP BY c.name
"""

CATEGORY_TREE = """
SELECT root.category_id AS root_id, root.name AS main_category,
       child.category_id AS child_id, child.name AS subcategory, child.description
FROM product_categories root LEFT JOIN product_categories child ON child.parent_category_id = root.category_id
WHERE root.parent_category_id IS NULL
"""
