"""DuckDB reference queries for `tillwise.plans.pricing`."""

from tillwise.plans.shared_sql import CLEANING_CTES, PRODUCTS, seasonal_factor

REVENUE_FORMULA = f"base_price::DOUBLE * quantity * (1 - discount_pct) * {seasonal_factor('month(date)')}"

FLAT_CATALOG = f"SELECT * FROM {PRODUCTS}"

ORDERS_WITH_PRODUCTS = f"""
SELECT category, slot, * EXCLUDE (category, slot)
FROM order_requests JOIN {PRODUCTS} USING (category, slot)"""

PRICED_ORDERS = f"""
SELECT order_no, printf('TXN%05d', order_no) AS transaction_id, date::VARCHAR AS date,
       printf('CUST%05d', customer_no) AS customer_id, product_name, category, quantity, base_price,
       discount_pct, {seasonal_factor("month(date)")} AS seasonal_factor,
       round_even({REVENUE_FORMULA} / 1000, 0) * 1000 AS revenue
FROM (SELECT *, DATE '2023-01-01' + day_offset AS date FROM ({ORDERS_WITH_PRODUCTS}))"""

PRICE_ISSUES = f"""
WITH listed AS (
    SELECT category, product_name, slot, base_price AS list_price FROM {PRODUCTS}
    QUALIFY row_number() OVER (PARTITION BY category, product_name ORDER BY slot) = 1)
SELECT transaction_id,
       CASE WHEN slot IS NULL THEN 'unlisted'
            WHEN base_price <> list_price THEN 'price'
            WHEN abs(revenue - {REVENUE_FORMULA}) > 1000 THEN 'revenue' END AS issue,
       base_price, list_price, revenue, {REVENUE_FORMULA} AS expected_revenue
FROM posted_transactions LEFT JOIN listed USING (category, product_name)
WHERE issue IS NOT NULL"""

MISSING_REVENUE = f"""
WITH {CLEANING_CTES}
SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS missing_rows,
       count({REVENUE_FORMULA}) AS priced_rows, coalesce(sum({REVENUE_FORMULA}), 0) AS estimated_revenue
FROM typed WHERE revenue IS NULL AND date IS NOT NULL GROUP BY ALL"""
