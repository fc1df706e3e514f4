"""DuckDB reference queries that compute each stream's expected result from the full tables."""

from tillwise.plans.exchange_sql import DELIVERIES
from tillwise.plans.ledger_sql import CORRECTION_STEPS
from tillwise.plans.pricing_sql import PRICED_ORDERS
from tillwise.plans.shared_sql import CLEANING_CTES, ORDER_MEASURES, SALES, day, number

CURRENT_SALES = f"WITH {CLEANING_CTES} SELECT * FROM first_sales"

CURRENT_CORRECTED_SALES = (
    f"WITH {CORRECTION_STEPS} SELECT * EXCLUDE (origin) FROM corrected"
)

DASHBOARD_TOTALS = f"""
SELECT category, channel, year, month, {ORDER_MEASURES},
       coalesce(sum(revenue) FILTER (is_weekend), 0) AS weekend_revenue
FROM {SALES} WHERE category IS NOT NULL AND channel IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""

DAILY_DEFECT_COUNTS = f"""
SELECT received_day, count(*) AS row_count, count(*) FILTER (city IS NULL) AS null_city,
       count(*) FILTER (amount IS NULL) AS no_revenue, count(*) FILTER (amount < 0) AS return_rows,
       count(date) - count(sale_day) AS bad_dates,
       count(*) FILTER (received_day - sale_day > 2) AS late_rows
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_day,
             {day("date")} AS sale_day, {number("revenue")} AS amount
      FROM raw_transactions)
GROUP BY received_day"""

SLIDING_TOP_PRODUCTS = """
SELECT window_start,
       row_number() OVER (PARTITION BY window_start
                          ORDER BY sum(revenue) DESC, product_name)::INT AS position,
       product_name, count(*) AS orders, sum(revenue) AS revenue
FROM (SELECT *, date_trunc('week', date)::DATE - unnest([0, 7, 14, 21]) AS window_start
      FROM posted_transactions WHERE date IS NOT NULL AND product_name IS NOT NULL)
GROUP BY window_start, product_name QUALIFY position <= 10"""

DAILY_MESSAGE_TOTALS = f"""
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(*) AS messages,
       count(*) FILTER (NOT readable) AS unreadable, count(*) FILTER (revenue >= 0) AS sale_rows,
       count(*) FILTER (revenue < 0) AS return_rows, coalesce(sum(revenue), 0) AS net_revenue
FROM (SELECT DISTINCT * FROM {DELIVERIES}) GROUP BY ALL"""

DAILY_ORDER_INTAKE = f"""
SELECT date::DATE AS date, category, count(*) AS orders,
       count(*) - count(revenue) AS unpriced_orders, coalesce(sum(revenue), 0) AS revenue
FROM ({PRICED_ORDERS}) WHERE date IS NOT NULL GROUP BY ALL"""
