"""DuckDB reference queries for `tillwise.plans.dashboard` and `tillwise.plans.refresh`."""

from tillwise.domains import MONTHS
from tillwise.plans.profiling_sql import CHANNELS_AS_FIRST_SEEN, SORTED_CATEGORIES
from tillwise.plans.report_sql import top_products_sql
from tillwise.plans.shared_sql import (
    CLEANING_CTES,
    FIELD_LIST,
    MONTH_LIST,
    ORDER_MEASURES,
    RAW_AMOUNTS,
    SALES,
    SEGMENT_LIST,
    WEEKDAY_LIST,
    labels,
    format_rupiah,
    percentage,
)

_MONTHS = labels(MONTH_LIST, "month_name")
_SEGMENTS = labels(SEGMENT_LIST, "customer_segment")
_WEEKDAYS = labels(WEEKDAY_LIST, "day_of_week")
_HEATMAP_CELLS = (
    f"(SELECT day_of_week, unnest({MONTH_LIST}) AS month_name FROM {_WEEKDAYS})"
)


def _return_rate(source: str) -> str:
    rate = percentage("count(*) FILTER (revenue < 0)", "count(*)")
    return f"SELECT {rate} AS return_rate_pct FROM {source}"


def panels_sql(unfiltered_source: str, product_measures: str = ORDER_MEASURES) -> str:
    """Build the query for all dashboard panels over a table or CTE named ``sliced``."""
    return f"""
    SELECT 'kpi' AS panel, 'total' AS item, '' AS sub_item, {ORDER_MEASURES},
           ({_return_rate(unfiltered_source)}) AS pct
    FROM sliced
    UNION ALL
    SELECT 'month', month_name, '', {ORDER_MEASURES}, NULL
    FROM {_MONTHS} LEFT JOIN sliced USING (month_name) GROUP BY month_name
    UNION ALL
    SELECT 'category', category, '', {ORDER_MEASURES},
           {percentage("sum(revenue)", "sum(sum(revenue)) OVER ()")}
    FROM sliced WHERE category IS NOT NULL GROUP BY category
    UNION ALL
    SELECT 'segment', customer_segment, '', {ORDER_MEASURES}, NULL
    FROM {_SEGMENTS} LEFT JOIN sliced USING (customer_segment) GROUP BY customer_segment
    UNION ALL
    SELECT 'heatmap', day_of_week[:3], month_name, {ORDER_MEASURES}, NULL
    FROM {_HEATMAP_CELLS} LEFT JOIN sliced USING (day_of_week, month_name)
    GROUP BY day_of_week, month_name
    UNION ALL (
        SELECT 'product', product_name, category, {product_measures}, NULL
        FROM sliced WHERE product_name IS NOT NULL AND category IS NOT NULL
        GROUP BY product_name, category
        ORDER BY sum(revenue) DESC, product_name, category LIMIT 10)"""


DASHBOARD_SNAPSHOT = f"""
WITH sliced AS (SELECT * FROM {SALES} WHERE category = 'Gadgets' AND channel = 'Newsletter')
{panels_sql("posted_transactions")}"""

OPENING_VIEW = (
    f"WITH {CLEANING_CTES}, sliced AS (SELECT * FROM clean) {panels_sql('clean')}"
)


def filter_options_sql(categories_sql: str, channels_sql: str) -> str:
    """Build the filter options query from category and channel subqueries with a ``position``."""
    return f"""
SELECT unnest(['category', 'channel', 'quarter']) AS dimension, 0 AS position,
       'All' AS label, 'All' AS value
UNION ALL SELECT 'category', position, category, category FROM ({categories_sql})
UNION ALL SELECT 'channel', position, channel, channel FROM ({channels_sql})
UNION ALL SELECT 'quarter', q::INT, 'Q' || q, q::VARCHAR FROM range(1, 5) AS quarters(q)"""


FILTER_OPTIONS = filter_options_sql(SORTED_CATEGORIES, CHANNELS_AS_FIRST_SEEN)

# Omits the JSON record column because its exact serialization is unspecified.
SLICE_TOP_PRODUCTS = top_products_sql(
    f"(FROM {SALES} WHERE category = 'House & Garden' AND channel = 'Web Shop' AND quarter = 1)"
)

SLICED_TRANSACTIONS = (
    f"SELECT {FIELD_LIST} FROM {SALES} WHERE category = 'Apparel' AND quarter = 4"
)

SALES_OF_YEAR = f"SELECT {FIELD_LIST} FROM {SALES} WHERE year = 2023"

WEEKEND_SALES = f"SELECT {FIELD_LIST} FROM {SALES} WHERE is_weekend"

RETURN_RATE = _return_rate(RAW_AMOUNTS)


def _kpi_cards_sql(sales_source: str, return_rate_source: str) -> str:
    return f"""
    WITH figures AS (SELECT {ORDER_MEASURES}, ({_return_rate(return_rate_source)}) AS rate FROM {sales_source})
    SELECT 'Total Revenue' AS title, revenue AS value, {format_rupiah("revenue", "B", 2)} AS label
    FROM figures
    UNION ALL SELECT 'Total Orders', orders, format('{{:,}}', orders) FROM figures
    UNION ALL SELECT 'Avg Order Value', aov, {format_rupiah("aov", "K")} FROM figures
    UNION ALL SELECT 'Return Rate', rate, printf('%.1f%%', rate) FROM figures"""


KPI_CARDS = _kpi_cards_sql(f"{SALES} WHERE quarter = 4", RAW_AMOUNTS)

KPI_SUMMARY = _kpi_cards_sql("posted_transactions", "posted_transactions")

MONTHLY_REVENUE_DENSE = f"""
SELECT position AS month, month_name, coalesce(sum(revenue), 0) AS revenue
FROM {_MONTHS} LEFT JOIN {SALES} USING (month_name) GROUP BY ALL"""

CATEGORY_REVENUE_SHARE = f"""
SELECT category, sum(revenue) AS revenue,
       {percentage("sum(revenue)", "sum(sum(revenue)) OVER ()")} AS share_pct
FROM posted_transactions WHERE category IS NOT NULL GROUP BY category"""

SEGMENT_REVENUE_DENSE = f"""
SELECT customer_segment, position, coalesce(sum(revenue), 0) AS revenue
FROM {_SEGMENTS} LEFT JOIN posted_transactions USING (customer_segment) GROUP BY ALL"""

_MONTH_PIVOT_COLUMNS = ", ".join(
    f"""coalesce(sum(revenue) FILTER (month_name = '{month}'), 0) / 1e6 AS "{month.lower()}" """
    for month in MONTHS
)

WEEKDAY_MONTH_HEATMAP_DENSE = f"""
SELECT day_of_week[:3] AS weekday, position, {_MONTH_PIVOT_COLUMNS}
FROM {_WEEKDAYS}
LEFT JOIN (SELECT * FROM {SALES} WHERE channel = 'Web Shop' AND quarter = 2) USING (day_of_week)
GROUP BY ALL"""

QUARTERLY_REVENUE_DENSE = f"""
SELECT quarter, position, coalesce(sum(revenue), 0) AS revenue
FROM {labels("[1, 2, 3, 4]", "quarter")} LEFT JOIN {SALES} USING (quarter) GROUP BY ALL"""

NEW_AND_LOYAL_REVENUE = f"""
SELECT customer_segment, position, sum(revenue) AS revenue
FROM {labels("['New', 'Loyal']", "customer_segment")}
JOIN posted_transactions USING (customer_segment) GROUP BY ALL"""

# Explode each sale into one row per matching filter combination, including 'All'.
_SLICE_CTES = f"""
by_category AS (
    SELECT * REPLACE (unnest(list_distinct(['All', category])) AS category),
           category AS product_category
    FROM {SALES}),
by_channel AS (
    SELECT * REPLACE (unnest(list_distinct(['All', channel])) AS channel) FROM by_category),
shown AS (
    SELECT * REPLACE (unnest(list_distinct(['All', quarter::VARCHAR])) AS quarter)
    FROM by_channel)"""

KPI_CUBE = f"""
WITH {_SLICE_CTES},
categories AS (SELECT category FROM shown UNION SELECT 'All'),
channels AS (SELECT list(channel) FROM (SELECT channel FROM shown UNION SELECT 'All')),
settings AS (
    SELECT *, unnest(['All', '1', '2', '3', '4']) AS quarter
    FROM (SELECT category, unnest((FROM channels)) AS channel FROM categories))
SELECT category, channel, quarter, {ORDER_MEASURES}, coalesce(sum(margin_est), 0) AS margin_est
FROM settings LEFT JOIN shown USING (category, channel, quarter) GROUP BY ALL"""

PANEL_CUBE = f"""
WITH {_SLICE_CTES},
items AS (
    SELECT 'month' AS panel, month_name AS item FROM {_MONTHS}
    UNION ALL SELECT 'segment', customer_segment FROM {_SEGMENTS}
    UNION ALL SELECT 'heatmap', day_of_week[:3] || ' ' || month_name FROM {_HEATMAP_CELLS}),
cells AS (
    SELECT *, unnest((SELECT list(items) FROM items), recursive := true)
    FROM (SELECT DISTINCT category, channel, quarter FROM shown)),
placed AS (
    SELECT *, unnest(['month', 'segment', 'heatmap']) AS panel,
           unnest([month_name, customer_segment, strftime(date, '%a %b')]) AS item
    FROM shown)
SELECT category, channel, quarter, panel, item, coalesce(sum(revenue), 0) AS revenue
FROM cells LEFT JOIN placed USING (category, channel, quarter, panel, item) GROUP BY ALL"""

TOP_PRODUCTS_PER_SLICE = f"""
WITH {_SLICE_CTES}
SELECT category, channel, quarter,
       row_number() OVER (PARTITION BY category, channel, quarter
                          ORDER BY sum(revenue) DESC, product_name, product_category
                         )::INT AS position,
       product_name, product_category, {ORDER_MEASURES}
FROM shown WHERE product_name IS NOT NULL AND product_category IS NOT NULL
GROUP BY category, channel, quarter, product_name, product_category QUALIFY position <= 10"""

REQUEST_ANSWERS = f"""
WITH {_SLICE_CTES},
totals AS (SELECT category, channel, quarter, {ORDER_MEASURES} FROM shown GROUP BY ALL),
peaks AS (
    SELECT category, channel, quarter, month_name AS peak_month FROM shown WHERE date IS NOT NULL
    GROUP BY category, channel, quarter, month, month_name
    QUALIFY row_number() OVER (PARTITION BY category, channel, quarter
                               ORDER BY sum(revenue) DESC, month) = 1)
SELECT request_id, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue, aov, peak_month
FROM dashboard_requests
LEFT JOIN totals USING (category, channel, quarter)
LEFT JOIN peaks USING (category, channel, quarter)"""
