"""DuckDB reference queries for `tillwise.plans.report`."""

from tillwise.domains import MONTHS
from tillwise.plans.shared_sql import (
    CLEANING_CTES,
    ORDER_MEASURES,
    SALES,
    SEGMENT_LIST,
    WEEKDAY_LIST,
    labels,
    format_rupiah,
    percentage,
)


def report_sections_sql(sales_table: str, measures: str = ORDER_MEASURES) -> str:
    """Build the query for all report sections from a table with the clean schema."""
    return f"""
WITH trend AS (
    SELECT month_name AS item, '' AS sub_item, month AS position, {measures}
    FROM {sales_table} WHERE year = 2023 GROUP BY ALL),
best AS (
    SELECT product_name, {measures} FROM {sales_table} WHERE product_name IS NOT NULL
    GROUP BY ALL ORDER BY 3 DESC, 1 LIMIT 10)
SELECT 'trend' AS section, * FROM trend
UNION ALL (
    SELECT 'peak', * REPLACE (1 AS position) FROM trend t ORDER BY revenue DESC, t.position LIMIT 1)
UNION ALL
SELECT 'category', category, '', row_number() OVER (ORDER BY sum(revenue), category)::INT,
       {measures}
FROM {sales_table} WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'segment', customer_segment, '', position, {measures}
FROM {sales_table} JOIN {labels(SEGMENT_LIST, "customer_segment")} USING (customer_segment) GROUP BY ALL
UNION ALL
SELECT 'heatmap', day_of_week, month_name, isodow(date)::INT, {measures}
FROM {sales_table} WHERE date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'product', product_name, '', row_number() OVER (ORDER BY revenue, product_name)::INT,
       orders, revenue, aov
FROM best"""


REVENUE_REPORT = report_sections_sql(SALES)


def _products(sales_table: str) -> str:
    return f"""
    SELECT product_name, category, count(transaction_id) AS orders, sum(revenue) AS revenue,
           avg(revenue) AS aov, {format_rupiah("sum(revenue)", "M", 1)} AS revenue_fmt,
           {format_rupiah("avg(revenue)", "K")} AS aov_fmt
    FROM {sales_table} WHERE product_name IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""


PRODUCT_SUMMARY = _products("posted_transactions")


def top_products_sql(sales_table: str) -> str:
    """Build the query for the top ten products by revenue, with display labels."""
    return f"""
    SELECT row_number() OVER (ORDER BY revenue DESC, product_name, category)::INT AS position, *
    FROM ({_products(sales_table)}) QUALIFY position <= 10"""


TOP_PRODUCTS_TABLE = f"WITH {CLEANING_CTES} {top_products_sql('clean')}"

TOP_PRODUCTS = f"""
SELECT item AS product_name, position, revenue FROM ({REVENUE_REPORT}) WHERE section = 'product'"""

TOTAL_REVENUE = (
    "SELECT coalesce(sum(revenue), 0) AS total_revenue FROM posted_transactions"
)

MEAN_REVENUE = "SELECT avg(revenue) AS mean_revenue FROM posted_transactions"

MONTHLY_REVENUE = f"""
SELECT year, month, sum(revenue) AS revenue FROM {SALES} WHERE date IS NOT NULL GROUP BY ALL"""

MONTHLY_TREND = f"""
SELECT month, month_name, sum(revenue) AS revenue,
       row_number() OVER (ORDER BY sum(revenue) DESC, month) = 1 AS is_peak,
       {format_rupiah("sum(revenue)", "M")} AS revenue_label
FROM {SALES} WHERE year = 2023 GROUP BY month, month_name"""

PEAK_MONTH = f"SELECT * EXCLUDE (is_peak) FROM ({MONTHLY_TREND}) WHERE is_peak"

YEAR_OVER_YEAR_REVENUE = f"""
WITH months AS ({MONTHLY_REVENUE})
SELECT m.*, p.revenue AS prior_month_revenue, y.revenue AS prior_year_revenue,
       (m.revenue / nullif(p.revenue, 0) - 1) * 100 AS month_change_pct,
       (m.revenue / nullif(y.revenue, 0) - 1) * 100 AS year_change_pct
FROM months m
LEFT JOIN months p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
LEFT JOIN months y ON y.year = m.year - 1 AND y.month = m.month"""

DAILY_REVENUE_ROLLING = """
WITH dated AS (SELECT * FROM posted_transactions WHERE date IS NOT NULL AND category IS NOT NULL),
span AS (SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM dated),
calendar AS (
    SELECT category, unnest((FROM span))::DATE AS date FROM (SELECT DISTINCT category FROM dated)),
days AS (
    SELECT category, date, count(revenue) AS orders, coalesce(sum(revenue), 0) AS revenue
    FROM calendar LEFT JOIN dated USING (category, date) GROUP BY ALL)
SELECT *, sum(revenue) OVER (PARTITION BY category ORDER BY date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY category, year(date) ORDER BY date) AS revenue_ytd
FROM days"""

UNUSUAL_DAYS = f"""
WITH days AS ({DAILY_REVENUE_ROLLING}),
compared AS (
    SELECT d.category, d.date, d.orders, d.revenue, median(other.orders) AS usual_orders
    FROM (SELECT *, date + 7 * unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS other_date FROM days) d
    JOIN days other ON other.category = d.category AND other.date = d.other_date GROUP BY ALL),
spreads AS (
    SELECT category, 1.4826 * median(abs(orders / nullif(usual_orders, 0) - 1)) AS spread
    FROM compared GROUP BY ALL)
SELECT compared.*,
       (orders - usual_orders) / greatest(spread * usual_orders, sqrt(usual_orders + 1))
       AS deviations
FROM compared JOIN spreads USING (category)
WHERE abs(deviations) >= 5 AND abs(orders - usual_orders) >= 0.25 * usual_orders"""

REVENUE_BRIDGE = f"""
WITH yearly AS (
    SELECT category, product_name, year, sum(quantity) AS units, sum(revenue) AS revenue
    FROM {SALES} WHERE quantity > 0 AND category IS NOT NULL AND product_name IS NOT NULL
    GROUP BY ALL),
products AS (
    SELECT category, a.units AS u0, b.units AS u1, a.revenue AS r0, b.revenue AS r1,
           sum(a.revenue) FILTER (b.units > 0) OVER (PARTITION BY category)
           / sum(a.units) FILTER (b.units > 0) OVER (PARTITION BY category) AS mean_price
    FROM (FROM yearly WHERE year = 2022) a
    FULL JOIN (FROM yearly WHERE year = 2023) b USING (category, product_name))
SELECT category, coalesce(sum(r0), 0) AS revenue_before,
       coalesce(sum((u1 - u0) * mean_price), 0) AS volume,
       coalesce(sum(u1 * (r0 / u0 - mean_price)), 0) AS mix,
       coalesce(sum(u1 * (r1 / u1 - r0 / u0)), 0) AS price,
       coalesce(sum(r1) FILTER (u0 IS NULL), 0) AS launched,
       coalesce(sum(-r0) FILTER (u1 IS NULL), 0) AS discontinued,
       coalesce(sum(r1), 0) AS revenue_after
FROM products GROUP BY category"""

CATEGORY_REVENUE = f"""
SELECT category, sum(revenue) AS revenue,
       {percentage("sum(revenue)", "sum(sum(revenue)) OVER ()")} AS share_pct,
       row_number() OVER (ORDER BY sum(revenue), category)::INT AS position,
       {format_rupiah("sum(revenue)", "M")} AS revenue_label
FROM posted_transactions WHERE category IS NOT NULL GROUP BY category"""

DISCOUNT_EFFECT = f"""
WITH levels AS (
    SELECT category, round_even(100 * discount_pct, 0)::INT AS discount_points, {ORDER_MEASURES},
           avg(quantity) AS mean_quantity,
           coalesce(sum(base_price::DOUBLE * quantity * discount_pct), 0) AS discount_given
    FROM posted_transactions WHERE category IS NOT NULL AND discount_pct IS NOT NULL GROUP BY ALL)
SELECT l.*, (l.aov / nullif(plain.aov, 0) - 1) * 100 AS aov_change_pct
FROM levels l LEFT JOIN levels plain ON plain.category = l.category AND plain.discount_points = 0"""

SEGMENT_SUMMARY = f"""
SELECT customer_segment, position, {ORDER_MEASURES}, {format_rupiah("avg(revenue)", "K")} AS aov_label
FROM posted_transactions JOIN {labels(SEGMENT_LIST, "customer_segment")} USING (customer_segment)
GROUP BY ALL"""

_MONTH_PIVOT_COLUMNS = ", ".join(
    f"""sum(revenue) FILTER (month_name = '{month}') / 1e6 AS "{month.lower()}" """
    for month in sorted(MONTHS)
)

WEEKDAY_MONTH_HEATMAP = f"""
SELECT day_of_week, position, {_MONTH_PIVOT_COLUMNS}
FROM {labels(WEEKDAY_LIST, "day_of_week")} LEFT JOIN {SALES} USING (day_of_week) GROUP BY ALL"""


def _revenue_share_sql(condition: str) -> str:
    return percentage(f"coalesce(sum(revenue) FILTER ({condition}), 0)", "sum(revenue)")


_LOYAL_SHARE = _revenue_share_sql("customer_segment = 'Loyal'")
_Q4_SHARE = _revenue_share_sql("quarter = 4")
_WEEKEND_UPLIFT = """
    (avg(revenue) FILTER (is_weekend) / nullif(avg(revenue) FILTER (NOT is_weekend), 0) - 1)
    * 100"""
_WEEKEND_METRICS = f"""
    avg(revenue) FILTER (is_weekend) AS weekend_aov,
    avg(revenue) FILTER (NOT is_weekend) AS weekday_aov, {_WEEKEND_UPLIFT} AS uplift_pct"""

LOYAL_REVENUE_SHARE = f"SELECT {_LOYAL_SHARE} AS share_pct FROM {SALES}"

FOURTH_QUARTER_SHARE = f"SELECT {_Q4_SHARE} AS share_pct FROM {SALES}"

WEEKEND_AOV_UPLIFT = f"SELECT {_WEEKEND_METRICS} FROM {SALES}"

KEY_INSIGHTS = f"""
SELECT *, printf('%.1f%%', loyal_pct) AS loyal_label, printf('%.1f%%', q4_pct) AS q4_label,
       printf('%+.1f%%', uplift_pct) AS uplift_label
FROM (SELECT coalesce(sum(revenue), 0) AS total_revenue, {_LOYAL_SHARE} AS loyal_pct,
             {_Q4_SHARE} AS q4_pct, {_WEEKEND_METRICS}
      FROM {SALES})"""

INSIGHTS_BY_CITY = f"""
SELECT city, year, count(*) AS orders, sum(revenue) AS revenue, {_LOYAL_SHARE} AS loyal_pct,
       {_Q4_SHARE} AS q4_pct, {_WEEKEND_UPLIFT} AS uplift_pct
FROM {SALES} WHERE date IS NOT NULL GROUP BY city, year"""

CITIES_BY_REVENUE = """
SELECT city, sum(revenue) AS revenue FROM posted_transactions GROUP BY city ORDER BY 2 DESC, 1"""

CHANNEL_REVENUE_SHARE = f"""
SELECT channel, sum(revenue) AS revenue,
       {percentage("sum(revenue)", "sum(sum(revenue)) OVER ()")} AS share_pct
FROM posted_transactions WHERE channel IS NOT NULL GROUP BY channel"""

WEEKDAY_REVENUE = f"""
SELECT day_of_week, position, sum(revenue) AS revenue
FROM {labels(WEEKDAY_LIST, "day_of_week")} LEFT JOIN {SALES} USING (day_of_week) GROUP BY ALL"""

WEEKDAY_CHANNEL_REVENUE = f"""
SELECT day_of_week, channel, sum(revenue) AS revenue
FROM {SALES} WHERE date IS NOT NULL AND channel IS NOT NULL
GROUP BY day_of_week, channel ORDER BY min(isodow(date))"""
