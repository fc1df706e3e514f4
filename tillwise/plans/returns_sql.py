"""DuckDB reference queries for `tillwise.plans.returns`."""

from tillwise.plans.shared_sql import CLEANING_CTES, RAW_AMOUNTS, percentage

_DATED_CTES = f"""
{CLEANING_CTES}, dated AS (SELECT * FROM typed WHERE date IS NOT NULL AND revenue IS NOT NULL)"""

RETURN_RATE_BY_PRODUCT = f"""
SELECT product_name, category, count(*) AS row_count, count(*) FILTER (revenue < 0) AS return_rows,
       {percentage("return_rows", "row_count")} AS return_rate_pct,
       coalesce(sum(revenue) FILTER (revenue >= 0), 0) AS sold_value,
       coalesce(sum(-revenue) FILTER (revenue < 0), 0) AS returned_value
FROM {RAW_AMOUNTS} WHERE product_name IS NOT NULL AND category IS NOT NULL
GROUP BY product_name, category"""

NET_REVENUE_BY_MONTH = f"""
WITH {_DATED_CTES}
SELECT year(date)::INT AS year, month(date)::INT AS month, category,
       count(*) FILTER (revenue >= 0) AS sale_rows, count(*) FILTER (revenue < 0) AS return_rows,
       coalesce(sum(revenue) FILTER (revenue >= 0), 0) AS gross_revenue,
       coalesce(sum(-revenue) FILTER (revenue < 0), 0) AS returned_value,
       sum(revenue) AS net_revenue
FROM dated
WHERE category IS NOT NULL
  AND row_seq IN (SELECT min(row_seq) FROM dated GROUP BY transaction_id, revenue < 0)
GROUP BY ALL"""

RETURNS_WITH_SALES = f"""
WITH {_DATED_CTES}
SELECT r.row_seq AS return_row_seq, r.date AS return_date, -r.revenue AS returned_value,
       s.row_seq AS sale_row_seq, s.date AS sale_date, s.revenue AS sale_revenue,
       (r.date - s.date)::INT AS days_to_return
FROM dated r
LEFT JOIN (SELECT * FROM dated WHERE revenue >= 0) s
       ON s.customer_id = r.customer_id AND s.product_name = r.product_name AND s.date <= r.date
WHERE r.revenue < 0
QUALIFY row_number() OVER (PARTITION BY r.row_seq ORDER BY s.date DESC, s.row_seq) = 1"""
