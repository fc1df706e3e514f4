"""DuckDB reference queries for the exact results of `tillwise.plans.outliers`."""

from tillwise.plans.shared_sql import FIELD_LIST, band

_TRANSACTIONS_WITH_BOUNDS = f"""(
    SELECT *, band.*
    FROM (SELECT *, (SELECT b FROM {band("posted_transactions")} b) AS band
          FROM posted_transactions))"""

QUANTILE_BOUNDS = f"""
SELECT count(*) AS row_count, max(lower_bound) AS lower_bound, max(upper_bound) AS upper_bound,
       count(*) FILTER (revenue < lower_bound) AS rows_below,
       count(*) FILTER (revenue > upper_bound) AS rows_above
FROM {_TRANSACTIONS_WITH_BOUNDS}"""

TRIMMED_SALES = f"""
SELECT {FIELD_LIST} FROM {_TRANSACTIONS_WITH_BOUNDS} WHERE revenue BETWEEN lower_bound AND upper_bound"""

OUTLIER_COUNT = f"""
SELECT count(*) AS outliers FROM {_TRANSACTIONS_WITH_BOUNDS}
WHERE revenue NOT BETWEEN lower_bound AND upper_bound"""

AMOUNTS_WITH_BOUNDS = f"""
SELECT transaction_id, revenue, figures.*
FROM (SELECT *, (SELECT q FROM ({QUANTILE_BOUNDS}) q) AS figures FROM posted_transactions)"""

OUTLIERS_BY_PRODUCT = f"""
SELECT transaction_id, product_name, category, revenue, n AS group_rows, lower_bound, upper_bound,
       CASE WHEN revenue < lower_bound THEN 'low' ELSE 'high' END AS side
FROM posted_transactions
JOIN {band("posted_transactions", "product_name, category")} USING (product_name, category)
WHERE revenue NOT BETWEEN lower_bound AND upper_bound"""

_TRIM_ROUND_CTES = ", ".join(
    f"""
    band_{n} AS MATERIALIZED {band(f"alive_{n - 1}")},
    alive_{n} AS MATERIALIZED (
        SELECT revenue FROM alive_{n - 1} WHERE revenue
        BETWEEN (SELECT lower_bound FROM band_{n}) AND (SELECT upper_bound FROM band_{n}))"""
    for n in range(1, 11)
)
_TRIM_ROUND_STATS = " UNION ALL ".join(f"""
    SELECT {n} AS round_no, lower_bound, upper_bound, n AS rows_before,
           (SELECT count(*) FROM alive_{n}) AS rows_after,
           (SELECT coalesce(sum(revenue), 0) FROM alive_{n}) AS revenue_after
    FROM band_{n}""" for n in range(1, 11))

REPEATED_TRIM = f"""
WITH alive_0 AS (SELECT revenue FROM posted_transactions), {_TRIM_ROUND_CTES}, trims AS ({_TRIM_ROUND_STATS})
SELECT * FROM trims
WHERE rows_before > 0
  AND round_no <= (SELECT coalesce(min(round_no), 10) FROM trims WHERE rows_after = rows_before)"""
