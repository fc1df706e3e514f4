"""DuckDB reference queries for `tillwise.plans.customers`."""

from tillwise.plans.shared_sql import ORDER_MEASURES, SEGMENT_LIST, labels, percentage

_HISTORY_CTE = """
history AS (SELECT * FROM posted_transactions WHERE customer_id IS NOT NULL AND date IS NOT NULL)"""


def _quintile_score(order_by: str) -> str:
    """Build a SQL expression for a 1-5 score. ``order_by`` must sort from worst to best."""
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


CUSTOMER_VALUE_SCORES = f"""
WITH {_HISTORY_CTE},
customers AS (
    SELECT customer_id, {ORDER_MEASURES}, min(date) AS first_date, max(date) AS last_date,
           ((SELECT max(date) FROM history) - max(date))::INT AS recency_days
    FROM history GROUP BY customer_id)
SELECT *, {_quintile_score("recency_days DESC")} AS recency_score, {_quintile_score("orders")} AS frequency_score,
       {_quintile_score("revenue")} AS revenue_score
FROM customers"""

CUSTOMER_ORDER_SEQUENCE = f"""
WITH {_HISTORY_CTE}
SELECT transaction_id, customer_id, date, row_number() OVER so_far AS order_number,
       (date - lag(date) OVER so_far)::INT AS days_since_previous,
       sum(revenue) OVER so_far AS running_revenue
FROM history WINDOW so_far AS (PARTITION BY customer_id ORDER BY date, transaction_id)"""

COHORT_RETENTION = f"""
WITH {_HISTORY_CTE},
members AS (
    SELECT customer_id, date_trunc('month', min(date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', min(date))) AS cohort_size
    FROM history GROUP BY customer_id)
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS month_offset,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       {percentage("active_customers", "cohort_size")} AS retention_pct, sum(revenue) AS revenue
FROM history JOIN members USING (customer_id) GROUP BY cohort_month, month_offset, cohort_size"""

SEGMENT_MIGRATION = f"""
WITH {_HISTORY_CTE},
steps AS (
    SELECT transaction_id, customer_segment AS to_segment,
           lag(customer_segment) OVER (PARTITION BY customer_id ORDER BY date, transaction_id)
               AS from_segment
    FROM history WHERE list_contains({SEGMENT_LIST}, customer_segment)),
possible AS (
    SELECT from_segment, unnest({SEGMENT_LIST}) AS to_segment
    FROM {labels(SEGMENT_LIST, "from_segment")}),
counted AS (
    SELECT from_segment, to_segment, count(transaction_id) AS moves
    FROM possible LEFT JOIN steps USING (from_segment, to_segment) GROUP BY ALL)
SELECT *, {percentage("moves", "sum(moves) OVER (PARTITION BY from_segment)")} AS share_pct
FROM counted"""

REVENUE_CONCENTRATION = f"""
SELECT customer_id, row_number() OVER best_first AS position, revenue,
       {percentage("revenue", "sum(revenue) OVER ()")} AS share_pct,
       {percentage("sum(revenue) OVER best_first", "sum(revenue) OVER ()")} AS cumulative_pct
FROM (SELECT customer_id, sum(revenue) AS revenue FROM posted_transactions
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
WINDOW best_first AS (ORDER BY revenue DESC, customer_id)"""

PRODUCT_COMPANIONS = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_name, category) AS buyers
    FROM (SELECT DISTINCT customer_id, product_name, category FROM posted_transactions)
    WHERE customer_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL),
pairs AS (
    SELECT a.product_name, a.category, b.product_name AS companion_name,
           b.category AS companion_category, a.buyers, b.buyers AS companion_buyers,
           count(*) AS shared_buyers
    FROM bought a JOIN bought b USING (customer_id)
    WHERE a.product_name <> b.product_name OR a.category <> b.category GROUP BY ALL)
SELECT product_name, category,
       row_number() OVER (PARTITION BY product_name, category
                          ORDER BY shared_buyers DESC, companion_name, companion_category)::INT
       AS position, * EXCLUDE (product_name, category),
       shared_buyers * (SELECT count(DISTINCT customer_id) FROM bought)
       / (buyers * companion_buyers) AS lift
FROM pairs QUALIFY position <= 10"""
