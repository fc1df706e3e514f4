"""DuckDB reference queries for `tillwise.plans.cleaning`."""

from tillwise.plans.shared_sql import (
    CLEANING_CTES,
    FEATURE_LIST,
    FIELD_LIST,
    RAW_AMOUNTS,
    build_cleaning_ctes,
    day,
    try_cast_integer,
    labels,
    rounded_percentage,
)
from tillwise.schema import CLEAN_SCHEMA

CLEAN_TRANSACTIONS = f"WITH {CLEANING_CTES} SELECT * FROM clean"

EXPORTED_RETURNS = f"""
WITH {CLEANING_CTES} SELECT row_seq, {FIELD_LIST} FROM typed WHERE NOT rejected AND revenue < 0"""

CLEAN_SUMMARY = f"""
WITH {CLEANING_CTES},
whole AS (
    SELECT count(*) AS clean_rows,
           {" + ".join(f"count(*) - count({name})" for name in CLEAN_SCHEMA.names)} AS null_cells,
           min(date) AS first_date, max(date) AS last_date, avg(revenue) AS mean_revenue
    FROM clean),
categories AS (
    SELECT category, count(*) AS category_rows,
           {rounded_percentage("count(*)", "sum(count(*)) OVER ()")} AS share_pct
    FROM clean WHERE category IS NOT NULL GROUP BY category)
SELECT *, format('Rp {{:,}}', round_even(mean_revenue, 0)::BIGINT) AS mean_label
FROM (SELECT * EXCLUDE (w), w.* FROM (SELECT *, (SELECT whole FROM whole) AS w FROM categories))"""

_ROW_OUTCOMES = (
    "['rejected','no_revenue','return','duplicate','below_band','above_band','clean']"
)

CLEANING_RECONCILIATION = f"""
WITH {CLEANING_CTES},
fated AS (
    SELECT row_seq, revenue, CASE
        WHEN rejected THEN 'rejected'
        WHEN revenue IS NULL THEN 'no_revenue'
        WHEN revenue < 0 THEN 'return'
        WHEN row_seq NOT IN (SELECT row_seq FROM first_sales) THEN 'duplicate'
        WHEN revenue < (SELECT lower_bound FROM bounds) THEN 'below_band'
        WHEN revenue > (SELECT upper_bound FROM bounds) THEN 'above_band'
        ELSE 'clean' END AS fate
    FROM typed)
SELECT fate, count(row_seq) AS row_count, coalesce(sum(revenue), 0) AS revenue
FROM {labels(_ROW_OUTCOMES, "fate")} LEFT JOIN fated USING (fate) GROUP BY fate"""

_UNREADABLE_FIELD_CASES = ", ".join(
    f"CASE WHEN r.{name} IS NOT NULL AND t.{name} IS NULL THEN '{name}' END"
    for name in ("date", "quantity", "base_price", "discount_pct", "revenue")
)

TYPED_RAW_FIELDS = f"""
WITH {CLEANING_CTES}
SELECT row_seq, t.date, t.quantity, t.base_price, t.discount_pct, t.revenue,
       concat_ws(',', {_UNREADABLE_FIELD_CASES}) AS bad_fields, rejected
FROM typed t JOIN raw_transactions r USING (row_seq)"""

PARSED_DATES = f"SELECT row_seq, {day('date')} AS date FROM raw_transactions"

NARROW_QUANTITIES = f"""
SELECT row_seq, {try_cast_integer("quantity", "TINYINT")} AS quantity FROM raw_transactions"""

NUMERIC_REVENUE = f"SELECT * FROM {RAW_AMOUNTS}"

RETURN_ROWS = f"SELECT * FROM {RAW_AMOUNTS} WHERE revenue < 0"

SALE_ROWS = f"SELECT * FROM {RAW_AMOUNTS} WHERE revenue >= 0"

ROWS_WITH_REVENUE = f"SELECT * FROM {RAW_AMOUNTS} WHERE revenue IS NOT NULL"

FILLED_CITIES = """
SELECT * EXCLUDE (received_at) REPLACE (coalesce(city, 'Unknown') AS city) FROM raw_transactions"""

FIRST_ROW_PER_ID = f"""
SELECT row_seq, {FIELD_LIST} FROM raw_transactions
WHERE row_seq IN (SELECT min(row_seq) FROM raw_transactions GROUP BY transaction_id)"""

SALE_FEATURES = (
    f"SELECT transaction_id, date, revenue, {FEATURE_LIST} FROM posted_transactions"
)


def _received_before(cte_name: str, cutoff: str) -> str:
    raw_subquery = f"(FROM raw_transactions WHERE received_at < '{cutoff} 00:00:00+00'::TIMESTAMPTZ)"
    return f"(WITH {build_cleaning_ctes(raw_subquery)} SELECT row_seq, transaction_id, revenue FROM {cte_name})"


def _load_changes(load_no: int, start: str, end: str) -> str:
    return f"""(
    WITH earlier AS {_received_before("clean", start)}, later AS {_received_before("clean", end)}
    SELECT {load_no} AS load_no, *,
           if(row_seq IN (SELECT row_seq FROM {_received_before("typed", start)}),
              'admitted', 'added') AS change
    FROM later ANTI JOIN earlier USING (row_seq)
    UNION ALL
    SELECT {load_no}, *,
           if(row_seq IN (SELECT row_seq FROM {_received_before("first_sales", end)}),
              'trimmed', 'superseded')
    FROM earlier ANTI JOIN later USING (row_seq))"""


CLEAN_TABLE_CHANGES = f"""
{_load_changes(1, "0001-01-01", "2024-01-01")} UNION ALL
{_load_changes(2, "2024-01-01", "2024-04-01")} UNION ALL
{_load_changes(3, "2024-04-01", "99999-01-01")}"""
