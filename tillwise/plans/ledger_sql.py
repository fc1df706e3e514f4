"""DuckDB reference queries for `tillwise.plans.ledger`."""

from tillwise.plans.shared_sql import CLEANING_CTES, FIELD_LIST, SALES
from tillwise.schema import FIELDS

QUARTER_FIGURES = f"""
SELECT coalesce(year || '-Q' || quarter, 'undated') AS period, count(*) AS orders,
       sum(revenue) AS revenue, sum(margin_est) AS margin_est,
       min(date) AS first_date, max(date) AS last_date
FROM {SALES} GROUP BY ALL"""

MERGED_SALES = f"""
WITH {CLEANING_CTES}
SELECT {FIELD_LIST}, 'posted' AS origin FROM posted_transactions
UNION ALL
SELECT {FIELD_LIST}, 'new' FROM first_sales ANTI JOIN posted_transactions USING (transaction_id)
WHERE transaction_id IS NOT NULL"""

_DIFFERING_FIELD_CASES = ", ".join(
    f"CASE WHEN p.{name} IS DISTINCT FROM r.{name} THEN '{name}' END"
    for name in FIELDS[1:]
)

RESENT_SALE_CONFLICTS = f"""
WITH {CLEANING_CTES}
SELECT transaction_id, r.row_seq, concat_ws(',', {_DIFFERING_FIELD_CASES}) AS differing_fields,
       r.revenue - p.revenue AS revenue_difference
FROM posted_transactions p JOIN first_sales r USING (transaction_id) WHERE differing_fields <> ''
"""

CORRECTION_STEPS = f"""
winners AS (
    SELECT * REPLACE (coalesce(city, 'Unknown') AS city) FROM transaction_corrections
    WHERE transaction_id IS NOT NULL
      AND (change_kind = 'void' OR (change_kind = 'amend' AND revenue >= 0))
    QUALIFY row_number() OVER (PARTITION BY transaction_id
                               ORDER BY corrected_at DESC, correction_id DESC) = 1),
corrected AS (
    SELECT {FIELD_LIST}, NULL::BIGINT AS correction_id, 'posted' AS origin
    FROM posted_transactions ANTI JOIN winners USING (transaction_id)
    UNION ALL
    SELECT {FIELD_LIST}, correction_id,
           CASE WHEN transaction_id IN (SELECT transaction_id FROM posted_transactions)
                THEN 'amended' ELSE 'inserted' END
    FROM winners WHERE change_kind = 'amend')"""

CORRECTED_SALES = (
    f"WITH {CORRECTION_STEPS} SELECT * EXCLUDE (correction_id) FROM corrected"
)

RESTATED_MONTHS = f"""
WITH {CORRECTION_STEPS},
sides AS (
    SELECT date, category, revenue AS was, NULL::DOUBLE AS now FROM posted_transactions
    UNION ALL SELECT date, category, NULL, revenue FROM corrected)
SELECT year(date)::INT AS year, month(date)::INT AS month, category,
       count(was) AS orders_before, count(now) AS orders_after,
       coalesce(sum(was), 0) AS revenue_before, coalesce(sum(now), 0) AS revenue_after
FROM sides WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""

SALE_VERSIONS = f"""
WITH events AS (
    SELECT {FIELD_LIST}, true AS is_version, NULL AS correction_id, NULL AS valid_from
    FROM posted_transactions
    UNION
    SELECT {FIELD_LIST}, change_kind = 'amend', correction_id, corrected_at
    FROM transaction_corrections
    WHERE transaction_id IS NOT NULL
      AND (change_kind = 'void' OR (change_kind = 'amend' AND revenue >= 0)))
SELECT * REPLACE (coalesce(city, 'Unknown') AS city) FROM (
    SELECT {FIELD_LIST}, count(*) FILTER (is_version) OVER in_time AS version_no, correction_id,
           valid_from, lead(valid_from) OVER in_time AS valid_to
    FROM events
    WINDOW in_time AS (PARTITION BY transaction_id ORDER BY valid_from NULLS FIRST, correction_id)
    QUALIFY is_version)"""
