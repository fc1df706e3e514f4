"""DuckDB reference queries for the exact results of `tillwise.plans.profiling`."""

from tillwise.plans.shared_sql import (
    FIELD_LIST,
    PRODUCTS,
    RAW_AMOUNTS,
    SEGMENT_LIST,
    rounded_percentage,
)
from tillwise.schema import FIELDS

TABLE_SHAPE = "SELECT count(*) AS row_count, 12 AS column_count FROM raw_transactions"

DUPLICATE_ROW_COUNT = f"""
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT {FIELD_LIST} FROM raw_transactions))
       AS duplicate_rows
FROM raw_transactions"""

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS field, count(*) - count({name}) AS null_count FROM raw_transactions"
    for name in FIELDS
)

TOTAL_NULL_COUNT = f"SELECT sum(null_count)::BIGINT AS null_cells FROM ({NULL_COUNTS})"

NEGATIVE_COUNT = (
    f"SELECT count(*) AS negative_rows FROM {RAW_AMOUNTS} WHERE revenue < 0"
)

RAW_OVERVIEW = f"""
SELECT 'rows' AS measure, count(*) AS value FROM raw_transactions
UNION ALL SELECT 'columns', 12
UNION ALL SELECT 'duplicate_rows', ({DUPLICATE_ROW_COUNT})
UNION ALL SELECT 'negative_revenue', ({NEGATIVE_COUNT})
UNION ALL SELECT 'null_' || field, null_count FROM ({NULL_COUNTS})
UNION ALL SELECT 'null_cells', ({TOTAL_NULL_COUNT})"""


def _value_counts_sql(table: str, field: str) -> str:
    return f"""
    SELECT {field}, count(*) AS row_count,
           {rounded_percentage("count(*)", "sum(count(*)) OVER ()")} AS share_pct,
           row_number() OVER (ORDER BY count(*) DESC, {field})::INT AS position
    FROM {table} WHERE {field} IS NOT NULL GROUP BY {field}"""


VALUE_SHARES = " UNION ALL ".join(
    f"SELECT '{name}' AS field, * FROM ({_value_counts_sql('raw_transactions', name)}) AS f(value)"
    for name in ("category", "channel", "customer_segment", "city", "product_name")
)

SPELLING_VARIANTS = rf"""
SELECT field, value, row_count, first(value) OVER alike AS usual_value,
       first(row_count) OVER alike AS usual_rows
FROM ({VALUE_SHARES})
WINDOW alike AS (
    PARTITION BY field, lower(trim(regexp_replace(value, '[\s\pZ\x0B\x85]+', ' ', 'g'), ' '))
    ORDER BY row_count DESC, value DESC)
QUALIFY value <> usual_value"""

CATEGORY_ROW_SHARES = _value_counts_sql("posted_transactions", "category")

_CONFLICTING_FIELD_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in FIELDS[1:]
)

DUPLICATE_ID_CONFLICTS = f"""
SELECT transaction_id, count(*) AS copies, count(DISTINCT [{FIELD_LIST}]) AS versions,
       min(row_seq) AS first_row_seq, concat_ws(',', {_CONFLICTING_FIELD_EXPRS}) AS differing_fields
FROM raw_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1"""

FIRST_RAW_ROWS = f"""
SELECT row_number() OVER (ORDER BY row_seq)::INT AS position, row_seq, {FIELD_LIST}
FROM raw_transactions QUALIFY position <= 5"""

FIRST_POSTED_ROWS = """
SELECT row_number() OVER (ORDER BY row_seq, transaction_id)::INT AS position, *
FROM posted_transactions QUALIFY position <= 5"""

DATE_RANGE = (
    "SELECT min(date) AS first_date, max(date) AS last_date FROM posted_transactions"
)

SORTED_CATEGORIES = """
SELECT category, row_number() OVER (ORDER BY category)::INT AS position
FROM posted_transactions WHERE category IS NOT NULL GROUP BY category"""

CHANNELS_AS_FIRST_SEEN = """
SELECT channel, row_number() OVER (ORDER BY min(row_seq), channel)::INT AS position
FROM posted_transactions WHERE channel IS NOT NULL GROUP BY channel"""

_VIOLATION_CONDITIONS = {
    "missing_field": " OR ".join(f"{name} IS NULL" for name in FIELDS),
    "negative_revenue": "revenue < 0",
    "odd_revenue": "revenue % 1000 <> 0",
    "odd_quantity": "quantity NOT IN (1, 2, 3)",
    "odd_discount": "discount_pct NOT IN (0, 0.05, 0.1, 0.2)",
    "unknown_segment": f"NOT list_contains({SEGMENT_LIST}, customer_segment)",
    "unknown_category": """category IS NOT NULL
        AND NOT EXISTS (FROM product_catalog c WHERE c.category = t.category)""",
    "unknown_product": f"""category IS NOT NULL AND product_name IS NOT NULL AND NOT EXISTS (
        FROM {PRODUCTS} p WHERE p.category = t.category AND p.product_name = t.product_name)""",
}

RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, count(*) AS violations,
               (SELECT count(*) FROM posted_transactions) AS checked_rows
        FROM posted_transactions t WHERE {condition}"""
    for rule, condition in _VIOLATION_CONDITIONS.items()
)
