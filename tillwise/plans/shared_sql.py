"""DuckDB SQL fragments shared by the reference queries of multiple jobs."""

MONTH_LIST = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
WEEKDAY_LIST = (
    "['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']"
)
SEGMENT_LIST = "['New','Occasional','Regular','Loyal']"

FIELD_LIST = """transaction_id, date, customer_id, product_name, category, quantity,
    base_price, discount_pct, revenue, city, customer_segment, channel"""

ORDER_MEASURES = """
    count(revenue) AS orders, coalesce(sum(revenue), 0) AS revenue, avg(revenue) AS aov"""

FEATURE_LIST = """
    year(date)::INT AS year, month(date)::INT AS month, strftime(date, '%b') AS month_name,
    quarter(date)::INT AS quarter, dayname(date) AS day_of_week,
    coalesce(isodow(date) >= 6, false) AS is_weekend, 0.25 * revenue AS margin_est"""

SALES = f"(SELECT *, {FEATURE_LIST} FROM posted_transactions)"


def labels(values: str, col_name: str) -> str:
    """Build a subquery that unnests a list into rows with a 1-based ``position``."""
    return f"(SELECT unnest({values}) AS {col_name}, generate_subscripts({values}, 1)::INT AS position)"


def day(expr: str) -> str:
    """Build SQL that parses a string as an ISO date, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *\d{{4}}-\d\d-\d\d *')
        AND trim({expr}) >= '0001' THEN try_cast(trim({expr}) AS DATE) END"""


def try_cast_integer(expr: str, sql_type: str) -> str:
    """Build SQL that casts a string to the given integer type, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?\d+ *')
        THEN try_cast({expr} AS {sql_type}) END"""


def number(expr: str) -> str:
    """Build SQL that casts a string to a finite double, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def format_rupiah(amount: str, unit: str, decimals: int = 0) -> str:
    """Build SQL that formats a rupiah amount in thousands, millions or billions."""
    divisor = {"K": "1e3", "M": "1e6", "B": "1e9"}[unit]
    return f"printf('Rp %.{decimals}f{unit}', {amount} / {divisor})"


def percentage(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage that is null if the denominator is 0."""
    return f"100 * ({numerator})::DOUBLE / nullif({denominator}, 0)"


def rounded_percentage(numerator: str, denominator: str) -> str:
    """Build SQL for the ratio of two counts as a percentage, rounded half-even to one decimal."""
    return f"round_even(1000 * {numerator} / {denominator}, 0) / 10"


def seasonal_factor(month: str) -> str:
    """Build SQL for the seasonal price factor, exact in months where it is a short decimal."""
    factor = f"1 + 0.4 * sin(({month} - 3) * pi() / 6)"
    return (
        f"CASE WHEN {month} IN (1, 5, 7, 11) THEN {factor} ELSE round({factor}, 1) END"
    )


def band(table: str, keys: str = "") -> str:
    """Build a subquery for the exact 1st and 99th revenue percentiles, per ``keys`` if given."""

    def percentile_sql(pct: int) -> str:
        rank = f"(n - 1) * {pct} // 100"
        fraction = f"(n - 1) * {pct} % 100 / 100"
        return (
            f"v[{rank} + 1] + coalesce(v[{rank} + 2] - v[{rank} + 1], 0) * ({fraction})"
        )

    return f"""(
        SELECT * EXCLUDE (v), {percentile_sql(1)} AS lower_bound, {percentile_sql(99)} AS upper_bound
        FROM (SELECT count(*) AS n, list(revenue ORDER BY revenue) AS v, {keys}
              FROM {table} GROUP BY ALL))"""


TYPED_FIELDS = f"""{day("date")} AS date, {try_cast_integer("quantity", "TINYINT")} AS quantity,
    {try_cast_integer("base_price", "BIGINT")} AS base_price, {number("discount_pct")} AS discount_pct,
    {number("revenue")} AS revenue"""


def build_cleaning_ctes(raw_table: str) -> str:
    """Build the ``typed``, ``all_sales``, ``first_sales``, ``bounds`` and ``clean`` CTEs."""
    return f"""
    typed AS (
        SELECT * REPLACE ({TYPED_FIELDS}),
               (r.date IS NOT NULL AND {day("r.date")} IS NULL)
               OR (r.quantity IS NOT NULL AND {try_cast_integer("r.quantity", "TINYINT")} IS NULL)
               AS rejected
        FROM (SELECT row_seq, {FIELD_LIST} FROM {raw_table}) r),
    all_sales AS (
        SELECT * EXCLUDE (rejected) REPLACE (coalesce(city, 'Unknown') AS city)
        FROM typed WHERE NOT rejected AND revenue >= 0),
    first_sales AS (
        SELECT *, {FEATURE_LIST} FROM all_sales
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_seq) = 1),
    bounds AS {band("first_sales")},
    clean AS (
        SELECT * FROM first_sales
        WHERE revenue >= (SELECT lower_bound FROM bounds)
          AND revenue <= (SELECT upper_bound FROM bounds))"""


CLEANING_CTES = build_cleaning_ctes("raw_transactions")

RAW_AMOUNTS = f"""(
    SELECT * EXCLUDE (received_at) REPLACE ({number("revenue")} AS revenue)
    FROM raw_transactions)"""

PRODUCTS = """(
    SELECT category, (place - 1)::INT AS slot, len(products)::INT AS category_size,
           products[place].product_name AS product_name, products[place].base_price AS base_price
    FROM (SELECT *, generate_subscripts(products, 1) AS place FROM product_catalog))"""
