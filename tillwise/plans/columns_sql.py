"""DuckDB reference queries for `tillwise.plans.columns`."""

from tillwise.plans.pricing_sql import REVENUE_FORMULA
from tillwise.plans.shared_sql import day, format_rupiah, seasonal_factor


def _select_per_sale(columns: str) -> str:
    return f"SELECT transaction_id, {columns} FROM posted_transactions"


def _select_per_order(columns: str) -> str:
    return f"SELECT order_no, {columns} FROM order_requests"


SALE_YEARS = _select_per_sale("year(date)::INT AS year")
SALE_MONTHS = _select_per_sale("month(date)::INT AS month")
SALE_MONTH_NAMES = _select_per_sale("strftime(date, '%b') AS month_name")
SALE_QUARTERS = _select_per_sale("quarter(date)::INT AS quarter")
QUARTER_LABELS = _select_per_sale("'Q' || quarter(date) AS quarter_label")
WEEKDAY_NAMES = _select_per_sale("dayname(date) AS day_of_week")
SHORT_WEEKDAY_NAMES = _select_per_sale("strftime(date, '%a') AS weekday")
WEEKEND_FLAGS = _select_per_sale("coalesce(isodow(date) >= 6, false) AS is_weekend")
DATE_TEXTS = _select_per_sale("strftime(date, '%Y-%m-%d') AS date")
MARGINS = _select_per_sale("0.25 * revenue AS margin_est")
SEASONAL_FACTORS = _select_per_sale(
    f"{seasonal_factor('month(date)')} AS seasonal_factor"
)
BILLED_AMOUNTS = _select_per_sale(
    f"round_even({REVENUE_FORMULA} / 1000, 0) * 1000 AS net_revenue"
)
REFUNDS = _select_per_sale("-abs(revenue) AS refund")
REVENUE_IN_MILLIONS = _select_per_sale("revenue / 1e6 AS revenue_millions")
REVENUE_LABELS = _select_per_sale(
    "format('Rp {:,}', round_even(revenue, 0)::BIGINT) AS revenue_label"
)
DISCOUNT_LABELS = _select_per_sale(
    "printf('%.1f%%', if(discount_pct = 0, 0, discount_pct) * 100) AS discount_label"
)
BOOKING_LABELS = _select_per_sale("format('{:,}', row_seq) AS booking_label")
LABELLED_AMOUNTS = _select_per_sale(
    f"""base_price, revenue, {format_rupiah("base_price", "K")} AS base_price_fmt,
    {format_rupiah("revenue", "M", 1)} AS revenue_fmt"""
)

ORDER_IDS = _select_per_order("printf('TXN%05d', order_no) AS transaction_id")
ORDER_DATES = _select_per_order("DATE '2023-01-01' + day_offset AS date")
ORDER_MONTH_NAMES = _select_per_order(
    "strftime(DATE '2023-01-01' + day_offset, '%b') AS month_name"
)

ARRIVAL_DELAYS = f"""
SELECT row_seq, (make_timestamp(epoch_us(received_at))::DATE - {day("date")})::INT AS days_to_arrive
FROM raw_transactions"""
