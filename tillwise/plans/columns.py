"""Jobs that return a single derived column with the row key, for backfills or validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions import dates, formatting, money
from tillwise.functions.parsing import as_day
from tillwise.operators import alignment
from tillwise.operators.pricing import FIRST_ORDER_DAY
from tillwise.sources.tables import read_posted, read_raw, read_table


def _select_per_sale(
    spark: SparkSession, data_dir: str, col_name: str, expr: Column
) -> DataFrame:
    return read_posted(spark, data_dir).select("transaction_id", expr.alias(col_name))


def _select_per_order(
    spark: SparkSession, data_dir: str, col_name: str, expr: Column
) -> DataFrame:
    return read_table(spark, data_dir, "order_requests").select(
        "order_no", expr.alias(col_name)
    )


def year_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's calendar year."""
    return _select_per_sale(spark, data_dir, "year", dates.year_of("date"))


def month_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's month number."""
    return _select_per_sale(spark, data_dir, "month", dates.month_of("date"))


def month_abbrev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's abbreviated month name (Jan to Dec)."""
    return _select_per_sale(spark, data_dir, "month_name", dates.month_abbrev("date"))


def quarter_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's calendar quarter."""
    return _select_per_sale(spark, data_dir, "quarter", dates.quarter_of("date"))


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's quarter label (Q1 to Q4)."""
    label = formatting.quarter_label(dates.quarter_of("date"))
    return _select_per_sale(spark, data_dir, "quarter_label", label)


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's weekday name (Monday to Sunday)."""
    return _select_per_sale(spark, data_dir, "day_of_week", dates.day_name("date"))


def day_abbrev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's abbreviated weekday name (Mon to Sun)."""
    return _select_per_sale(spark, data_dir, "weekday", dates.day_abbrev("date"))


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each sale occurred on a weekend."""
    return _select_per_sale(spark, data_dir, "is_weekend", dates.is_weekend("date"))


def iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sale's date as an ISO 8601 string."""
    return _select_per_sale(spark, data_dir, "date", dates.iso_date("date"))


def estimated_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's estimated margin."""
    return _select_per_sale(
        spark, data_dir, "margin_est", money.estimated_margin("revenue")
    )


def seasonal_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal price factor for each sale's month."""
    factor = money.seasonal_factor(dates.month_of("date"))
    return _select_per_sale(spark, data_dir, "seasonal_factor", factor)


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's net revenue from the pricing formula."""
    factor = money.seasonal_factor(dates.month_of("date"))
    billed_amount = money.net_revenue("base_price", "quantity", "discount_pct", factor)
    return _select_per_sale(spark, data_dir, "net_revenue", billed_amount)


def as_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refund amount that would be recorded if each sale were returned."""
    return _select_per_sale(spark, data_dir, "refund", money.refund_amount("revenue"))


def scale_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's revenue in millions."""
    return _select_per_sale(
        spark, data_dir, "revenue_millions", formatting.scale_units("revenue", "M")
    )


def format_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sale's revenue as a rupiah string."""
    return _select_per_sale(
        spark, data_dir, "revenue_label", formatting.format_currency("revenue")
    )


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sale's discount as a percentage string."""
    label = formatting.format_percent(col("discount_pct") * 100)
    return _select_per_sale(spark, data_dir, "discount_label", label)


def format_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sale's booking number (``row_seq``) with thousands separators."""
    return _select_per_sale(
        spark, data_dir, "booking_label", formatting.format_count("row_seq")
    )


def with_display_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add display columns for each sale's price (in thousands) and revenue (in millions)."""
    amounts = read_posted(spark, data_dir).select(
        "transaction_id", "base_price", "revenue"
    )
    return alignment.with_display_columns(
        amounts, {"base_price": ("K", 0), "revenue": ("M", 1)}
    )


def format_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction ID that each order request will be assigned."""
    return _select_per_order(
        spark, data_dir, "transaction_id", formatting.format_id("TXN", "order_no")
    )


def offset_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order request's date from its day offset."""
    return _select_per_order(
        spark, data_dir, "date", dates.offset_date(FIRST_ORDER_DAY, "day_offset")
    )


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order request's abbreviated month name (Jan to Dec)."""
    month = dates.month_of(dates.offset_date(FIRST_ORDER_DAY, "day_offset"))
    return _select_per_order(spark, data_dir, "month_name", dates.month_label(month))


def days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between each raw row's transaction date and its arrival."""
    delay = dates.days_between(as_day("date"), dates.utc_date("received_at"))
    return read_raw(spark, data_dir).select("row_seq", delay.alias("days_to_arrive"))
