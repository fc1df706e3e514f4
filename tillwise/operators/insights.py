"""Headline metrics: revenue shares, the weekend uplift and the KPI cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from tillwise.functions.formatting import format_count, format_currency, format_percent
from tillwise.functions.measures import (
    order_and_revenue_aggs,
    percent,
    percent_change,
    total,
)
from tillwise.operators.alignment import attach_scalars
from tillwise.operators.cleaning import drop_missing


def _revenue_share(condition: Column) -> Column:
    return percent(total("revenue", condition), total("revenue"))


def _headline_shares() -> list[Column]:
    return [
        _revenue_share(col("customer_segment") == "Loyal").alias("loyal_pct"),
        _revenue_share(col("quarter") == 4).alias("q4_pct"),
    ]


def _weekend_comparison(orders: Column) -> list[Column]:
    weekend_aov, weekday_aov = (
        try_divide(total("revenue", day_filter), total(orders, day_filter))
        for day_filter in (col("is_weekend"), ~col("is_weekend"))
    )
    return [
        weekend_aov.alias("weekend_aov"),
        weekday_aov.alias("weekday_aov"),
        percent_change(weekend_aov, weekday_aov).alias("uplift_pct"),
    ]


def segment_revenue_share(sales: DataFrame, segment: str = "Loyal") -> DataFrame:
    """Return one row with a customer segment's ``share_pct`` of total revenue."""
    return sales.agg(
        _revenue_share(col("customer_segment") == segment).alias("share_pct")
    )


def quarter_revenue_share(sales: DataFrame, quarter: int = 4) -> DataFrame:
    """Return one row with a quarter's ``share_pct`` of total revenue, across all years."""
    return sales.agg(_revenue_share(col("quarter") == quarter).alias("share_pct"))


def weekend_aov_uplift(sales: DataFrame) -> DataFrame:
    """Return one row with the weekend and weekday average order values and the weekend uplift.

    Undated rows count as weekday orders.
    """
    return sales.agg(*_weekend_comparison(lit(1)))


def key_insights(sales: DataFrame, orders: str | None = None) -> DataFrame:
    """Return one row with the Loyal and Q4 revenue shares, the weekend uplift and their labels.

    If ``sales`` is already aggregated, ``orders`` names the column holding each row's order count.
    """
    metrics = sales.agg(
        total("revenue").alias("total_revenue"),
        *_headline_shares(),
        *_weekend_comparison(col(orders) if orders else lit(1)),
    )
    return metrics.withColumns(
        {
            "loyal_label": format_percent("loyal_pct"),
            "q4_label": format_percent("q4_pct"),
            "uplift_label": format_percent("uplift_pct", signed=True),
        }
    )


def insights_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute the three `key_insights` percentages for each combination of non-null ``keys``."""
    grouped = drop_missing(sales, keys).groupBy(*keys)
    metrics = grouped.agg(
        *order_and_revenue_aggs(), *_headline_shares(), *_weekend_comparison(lit(1))
    )
    return metrics.drop("weekend_aov", "weekday_aov")


def return_rate(transactions: DataFrame) -> DataFrame:
    """Return one row with ``return_rate_pct``, the percentage of rows with negative revenue.

    Cleaning removes those rows, so pass the typed rows from before cleaning to get the true rate.
    """
    return_count = count_if(col("revenue") < 0)
    return transactions.agg(percent(return_count, count("*")).alias("return_rate_pct"))


def kpi_summary(filtered_sales: DataFrame, returns_base: DataFrame) -> DataFrame:
    """Return the four KPI cards as rows of ``title``, ``value`` and ``label``.

    The return rate is computed from ``returns_base`` and the other three from ``filtered_sales``.
    """
    metrics = filtered_sales.agg(*order_and_revenue_aggs(), avg("revenue").alias("aov"))
    return to_kpi_cards(attach_scalars(metrics, return_rate(returns_base)))


def to_kpi_cards(metrics: DataFrame) -> DataFrame:
    """Unpivot a row of ``revenue``, ``orders``, ``aov`` and ``return_rate_pct`` into KPI cards."""
    cards = (
        ("Total Revenue", "revenue", format_currency("revenue", "B", 2)),
        ("Total Orders", "orders", format_count("orders")),
        ("Avg Order Value", "aov", format_currency("aov", "K")),
        ("Return Rate", "return_rate_pct", format_percent("return_rate_pct")),
    )
    card_structs = (
        struct(
            lit(title).alias("title"),
            col(metric_col).cast("double").alias("value"),
            label.alias("label"),
        )
        for title, metric_col, label in cards
    )
    return metrics.select(inline(array(*card_structs)))
