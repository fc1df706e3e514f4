"""Revenue aggregations over the cleaned sales table or any slice of it.

A row with a null key is excluded only from the aggregations that group by that key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, row_number, substring

from tillwise.domains import MONTHS, REPORT_YEAR, SEGMENTS, WEEKDAYS
from tillwise.functions.dates import month_label
from tillwise.functions.formatting import format_currency, scale_units
from tillwise.functions.measures import total
from tillwise.operators.alignment import (
    align_to_domain,
    densify,
    select_labels,
    with_display_columns,
)
from tillwise.operators.cleaning import drop_missing
from tillwise.operators.ranking import (
    share_of_total,
    top,
    unpartitioned_window,
    with_position,
)
from tillwise.operators.slices import filter_years

TOP_PRODUCTS = 10


def revenue_by(sales_df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``revenue`` per combination of non-null ``keys``."""
    return (
        drop_missing(sales_df, keys)
        .groupBy(*keys)
        .agg(total("revenue").alias("revenue"))
    )


def _order_metrics_by(sales_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``orders`` (rows with an id), ``revenue`` and ``aov`` by non-null ``keys``."""
    return (
        drop_missing(sales_df, keys)
        .groupBy(*keys)
        .agg(
            count("transaction_id").alias("orders"),
            total("revenue").alias("revenue"),
            avg("revenue").alias("aov"),
        )
    )


def _revenue_label() -> Column:
    return format_currency("revenue", "M").alias("revenue_label")


def total_revenue(sales_df: DataFrame) -> DataFrame:
    """Return a single row with ``total_revenue``."""
    return sales_df.agg(total("revenue").alias("total_revenue"))


def mean_revenue(sales_df: DataFrame) -> DataFrame:
    """Return a single row with ``mean_revenue``, the average order value."""
    return sales_df.agg(avg("revenue").alias("mean_revenue"))


def monthly_revenue(sales_df: DataFrame) -> DataFrame:
    """Return revenue per year and month."""
    return revenue_by(sales_df, "year", "month")


def monthly_trend(sales_df: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return labelled monthly revenue for one year.

    ``is_peak`` flags the month with the highest revenue. Ties go to the earliest month.
    """
    rank = row_number().over(unpartitioned_window().orderBy(desc("revenue"), "month"))
    return revenue_by(filter_years(sales_df, year), "month").select(
        "month",
        month_label("month").alias("month_name"),
        "revenue",
        (rank == 1).alias("is_peak"),
        _revenue_label(),
    )


def peak_month(sales_df: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return the highest-revenue month of `monthly_trend`."""
    return monthly_trend(sales_df, year).filter("is_peak").drop("is_peak")


def monthly_revenue_dense(sales_df: DataFrame) -> DataFrame:
    """Return revenue for twelve labelled months across all years, with 0 for missing months."""
    months_df = densify(revenue_by(sales_df, "month"), "month", range(1, 13))
    return months_df.select(
        "month", month_label("month").alias("month_name"), "revenue"
    )


def category_revenue_share(sales_df: DataFrame) -> DataFrame:
    """Return revenue per category and its ``share_pct`` of all revenue that has a category."""
    return share_of_total(revenue_by(sales_df, "category"), "revenue")


def category_revenue(sales_df: DataFrame) -> DataFrame:
    """Return `category_revenue_share` with labels and chart positions by ascending revenue."""
    ranked_df = with_position(category_revenue_share(sales_df), "revenue", "category")
    return ranked_df.select("*", _revenue_label())


def segment_summary(sales_df: DataFrame) -> DataFrame:
    """Summarize the four customer segments in business order. Fails if any has no rows."""
    segments_df = select_labels(
        _order_metrics_by(sales_df, "customer_segment"), "customer_segment", SEGMENTS
    )
    return segments_df.withColumn("aov_label", format_currency("aov", "K"))


def segment_revenue_dense(sales_df: DataFrame) -> DataFrame:
    """Return revenue for the four customer segments in business order, with 0 for missing ones."""
    return densify(
        revenue_by(sales_df, "customer_segment"), "customer_segment", SEGMENTS
    )


def _weekday_matrix(sales_df: DataFrame, months: Sequence[str]) -> DataFrame:
    pivoted = sales_df.groupBy("day_of_week").pivot("month_name", list(months))
    matrix_df = align_to_domain(
        pivoted.agg(scale_units(F.sum("revenue"), "M")), "day_of_week", WEEKDAYS
    )
    return matrix_df.toDF(*(name.lower() for name in matrix_df.columns))


def weekday_month_heatmap(sales_df: DataFrame) -> DataFrame:
    """Pivot revenue in millions by weekday (rows) and month (columns, in alphabetical order).

    Cells with no sales are null.
    """
    return _weekday_matrix(sales_df, sorted(MONTHS))


def drop_empty_months(heatmap_df: DataFrame) -> DataFrame:
    """Drop the month columns of a heatmap that are null on every weekday."""
    rows = heatmap_df.take(len(WEEKDAYS))
    return heatmap_df.drop(
        *(name for name in heatmap_df.columns if all(row[name] is None for row in rows))
    )


def weekday_month_heatmap_dense(sales_df: DataFrame) -> DataFrame:
    """Pivot revenue in millions by Mon to Sun and Jan to Dec, filling empty cells with 0."""
    matrix_df = _weekday_matrix(sales_df, MONTHS).fillna(0.0)
    return matrix_df.select(
        substring("day_of_week", 1, 3).alias("weekday"), *matrix_df.columns[1:]
    )


def _with_product_labels(products_df: DataFrame) -> DataFrame:
    return with_display_columns(products_df, {"revenue": ("M", 1), "aov": ("K", 0)})


def product_summary(sales_df: DataFrame) -> DataFrame:
    """Return orders, revenue and AOV per product name and category, with display labels."""
    return _with_product_labels(_order_metrics_by(sales_df, "product_name", "category"))


def top_products_table(sales_df: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``k`` rows of `product_summary`, ranked by descending revenue."""
    return rank_top_products(_order_metrics_by(sales_df, "product_name", "category"), k)


def rank_top_products(products_df: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``k`` pre-aggregated products by revenue, with positions and labels."""
    top_df = top(products_df, k, desc("revenue"), "product_name", "category")
    return _with_product_labels(top_df.select("position", *products_df.columns))


def top_products(sales_df: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``k`` product names by revenue across categories, in ascending chart order."""
    top_df = (
        revenue_by(sales_df, "product_name")
        .orderBy(desc("revenue"), "product_name")
        .limit(k)
    )
    ranked_df = with_position(top_df, "revenue", "product_name")
    return ranked_df.select("product_name", "position", "revenue")
