"""Jobs for the full revenue report, its individual views and additional revenue breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.domains import REPORT_YEAR, WEEKDAYS
from tillwise.operators import alignment, insights, panels, ranking, revenue, trends
from tillwise.operators.cleaning import clean_transactions
from tillwise.operators.revenue import TOP_PRODUCTS
from tillwise.plans import read_sales
from tillwise.sources.csv_files import scan_clean_csv, sink_csv
from tillwise.sources.records import write_records
from tillwise.sources.scratch import materialize, resolve_output_folder
from tillwise.sources.tables import read_posted, read_raw, write_table


def revenue_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Compute the data for the report's five charts and peak month in a single scan of the sales.

    Writes ``sections``, partitioned by section, and ``key_insights``. Fails before overwriting
    any output if one of the four customer segments has no rows.
    """
    output_path = resolve_output_folder(spark, output_dir, "revenue_report")
    return write_revenue_report(read_posted(spark, data_dir), year, output_path)


def revenue_report_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    line_breaks: bool = True,
) -> DataFrame:
    """Build the revenue report from a clean CSV file or folder.

    Only rows with an id count as orders. Writes the same outputs as `revenue_report`. Disable
    ``line_breaks`` if there are no multiline values, so large files can be split across tasks.
    """
    output_path = resolve_output_folder(spark, output_dir, "revenue_report")
    sales_df = scan_clean_csv(spark, input_dir, line_breaks)
    return write_revenue_report(sales_df, year, output_path, ids_only=True)


def write_revenue_report(
    transactions_df: DataFrame, year: int, output_dir: str, ids_only: bool = False
) -> DataFrame:
    """Build and write the `revenue_report` outputs from any DataFrame of typed sales."""
    summary_df = materialize(panels.summary_cells(transactions_df, ids_only))
    sections_df = write_table(
        panels.report_sections(summary_df, year), f"{output_dir}/sections", ["section"]
    )
    insights_df = insights.key_insights(summary_df.filter("by_day"), orders="orders")
    write_records(insights_df, f"{output_dir}/key_insights")
    return sections_df


def top_products_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_PRODUCTS,
) -> DataFrame:
    """Clean the raw table and return a formatted table of the top ``k`` products by revenue.

    Writes the rows as JSON records to ``top_products``.
    """
    output_path = resolve_output_folder(spark, output_dir, "top_products_table")
    required_fields = ("transaction_id", "product_name", "category")
    clean_df = clean_transactions(read_raw(spark, data_dir), fields=required_fields)
    return write_records(
        revenue.top_products_table(clean_df, k), f"{output_path}/top_products"
    )


def top_products(
    spark: SparkSession, data_dir: str, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``k`` product names by revenue, ranked in ascending order for a bar chart."""
    return revenue.top_products(read_posted(spark, data_dir), k)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average order value per product, with display labels."""
    return revenue.product_summary(read_posted(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue of posted transactions."""
    return revenue.total_revenue(read_posted(spark, data_dir))


def mean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value of posted transactions."""
    return revenue.mean_revenue(read_posted(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by year and month."""
    return revenue.monthly_revenue(read_sales(spark, data_dir))


def monthly_trend(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return monthly revenue for ``year``, with display labels and a peak month flag."""
    return revenue.monthly_trend(read_sales(spark, data_dir), year)


def peak_month(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the month with the highest revenue in ``year``."""
    return revenue.peak_month(read_sales(spark, data_dir), year)


def year_over_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with month-over-month and year-over-year changes."""
    return trends.year_over_year(read_sales(spark, data_dir))


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per category with rolling 7-day and year-to-date totals."""
    return trends.daily_rolling(read_posted(spark, data_dir))


def unusual_days(
    spark: SparkSession, data_dir: str, deviations: float = 5.0
) -> DataFrame:
    """Detect anomalies in daily order volume per category, such as flash sales and feed outages."""
    return trends.detect_anomalous_days(read_posted(spark, data_dir), deviations)


def revenue_bridge(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Decompose each category's annual revenue change into volume, mix, price and assortment."""
    return trends.revenue_bridge(read_sales(spark, data_dir), year)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share per category, with ranks and display labels."""
    return revenue.category_revenue(read_posted(spark, data_dir))


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order size and value per discount level with each category's undiscounted orders."""
    return trends.discount_effect(read_posted(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average order value per customer segment.

    Fails if any of the four segments has no rows.
    """
    return revenue.segment_summary(read_posted(spark, data_dir))


def weekday_month_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot revenue in millions by weekday and month, leaving missing combinations null.

    Writes the matrix as CSV to ``heatmap``, excluding months with no rows.
    """
    output_path = resolve_output_folder(spark, output_dir, "weekday_month_heatmap")
    heatmap_df = materialize(revenue.weekday_month_heatmap(read_sales(spark, data_dir)))
    sink_csv(revenue.drop_empty_months(heatmap_df), f"{output_path}/heatmap")
    return heatmap_df


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics: Loyal segment revenue share, Q4 revenue share and weekend uplift."""
    return insights.key_insights(read_sales(spark, data_dir))


def insights_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three key metrics per city and year."""
    return insights.insights_by(read_sales(spark, data_dir), "city", "year")


def segment_revenue_share(
    spark: SparkSession, data_dir: str, segment: str = "Loyal"
) -> DataFrame:
    """Return the given customer segment's share of total revenue."""
    return insights.segment_revenue_share(read_posted(spark, data_dir), segment)


def quarter_revenue_share(
    spark: SparkSession, data_dir: str, quarter: int = 4
) -> DataFrame:
    """Return the given quarter's share of total revenue across all years."""
    return insights.quarter_revenue_share(read_sales(spark, data_dir), quarter)


def weekend_aov_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uplift in average order value on weekends relative to weekdays."""
    return insights.weekend_aov_uplift(read_sales(spark, data_dir))


def cities_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cities sorted by revenue in descending order."""
    city_revenue_df = revenue.revenue_by(read_posted(spark, data_dir), "city")
    return ranking.sort_by(city_revenue_df, "revenue", ascending=False, ties=["city"])


def channel_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales channel's revenue and share of the total."""
    channel_revenue_df = revenue.revenue_by(read_posted(spark, data_dir), "channel")
    return ranking.share_of_total(channel_revenue_df, "revenue")


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for all seven days of the week, with null for days without sales."""
    weekday_revenue_df = revenue.revenue_by(read_sales(spark, data_dir), "day_of_week")
    return alignment.align_to_domain(weekday_revenue_df, "day_of_week", WEEKDAYS)


def weekday_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per weekday and channel, sorted from Monday to Sunday."""
    weekday_channel_df = revenue.revenue_by(
        read_sales(spark, data_dir), "day_of_week", "channel"
    )
    return ranking.sort_by_domain(weekday_channel_df, "day_of_week", WEEKDAYS)
