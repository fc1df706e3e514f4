"""Dashboard jobs: a full view, individual panels, and precomputed cubes for all views.

``category``, ``channel`` and ``quarter`` are the dashboard filters. Pass ``All`` to disable one.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.domains import ALL, QUARTERS, REPORT_YEAR
from tillwise.operators import alignment, cubes, insights, panels, revenue, slices
from tillwise.operators.cleaning import coerce_numeric
from tillwise.plans import read_sales
from tillwise.schema import FIELDS
from tillwise.sources.csv_files import scan_clean_csv
from tillwise.sources.records import to_json_column, write_records
from tillwise.sources.scratch import resolve_output_folder
from tillwise.sources.tables import read_posted, read_raw, read_table, write_table


def _read_slice(spark: SparkSession, data_dir: str, *filters: str) -> DataFrame:
    return slices.slice_transactions(read_sales(spark, data_dir), *filters)


def dashboard_view(
    spark: SparkSession,
    data_dir: str,
    category: str = ALL,
    channel: str = ALL,
    quarter: str = ALL,
) -> DataFrame:
    """Compute the KPIs and all five panels for the given filters from one posted table snapshot."""
    return panels.dashboard_snapshot(
        read_sales(spark, data_dir), category, channel, quarter
    )


def dashboard_view_from_csv(
    spark: SparkSession,
    input_dir: str,
    category: str = ALL,
    channel: str = ALL,
    quarter: str = ALL,
    output_dir: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Compute the KPIs and all five panels for the given filters from a clean CSV file or folder.

    Writes ``view``, then derives the formatted ``kpi_cards`` and ``top_products`` from it. Product
    order counts include only rows with an ID. If no values contain line breaks, set ``multiline``
    to False so that Spark can split large files.
    """
    output_path = resolve_output_folder(spark, output_dir, "dashboard_view")
    sales = scan_clean_csv(spark, input_dir, multiline)
    snapshot = panels.dashboard_snapshot(
        sales, category, channel, quarter, ids_only=True
    )
    view = write_table(snapshot, f"{output_path}/view")
    kpis = view.filter("panel = 'kpi'").withColumnRenamed("pct", "return_rate_pct")
    products = view.filter("panel = 'product'").selectExpr(
        "item AS product_name", "sub_item AS category", "orders", "revenue", "aov"
    )
    write_records(insights.to_kpi_cards(kpis), f"{output_path}/kpi_cards")
    write_records(revenue.rank_top_products(products), f"{output_path}/top_products")
    return view


def filter_options_from_csv(
    spark: SparkSession, input_dir: str, multiline: bool = True
) -> DataFrame:
    """Return the filter options from a clean CSV file or folder, with channels in file order."""
    return slices.filter_options(
        scan_clean_csv(spark, input_dir, multiline, file_order=True)
    )


def top_product_records(
    spark: SparkSession,
    data_dir: str,
    category: str = ALL,
    channel: str = ALL,
    quarter: str = ALL,
) -> DataFrame:
    """Return the formatted top ten products for the given filters, each with a JSON ``record``."""
    top_products = revenue.top_products_table(
        _read_slice(spark, data_dir, category, channel, quarter)
    )
    return top_products.withColumn(
        "record", to_json_column(*top_products.drop("position").columns)
    )


def slice_top_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top House & Garden products sold through the Web Shop in Q1 of any year."""
    return top_product_records(spark, data_dir, "House & Garden", "Web Shop", "1")


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard view for the Gadgets category and Newsletter channel."""
    return dashboard_view(spark, data_dir, category="Gadgets", channel="Newsletter")


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the three filters in display order."""
    return slices.filter_options(read_posted(spark, data_dir))


def slice_transactions(
    spark: SparkSession,
    data_dir: str,
    category: str = "Apparel",
    channel: str = ALL,
    quarter: str = "4",
) -> DataFrame:
    """Return the transactions that match the given filters."""
    return _read_slice(spark, data_dir, category, channel, quarter).select(*FIELDS)


def sales_of_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the transactions for one calendar year."""
    return slices.filter_years(read_posted(spark, data_dir), year).select(*FIELDS)


def weekend_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions dated on a Saturday or Sunday."""
    return slices.filter_flag(read_sales(spark, data_dir), "is_weekend").select(*FIELDS)


def kpi_cards(
    spark: SparkSession,
    data_dir: str,
    category: str = ALL,
    channel: str = ALL,
    quarter: str = "4",
) -> DataFrame:
    """Compute the four KPI cards for a slice, taking the true return rate from the raw table."""
    filtered_sales = _read_slice(spark, data_dir, category, channel, quarter)
    return insights.kpi_summary(
        filtered_sales, coerce_numeric(read_raw(spark, data_dir))
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPI cards for the full posted table, counting only posted returns."""
    posted = read_posted(spark, data_dir)
    return insights.kpi_summary(posted, posted)


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of raw rows that are returns."""
    return insights.return_rate(coerce_numeric(read_raw(spark, data_dir)))


def monthly_revenue_dense(
    spark: SparkSession,
    data_dir: str,
    category: str = ALL,
    channel: str = ALL,
    quarter: str = ALL,
) -> DataFrame:
    """Build the trend panel: a slice's revenue for all twelve months, summed across years."""
    return revenue.monthly_revenue_dense(
        _read_slice(spark, data_dir, category, channel, quarter)
    )


def category_revenue_share(
    spark: SparkSession,
    data_dir: str,
    category: str = ALL,
    channel: str = ALL,
    quarter: str = ALL,
) -> DataFrame:
    """Build the category panel: each category's share of a slice's revenue."""
    return revenue.category_revenue_share(
        _read_slice(spark, data_dir, category, channel, quarter)
    )


def segment_revenue_dense(
    spark: SparkSession,
    data_dir: str,
    category: str = ALL,
    channel: str = ALL,
    quarter: str = ALL,
) -> DataFrame:
    """Build the segment panel: a slice's revenue for all four customer segments."""
    return revenue.segment_revenue_dense(
        _read_slice(spark, data_dir, category, channel, quarter)
    )


def weekday_month_heatmap_dense(
    spark: SparkSession,
    data_dir: str,
    category: str = ALL,
    channel: str = "Web Shop",
    quarter: str = "2",
) -> DataFrame:
    """Build the heatmap panel: a slice's revenue in millions for every weekday and month."""
    filtered_sales = _read_slice(spark, data_dir, category, channel, quarter)
    return revenue.weekday_month_heatmap_dense(filtered_sales)


def quarterly_revenue_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each quarter filter option, zero-filling quarters without sales."""
    quarterly_revenue = revenue.revenue_by(read_sales(spark, data_dir), "quarter")
    return alignment.densify(quarterly_revenue, "quarter", QUARTERS)


def new_and_loyal_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for the New and Loyal customer segments. Fails if either has no sales."""
    segment_revenue = revenue.revenue_by(
        read_posted(spark, data_dir), "customer_segment"
    )
    return alignment.select_labels(
        segment_revenue, "customer_segment", ("New", "Loyal")
    )


def kpi_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute KPIs for every filter combination, including empty ones. Writes ``kpi_cube``."""
    output_path = resolve_output_folder(spark, output_dir, "kpi_cube")
    return write_table(
        cubes.kpi_cube(read_sales(spark, data_dir)), f"{output_path}/kpi_cube"
    )


def panel_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute the month, segment and heatmap panels for every filter combination.

    Writes ``panel_cube``.
    """
    output_path = resolve_output_folder(spark, output_dir, "panel_cube")
    return write_table(
        cubes.panel_cube(read_sales(spark, data_dir)), f"{output_path}/panel_cube"
    )


def top_products_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the top ten products for every filter combination."""
    return cubes.top_products_per_slice(read_sales(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct customer count for every filter combination."""
    return cubes.approx_distinct_customers(read_sales(spark, data_dir))


def answer_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all logged filter requests in one batch against a single posted table snapshot."""
    requests = read_table(spark, data_dir, "dashboard_requests")
    return cubes.answer_filter_requests(requests, read_sales(spark, data_dir))
