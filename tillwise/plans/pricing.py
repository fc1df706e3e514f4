"""Jobs that price orders from the catalog and audit posted amounts against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions.dates import iso_date
from tillwise.operators import pricing
from tillwise.plans import read_products
from tillwise.sources.scratch import resolve_output_folder
from tillwise.sources.tables import read_posted, read_raw, read_table, write_table


def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested catalog to one row per product, with its slot and category size."""
    return read_products(spark, data_dir)


def lookup_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order requests to their catalog entries, dropping unmatched orders."""
    orders_df = read_table(spark, data_dir, "order_requests")
    return pricing.lookup_product(orders_df, read_products(spark, data_dir))


def price_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert order requests to priced transactions with IDs and dates formatted as strings.

    Writes orders with no matching catalog entry to ``quarantine``.
    """
    output_path = resolve_output_folder(spark, output_dir, "price_orders")
    orders_df = read_table(spark, data_dir, "order_requests")
    priced_df = pricing.price_orders(orders_df, read_products(spark, data_dir))
    write_table(
        priced_df.filter(~col("is_listed")).select(*orders_df.columns),
        f"{output_path}/quarantine",
    )
    matched_df = priced_df.filter("is_listed").select(*pricing.PRICED_COLUMNS)
    return matched_df.withColumn("date", iso_date("date"))


def audit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with no catalog entry, a list price mismatch or a pricing formula violation."""
    return pricing.audit_prices(
        read_posted(spark, data_dir), read_products(spark, data_dir)
    )


def estimate_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly revenue lost when cleaning drops rows with null revenue."""
    return pricing.estimate_missing_revenue(read_raw(spark, data_dir))
