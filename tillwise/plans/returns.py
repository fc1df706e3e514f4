"""Product return metrics, computed from the raw table because cleaning drops returns."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import returns
from tillwise.sources.tables import read_raw


def return_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual return rate and returned value per product."""
    return returns.return_rate_by_product(read_raw(spark, data_dir))


def net_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue net of returns per month and category."""
    return returns.net_revenue_by_month(read_raw(spark, data_dir))


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's most recent prior purchase of the same product."""
    return returns.match_returns_to_sales(read_raw(spark, data_dir))
