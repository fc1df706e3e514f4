"""Customer analytics jobs covering purchase frequency, spend, retention and product affinity."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import companions, customers
from tillwise.sources.tables import read_posted


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer and score them from 1 to 5 on recency, frequency and revenue (RFM)."""
    return customers.rfm_scores(read_posted(spark, data_dir))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders, adding days since the previous order and running revenue."""
    return customers.order_sequence(read_posted(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first-purchase month."""
    return customers.cohort_retention(read_posted(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between the four customer segments across consecutive orders."""
    return customers.segment_migration(read_posted(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with cumulative shares for Pareto analysis."""
    return customers.revenue_concentration(read_posted(spark, data_dir))


def products_also_bought(
    spark: SparkSession, data_dir: str, k: int = companions.DEFAULT_TOP_K
) -> DataFrame:
    """Return each product's top ``k`` co-purchased products by shared buyers, with their lift."""
    return companions.products_also_bought(read_posted(spark, data_dir), k)
