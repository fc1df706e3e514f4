"""Batch jobs. Each takes a SparkSession and the data directory, and returns a DataFrame.

Jobs that write files also take ``output_dir``. If it is omitted, they write to a new directory
under ``spark.checkpoint.dir``.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB reference queries. The tests
compare their results.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.cleaning import add_features
from tillwise.operators.pricing import flatten_catalog
from tillwise.sources.tables import read_posted, read_table


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read posted transactions in the clean schema. Spark prunes any unused derived columns."""
    return add_features(read_posted(spark, data_dir))


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog, flattened to one row per product."""
    return flatten_catalog(read_table(spark, data_dir, "product_catalog"))
