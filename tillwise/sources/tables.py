"""Read input tables and write job output tables and reports."""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tillwise.functions.literals import array_literal
from tillwise.schema import TABLE_SCHEMAS, require_columns
from tillwise.sources import folders

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's ``<name>.parquet`` path, which may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns declared in `tillwise.schema.TABLE_SCHEMAS`. Fails if any are missing."""
    df = spark.read.parquet(table_path(data_dir, name))
    expected_columns = TABLE_SCHEMAS[name].names
    require_columns(df, expected_columns, name)
    return df if df.columns == expected_columns else df.select(*expected_columns)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, untyped transactions that have not been cleaned yet."""
    return read_table(spark, data_dir, "raw_transactions")


def read_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, posted sales transactions."""
    return read_table(spark, data_dir, "posted_transactions")


def create_constant_table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with columns given as ``name="type"``."""
    schema_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in column_types.items()
    )
    records = array_literal(
        (dict(zip(column_types, row)) for row in rows), f"struct<{schema_ddl}>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(records))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, replacing any existing output, and return the written table."""
    spark = df.sparkSession
    with folders.publishing(spark, path, replace=True) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    stored_df = spark.read.schema(df.schema).parquet(path)
    return (
        stored_df.select(*(f"`{name}`" for name in df.columns))
        if partition_by
        else stored_df
    )


def write_report(spark: SparkSession, path: str, metrics: Mapping[str, object]) -> None:
    """Log a job's summary metrics and write them as one JSON record to the folder ``path``."""
    record = json.dumps(metrics, default=str)
    log.info("%s: %s", path, record)
    with folders.publishing(spark, path, replace=True) as staging_path:
        folders.write_text(spark, f"{staging_path}/part-00000.json", record + "\n")
