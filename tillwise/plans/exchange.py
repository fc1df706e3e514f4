"""Jobs that exchange transactions with external systems as CSV files and JSON records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwise.plans import read_sales
from tillwise.plans.dashboard import top_product_records
from tillwise.schema import CLEAN_SCHEMA, FIELDS, RAW_TEXT_SCHEMA
from tillwise.sources import csv_files, records
from tillwise.sources.scratch import materialize, resolve_output_folder
from tillwise.sources.tables import read_posted, read_raw, read_table, write_table


def clean_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the posted sales to ``clean`` as 19-column CSV and read them back."""
    path = f"{resolve_output_folder(spark, output_dir, 'clean_csv_round_trip')}/clean"
    csv_files.sink_csv(read_sales(spark, data_dir).select(*CLEAN_SCHEMA.names), path)
    return csv_files.scan_clean_csv(spark, path)


def raw_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw table to ``raw`` as 12-column CSV and read it back."""
    path = f"{resolve_output_folder(spark, output_dir, 'raw_csv_round_trip')}/raw"
    csv_files.sink_csv(read_raw(spark, data_dir).select(*FIELDS), path)
    return csv_files.scan_csv(spark, path, RAW_TEXT_SCHEMA)


def export_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all posted transactions to ``records`` as JSON Lines."""
    output_path = resolve_output_folder(spark, output_dir, "export_records")
    transactions_df = read_posted(spark, data_dir).select(*FIELDS)
    records.write_records(transactions_df, f"{output_path}/records")
    return records.to_json_records(transactions_df, keep=["transaction_id"])


def product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's unfiltered top 10 products, each serialized as a JSON record."""
    return top_product_records(spark, data_dir).select("position", "record")


def decode_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all JSON messages, including duplicates, into typed columns and a ``readable`` flag."""
    parsed_df = records.parse_json_records(
        read_table(spark, data_dir, "transaction_records")
    )
    return parsed_df.select("message_id", "readable", *FIELDS)


def ingest_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate JSON messages with at-least-once delivery and parse them into a typed table.

    Writes valid records to ``transactions`` and each malformed message once to ``quarantine``.
    """
    output_path = resolve_output_folder(spark, output_dir, "ingest_records")
    messages_df = read_table(spark, data_dir, "transaction_records").distinct()
    is_readable = col("readable")
    malformed_payload = when(~is_readable, col("payload"))
    parsed_df = materialize(
        records.parse_json_records(messages_df).withColumn("payload", malformed_payload)
    )
    write_table(
        parsed_df.filter(~is_readable).select(*messages_df.columns),
        f"{output_path}/quarantine",
    )
    return write_table(
        parsed_df.filter(is_readable).select("message_id", *FIELDS),
        f"{output_path}/transactions",
    )
