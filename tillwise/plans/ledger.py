"""Jobs that maintain stored sales: publish partitions, merge new sales and apply corrections.

Rerun a job with the same ``output_dir`` to resume from its stored state. Jobs are idempotent:
rerunning with the same input or restarting after an interruption gives the same result.
"""

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.domains import REPORT_YEAR
from tillwise.functions.formatting import quarter_label
from tillwise.functions.measures import sum_measures, order_and_revenue_aggs
from tillwise.operators import cleaning, corrections
from tillwise.operators.keyed import KeyedTable
from tillwise.operators.slices import filter_years, slice_transactions
from tillwise.plans import read_sales
from tillwise.schema import CLEAN_SCHEMA, FIELDS, TABLE_SCHEMAS, TRANSACTION_SCHEMA
from tillwise.session import run_concurrently
from tillwise.sources import folders
from tillwise.sources.numbered import AppendLog
from tillwise.sources.scratch import resolve_output_folder
from tillwise.sources.tables import (
    read_posted,
    read_raw,
    read_table,
    table_path,
    write_report,
    write_table,
)

_ORIGIN_FIELD = StructField("origin", StringType())
_MERGED_SCHEMA = StructType([*TRANSACTION_SCHEMA, _ORIGIN_FIELD])
_CORRECTED_SCHEMA = StructType(
    [*TABLE_SCHEMAS["transaction_corrections"], _ORIGIN_FIELD]
)


def _read_posted_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posted(spark, data_dir).select(*FIELDS, lit("posted").alias("origin"))


def publish_by_quarter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
    quarter: int = 4,
) -> DataFrame:
    """Write sales partitioned by year and quarter, then overwrite one quarter's partition.

    Writes ``sales``. Returns per-period metrics read from the written files for verification.
    """
    output_path = resolve_output_folder(spark, output_dir, "publish_by_quarter")
    sales_df = read_sales(spark, data_dir).select(*CLEAN_SCHEMA.names)
    write_table(sales_df, f"{output_path}/sales", partition_by=["year", "quarter"])
    return republish_quarter(spark, data_dir, output_path, year, quarter)


def republish_quarter(
    spark: SparkSession, data_dir: str, output_dir: str, year: int, quarter: int
) -> DataFrame:
    """Overwrite one quarter's partition of ``sales``, leaving the other partitions unchanged.

    Returns metrics for every stored period.
    """
    path = f"{output_dir}/sales"
    quarter_df = slice_transactions(
        filter_years(read_sales(spark, data_dir), year), quarter=quarter
    )
    quarter_df = quarter_df.select(*CLEAN_SCHEMA.names).drop("year", "quarter")
    write_table(quarter_df, f"{path}/year={year}/quarter={quarter}")

    period_label = concat(
        col("year").cast("string"), lit("-"), quarter_label("quarter")
    )
    grouped_by_period = (
        spark.read.schema(CLEAN_SCHEMA).parquet(path).groupBy("year", "quarter")
    )
    metrics_df = grouped_by_period.agg(
        *order_and_revenue_aggs(),
        *sum_measures("margin_est"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return metrics_df.select(
        coalesce(period_label, lit("undated")).alias("period"), *metrics_df.columns[2:]
    )


def merge_new_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert raw sales with new transaction IDs into a stored copy of the posted table.

    Appends to ``sales`` without rewriting it, and writes ``quarantine`` and a ``report``.
    """
    output_path = resolve_output_folder(spark, output_dir, "merge_new_sales")
    table = AppendLog(spark, f"{output_path}/sales", _MERGED_SCHEMA)
    raw_df = read_raw(spark, data_dir)
    run_concurrently(
        spark,
        lambda: table.store(_read_posted_with_origin(spark, data_dir), 0),
        lambda: write_table(
            _select_unmergeable_rows(raw_df), f"{output_path}/quarantine"
        ),
    )
    candidates_df = cleaning.first_sales(
        cleaning.drop_missing(raw_df, ["transaction_id"])
    )
    is_new = isnull("origin")
    merge_metrics = Observation()
    new_sales_df = (
        candidates_df.join(
            table.read().select("transaction_id", "origin"), "transaction_id", "left"
        )
        .observe(
            merge_metrics,
            count_if(is_new).alias("inserted"),
            count_if(~is_new).alias("already_present"),
        )
        .filter(is_new)
        .select(*FIELDS, lit("new").alias("origin"))
    )
    table.store(new_sales_df, table.next_number())
    write_report(spark, f"{output_path}/report", merge_metrics.get)
    return table.read()


def _select_unmergeable_rows(raw_df: DataFrame) -> DataFrame:
    """The raw rows without an id or with an unreadable date or quantity, and the ``reason``."""
    missing_id_reason = when(isnull("transaction_id"), "no transaction id")
    reason = coalesce(missing_id_reason, cleaning.rejection_reason())
    return raw_df.withColumn("reason", reason).filter(isnotnull("reason"))


def resent_sale_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales that the merge skips as already posted but whose values differ."""
    incoming_df = cleaning.first_sales(read_raw(spark, data_dir))
    return corrections.find_conflicts(read_posted(spark, data_dir), incoming_df)


def upsert_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each sale's latest amendment or cancellation into a stored copy of the posted table.

    Each run commits its changes to ``sales`` atomically. Cancellations are kept as tombstones, so a
    late-arriving older amendment cannot restore a sale. Invalid corrections go to ``quarantine``.
    """
    output_path = resolve_output_folder(spark, output_dir, "upsert_corrections")
    corrections_df = read_table(spark, data_dir, "transaction_corrections")
    table = KeyedTable(
        spark,
        f"{output_path}/sales",
        _CORRECTED_SCHEMA,
        "transaction_id",
        corrections.latest_first(),
    )
    run_concurrently(
        spark,
        lambda: table.seed(_read_posted_with_origin(spark, data_dir)),
        lambda: write_table(
            corrections.select_invalid_corrections(corrections_df),
            f"{output_path}/quarantine",
        ),
    )
    version = struct("corrected_at", "correction_id")
    existing_df = table.read().select(
        "transaction_id", "origin", version.alias("stored")
    )
    origin = when(col("origin").isin("posted", "amended"), "amended").otherwise(
        "inserted"
    )
    latest_df = corrections.select_latest_corrections(corrections_df).join(
        existing_df, "transaction_id", "left"
    )
    updates_df = latest_df.filter(isnull("stored") | (version > col("stored")))
    table.apply(
        updates_df.drop("stored").withColumn("origin", origin), table.next_batch()
    )
    return corrections.drop_voided(table.read()).select(*_MERGED_SCHEMA.names)


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate monthly category totals after corrections, returning the values before and after.

    ``posted_totals`` is written once per fingerprint of the posted table. ``restated_totals`` is
    always recomputed from that baseline and all corrections, so no correction is applied twice.
    """
    output_path = resolve_output_folder(spark, output_dir, "restate_monthly_revenue")
    posted_df = read_posted(spark, data_dir)
    fingerprint = folders.compute_fingerprint(
        spark, table_path(data_dir, "posted_transactions")
    )
    totals_path = f"{output_path}/posted_totals/{fingerprint}"
    folders.publish_if_absent(
        spark, totals_path, corrections.monthly_totals(posted_df).write.parquet
    )
    totals_df = spark.read.parquet(totals_path)
    corrections_df = read_table(spark, data_dir, "transaction_corrections")
    return write_table(
        corrections.restate_monthly_totals(totals_df, posted_df, corrections_df),
        f"{output_path}/restated_totals",
    )


def transaction_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each sale for auditing and reproducing reports.

    Rebuilds ``history`` from all corrections on every run, so reruns add no duplicate versions.
    """
    output_path = resolve_output_folder(spark, output_dir, "transaction_history")
    corrections_df = read_table(spark, data_dir, "transaction_corrections")
    return write_table(
        corrections.history(read_posted(spark, data_dir), corrections_df),
        f"{output_path}/history",
    )


def sales_as_of(spark: SparkSession, input_dir: str, as_of: dt.datetime) -> DataFrame:
    """Return a point-in-time snapshot of sales from the history table in ``input_dir``."""
    return corrections.select_versions_as_of(
        spark.read.parquet(input_dir), as_of
    ).select(*FIELDS)
