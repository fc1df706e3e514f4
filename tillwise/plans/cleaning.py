"""The cleaning pipeline, its audit reports, and a standalone job for each step."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.functions.parsing import FIELD_PARSERS
from tillwise.operators import cleaning, profiling, ranking
from tillwise.operators.clean_store import CleanStore
from tillwise.operators.outliers import percentile_band
from tillwise.schema import FIELDS
from tillwise.session import run_concurrently
from tillwise.sources.csv_files import sink_csv
from tillwise.sources.scratch import (
    materialize,
    resolve_output_folder,
    release_materialized,
)
from tillwise.sources.tables import read_posted, read_raw, write_report, write_table

# Exclusive ``received_at`` cutoffs that `clean_table_changes` uses to split raw rows into loads.
LOAD_CUTOFFS = (
    dt.datetime(2024, 1, 1, tzinfo=dt.UTC),
    dt.datetime(2024, 4, 1, tzinfo=dt.UTC),
)


@dataclass(frozen=True)
class CleaningRun:
    """The outputs of one cleaning run, all derived from the materialized ``routed`` DataFrame."""

    routed: DataFrame
    clean: DataFrame
    returns: DataFrame
    rejected: DataFrame
    outlier_report: dict[str, float | None]

    @classmethod
    def of(
        cls, raw: DataFrame, order_by: Sequence[str] = cleaning.INPUT_ORDER
    ) -> "CleaningRun":
        """Clean ``raw``, using the ``order_by`` columns to define its input order."""
        materialized = materialize(
            cleaning.route_rows(raw, order_by).rows, partition_by=["route"]
        )
        routed = cleaning.RoutedRows(materialized)
        sales = routed.sales
        bounds = percentile_band(sales)
        report = {
            "outliers_removed": bounds.rows_outside,
            "lower_bound": bounds.lower,
            "upper_bound": bounds.upper,
        }
        clean = cleaning.add_features(sales.filter(bounds.holds()))
        return cls(materialized, clean, routed.returns, routed.rejected, report)


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw table into typed sales, removing returns, duplicates and outliers.

    Writes ``clean``, ``returns``, ``rejected`` and ``outlier_report``, and returns ``clean``.
    """
    output_path = resolve_output_folder(spark, output_dir, "clean_transactions")
    run = CleaningRun.of(read_raw(spark, data_dir))
    clean, *_ = run_concurrently(
        spark,
        lambda: write_table(run.clean, f"{output_path}/clean"),
        lambda: write_table(run.returns, f"{output_path}/returns"),
        lambda: write_table(run.rejected, f"{output_path}/rejected"),
    )
    write_report(spark, f"{output_path}/outlier_report", run.outlier_report)
    release_materialized(run.routed)
    return clean


def ingest_raw_load(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Ingest the raw table as the next incremental load of the clean table in ``output_dir``.

    Writes the load's ``sales``, ``returns``, ``rejected``, ``changes`` and ``bounds``, and returns
    its changes. Read the current clean table with `CleanStore.clean`.
    """
    return CleanStore(spark, output_dir).take(read_raw(spark, data_dir))


def clean_table_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw table in three loads and return the clean table's added and removed rows.

    The loads are split at `LOAD_CUTOFFS`, and each writes the same outputs as `ingest_raw_load`.
    """
    store = CleanStore(
        spark, resolve_output_folder(spark, output_dir, "clean_table_changes")
    )
    pending = read_raw(spark, data_dir)
    received_at = col("received_at")
    for load_no, cutoff in enumerate(LOAD_CUTOFFS, start=1):
        store.take(pending.filter(received_at < cutoff), load_no)
        pending = pending.filter(received_at >= cutoff)
    store.take(pending, len(LOAD_CUTOFFS) + 1)
    return store.read("changes")


def export_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the returns from the raw table and export them as CSV.

    Writes ``returns`` and a ``report`` with their row count.
    """
    output_path = resolve_output_folder(spark, output_dir, "export_returns")
    accepted = cleaning.accepted_rows(
        cleaning.prefilter_returns(read_raw(spark, data_dir))
    )
    returns = materialize(cleaning.select_returns(accepted).select("row_seq", *FIELDS))
    sink_csv(returns.select(*FIELDS), f"{output_path}/returns")
    write_report(spark, f"{output_path}/report", {"returns": returns.count()})
    return returns


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the clean data: row and null counts, date range, mean revenue and category shares."""
    clean_projection = cleaning.clean_transactions(
        read_raw(spark, data_dir),
        fields=["category"],
        nulls=profiling.sale_null_count(),
    )
    return profiling.clean_summary(clean_projection, "nulls")


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts and revenue with what each cleaning step removed and what is left."""
    return cleaning.reconcile(read_raw(spark, data_dir))


def type_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's typed values, its unparseable fields and whether it is rejected."""
    typed = cleaning.diagnose_fields(read_raw(spark, data_dir))
    return typed.select("row_seq", *FIELD_PARSERS, "bad_fields", "rejected")


def parse_date(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse each raw row's date. Invalid dates become null, or fail the job if ``strict``."""
    return cleaning.parse_date(
        read_raw(spark, data_dir).select("row_seq", "date"), strict=strict
    )


def narrow_integer(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast each raw row's quantity to TINYINT. If ``strict``, an overflow fails the job."""
    quantities = read_raw(spark, data_dir).select("row_seq", "quantity")
    return cleaning.cast_to_tinyint(quantities, strict=strict)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with revenue cast to a number, or null if it cannot be parsed."""
    return cleaning.coerce_numeric(read_raw(spark, data_dir).select("row_seq", *FIELDS))


def select_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with negative revenue, without validating other fields."""
    return cleaning.select_returns(coerce_numeric(spark, data_dir))


def select_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with non-negative revenue, without validating other fields."""
    return cleaning.select_sales(coerce_numeric(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the raw rows whose revenue is missing or unparseable."""
    return cleaning.drop_missing(coerce_numeric(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing cities in the raw rows with ``Unknown``."""
    return cleaning.fill_missing(read_raw(spark, data_dir).select("row_seq", *FIELDS))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw rows by transaction ID, keeping the first in input order."""
    return ranking.dedup_keep_first(
        read_raw(spark, data_dir).select("row_seq", *FIELDS)
    )


def add_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar columns and estimated margin for each posted sale."""
    posted = read_posted(spark, data_dir)
    return cleaning.add_features(posted.select("transaction_id", "date", "revenue"))
