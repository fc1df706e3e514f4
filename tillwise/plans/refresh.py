"""Restartable end-to-end pipeline from the raw table to the dashboard's initial view."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.panels import dashboard_snapshot
from tillwise.operators.slices import filter_options
from tillwise.plans.cleaning import clean_transactions
from tillwise.schema import SEQUENCED_CLEAN_SCHEMA
from tillwise.session import run_concurrently
from tillwise.sources import folders
from tillwise.sources.scratch import resolve_output_folder
from tillwise.sources.tables import table_path, write_report, write_table


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Clean and publish the raw table, then build the dashboard's initial view.

    The ``cleaning`` and ``dashboard`` stages are each published atomically under the ``run_name``
    folder, and a rerun skips completed stages. The default run name is derived from the raw table's
    fingerprint, so a restart resumes the same run and new data starts a new one. The ``current``
    report is written last and points the dashboard to the completed run.
    """
    output_path = resolve_output_folder(spark, output_dir, "refresh_dashboard")
    raw_fingerprint = folders.compute_fingerprint(
        spark, table_path(data_dir, "raw_transactions")
    )
    run_name = run_name or f"run-{raw_fingerprint}"
    run_dir = f"{output_path}/{run_name}"

    folders.publish_if_absent(
        spark, f"{run_dir}/cleaning", partial(clean_transactions, spark, data_dir)
    )
    clean_df = spark.read.schema(SEQUENCED_CLEAN_SCHEMA).parquet(
        f"{run_dir}/cleaning/clean"
    )
    folders.publish_if_absent(
        spark, f"{run_dir}/dashboard", partial(_write_initial_dashboard, clean_df)
    )
    write_report(spark, f"{output_path}/current", {"run": run_name})
    return spark.read.parquet(f"{run_dir}/dashboard/opening_view")


def _write_initial_dashboard(clean: DataFrame, folder: str) -> None:
    run_concurrently(
        clean.sparkSession,
        lambda: write_table(filter_options(clean), f"{folder}/filter_options"),
        lambda: write_table(dashboard_snapshot(clean), f"{folder}/opening_view"),
    )
