"""Jobs that process a folder of raw CSV exports. See `tillwise.sources.exports` for validation."""

from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.operators import profiling
from tillwise.operators.running import number_rows
from tillwise.plans.cleaning import CleaningRun
from tillwise.schema import CLEAN_SCHEMA, FIELDS
from tillwise.session import run_concurrently
from tillwise.sources import exports, folders
from tillwise.sources.csv_files import scan_clean_csv, sink_csv
from tillwise.sources.numbered import NumberedFolders
from tillwise.sources.records import write_records
from tillwise.sources.scratch import resolve_output_folder, release_materialized
from tillwise.sources.tables import write_report, write_table

# DDL schemas of the tables that `load_new_exports` appends to on each load.
LOAD_TABLES = {
    "raw": (
        "file_name string, part_no int, split_start bigint, row_no bigint, "
        + ", ".join(f"{name} string" for name in FIELDS)
    ),
    "quarantine": "file_name string, line_text string, reason string",
    "manifest": (
        "file_name string, status string, total_lines bigint, skipped_lines bigint,"
        " accepted_lines bigint, rejected_lines bigint"
    ),
}


def ingest_raw_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read exports as 12 string columns and number each file's records in line order.

    Writes rejected lines, lines from refused files, and skipped file names to ``quarantine``.
    """
    output_path = resolve_output_folder(spark, output_dir, "ingest_raw_csv")
    validated_df = exports.validate_exports(spark, input_dir)
    write_table(
        _collect_rejected_input(validated_df, input_dir), f"{output_path}/quarantine"
    )
    accepted_df = exports.get_accepted_records(validated_df)
    numbered_df = number_rows(
        accepted_df, ["file_name"], exports.LINE_ORDER_COLUMNS, "record_no"
    )
    return numbered_df.select("file_name", "record_no", *FIELDS)


def _collect_rejected_input(validated_df: DataFrame, input_dir: str) -> DataFrame:
    skipped_files_df = exports.passed_over(validated_df.sparkSession, input_dir)
    return exports.get_quarantined_lines(validated_df).unionByName(
        skipped_files_df, allowMissingColumns=True
    )


def clean_csv_exports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaning pipeline on CSV exports and return the clean CSV read back from storage.

    Writes ``clean`` and ``returns`` as CSV, ``bad_lines`` and ``rejected`` as quarantine tables,
    and the reports ``input_overview``, ``outlier_report`` and ``clean_summary``. Reading the clean
    files in file name order preserves the input row order.
    """
    output_path = resolve_output_folder(spark, output_dir, "clean_csv_exports")
    validated_df = exports.validate_exports(spark, input_dir)
    raw_df = exports.get_accepted_records(validated_df)
    order_columns = ["file_name", *exports.LINE_ORDER_COLUMNS]
    run, *_ = run_concurrently(
        spark,
        lambda: CleaningRun.of(raw_df, order_columns),
        lambda: write_table(
            _collect_rejected_input(validated_df, input_dir), f"{output_path}/bad_lines"
        ),
        lambda: write_records(
            profiling.raw_overview(raw_df), f"{output_path}/input_overview"
        ),
    )
    run_concurrently(
        spark,
        lambda: sink_csv(
            run.clean.orderBy(*order_columns).select(*CLEAN_SCHEMA.names),
            f"{output_path}/clean",
        ),
        lambda: sink_csv(run.returns.select(*FIELDS), f"{output_path}/returns"),
        lambda: write_table(
            run.rejected.drop(*exports.LINE_ORDER_COLUMNS), f"{output_path}/rejected"
        ),
        lambda: write_records(
            profiling.clean_summary(run.clean), f"{output_path}/clean_summary"
        ),
    )
    write_report(spark, f"{output_path}/outlier_report", run.outlier_report)
    release_materialized(validated_df, run.routed)
    return scan_clean_csv(spark, f"{output_path}/clean", line_breaks=False)


def load_new_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_load: int = 10_000,
) -> DataFrame:
    """Incrementally load exports that are not yet in the manifest, and return the manifest.

    Processes all new files in batches of ``files_per_load``. Each batch commits its records,
    quarantined lines and manifest rows atomically, so an interrupted run neither loses nor
    duplicates a file. Read the tables with `read_loaded`. Empty and hidden files are listed in
    ``passed_over`` and returned with that status; the next run checks them again.
    """
    output_path = resolve_output_folder(spark, output_dir, "load_new_exports")
    load_folders = NumberedFolders(spark, output_path, "load")
    loaded_files_df = read_loaded(spark, output_path, "manifest")
    new_files_df = exports.list_exports(spark, input_dir).join(
        loaded_files_df, "file_name", "left_anti"
    )
    # Safe to collect: one name per new file is smaller than the file listing Spark already holds.
    for file_batch in batched(
        sorted(row.entry for row in new_files_df.collect()), files_per_load
    ):
        validated_df = exports.validate_exports(spark, input_dir, file_batch)
        tables = {
            "raw": exports.get_accepted_records(validated_df),
            "quarantine": exports.get_quarantined_lines(validated_df),
            "manifest": exports.manifest(validated_df),
        }
        with folders.publishing(
            spark, load_folders.folder(load_folders.next_number())
        ) as staging_dir:
            write_tasks = (
                partial(tables[name].write.parquet, f"{staging_dir}/{name}")
                for name in tables
            )
            run_concurrently(spark, *write_tasks)
        release_materialized(validated_df)
    skipped_files_df = write_table(
        exports.passed_over(spark, input_dir), f"{output_path}/passed_over"
    )
    skipped_status_df = skipped_files_df.selectExpr(
        "file_name", "'passed_over' AS status"
    )
    manifest_df = read_loaded(spark, output_path, "manifest")
    return manifest_df.unionByName(skipped_status_df, allowMissingColumns=True).fillna(
        0
    )


def read_loaded(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read one of the `LOAD_TABLES` across all committed loads."""
    load_folders = NumberedFolders(spark, output_dir, "load")
    return load_folders.load(
        load_folders.numbers(), StructType.fromDDL(LOAD_TABLES[table]), table
    )
