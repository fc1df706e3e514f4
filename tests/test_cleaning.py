import pytest

from tests.comparing import assert_same_rows, read_csv_output, read_json_output
from tests.worked_example import LINES, MALFORMED_LINES, to_raw_rows
from tillwise.operators import cleaning as steps
from tillwise.operators.ranking import dedup_keep_first
from tillwise.plans import cleaning, profiling
from tillwise.schema import FIELDS, SchemaError
from tillwise.sources.tables import read_raw


@pytest.fixture
def example_dir(tables):
    return tables(raw_transactions=to_raw_rows(LINES + MALFORMED_LINES))


def test_cleaning_job_routes_rows_to_correct_outputs(spark, example_dir, tmp_path):
    clean_df = cleaning.clean_transactions(spark, example_dir, tmp_path)

    assert_same_rows(
        clean_df.select("transaction_id", "revenue", "city"),
        [
            ("T1", 1e5, "North"),
            ("T2", 2e5, "Unknown"),
            ("T3", 3e5, "South"),
            ("T6", 4e5, "Unknown"),
        ],
    )
    returns_df = spark.read.parquet(str(tmp_path / "returns"))
    assert returns_df.select("transaction_id", "revenue", "city").collect() == [
        ("T3", -5e4, None)
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejected")).select(
            "date", "quantity", "reason"
        ),
        [
            ("2023-02-30", "1", "unreadable date"),
            ("2023-02-03", "200", "unreadable quantity"),
        ],
    )
    assert read_json_output(tmp_path / "outlier_report") == [
        pytest.approx(
            {"outliers_removed": 2, "lower_bound": 5000, "upper_bound": 8_570_000}
        )
    ]


def test_rerun_overwrites_previous_output(spark, example_dir, tables, tmp_path):
    cleaning.clean_transactions(spark, example_dir, tmp_path)
    cleaning.clean_transactions(
        spark, tables(raw_transactions=to_raw_rows(LINES[:1])), tmp_path
    )
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 1
    assert spark.read.parquet(str(tmp_path / "returns")).count() == 0


def test_reconciliation_accounts_for_all_rows_and_revenue(spark, example_dir):
    assert_same_rows(
        cleaning.cleaning_reconciliation(spark, example_dir),
        [
            ("rejected", 2, 0.0),
            ("no_revenue", 1, 0.0),
            ("return", 1, -5e4),
            ("duplicate", 2, 1.3e6),
            ("below_band", 1, 0.0),
            ("above_band", 1, 9e6),
            ("clean", 4, 1e6),
        ],
    )


def test_raw_overview_reports_expected_metrics(spark, tables):
    overview = dict(
        profiling.raw_overview(
            spark, tables(raw_transactions=to_raw_rows(LINES))
        ).collect()
    )
    assert {name: value for name, value in overview.items() if value} == {
        "rows": 10,
        "columns": 12,
        "duplicate_rows": 1,
        "negative_revenue": 1,
        "null_city": 4,
        "null_revenue": 1,
        "null_cells": 5,
    }


def test_export_returns_writes_csv_and_count_report(spark, example_dir, tmp_path):
    cleaning.export_returns(spark, example_dir, tmp_path / "new" / "folder")
    expected = dict(zip(FIELDS, LINES[3].split(","))) | {"revenue": "-50000.0"}
    assert read_csv_output(tmp_path / "new" / "folder" / "returns") == [expected]
    assert read_json_output(tmp_path / "new" / "folder" / "report") == [{"returns": 1}]


def test_schema_error_lists_missing_columns(spark, example_dir):
    with pytest.raises(SchemaError, match="city, channel"):
        steps.clean_transactions(read_raw(spark, example_dir).drop("city", "channel"))


@pytest.mark.parametrize(
    ("job", "complaint"),
    [
        (cleaning.parse_date, "unreadable date: 2023-02-30"),
        (cleaning.narrow_integer, "unreadable quantity: 200"),
    ],
)
def test_strict_cast_raises_on_invalid_values_but_allows_nulls(
    spark, example_dir, tables, job, complaint
):
    with pytest.raises(Exception, match=complaint):
        job(spark, example_dir, strict=True).collect()
    all_nulls_dir = tables(raw_transactions=[{"row_seq": 1}])
    assert job(spark, all_nulls_dir, strict=True).collect() == [(1, None)]


def test_operator_matches_job_regardless_of_partitioning(spark, odd_dir):
    repartitioned_df = read_raw(spark, odd_dir).repartition(7)
    assert_same_rows(
        steps.clean_transactions(repartitioned_df),
        cleaning.clean_transactions(spark, odd_dir),
    )


def test_deduplication_is_idempotent(spark, odd_dir):
    deduplicated_df = cleaning.dedup_keep_first(spark, odd_dir)
    assert_same_rows(dedup_keep_first(deduplicated_df), deduplicated_df)
