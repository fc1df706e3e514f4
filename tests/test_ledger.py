"""Tests for persisted tables under reruns, interrupted writes and incremental changes."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_query,
    read_json_output,
)
from tests.odd_tables import generate_edge_case_tables, write_table_chunks
from tests.plan_shapes import get_physical_plan
from tests.stopping import stopped_at
from tests.worked_example import LINES, MALFORMED_LINES, to_raw_rows
from tillwise.operators.keyed import KeyedTable
from tillwise.plans import (
    dashboard_sql,
    ledger,
    ledger_sql,
    pricing,
    read_sales,
    refresh,
)
from tillwise.session import overriding
from tillwise.sources import folders


def _list_data_files(directory) -> set:
    return {path for path in directory.rglob("part-*") if "_replaced" not in path.parts}


def test_republish_quarter_leaves_other_partitions_untouched(
    spark, odd_dir, empty_dir, tmp_path
):
    ledger.publish_by_quarter(spark, odd_dir, tmp_path)
    table_path = tmp_path / "sales"
    sales_df = read_sales(spark, odd_dir).drop("row_seq")
    other_files = _list_data_files(table_path) - _list_data_files(
        table_path / "year=2023" / "quarter=2"
    )

    ledger.republish_quarter(spark, empty_dir, tmp_path, 2023, 2)
    assert _list_data_files(table_path) >= other_files
    expected_df = sales_df.filter("date IS NULL OR NOT (year = 2023 AND quarter = 2)")
    assert_same_rows(
        spark.read.parquet(str(table_path)).select(*sales_df.columns), expected_df
    )


def test_merge_is_idempotent_and_writes_report_and_quarantine(spark, tables, tmp_path):
    line_without_id = LINES[0].removeprefix("T1")
    data_dir = tables(
        raw_transactions=to_raw_rows([*LINES, *MALFORMED_LINES, line_without_id]),
        posted_transactions=[
            dict(transaction_id="T1", revenue=1.0, city="East", row_seq=1)
        ],
    )
    with stopped_at("sales/batch-000001"):
        ledger.merge_new_sales(spark, data_dir, tmp_path)
    for expected_report in (
        {"inserted": 5, "already_present": 1},
        {"inserted": 0, "already_present": 6},
    ):
        merged_df = ledger.merge_new_sales(spark, data_dir, tmp_path)
        assert_matches_sql(merged_df, ledger_sql.MERGED_SALES, data_dir)
        assert read_json_output(tmp_path / "report") == [expected_report]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select(
            "transaction_id", "reason"
        ),
        [
            ("T8", "unreadable date"),
            ("T9", "unreadable quantity"),
            (None, "no transaction id"),
        ],
    )


def test_merge_of_empty_input_reports_zero_counts(spark, empty_dir, tmp_path):
    ledger.merge_new_sales(spark, empty_dir, tmp_path)
    assert read_json_output(tmp_path / "report") == [
        {"inserted": 0, "already_present": 0}
    ]


def test_upsert_handles_out_of_order_interrupted_and_replayed_batches(
    spark, odd_dir, tables, tmp_path
):
    table_rows = generate_edge_case_tables()
    oldest_first = sorted(
        table_rows["transaction_corrections"], key=lambda row: row["corrected_at"]
    )
    newest_first = oldest_first[::-1]
    newer_dir, older_dir = (
        tables(**table_rows | {"transaction_corrections": batch})
        for batch in (newest_first[:150], newest_first[150:])
    )
    with stopped_at("changes/batch-000000"):
        ledger.upsert_corrections(spark, newer_dir, tmp_path)
    for data_dir in (newer_dir, older_dir, older_dir):
        corrected_df = ledger.upsert_corrections(spark, data_dir, tmp_path)
    assert_matches_sql(corrected_df, ledger_sql.CORRECTED_SALES, odd_dir)
    assert spark.read.parquet(
        str(tmp_path / "sales" / "changes" / "batch-000002")
    ).isEmpty()


def test_invalid_corrections_are_quarantined_once_with_reason(spark, tables, tmp_path):
    cases = {
        "no transaction id": (None, "void", None),
        "unknown kind of change": ("T1", "AMEND", 1.0),
        "amendment without revenue": ("T1", "amend", None),
        "amendment with negative revenue": ("T1", "amend", -1.0),
    }
    columns = ("transaction_id", "change_kind", "revenue")
    rows = [
        dict(zip(columns, case), correction_id=n)
        for n, case in enumerate(cases.values())
    ]
    data_dir = tables(transaction_corrections=rows * 2)
    assert ledger.upsert_corrections(spark, data_dir, tmp_path).isEmpty()
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "reason", *columns
    )
    assert_same_rows(quarantine_df, [(reason, *case) for reason, case in cases.items()])


def test_restate_monthly_revenue_is_idempotent(spark, odd_dir, tmp_path):
    ledger.restate_monthly_revenue(spark, odd_dir, tmp_path)
    rerun_df = ledger.restate_monthly_revenue(spark, odd_dir, tmp_path)
    assert_matches_sql(rerun_df, ledger_sql.RESTATED_MONTHS, odd_dir)


def test_every_order_is_priced_or_quarantined(spark, odd_dir, tmp_path):
    priced_df = pricing.price_orders(spark, odd_dir, tmp_path).select("order_no")
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select("order_no")
    assert_same_rows(
        priced_df.union(quarantine_df),
        run_query("SELECT order_no FROM order_requests", odd_dir),
    )


@pytest.mark.parametrize("seeded", [False, True])
def test_keyed_table_is_up_to_date_after_each_batch_and_compaction(
    spark, tmp_path, seeded
):
    schema = StructType.fromDDL("key string, rank int")
    rng = random.Random(2)
    table = KeyedTable(spark, str(tmp_path), schema, "key", ["rank"], few_batches=2)
    expected = {"a": 500, None: 500, "untouched": 500} if seeded else {}
    if seeded:
        table.seed(spark.createDataFrame(expected.items(), schema))
    for batch_id in range(5):
        rows = [(key, rng.randrange(1000)) for key in rng.sample([None, *"abcd"], 3)]
        assert table.next_batch() == batch_id
        table.apply(spark.createDataFrame(rows, schema), batch_id)
        table.apply(spark.createDataFrame([("repeated batch", 0)], schema), batch_id)
        expected |= {key: min(rank, expected.get(key, rank)) for key, rank in rows}
        assert_same_rows(table.read(), expected.items())
    table.compact()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "snapshots" / "version-000005")),
        expected.items(),
    )


def test_large_keyed_table_is_compacted_only_for_large_changes(spark, tmp_path):
    seed_df = spark.range(200_000).withColumn("rank", lit(1))
    table = KeyedTable(
        spark, str(tmp_path), seed_df.schema, "id", ["rank"], few_batches=1
    )
    table.seed(seed_df)
    for batch_id, (num_changed, num_snapshots) in enumerate([(10, 1), (100_000, 2)]):
        table.apply(spark.range(num_changed).withColumn("rank", lit(0)), batch_id)
        assert len(list(tmp_path.glob("snapshots/version-*"))) == num_snapshots
        assert table.read().filter("rank = 0").count() == num_changed


def test_refresh_commits_stages_atomically_and_skips_completed_ones(
    spark, odd_dir, tmp_path
):
    def list_committed_stages():
        return sorted(stage_dir.name for stage_dir in tmp_path.glob("run-*/*"))

    with stopped_at("/clean", after=True):
        refresh.refresh_dashboard(spark, odd_dir, tmp_path)
    assert list_committed_stages() == []

    with stopped_at("/opening_view"):
        refresh.refresh_dashboard(spark, odd_dir, tmp_path)
    assert list_committed_stages() == ["cleaning"]

    files_before = _list_data_files(tmp_path)
    view_df = refresh.refresh_dashboard(spark, odd_dir, tmp_path)
    assert_matches_sql(view_df, dashboard_sql.OPENING_VIEW, odd_dir)
    changed_dirs = {
        file.parent.name for file in _list_data_files(tmp_path) ^ files_before
    }
    assert changed_dirs == {"filter_options", "opening_view", "current"}
    assert (
        tmp_path / read_json_output(tmp_path / "current")[0]["run"] / "dashboard"
    ).is_dir()


def test_refresh_recomputes_when_input_changes(spark, odd_dir, tables, tmp_path):
    refresh.refresh_dashboard(spark, odd_dir, tmp_path)
    view_df = refresh.refresh_dashboard(
        spark, tables(raw_transactions=to_raw_rows(LINES)), tmp_path
    )
    assert view_df.filter("panel = 'kpi'").first().revenue == 1e6


def test_reading_large_changes_scans_and_shuffles_snapshot_once(spark, tmp_path):
    seed_df = spark.range(100).withColumn("rank", lit(1))
    table = KeyedTable(spark, str(tmp_path), seed_df.schema, "id", ["rank"])
    table.seed(seed_df)
    table.apply(spark.range(90, 110).withColumn("rank", lit(0)), 0)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with overriding(spark, conf):
        plan = get_physical_plan(table.read())
        assert_same_rows(table.read(), [(n, int(n < 90)) for n in range(110)])
    assert (plan.count("snapshots/version"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("killed", [False, True])
def test_failure_between_renames_loses_no_partition(spark, odd_dir, tmp_path, killed):
    ledger.publish_by_quarter(spark, odd_dir, tmp_path)
    with pytest.MonkeyPatch.context() as patch, stopped_at("quarter%3D4", after=True):
        if killed:
            patch.setattr(folders, "recover", lambda *_: None)
        ledger.republish_quarter(spark, odd_dir, tmp_path, 2023, 4)
    if killed:
        ledger.republish_quarter(spark, odd_dir, tmp_path, 2023, 1)
    row_count_sql = f"SELECT count(*) FROM '{tmp_path}/sales/**/*.parquet'"
    assert run_query(row_count_sql, odd_dir) == run_query(
        "SELECT count(*) FROM posted_transactions", odd_dir
    )


def _make_transaction(transaction_id, revenue, **overrides):
    defaults = {"date": dt.date(2023, 1, 1), "category": "A", "city": "North"}
    return {"transaction_id": transaction_id, "revenue": revenue} | defaults | overrides


def test_voiding_huge_amount_preserves_monthly_total_precision(spark, tables):
    data_dir = tables(
        posted_transactions=[
            _make_transaction("T1", 1e20),
            _make_transaction("T2", 5000.0),
        ],
        transaction_corrections=[{"transaction_id": "T1", "change_kind": "void"}],
    )
    restated_df = ledger.restate_monthly_revenue(spark, data_dir)
    assert_same_rows(restated_df, [(2023, 1, "A", 2, 1, 1e20, 5000.0)])


def test_detects_part_file_rewritten_with_same_size(spark, tmp_path):
    input_sizes = set()
    for amount in (1000.0, 9000.0):
        data_dir = write_table_chunks(
            tmp_path / "in",
            range(1),
            posted_transactions=[_make_transaction("T1", amount)],
            raw_transactions=[{"row_seq": 1, "revenue": str(amount)}],
            transaction_corrections=[],
        )
        input_sizes.add(sum(map(os.path.getsize, (tmp_path / "in").glob("*/*"))))
        restated_df = ledger.restate_monthly_revenue(
            spark, data_dir, tmp_path / "totals"
        )
        view_df = refresh.refresh_dashboard(spark, data_dir, tmp_path / "dashboard")
        assert restated_df.first().revenue_before == amount
        assert view_df.filter("panel = 'kpi'").first().revenue == amount
    assert len(input_sizes) == 1


def test_history_supports_point_in_time_queries(spark, tables, tmp_path):
    jan_1, jan_2, jan_3 = (
        dt.datetime(2024, 1, day, tzinfo=dt.UTC) for day in (1, 2, 3)
    )
    corrections = [
        _make_transaction(
            "T1",
            revenue,
            correction_id=correction_id,
            corrected_at=timestamp,
            change_kind=kind,
        )
        for correction_id, (timestamp, kind, revenue) in enumerate(
            [
                (jan_1, "amend", 2.0),
                (jan_1, "amend", 3.0),
                (jan_2, "void", None),
                (jan_3, "amend", 4.0),
            ]
        )
    ]
    data_dir = tables(
        posted_transactions=[_make_transaction("T1", 1.0)],
        transaction_corrections=corrections * 2,
    )
    for _ in range(2):
        history_df = ledger.transaction_history(spark, data_dir, tmp_path)
    assert_same_rows(
        history_df.select("version_no", "revenue"), [(n, n * 1.0) for n in (1, 2, 3, 4)]
    )
    dec_31 = dt.datetime(2023, 12, 31, 23, 59)
    for timestamp, expected_amounts in {
        dec_31: [1.0],
        jan_1: [3.0],
        jan_2: [],
        jan_3: [4.0],
    }.items():
        as_of_df = ledger.sales_as_of(spark, str(tmp_path / "history"), timestamp)
        assert [row.revenue for row in as_of_df.collect()] == expected_amounts
