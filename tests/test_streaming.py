"""Streaming job tests, including recovery from failures in the middle of a micro-batch."""

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, run_query
from tests.odd_tables import generate_edge_case_tables, write_table_chunks
from tests.stopping import stopped_at
from tillwise.operators import keyed
from tillwise.plans import cleaning_sql, exchange_sql, pricing_sql
from tillwise.session import overriding
from tillwise.streaming import intake, results_sql, sales, totals


def _read_appended_batches(spark, table_dir, column):
    return spark.read.parquet(f"{table_dir}/batch-*").select(column)


def _run_with_injected_failures(spark, job, data_dir, output_dir, table):
    """Run ``job`` to completion after three injected failures.

    It fails before batch 1 is written to ``table``, then after batches 1 and 2 are each written
    but not yet committed.
    """
    for batch_id, after_write in ((1, False), (1, True), (2, True)):
        with stopped_at(f"{table}-{batch_id:06d}", after_write):
            job(spark, data_dir, output_dir)
    return job(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (totals.stream_dashboard_totals, "totals/version", "DASHBOARD_TOTALS"),
        (totals.stream_quality_monitor, "daily_counts/version", "DAILY_DEFECT_COUNTS"),
        (totals.stream_top_products, "weekly/version", "SLIDING_TOP_PRODUCTS"),
        (sales.stream_apply_corrections, "changes/batch", "CURRENT_CORRECTED_SALES"),
    ],
)
def test_restarts_do_not_change_the_result(
    spark, pieces_dir, tmp_path, job, table, statement
):
    result = _run_with_injected_failures(spark, job, pieces_dir, tmp_path, table)
    assert_matches_sql(result, getattr(results_sql, statement), pieces_dir)


def test_cleaning_routes_rows_exactly_once_across_restarts(spark, pieces_dir, tmp_path):
    result = _run_with_injected_failures(
        spark, sales.stream_clean_sales, pieces_dir, tmp_path, "returns/batch"
    )
    assert_matches_sql(result, results_sql.CURRENT_SALES, pieces_dir)
    for table, source_sql in {
        "returns": f"({cleaning_sql.EXPORTED_RETURNS})",
        "rejected": f"({cleaning_sql.TYPED_RAW_FIELDS}) WHERE rejected",
    }.items():
        expected = run_query(f"SELECT row_seq FROM {source_sql}", pieces_dir)
        assert_same_rows(
            _read_appended_batches(spark, tmp_path / table, "row_seq"), expected
        )


def test_sales_backlog_is_compacted_once_and_reads_stay_current(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "SMALL_BYTES", 0)
    rows = generate_edge_case_tables()["raw_transactions"]
    output_dir = tmp_path / "out"
    # Three batches that are too large to broadcast, then one that is small enough.
    for chunk, (threshold, n_snapshots) in enumerate(
        [("1", 0), ("1", 0), ("1", 0), ("10m", 1)]
    ):
        data_dir = write_table_chunks(
            tmp_path / "in", range(chunk, chunk + 1), raw_transactions=rows
        )
        with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            result = sales.stream_clean_sales(spark, data_dir, output_dir)
        assert_matches_sql(result, results_sql.CURRENT_SALES, data_dir)
        assert len(list(output_dir.glob("sales/snapshots/version-*"))) == n_snapshots


def test_long_backlog_is_compacted_with_null_and_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "SMALL_BYTES", 0)
    batches = [[(None, 5), ("a", 6)], [], [(None, 1), ("a", 6), ("", 2)], [("a", 3)]]
    dfs = [spark.createDataFrame(rows, "key string, rank int") for rows in batches]
    table = keyed.KeyedTable(
        spark, str(tmp_path), dfs[0].schema, "key", ["rank"], few_batches=3
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        for batch_id, batch_df in enumerate(dfs):
            table.apply(batch_df, batch_id, expect_more=True)
        assert_same_rows(table.read(), [(None, 1), ("", 2), ("a", 3)])
    assert [path.name for path in tmp_path.glob("snapshots/version-*")] == [
        "version-000003"
    ]


def test_ingestion_writes_messages_exactly_once_across_restarts(
    spark, pieces_dir, tmp_path
):
    result = _run_with_injected_failures(
        spark, intake.stream_ingest_records, pieces_dir, tmp_path, "totals/version"
    )
    assert_matches_sql(result, results_sql.DAILY_MESSAGE_TOTALS, pieces_dir)
    for table, condition in {
        "transactions": "readable",
        "quarantine": "NOT readable",
    }.items():
        expected_sql = f"SELECT DISTINCT message_id FROM {exchange_sql.DELIVERIES} WHERE {condition}"
        actual_df = _read_appended_batches(spark, tmp_path / table, "message_id")
        assert_same_rows(actual_df, run_query(expected_sql, pieces_dir))


def test_pricing_writes_orders_exactly_once_across_restarts(
    spark, pieces_dir, tmp_path
):
    result = _run_with_injected_failures(
        spark, intake.stream_price_orders, pieces_dir, tmp_path, "priced/batch"
    )
    assert_matches_sql(result, results_sql.DAILY_ORDER_INTAKE, pieces_dir)
    priced_sql = (
        f"SELECT order_no FROM ({pricing_sql.PRICED_ORDERS}) WHERE date IS NOT NULL"
    )
    for table, expected_sql in {
        "priced": priced_sql,
        "quarantine": f"SELECT order_no FROM order_requests EXCEPT {priced_sql}",
    }.items():
        actual_df = _read_appended_batches(spark, tmp_path / table, "order_no")
        assert_same_rows(actual_df, run_query(expected_sql, pieces_dir))


def test_rankings_update_after_each_new_file(spark, odd_dir, tmp_path):
    sales_by_date = pq.read_table(f"{odd_dir}/posted_transactions.parquet").sort_by(
        "date"
    )
    landing_dir = tmp_path / "posted_transactions.parquet"
    landing_dir.mkdir()
    job = totals.TopProducts(spark, tmp_path / "out")
    query = job.follow(str(landing_dir), every="100 milliseconds")
    try:
        for start in (400, 0, 200):
            pq.write_table(sales_by_date.slice(start, 200), tmp_path / "arriving")
            (tmp_path / "arriving").rename(landing_dir / f"{start}.parquet")
            query.processAllAvailable()
            assert_matches_sql(job.result(), results_sql.SLIDING_TOP_PRODUCTS, tmp_path)
    finally:
        query.stop()


def test_multi_file_table_is_replayed_without_copying(spark, odd_dir, tmp_path):
    posted_df = spark.read.parquet(f"{odd_dir}/posted_transactions.parquet")
    posted_df.repartition(7).write.parquet(
        str(tmp_path / "posted_transactions.parquet")
    )
    job = totals.DashboardTotals(spark, tmp_path / "out")
    assert_matches_sql(job.replay(tmp_path), results_sql.DASHBOARD_TOTALS, odd_dir)
    assert len(job.totals.numbers()) >= 3
    assert not (tmp_path / "out" / "feed").exists()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (totals.stream_quality_monitor, results_sql.DAILY_DEFECT_COUNTS),
        (sales.stream_clean_sales, results_sql.CURRENT_SALES),
    ],
    ids=["counts", "sales"],
)
def test_new_source_files_are_processed_even_with_old_mtime(
    spark, tmp_path, job, statement
):
    rows = generate_edge_case_tables()["raw_transactions"]
    month_ago = time.time() - 30 * 86_400
    for chunk in range(4):
        data_dir = write_table_chunks(
            tmp_path / "in", range(chunk, chunk + 1), raw_transactions=rows
        )
        if chunk == 3:
            os.utime(
                f"{data_dir}/raw_transactions.parquet/3.parquet", (month_ago, month_ago)
            )
        assert_matches_sql(job(spark, data_dir, tmp_path / "out"), statement, data_dir)


def test_late_message_deduplication_reads_only_its_day_partition(spark, tmp_path):
    job = intake.IngestRecords(spark, tmp_path)
    messages = [
        (day, dt.datetime(2024, 1, day, tzinfo=dt.UTC), "{}") for day in range(1, 6)
    ]
    job.store(spark.createDataFrame(messages, job.layout), 0)
    late_messages = [messages[1], (99, *messages[1][1:])]
    unseen_df = job.unseen(spark.createDataFrame(late_messages, job.layout), 1)
    assert [row.message_id for row in unseen_df.collect()] == [99]
    assert {file.split("/")[-2] for file in unseen_df.inputFiles()} == {
        "day=2024-01-02"
    }
