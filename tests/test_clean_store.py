"""Tests for incremental loading of raw rows into the clean table."""

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, run_query
from tests.stopping import stopped_at
from tillwise.operators.clean_store import CleanStore
from tillwise.plans import cleaning, cleaning_sql
from tillwise.sources.tables import read_raw


def test_change_log_distinguishes_each_change_type(spark, tables, tmp_path):
    def ingest(*sales):
        rows = [
            {"row_seq": seq, "transaction_id": txn_id, "revenue": str(revenue)}
            for seq, txn_id, revenue in sales
        ]
        changes = cleaning.ingest_raw_load(
            spark, tables(raw_transactions=rows), str(tmp_path)
        )
        return sorted(changes.select("load_no", "row_seq", "change").collect())

    # With so few distinct amounts, the outlier bounds exclude only the minimum and maximum.
    assert ingest((10, "A", 10), (11, "B", 20), (12, "C", 30), (13, "D", 40)) == [
        (1, 11, "added"),
        (1, 12, "added"),
    ]
    assert ingest((1, "B", 50), (20, "C", 35)) == [
        (2, 11, "superseded"),
        (2, 13, "admitted"),
    ]
    assert ingest() == []
    assert ingest((2, "A", 45)) == [(4, 2, "added"), (4, 12, "trimmed")]


def test_out_of_order_loads_with_failures_and_retries_match_batch_result(
    spark, odd_dir, tmp_path
):
    store = CleanStore(spark, str(tmp_path))
    raw_df = read_raw(spark, odd_dir)
    later_df = raw_df.filter("row_seq >= 700")
    earlier_df = raw_df.filter("row_seq < 700")
    store.take(later_df, 2)
    with stopped_at("load-000003"):
        store.take(earlier_df)
    for load_no in (3, 3, 4):
        store.take(earlier_df, load_no)
    with pytest.raises(ValueError, match="cannot follow"):
        store.take(earlier_df, 1)

    assert_matches_sql(store.clean(), cleaning_sql.CLEAN_TRANSACTIONS, odd_dir)
    assert_matches_sql(store.read("returns"), cleaning_sql.EXPORTED_RETURNS, odd_dir)
    rejected_sql = (
        f"SELECT row_seq FROM ({cleaning_sql.TYPED_RAW_FIELDS}) WHERE rejected"
    )
    assert_same_rows(
        store.read("rejected").select("row_seq"), run_query(rejected_sql, odd_dir)
    )

    replayed = set()
    for change in sorted(
        store.read("changes").select("load_no", "row_seq", "change").collect()
    ):
        assert (change.row_seq in replayed) == (
            change.change in ("superseded", "trimmed")
        )
        replayed ^= {change.row_seq}
    assert replayed == {row.row_seq for row in store.clean().collect()}
