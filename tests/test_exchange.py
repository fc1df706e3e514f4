"""Test CSV and JSON import and export against the standard library's parsers."""

import datetime as dt
import json
import random
from itertools import batched

import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_query,
    read_csv_output,
    read_json_output,
)
from tests.odd_tables import EDGE_CASE_STRINGS, generate_edge_case_tables
from tillwise.plans import dashboard, dashboard_sql, exchange, report, report_sql
from tillwise.schema import CLEAN_SCHEMA, FIELDS
from tillwise.session import overriding
from tillwise.sources import csv_files
from tillwise.sources.exports import HEADER
from tillwise.sources.records import parse_json_records


def test_csv_values_are_serialized_in_expected_format(spark, tables, tmp_path):
    row = dict(
        transaction_id="T1",
        date=dt.date(2023, 1, 1),
        revenue=-16198000.0,
        city=' a "b" ',
    )
    exchange.clean_csv_round_trip(spark, tables(posted_transactions=[row]), tmp_path)
    (part_file,) = tmp_path.glob("clean/part-*")
    assert part_file.read_text().splitlines() == [
        ",".join(CLEAN_SCHEMA.names),
        'T1,2023-01-01,,,,,,,-16198000.0," a ""b"" ",,,2023,1,Jan,1,Sunday,True,-4049500.0',
    ]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rng = random.Random(3)
    texts = (
        "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randint(1, 3)))
        for _ in range(12_000)
    )
    rows = list(batched(texts, 3))
    df = spark.createDataFrame(rows, "a string, b string, c string")
    csv_files.sink_csv(df, str(tmp_path / "texts"))
    reloaded_df = csv_files.scan_csv(spark, str(tmp_path / "texts"), df.schema)
    assert_same_rows(reloaded_df, [[text or None for text in row] for row in rows])
    assert_same_rows(
        [row.values() for row in read_csv_output(tmp_path / "texts")], rows
    )


def test_raw_scan_preserves_file_order_across_splits(spark, tmp_path):
    ids = [f"T{n}" for n in range(3000)]
    for name, file_ids in {"a.csv": ids[:1000], "b.csv": ids[1000:]}.items():
        (tmp_path / name).write_text(
            "\n".join([HEADER, *(f"{txn_id},NA,na{',' * 9}" for txn_id in file_ids)])
        )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        rows = csv_files.scan_raw_csv(spark, str(tmp_path)).orderBy("row_seq").collect()
    assert len({row.row_seq.split for row in rows}) > 5
    assert [row[1:4] for row in rows] == [(txn_id, None, "na") for txn_id in ids]


def test_raw_scan_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(reversed(FIELDS)) + "\n" + "x," * 11 + "x")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.scan_raw_csv(spark, str(tmp_path)).collect()


def test_exported_records_have_exactly_the_schema_fields_in_order(
    spark, data_dir, tmp_path
):
    returned_rows = exchange.export_records(spark, data_dir, tmp_path).collect()
    expected = run_query(
        "SELECT * EXCLUDE (row_seq) REPLACE (date::VARCHAR AS date) FROM posted_transactions",
        data_dir,
    )
    written_records = read_json_output(tmp_path / "records")
    for records in ([json.loads(row.record) for row in returned_rows], written_records):
        assert {tuple(record) for record in records} == {FIELDS}
        assert sorted(tuple(record.values()) for record in records) == sorted(expected)
    assert all(
        json.loads(record)["transaction_id"] == key for key, record in returned_rows
    )


def test_product_records_match_top_products_table(spark, data_dir):
    rows = exchange.product_records(spark, data_dir).collect()
    records = [json.loads(row.record).values() for row in rows]
    expected_sql = f"SELECT * EXCLUDE (position) FROM ({report_sql.top_products_sql('posted_transactions')})"
    assert_same_rows(records, run_query(expected_sql, data_dir))


def test_slice_top_products_include_labels_and_complete_json_records(spark, medium_dir):
    actual = dashboard.slice_top_product_records(spark, medium_dir)
    assert_matches_sql(
        actual.drop("record"), dashboard_sql.SLICE_TOP_PRODUCTS, medium_dir
    )
    for row in actual.collect():
        assert list(json.loads(row.record).items()) == list(row.asDict().items())[1:-1]


def _is_json_object(payload: str) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(payload, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_payload_is_readable_only_if_it_is_a_single_valid_json_object(spark):
    # Synthetic payloads, most of them deliberately malformed.
    valid_json = '{"city": "a\\"b\\u00e9", "revenue": -1.5e3, "extra": [{"quantity": null}, true]}'
    characters = "{}[],:\"\\' \t\n\x0b\x000-.ex\N{BYTE ORDER MARK}"
    fragments = [*characters, "NaN", "/**/", "},{", '{"transaction_id":"1"}]']
    payloads = {valid_json[:offset] for offset in range(len(valid_json) + 1)}
    payloads |= {
        valid_json[:offset] + fragment + valid_json[offset + replaced_chars :]
        for offset in range(len(valid_json) + 1)
        for fragment in fragments
        for replaced_chars in (0, 1)
    }
    payloads |= {
        '{"revenue": NaN}',
        '{},{"transaction_id":"1"}]',
        '{}],"items":[{}',
        "null",
        "[{}]",
        '"{}"',
    }
    messages_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "payload string"
    )
    rows = parse_json_records(messages_df).collect()
    assert [
        row.payload for row in rows if row.readable != _is_json_object(row.payload)
    ] == []
    assert all(row.revenue is None for row in rows if not row.readable)


def test_json_numbers_are_validated_by_their_literal_text(spark):
    quantities = {
        "2": 2,
        '" 2 "': 2,
        "2.0": None,
        "2e0": None,
        "200": None,
        "null": None,
    }
    payloads = [
        (f'{{"quantity": {literal}, "revenue": 1e999}}',) for literal in quantities
    ]
    actual = parse_json_records(spark.createDataFrame(payloads, "payload string"))
    assert actual.select("readable", "quantity", "revenue").collect() == [
        (True, value, None) for value in quantities.values()
    ]


def test_each_message_is_ingested_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    exchange.ingest_records(spark, odd_dir, tmp_path)
    messages = run_query(
        "SELECT DISTINCT message_id, payload FROM transaction_records", odd_dir
    )
    quarantine_df, typed_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("quarantine", "transactions")
    )
    assert_same_rows(
        quarantine_df.drop("sent_at"),
        [m for m in messages if not _is_json_object(m[1] or "")],
    )
    assert typed_df.count() + quarantine_df.count() == len(messages)


def test_report_and_dashboard_from_clean_csv_match_table_results(
    spark, odd_dir, tables, tmp_path
):
    exchange.clean_csv_round_trip(spark, odd_dir, tmp_path)
    csv_dir = str(tmp_path / "clean")
    # CSV does not distinguish empty strings from nulls.
    table_dir = tables(
        posted_transactions=[
            {name: value for name, value in row.items() if value != ""}
            for row in generate_edge_case_tables()["posted_transactions"]
        ]
    )
    report_df = report.revenue_report_from_csv(spark, csv_dir)
    assert_matches_sql(report_df, report_sql.REVENUE_REPORT, table_dir)
    dashboard_df = dashboard.dashboard_view_from_csv(
        spark, csv_dir, "Gadgets", "Newsletter"
    )
    assert_matches_sql(dashboard_df, dashboard_sql.DASHBOARD_SNAPSHOT, table_dir)


def test_clean_scan_splits_large_file_and_preserves_row_order(spark, tmp_path):
    lines = [",".join(CLEAN_SCHEMA.names), *(f"T{n}{',' * 18}" for n in range(2000))]
    (tmp_path / "clean.csv").write_text("\n".join(lines))
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = csv_files.scan_clean_csv(
            spark, str(tmp_path), line_breaks=False, file_order=True
        )
        rows = sorted(df.select("row_seq", "transaction_id").collect())
    assert len({row_seq.split for row_seq, _ in rows}) > 5
    assert [txn_id for _, txn_id in rows] == [f"T{n}" for n in range(2000)]
