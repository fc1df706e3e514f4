"""Tests for WARC I/O. All archives are synthetic, and some are intentionally corrupted."""

import gzip
import io

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.comparing import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import generate_text
from tillwise.llm import queries, queries_sql
from tillwise.llm.warc import pages_to_warc_records, read_pages, read_warc, write_warc
from tillwise.llm.warc_records import encode_record, read_records

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
THIRD_PARTY_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: two\r\n lines\r\nContent-Length: 8\r\n\r\n"
    b"ab\r\n\r\ncd\r\n\r\n"
)


def test_archived_pages_match_sql_and_are_valid_gzip(spark, medium_dir, tmp_path):
    expected = corpus.run_query(queries_sql.ARCHIVED_PAGES, medium_dir)
    assert_same_rows(queries.archive_pages(spark, medium_dir, tmp_path), expected)
    decompressed = (
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("archives/*.warc.gz")
    )
    assert sum(archive.count(b"WARC/1.1\r\n") for archive in decompressed) == len(
        expected
    )


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    cases = [
        (1, None, None, "revisit", 2),
        (2, "http://a.example/é", "", "response", None),
        (3, "http://a.example/", THIRD_PARTY_RECORD.decode(), "revisit", 9),
        (None, "http://b.example/", THIRD_PARTY_RECORD.decode(), "revisit", 9),
        *[(9, "http://c.example/", THIRD_PARTY_RECORD.decode(), "response", None)] * 2,
        (5, "http://d.example/", generate_text(1, 150_000), "response", None),
    ]
    path = str(tmp_path / "50% of [it]")
    write_warc(
        pages_to_warc_records(
            corpus.with_conflicting_columns(corpus.table(spark, cases, **PAGE_SCHEMA))
        ),
        path,
    )
    expected = [
        (page_id, url, record_type, refers_to, (html or "").encode())
        for page_id, url, html, record_type, refers_to in cases
    ]
    assert_same_rows(read_pages(spark, path), expected)


def test_payloads_below_min_revisit_size_are_not_deduplicated(spark):
    pages = corpus.table(
        spark, [(n, "u", "ab"[: 1 + n % 2]) for n in range(4)], **PAGE_SCHEMA
    )
    type_counts = (
        pages_to_warc_records(pages, least_revisit_bytes=2)
        .groupBy("record_type")
        .count()
    )
    assert_same_rows(type_counts, [("response", 3), ("revisit", 1)])


@pytest.mark.parametrize("compress", [False, True])
def test_archive_is_split_at_record_boundaries(spark, tmp_path, compress):
    payloads = [
        THIRD_PARTY_RECORD.decode() * 5 + generate_text(n, n) for n in range(100)
    ]
    records = corpus.table(spark, zip(payloads), payload="string").coalesce(1)
    path = str(tmp_path / "out")
    write_warc(
        records.select(col("payload").cast("binary")), path, compress, file_bytes=20_000
    )
    result_df = read_warc(spark, path, partition_bytes=7000)
    rows = result_df.select(
        "payload", "file", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row.payload.decode() for row in rows) == sorted(payloads)
    assert len({row.task for row in rows}) > len({row.file for row in rows}) > 1


def test_filter_pushdown_skips_decoding_non_matching_payloads(spark, tmp_path):
    def build_record(record_type: str, uri: str | None, is_corrupt: bool) -> bytes:
        headers = {"WARC-Type": record_type} | ({"WARC-Target-URI": uri} if uri else {})
        member = encode_record(headers, generate_text(1, 5000).encode(), compress=True)
        return member[:-1000] + bytes(1000) if is_corrupt else member

    cases = [("request", "https://a", True), ("response", "http://b", True)]
    cases += [("response", None, True), ("response", "https://c", False)]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(build_record(*case) for case in cases)
    )
    predicate = "record_type IN ('response', 'x') AND target_uri NOT LIKE 'http:%'"
    result_df = read_warc(
        spark, str(tmp_path), f"{predicate} AND content_length > 9 AND offset > 0"
    )
    assert_same_rows(result_df.select("target_uri"), [("https://c",)])
    with pytest.raises(Exception, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_filter_does_not_leak_between_scans_of_same_dataframe(spark, tmp_path):
    archive = b"".join(
        encode_record({"WARC-Type": record_type}, b"", compress=False)
        for record_type in "abb"
    )
    (tmp_path / "a.warc").write_bytes(archive)
    records = read_warc(spark, str(tmp_path / "a.warc"))
    assert records.filter("record_type = 'a'").union(records).count() == 4


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_third_party_records_can_be_read_or_skipped(pack):
    archive = pack(THIRD_PARTY_RECORD) * 3
    actual = [
        (
            record.headers["warc-type"],
            record.headers["x-note"],
            n != 1 and record.block(),
        )
        for n, record in enumerate(read_records(io.BytesIO(archive), 0, len(archive)))
    ]
    full_record = ("resource", "two lines", (None, b"ab\r\n\r\ncd"))
    assert actual == [full_record, (*full_record[:2], False), full_record]


@pytest.mark.parametrize(
    "archive",
    [
        THIRD_PARTY_RECORD[:-7],
        gzip.compress(THIRD_PARTY_RECORD)[:-12],
        gzip.compress(THIRD_PARTY_RECORD * 2),
        b"<html>\r\n\r\n",
    ],
    ids=["cut", "cut member", "two records in a member", "no archive"],
)
def test_corrupt_archive_raises_instead_of_dropping_records(archive):
    with pytest.raises(ValueError, match="at byte 0"):
        for record in read_records(io.BytesIO(archive), 0, len(archive)):
            record.block()


def test_encode_record_prevents_header_injection():
    record = encode_record(
        {"WARC-Target-URI": "a\r\nWARC-Type: forged"}, b"", compress=False
    )
    assert "warc-type" not in next(read_records(io.BytesIO(record), 0, 1)).headers


def test_handles_empty_input(spark, tmp_path):
    write_warc(
        pages_to_warc_records(corpus.table(spark, [], **PAGE_SCHEMA)),
        str(tmp_path / "out"),
    )
    assert read_pages(spark, str(tmp_path / "out")).collect() == []
