"""Test the CSV ingestion jobs against a pure-Python reference parser, using synthetic files."""

import csv
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_query,
    read_csv_output,
    read_json_output,
)
from tests.odd_tables import EDGE_CASE_STRINGS, generate_edge_case_tables
from tests.stopping import stopped_at
from tillwise.plans import cleaning_sql, exports, profiling_sql
from tillwise.schema import FIELDS
from tillwise.session import overriding
from tillwise.sources.csv_files import MISSING_TOKENS
from tillwise.sources.exports import HEADER


@pytest.fixture(scope="module")
def files() -> dict[str, list[str]]:
    lines_by_file = defaultdict(list)
    for line in sorted(
        generate_edge_case_tables()["export_lines"], key=lambda line: line["line_seq"]
    ):
        lines_by_file[line["file_name"]].append(line["line_text"])
    return dict(sorted(lines_by_file.items()))


def write_landing_files(landing_dir, files) -> str:
    for name, lines in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            "".join(line + "\n" for line in lines).encode()
        )
    return str(landing_dir)


def reference_parse_lines(files):
    """Yield (file name, parse status, raw line, parsed fields) for every line."""
    for name, lines in files.items():
        stripped_lines = [
            line.removeprefix("\N{BYTE ORDER MARK}").removesuffix("\r")
            for line in lines
        ]
        for line, text in zip(lines, stripped_lines):
            if stripped_lines[0] != HEADER:
                yield name, "refused", line, None
            elif text in ("", HEADER):
                yield name, "skipped", line, None
            elif re.fullmatch(r'(("([^"]|"")*"|[^",]*),){12}', text + ","):
                fields = next(csv.reader([text]))
                yield name, "accepted", line, [
                    None if f in MISSING_TOKENS else f for f in fields
                ]
            else:
                yield name, "rejected", line, None


def iter_accepted_records(files):
    record_counts = Counter()
    for name, status, _, fields in reference_parse_lines(files):
        if status == "accepted":
            record_counts[name] += 1
            yield name, record_counts[name], *fields


def bad_lines(files):
    return [
        (name, line)
        for name, status, line, _ in reference_parse_lines(files)
        if status.startswith("re")
    ]


@pytest.mark.parametrize("split_size", ["128m", "2k"])
def test_records_are_numbered_in_file_order_regardless_of_split_size(
    spark, files, tmp_path, split_size
):
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        actual = exports.ingest_raw_csv(
            spark,
            write_landing_files(tmp_path / "in [x] 100%", files),
            tmp_path / "out",
        )
    assert_same_rows(actual, iter_accepted_records(files))
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_same_rows(quarantine_df.drop("reason"), bad_lines(files))
    assert {row.reason for row in quarantine_df.collect()} == {
        "file does not start with the header",
        "wrong number of fields",
        "broken quoting",
    }


def test_correctly_quoted_fields_are_parsed_losslessly(spark, tmp_path):
    rng = random.Random(9)
    fragments = [text for text in EDGE_CASE_STRINGS if not {"\r", "\n"} & set(text)]

    def generate_field():
        text = "".join(rng.choices(fragments, k=rng.randint(1, 3)))
        needs_quotes = {'"', ","} & set(text) or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    csv.field_size_limit(1_000_000)
    long_line = '"' + 'a,""' * 100_000 + '"' + "," * 11
    files = {
        "a.csv": [
            HEADER,
            long_line,
            *(",".join(generate_field() for _ in FIELDS) for _ in range(2000)),
        ]
    }
    assert_same_rows(
        exports.ingest_raw_csv(spark, write_landing_files(tmp_path, files)),
        iter_accepted_records(files),
    )


def test_ingests_export_split_across_part_files(spark, files, tmp_path):
    lines = files["b.csv"]
    part_files = {
        "file_name=big/000": lines[:50],
        "file_name=big/001": lines[50:],
        "june/file_name=a%3Ab/part-0": lines,
    }
    actual = exports.ingest_raw_csv(spark, write_landing_files(tmp_path, part_files))
    assert_same_rows(actual, iter_accepted_records({"big": lines, "june/a:b": lines}))


def test_ingest_accepts_single_file_path(spark, files, tmp_path):
    actual = exports.ingest_raw_csv(
        spark, f"{write_landing_files(tmp_path, files)}/b.csv"
    )
    assert_same_rows(actual, iter_accepted_records({"b.csv": files["b.csv"]}))


def test_cleaning_csv_exports_matches_cleaning_raw_table(
    spark, files, tables, tmp_path
):
    rows = [
        dict(zip(FIELDS, record[2:]), row_seq=n)
        for n, record in enumerate(iter_accepted_records(files))
    ]
    table_dir = tables(raw_transactions=rows)
    output_dir = tmp_path / "out"
    for _ in range(2):
        clean_df = exports.clean_csv_exports(
            spark, write_landing_files(tmp_path / "in", files), output_dir
        )

    expected_sql = (
        f"SELECT * EXCLUDE (row_seq) FROM ({cleaning_sql.CLEAN_TRANSACTIONS})"
    )
    assert_matches_sql(clean_df, expected_sql, table_dir)
    outcome_counts = {
        outcome: count
        for outcome, count, _ in run_query(
            cleaning_sql.CLEANING_RECONCILIATION, table_dir
        )
    }
    assert len(read_csv_output(output_dir / "returns")) == outcome_counts["return"]
    assert (
        spark.read.parquet(str(output_dir / "rejected")).count()
        == outcome_counts["rejected"]
    )
    assert spark.read.parquet(str(output_dir / "bad_lines")).count() == len(
        bad_lines(files)
    )
    outlier_count = outcome_counts["below_band"] + outcome_counts["above_band"]
    assert (
        read_json_output(output_dir / "outlier_report")[0]["outliers_removed"]
        == outlier_count
    )
    assert (
        read_json_output(output_dir / "clean_summary")[0]["clean_rows"]
        == outcome_counts["clean"]
    )
    overview = [
        record.values() for record in read_json_output(output_dir / "input_overview")
    ]
    assert_same_rows(overview, run_query(profiling_sql.RAW_OVERVIEW, table_dir))


def test_each_file_is_loaded_exactly_once_across_failures_and_reruns(
    spark, files, tmp_path
):
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_landing_files(landing_dir, dict(list(files.items())[:4]))
    with stopped_at("load-000001"):
        exports.load_new_exports(spark, str(landing_dir), output_dir, files_per_load=3)
    assert exports.read_loaded(spark, output_dir, "manifest").count() == 3

    for _ in range(2):
        manifest_df = exports.load_new_exports(
            spark, write_landing_files(landing_dir, files), output_dir, files_per_load=2
        )

    counts = Counter(
        (name, status) for name, status, *_ in reference_parse_lines(files)
    )
    assert_same_rows(
        manifest_df,
        [
            (
                name,
                "refused" if counts[name, "refused"] else "loaded",
                len(lines),
                counts[name, "skipped"],
                counts[name, "accepted"],
                counts[name, "rejected"] + counts[name, "refused"],
            )
            for name, lines in files.items()
        ],
    )
    raw_df = exports.read_loaded(spark, output_dir, "raw").select("file_name", *FIELDS)
    assert_same_rows(
        raw_df, [(name, *fields) for name, _, *fields in iter_accepted_records(files)]
    )
    assert_same_rows(
        exports.read_loaded(spark, output_dir, "quarantine").drop("reason"),
        bad_lines(files),
    )


def test_dated_directories_load_incrementally_and_skipped_files_are_reported(
    spark, tmp_path
):
    valid_lines = [HEADER, "," * 11]
    bad_header_lines = ["a,b", "1,2"]
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")

    def load(files):
        manifest_df = exports.load_new_exports(
            spark, write_landing_files(landing_dir, files), output_dir
        )
        return sorted(
            manifest_df.select("file_name", "status", "accepted_lines").collect()
        )

    processed = [("06/x.csv", "refused", 0), ("06/y.csv", "loaded", 1)]
    first_batch = {
        "06/x.csv": bad_header_lines,
        "06/y.csv": valid_lines,
        "_b.csv": valid_lines,
        "empty.csv": [],
        "_SUCCESS": [],
    }
    assert load(first_batch) == [
        *processed,
        ("_b.csv", "passed_over", 0),
        ("empty.csv", "passed_over", 0),
    ]
    assert load({"06/z.csv": valid_lines, "empty.csv": valid_lines}) == [
        *processed,
        ("06/z.csv", "loaded", 1),
        ("_b.csv", "passed_over", 0),
        ("empty.csv", "loaded", 1),
    ]
    assert exports.read_loaded(spark, output_dir, "raw").count() == 3

    exports.ingest_raw_csv(spark, str(landing_dir), tmp_path / "read")
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "read" / "quarantine")
    ).collect()
    assert ("_b.csv", None, "hidden name") in quarantined_rows
