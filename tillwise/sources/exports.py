"""Read and validate raw CSV exports, which have one record per line and may be malformed.

Files are read as text and validated line by line. This keeps large files splittable, stops an
unbalanced quote from corrupting later lines, and preserves the raw text of every invalid line.

An export is a single file at any depth, named by its path relative to the input folder. A very
large export may instead be a ``file_name=<name>`` folder of part files, ordered by name.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    first,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    nvl,
    regexp_extract,
    regexp_replace,
    row_number,
    substr,
    substring_index,
    when,
)

from tillwise.operators.skew import join_lookup
from tillwise.schema import FIELDS, RAW_TEXT_SCHEMA
from tillwise.session import overriding
from tillwise.sources import folders
from tillwise.sources.csv_files import (
    CSV_DIALECT_OPTIONS,
    null_if_missing,
    decode_file_uri,
)
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_constant_table

HEADER = ",".join(FIELDS)

# Possible validation results for a line.
ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"
REFUSED = "refused"

# Sort keys that restore an export's line order, regardless of how it was split across tasks.
LINE_ORDER_COLUMNS = ("part_no", "split_start", "row_no")

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_EXPORT_PARTITION_PATTERN = r"(?s)\A((?:.*?/)??)file_name=([^/]*)"
_SPARK_MARKER_PATTERN = re.compile(r"(.*/)?(_SUCCESS|\..+\.crc)")

# With the default 4 MB file open cost, Spark packs the few large exports among many small ones
# into the same task. Text parsing dominates the cost here, so a lower value balances tasks better.
_BALANCED_SCAN_CONF = {"spark.sql.files.openCostInBytes": "128k"}


def _with_export_name(files_df: DataFrame, folder: str) -> DataFrame:
    """Add each ``uri``'s export path relative to ``folder`` (``entry``) and its ``file_name``."""
    start_pos = len(folders.uri(files_df.sparkSession, folder).rstrip("/")) + 2
    relative_uri = substr("uri", lit(start_pos))
    # The input path may be a single file rather than a folder.
    path = decode_file_uri(
        nvl(nullif(relative_uri, lit("")), substring_index("uri", "/", -1))
    )
    partition_dir, parent_dir, name = (
        regexp_extract("entry", _EXPORT_PARTITION_PATTERN, group) for group in range(3)
    )
    is_multipart = col("entry").rlike(f"{_EXPORT_PARTITION_PATTERN}/")
    return files_df.withColumn("entry", path).withColumns(
        {
            "entry": nvl(when(is_multipart, partition_dir), "entry"),
            "file_name": nvl(
                when(is_multipart, concat(parent_dir, decode_file_uri(name))), "entry"
            ),
        }
    )


def passed_over(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``reason`` for each file ignored as empty or hidden.

    By convention, a name that starts with a dot or an underscore marks an incomplete upload.
    """
    ignored_files = (
        (name, "hidden name" if length else "empty file")
        for name, length in folders.list_files_recursive(spark, folder)
        if (not length or re.search(r"(^|/)[._]", name))
        and not _SPARK_MARKER_PATTERN.fullmatch(name)
    )
    return create_constant_table(
        spark, ignored_files, file_name="string", reason="string"
    )


def list_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``entry`` and ``file_name`` of each non-empty export in ``folder``."""
    files_df = spark.read.load(
        folders.escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    uris_df = files_df.filter(col("length") > 0).select(
        col("_metadata.file_path").alias("uri")
    )
    return _with_export_name(uris_df, folder).drop("uri").distinct()


def _strip_bom_and_cr(line: Column) -> Column:
    has_bom_or_cr = line.startswith(_BYTE_ORDER_MARK) | line.endswith("\r")
    return when(
        has_bom_or_cr, regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}|\r\z", "")
    ).otherwise(line)


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    text_df = spark.read.text(
        [folders.escape_glob(path) for path in paths],
        lineSep="\n",
        recursiveFileLookup=True,
    )
    return text_df.select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_no"),
        col("value").alias("line_text"),
        _strip_bom_and_cr(col("value")).alias("text"),
    )


def _check_headers(lines_df: DataFrame, folder: str) -> DataFrame:
    """Return each ``uri``'s export name, part number and export-level ``has_header`` flag."""
    splits_df = lines_df.groupBy("uri", "split_start").agg(
        min_by(col("text") == HEADER, "row_no").alias("opens_with_header")
    )
    export_window = Window.partitionBy("file_name").orderBy("uri", "split_start")
    numbered_df = _with_export_name(splits_df, folder).select(
        "uri",
        "split_start",
        "file_name",
        row_number().over(export_window).alias("part_no"),
        first("opens_with_header").over(export_window).alias("has_header"),
    )
    return numbered_df.filter(col("split_start") == 0).drop("split_start")


def validate_exports(
    spark: SparkSession, folder: str, entries: Sequence[str] | None = None
) -> DataFrame:
    """Parse all exports in ``folder``, or only ``entries``, and materialize one row per line.

    Each row has a ``verdict``. If an export does not start with the header, all of its lines are
    refused. Otherwise, empty and header lines are skipped, lines with twelve correctly quoted
    fields are accepted, and the rest are rejected.
    """
    paths = [folder] if entries is None else [f"{folder}/{entry}" for entry in entries]
    text = col("text")
    is_accepted = col("verdict") == ACCEPTED
    verdict = (
        when(~col("has_header"), REFUSED)
        .when(text.isin("", HEADER), SKIPPED)
        .when(text.rlike(_RECORD_PATTERN), ACCEPTED)
        .otherwise(REJECTED)
    )
    record = when(
        is_accepted, from_csv(text, RAW_TEXT_SCHEMA.simpleString(), CSV_DIALECT_OPTIONS)
    )
    with overriding(spark, _BALANCED_SCAN_CONF):
        lines_df = _read_lines(spark, paths)
        files_df = materialize(_check_headers(lines_df, folder))
        joined_df = join_lookup(lines_df, files_df, ["uri"], "row_no")
        validated_df = joined_df.withColumn("verdict", verdict).withColumn(
            "record", record
        )
        return materialize(
            validated_df.select(
                "file_name",
                *LINE_ORDER_COLUMNS,
                "verdict",
                when(~is_accepted, col("line_text")).alias("line_text"),
                *(null_if_missing(f"record.{name}").alias(name) for name in FIELDS),
            )
        )


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the twelve unquoted string fields of accepted lines, with missing values as null."""
    return validated_df.filter(col("verdict") == ACCEPTED).select(
        "file_name", *LINE_ORDER_COLUMNS, *FIELDS
    )


def get_quarantined_lines(validated_df: DataFrame) -> DataFrame:
    """Return the ``file_name``, ``line_text`` and ``reason`` of each refused or rejected line."""
    reason = (
        when(col("verdict") == REFUSED, "file does not start with the header")
        .when(
            _strip_bom_and_cr(col("line_text")).rlike(_VALID_QUOTING_PATTERN),
            "wrong number of fields",
        )
        .otherwise("broken quoting")
    )
    invalid_df = validated_df.filter(col("verdict").isin(REFUSED, REJECTED))
    return invalid_df.select("file_name", "line_text", reason.alias("reason"))


def manifest(validated_df: DataFrame) -> DataFrame:
    """Return each file's status (``loaded`` or ``refused``) and its line counts by outcome."""
    verdict = col("verdict")
    return validated_df.groupBy("file_name").agg(
        when(bool_or(verdict == REFUSED), REFUSED).otherwise("loaded").alias("status"),
        count("*").alias("total_lines"),
        count_if(verdict == SKIPPED).alias("skipped_lines"),
        count_if(verdict == ACCEPTED).alias("accepted_lines"),
        count_if(verdict.isin(REFUSED, REJECTED)).alias("rejected_lines"),
    )
