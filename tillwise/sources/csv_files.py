"""CSV import and export: a lossless writer and typed readers for well-formed files.

For files that may contain malformed lines or nonstandard headers, see `tillwise.sources.exports`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import BooleanType, DateType, DoubleType, StructField, StructType

from tillwise.functions.dates import iso_date
from tillwise.functions.formatting import format_plain_decimal
from tillwise.schema import CLEAN_SCHEMA, FIELDS, RAW_TEXT_SCHEMA
from tillwise.sources import folders

# Case-sensitive tokens that represent a missing value in a raw export.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
CSV_DIALECT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Keep files small: a multiline CSV file is not splittable, so a single task reads all of it.
ROWS_PER_FILE = 1_000_000


def null_if_missing(col_name: str) -> Column:
    """Replace values in `MISSING_TOKENS` with null, leaving other values unchanged."""
    return expr(f"CASE WHEN {col_name} NOT IN {MISSING_TOKENS} THEN {col_name} END")


def decode_file_uri(uri: Column) -> Column:
    """Decode a percent-encoded path from Spark's file metadata to match the path on disk."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)


def file_position() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position within the file.

    The order is independent of how files are split across tasks. Select it directly on the scan.
    """
    return struct(
        decode_file_uri(col("_metadata.file_path")).alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    )


def _cast_to_string(field: StructField) -> Column:
    value = col(field.name)
    match field.dataType:
        case DoubleType():
            value = format_plain_decimal(value)
        case DateType():
            value = iso_date(value)
        case BooleanType():
            value = when(value, "True").when(~value, "False")
    return value.alias(field.name)


def sink_csv(df: DataFrame, path: str) -> None:
    """Write a folder of UTF-8 CSV files with headers, overwriting any existing output.

    Dates are written as ``yyyy-MM-dd``, booleans as ``True`` or ``False``, and numbers without
    scientific notation. Both nulls and empty strings become empty fields.
    """
    writer = df.select(*map(_cast_to_string, df.schema)).write.options(
        **CSV_DIALECT_OPTIONS,
        header=True,
        lineSep="\n",
        emptyValue="",
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    with folders.publishing(df.sparkSession, path, replace=True) as staging_dir:
        writer.csv(staging_dir)


def scan_csv(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed value."""
    strict_options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": True,
    }
    return (
        spark.read.schema(schema)
        .options(**{**CSV_DIALECT_OPTIONS, **strict_options, **options})
        .csv(path)
    )


def scan_clean_csv(
    spark: SparkSession, path: str, line_breaks: bool = True, file_order: bool = False
) -> DataFrame:
    """Read CSV files with the typed, 19-column clean schema.

    Set ``file_order`` to add a ``row_seq`` sort key that preserves file order. Disable
    ``line_breaks`` if there are no multiline values, so large files can be split across tasks.
    """
    df = scan_csv(spark, path, CLEAN_SCHEMA, multiLine=line_breaks)
    return df.select(file_position().alias("row_seq"), "*") if file_order else df


def scan_raw_csv(
    spark: SparkSession, path: str, line_breaks: bool = False
) -> DataFrame:
    """Read the twelve raw fields as strings, converting missing-value tokens to null.

    Adds a ``row_seq`` sort key that preserves file order. Large files are split across tasks
    unless ``line_breaks`` is set to allow multiline quoted values.
    """
    df = scan_csv(spark, path, RAW_TEXT_SCHEMA, multiLine=line_breaks)
    normalized_cols = (null_if_missing(name).alias(name) for name in FIELDS)
    return df.select(file_position().alias("row_seq"), *normalized_cols)
