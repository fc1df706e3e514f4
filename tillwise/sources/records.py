"""Serialize rows to JSON records and parse JSON records into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_json,
    get,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillwise.functions.parsing import parse_fields
from tillwise.schema import FIELDS, RAW_TEXT_SCHEMA
from tillwise.sources import folders

_ENVELOPE_SCHEMA = f"items array<{RAW_TEXT_SCHEMA.simpleString()}>, malformed string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def to_json_column(*column_names: str) -> Column:
    """Serialize the given columns as a single-line JSON object, including null fields."""
    return to_json(struct(*column_names), _KEEP_NULLS_OPTIONS)


def to_json_records(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each full row to a JSON ``record`` column, retaining the ``keep`` columns too."""
    return df.select(*keep, to_json_column("*").alias("record"))


def write_records(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines, replacing any existing output, and return the written rows."""
    with folders.publishing(df.sparkSession, path, replace=True) as staging_path:
        to_json_records(df).write.text(staging_path)
    return df.sparkSession.read.schema(df.schema).json(path)


def parse_json_records(
    messages_df: DataFrame, payload_col: str = "payload"
) -> DataFrame:
    """Parse the JSON in ``payload_col``, adding the twelve typed fields and a ``readable`` flag.

    A payload is readable if it is exactly one well-formed JSON object; otherwise all its fields
    are null. In a readable payload, a missing key or unparseable value nulls only that field.
    """
    # Spark's parser stops after the first JSON value and ignores trailing content. To detect it,
    # wrap the payload in an array between two sentinel objects containing its checksum. The
    # sentinels are parsed as the first and third elements only if it is a single, complete value.
    checksum = xxhash64(payload_col).cast("string")
    sentinel = concat(lit(f'{{"{FIELDS[0]}":"'), checksum, lit('"}'))
    envelope = concat(
        lit('{"items":['), concat_ws(",", sentinel, payload_col, sentinel), lit("]}")
    )
    leading, record, trailing = (get("_envelope.items", index) for index in range(3))
    sentinels_match = leading[FIELDS[0]].eqNullSafe(checksum) & trailing[
        FIELDS[0]
    ].eqNullSafe(checksum)
    is_readable = sentinels_match & record.isNotNull() & isnull("_envelope.malformed")
    return (
        messages_df.withColumn(
            "_envelope", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumns({"readable": is_readable, "_record": when(is_readable, record)})
        .select(*messages_df.columns, "readable", "_record.*")
        .withColumns(parse_fields())
    )
