"""Schemas for the transaction tables and helpers to validate DataFrames against them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def _build_schema(*parts: StructType, **columns: DataType) -> StructType:
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TRANSACTION_SCHEMA = _build_schema(
    transaction_id=StringType(),
    date=DateType(),
    customer_id=StringType(),
    product_name=StringType(),
    category=StringType(),
    quantity=ByteType(),
    base_price=LongType(),
    discount_pct=DoubleType(),
    revenue=DoubleType(),
    city=StringType(),
    customer_segment=StringType(),
    channel=StringType(),
)
FIELDS = tuple(TRANSACTION_SCHEMA.names)
RAW_TEXT_SCHEMA = _build_schema(**dict.fromkeys(FIELDS, StringType()))

CLEAN_SCHEMA = _build_schema(
    TRANSACTION_SCHEMA,
    year=IntegerType(),
    month=IntegerType(),
    month_name=StringType(),
    quarter=IntegerType(),
    day_of_week=StringType(),
    is_weekend=BooleanType(),
    margin_est=DoubleType(),
)

_ROW_SEQ_SCHEMA = _build_schema(row_seq=LongType())
SEQUENCED_CLEAN_SCHEMA = _build_schema(_ROW_SEQ_SCHEMA, CLEAN_SCHEMA)

TABLE_SCHEMAS = {
    "raw_transactions": _build_schema(
        _ROW_SEQ_SCHEMA, RAW_TEXT_SCHEMA, received_at=TimestampType()
    ),
    "posted_transactions": _build_schema(TRANSACTION_SCHEMA, _ROW_SEQ_SCHEMA),
    "export_lines": _build_schema(
        line_seq=LongType(), file_name=StringType(), line_text=StringType()
    ),
    "transaction_records": _build_schema(
        message_id=LongType(), sent_at=TimestampType(), payload=StringType()
    ),
    "transaction_corrections": _build_schema(
        _build_schema(
            correction_id=LongType(),
            corrected_at=TimestampType(),
            change_kind=StringType(),
        ),
        TRANSACTION_SCHEMA,
    ),
    "order_requests": _build_schema(
        order_no=LongType(),
        day_offset=IntegerType(),
        customer_no=LongType(),
        category=StringType(),
        slot=IntegerType(),
        quantity=ByteType(),
        discount_pct=DoubleType(),
    ),
    "dashboard_requests": _build_schema(
        request_id=LongType(),
        requested_at=TimestampType(),
        category=StringType(),
        channel=StringType(),
        quarter=StringType(),
    ),
    "product_catalog": _build_schema(
        category=StringType(),
        products=ArrayType(
            _build_schema(product_name=StringType(), base_price=LongType())
        ),
    ),
}


def require_columns(
    df: DataFrame, columns: Iterable[str], table_label: str = "the table"
) -> None:
    """Raise `SchemaError` listing any of ``columns`` that are missing from ``df``."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"{table_label} lacks the columns: {', '.join(missing_columns)}"
        )


def require_types(
    df: DataFrame, schema: StructType, table_label: str = "the table"
) -> None:
    """Raise `SchemaError` unless ``df`` has every column in ``schema`` with the expected type."""
    require_columns(df, schema.names, table_label)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"in {table_label}, {'; '.join(mismatches)}")
