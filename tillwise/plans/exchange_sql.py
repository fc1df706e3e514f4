"""DuckDB reference queries for the tabular results of `tillwise.plans.exchange`."""

from tillwise.plans.shared_sql import FIELD_LIST, SALES, TYPED_FIELDS
from tillwise.schema import FIELDS, TRANSACTION_SCHEMA

EMPTY_TEXT_AS_NULL = ", ".join(
    f"nullif({field.name}, '') AS {field.name}"
    for field in TRANSACTION_SCHEMA
    if field.dataType.typeName() == "string"
)

CLEAN_ROWS_FROM_CSV = (
    f"SELECT * EXCLUDE (row_seq) REPLACE ({EMPTY_TEXT_AS_NULL}) FROM {SALES}"
)

RAW_ROWS_FROM_CSV = f"""
SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in FIELDS)} FROM raw_transactions"""

_JSON_FIELD_COLUMNS = ", ".join(
    f"json_extract_string(object, '$.{name}') AS {name}" for name in FIELDS
)

DELIVERIES = f"""(
    WITH parsed AS (
        SELECT *, CASE WHEN json_valid(payload) THEN payload END AS json FROM transaction_records),
    objects AS (SELECT *, CASE WHEN json_type(json) = 'OBJECT' THEN json END AS object FROM parsed),
    members AS (SELECT message_id, sent_at, object IS NOT NULL AS readable, {_JSON_FIELD_COLUMNS} FROM objects)
    SELECT * REPLACE ({TYPED_FIELDS}) FROM members)"""

DECODED_DELIVERIES = f"SELECT message_id, readable, {FIELD_LIST} FROM {DELIVERIES}"

INGESTED_RECORDS = (
    f"SELECT DISTINCT message_id, {FIELD_LIST} FROM {DELIVERIES} WHERE readable"
)
