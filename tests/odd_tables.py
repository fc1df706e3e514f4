"""Small edge-case tables with nulls, ties, hot keys, duplicates and malformed text.

All data is synthetic, and the corruption is intentional.
"""

import csv
import datetime as dt
import io
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.schema import FIELDS, TABLE_SCHEMAS

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "NA",
    "null",
    "a,b",
    '"',
    '""',
    'say "hi"',
    '","',
    "back\\slash",
    "end\\",
    '\\"',
    "two\nlines",
    "cr\rhere",
    "crlf\r\nhere",
    "\n",
    "#hash",
    "tab\t",
    "Décor",
    "小型",
    "🧸",
    "～",
    "\N{BYTE ORDER MARK}mark",
    "nul\x00",
    "'single'",
]

CATEGORIES = (
    ["Gadgets"] * 6
    + ["Apparel"] * 4
    + ["Apparel ", "gadgets", "All", "", "🧸", "～", None]
)
CHANNELS = (
    ["Newsletter"] * 3
    + ["Web Shop", "Promo Feed", "Online Mall"] * 2
    + ["All", "", None]
)
SEGMENTS = ["New", "Occasional", "Regular", "Loyal"] * 3 + [
    "loyal",
    " New",
    "Jan",
    None,
]
PRODUCTS = ["Lamp"] * 15 + ["Soap"] * 5 + EDGE_CASE_STRINGS + [None] * 2

EDGE_CASE_VALUES = {
    "date": [
        " 2023-10-01 ",
        "2023-02-30",
        "2023-05",
        "0000-00-00",
        "0000-01-01",
        "2023-1-5",
        "",
        "2023-01-01T00",
        "01/02/2023",
        "2023-01-01\n",
        "\t2023-01-01",
        "２０２３-01-01",
        "2024-02-29",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ],
    "quantity": [
        "+2",
        " 3 ",
        "-128",
        "127",
        "128",
        "007",
        "1.5",
        "1.0",
        "two",
        "",
        "1e1",
        "٣",
    ],
    "base_price": [str(2**63 - 1), str(2**63), "-5", "1,000", "5.0", "on request"],
    "discount_pct": ["10%", "0,1", ".5", "1.", "5e-2", "NaN", "."],
    "revenue": [
        "-0.0",
        "0",
        " 5000 ",
        "1.5E+04",
        "-2e3",
        "+7000",
        "1e999",
        "-1e999",
        "1e-999",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "0x10",
        "1_000",
        "1,000",
        "Rp 9000",
        "-",
        "",
        "1e",
        "2500.5",
    ],
}


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write every declared table to ``directory``. Omitted tables are empty, omitted values null."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def write_table_chunks(directory: Path, chunk_ids: range, **tables: list[dict]) -> str:
    """Add one Parquet file per chunk ID to each table, holding a quarter of that table's rows."""
    for name, rows in tables.items():
        (directory / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for chunk_id in chunk_ids:
            table = pa.Table.from_pylist(
                rows[chunk_id::4], to_arrow_schema(TABLE_SCHEMAS[name])
            )
            pq.write_table(table, directory / f"{name}.parquet" / f"{chunk_id}.parquet")
    return str(directory)


def generate_edge_case_tables(seed: int = 7, size: int = 600) -> dict[str, list[dict]]:
    """Generate shuffled rows for every declared table."""
    rng = random.Random(seed)
    tables = {
        "raw_transactions": [
            _random_raw_transaction(rng, size)
            | {"row_seq": 3 * n, "received_at": _random_timestamp(rng)}
            for n in range(size)
        ],
        "posted_transactions": [
            _random_posted_transaction(rng, n) for n in range(size)
        ],
        "export_lines": _random_export_lines(rng, size),
        "transaction_records": _add_duplicates(
            rng, [_random_message(rng, n) for n in range(size // 2)]
        ),
        "transaction_corrections": _add_duplicates(
            rng, [_random_correction(rng, n, size) for n in range(size // 2)]
        ),
        "order_requests": [_order(rng, n) for n in range(size)],
        "dashboard_requests": [_random_request(rng, n) for n in range(size)],
        "product_catalog": _build_catalog(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: random.Random) -> dt.datetime:
    midnight = dt.datetime(2023, 10, rng.randint(1, 5), tzinfo=dt.UTC)
    return midnight + dt.timedelta(
        microseconds=rng.choice([-1, 0, 1, 12 * 3600 * 10**6])
    )


def _random_typed_fields(rng: random.Random) -> dict:
    day = dt.date(2022, 11, 1) + dt.timedelta(days=rng.randrange(600))
    return {
        "date": rng.choice([day] * 8 + [dt.date(2023, 10, 1)] * 3 + [None]),
        "customer_id": rng.choice(
            ["CUST00000"] * 4 + [f"C{rng.randrange(60)}"] * 7 + ["", None]
        ),
        "product_name": rng.choice(PRODUCTS),
        "category": rng.choice(CATEGORIES),
        "quantity": rng.choice([1, 1, 1, 2, 3, 0, -1, 127, None]),
        "base_price": rng.choice([2500, 10_000, 10_000, 1_350_000, 0, None]),
        "discount_pct": rng.choice(
            [0.0, 0.0, -0.0, 0.05, 0.1, 0.2, 0.125, 0.005, 1.0, None]
        ),
        "revenue": rng.choice(
            [0.0, 2500.0, 2500.0, 3500.5, -4000.0] + [rng.randrange(900) * 5e3] * 7
        ),
        "city": rng.choice(["North"] * 30 + EDGE_CASE_STRINGS + [None] * 5),
        "customer_segment": rng.choice(SEGMENTS),
        "channel": rng.choice(CHANNELS),
    }


def _random_posted_transaction(rng: random.Random, index: int) -> dict:
    row = _random_typed_fields(rng) | {
        "transaction_id": f"T{index}",
        "row_seq": index // 4,
    }
    return row if row["city"] is not None else row | {"city": "Unknown"}


def _random_raw_transaction(rng: random.Random, size: int) -> dict:
    row = {
        name: None if value is None else str(value)
        for name, value in _random_typed_fields(rng).items()
    }
    for name, values in EDGE_CASE_VALUES.items():
        if rng.random() < 0.15:
            row[name] = rng.choice(values)
    ids = (
        [f"T{rng.randrange(2 * size)}"] * 16
        + ["TXN00000"] * 3
        + ["t1", "T1 ", "", None]
    )
    return {"transaction_id": rng.choice(ids)} | row


def _random_export_lines(rng: random.Random, size: int) -> list[dict]:
    header = ",".join(FIELDS)

    def random_line() -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
        values = (
            (v or "").replace("\n", " ").replace("\r", " ")
            for v in _random_raw_transaction(rng, size).values()
        )
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        valid = buffer.getvalue()
        malformed = [
            "",
            "\r",
            " ",
            header,
            valid[:30],
            valid + ",x",
            valid + '"',
            ' "x"' + valid,
        ]
        edge_cases = [
            valid + "\r",
            "\N{BYTE ORDER MARK}" + valid,
            "#" + valid,
            "," * 11,
        ]
        return rng.choice([valid] * 30 + edge_cases + malformed)

    first_line_by_file = {
        "b.csv": header,
        "B two [1].csv": "\N{BYTE ORDER MARK}" + header + "\r",
        "50%+a=b.csv": header,
        "Décor 小型.csv": header,
        "foreign.csv": ",".join(reversed(FIELDS)),
        "blank first.csv": "",
    }
    lines = [*first_line_by_file.items(), ("only header.csv", header)]
    lines += [
        (rng.choice([*first_line_by_file, "b.csv", "b.csv"]), random_line())
        for _ in range(size)
    ]
    return [
        {"line_seq": 2 * n, "file_name": name, "line_text": text}
        for n, (name, text) in enumerate(lines)
    ]


def _random_message(rng: random.Random, index: int) -> dict:
    record = (
        _random_raw_transaction(rng, 50)
        if rng.random() < 0.5
        else _random_typed_fields(rng)
    )
    fields = [*record.items(), ("Revenue", 1), ("extra", {"revenue": [2]})]
    fields = dict(rng.sample(fields, len(fields) - rng.randrange(3)))
    valid = json.dumps(fields, default=str, ensure_ascii=rng.random() < 0.5)
    malformed = [
        None,
        "",
        "null",
        "5",
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid + "x",
        valid * 2,
        "{'a':1}",
    ]
    payload = rng.choice([valid] * 30 + ["{}", f" {valid}\n"] + malformed)
    return {"message_id": index, "sent_at": _random_timestamp(rng), "payload": payload}


def _random_correction(rng: random.Random, index: int, size: int) -> dict:
    ids = [f"T{rng.randrange(size - 40, size + 20)}"] * 8 + ["T0"] * 3 + [None]
    return _random_typed_fields(rng) | {
        "correction_id": index,
        "corrected_at": _random_timestamp(rng),
        "change_kind": rng.choice(["amend"] * 6 + ["void"] * 3 + ["AMEND", None]),
        "transaction_id": rng.choice(ids),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 3) + rows[:1] * 40


def _order(rng: random.Random, index: int) -> dict:
    return _random_typed_fields(rng) | {
        "order_no": index * 401,
        "day_offset": rng.choice([rng.randint(-400, 400)] * 6 + [0, 340, None]),
        "customer_no": rng.choice([0, 7, 99_999, 123_456, None]),
        "slot": rng.choice([0, 0, 1, 2, 3, 4, 5, -1, None]),
    }


def _random_request(rng: random.Random, index: int) -> dict:
    return {
        "request_id": index,
        "requested_at": _random_timestamp(rng),
        "category": rng.choice(["All"] * 12 + CATEGORIES + ["Nothing"]),
        "channel": rng.choice(["All"] * 12 + CHANNELS + ["all"]),
        "quarter": rng.choice(
            ["All"] * 5 + ["1", "2", "3", "4", "5", "Q4", "04", " 4", "", None]
        ),
    }


def _build_catalog() -> list[dict]:
    def make_product(name: str | None, price: int | None) -> dict:
        return {"product_name": name, "base_price": price}

    duplicate_lamps = [make_product("Lamp", 1_350_000), make_product("Lamp", 2500)]
    gadgets = [
        *duplicate_lamps,
        None,
        make_product(None, 5),
        make_product("Soap", None),
    ]
    return [
        {"category": "Gadgets", "products": gadgets},
        {
            "category": "Apparel",
            "products": [make_product("Soap", 10_000), make_product("Lamp", 2500)],
        },
        {"category": "gadgets", "products": []},
        {"category": "All", "products": None},
    ]
