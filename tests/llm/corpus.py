"""Small test corpora. All texts are synthetic, and the edge cases are intentional."""

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from tillwise.sources.tables import create_constant_table

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Names that the operators and their helpers use for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row id digest leader links node name words votes found key draw tilt place total features "
    "label vote prediction probability graded host wrapper page payload sha1 axis_0 _range _salt "
    "_hot _pieces _carried dotted.name"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random pseudo-words. Different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "nu", "pe", "ra", "só", "tü", "ve", "zi"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def reference_split_words(text: str | None) -> list[str]:
    """Split a text into words using a simple reference implementation of the tokenizer."""
    tokens = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return [token.decode() for token in tokens]


def table(spark: SparkSession, rows, **column_types: str) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    return create_constant_table(spark, rows, **column_types).repartition(3)


def documents(spark: SparkSession, texts, sources="s") -> DataFrame:
    """Create one document per text, with IDs from 0 and ``sources`` assigned round-robin."""
    rows = (
        (doc_id, text, "en", sources[doc_id % len(sources)], len(text or ""))
        for doc_id, text in enumerate(texts)
    )
    return table(spark, rows, **DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in `CONFLICTING_COLUMN_NAMES`, with the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t", "en", "a", 3),
    (4, "?!", "en", "b", 2),
    (5, generate_text(5, 150_000), "en", "b", 1_000_000),
    (6, "x" * 50_000, "de", "b", 50_000),
    (7, generate_text(7, 60), "en", "a", 400),
    (7, generate_text(7, 60), "en", "a", 400),
    (7, generate_text(8, 60), "en", "a", 400),
    (None, generate_text(9, 60), None, None, None),
    (None, None, "en", "a", 0),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of `EDGE_CASE_ROWS` with the conflicting columns added."""
    return with_conflicting_columns(table(spark, EDGE_CASE_ROWS, **DOCUMENT_SCHEMA))


def assert_input_rows_preserved(result_rows: list) -> None:
    """Assert that each `create_edge_case_documents` row appears exactly once and unchanged."""
    n_input_columns = len(DOCUMENT_SCHEMA) + len(CONFLICTING_COLUMN_NAMES)
    assert_same_rows(
        [row[:n_input_columns] for row in result_rows],
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS],
    )


def run_query(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against all Parquet tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).fetchall()
