"""Array literals of any length, built as a single expression."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding a Spark call per element.

    The optimizer constant-folds it, so nothing is parsed per row. Pass structs as dicts.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
