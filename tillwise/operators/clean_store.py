"""An append-only clean table that ingests raw rows incrementally and logs each load's changes.

A new load can shift the outlier bounds, so outliers are stored too. It can also contain an earlier
sale for an existing id. Neither case rewrites stored rows: a load appends its own sales, each
referencing the row it replaces, along with the bounds that apply from then on.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, when
from pyspark.sql.types import StructType

from tillwise.operators import cleaning
from tillwise.operators.outliers import OutlierBounds, percentile_band
from tillwise.schema import RAW_TEXT_SCHEMA, SEQUENCED_CLEAN_SCHEMA, TRANSACTION_SCHEMA
from tillwise.session import run_concurrently
from tillwise.sources import folders
from tillwise.sources.numbered import NumberedFolders
from tillwise.sources.scratch import materialize, release_materialized
from tillwise.sources.tables import create_constant_table

_BOUNDS_COLUMN_TYPES = {
    "lower_bound": "double",
    "upper_bound": "double",
    "outliers": "bigint",
}
_IDENTITY_COLUMNS = ("row_seq", "transaction_id", "revenue")


def _columns(schema: StructType) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


# DDL schemas of the tables that each load appends to.
LOAD_TABLES = {
    "sales": f"{_columns(SEQUENCED_CLEAN_SCHEMA)}, replaces struct<row_seq: bigint, revenue: double>",
    "returns": f"row_seq bigint, {_columns(TRANSACTION_SCHEMA)}",
    "rejected": f"row_seq bigint, {_columns(RAW_TEXT_SCHEMA)}, reason string",
    "changes": "load_no int, row_seq bigint, transaction_id string, revenue double, change string",
    "bounds": ", ".join(map(" ".join, _BOUNDS_COLUMN_TYPES.items())),
}


class CleanStore:
    """Incremental loads under one folder. Loads commit atomically; only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._loads = NumberedFolders(spark, folder, "load")

    def read(self, table: str) -> DataFrame:
        """Read one of `LOAD_TABLES` across all committed loads."""
        return self._table(table, self._loads.numbers())

    def clean(self) -> DataFrame:
        """Return the current clean table, equivalent to cleaning all raw rows ingested so far."""
        return self._first_sales().filter(self._band().holds()).drop("replaces")

    def take(self, raw: DataFrame, load_no: int | None = None) -> DataFrame:
        """Ingest a load, by default under the next number, and return its clean table changes.

        A row is ``added`` if it is new, ``admitted`` if the bounds moved to include it,
        ``superseded`` if an earlier sale with its id arrived, or ``trimmed`` if the bounds now
        exclude it. Idempotent: replaying a load, under its own number or a new one, adds nothing.
        """
        committed = self._loads.numbers()
        load_no = load_no or max(committed, default=0) + 1
        if load_no not in committed and load_no < max(committed, default=0):
            raise ValueError(f"load {load_no} cannot follow load {max(committed)}")
        folder = self._loads.folder(load_no)
        folders.publish_if_absent(
            self._spark, folder, partial(self._build, raw, load_no)
        )
        return self._table("changes", [load_no])

    def _table(self, table: str, load_numbers: list[int]) -> DataFrame:
        return self._loads.load(
            load_numbers, StructType.fromDDL(LOAD_TABLES[table]), table
        )

    def _band(self) -> OutlierBounds:
        latest = self._table("bounds", self._loads.numbers()[-1:]).first()
        return OutlierBounds(*latest) if latest else OutlierBounds(None, None, 0)

    def _first_sales(self) -> DataFrame:
        sales = self.read("sales")
        return sales.join(_replaced(sales), "row_seq", "left_anti")

    def _build(self, raw: DataFrame, load_no: int, folder: str) -> None:
        routed = cleaning.RoutedRows(
            materialize(cleaning.route_rows(raw).rows, ["route"])
        )
        existing = self._first_sales().select(*_IDENTITY_COLUMNS)
        existing_ids = existing.selectExpr(
            "transaction_id AS held", "(row_seq, revenue) AS replaces"
        )
        joined = routed.sales.join(
            existing_ids, expr("transaction_id <=> held"), "left"
        ).drop("held")
        upserts = joined.filter("replaces IS NULL OR row_seq < replaces.row_seq")
        cleaning.add_features(upserts).write.parquet(f"{folder}/sales")
        incoming = self._spark.read.schema(LOAD_TABLES["sales"]).parquet(
            f"{folder}/sales"
        )

        # Cancel out each replaced sale with a weight of -1, so computing the bounds needs no join.
        all_sales = self.read("sales").union(incoming)
        amounts = all_sales.selectExpr("revenue", "1 AS weight")
        amounts = amounts.union(_replaced(all_sales).selectExpr("revenue", "-1"))
        old_bounds = self._band()
        new_bounds = percentile_band(amounts, weight="weight")
        changes = _changes(existing, incoming, old_bounds, new_bounds)
        bounds_rows = [(new_bounds.lower, new_bounds.upper, new_bounds.rows_outside)]
        tables = {
            "changes": changes.select(lit(load_no).alias("load_no"), "*"),
            "bounds": create_constant_table(
                self._spark, bounds_rows, **_BOUNDS_COLUMN_TYPES
            ),
            "returns": routed.returns.join(
                self.read("returns"), "row_seq", "left_anti"
            ),
            "rejected": routed.rejected.join(
                self.read("rejected"), "row_seq", "left_anti"
            ),
        }
        writes = (
            partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()
        )
        run_concurrently(self._spark, *writes)
        release_materialized(routed.rows)


def _replaced(sales: DataFrame) -> DataFrame:
    replacements = sales.filter(isnotnull("replaces.row_seq"))
    return replacements.select("replaces.row_seq", "transaction_id", "replaces.revenue")


def _changes(
    existing: DataFrame,
    incoming: DataFrame,
    old_bounds: OutlierBounds,
    new_bounds: OutlierBounds,
) -> DataFrame:
    was_inlier, is_inlier = (
        coalesce(bounds.holds(), lit(False)) for bounds in (old_bounds, new_bounds)
    )
    reclassified = existing.filter(was_inlier != is_inlier).join(
        _replaced(incoming), "row_seq", "left_anti"
    )

    def with_change_type(df: DataFrame, change_type: Column) -> DataFrame:
        return df.select(*_IDENTITY_COLUMNS, change_type.alias("change"))

    return (
        with_change_type(incoming.filter(is_inlier), lit("added"))
        .union(
            with_change_type(_replaced(incoming).filter(was_inlier), lit("superseded"))
        )
        .union(
            with_change_type(
                reclassified, when(is_inlier, "admitted").otherwise("trimmed")
            )
        )
    )
