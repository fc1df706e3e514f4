"""Transform raw string rows into the clean sales table.

The order of the steps matters: returns are split off before deduplication, so a return cannot
displace the sale whose id it reuses, and the outlier bounds are computed after deduplication.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    raise_error,
    stack,
    struct,
    when,
)

from tillwise.domains import UNKNOWN_CITY
from tillwise.functions import dates
from tillwise.functions.measures import sum_measures, total
from tillwise.functions.money import estimated_margin
from tillwise.functions.parsing import (
    FIELD_PARSERS,
    as_day,
    as_decimal,
    as_quantity,
    parse_fields,
)
from tillwise.operators.alignment import densify
from tillwise.operators.outliers import percentile_band, trim_outliers
from tillwise.operators.ranking import dedup_keep_first
from tillwise.schema import FIELDS, require_columns
from tillwise.sources.scratch import materialize

# A row is rejected if one of these is non-null but malformed. Other malformed values become null.
REQUIRED_FIELDS = ("date", "quantity")

# The possible outcomes for a raw row, in pipeline order.
ROW_OUTCOMES = (
    "rejected",
    "no_revenue",
    "return",
    "duplicate",
    "below_band",
    "above_band",
    "clean",
)

INPUT_ORDER = ("row_seq",)


def _convert_column(
    df: DataFrame, col: str, parser: Callable[[str], Column], strict: bool
) -> DataFrame:
    value = parser(col)
    if strict:
        parse_error = raise_error(concat(lit(f"unreadable {col}: "), col))
        value = coalesce(value, when(F.col(col).isNotNull(), parse_error))
    return df.withColumn(col, value)


def parse_date(df: DataFrame, col: str = "date", strict: bool = True) -> DataFrame:
    """Parse a string column as dates. Malformed values raise, or become null if not ``strict``."""
    return _convert_column(df, col, as_day, strict)


def cast_to_tinyint(
    df: DataFrame, col: str = "quantity", strict: bool = True
) -> DataFrame:
    """Cast a column to 8-bit integers. Invalid values raise, or become null if not ``strict``."""
    return _convert_column(df, col, as_quantity, strict)


def coerce_numeric(df: DataFrame, col: str = "revenue") -> DataFrame:
    """Parse a string column as finite doubles. Malformed values become null."""
    return _convert_column(df, col, as_decimal, strict=False)


def select_returns(transactions: DataFrame) -> DataFrame:
    """The rows with negative revenue."""
    return transactions.filter(F.col("revenue") < 0)


def prefilter_returns(raw: DataFrame) -> DataFrame:
    """Filter to raw rows whose revenue contains a minus sign. Cheap to apply before parsing."""
    return raw.filter(F.col("revenue").contains("-"))


def select_sales(transactions: DataFrame) -> DataFrame:
    """Filter to rows with non-negative revenue. Rows with null revenue are not sales."""
    return transactions.filter(F.col("revenue") >= 0)


def drop_missing(df: DataFrame, subset: Sequence[str] = ("revenue",)) -> DataFrame:
    """Drop rows with a null in any ``subset`` column. The predicate is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in subset))


def fill_missing(
    df: DataFrame, values: Mapping[str, object] | None = None
) -> DataFrame:
    """Fill nulls with a constant per column. By default, fill null cities with ``Unknown``."""
    return df.fillna(dict(values or {"city": UNKNOWN_CITY}))


def add_features(transactions: DataFrame) -> DataFrame:
    """Append the calendar and margin columns of the clean schema."""
    return transactions.withColumns(
        {
            "year": dates.year_of("date"),
            "month": dates.month_of("date"),
            "month_name": dates.month_abbrev("date"),
            "quarter": dates.quarter_of("date"),
            "day_of_week": dates.day_name("date"),
            "is_weekend": dates.is_weekend("date"),
            "margin_est": estimated_margin("revenue"),
        }
    )


def _is_unreadable(name: str) -> Column:
    return isnotnull(name) & FIELD_PARSERS[name](name).isNull()


def rejection_reason(parsed: Mapping[str, Column] | None = None) -> Column:
    """Why a raw row is rejected, such as ``unreadable date``; null if it is not."""
    parsed = parsed or parse_fields(*REQUIRED_FIELDS)
    failed = {name: isnotnull(name) & parsed[name].isNull() for name in REQUIRED_FIELDS}
    return coalesce(*(when(failed[name], f"unreadable {name}") for name in failed))


def type_fields(raw: DataFrame, **extra_cols: Column) -> DataFrame:
    """Parse the fields, with null for malformed values, and add ``extra_cols``.

    ``extra_cols`` are evaluated against the raw strings, not the parsed values.
    """
    require_columns(raw, FIELDS, "the raw table")
    return raw.withColumns(parse_fields() | extra_cols)


def _parse_with_rejection_reason(raw: DataFrame, **extra_cols: Column) -> DataFrame:
    """Apply `type_fields` and add the `rejection_reason`, for callers that filter on either.

    Spark would re-parse a string for every predicate it pushes down. Producing the three filter
    columns with a generator prevents that; the other two are still parsed only if they are used.
    """
    require_columns(raw, FIELDS, "the raw table")
    temp_names = {name: f"_parsed_{name}" for name in (*REQUIRED_FIELDS, "revenue")}
    generator = stack(lit(1), *parse_fields(*temp_names).values()).alias(
        *temp_names.values()
    )
    parsed = {name: F.col(temp_name) for name, temp_name in temp_names.items()}
    derived = {"reason": rejection_reason(parsed), **parsed, **extra_cols}
    return type_fields(raw.select("*", generator), **derived).drop(*temp_names.values())


def diagnose_fields(raw: DataFrame) -> DataFrame:
    """Parse the fields, list the malformed ones in ``bad_fields``, and flag ``rejected`` rows."""
    bad_fields = (when(_is_unreadable(name), name) for name in FIELD_PARSERS)
    return type_fields(
        raw,
        bad_fields=concat_ws(",", *bad_fields),
        rejected=rejection_reason().isNotNull(),
    )


@dataclass(frozen=True)
class RoutedRows:
    """The output of `route_rows`. Materialize or cache ``rows`` before reading several routes."""

    rows: DataFrame

    def _part(self, route: str) -> DataFrame:
        return self.rows.filter(F.col("route") == route).drop("route")

    @property
    def sales(self) -> DataFrame:
        """The first sale per transaction id, parsed and with null cities filled."""
        return fill_missing(self._part("sale").drop("reason", "as_received"))

    @property
    def returns(self) -> DataFrame:
        """All returns, parsed but otherwise unmodified."""
        return self._part("return").drop("reason", "as_received")

    @property
    def rejected(self) -> DataFrame:
        """All rejected rows as their original strings, with the rejection ``reason``."""
        raw_cols = {name: F.col(f"as_received.{name}") for name in FIELD_PARSERS}
        return self._part("rejected").withColumns(raw_cols).drop("as_received")


def _pre_dedup_outcome() -> Column:
    """Return the outcome of a row excluded before deduplication, or null for a sale.

    Expects parsed fields and a ``reason`` column.
    """
    return (
        when(isnotnull("reason"), "rejected")
        .when(isnull("revenue"), "no_revenue")
        .when(F.col("revenue") < 0, "return")
    )


def route_rows(raw: DataFrame, order_by: Sequence[str] = INPUT_ORDER) -> RoutedRows:
    """Split raw rows into deduplicated sales, returns and rejects with one scan and one shuffle.

    ``order_by`` defines the input order and must uniquely identify a row.
    """
    typed = _parse_with_rejection_reason(raw, as_received=struct(*FIELD_PARSERS))
    routed = typed.filter(isnotnull("reason") | isnotnull("revenue")).select(
        *order_by,
        *FIELDS,
        "reason",
        when(isnotnull("reason"), F.col("as_received")).alias("as_received"),
        _pre_dedup_outcome().otherwise("sale").alias("route"),
    )
    # Only sales are deduplicated by id. Every other row gets a unique key so that it is kept.
    non_sale_key = when(F.col("route") != "sale", struct(*order_by))
    return RoutedRows(
        dedup_keep_first(routed, ["route", "transaction_id", non_sale_key], order_by)
    )


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Parse raw rows and drop the rejected ones."""
    return _parse_with_rejection_reason(raw).filter(isnull("reason")).drop("reason")


def first_sales(
    raw: DataFrame, order_by: Sequence[str] = INPUT_ORDER, **pre_dedup_cols: Column
) -> DataFrame:
    """Return the first valid sale per transaction id, parsed and with null cities filled.

    ``pre_dedup_cols`` are added before the shuffle, so their inputs need not be shuffled.
    """
    return (
        raw.transform(accepted_rows)
        .transform(select_sales)
        .transform(fill_missing)
        .withColumns(pre_dedup_cols)
        .transform(dedup_keep_first, order_by=order_by)
    )


def clean_transactions(
    raw: DataFrame,
    order_by: Sequence[str] = INPUT_ORDER,
    fields: Sequence[str] = FIELDS,
    **pre_dedup_cols: Column,
) -> DataFrame:
    """Build the clean table: deduplicated sales within the outlier bounds, with derived columns.

    Pass only the ``fields`` you need to reduce the shuffle size. Date and revenue are always kept,
    as are ``pre_dedup_cols`` (see `first_sales`).
    """
    selected_fields = [name for name in FIELDS if name in (*fields, "date", "revenue")]
    return (
        first_sales(raw, order_by, **pre_dedup_cols)
        .select(*order_by, *selected_fields, *pre_dedup_cols)
        .transform(materialize)
        .transform(trim_outliers)
        .transform(add_features)
    )


def reconcile(raw: DataFrame) -> DataFrame:
    """Return the raw row count and total revenue for each of `ROW_OUTCOMES`."""
    revenue, outcome = F.col("revenue"), F.col("fate")
    groups = (
        type_fields(raw, reason=rejection_reason())
        .withColumn("fate", _pre_dedup_outcome())
        .groupBy("fate", when(outcome.isNull(), F.col("transaction_id")))
        .agg(
            F.count("*").alias("row_count"),
            total(revenue).alias("revenue"),
            min_by(revenue, "row_seq").alias("first"),
        )
    )
    # Ids with the same first amount have the same outcome, so they can be aggregated together
    # before the outlier bounds are known.
    amounts = materialize(
        groups.groupBy(
            "fate", when(outcome.isNull(), F.col("first")).alias("first")
        ).agg(
            F.count("*").alias("ids"),
            total(revenue - F.col("first")).alias("repeated_revenue"),
            *sum_measures("row_count", "revenue"),
        )
    )
    bounds = percentile_band(amounts, "first", weight="ids")

    first_amount = F.col("first")
    id_count = F.col("ids")
    row_count = F.col("row_count")
    outlier_outcome = when(first_amount < bounds.lower, "below_band").when(
        first_amount > bounds.upper, "above_band"
    )

    def make_entry(name: Column, count: Column, amount: Column) -> Column:
        return struct(
            name.alias("fate"), count.alias("row_count"), amount.alias("revenue")
        )

    sale_entries = array(
        make_entry(
            outlier_outcome.otherwise("clean"), id_count, first_amount * id_count
        ),
        make_entry(lit("duplicate"), row_count - id_count, F.col("repeated_revenue")),
    )
    entries = when(outcome.isNull(), sale_entries).otherwise(
        array(make_entry(outcome, row_count, revenue))
    )
    by_outcome = amounts.select(inline(entries)).groupBy("fate")
    totals = by_outcome.agg(*sum_measures("row_count", "revenue"))
    return densify(totals, "fate", ROW_OUTCOMES).drop("position")
