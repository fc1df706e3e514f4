"""Align summaries to a fixed list of labels, and attach table-level aggregates to rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
)

from tillwise.functions.formatting import format_currency
from tillwise.sources.tables import create_constant_table


def align_to_domain(summary: DataFrame, key: str, domain: Sequence) -> DataFrame:
    """Return one row per ``domain`` value, with its 1-based ``position``.

    Values missing from ``summary`` get null measures; keys outside ``domain`` are dropped.
    """
    labels = create_constant_table(
        summary.sparkSession,
        ((label, position) for position, label in enumerate(domain, start=1)),
        **{key: dict(summary.dtypes)[key], "position": "int"},
    )
    # The filtered summary has at most one row per label, so it is safe to broadcast.
    return labels.join(broadcast(summary.filter(col(key).isin(*domain))), key, "left")


def densify(
    summary: DataFrame, key: str, domain: Sequence, fill_value: float = 0
) -> DataFrame:
    """Like `align_to_domain`, but replace nulls in numeric columns with ``fill_value``."""
    return align_to_domain(summary, key, domain).fillna(fill_value)


def select_labels(summary: DataFrame, key: str, labels: Sequence) -> DataFrame:
    """Like `align_to_domain`, but a label with no row raises an error naming it on evaluation."""
    aligned = align_to_domain(summary.withColumn("_found", lit(True)), key, labels)
    missing_error = raise_error(
        concat(lit(f"no rows for {key} "), col(key).cast("string"))
    )
    # Run the check as a filter so column pruning cannot remove it, whatever the caller selects.
    return aligned.filter(coalesce("_found", missing_error)).drop("_found")


def attach_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``scalars_df``, using a scalar subquery, not a join."""
    scalars = scalars_df.select(struct("*")).scalar()
    return df.withColumn("_figures", scalars).select(*df.columns, "_figures.*")


def with_display_columns(
    df: DataFrame, formats: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add a currency label ``<name>_fmt`` for each ``name: (unit, decimals)`` in ``formats``."""
    return df.withColumns(
        {
            f"{name}_fmt": format_currency(name, *style)
            for name, style in formats.items()
        }
    )
