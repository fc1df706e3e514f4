"""Back-office amendments and cancellations, which may arrive repeatedly and out of order."""

import datetime as dt

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc_nulls_last,
    expr,
    isnotnull,
    isnull,
    lit,
    month,
    unix_micros,
    when,
    year,
    zeroifnull,
)

from tillwise.functions.measures import order_and_revenue_aggs, total
from tillwise.operators.cleaning import drop_missing, fill_missing
from tillwise.operators.ranking import dedup_keep_first
from tillwise.operators.running import with_running_columns
from tillwise.operators.skew import join_lookup
from tillwise.schema import FIELDS
from tillwise.sources.scratch import materialize

AMEND, VOID = "amend", "void"
MONTH_KEYS = ("year", "month", "category")


def latest_first() -> list[Column]:
    """Return the sort order that puts the latest correction first and uncorrected rows last."""
    return [desc_nulls_last("corrected_at"), desc_nulls_last("correction_id")]


def _invalid_reason() -> Column:
    kind = col("change_kind")
    return (
        when(isnull("transaction_id"), "no transaction id")
        .when(kind.isNull() | ~kind.isin(AMEND, VOID), "unknown kind of change")
        .when((kind == AMEND) & isnull("revenue"), "amendment without revenue")
        .when((kind == AMEND) & (col("revenue") < 0), "amendment with negative revenue")
    )


def select_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the distinct corrections that fail validation, with a ``reason`` column."""
    return (
        corrections.withColumn("reason", _invalid_reason())
        .filter(isnotnull("reason"))
        .distinct()
    )


def select_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that pass validation, including duplicate deliveries."""
    return corrections.filter(_invalid_reason().isNull())


def select_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each transaction, with missing cities filled in."""
    return fill_missing(
        dedup_keep_first(
            select_valid_corrections(corrections), ["transaction_id"], latest_first()
        )
    )


def drop_voided(df: DataFrame) -> DataFrame:
    """Filter out cancellation records."""
    return df.filter(~col("change_kind").eqNullSafe(VOID))


def find_conflicts(posted: DataFrame, resent: DataFrame) -> DataFrame:
    """Return the ids whose rows differ, with the differing fields and the revenue difference.

    Both inputs must have one row per id.
    """
    key, *value_fields = FIELDS
    diff_exprs = (
        expr(f"if(posted.{name} <=> resent.{name}, NULL, '{name}')")
        for name in value_fields
    )
    return (
        posted.alias("posted")
        .join(resent.alias("resent"), key)
        .select(
            key,
            "resent.row_seq",
            concat_ws(",", *diff_exprs).alias("differing_fields"),
            (col("resent.revenue") - col("posted.revenue")).alias("revenue_difference"),
        )
        .filter(col("differing_fields") != "")
    )


def _group_by_month(transactions: DataFrame) -> GroupedData:
    dated = drop_missing(transactions, ["date", "category"])
    return dated.groupBy(
        year("date").alias("year"), month("date").alias("month"), "category"
    )


def monthly_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and ``revenue`` by year, month and category."""
    return _group_by_month(transactions).agg(*order_and_revenue_aggs())


def restate_monthly_totals(
    totals: DataFrame, posted: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the `monthly_totals` of ``posted`` before and after applying the corrections.

    Each month and category affected by a correction is recomputed from its corrected rows, because
    subtracting from a stored double can lose precision. Unaffected groups keep their totals.
    """
    corrected_ids = (
        select_valid_corrections(corrections)
        .select("transaction_id", lit(True).alias("touched"))
        .distinct()
    )
    old_rows = posted.join(corrected_ids, "transaction_id", "left").withColumn(
        "stays", isnull("touched")
    )
    new_rows = drop_voided(select_latest_corrections(corrections)).selectExpr(
        "*", "true AS touched", "true AS stays"
    )
    is_current = col("stays")
    columns = ("date", "category", "revenue", "touched", "stays")
    recomputed = _group_by_month(
        old_rows.select(*columns).union(new_rows.select(*columns))
    ).agg(
        bool_or("touched").alias("touched"),
        count_if(is_current).alias("new_orders"),
        total("revenue", is_current).alias("new_revenue"),
    )
    return totals.join(recomputed.filter("touched"), list(MONTH_KEYS), "full").select(
        *MONTH_KEYS,
        zeroifnull("orders").alias("orders_before"),
        coalesce("new_orders", "orders").alias("orders_after"),
        zeroifnull("revenue").alias("revenue_before"),
        coalesce("new_revenue", "revenue").alias("revenue_after"),
    )


def history(posted: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each sale, with ``version_no`` and a validity interval.

    The posted row and each valid amendment open a version, which the id's next amendment or
    cancellation closes. Only corrections are sorted, and skewed ids are split across tasks.
    """
    key = "transaction_id"
    is_amendment = col("change_kind") == AMEND
    events = materialize(select_valid_corrections(corrections).distinct())
    first_changes = events.groupBy(key).agg(F.min("corrected_at").alias("first_change"))
    posted_ids = posted.select(key, lit(1).alias("posted_versions"))
    corrected_ids = materialize(first_changes.join(posted_ids, key, "left"))

    amendments_desc = with_running_columns(
        events,
        [key],
        [-unix_micros("corrected_at"), bitwise_not("correction_id")],
        sums={"from_last": is_amendment.cast("int")},
        totals={"amendments": is_amendment.cast("int")},
        previous={"valid_to": "corrected_at"},
    ).filter(is_amendment)
    amended_versions = join_lookup(
        amendments_desc, corrected_ids, [key], "correction_id"
    ).selectExpr(
        *FIELDS,
        "zeroifnull(posted_versions) + amendments - from_last + 1 AS version_no",
        "correction_id",
        "corrected_at AS valid_from",
        "valid_to",
    )
    original_versions = join_lookup(posted, corrected_ids, [key], "row_seq").selectExpr(
        *FIELDS, "1L AS version_no", "first_change AS valid_to"
    )
    return fill_missing(
        amended_versions.unionByName(original_versions, allowMissingColumns=True)
    )


def select_versions_as_of(versions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return the `history` rows that were valid at ``as_of``. Naive datetimes are read as UTC."""
    as_of_ts = lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.UTC))
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    return versions.filter(
        has_started & (isnull("valid_to") | (col("valid_to") > as_of_ts))
    )
