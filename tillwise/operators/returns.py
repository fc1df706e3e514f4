"""Metrics comparing returns with sales. These read the raw table, as cleaning removes returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    last,
    min_by,
    month,
    struct,
    when,
    year,
)

from tillwise.functions.dates import days_between
from tillwise.functions.measures import percent, total
from tillwise.functions.parsing import parse_fields
from tillwise.operators.cleaning import (
    coerce_numeric,
    drop_missing,
    prefilter_returns,
    select_returns,
)
from tillwise.operators.ranking import dedup_keep_first
from tillwise.operators.skew import join_lookup
from tillwise.sources.scratch import materialize


def parse_dated_amounts(raw_df: DataFrame) -> DataFrame:
    """Parse date and revenue, drop rows where either is null or invalid, and add ``is_return``."""
    parsed_df = drop_missing(
        raw_df.withColumns(parse_fields("date", "revenue")), ["revenue", "date"]
    )
    return parsed_df.withColumn("is_return", col("revenue") < 0)


def return_rate_by_product(raw_df: DataFrame) -> DataFrame:
    """Compute the return rate, sold value and returned value per product name and category.

    Duplicates and rows with unparseable fields are included in the counts.
    """
    keys = ["product_name", "category"]
    revenue = col("revenue")
    row_count = count("*")
    return_count = count_if(revenue < 0)
    return (
        coerce_numeric(drop_missing(raw_df, keys))
        .groupBy(*keys)
        .agg(
            row_count.alias("row_count"),
            return_count.alias("return_rows"),
            percent(return_count, row_count).alias("return_rate_pct"),
            total(revenue, revenue >= 0).alias("sold_value"),
            total(-revenue, revenue < 0).alias("returned_value"),
        )
    )


def net_revenue_by_month(raw_df: DataFrame) -> DataFrame:
    """Compute sales minus returns per month and category, deduplicating each side by id."""
    is_return = col("is_return")
    return (
        dedup_keep_first(parse_dated_amounts(raw_df), ["transaction_id", "is_return"])
        .transform(drop_missing, ["category"])
        .groupBy(year("date").alias("year"), month("date").alias("month"), "category")
        .agg(
            count_if(~is_return).alias("sale_rows"),
            count_if(is_return).alias("return_rows"),
            total("revenue", ~is_return).alias("gross_revenue"),
            total(F.abs("revenue"), is_return).alias("returned_value"),
        )
        .withColumn("net_revenue", col("gross_revenue") - col("returned_value"))
    )


def match_returns_to_sales(raw_df: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of the product up to that date.

    To avoid joining returns to all earlier sales, each customer and product pair with a return is
    aggregated to one row per day, holding that day's first sale, and the latest sale is
    forward-filled. Even a hot key, such as the guest account's best seller, therefore has at most
    one row per calendar day.
    """
    join_keys = ["customer_id", "product_name"]
    required_cols = [*join_keys, "date", "row_seq", "revenue"]
    returns_df = materialize(
        select_returns(parse_dated_amounts(prefilter_returns(raw_df))).select(
            *required_cols
        )
    )

    sale_seq = when(~col("is_return"), col("row_seq"))
    daily_df = (
        parse_dated_amounts(raw_df)
        .transform(
            join_lookup,
            returns_df.select(*join_keys).distinct(),
            join_keys,
            "row_seq",
            "left_semi",
        )
        .groupBy(*join_keys, "date")
        .agg(
            F.min(sale_seq).alias("row_seq"),
            min_by("revenue", sale_seq).alias("revenue"),
        )
    )
    sale_struct = struct(
        *(col(name).alias(f"sale_{name}") for name in ("row_seq", "date", "revenue"))
    )
    running_window = (
        Window.partitionBy(*join_keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_sale = last(when(isnotnull("row_seq"), sale_struct), ignorenulls=True).over(
        running_window
    )
    latest_sales_df = materialize(
        daily_df.select(*join_keys, "date", latest_sale.alias("sale"))
    )

    return join_lookup(
        returns_df, latest_sales_df, [*join_keys, "date"], "row_seq"
    ).select(
        col("row_seq").alias("return_row_seq"),
        col("date").alias("return_date"),
        F.abs("revenue").alias("returned_value"),
        "sale.*",
        days_between("sale.sale_date", "date").alias("days_to_return"),
    )
