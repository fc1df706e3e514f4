"""Product catalog lookups, order pricing and price audits."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    min_by,
    month,
    posexplode,
    size,
    when,
    year,
)

from tillwise.domains import REPORT_YEAR
from tillwise.functions.dates import offset_date
from tillwise.functions.formatting import format_id
from tillwise.functions.measures import total
from tillwise.functions.money import (
    BILLING_INCREMENT,
    expected_revenue,
    net_revenue,
    seasonal_factor,
)
from tillwise.functions.parsing import parse_fields
from tillwise.operators.skew import join_lookup

FIRST_ORDER_DAY = dt.date(REPORT_YEAR, 1, 1)

PRICED_COLUMNS = (
    "order_no",
    "transaction_id",
    "date",
    "customer_id",
    "product_name",
    "category",
    "quantity",
    "base_price",
    "discount_pct",
    "seasonal_factor",
    "revenue",
)


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """Explode each category's ``products`` into one row per entry, with a zero-based ``slot``."""
    entries = catalog.select(
        "category",
        size("products").alias("category_size"),
        posexplode("products").alias("slot", "entry"),
    )
    return entries.select(
        "category", "slot", "category_size", "entry.product_name", "entry.base_price"
    )


def with_list_price(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``list_slot`` and ``list_price`` from the first catalog entry for each row's product."""
    join_keys = ["category", "product_name"]
    first_entries = products.groupBy(*join_keys).agg(
        F.min("slot").alias("list_slot"),
        min_by("base_price", "slot").alias("list_price"),
    )
    return join_lookup(transactions, first_entries, join_keys, "transaction_id")


def lookup_product(
    orders: DataFrame,
    products: DataFrame,
    on: Sequence[str] = ("category", "slot"),
    how: str = "inner",
) -> DataFrame:
    """Join each order to its entry in the flattened catalog."""
    return join_lookup(orders, products, on, "order_no", how)


def price_orders(
    orders: DataFrame, products: DataFrame, start_date: dt.date = FIRST_ORDER_DAY
) -> DataFrame:
    """Add the `PRICED_COLUMNS` to order requests, plus an ``is_listed`` flag for catalog matches.

    No orders are dropped. A null input propagates only to the columns derived from it.
    """
    return (
        lookup_product(orders, products, how="left")
        .withColumns(
            {
                "is_listed": isnotnull("category_size"),
                "transaction_id": format_id("TXN", "order_no"),
                "customer_id": format_id("CUST", "customer_no"),
                "date": offset_date(start_date, "day_offset"),
            }
        )
        .withColumn("seasonal_factor", seasonal_factor(month("date")))
        .withColumn(
            "revenue",
            net_revenue("base_price", "quantity", "discount_pct", "seasonal_factor"),
        )
        .drop("category_size")
    )


def audit_prices(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the transactions that fail a pricing check.

    ``issue`` names the first failed check, in the order ``unlisted``, ``price``, ``revenue``.
    """
    issue = (
        when(isnull("list_slot"), "unlisted")
        .when(col("base_price") != col("list_price"), "price")
        .when(
            F.abs(col("revenue") - col("expected_revenue")) > BILLING_INCREMENT,
            "revenue",
        )
    )
    return (
        with_list_price(transactions, products)
        .withColumn("expected_revenue", expected_revenue())
        .withColumn("issue", issue)
        .filter(isnotnull("issue"))
        .select(
            "transaction_id",
            "issue",
            "base_price",
            "list_price",
            "revenue",
            "expected_revenue",
        )
    )


def estimate_missing_revenue(raw: DataFrame) -> DataFrame:
    """Count dated rows with missing or unparseable revenue by month, and estimate that revenue.

    The estimate uses the `expected_revenue` pricing formula.
    """
    expected = expected_revenue()
    return (
        raw.withColumns(parse_fields())
        .filter(isnull("revenue") & isnotnull("date"))
        .groupBy(year("date").alias("year"), month("date").alias("month"))
        .agg(
            count("*").alias("missing_rows"),
            count(expected).alias("priced_rows"),
            total(expected).alias("estimated_revenue"),
        )
    )
