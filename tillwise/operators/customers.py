"""Customer histories, scores and rankings.

A guest account can be a heavily skewed key, so no step sends all of a customer's transactions to
one task: they are either aggregated before the shuffle or ordered with `with_running_columns`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, trunc

from tillwise.domains import SEGMENTS
from tillwise.functions.dates import days_between, month_index
from tillwise.functions.measures import (
    sum_measures,
    average_order_value,
    order_and_revenue_aggs,
    percent,
)
from tillwise.operators.cleaning import drop_missing
from tillwise.operators.quantiles import OrderStatistics
from tillwise.operators.revenue import revenue_by
from tillwise.operators.running import with_running_columns
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_constant_table

SCORE_LEVELS = 5
_HISTORY_ORDER = ("date", "transaction_id")


def _select_history_rows(transactions: DataFrame) -> DataFrame:
    return drop_missing(transactions, ["customer_id", "date"])


def customer_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate dated transactions into one materialized row per customer.

    ``recency_days`` is relative to the latest date across all customers.
    """
    customers = materialize(
        _select_history_rows(transactions)
        .groupBy("customer_id")
        .agg(
            *order_and_revenue_aggs(),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    latest_date = lit(customers.agg(F.max("last_date").cast("string")).first()[0]).cast(
        "date"
    )
    return customers.withColumn("recency_days", days_between("last_date", latest_date))


def _quintile_score(customers: DataFrame, metric: Column) -> Column:
    """Return ``1 + floor(5 * w / n)``, where ``w`` of ``n`` customers have a lower ``metric``.

    The score increases by one for each of four quintile thresholds that the metric strictly
    exceeds, which avoids a global sort of the customers.
    """
    stats = OrderStatistics(customers.select(metric.alias("merit")), "merit")
    levels = range(1, SCORE_LEVELS) if stats.count else ()
    thresholds = stats.at(
        [(level * stats.count - 1) // SCORE_LEVELS for level in levels]
    )
    return sum(((metric > threshold).cast("int") for threshold in thresholds), lit(1))


def rfm_scores(transactions: DataFrame) -> DataFrame:
    """Return each customer's totals and scores from 1 to 5 for recency, frequency and revenue."""
    customers = customer_totals(transactions)
    scores = run_concurrently(
        customers.sparkSession,
        lambda: _quintile_score(customers, -col("recency_days")).alias("recency_score"),
        lambda: _quintile_score(customers, col("orders")).alias("frequency_score"),
        lambda: _quintile_score(customers, col("revenue")).alias("revenue_score"),
    )
    history_cols = ("first_date", "last_date", "recency_days")
    return customers.select(
        "customer_id",
        "orders",
        "revenue",
        average_order_value(),
        *history_cols,
        *scores,
    )


def order_sequence(transactions: DataFrame) -> DataFrame:
    """Number each customer's orders, with days since the previous order and running revenue."""
    order_cols = ("transaction_id", "customer_id", "date")
    return with_running_columns(
        _select_history_rows(transactions).select(*order_cols, "revenue"),
        ["customer_id"],
        _HISTORY_ORDER,
        sums={"order_number": lit(1), "running_revenue": "revenue"},
        previous={"previous_date": "date"},
    ).select(
        *order_cols,
        "order_number",
        days_between("previous_date", "date").alias("days_since_previous"),
        "running_revenue",
    )


def segment_migration(transactions: DataFrame) -> DataFrame:
    """Compute the segment transition matrix over each customer's consecutive orders."""
    transition_keys = ["from_segment", "to_segment"]
    orders = (
        _select_history_rows(transactions)
        .filter(col("customer_segment").isin(*SEGMENTS))
        .select(
            "customer_id", *_HISTORY_ORDER, col("customer_segment").alias("to_segment")
        )
    )
    transitions = with_running_columns(
        orders, ["customer_id"], _HISTORY_ORDER, previous={"from_segment": "to_segment"}
    )
    counts = transitions.groupBy(*transition_keys).agg(count("*").alias("moves"))
    segment_pairs = create_constant_table(
        transactions.sparkSession,
        ((origin, target) for origin in SEGMENTS for target in SEGMENTS),
        **dict.fromkeys(transition_keys, "string"),
    )
    origin_total = F.sum("moves").over(Window.partitionBy("from_segment"))
    # Safe to broadcast: at most 20 rows (16 transitions, plus first orders in each of 4 segments).
    matrix = segment_pairs.join(broadcast(counts), transition_keys, "left").fillna(0)
    return matrix.withColumn("share_pct", percent("moves", origin_total))


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-purchase month and month offset."""
    customer_months = (
        _select_history_rows(transactions)
        .groupBy("customer_id", trunc("date", "month").alias("month"))
        .agg(*sum_measures("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    month_offset = (month_index("month") - month_index("cohort_month")).alias(
        "month_offset"
    )
    cohorts = customer_months.groupBy("cohort_month", month_offset).agg(
        count("*").alias("active_customers"), *sum_measures("revenue")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "month_offset",
        "active_customers",
        cohort_size.alias("cohort_size"),
        percent("active_customers", cohort_size).alias("retention_pct"),
        "revenue",
    )


def revenue_concentration(transactions: DataFrame) -> DataFrame:
    """Rank all customers by revenue, with their individual and cumulative shares of the total."""
    return with_running_columns(
        materialize(revenue_by(transactions, "customer_id")),
        [],
        [-col("revenue"), "customer_id"],
        sums={"position": lit(1), "so_far": "revenue"},
        totals={"everyone": "revenue"},
    ).select(
        "customer_id",
        "position",
        "revenue",
        percent("revenue", "everyone").alias("share_pct"),
        percent("so_far", "everyone").alias("cumulative_pct"),
    )
