"""Streaming jobs that incrementally update stored aggregates and rankings per micro-batch."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
)

from tillwise.functions.dates import days_between, utc_date, week_start
from tillwise.functions.measures import sum_measures, order_and_revenue_aggs, total
from tillwise.functions.parsing import as_day, as_decimal
from tillwise.operators.cleaning import add_features, drop_missing
from tillwise.operators.ranking import top_per_group
from tillwise.operators.revenue import TOP_PRODUCTS
from tillwise.streaming.job import (
    STATE_PARTITIONS,
    AggregatingJob,
    VersionedTotals,
    StreamJob,
)

# A row is late if it arrives more than this many days after its transaction date.
LATENESS_THRESHOLD_DAYS = 2

WEEKS_PER_WINDOW = 4


class DashboardTotals(AggregatingJob):
    """Maintains the ``totals`` table of sales aggregated by category, channel and month."""

    source_table = "posted_transactions"
    source_columns = ("date", "category", "channel", "revenue")

    @cached_property
    def totals(self) -> VersionedTotals:
        """The versioned table of monthly totals."""
        return VersionedTotals(
            self.spark,
            f"{self.folder}/totals",
            ["category", "channel", "year", "month"],
            "category string, channel string, year int, month int,"
            " orders bigint, revenue double, aov double, weekend_revenue double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sales_df = add_features(
            drop_missing(stream_df, ["category", "channel", "date"])
        )
        return sales_df.groupBy(*self.totals.keys).agg(
            *order_and_revenue_aggs(),
            avg("revenue").alias("aov"),
            total("revenue", col("is_weekend")).alias("weekend_revenue"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class QualityMonitor(AggregatingJob):
    """Maintains ``daily_counts`` of data quality issues in the raw feed by UTC arrival date."""

    source_table = "raw_transactions"
    source_columns = ("received_at", "date", "revenue", "city")

    @cached_property
    def counts(self) -> VersionedTotals:
        """The versioned table of daily data quality counts."""
        return VersionedTotals(
            self.spark,
            f"{self.folder}/daily_counts",
            ["received_day"],
            "received_day date, row_count bigint, null_city bigint, no_revenue bigint,"
            " return_rows bigint, bad_dates bigint, late_rows bigint",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        parsed_columns = {
            "received_day": utc_date("received_at"),
            "day": as_day("date"),
            "amount": as_decimal("revenue"),
        }
        issue_conditions = {
            "null_city": isnull("city"),
            "no_revenue": isnull("amount"),
            "return_rows": col("amount") < 0,
            "bad_dates": isnotnull("date") & isnull("day"),
            "late_rows": days_between("day", "received_day") > LATENESS_THRESHOLD_DAYS,
        }
        count_aggs = (
            count_if(cond).alias(name) for name, cond in issue_conditions.items()
        )
        grouped_by_day = stream_df.withColumns(parsed_columns).groupBy("received_day")
        return grouped_by_day.agg(count("*").alias("row_count"), *count_aggs)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class TopProducts(StreamJob):
    """Maintains ``weekly`` totals per product and ``rankings`` over sliding four-week windows.

    Each sale is counted once, in its weekly total. Window totals are rolled up from weekly totals,
    and only windows that contain an updated week are re-ranked.
    """

    source_table = "posted_transactions"
    source_columns = ("date", "product_name", "revenue")

    @cached_property
    def weekly(self) -> VersionedTotals:
        """The versioned table of weekly totals per product."""
        return VersionedTotals(
            self.spark,
            f"{self.folder}/weekly",
            ["week", "product_name"],
            "week date, product_name string, orders bigint, revenue double",
        )

    @cached_property
    def rankings(self) -> VersionedTotals:
        """The versioned table of product rankings per window."""
        return VersionedTotals(
            self.spark,
            f"{self.folder}/rankings",
            ["window_start"],
            "window_start date, position int, product_name string, orders bigint, revenue double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return drop_missing(stream_df, ["date", "product_name"]).select(
            week_start("date").alias("week"),
            "product_name",
            lit(1).alias("orders"),
            "revenue",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.weekly.add(batch_df, batch_id)
        start_dates = array(
            *(date_sub("week", 7 * lag) for lag in range(WEEKS_PER_WINDOW))
        )
        window_start = explode(start_dates).alias("window_start")
        window_totals_df = (
            self.weekly.read()
            .select("*", window_start)
            .join(batch_df.select(window_start).distinct(), "window_start", "left_semi")
            .groupBy("window_start", "product_name")
            .agg(*sum_measures("orders", "revenue"))
        )
        order_by = (desc("revenue"), "product_name")
        self.rankings.upsert(
            top_per_group(window_totals_df, ["window_start"], TOP_PRODUCTS, *order_by),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.rankings.read()


def stream_dashboard_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Update the dashboard's monthly totals by category and channel as transactions are posted.

    Writes ``totals``.
    """
    return DashboardTotals(spark, output_dir, state_partitions).replay(
        data_dir, feed_dir
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Count missing values, returns, invalid dates and late-arriving rows per day in the raw feed.

    Writes ``daily_counts``.
    """
    return QualityMonitor(spark, output_dir, state_partitions).replay(
        data_dir, feed_dir
    )


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Rank the top ten products by revenue in sliding four-week windows as transactions are posted.

    Writes ``weekly`` and ``rankings``.
    """
    return TopProducts(spark, output_dir).replay(data_dir, feed_dir)
