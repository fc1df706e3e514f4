"""Ingestion streams that append valid rows, quarantine invalid ones and maintain daily totals."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tillwise.functions.dates import utc_date
from tillwise.operators import pricing
from tillwise.schema import FIELDS
from tillwise.session import cached, run_concurrently
from tillwise.sources import folders
from tillwise.sources.numbered import append_batch
from tillwise.sources.records import parse_json_records
from tillwise.sources.tables import read_table
from tillwise.streaming.job import VersionedTotals, StreamJob


class IngestRecords(StreamJob):
    """Append each JSON message once to ``transactions`` or ``quarantine``, and update ``totals``.

    Messages can be redelivered at any time, so deduplicating in streaming state would require
    retaining every id indefinitely. Since duplicates share the original's ``sent_at``, ids are
    instead stored in ``seen``, partitioned by send date, and each batch reads only its own dates.
    """

    source_table = "transaction_records"

    @cached_property
    def totals(self) -> VersionedTotals:
        """The table of totals by UTC send date."""
        return VersionedTotals(
            self.spark,
            f"{self.folder}/totals",
            ["sent_day"],
            "sent_day date, messages bigint, unreadable bigint,"
            " sale_rows bigint, return_rows bigint, net_revenue double",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_readable = col("readable")
        revenue = col("revenue")
        with cached(parse_json_records(self.unseen(batch_df, batch_id))) as messages_df:
            valid_df = messages_df.filter(is_readable).select(
                "message_id", "sent_at", *FIELDS
            )
            malformed_df = messages_df.filter(~is_readable).select(*batch_df.columns)
            increments_df = messages_df.select(
                utc_date("sent_at").alias("sent_day"),
                lit(1).alias("messages"),
                (~is_readable).cast("int").alias("unreadable"),
                (revenue >= 0).cast("int").alias("sale_rows"),
                (revenue < 0).cast("int").alias("return_rows"),
                revenue.alias("net_revenue"),
            )
            # A retried batch appends its ids again. This is safe: it only checks earlier batches.
            ids_df = messages_df.select(
                "message_id", lit(batch_id).cast("bigint").alias("batch"), _sent_day()
            )
            seen_writer = (
                ids_df.hint("rebalance", "day").write.mode("append").partitionBy("day")
            )
            append_batch(valid_df, f"{self.folder}/transactions", batch_id)
            run_concurrently(
                self.spark,
                lambda: append_batch(
                    malformed_df, f"{self.folder}/quarantine", batch_id
                ),
                lambda: self.totals.add(increments_df, batch_id),
                lambda: seen_writer.parquet(f"{self.folder}/seen"),
            )

    def unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ``batch_df`` by ``message_id`` and drop messages seen in earlier batches."""
        deduplicated_df = batch_df.dropDuplicates(["message_id"])
        batch_partitions = {
            f"day={day}" for (day,) in batch_df.select(_sent_day()).distinct().collect()
        }
        seen_partitions = batch_partitions.intersection(
            folders.list_entries(self.spark, f"{self.folder}/seen")
        )
        if not seen_partitions:
            return deduplicated_df
        reader = self.spark.read.schema("message_id bigint, batch bigint")
        seen_df = reader.parquet(
            *(f"{self.folder}/seen/{partition}" for partition in seen_partitions)
        )
        return deduplicated_df.join(
            seen_df.filter(col("batch") < batch_id), "message_id", "left_anti"
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def _sent_day() -> Column:
    return coalesce(utc_date("sent_at").cast("string"), lit("unknown")).alias("day")


class PriceOrders(StreamJob):
    """Append each order to ``priced`` or ``quarantine``; update ``daily_intake`` by category."""

    source_table = "order_requests"

    def __init__(self, catalog_df: DataFrame, output_dir: str | None = None):
        super().__init__(catalog_df.sparkSession, output_dir)
        self._products = pricing.flatten_catalog(catalog_df)

    @cached_property
    def intake(self) -> VersionedTotals:
        """The table of order totals by date and category."""
        return VersionedTotals(
            self.spark,
            f"{self.folder}/daily_intake",
            ["date", "category"],
            "date date, category string, orders bigint, unpriced_orders bigint, revenue double",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        reason = when(~col("is_listed"), "no catalog entry").when(
            isnull("date"), "no day"
        )
        orders_df = pricing.price_orders(batch_df, self._products).withColumn(
            "reason", reason
        )
        priced_df = orders_df.filter(isnull("reason")).select(*pricing.PRICED_COLUMNS)
        quarantined_df = orders_df.filter(isnotnull("reason")).select(
            *batch_df.columns, "reason"
        )
        increments_df = priced_df.select(
            *self.intake.keys,
            lit(1).alias("orders"),
            isnull("revenue").cast("int").alias("unpriced_orders"),
            "revenue",
        )
        run_concurrently(
            self.spark,
            lambda: append_batch(priced_df, f"{self.folder}/priced", batch_id),
            lambda: append_batch(quarantined_df, f"{self.folder}/quarantine", batch_id),
            lambda: self.intake.add(increments_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.intake.read()


def stream_ingest_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Ingest JSON transaction messages exactly once despite redelivery, and update daily totals.

    Writes ``transactions``, ``quarantine``, ``totals`` and the ``seen`` ids.
    """
    return IngestRecords(spark, output_dir).replay(data_dir, feed_dir)


def stream_price_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Price incoming orders against the catalog and update daily order totals by category.

    Writes ``priced``, ``quarantine`` and ``daily_intake``.
    """
    job = PriceOrders(read_table(spark, data_dir, "product_catalog"), output_dir)
    return job.replay(data_dir, feed_dir)
