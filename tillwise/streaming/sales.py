"""Streaming jobs that maintain a sales table with one row per transaction id."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning, corrections
from tillwise.operators.keyed import KeyedTable
from tillwise.schema import FIELDS, SEQUENCED_CLEAN_SCHEMA, TABLE_SCHEMAS
from tillwise.session import cached, run_concurrently
from tillwise.sources.numbered import append_batch
from tillwise.sources.tables import read_posted
from tillwise.streaming.job import StreamJob


class CleanSales(StreamJob):
    """Upsert cleaned rows into ``sales``, and append to ``returns`` and ``rejected``.

    Deduplication keeps the sale with the lowest ``row_seq`` per id, even if it arrives last.
    Outliers are not removed because their thresholds would change with every batch.
    """

    source_table = "raw_transactions"

    @cached_property
    def sales(self) -> KeyedTable:
        """The sales table, keyed by transaction id."""
        path = f"{self.folder}/sales"
        return KeyedTable(
            self.spark,
            path,
            SEQUENCED_CLEAN_SCHEMA,
            "transaction_id",
            cleaning.INPUT_ORDER,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        routed = cleaning.route_rows(batch_df)
        with cached(routed.rows):
            self.sales.apply(
                cleaning.add_features(routed.sales), batch_id, expect_more=True
            )
            run_concurrently(
                self.spark,
                lambda: append_batch(
                    routed.returns, f"{self.folder}/returns", batch_id
                ),
                lambda: append_batch(
                    routed.rejected, f"{self.folder}/rejected", batch_id
                ),
            )

    def result(self) -> DataFrame:
        return self.sales.read()


class ApplyCorrections(StreamJob):
    """Upsert corrections into ``sales`` and append invalid ones to ``quarantine``.

    ``sales`` is seeded from the posted table. A cancelled sale is kept as a tombstone with its
    cancellation time, so an older amendment that arrives late cannot restore it.
    """

    source_table = "transaction_corrections"

    @cached_property
    def sales(self) -> KeyedTable:
        """The sales table, including tombstones for cancelled sales."""
        path = f"{self.folder}/sales"
        schema = TABLE_SCHEMAS[self.source_table]
        return KeyedTable(
            self.spark, path, schema, "transaction_id", corrections.latest_first()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.sales.apply(
                corrections.select_latest_corrections(batch_df), batch_id
            ),
            lambda: append_batch(
                corrections.select_invalid_corrections(batch_df),
                f"{self.folder}/quarantine",
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return corrections.drop_voided(self.sales.read()).select(
            *FIELDS, "correction_id"
        )


def stream_clean_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Clean incoming raw rows, deduplicate sales by id, and split out returns and invalid rows.

    Writes ``sales``, ``returns`` and ``rejected``.
    """
    return CleanSales(spark, output_dir).replay(data_dir, feed_dir)


def stream_apply_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Apply out-of-order amendments and cancellations to a copy of the posted table.

    Writes ``sales`` and ``quarantine``.
    """
    job = ApplyCorrections(spark, output_dir)
    job.sales.seed(read_posted(spark, data_dir).select(*FIELDS))
    return job.replay(data_dir, feed_dir)
