"""Base classes to start, resume and replay streaming jobs, and a versioned table of totals."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.measures import sum_measures
from tillwise.schema import TABLE_SCHEMAS
from tillwise.session import overriding
from tillwise.sources.numbered import VersionedTable
from tillwise.sources.scratch import resolve_output_folder
from tillwise.sources.tables import table_path
from tillwise.streaming.feeds import read_folder_stream, replay_table

STATE_PARTITIONS = 8


class StreamJob(ABC):
    """Base class for jobs that stream ``source_table`` rows into tables in one output folder.

    After a restart, Spark retries the uncommitted micro-batch with the same batch id. Writes are
    idempotent because the output tables skip batch ids they have already committed.
    """

    source_table: str
    source_columns: Sequence[str] | None = None
    output_mode = "append"
    # Spark config overrides for this job's query only. This one lets AQE coalesce a small cached
    # batch into a few partitions, which avoids writing a tiny file per shuffle partition.
    settings: Mapping[str, str] = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir, type(self).__name__)

    @property
    def layout(self) -> StructType:
        """The schema of the source columns that the job reads."""
        schema = TABLE_SCHEMAS[self.source_table]
        return StructType(
            [schema[name] for name in self.source_columns or schema.names]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Returns the input unchanged by default."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of transformed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"1 minute"``.

        Without an interval, the query processes all available data and then stops.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.store)
        )
        # A streaming query copies the session config when it starts.
        with overriding(self.spark, self.settings):
            return writer.start()

    def follow(self, folder: str, every: str | None = None) -> StreamingQuery:
        """Call `start` on a stream of the existing and new Parquet files in ``folder``."""
        return self.start(read_folder_stream(self.spark, folder, self.layout), every)

    def replay(self, data_dir: str, feed_dir: str | None = None) -> DataFrame:
        """Stream the source table, or the files in ``feed_dir`` if given, and return `result`."""
        source_path = feed_dir or table_path(data_dir, self.source_table)
        self.start(
            replay_table(self.spark, source_path, self.layout)
        ).awaitTermination()
        return self.result()


class AggregatingJob(StreamJob):
    """Base class for streaming aggregations, where each micro-batch contains the updated groups.

    The state store has one row per group rather than per sale, and rows are pre-aggregated before
    reaching it. A few ``state_partitions`` are therefore usually enough, and each extra one adds a
    commit per batch. The checkpoint fixes the partition count when the job first starts.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ):
        super().__init__(spark, output_dir)
        self.settings = {"spark.sql.shuffle.partitions": str(state_partitions)}


class VersionedTotals(VersionedTable):
    """A table of measures grouped by ``keys``, with one version per batch id."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], columns: str
    ):
        super().__init__(spark, path, StructType.fromDDL(columns))
        self.keys = keys

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert ``updates_df``, replacing all existing rows with matching keys."""
        existing_df = self.read().withColumn("age", lit(1))
        combined_df = updates_df.withColumn("age", lit(0)).unionByName(existing_df)
        min_age = F.min("age").over(Window.partitionBy(*self.keys))
        latest_df = combined_df.withColumn("newest", min_age).filter("age = newest")
        self._advance(latest_df.select(*self.layout.names), updates_df, batch_id)

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add ``increments_df`` to the existing measures for each key."""
        measures = [name for name in self.layout.names if name not in self.keys]
        totals_df = (
            increments_df.unionByName(self.read())
            .groupBy(*self.keys)
            .agg(*sum_measures(*measures))
        )
        self._advance(totals_df, increments_df, batch_id)

    def _advance(
        self, snapshot_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> None:
        if not self.store(snapshot_df, batch_id):
            # The batch was already written, but Spark only commits state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
