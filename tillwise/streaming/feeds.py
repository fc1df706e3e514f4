"""Streaming sources backed by Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.schema import require_columns
from tillwise.sources import folders

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# By default Spark ignores files over a week older than the newest one, which would skip moved or
# restored backfill files.
_UNLIMITED_FILE_AGE = "1000000d"


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files in ``folder`` with ``schema``, regardless of age."""
    reader = spark.readStream.schema(schema)
    if folders.is_file(spark, folder):
        # The file stream source only accepts a single file as a glob pattern that matches it.
        parent, _, name = folders.escape_glob(folder).rpartition("/")
        folder = f"{parent or '.'}/{{{name.replace(',', '[,]')}}}"
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    ).parquet(folder)


def replay_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table as a stream for a backfill, without copying its files.

    Each micro-batch contains whole files: about a third of them, if there are enough.
    """
    stored_df = spark.read.parquet(path)
    require_columns(stored_df, schema.names, path)
    files_per_batch = round(len(stored_df.inputFiles()) / REPLAY_BATCHES)
    return read_folder_stream(
        spark, path, schema, min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
    )
