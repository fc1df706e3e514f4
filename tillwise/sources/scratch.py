"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MATERIALIZED: WeakKeyDictionary[DataFrame, folders.ManagedFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder accessible to all executors.

    It may be left unset only in local mode, where executors run as threads in a single process.
    """
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, or else a unique path for the job in the shared folder."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and return a DataFrame that reads from it.

    The table is deleted by `release_materialized` or when the application exits. Unlike a cache,
    it survives executor loss, supports column pruning on later reads, and gives the optimizer an
    accurate size for broadcast join decisions.
    """
    spark = df.sparkSession
    folder = folders.create_temp_folder(spark, get_shared_folder(spark))
    df.write.partitionBy(*partition_by).parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _MATERIALIZED[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Others are ignored."""
    for df in dfs:
        if folder := _MATERIALIZED.pop(df, None):
            folder.remove()
