"""Append-only and versioned tables stored as numbered Parquet folders.

Each folder is published atomically and never rewritten. Writes are therefore idempotent: an
interrupted job that retries a step under the same number neither loses nor duplicates rows. Each
table assumes a single writer at a time.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillwise.sources import folders

VERSIONS_KEPT = 5


class NumberedFolders:
    """A sequence of folders ``<label>-000000``, ``<label>-000001``, ... under one path."""

    def __init__(self, spark: SparkSession, path: str, label: str):
        self.spark = spark
        self.path = path
        self._label = label

    def numbers(self) -> list[int]:
        """Return the numbers of the committed folders in ascending order."""
        names = folders.list_entries(self.spark, self.path)
        matches = (re.fullmatch(rf"{self._label}-(\d+)", name) for name in names)
        return sorted(int(match[1]) for match in matches if match)

    def next_number(self) -> int:
        """Return the highest committed number plus one, or 0 if there are no folders."""
        return max(self.numbers(), default=-1) + 1

    def folder(self, number: int) -> str:
        """Return the path of the folder for ``number``."""
        return f"{self.path}/{self._label}-{number:06d}"

    def store(self, df: DataFrame, number: int) -> folders.ManagedFolder | None:
        """Write ``df`` under ``number``. If that folder exists, skip the write and return None."""
        return folders.publish_if_absent(
            self.spark, self.folder(number), df.write.parquet
        )

    def size(self, numbers: Sequence[int]) -> int:
        """Return the total size of the given folders in bytes."""
        return sum(folders.size(self.spark, self.folder(number)) for number in numbers)

    def load(
        self, numbers: Sequence[int], layout: StructType, table: str = ""
    ) -> DataFrame:
        """Read the given folders, or the ``table`` subfolder of each, with schema ``layout``."""
        if not numbers:
            return (
                self.spark.range(0)
                .select(lit(None).cast(layout).alias("row"))
                .select("row.*")
            )
        paths = (f"{self.folder(number)}/{table}" for number in numbers)
        return self.spark.read.schema(layout).parquet(*paths)


class AppendLog(NumberedFolders):
    """An append-only table consisting of the union of its batches."""

    def __init__(self, spark: SparkSession, path: str, layout: StructType):
        super().__init__(spark, path, "batch")
        self.layout = layout

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.load(
            self.numbers() if batch_ids is None else batch_ids, self.layout
        )


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append ``df`` to the `AppendLog` at ``path``, unless ``batch_id`` is already committed."""
    AppendLog(df.sparkSession, path, df.schema).store(df, batch_id)


class VersionedTable(NumberedFolders):
    """A table stored as full snapshots, where the highest version is current.

    Each instance retains the last `VERSIONS_KEPT` versions it wrote so that slow readers can
    finish. It never deletes versions that it did not write.
    """

    def __init__(self, spark: SparkSession, path: str, layout: StructType):
        super().__init__(spark, path, "version")
        self.layout = layout
        self._written: list[folders.ManagedFolder] = []

    def store(self, df: DataFrame, number: int) -> folders.ManagedFolder | None:
        if version := super().store(df, number):
            self._written.append(version)
        if len(self._written) > VERSIONS_KEPT:
            self._written.pop(0).remove()
        return version

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self.load(self.numbers()[-1:], self.layout)
