"""A merge-on-read table with one row per key that supports upserts without a full rewrite."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwise.functions import ColumnOrName
from tillwise.operators.ranking import dedup_keep_first
from tillwise.session import get_broadcast_threshold
from tillwise.sources.numbered import AppendLog, VersionedTable

# Compact once pending changes reach this fraction of the snapshot size, which bounds write
# amplification. Compaction is not worthwhile while the changes are small and span few batches.
COMPACTION_THRESHOLD = 0.1
SMALL_BYTES, FEW_BATCHES = 2**24, 64


class KeyedTable:
    """A snapshot plus numbered change batches, deduplicated to the first row per key by ``order``.

    The cost of applying a batch depends on the batch size, not the table size. Reads deduplicate
    only the keys changed since the snapshot, and periodic compaction merges the changes into a new
    snapshot. Snapshot ``n`` covers the batches numbered below ``n``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: StructType,
        key: str,
        order: Sequence[ColumnOrName],
        few_batches: int = FEW_BATCHES,
    ):
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", layout)
        self._changes = AppendLog(spark, f"{path}/changes", layout)
        self._key = key
        self._order = order
        self._few_batches = few_batches
        self._batch_bytes = cache(lambda batch_id: self._changes.size([batch_id]))

    def seed(self, rows: DataFrame) -> None:
        """Write ``rows``, one per key, as the initial snapshot unless a snapshot already exists.

        Schema columns missing from ``rows`` are read as null.
        """
        if not self._snapshots.numbers():
            self._snapshots.store(rows, 0)

    def next_batch(self) -> int:
        """Return the next batch id, for callers that do not track their own."""
        return max(self._changes.next_number(), *self._snapshots.numbers(), 0)

    def apply(self, rows: DataFrame, batch_id: int, expect_more: bool = False) -> None:
        """Atomically upsert ``rows``, at most one per key. A repeated ``batch_id`` is ignored.

        After a batch that is too large to broadcast, `read` shuffles the whole table, however
        recent its snapshot is. With ``expect_more``, consecutive large batches are therefore
        compacted together, once a small batch arrives or ``few_batches`` batches are pending.
        """
        self._changes.store(rows, batch_id)
        snapshot_ids, pending_ids = self._current_parts()
        pending_bytes = sum(map(self._batch_bytes, pending_ids))
        is_backlog = expect_more and self._batch_bytes(
            batch_id
        ) > get_broadcast_threshold(rows.sparkSession)
        can_defer = (is_backlog or pending_bytes < SMALL_BYTES) and len(
            pending_ids
        ) < self._few_batches
        if (
            not can_defer
            and pending_bytes
            >= COMPACTION_THRESHOLD * self._snapshots.size(snapshot_ids)
        ):
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a new snapshot, so that reading them is a plain scan."""
        self._snapshots.store(self.read(), self.next_batch())

    def _current_parts(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot id (as a list, empty if none) and the pending batch ids."""
        snapshot_ids = self._snapshots.numbers()[-1:]
        return snapshot_ids, [
            n for n in self._changes.numbers() if n >= max(snapshot_ids, default=0)
        ]

    def read(self) -> DataFrame:
        """Return the current row for each key.

        If the pending changes are small enough to broadcast, the snapshot is filtered without a
        shuffle. Otherwise it is scanned and shuffled once.
        """
        snapshot_ids, pending_ids = self._current_parts()
        snapshot = self._snapshots.load(snapshot_ids, self._snapshots.layout)
        changes = self._changes.read(pending_ids)
        if not pending_ids:
            return snapshot
        broadcast_threshold = get_broadcast_threshold(changes.sparkSession)
        if (
            not snapshot_ids
            or sum(map(self._batch_bytes, pending_ids)) > broadcast_threshold
        ):
            return dedup_keep_first(snapshot.union(changes), [self._key], self._order)

        changed_keys = changes.select(col(self._key).alias("_changed"))
        join_condition = col(self._key).eqNullSafe(col("_changed"))
        candidates = snapshot.join(changed_keys, join_condition, "left_semi").union(
            changes
        )
        deduplicated = dedup_keep_first(candidates, [self._key], self._order)
        return snapshot.join(changed_keys, join_condition, "left_anti").union(
            deduplicated
        )
