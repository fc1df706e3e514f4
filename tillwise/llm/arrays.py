"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers one-to-one, with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Odd 64-bit multipliers that look random and are the same in every process."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each row of hashes. It depends on their order."""
    return splitmix64(matrix @ odd_multipliers(matrix.shape[1]))


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Number the distinct rows of a matrix from 0, comparing their values exactly."""
    kind = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        kind, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.dictionary_encode().indices.to_numpy()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of consecutive runs of these lengths: its run, and its place in the run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - counts_to_offsets(counts)[run]


def build_list_array(values, owners: np.ndarray, length: int) -> pa.ListArray:
    """Deal ``values`` into ``length`` lists. ``owners`` ascends and names the list of each."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(length + 1)), values
    )


def build_struct_array(**fields) -> pa.StructArray:
    """An array of structs from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to ``limit`` at most. A larger item stands alone."""
    bounds, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def group_offsets(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Where each run of rows with equal numeric ``keys`` starts, and where the last one ends."""
    columns = [rows[key].to_numpy() for key in keys]
    changes = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(rows)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by numeric ``keys`` so that no group spans two of them."""
    open_group = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*open_group, batch])
        last = int(group_offsets(rows, keys)[-2])
        if last:
            yield rows[:last]
        open_group = [rows[last:]]
    yield from open_group
