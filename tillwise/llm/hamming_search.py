"""Exact k-nearest-neighbor search on binary codes using multi-index hashing (Norouzi et al., 2012).

Each code is split into m segments, each with its own hash table. A search probes the segments
round-robin, increasing the radius by one bit per round. After r + 1 probes, any unvisited code
differs from the query in more than r bits, so the search stops once k verified codes are within r.

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task
searches one shard for one block, then the per-shard top-k results are merged. Nothing is broadcast
or collected.
"""

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    explode,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tillwise.functions import ColumnOrName
from tillwise.llm import arrays
from tillwise.sources.scratch import materialize

ROWS_PER_SHARD = 2**20
QUERIES_PER_BLOCK = 2**14
_WORD_BITS = 64
_MIN_SEGMENT_BITS = 4


def binary_quantize(vector: ColumnOrName) -> Column:
    """Quantize a vector to one bit per component (1 if positive), packed into an array of bigints.

    Null and NaN components map to 0. A null or empty vector returns null.
    """

    def pack_word(start: Column) -> Column:
        def encode_bit(value: Column, position: Column) -> Column:
            is_set = coalesce((value > 0) & ~isnan(value), lit(False))
            return call_function("shiftleft", is_set.cast("bigint"), position)

        bits = transform(F.slice(vector, start, _WORD_BITS), encode_bit)
        return aggregate(
            bits, lit(0).cast("bigint"), lambda word, bit: word.bitwiseOR(bit)
        )

    word_starts = sequence(lit(1), size(vector), lit(_WORD_BITS))
    return when(size(vector) > 0, transform(word_starts, pack_word))


def find_nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_col: str = "id",
    code_col: str = "code",
    rows_per_shard: int = ROWS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find the ``k`` nearest ``corpus`` rows for each row of ``queries`` by Hamming distance.

    Returns only ``query_id``, ``rank`` (1-based), ``neighbor_id`` and ``distance``; other columns
    are ignored. Ties are broken by the smaller id, and a query in the corpus can match itself.

    Codes are arrays of bigints, and shorter ones are zero-padded. Rows with a null id or a null or
    empty code are dropped. Rows are deduplicated by id, keeping the smallest code. A corpus with
    fewer than ``k`` rows returns fewer neighbors. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, corpus = (
        _materialize_codes(df, id_col, code_col) for df in (queries, corpus)
    )
    num_blocks = max(math.ceil(queries.count() / queries_per_block), 1)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(corpus.count() / rows_per_shard), math.ceil(parallelism / num_blocks)
    )

    def group_by_task(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        assigned_df = df.withColumn(
            partition_col, pmod(xxhash64("id"), lit(num_partitions)).cast("int")
        )
        assigned_df = assigned_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        # Codes are small but the search is CPU-bound, so Spark must not coalesce partitions by size.
        tasks_df = assigned_df.selectExpr(
            "id", "code", f"shard * {num_blocks} + block AS task"
        )
        return tasks_df.repartitionById(num_shards * num_blocks, "task").groupBy("task")

    id_types = [df.schema["id"].dataType.simpleString() for df in (queries, corpus)]
    candidates_df = (
        group_by_task(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_task(corpus, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            partial(_search_shard, k),
            f"query_id {id_types[0]}, neighbor_id {id_types[1]}, distance int",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), "neighbor_id", "distance"
    )
    return ranked_df.filter(col("rank") <= k)


def _materialize_codes(df: DataFrame, id_col: str, code_col: str) -> DataFrame:
    codes_df = df.select(id_col, col(code_col).cast("array<bigint>")).toDF("id", "code")
    valid_df = codes_df.filter(col("id").isNotNull() & (size("code") > 0))
    return materialize(valid_df.groupBy("id").agg(F.min("code").alias("code")))


def _search_shard(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("id")
    results = np.empty((len(queries), 2, min(k, len(shard))), np.int32)
    if results.size:
        codes = _codes_to_matrix(
            pa.concat_arrays([*queries["code"].chunks, *shard["code"].chunks])
        )
        index = MultiIndex(codes[len(queries) :])
        unique_queries, inverse = np.unique(
            codes[: len(queries)], axis=0, return_inverse=True
        )
        results[:] = np.array([index.nearest(code, k) for code in unique_queries])[
            inverse
        ]
    return pa.table(
        {
            "query_id": queries["id"].take(
                np.repeat(np.arange(len(queries)), results.shape[2])
            ),
            "neighbor_id": shard["id"].take(results[:, 0].ravel()),
            "distance": results[:, 1].ravel(),
        }
    )


def _codes_to_matrix(codes: pa.ListArray) -> np.ndarray:
    lengths = codes.value_lengths().to_numpy()
    matrix = np.zeros((len(codes), lengths.max()), np.int64)
    matrix[arrays.ragged_indices(lengths)] = codes.flatten().fill_null(0).to_numpy()
    return matrix.view(np.uint64)


class MultiIndex:
    """Index the distinct rows of a uint64 code matrix, with one hash table per segment."""

    def __init__(self, codes: np.ndarray):
        self._codes, inverse, self._copies = np.unique(
            codes, axis=0, return_inverse=True, return_counts=True
        )
        self._rows = np.argsort(inverse, stable=True)
        self._row_bounds = arrays.counts_to_offsets(self._copies)
        # With segments of log2(n) bits, each bucket holds about one code.
        target_width = max(len(self._codes).bit_length(), _MIN_SEGMENT_BITS)
        segments = np.array_split(
            np.arange(_WORD_BITS), math.ceil(_WORD_BITS / target_width)
        )
        self._tables = [
            _SegmentTable(self._codes, word, int(bits[0]), len(bits))
            for word in range(codes.shape[1])
            for bits in segments
        ]
        self._met = np.zeros(len(self._codes), bool)

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the ``k`` nearest rows, lower index first on ties."""
        code_ids, distances = self.covering(query, min(k, len(self._rows)))
        group_indices, offsets = arrays.ragged_indices(
            np.minimum(self._copies[code_ids], k)
        )
        rows = self._rows[self._row_bounds[code_ids][group_indices] + offsets]
        distances = distances[group_indices]
        top_k = np.lexsort((rows, distances))[:k]
        return rows[top_k], distances[top_k]

    def covering(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the code indices and distances within the smallest radius covering ``k`` rows."""
        row_counts_by_distance = np.zeros(len(query) * _WORD_BITS + 1, np.int64)
        code_ids, distances = [], []
        for search_radius in count():
            segment_radius, segment = divmod(search_radius, len(self._tables))
            candidates = self._tables[segment].at_distance(query, segment_radius)
            code_ids.append(candidates[~self._met[candidates]])
            self._met[candidates] = True
            distances.append(
                np.bitwise_count(self._codes[code_ids[-1]] ^ query).sum(1, np.int64)
            )
            np.add.at(row_counts_by_distance, distances[-1], self._copies[code_ids[-1]])
            if row_counts_by_distance[: search_radius + 1].sum() >= k:
                break
        code_ids = np.concatenate(code_ids)
        distances = np.concatenate(distances)
        self._met[code_ids] = False
        return (
            code_ids[distances <= search_radius],
            distances[distances <= search_radius],
        )


class _SegmentTable:
    """Hash table of code indices, keyed by a ``width``-bit segment of one word."""

    def __init__(self, codes: np.ndarray, word: int, first_bit: int, width: int):
        self._word = word
        self._first_bit = first_bit
        self._mask = 2**width - 1
        keys = self._key(codes)
        self._members = np.argsort(keys).astype(np.int32)
        self._bounds = arrays.counts_to_offsets(np.bincount(keys, minlength=2**width))
        popcounts = np.bitwise_count(np.arange(2**width))
        self._flips = [
            np.flatnonzero(popcounts == radius) for radius in range(width + 2)
        ]

    def _key(self, codes: np.ndarray) -> np.ndarray:
        return (codes[..., self._word] >> self._first_bit & self._mask).astype(np.int64)

    def at_distance(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Return the indices of codes whose segment is exactly ``radius`` bits from the query's."""
        keys = self._flips[radius] ^ self._key(query)
        bucket_indices, offsets = arrays.ragged_indices(
            self._bounds[keys + 1] - self._bounds[keys]
        )
        return self._members[self._bounds[keys][bucket_indices] + offsets]
