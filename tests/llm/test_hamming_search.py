import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm import corpus
from tillwise.llm import hamming_search, queries
from tillwise.llm.hamming_search import (
    MultiIndex,
    find_nearest_neighbors,
    binary_quantize,
)


def brute_force_neighbors(query_codes: dict, codes: dict, k: int) -> list[tuple]:
    return [
        (query_id, rank, neighbor_id, distance)
        for query_id, query in query_codes.items()
        for rank, (distance, neighbor_id) in enumerate(
            sorted(
                ((query ^ code).bit_count(), vec_id) for vec_id, code in codes.items()
            )[:k],
            start=1,
        )
    ]


@pytest.mark.parametrize("rows", [1, 7, 3000])
@pytest.mark.parametrize("words", [1, 2])
def test_multi_index_matches_brute_force_with_ties_and_duplicates(rows, words):
    rng = np.random.default_rng(rows)
    codes = rng.integers(0, 2**64, (rows, words), np.uint64)
    codes[::3] = codes[0]
    index = MultiIndex(codes)
    for query in [codes[0], ~codes[0], *rng.integers(0, 2**64, (20, words), np.uint64)]:
        distances = np.bitwise_count(codes ^ query).sum(axis=1)
        nearest_indices = np.argsort(distances, stable=True)[:10]
        assert np.array_equal(
            index.nearest(query, 10), [nearest_indices, distances[nearest_indices]]
        )


def test_search_stops_early_for_close_neighbor(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 2**64, (5000, 1), np.uint64)
    probed_radii = []
    original_at_distance = hamming_search._SegmentTable.at_distance

    def spy_at_distance(table, query, radius):
        probed_radii.append(radius)
        return original_at_distance(table, query, radius)

    monkeypatch.setattr(hamming_search._SegmentTable, "at_distance", spy_at_distance)
    assert np.array_equal(MultiIndex(codes).nearest(codes[9] ^ 0b101, 1), [[9], [2]])
    assert probed_radii == [0, 0, 0]


def test_nearest_embeddings_match_brute_force(spark, large_dir):
    vectors = corpus.run_query("SELECT vec_id, embedding FROM embeddings", large_dir)
    codes = {
        vec_id: sum((x > 0) << i for i, x in enumerate(vector))
        for vec_id, vector in vectors
    }
    query_codes = {vec_id: code for vec_id, code in codes.items() if vec_id % 100 == 0}
    assert_same_rows(
        queries.nearest_embeddings(spark, large_dir),
        brute_force_neighbors(query_codes, codes, 10),
    )


def test_handles_edge_case_rows_across_shards_and_blocks(spark):
    codes = {n: n * 37 % 16 for n in range(30)} | {30: 1 << 64}
    rows = [(vec_id, [code] if code < 16 else [0, 1]) for vec_id, code in codes.items()]
    rows += [rows[0], (1, [15]), (None, [0]), (31, None), (32, [])]
    codes_df = corpus.with_conflicting_columns(
        corpus.table(spark, rows, n="int", code="array<bigint>")
    )
    result_df = find_nearest_neighbors(
        codes_df, codes_df, 4, "n", rows_per_shard=4, queries_per_block=9
    )
    assert_same_rows(result_df, brute_force_neighbors(codes, codes, 4))


def test_handles_empty_inputs(spark):
    single_row_df = corpus.table(spark, [(1, [5])], id="int", code="array<bigint>")
    assert (
        find_nearest_neighbors(single_row_df, single_row_df.limit(0), 3).collect() == []
    )
    assert (
        find_nearest_neighbors(single_row_df.limit(0), single_row_df, 3).collect() == []
    )


def test_binary_quantize_encodes_signs_for_any_vector_length(spark):
    vectors = [None, [], [1.0, -1.0, None, math.nan, 0.0, 2.0], [-1.0] * 63 + [1.0] * 3]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "v array<float>"
    )
    codes = [code for (code,) in vectors_df.select(binary_quantize("v")).collect()]
    assert codes == [None, None, [0b100001], [-(2**63), 3]]
