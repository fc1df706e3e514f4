import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm import corpus
from tests.plan_shapes import get_physical_plan
from tillwise.llm import queries
from tillwise.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    compute_shard_bounds,
)


def assert_balanced_contiguous_shards(rows, num_shards: int) -> None:
    counts = [Counter(row.shard for row in rows)[shard] for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.slot for row in rows] == [
        slot for count in counts for slot in range(count)
    ]
    sort_keys = [
        (row.curve_index, -1 if row.doc_id is None else row.doc_id) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_filter_on_either_skewed_dimension_prunes_most_shards(spark):
    grid = [
        (x * 32 + y, 1.5**x, f"name{y:02}") for x, y in product(range(32), repeat=2)
    ]
    df = corpus.table(spark, grid, doc_id="int", x="double", y="string")
    bounds = compute_shard_bounds(
        assign_hilbert_shards(df, ["x", "y"], 16), ["x", "y"]
    ).collect()
    assert sum(bbox.min_x <= 1.5**20 <= bbox.max_x for bbox in bounds) == 4
    assert sum(bbox.min_y <= "name03" <= bbox.max_y for bbox in bounds) == 4


def test_writes_all_documents_to_files_with_contiguous_slots(
    spark, medium_dir, tmp_path
):
    rows = queries.shard_documents(spark, medium_dir, tmp_path).collect()
    assert_balanced_contiguous_shards(rows, queries.NUM_SHARDS)
    texts = corpus.run_query("SELECT doc_id, encode(text) FROM documents", medium_dir)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file, columns=["slot"])["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))


def test_full_rows_are_shuffled_only_once(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir, "documents")
    probe_side_plan = get_physical_plan(
        assign_hilbert_shards(docs, ["source"], 4)
    ).partition("BroadcastExchange")[0]
    assert probe_side_plan.count("Exchange") == 1


def test_shards_are_balanced_when_all_rows_tie(spark):
    assert_balanced_contiguous_shards(
        assign_hilbert_shards(
            corpus.documents(spark, ["w"] * 500), ["lang"], 7
        ).collect(),
        7,
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_spread_across_partitions(spark, doc_id):
    input_rows = [(doc_id, "en")] * 2000 + [
        (n, "en" if n % 2 else "de") for n in range(2000)
    ]
    df = corpus.with_conflicting_columns(
        corpus.table(spark, input_rows, doc_id="int", lang="string")
    )
    rows = (
        assign_hilbert_shards(df, ["lang"], 7)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_balanced_contiguous_shards(rows, 7)
    assert Counter(row[:2] for row in rows) == Counter(input_rows)
    assert max(Counter(row.task for row in rows).values()) < len(input_rows) / 4


@pytest.mark.parametrize("shards", [3, 40])
def test_handles_edge_case_rows(spark, shards):
    rows = assign_hilbert_shards(
        corpus.create_edge_case_documents(spark), queries.SHARD_DIMENSIONS, shards
    ).collect()
    corpus.assert_input_rows_preserved(rows)
    assert_balanced_contiguous_shards(rows, shards)


def test_handles_empty_input(spark):
    assert (
        assign_hilbert_shards(corpus.documents(spark, []), ["lang"], 3).collect() == []
    )
