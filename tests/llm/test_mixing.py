import math
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.plan_shapes import assert_scalable
from tillwise.llm import mixing, queries
from tillwise.llm.mixing import mix_sources, explode_copies, compute_source_targets
from tillwise.operators import skew


def assert_balanced(rows) -> None:
    by_source = defaultdict(list)
    for row in rows:
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        target = source_rows[0].target
        max_size = max(row.size for row in source_rows)
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert sum(row.size * row.rate for row in source_rows) == pytest.approx(
            target, abs=0.51
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max_size / 2 + 1
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-9 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_shortfall_of_capped_sources_is_redistributed_iteratively():
    sizes = {"a": 2, "b": 10, "c": 88, "empty": 0, "unlisted": 0}
    targets = compute_source_targets(
        sizes, {"a": 2, "b": 1, "c": 1, "empty": 4}, 100, 3
    )
    assert targets == {"a": 6, "b": 30, "c": 64, "empty": 0, "unlisted": 0}


def test_mix_meets_targets_regardless_of_partitioning_and_join_strategy(
    spark, medium_dir, monkeypatch
):
    docs = queries.read_corpus_table(spark, medium_dir, "documents")
    result_df = queries.source_mix(spark, medium_dir)
    assert_scalable(result_df)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    repartitioned_rows = mix_sources(
        docs.repartition(7), queries.cyclic_weights
    ).collect()
    assert_balanced(repartitioned_rows)
    assert all(row.size == len(row.text.encode().split()) for row in repartitioned_rows)
    sampled_sizes = [(row.doc_id, row.size * row.copies) for row in repartitioned_rows]
    assert_same_rows(result_df.select("doc_id", "taken"), sampled_sizes)


def test_handles_extreme_weights_and_many_equal_sized_documents(spark):
    docs = documents(
        spark, ["w " * (5 if n % 4 == 0 else n * n % 997) for n in range(800)], "abcd"
    )
    sizes = {"a": 1000, "b": sum(n * n % 997 for n in range(1, 800, 4))}
    weights = {"a": 1370, "b": 2.999 * sizes["b"], "c": 50}
    total = 1000 + sum(n * n % 997 for n in range(800) if n % 4)
    mixed_df = mix_sources(docs, weights, share=sum(weights.values()) / total)
    rows = mixed_df.collect()
    assert_balanced(rows)
    assert {row.source: row.target for row in rows} == pytest.approx(weights | {"d": 0})
    expected = [(row.doc_id,) for row in rows for _ in range(row.copies)]
    assert_same_rows(explode_copies(mixed_df).select("doc_id"), expected)


@pytest.mark.parametrize("doc_id", [7, None])
def test_copy_counts_of_heavily_duplicated_row_round_both_up_and_down(spark, doc_id):
    duplicate_rows = [(doc_id, "w " * 20, "en", "a", 40)] * 900
    unique_rows = [(n, "w " * (5 + n % 50), "en", "b", 40) for n in range(100, 1900)]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, duplicate_rows + unique_rows, **corpus.DOCUMENT_SCHEMA)
    )
    rows = mix_sources(docs, {"a": 1, "b": 6}).collect()
    assert_balanced(rows)
    assert_same_rows(
        [row[: len(corpus.DOCUMENT_SCHEMA)] for row in rows],
        duplicate_rows + unique_rows,
    )


def test_handles_edge_case_rows(spark):
    seen_sources = []

    def get_weights(sources):
        seen_sources.extend(sources)
        return queries.cyclic_weights(sources)

    rows = mix_sources(corpus.create_edge_case_documents(spark), get_weights).collect()
    corpus.assert_input_rows_preserved(rows)
    assert seen_sources == ["a", "b", None]
    assert_balanced(rows)
    assert {row.copies for row in rows if not row.size} == {1}
    assert {row.copies for row in rows if row.size == 60} == {3}


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), {"a": 1}).collect() == []


def test_raises_instead_of_collecting_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="2 sources at most"):
        mix_sources(documents(spark, ["w"] * 3, "abc"), {"a": 1})
