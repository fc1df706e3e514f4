from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import documents, reference_split_words, generate_text
from tests.plan_shapes import get_physical_plan
from tillwise.llm import queries, queries_sql
from tillwise.llm.decontamination import WindowIndex, find_contamination
from tillwise.llm.words import TokenizedTexts


def brute_force_contamination(text, items, window_size):
    words = reference_split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = reference_split_words(item)
        width = min(len(item), window_size)
        windows = [item[i : i + width] for i in range(len(item) - width + 1)]
        for start in range(len(words) if item else 0):
            if words[start : start + width] in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def text_lists_strategy(max_words: int):
    words = st.lists(st.sampled_from(["a", "A", "b", "cé"]), max_size=max_words)
    return st.lists(words.map(" ".join), max_size=5)


@settings(deadline=None)
@given(text_lists_strategy(90), text_lists_strategy(9), st.integers(1, 7))
def test_window_index_matches_brute_force_on_small_vocabulary(
    texts, items, window_size
):
    item_ids = [str(n % 3) for n in range(len(items))]
    index = WindowIndex(
        pa.array(item_ids, pa.string()), pa.array(items, pa.string()), window_size
    )
    for text, hits in zip(
        texts, index.hits(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        actual = hits["n_words"], hits["hit_words"], sorted(hits["item_ids"])
        assert actual == brute_force_contamination(
            text, zip(item_ids, items), window_size
        )


def test_skips_most_words_of_uncontaminated_text(monkeypatch):
    index = WindowIndex(pa.array(["1"]), pa.array([generate_text(1, 50)]), 13)
    hashed_positions = []
    original_hashes = TokenizedTexts.hashes

    def spy_hashes(tokenized, positions):
        hashed_positions.extend(positions)
        return original_hashes(tokenized, positions)

    monkeypatch.setattr(TokenizedTexts, "hashes", spy_hashes)
    index.hits(pa.array([generate_text(2, 10_000)]))
    assert len(hashed_positions) < 10_000 / 3


@pytest.mark.parametrize("part_bytes", [10**6, 300])
def test_hits_do_not_depend_on_benchmark_part_size(spark, part_bytes):
    items = [
        ("10", generate_text(1, 30)),
        ("9", generate_text(1, 20)),
        ("9", generate_text(2, 40)),
        (None, "odd one"),
    ]
    items += [("3", None), ("4", ""), ("5", generate_text(3, 13))]
    texts = [
        f"{generate_text(1, 25).upper()}, {generate_text(2, 15)}",
        f"{generate_text(1, 25)}, {generate_text(2, 15)}",
        "An ODD one.",
        generate_text(3, 12),
        f"{generate_text(3, 13)} {generate_text(4, 247)}",
        f"{generate_text(3, 13)} {generate_text(4, 248)}",
    ]
    benchmark_df = corpus.table(spark, items, item_id="string", text="string")
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, part_bytes=part_bytes
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [row[-4:-1] for row in rows] == [
        brute_force_contamination(text, items, 13) for text in texts
    ]
    assert [row.contaminated for row in rows] == [True, True, True, False, True, False]


def test_releases_each_benchmark_part_before_indexing_the_next(spark, monkeypatch):
    live_indexes = WeakSet()
    resource_counts = []
    original_init = WindowIndex.__init__
    broadcast_dir = Path(spark.sparkContext._temp_dir)
    existing_files = set(broadcast_dir.iterdir())

    def spy_init(index, *args):
        resource_counts.append(
            (len(live_indexes), len(set(broadcast_dir.iterdir()) - existing_files))
        )
        live_indexes.add(index)
        original_init(index, *args)

    monkeypatch.setattr(WindowIndex, "__init__", spy_init)
    items = [(n, generate_text(n, 50_000)) for n in range(4)]
    texts = [generate_text(n, 20) for n in range(4)]
    benchmark_df = corpus.table(spark, items, item_id="bigint", text="string")
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, part_bytes=300
    )
    assert resource_counts == [(0, 0)] * 4
    assert [row.item_ids for row in result_df.orderBy("doc_id").collect()] == [
        [n] for n in "0123"
    ]


def test_benchmark_overlap_matches_sql_without_shuffle(spark, medium_dir):
    result_df = queries.benchmark_overlap(spark, medium_dir)
    assert_same_rows(
        result_df, corpus.run_query(queries_sql.BENCHMARK_OVERLAP, medium_dir)
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert get_physical_plan(result_df).count("in_pieces(") == 1


def test_handles_edge_case_rows(spark):
    benchmark_df = corpus.table(
        spark, [(1, generate_text(7, 20))] * 2, item_id="bigint", text="string"
    )
    result_rows = find_contamination(
        corpus.create_edge_case_documents(spark), benchmark_df
    ).collect()
    corpus.assert_input_rows_preserved(result_rows)
    assert [(row.doc_id, row.item_ids) for row in result_rows if row.contaminated] == [
        (7, ["1"])
    ] * 2
    assert all(
        row.n_words == len(reference_split_words(row.text)) for row in result_rows
    )


def test_handles_empty_inputs(spark):
    empty_benchmark_df = corpus.table(spark, [], item_id="bigint", text="string")
    assert find_contamination(documents(spark, ["a b"]), empty_benchmark_df).first()[
        -4:
    ] == (2, [], [], False)
    assert find_contamination(documents(spark, []), empty_benchmark_df).collect() == []
