import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import documents, reference_split_words, generate_text
from tillwise.llm import jaccard_join, jaccard_tiles, queries
from tillwise.llm.components import connected_components
from tillwise.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tillwise.llm.jaccard_tiles import JaccardSimilarity
from tillwise.operators import skew


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = reference_split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    clusters, link_counts = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for a, b in combinations(texts, 2):
        n_shared = len(shingles[a] & shingles[b])
        if 5 * n_shared >= 4 * (len(shingles[a]) + len(shingles[b]) - n_shared):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if b not in clusters[a]:
                clusters |= dict.fromkeys(
                    clusters[a] | clusters[b], clusters[a] | clusters[b]
                )
    return [(doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in texts]


def mutate_text(text: str, rng: random.Random) -> str:
    words = text.split()
    for _ in range(rng.randint(0, 3)):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("sliced", [False, True])
def test_links_and_clusters_match_brute_force_near_threshold(
    spark, monkeypatch, sliced
):
    rng = random.Random(3)
    chain_words = generate_text(1, 400).split()
    texts = [
        *(mutate_text(generate_text(seed % 3, 120), rng) for seed in range(150)),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 290, 9)),
        *(f"{generate_text(50, 70)} {generate_text(60 + n, n)}" for n in range(1, 40)),
        "a b c d e f g h",
        "a b c d e f g h i",
        "Two Words",
        "two, words!",
    ]
    rng.shuffle(texts)
    if sliced:
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    result_df = cluster_near_duplicates(
        documents(spark, texts), words_per_slice=10_000 if sliced else 10**6
    )
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert_same_rows(result_df.select("doc_id", "class_id", "n_links"), expected)


def test_cluster_id_is_correct_when_only_link_spans_slices(spark):
    texts = [generate_text(n // 2, 100 + n % 2) for n in range(40)]
    result_df = cluster_near_duplicates(documents(spark, texts), words_per_slice=1)
    assert_same_rows(
        result_df.select("doc_id", "class_id"), [(n, n - n % 2) for n in range(40)]
    )


def test_links_large_dense_cluster_without_all_pairs_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_linked = jaccard_join._linked
    base_text = generate_text(1, 100)

    def spy_linked(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_linked(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_linked", spy_linked)
    docs = spark.range(5000).selectExpr("id AS doc_id", f"'{base_text} ' || id AS text")
    result_df = cluster_near_duplicates(docs).groupBy("class_id", "n_links").count()
    assert_same_rows(result_df, [(0, 4999, 5000)])
    assert sum(tile_row_counts) < 2 * 5000


def test_deduplicating_loosely_similar_texts_keeps_min_id_per_cluster(spark):
    rng = random.Random(5)
    texts = [mutate_text(f"{generate_text(1, 80)} {n}", rng) for n in range(900)]
    deduplicated_df = drop_near_duplicates(documents(spark, texts)).select("doc_id")
    assert_same_rows(
        deduplicated_df,
        {(min_id,) for _, min_id, _ in brute_force_clusters(dict(enumerate(texts)))},
    )


def test_near_duplicate_classes_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(corpus.run_query("SELECT doc_id, text FROM documents", data_dir))
    assert_same_rows(
        queries.near_duplicate_classes(spark, data_dir), brute_force_clusters(texts)
    )


def test_pruning_bound_is_where_posterior_crosses_tolerance():
    similarity = JaccardSimilarity(tolerance=1e-4)
    grid = np.linspace(0, 1, 200_001)

    def posterior(n_matches: int) -> float:
        density = grid**n_matches * (1 - grid) ** (64 - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = similarity.least_matches(64)
    assert posterior(min_matches - 1) < 1e-4 <= posterior(min_matches)


def test_pruning_drops_dissimilar_candidate_before_fetching_text():
    texts = pa.array(
        [
            generate_text(1, 200),
            generate_text(1, 195),
            f"{generate_text(1, 80)} {generate_text(2, 120)}",
        ]
    )
    tile_columns = dict.fromkeys(
        ["band", "bucket", "low_slice", "high_slice", "slice"], [0, 0, 0]
    )
    signatures = jaccard_tiles.sketch(5, texts).field("signature")
    batch = pa.record_batch(
        tile_columns | {"node": [0, 1, 2], "core": [0, 1, 2], "signature": signatures}
    )
    (pruned_batch,) = jaccard_tiles.prune(JaccardSimilarity(), [batch])
    assert pruned_batch["node"].to_pylist() == [0, 1]


def test_handles_edge_case_rows(spark):
    result_rows = cluster_near_duplicates(
        corpus.create_edge_case_documents(spark)
    ).collect()
    corpus.assert_input_rows_preserved(result_rows)
    assert all(row.class_id == row.doc_id for row in result_rows)
    assert [row.text for row in result_rows if row.n_links] == [
        generate_text(7, 60)
    ] * 2


def test_keeps_one_row_per_cluster(spark):
    base_text = generate_text(1, 100)
    rows = [
        (3, base_text),
        (3, base_text),
        (None, base_text),
        (4, f"{base_text} more"),
        (5, None),
        (6, None),
        (7, "x"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, doc_id="bigint", text="string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(3,), (5,), (6,), (7,)])


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    result_df = connected_components(corpus.table(spark, edges, a="int", b="int"))
    expected_star_rows = [(node, 100) for node in (*range(101, 130), 200)]
    assert_same_rows(
        result_df, [(node, 0) for node in range(1, 60)] + expected_star_rows
    )
