from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpus
from tillwise.llm import queries
from tillwise.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir, "documents")
    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, medium_dir))
        rows_by_stage[name] = docs.collect()
    high_quality, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in rows) for rows in rows_by_stage.values()
    )

    labels = corpus.run_query("SELECT doc_id, quality FROM labels", medium_dir)
    assert sum(
        (doc_id in high_quality) == label for doc_id, label in labels
    ) >= 0.99 * len(labels)
    assert deduplicated < high_quality
    assert len({row.text for row in rows_by_stage["near_duplicates"]}) == len(
        deduplicated
    )
    contaminated_rows = (
        queries.benchmark_overlap(spark, medium_dir).filter("contaminated").collect()
    )
    assert (
        set(decontaminated)
        == set(deduplicated) - {row.doc_id for row in contaminated_rows}
        != set(deduplicated)
    )
    assert set(mixed) < set(decontaminated) and set(mixed.values()) == {1, 2, 3}
    assert sharded == mixed
    assert (
        len({(row.shard, row.slot) for row in rows_by_stage["sharding"]})
        == mixed.total()
    )
    assert sorted(corpus_pipeline.run(spark, medium_dir).collect()) == sorted(
        rows_by_stage["sharding"]
    )


@pytest.mark.parametrize(
    ("name", "null_texts", "rows_of_7"),
    [
        ("quality", 0, 3),
        ("near_duplicates", 2, 2),
        ("decontamination", 2, 3),
        ("mixing", 2, 9),
        ("sharding", 2, 3),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, medium_dir, name, null_texts, rows_of_7
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = corpus.create_edge_case_documents(spark).selectExpr(
        "*", "1 keep", "2 contaminated", "3 copies"
    )
    result_df = stage(spark, docs, medium_dir)
    assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
    rows = result_df.collect()
    assert {row[: len(docs.columns)] for row in rows} <= set(docs.collect())
    assert sum(row.text is None for row in rows) == null_texts
    assert sum(row.doc_id == 7 for row in rows) == rows_of_7
    assert stage(spark, docs.limit(0), medium_dir).collect() == []
