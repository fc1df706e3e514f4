import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tillwise.llm import quality, queries
from tillwise.llm.quality import fit_quality, grade_quality


def test_fit_recovers_known_cumulative_link_model_parameters():
    rng, num_rows = np.random.default_rng(0), 20_000
    x = rng.normal(size=(num_rows, 2)).astype(np.float32)
    levels = np.searchsorted(
        [-1.0, 0.5, 2.0], x @ [1.5, -0.7] + rng.logistic(size=num_rows)
    )
    sample = pa.table(
        {"features": [[3, 4]] * num_rows, "values": list(x), "label": levels + 1}
    )
    model = quality._fit_ordinal_regression(sample, np.arange(1, 5), 0.01)
    assert model.weights[3:5] == pytest.approx([1.5, -0.7], abs=0.06)
    assert model.thresholds == pytest.approx([-1.0, 0.5, 2.0], abs=0.06)


def test_grades_held_out_documents_accurately(spark, large_dir):
    labels = dict(corpus.run_query("SELECT doc_id, quality FROM labels", large_dir))
    rows = queries.quality_grades(spark, large_dir).filter("held_out").collect()
    keep_by_label = [
        [row.keep for row in rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    ]
    assert np.mean(keep_by_label[1]) >= 0.99 and np.mean(keep_by_label[0]) <= 0.05


def test_expected_grade_tracks_five_level_ratings_with_capped_training_sample(spark):
    texts = [
        f"{generate_text(n, 10 + n % 5 * 10)} {'BUY!! ' * (40 - n % 5 * 10)}"
        for n in range(400)
    ]
    ratings = [(n, 1 + n % 5) for n in range(300)] + [
        (None, 1),
        (1, None),
        (2, 9),
        (3, 4),
    ]
    docs = documents(spark, texts)
    ratings_df = corpus.table(spark, ratings, doc_id="int", grade="int")
    model = fit_quality(
        docs, ratings_df, range(1, 6), max_training_rows=250, max_training_values=8000
    )
    rows = grade_quality(docs.filter("doc_id >= 300"), model, least_grade=4).collect()
    assert (
        np.mean([abs(row.expected_grade - 1 - row.doc_id % 5) for row in rows]) < 0.25
    )
    assert np.mean([row.keep == (row.doc_id % 5 >= 3) for row in rows]) >= 0.97


def test_handles_edge_case_rows(spark):
    docs = corpus.create_edge_case_documents(spark)
    model = fit_quality(
        docs, docs.selectExpr("doc_id", "int(doc_id = 7) AS grade"), range(2)
    )
    rows = grade_quality(docs, model, least_grade=1).collect()
    corpus.assert_input_rows_preserved(rows)
    assert {row[-3:] for row in rows if not (row.text or "").strip()} == {
        (0.0, 0.0, False)
    }
    rated_text = max(row.text for row in rows if row.doc_id == 7)
    assert all(row.keep for row in rows if row.text == rated_text)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = fit_quality(empty_df, empty_df.selectExpr("doc_id", "0 AS grade"), range(3))
    assert grade_quality(empty_df, model, 1).collect() == []
    assert model.tails(pa.array(["text"]))[0] == pytest.approx(
        [1, 2 / 3, 1 / 3], abs=0.01
    )
