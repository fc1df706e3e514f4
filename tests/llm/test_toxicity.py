"""Tests for toxicity scoring. All abusive text in this module is synthetic test data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tillwise.llm import queries
from tillwise.llm.toxicity import (
    NUM_FOLDS,
    extract_dense_features,
    fit_toxicity,
    score_toxicity,
)


def test_extracts_expected_dense_features():
    lexicon = pa.table({"term": ["blorf"], "strengths": [[0.0] + [0.8] * NUM_FOLDS]})
    texts = pa.array(["YOU big 1d10t!!", "Blorf and you", "blorf", None])
    features = extract_dense_features(
        texts, lexicon, np.array([NUM_FOLDS, NUM_FOLDS, 0, NUM_FOLDS])
    )
    expected = {
        "insult_density": [1 / 3, 0, 0, 0],
        "word_weight": [0, 0.8, 0, 0],
        "second_person_proximity": [0.5, 0.5, 0, 0],
        "capital_rate": [3 / 16, 1 / 14, 0, 0],
        "exclamation_rate": [2 / 16, 0, 0, 0],
        "obfuscation_rate": [1 / 3, 0, 0, 0],
    }
    for name, values in expected.items():
        assert features[name] == pytest.approx(values), name


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    labels = dict(corpus.run_query("SELECT doc_id, toxic FROM labels", large_dir))
    rows = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    labeled_rows = [
        (labels[row.doc_id], *row[-2:]) for row in rows if row.doc_id in labels
    ]
    y_true, y_score, y_pred = np.array(labeled_rows).T
    assert y_pred[y_true == 1].mean() >= 0.85 and y_pred[y_true == 0].mean() <= 0.01
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.02)


def test_learns_unknown_slur_and_scores_edge_case_rows(spark):
    texts = [
        f"{generate_text(n, 30)} {'blorf' * (n % 4 == 0)} {generate_text(-n, 20)}"
        for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (2, 7),
    ]
    docs = documents(spark, texts)
    model = fit_toxicity(
        docs, corpus.table(spark, labels, doc_id="int", toxic="int"), 200
    )
    held_out_rows = score_toxicity(docs.filter("doc_id >= 240"), model).collect()
    assert all(row.predicted == (row.doc_id % 4 == 0) for row in held_out_rows)

    edge_case_rows = score_toxicity(
        corpus.create_edge_case_documents(spark), model
    ).collect()
    corpus.assert_input_rows_preserved(edge_case_rows)
    assert all(0 <= row.score < 0.5 for row in edge_case_rows)
    long_doc_df = documents(spark, [f"{generate_text(1, 100_000)} BL0RF"])
    assert score_toxicity(long_doc_df, model).first().predicted == 1


def test_lexicon_includes_all_predictive_terms_regardless_of_size(spark):
    slurs = ["".join(letters) for letters in product("bcfgjkqv", repeat=5)]
    texts = [
        f"{' '.join(slurs)} {suffix}" for suffix in ("one", "two zorp", "three zorp")
    ]
    docs = documents(spark, texts)
    lexicon = fit_toxicity(docs, docs.selectExpr("doc_id", "1 AS toxic")).lexicon
    assert len({*slurs, "zorp"} - set(lexicon["term"].to_pylist())) == 0
    weakest_term_features = extract_dense_features(
        pa.array(["zorp"]), lexicon, np.array([NUM_FOLDS])
    )
    assert weakest_term_features["word_weight"] == pytest.approx([1 / 3])


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(empty_df, empty_df.selectExpr("doc_id", "1 AS toxic"))
    assert score_toxicity(empty_df, model).collect() == []
    assert score_toxicity(documents(spark, ["any text"]), model).first()[-2:] == (
        0.0,
        0,
    )
