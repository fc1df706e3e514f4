import random

import pytest
from pyspark.sql.functions import array_join, raise_error

from tests.comparing import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import documents, reference_split_words
from tests.plan_shapes import assert_scalable, get_physical_plan
from tillwise.llm import licenses, queries, queries_sql
from tillwise.llm.license_templates import TEMPLATES, LicenseTemplate
from tillwise.llm.licenses import MAX_WORD_DRIFT, scan_licenses

MIT_NOTICE = next(
    template.text for template in TEMPLATES if template.name == "mit notice"
)


def test_finds_license_names_and_notices_at_correct_offsets(spark):
    expected = {
        "MIT license mit\nLICENSE": [(0, "mit name"), (2, "mit name")],
        "license mit; submit license, mit a license, MİT license, apache licenses": [],
        "a Lesser General Public License": [(1, "lgpl name"), (2, "gpl name")],
        f"(c) 2020 {MIT_NOTICE}": [(2, "mit notice")],
        MIT_NOTICE.replace("any person", "every natural or legal person"): [
            (0, "mit notice")
        ],
        MIT_NOTICE.replace("is hereby granted", "is hereby not granted"): [],
        MIT_NOTICE.replace("without restriction", "with restriction"): [],
    }
    result_rows = scan_licenses(documents(spark, expected)).collect()
    assert {
        row.text: [match[:2] for match in row.matches] for row in result_rows
    } == expected


def test_indexed_search_matches_brute_force(spark):
    template_words = "a b c d e f g h i j".split()
    rng = random.Random(4)

    def generate_noisy_words() -> list[str]:
        choices = (
            [[w]] * 9 + [[], ["x"], [w, rng.choice(template_words)]]
            for w in template_words * 2
        )
        return [word for options in choices for word in rng.choice(options)]

    def brute_force_matches(words: list[str]) -> dict[int, float]:
        best_coverage = {}
        for start in range(-20, len(words)):
            windows = [
                range(max(start + i, 0), start + i + MAX_WORD_DRIFT + 1)
                for i in range(10)
            ]
            n_matched = sum(
                any(words[i : i + 1] == [w] for i in window)
                for w, window in zip(template_words, windows)
            )
            phrase_offsets = [i for i in windows[3] if words[i : i + 2] == ["d", "e"]]
            if phrase_offsets and n_matched >= 8:
                best_coverage[phrase_offsets[0]] = max(
                    best_coverage.get(phrase_offsets[0], 0), n_matched / 10
                )
        return best_coverage

    docs = documents(spark, [" ".join(generate_noisy_words()) for _ in range(300)])
    result_rows = scan_licenses(
        docs, [LicenseTemplate("t", "t", " ".join(template_words), ("d e",))]
    ).collect()
    assert sum(len(row.matches) for row in result_rows) > 100
    for row in result_rows:
        expected = sorted(brute_force_matches(row.text.split()).items())
        assert [(match.word, match.coverage) for match in row.matches] == expected


def test_document_licenses_match_sql_in_single_native_scan(spark, medium_dir):
    result_df = queries.document_licenses(spark, medium_dir)
    rows = result_df.collect()
    expected = corpus.run_query(queries_sql.LICENSE_NAME_MENTIONS, medium_dir)
    assert_same_rows([row[:-2] for row in rows], expected)
    assert all(
        row.base_labels in row.labels and row.score == bool(row.labels) for row in rows
    )
    assert_scalable(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    assert get_physical_plan(result_df).count("regexp_extract_all") == 1


def test_ascii_templates_match_without_translate(spark):
    texts = [
        "É OK License",
        "O\N{KELVIN SIGN} License",
        "OK LİCENSE",
        None,
        "",
        "É OK License",
    ]
    result_df = scan_licenses(
        documents(spark, texts), [LicenseTemplate("ok", "ok", "OK License")]
    )
    assert [len(row.matches) for row in result_df.orderBy("doc_id").collect()] == [
        1,
        0,
        0,
        0,
        0,
        1,
    ]
    assert "translate" not in get_physical_plan(result_df)


def test_non_ascii_template_letters_are_case_sensitive(spark):
    docs = documents(spark, ["LICENCE ÉTAT", "licence état"])
    result_df = scan_licenses(docs, [LicenseTemplate("state", "state", "Licence État")])
    assert [len(row.matches) for row in result_df.orderBy("doc_id").collect()] == [1, 0]


def test_skips_voting_for_documents_without_keywords(spark, monkeypatch):
    def fail_if_evaluated(words, *_):
        return raise_error(array_join(words, " ")).cast("array<bigint>")

    monkeypatch.setattr(licenses, "_votes", fail_if_evaluated)
    texts = [None, "", "a copy of this documentation", "a copy of this documentation"]
    result_rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row[-2:] for row in result_rows] == [(0, []), (0, []), (5, []), (5, [])]


def test_match_tolerates_missing_rarest_word_outside_key_phrases(spark):
    docs = documents(spark, ["a b c d x", "a b c d x", "c d e"])
    result_df = scan_licenses(docs, [LicenseTemplate("t", "t", "a b c d e", ("a b",))])
    coverages = [
        [m.coverage for m in row.matches]
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert coverages == [[0.8], [0.8], []]


def test_handles_edge_case_rows(spark):
    result_rows = scan_licenses(corpus.create_edge_case_documents(spark)).collect()
    corpus.assert_input_rows_preserved(result_rows)
    assert all(
        row[-2:] == (len(reference_split_words(row.text)), []) for row in result_rows
    )


def test_counts_every_mention_in_long_text(spark):
    result_df = scan_licenses(documents(spark, ["MIT License. " * 20_000]))
    assert len(result_df.first().matches) == 20_000


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_key_phrase_not_in_template(spark):
    with pytest.raises(ValueError, match="broken"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("broken", "x", "a b c", ("c a",))]
        )
