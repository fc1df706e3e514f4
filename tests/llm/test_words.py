import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, reference_split_words
from tillwise.llm import arrays
from tillwise.llm.words import WORD_PATTERN, TokenizedTexts, tokenize_words

TEXTS = st.lists(
    st.none() | st.text("aAZz09 _-\x00\x7féÉİK 🧸", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_batch_tokenization_matches_per_text_reference(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [reference_split_words(text) for text in texts]
    flattened = [word for tokens in expected for word in tokens]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.strings.to_pylist() == flattened
    assert (
        len(set(zip(flattened, words.hashes())))
        == len(set(flattened))
        == len(set(words.hashes()))
    )


def test_tokenize_words_lowercases_only_ascii(spark):
    texts = [None, "", "MIT-Licence_2.0", "É K İ x 🧸"]
    rows = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(tokenize_words("text"))
        .collect()
    )
    assert [words for (words,) in rows] == [
        reference_split_words(text) for text in texts
    ]


def test_word_pattern_lists_all_separators_without_character_ranges(spark):
    assert "-" not in WORD_PATTERN
    texts = [
        None,
        "",
        " \n",
        *(f"a{chr(code_point)}b" for code_point in (*range(300), 0xFFFF, 0x10FFFF)),
    ] * 2
    rows = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(tokenize_words("text"))
        .collect()
    )
    assert [words for (words,) in rows] == [
        reference_split_words(text) for text in texts
    ]


def test_lower_all_preserves_word_counts_and_ascii_words(spark):
    characters = [
        chr(code_point).encode(errors="surrogatepass") for code_point in range(0x110000)
    ]
    # Intentionally malformed UTF-8 (synthetic test data).
    invalid_utf8 = b"A\xc3 B \xe2\x84 C \xf0D \x80 \xc1\x8b \xc3\xe2\x84\xaa E\xff"
    texts = [
        None,
        b"",
        invalid_utf8,
        *(b" ".join(characters[i::64]) for i in range(64)),
    ]
    docs = spark.createDataFrame([(text,) for text in texts], "text binary")
    text = docs.text.cast("string")
    for row in docs.select(
        tokenize_words(text), tokenize_words(text, lower_all=True)
    ).collect():
        default_words, lowercased_words = (
            [word if word.isascii() else None for word in words] for words in row
        )
        assert lowercased_words == default_words


def test_ngrams_do_not_span_texts_and_short_text_yields_one_ngram():
    words = TokenizedTexts(pa.array(["a b c d", "", "b a"]))
    ngrams, counts = words.grams(words.ids(), 3)
    assert (ngrams.tolist(), counts.tolist()) == (
        [[1, 2, 3], [2, 3, 4], [2, 1, 0]],
        [2, 0, 1],
    )


def test_rebatch_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"key": np.array(keys)})
        for keys in ([1, 2], [2], [], [2, 3, 3])
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_group(batches, ["key"])
    ]
    assert rebatched == [[1], [2, 2, 2], [3, 3]]
