"""License detection using a positional inverted index of each template's rarest words.

A template matches at a start position if enough of its words, and each of its key phrases in full,
appear at their expected position or up to `MAX_WORD_DRIFT` words later. This tolerates some
substituted or inserted words.

One pass computes the document frequency of each template word. Each template then indexes only its
words with the highest inverse document frequency: two more than a match is allowed to miss. Every
match therefore has two indexed words that vote for the same start position, and only those
candidates are verified. A document is skipped unless it contains the rarest key phrase word of at
least one template. The frequencies affect only performance, never the result.

Only built-in Spark expressions are used, and documents are not shuffled.
"""

import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    arrays_overlap,
    col,
    exists,
    explode_outer,
    flatten,
    floor,
    forall,
    get,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillwise.functions.literals import array_literal
from tillwise.llm.frames import pack, unpack
from tillwise.llm.license_templates import TEMPLATES, LicenseTemplate
from tillwise.llm.words import WORD_PATTERN, tokenize_words

MAX_WORD_DRIFT = 3
MIN_MATCH_PERCENT = 80

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match_percent: int = MIN_MATCH_PERCENT,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``matches``, an array of every occurrence of the ``templates``.

    A match is a struct of ``word`` (the 0-based position of its first key phrase), ``template``,
    ``label`` and ``coverage``, the fraction of the template's words found, which must reach
    ``min_match_percent``. Matches are sorted by position, with ties broken by template name.

    Null or empty text has no words and no matches, and long texts are scanned in full. Duplicate
    rows each get their own result. Empty input returns an empty DataFrame.
    """
    entries = [_compile_template(template, min_match_percent) for template in templates]
    vocabulary = sorted({word for entry in entries for word in entry["words"]})
    # Words are only counted and compared with the vocabulary, so case matters only for its letters.
    lower_all = all(word.isascii() for word in vocabulary)
    rows = pack(docs, words=tokenize_words(col(text_col).cast("string"), lower_all))
    doc_freqs = _document_frequencies(rows, vocabulary)
    votes = _votes(col("words"), _build_postings(entries, doc_freqs), len(entries))
    may_match = _contains_rarest_keyword(col("words"), entries, doc_freqs)

    # Each step is a column that the next references twice, so Spark evaluates it once per row.
    votes_df = rows.withColumn("votes", when(may_match, votes).otherwise(array()))
    candidates = array_distinct(
        F.filter("votes", lambda vote, i: get("votes", i + 1) == vote)
    )
    verified_df = votes_df.withColumn(
        "found", _verify_candidates(col("words"), candidates, entries)
    )

    def is_best_at_position(match: Column, i: Column) -> Column:
        next_match = get("found", i + 1)
        return ~(
            next_match.word.eqNullSafe(match.word)
            & next_match.template.eqNullSafe(match.template)
        )

    output_cols = {
        "n_words": size("words").cast("bigint"),
        "matches": F.filter("found", is_best_at_position),
    }
    return unpack(verified_df.withColumns(output_cols), *output_cols)


def _compile_template(template: LicenseTemplate, min_match_percent: int) -> dict:
    """Tokenize a template, locate its key phrases and compute how many words a match requires."""
    words, *phrases = (
        re.findall(WORD_PATTERN, text.translate(_ASCII_LOWERCASE_TABLE))
        for text in (template.text, *(template.key_phrases or [template.text]))
    )
    offsets = [
        next(
            (i for i in range(len(words)) if words[i : i + len(phrase)] == phrase), None
        )
        for phrase in phrases
    ]
    if len(words) < 2 or None in offsets or not all(phrases):
        raise ValueError(
            f"{template.name} needs two words, and key phrases from its own text"
        )
    return {
        "name": template.name,
        "label": template.label,
        "words": words,
        "needed": max(2, -(-len(words) * min_match_percent // 100)),
        "phrases": [
            {"place": offset, "words": phrase}
            for offset, phrase in zip(offsets, phrases)
        ],
    }


def _document_frequencies(rows: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    vocab_words = array_intersect("words", array_literal(vocabulary, "string"))
    return dict(
        rows.select(explode_outer(vocab_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )


def _contains_rarest_keyword(
    words: Column, entries: Sequence[dict], doc_freqs: Mapping[str, int]
) -> Column:
    """Check whether a document has any template's rarest key phrase word, as a match requires."""
    keyword_lists = (
        [w for phrase in entry["phrases"] for w in phrase["words"]] for entry in entries
    )
    rarest = {
        min(keywords, key=lambda word: doc_freqs.get(word, 0))
        for keywords in keyword_lists
    }
    return arrays_overlap(words, array_literal(sorted(rarest), "string"))


def _build_postings(
    entries: Sequence[dict], doc_freqs: Mapping[str, int]
) -> dict[str, list[int]]:
    """Map each indexed word to the votes it casts when it appears at position 0 of a document.

    A vote encodes a start position and a template as ``start * len(entries) + template_idx``.
    """
    postings = defaultdict(list)
    for template_idx, entry in enumerate(entries):
        rarest = sorted(
            enumerate(entry["words"]), key=lambda item: doc_freqs.get(item[1], 0)
        )
        for offset, word in rarest[: len(rarest) - entry["needed"] + 2]:
            starts = range(-offset - MAX_WORD_DRIFT, -offset + 1)
            postings[word] += [start * len(entries) + template_idx for start in starts]
    return postings


def _votes(
    words: Column, postings: Mapping[str, list[int]], n_templates: int
) -> Column:
    """Return the sorted votes of all indexed words in a document."""
    index = map_from_arrays(
        array_literal(postings, "string"),
        array_literal(postings.values(), "array<bigint>"),
    )

    def lookup_votes(word: Column, pos: Column) -> Column:
        votes = transform(
            index[word], lambda vote: vote + pos.cast("bigint") * n_templates
        )
        return when(word.isin(*postings), votes)

    return sort_array(flatten(array_compact(transform(words, lookup_votes))))


def _verify_candidates(
    words: Column, candidates: Column, entries: Sequence[dict]
) -> Column:
    """Check each candidate start position against its template and return the sorted matches."""
    catalog = array_literal(
        entries,
        "struct<name: string, label: string, words: array<string>, needed: int,"
        " phrases: array<struct<place: int, words: array<string>>>>",
    )

    def get_allowed_positions(expected_pos: Column) -> Column:
        return F.filter(
            sequence(expected_pos, expected_pos + MAX_WORD_DRIFT), lambda pos: pos >= 0
        )

    def verify_candidate(candidate: Column) -> Column:
        entry = catalog[pmod(candidate, lit(len(entries))).cast("int")]
        start = floor(candidate / len(entries)).cast("int")

        def find_phrase_positions(phrase: Column) -> Column:
            return F.filter(
                get_allowed_positions(start + phrase.place),
                lambda pos: F.slice(words, pos + 1, size(phrase.words)) == phrase.words,
            )

        def is_word_present(word: Column, offset: Column) -> Column:
            return exists(
                get_allowed_positions(start + offset),
                lambda pos: get(words, pos).eqNullSafe(word),
            )

        n_matched = size(F.filter(entry.words, is_word_present))
        has_phrases = forall(
            entry.phrases, lambda phrase: size(find_phrase_positions(phrase)) > 0
        )
        match = struct(
            array_min(find_phrase_positions(entry.phrases[0]))
            .cast("bigint")
            .alias("word"),
            entry["name"].alias("template"),
            entry.label.alias("label"),
            (n_matched / size(entry.words)).alias("coverage"),
        )
        return when(has_phrases & (n_matched >= entry.needed), match)

    return sort_array(array_compact(transform(candidates, verify_candidate)))
