"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

The features are the match densities of three lexicons (known insults, plus words and stems learned
from the labels), the proximity of abusive words to second-person pronouns, and the rates of capital
letters, punctuation and obfuscation. The trees and the calibration use Spark ML.

A lexicon overfits the rows it was learned from. To avoid target leakage, the training rows are
split into folds and each row's features use the out-of-fold lexicon. One fold is held out from the
trees for calibration.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    explode_outer,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    sqrt,
)

from tillwise.functions.draws import DEFAULT_SEED
from tillwise.llm import arrays
from tillwise.llm.frames import sample_labelled_texts, pack, batched_text_udf, unpack
from tillwise.llm.words import TokenizedTexts, make_translation_table
from tillwise.sources.scratch import materialize, release_materialized
from tillwise.sources.tables import create_constant_table

MAX_TRAINING_ROWS = 40_000
NUM_FOLDS = 5
TREES, TREE_DEPTH = 16, 3

# Built-in lexicon of common English insults and profanity, independent of the training data.
INSULTS = (
    "asshole bastard bitch cretin dumb dumbass fool fuck fucking idiot idiots imbecile jerk loser "
    "losers moron morons pathetic scum shit stupid worthless"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself u ur du dich dir dein tu toi vous tú usted".split()
)
# Characters substituted for letters to evade word filters.
LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}

_STEM_LENGTH = 5
_MIN_TERM_STRENGTH = 0.3
_ROWS_PER_TRAINING_TASK = 10_000
_NORMALIZING_ALPHABET = make_translation_table(
    string.ascii_letters + string.digits, LEETSPEAK_MAP
)
_OBFUSCATION_PATTERN = f"[A-Za-z][{''.join(LEETSPEAK_MAP)}$*#]+[A-Za-z]"
_RATE_CHAR_CLASSES = (string.ascii_uppercase, "!?", string.punctuation)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model: the learned lexicon, the trees and their calibration.

    ``lexicon`` has one row per ``term`` (stems end in a hyphen). Its ``strengths`` column holds one
    out-of-fold estimate per fold, followed by the estimate from all folds.
    """

    lexicon: pa.Table
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on ``labels``, a table of ids and ``toxic`` (0 or 1).

    Trains on a deterministic sample of at most ``max_training_rows`` labelled documents. Null ids,
    labels and texts are ignored. Duplicate ids or texts count once, as toxic if any of their labels
    is toxic. The empty string is always added as a negative example, so with no labels every score
    is 0.
    """
    spark = docs.sparkSession
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    sample_df = sample_labelled_texts(
        docs, valid_labels, id_col, text_col, "toxic", max_training_rows
    )
    folds_df = sample_df.withColumn("fold", pmod(F.hash("text"), lit(NUM_FOLDS)))
    empty_text_df = create_constant_table(
        spark,
        [("", 0, fold) for fold in range(NUM_FOLDS)],
        text="string",
        label="int",
        fold="int",
    )
    examples = materialize(folds_df.union(empty_text_df))
    lexicon = _learn_lexicon(examples)

    features = _feature_column(
        spark.sparkContext.broadcast(lexicon), col("text"), col("fold")
    )
    features_df = materialize(
        examples.select("label", "fold", features.alias("features"))
    )
    release_materialized(examples)
    num_partitions = max_training_rows // _ROWS_PER_TRAINING_TASK + 1
    features_df = features_df.coalesce(num_partitions).withColumn(
        "features", array_to_vector(col("features"))
    )
    classifier = GBTClassifier(
        maxIter=TREES, maxDepth=TREE_DEPTH, maxBins=128, seed=DEFAULT_SEED
    )
    trees = classifier.fit(features_df.filter(col("fold") > 0))

    # Anchor the calibration at 0 and 1 so it stays sensible in ranges where its fold has no rows.
    anchors_df = create_constant_table(
        spark, [(0, 0.0), (1, 1.0)], label="int", vote="double"
    )
    calibration_df = _with_tree_probability(
        features_df.filter(col("fold") == 0), trees
    ).select("label", "vote")
    isotonic = IsotonicRegression(featuresCol="vote", predictionCol="score")
    return ToxicityModel(lexicon, trees, isotonic.fit(calibration_df.union(anchors_df)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted`` (1 if score >= 0.5).

    Scores depend only on the text, which is never truncated, so identical texts and duplicate rows
    get identical scores. A null text is scored as an empty string. No shuffle is required. Empty
    input returns an empty result.
    """
    lexicon = docs.sparkSession.sparkContext.broadcast(model.lexicon)
    features_df = pack(
        docs,
        features=array_to_vector(
            _feature_column(lexicon, col(text_col), lit(NUM_FOLDS))
        ),
    )
    scored_df = model.calibration.transform(
        _with_tree_probability(features_df, model.trees)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return unpack(scored_df.withColumn("predicted", predicted), "score", "predicted")


def _with_tree_probability(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "vote", vector_to_array(col("probability"))[1]
    )


def _learn_lexicon(examples: DataFrame) -> pa.Table:
    """Return the words and stems strongly associated with toxic documents, sorted by term."""
    terms = batched_text_udf(_extract_distinct_terms, "array<string>")(
        make_valid_utf8("text")
    )
    doc_terms_df = examples.select("label", "fold", explode_outer(terms).alias("term"))
    strengths_df = doc_terms_df.groupBy("term").agg(
        array(
            *(_wilson_lower_bound(col("fold") != fold) for fold in range(NUM_FOLDS + 1))
        ).alias("strengths")
    )
    toxic_terms_df = strengths_df.filter(array_max("strengths") >= _MIN_TERM_STRENGTH)
    return toxic_terms_df.toArrow().drop_null().sort_by("term")


def _wilson_lower_bound(condition: Column) -> Column:
    """Return the Wilson lower bound (z = 2) on the toxic rate of rows matching ``condition``."""
    n_docs = count_if(condition)
    n_toxic = count_if(condition & (col("label") == 1))
    spread = sqrt(n_toxic * (n_docs - n_toxic) / greatest(n_docs, lit(1)) + 1)
    return (n_toxic + 2 - 2 * spread) / (n_docs + 4)


def _build_vocabulary(words: TokenizedTexts) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each word's vocabulary index, the lowercased vocabulary, and its stems."""
    encoded = words.strings.dictionary_encode()
    vocab = pc.utf8_lower(encoded.dictionary).cast(pa.string())
    stems = pc.utf8_slice_codeunits(vocab, 0, _STEM_LENGTH)
    return (
        encoded.indices.to_numpy(),
        vocab,
        pc.binary_join_element_wise(stems, "", "-"),
    )


def _extract_distinct_terms(texts: pa.Array) -> pa.ListArray:
    words = TokenizedTexts(texts, _NORMALIZING_ALPHABET)
    word_ids, vocab, stems = _build_vocabulary(words)
    terms = pa.concat_arrays([vocab, stems]).dictionary_encode()
    doc_term_keys = np.sort(
        words.owners << 32 | terms.indices.to_numpy().reshape(2, -1)[:, word_ids], None
    )
    doc_term_keys = doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0]
    return arrays.build_list_array(
        terms.dictionary.take(doc_term_keys & 0xFFFFFFFF),
        doc_term_keys >> 32,
        len(texts),
    )


def _feature_column(lexicon: Broadcast, text: Column, fold: Column) -> Column:
    features_udf = batched_text_udf(
        partial(_extract_feature_lists, lexicon), "array<double>"
    )
    return features_udf(make_valid_utf8(text), fold)


def _extract_feature_lists(
    lexicon: Broadcast, texts: pa.Array, folds: pa.Array
) -> pa.ListArray:
    matrix = np.column_stack(
        list(extract_dense_features(texts, lexicon.value, folds.to_numpy()).values())
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * matrix.shape[1], matrix.ravel()
    )


def extract_dense_features(
    texts: pa.Array, lexicon: pa.Table, folds: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the features keyed by name. ``folds`` selects the lexicon strengths for each text."""
    words = TokenizedTexts(texts, _NORMALIZING_ALPHABET)
    word_ids, vocab, stems = _build_vocabulary(words)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.text_starts)
    strengths = (
        pc.list_flatten(lexicon["strengths"]).to_numpy().reshape(-1, NUM_FOLDS + 1)
    )

    def find_positions(word_list: list[str]) -> np.ndarray:
        return np.flatnonzero(
            np.asarray(pc.is_in(vocab, pa.array(word_list)))[word_ids]
        )

    def match_lexicon(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lexicon_rows = (
            pc.index_in(terms, lexicon["term"]).fill_null(-1).to_numpy()[word_ids]
        )
        hits = np.flatnonzero(lexicon_rows >= 0)
        weights = strengths[lexicon_rows[hits], folds[words.owners[hits]]]
        return (
            hits[weights >= _MIN_TERM_STRENGTH],
            weights[weights >= _MIN_TERM_STRENGTH],
        )

    def aggregate_by_text(agg_func: np.ufunc, hits: np.ndarray, values) -> np.ndarray:
        totals = np.zeros(len(texts))
        agg_func.at(totals, words.owners[hits], values)
        return totals

    features = {}
    matches = {
        "insult": (find_positions(INSULTS), 1.0),
        "word": match_lexicon(vocab),
        "stem": match_lexicon(stems),
    }
    for name, (hits, weights) in matches.items():
        features[f"{name}_weight"] = aggregate_by_text(np.add, hits, weights)
        features[f"{name}_density"] = features[f"{name}_weight"] / n_words
        features[f"strongest_{name}"] = aggregate_by_text(np.maximum, hits, weights)

    pronoun_hits = find_positions(SECOND_PERSON_PRONOUNS)
    abusive_hits = np.setdiff1d(
        np.concatenate([matches["insult"][0], matches["word"][0]]), pronoun_hits
    )
    features["second_person_rate"] = (
        aggregate_by_text(np.add, pronoun_hits, 1.0) / n_words
    )
    proximity = _inverse_distance_to_nearest(abusive_hits, pronoun_hits, words.owners)
    features["second_person_proximity"] = aggregate_by_text(
        np.maximum, abusive_hits, proximity
    )

    for name, characters in zip(
        ("capital", "exclamation", "punctuation"), _RATE_CHAR_CLASSES
    ):
        in_char_class = np.isin(np.arange(256), list(characters.encode()))
        offsets = np.flatnonzero(in_char_class.take(words.raw))
        features[f"{name}_rate"] = (
            np.diff(np.searchsorted(offsets, words.text_starts)) / n_bytes
        )
    n_obfuscated = (
        pc.count_substring_regex(texts, _OBFUSCATION_PATTERN).fill_null(0).to_numpy()
    )
    return features | {"obfuscation_rate": n_obfuscated / n_words}


def _inverse_distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return 1 / distance from each position to the nearest target in the same text, or 0 if none."""
    if not len(targets):
        return np.zeros(len(positions))
    neighbors = targets.take(
        np.searchsorted(targets, positions) + [[-1], [0]], mode="clip"
    )
    return (
        (text_indices[neighbors] == text_indices[positions])
        / np.abs(neighbors - positions)
    ).max(axis=0)
