"""Text quality grading with ordinal cumulative-link regression (McCullagh, 1980).

All grades share one weight vector over hashed text features. Ordered thresholds map the score to
grades: ``P(grade >= grades[k + 1]) = sigmoid(score - thresholds[k])``. The features are the
whitespace-delimited tokens, their shapes and lengths, and whether they repeat a recent token.
"""

import string
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tillwise.functions.draws import uniform_random
from tillwise.llm import arrays
from tillwise.llm.frames import sample_labelled_texts, pack, batched_text_udf, unpack
from tillwise.llm.words import TokenizedTexts, make_translation_table
from tillwise.sources.scratch import materialize

FEATURE_BITS = 16
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_VALUES = 4_000_000
REGULARIZATION_STRENGTH = 0.02

_ROWS_PER_BLOCK = 256
_REPEAT_DISTANCES = (4, 3, 2, 1)
_LONG_TOKEN_LENGTH = 24
_REPEAT_FEATURE_FLAG = 2**32
_TOKEN_ALPHABET = make_translation_table(
    string.ascii_letters + string.digits + string.punctuation
)
# A token's shape is a bitmask of the character classes it contains.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    string.punctuation,
)
_CHAR_CLASS_BITS = np.array(
    [
        sum(1 << i for i, chars in enumerate(_CHAR_CLASSES) if chr(code) in chars)
        for code in range(256)
    ],
    np.uint8,
)
_PUNCTUATION_BIT = 1 << _CHAR_CLASSES.index(string.punctuation)


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal model: ascending grades, the thresholds between them, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return the tail probability ``P(grade >= g)`` for each text and each grade ``g``."""
        rows, features, values = _extract_sparse_features(texts)
        scores = np.bincount(rows, values * self.weights[features], len(texts)).astype(
            float
        )
        scores[np.bincount(rows, minlength=len(texts)) == 0] = -np.inf
        return np.column_stack(
            [np.ones(len(texts)), _sigmoid(scores[:, None] - self.thresholds)]
        )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grades: range,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_values: int = MAX_TRAINING_VALUES,
    l2_penalty: float = REGULARIZATION_STRENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model on ``ratings``, a table of ids and their ``grade`` from ``grades``.

    Spark extracts features from a deterministic sample, and the model is fitted on the driver. The
    sample has at most ``max_training_rows`` documents, and is downsampled further to about
    ``max_training_values`` nonzero feature values. ``l2_penalty`` regularizes the weights.

    Null ids, blank texts and out-of-range grades are ignored, and duplicate ids or texts count
    once. With no ratings, the model predicts a uniform distribution over the grades.
    """
    valid_ratings = ratings.filter(col("grade").isin(*grades))
    examples = sample_labelled_texts(
        docs, valid_ratings, id_col, text_col, "grade", max_training_rows
    )
    features_udf = batched_text_udf(
        _extract_feature_lists, "features array<int>, values array<float>"
    )
    examples = examples.withColumns(
        {"draw": uniform_random("text", "quality"), "x": features_udf("text")}
    )
    features_df = materialize(examples.select("label", "draw", "x.*"))
    total_values = features_df.agg(F.sum(size("features"))).first()[0] or 1
    is_sampled = (size("features") > 0) & (
        col("draw") < max_training_values / total_values
    )
    sample = features_df.filter(is_sampled).toArrow().sort_by("draw")
    return _fit_ordinal_regression(sample, np.array(grades), l2_penalty)


def grade_quality(
    docs: DataFrame,
    model: QualityModel,
    least_grade: int,
    least_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``keep`` columns, without a shuffle.

    ``tail_probability`` is ``P(grade >= least_grade)``, and ``keep`` is true when it is at least
    ``least_probability``. Results depend only on the text, which is never truncated, so identical
    texts and duplicate rows get identical results. A null or blank text gets the lowest grade with
    probability 1. Empty input returns an empty result.
    """
    level = model.grades.tolist().index(least_grade)
    result_schema = "expected_grade double, tail_probability double"
    grade_udf = batched_text_udf(partial(_grade_batch, model, level), result_schema)
    graded_df = pack(docs, graded=grade_udf(text_col)).select("row", "graded.*")
    graded_df = graded_df.withColumn(
        "keep", col("tail_probability") >= least_probability
    )
    return unpack(graded_df, "expected_grade", "tail_probability", "keep")


def _grade_batch(model: QualityModel, level: int, texts: pa.Array) -> pa.StructArray:
    tail_probs = model.tails(texts)
    expected = (tail_probs * np.diff(model.grades, prepend=0)).sum(axis=1)
    return arrays.build_struct_array(
        expected_grade=expected, tail_probability=tail_probs[:, level].copy()
    )


def _extract_sparse_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix in COO format, as (rows, features, values).

    Each value is the square root of the feature's count divided by the text's token count.
    """
    tokens = TokenizedTexts(texts, _TOKEN_ALPHABET)
    hashes = tokens.hashes()
    last_bytes = tokens.raw[tokens.starts + tokens.lengths - 1]
    end_punct = np.where(
        _CHAR_CLASS_BITS[last_bytes] & _PUNCTUATION_BIT, last_bytes, 0
    ).astype(np.uint64)
    shapes = end_punct << len(_CHAR_CLASSES) | np.bitwise_or.reduceat(
        _CHAR_CLASS_BITS[tokens.raw], tokens.starts
    )
    repeat_distances = np.zeros(len(tokens), np.uint64)
    token_keys = hashes + tokens.owners.astype(np.uint64)
    for distance in _REPEAT_DISTANCES:
        repeat_distances[distance:][
            token_keys[distance:] == token_keys[:-distance]
        ] = distance
    lengths = np.minimum(tokens.lengths, _LONG_TOKEN_LENGTH).astype(np.uint64)

    feature_groups = np.stack([hashes, shapes, repeat_distances, lengths])
    # Mask consecutive repeats: they add no information and would let the model overfit to the
    # small vocabulary of a repetitive text.
    feature_groups[:, repeat_distances == 1] = _REPEAT_FEATURE_FLAG
    hashed = (feature_groups + 1) * arrays.odd_multipliers(len(feature_groups))[
        :, None
    ] >> 64 - FEATURE_BITS
    flat_indices = tokens.owners << FEATURE_BITS | hashed.view(np.int64)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows = flat_indices >> FEATURE_BITS
    return (
        rows,
        flat_indices & 2**FEATURE_BITS - 1,
        np.sqrt(counts / tokens.counts[rows]),
    )


def _extract_feature_lists(texts: pa.Array) -> pa.StructArray:
    rows, features, values = _extract_sparse_features(texts)
    return arrays.build_struct_array(
        features=arrays.build_list_array(features.astype(np.int32), rows, len(texts)),
        values=arrays.build_list_array(values.astype(np.float32), rows, len(texts)),
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


class _BlockSparseMatrix:
    """The training sample's sparse feature matrix, multiplied in blocks to avoid a full copy."""

    def __init__(self, sample: pa.Table):
        self._blocks = [
            (
                block["features"].value_lengths().to_numpy(),
                block["features"].flatten().to_numpy(),
                block["values"].flatten().to_numpy(),
            )
            for block in sample.to_batches(_ROWS_PER_BLOCK)
        ]

    def times(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return ``X @ weights`` as one array per block."""
        return [
            np.add.reduceat(
                weights.take(features) * values, arrays.counts_to_offsets(counts)[:-1]
            )
            for counts, features, values in self._blocks
        ]

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Return ``X.T @ row_weights``, ignoring any entries beyond the number of rows."""
        sums = np.zeros(2**FEATURE_BITS)
        for counts, features, values in self._blocks:
            block_weights, row_weights = np.split(row_weights, [len(counts)])
            sums += np.bincount(
                features, np.repeat(block_weights, counts) * values, len(sums)
            )
        return sums


def _fit_ordinal_regression(
    sample: pa.Table, grades: np.ndarray, l2_penalty: float
) -> QualityModel:
    """Fit the model by maximizing the L2-penalized likelihood.

    The gaps between thresholds are parameterized in log space to keep the thresholds ascending.
    """
    matrix = _BlockSparseMatrix(sample)
    # One featureless pseudo-observation per grade keeps thresholds finite for unobserved grades.
    observed_levels = np.searchsorted(grades, sample["label"].to_numpy())
    levels = np.concatenate([observed_levels, np.arange(len(grades))])

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            params, [2**FEATURE_BITS, 2**FEATURE_BITS + 1]
        )
        return np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)])), weights

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack_params(params)
        scores = np.concatenate([*matrix.times(weights), np.zeros(len(grades))])
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = cutpoints[levels] - scores
        upper = cutpoints[levels + 1] - scores
        # Factor the likelihood as sigmoid(upper) * sigmoid(-lower) * width to avoid catastrophic
        # cancellation.
        width = -np.expm1(lower - upper)
        loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width)).sum()
        grad_lower = _sigmoid(lower) + 1 / width - 1
        grad_upper = 1 - 1 / width - _sigmoid(-upper)
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        grad_weights = (
            matrix.transposed_times(-(grad_lower + grad_upper)) + l2_penalty * weights
        )
        return loss + l2_penalty / 2 * (weights**2).sum(), np.concatenate(
            [grad_weights, grad_gaps]
        )

    initial_params = np.zeros(2**FEATURE_BITS + len(grades) - 1)
    return QualityModel(
        grades, *unpack_params(_minimize_lbfgs(objective, initial_params))
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 300,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search.

    Stops early once the relative decrease in loss is at most ``tolerance``.
    """
    dot = partial(np.einsum, "i,i")
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    scale = 1 / max(np.abs(gradient).max(), 1)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for step, grad_delta, curvature in history:
            direction += (alphas.pop() - dot(grad_delta, direction) / curvature) * step
        new_loss, new_gradient = objective(params + direction)
        while not new_loss <= loss + 1e-4 * dot(gradient, direction):
            direction /= 2
            new_loss, new_gradient = objective(params + direction)
        params = params + direction
        grad_delta = new_gradient - gradient
        if loss - new_loss <= tolerance * loss:
            break
        if (curvature := dot(direction, grad_delta)) > 0:
            history.append((direction, grad_delta, curvature))
            scale = curvature / dot(grad_delta, grad_delta)
        loss, gradient = new_loss, new_gradient
    return params
