"""Executor-side steps of `jaccard_join`: MinHash signatures, Bayesian pruning and verification.

A tile holds the rows of one or two slices of an LSH bucket. A one-slice tile compares all pairs of
its rows, and a two-slice tile compares the cross product of its slices. Pairs never leave the task.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from tillwise.llm import arrays
from tillwise.llm.words import TokenizedTexts

# A band is four 16-bit MinHash values packed into one 64-bit integer. Two texts of similarity s
# share no band with probability (1 - s**4)**32, which is 5e-8 at 0.8 and 2e-4 at 0.7.
NUM_BANDS = 32
NUM_HASHES = 4 * NUM_BANDS
HASHES_PER_STEP = 32

# The columns that identify a tile. Rows must be sorted by these and then by their own ``slice``.
TILE_KEYS = ("band", "bucket", "low_slice", "high_slice")
_PAIR_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts match if their ``width``-word n-gram sets have Jaccard similarity >= ``threshold``."""

    width: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1 or not 0 < self.tolerance < 1:
            raise ValueError(f"not a usable similarity: {self}")

    def least_matches(self, num_hashes: int) -> int:
        """Return how many of ``num_hashes`` MinHash values must match for a pair to pass pruning.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior. Its mass
        above the threshold t is the probability of at most m successes in n + 1 trials at t.
        """
        n, t = num_hashes + 1, self.threshold
        posteriors = accumulate(
            math.comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(n)
        )
        return next(
            (m for m, mass in enumerate(posteriors) if mass >= self.tolerance),
            num_hashes,
        )


def sketch(width: int, texts: pa.Array) -> pa.StructArray:
    """Compute the word count and banded MinHash signature of each text."""
    tokens = TokenizedTexts(texts)
    ngrams, counts = tokens.grams(tokens.hashes(), width)
    hashes = arrays.hash_rows(ngrams).astype(np.uint32) | 1
    non_empty = np.flatnonzero(counts)
    starts = arrays.counts_to_offsets(counts)[non_empty]
    minhashes = np.zeros((len(texts), NUM_HASHES), np.uint16)
    for i, multiplier in enumerate(
        arrays.odd_multipliers(NUM_HASHES).astype(np.uint32)
    ):
        minhashes[non_empty, i] = np.minimum.reduceat(hashes * multiplier, starts) >> 1
    offsets = np.arange(len(texts) + 1) * NUM_BANDS
    signatures = pa.ListArray.from_arrays(offsets, minhashes.ravel().view(np.int64))
    return arrays.build_struct_array(n_words=tokens.counts, signature=signatures)


def _generate_candidate_pairs(
    batch: pa.RecordBatch, similarity: JaccardSimilarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs of complete tiles that pass pruning, each in its first matching band."""
    bands = batch["signature"].flatten().to_numpy().reshape(-1, NUM_BANDS)
    minhashes = bands.view(np.uint16)
    band = batch["band"].to_numpy()
    core = batch["core"].to_numpy()
    tile_offsets = arrays.group_offsets(batch, TILE_KEYS)
    slice_offsets = arrays.group_offsets(batch, [*TILE_KEYS, "slice"])
    tile_end, slice_end = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (tile_offsets, slice_offsets)
    )
    is_single_slice = batch["low_slice"].to_numpy() == batch["high_slice"].to_numpy()
    right_start = np.where(is_single_slice, np.arange(len(batch)) + 1, slice_end)
    hash_counts = range(HASHES_PER_STEP, NUM_HASHES + 1, HASHES_PER_STEP)
    match_thresholds = {
        num_hashes: similarity.least_matches(num_hashes) for num_hashes in hash_counts
    }

    for chunk in arrays.slice_by_size(tile_end - right_start, _PAIR_BATCH_SIZE):
        left, offset = arrays.ragged_indices((tile_end - right_start)[chunk])
        left += chunk.start
        right = right_start[left] + offset
        cores_differ = core[left] != core[right]
        left = left[cores_differ]
        right = right[cores_differ]
        for prev_band in range(band[chunk].max()):
            keys = bands[:, prev_band].copy()
            unseen = (keys[left] != keys[right]) | (band[left] <= prev_band)
            left, right = left[unseen], right[unseen]
        matches = np.zeros(len(left), np.int64)
        for num_hashes, min_matches in match_thresholds.items():
            hashes = minhashes[:, num_hashes - HASHES_PER_STEP : num_hashes]
            matches += (hashes[left] == hashes[right]).sum(axis=1)
            keep = matches >= min_matches
            left = left[keep]
            right = right[keep]
            matches = matches[keep]
        yield left, right


def prune(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep only the rows that belong to a candidate pair in their tile."""
    for batch in arrays.rebatch_by_group(batches, TILE_KEYS):
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _generate_candidate_pairs(batch, similarity):
            is_candidate[left] = is_candidate[right] = True
        yield batch.filter(is_candidate)


def verify(
    similarity: JaccardSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield verified rows with their ``links`` and the first row of their component in the tile."""
    threshold = Fraction(similarity.threshold).limit_denominator(10**7)
    for batch in arrays.rebatch_by_group(batches, TILE_KEYS):
        tile_offsets = arrays.group_offsets(batch, TILE_KEYS)
        copies = batch["copies"].to_numpy()
        links, roots = np.zeros(len(batch), np.int64), np.arange(len(batch))
        for left, right in _generate_candidate_pairs(batch, similarity):
            is_similar = np.zeros(len(left), bool)
            for start, end in pairwise(tile_offsets.tolist()):
                pairs = slice(*np.searchsorted(left, [start, end]))
                if pairs.start < pairs.stop:
                    ngram_sets = _NgramSets(batch["text"][start:end], similarity.width)
                    intersection, union = ngram_sets.overlap(
                        left[pairs] - start, right[pairs] - start
                    )
                    is_similar[pairs] = (
                        intersection * threshold.denominator
                        >= union * threshold.numerator
                    )
            left, right = left[is_similar], right[is_similar]
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            roots = _union_components(roots, left, right)
        row_cols = {name: batch[name] for name in ("node", "name", "copies", "slice")}
        root_cols = {
            f"first_{name}": batch[name].take(roots) for name in ("node", "name")
        }
        yield pa.record_batch(row_cols | root_cols | {"links": links}).filter(links > 0)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each row's root, the lowest row index in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


class _NgramSets:
    """Exact n-gram sets of a tile's texts, as bitsets over the n-grams in two or more of them."""

    def __init__(self, texts: pa.Array, width: int):
        tokens = TokenizedTexts(texts)
        ngrams, counts = tokens.grams(tokens.ids(), width)
        ngram_text_ids = np.repeat(np.arange(len(texts)), counts)
        packed = np.sort(ngram_text_ids << 32 | arrays.factorize_rows(ngrams))
        packed = packed[np.diff(packed, prepend=-1) > 0]
        text_ids = packed >> 32
        ngram_ids = packed & 0xFFFFFFFF
        self._sizes = np.bincount(text_ids, minlength=len(texts))
        is_shared = np.bincount(ngram_ids) > 1
        text_ids = text_ids[is_shared[ngram_ids]]
        bit_idx = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
        self._bits = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
        flat_idx = text_ids * self._bits.shape[1] + (bit_idx >> 6)
        np.add.at(self._bits.ravel(), flat_idx, 1 << (bit_idx & 63).astype(np.uint64))

    def overlap(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes for each pair of texts."""
        intersection = np.zeros(len(left), np.int64)
        chunk_size = _PAIR_BATCH_SIZE // self._bits.shape[1] + 1
        for start in range(0, len(left), chunk_size):
            chunk = slice(start, start + chunk_size)
            shared_bits = self._bits[left[chunk]] & self._bits[right[chunk]]
            intersection[chunk] = np.bitwise_count(shared_bits).sum(axis=1)
        return intersection, self._sizes[left] + self._sizes[right] - intersection
