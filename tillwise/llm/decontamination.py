"""Benchmark contamination detection using Wu-Manber multi-pattern search (Wu and Manber, 1994).

The alphabet is words, and the patterns are the word n-grams (windows) of the benchmark items. A
shift table over blocks of words determines how far the search can skip. Where the shift is zero,
the block's hash bucket lists the candidate windows that could end there, and these are verified
word by word. Documents are not shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    flatten,
    floor,
    inline,
    nvl,
    octet_length,
    sha2,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tillwise.llm import arrays
from tillwise.llm.frames import pack, batched_text_udf, unpack
from tillwise.llm.words import TokenizedTexts
from tillwise.operators.running import with_running_columns
from tillwise.operators.skew import join_lookup
from tillwise.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Bytes of benchmark text to index and broadcast at a time. The index is about ten times as large.
BENCHMARK_CHUNK_BYTES = 8 * 2**20
_BYTES_PER_ITEM = 32

_BLOCK_WORDS = 3
_LANE_WORDS = 64
_CANDIDATE_BATCH_SIZE = 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    text_col: str = "text",
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Annotate documents with their overlap with ``benchmark`` (``item_id`` and ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds:

    * ``n_words``: the document's word count.
    * ``hit_words``: the zero-based positions of the words covered by any matching window.
    * ``item_ids``: the sorted IDs, as strings, of the items with a matching window.
    * ``contaminated``: whether at least one word, and at least ``percent`` percent of them, match.

    Null and empty texts have no words or windows, and long texts are not truncated. Duplicate
    documents each get a result. Item IDs are deduplicated, and null IDs are omitted although their
    words still match. Either table may be empty. A benchmark larger than ``part_bytes`` is searched
    in chunks, with one pass over the documents per chunk and the same result. Each chunk's index is
    released before the next is built.
    """
    first_chunk, *other_chunks = _split_benchmark(benchmark, part_bytes)
    chunk_dfs = [
        _materialize_chunk_matches(docs, text_col, chunk, window)
        for chunk in other_chunks
    ]
    # This index lives as long as the result, so build it after the others have been released.
    matches = _match_column(_broadcast_index(first_chunk, window), text_col)
    df = pack(docs, found=matches, digest=sha2(text_col, 256)).select(
        "row", "digest", "found.*"
    )
    if chunk_dfs:
        df = _merge_chunk_matches(df, chunk_dfs)
    n_matched = F.size("hit_words").cast("bigint")
    contaminated = (n_matched > 0) & (n_matched * 100 >= col("n_words") * percent)
    df = df.withColumns(
        {"item_ids": sort_array("item_ids"), "contaminated": contaminated}
    )
    return unpack(df, "n_words", "hit_words", "item_ids", "contaminated")


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the items into one or more chunks, each at most ``part_bytes`` plus one item."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.dropna(subset="text")
    size = octet_length("text") + _BYTES_PER_ITEM
    total_bytes = items.agg(zeroifnull(F.sum(size))).first()[0]
    if total_bytes <= part_bytes:
        return [items]
    chunked = with_running_columns(
        items, [], ["item_id", xxhash64("text")], sums={"end": size}
    )
    chunked = materialize(
        chunked.withColumn("part", floor((col("end") - size) / part_bytes))
    )
    chunk_ids = sorted(
        chunk_id for (chunk_id,) in chunked.select("part").distinct().collect()
    )
    return [chunked.filter(col("part") == chunk_id) for chunk_id in chunk_ids]


def _broadcast_index(items: DataFrame, window: int) -> Broadcast:
    table = items.select("item_id", "text").toArrow()
    index = WindowIndex(
        table["item_id"].combine_chunks(), table["text"].combine_chunks(), window
    )
    return items.sparkSession.sparkContext.broadcast(index)


def _match_column(index: Broadcast, text_col: str) -> Column:
    result_schema = "n_words bigint, hit_words array<int>, item_ids array<string>"
    return batched_text_udf(partial(_match_batch, index), result_schema)(text_col)


def _match_batch(index: Broadcast, texts: pa.Array) -> pa.StructArray:
    return index.value.hits(texts)


def _materialize_chunk_matches(
    docs: DataFrame, text_col: str, items: DataFrame, window: int
) -> DataFrame:
    """Materialize the matches for one benchmark chunk, with one row per distinct matching text."""
    index = _broadcast_index(items, window)
    try:
        matches = _match_column(index, text_col)
        non_empty = F.filter(
            array(matches), lambda result: F.size(result["hit_words"]) > 0
        )
        matched_df = docs.select(sha2(text_col, 256).alias("digest"), inline(non_empty))
        return materialize(matched_df.dropDuplicates(["digest"]))
    finally:
        index.destroy()


def _merge_chunk_matches(df: DataFrame, chunk_dfs: list[DataFrame]) -> DataFrame:
    columns = ("hit_words", "item_ids")
    aggs = (flatten(collect_list(name)).alias(f"more_{name}") for name in columns)
    matches_df = materialize(
        reduce(DataFrame.union, chunk_dfs).groupBy("digest").agg(*aggs)
    )
    keyed_df = df.withColumn("key", F.hash(col("row").cast("string")))
    return join_lookup(keyed_df, matches_df, ["digest"], row_key="key").withColumns(
        {
            name: sort_array(array_union(name, nvl(f"more_{name}", name)))
            for name in columns
        }
    )


class WindowIndex:
    """Index of the distinct windows in benchmark items, with one `PatternTable` per length."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = TokenizedTexts(texts)
        ngrams, counts = words.grams(words.ids(), window)
        item_idx, offsets = arrays.ragged_indices(counts)
        pattern_ids = arrays.factorize_rows(ngrams)
        first_idx = np.unique(pattern_ids, return_index=True)[1]
        starts = (words.bounds[item_idx] + offsets)[first_idx]
        lengths = np.minimum(words.counts[item_idx[first_idx]], window)
        self._tables = [
            PatternTable(words, np.flatnonzero(lengths == length), starts, int(length))
            for length in np.unique(lengths)
        ]
        encoded_ids = item_ids.dictionary_encode()
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()[item_idx]
        postings = np.unique(
            (pattern_ids.astype(np.int64) << 32 | item_codes)[item_codes >= 0]
        )
        self._names = encoded_ids.dictionary
        self._items = (postings & 0xFFFFFFFF).astype(np.int32)
        self._item_bounds = np.searchsorted(
            postings >> 32, np.arange(len(first_idx) + 1)
        )

    def hits(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, matched word positions and matched item IDs."""
        words = TokenizedTexts(texts)
        coverage_deltas = np.zeros(len(words) + 1, np.int64)
        matches = [np.empty(0, np.int64)]
        for table in self._tables:
            for starts, pattern_ids in table.occurrences(words):
                coverage_deltas[starts] += 1
                coverage_deltas[starts + table.length] -= 1
                matches.append(np.unique(words.owners[starts] << 32 | pattern_ids))
        hit_idx = np.flatnonzero(np.cumsum(coverage_deltas))
        hit_text_idx = words.owners[hit_idx]
        positions = (hit_idx - words.bounds[hit_text_idx]).astype(np.int32)
        text_idx, item_codes = self._items_of(np.concatenate(matches))
        return arrays.build_struct_array(
            n_words=words.counts,
            hit_words=arrays.build_list_array(positions, hit_text_idx, len(texts)),
            item_ids=arrays.build_list_array(
                self._names.take(item_codes), text_idx, len(texts)
            ),
        )

    def _items_of(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map (text, pattern) pairs packed into 64 bits to distinct (text, item) pairs."""
        text_idx = matches >> 32
        pattern_ids = matches & 0xFFFFFFFF
        starts = self._item_bounds[pattern_ids]
        counts = self._item_bounds[pattern_ids + 1] - starts
        pairs = np.empty(0, np.int64)
        for batch in arrays.slice_by_size(counts, _CANDIDATE_BATCH_SIZE):
            idx, pos = arrays.ragged_indices(counts[batch])
            pairs = np.union1d(
                pairs,
                text_idx[batch][idx] << 32 | self._items[starts[batch][idx] + pos],
            )
        return pairs >> 32, pairs & 0xFFFFFFFF


class PatternTable:
    """Wu-Manber shift table and hash buckets for patterns of a single length.

    With one table for all lengths, the shortest item would limit every shift.
    """

    def __init__(
        self,
        words: TokenizedTexts,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        length: int,
    ):
        self.length = length
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._words, starts = words.strings, starts[pattern_ids]
        last_block = length - self._block
        self._shifts = np.full(
            2 ** (16 * len(starts)).bit_length(), last_block + 1, np.uint8
        )
        for offset in range(last_block + 1):
            self._shifts[self._slots(self._blocks(words, starts + offset))] = (
                last_block - offset
            )
        keys = self._keys(words, starts)
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._patterns, self._starts = (
            arr[order].astype(np.int32) for arr in (pattern_ids, starts)
        )

    def _blocks(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        positions = starts[:, None] + np.arange(self._block)
        return arrays.hash_rows(
            words.hashes(positions.ravel()).reshape(positions.shape)
        )

    def _slots(self, block_hashes: np.ndarray) -> np.ndarray:
        return block_hashes & (len(self._shifts) - 1)

    def _keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix block hash (the bucket) and the prefix block hash into a 64-bit key."""
        suffix = self._blocks(words, starts + self.length - self._block)
        return suffix << 32 | self._blocks(words, starts) >> 32

    def stops(self, words: TokenizedTexts) -> np.ndarray:
        """Return candidate start positions (zero shift), vectorizing the scan over word ranges."""
        end = len(words) - self.length + 1
        cursors = np.arange(0, end, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, end)
        candidates = [cursors[:0]]
        while len(cursors):
            suffixes = self._blocks(words, cursors + self.length - self._block)
            shifts = self._shifts[self._slots(suffixes)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of start positions and pattern IDs for all matches within a single text."""
        candidates = self.stops(words)
        candidates = candidates[
            words.owners[candidates] == words.owners[candidates + self.length - 1]
        ]
        keys = self._keys(words, candidates)
        first_entry = np.searchsorted(self._sorted_keys, keys, "left")
        counts = np.searchsorted(self._sorted_keys, keys, "right") - first_entry
        for batch in arrays.slice_by_size(counts, _CANDIDATE_BATCH_SIZE):
            idx, pos = arrays.ragged_indices(counts[batch])
            starts = candidates[batch][idx]
            entries = first_entry[batch][idx] + pos
            for offset in range(self.length if len(starts) else 0):
                expected = self._words.take(self._starts[entries] + offset)
                is_match = np.asarray(
                    pc.equal(words.strings.take(starts + offset), expected)
                )
                starts = starts[is_match]
                entries = entries[is_match]
            yield starts, self._patterns[entries]
