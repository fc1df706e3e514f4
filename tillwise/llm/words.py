"""Word tokenization, as a column expression and vectorized over Arrow batches.

Unless an operator specifies otherwise, A-Z are lowercased and a word is a run of digits, a-z and
non-ASCII characters. A null text has no words.
"""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    lit,
    lower,
    regexp_extract_all,
    replace,
    translate,
)

from tillwise.functions import ColumnOrName
from tillwise.llm.arrays import counts_to_offsets, ragged_indices, splitmix64

_SEPARATORS = [
    c for c in range(128) if chr(c) not in string.ascii_lowercase + string.digits
]
# Java regex uses a lookup table for listed characters but tests ranges one by one (much slower).
WORD_PATTERN = "[^" + "".join(rf"\x{code:02X}" for code in _SEPARATORS) + "]+"
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def tokenize_words(text: ColumnOrName, lower_all: bool = False) -> Column:
    """Tokenize a text column into an array of words.

    With ``lower_all``, non-ASCII letters are also lowercased, which is faster. This does not change
    the word count, or any word that is pure ASCII before or after lowercasing.
    """
    if lower_all:
        # Only the Kelvin sign would lowercase to pure ASCII. The collation bypasses the JVM locale.
        sanitized = replace(
            text, lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}")
        )
        lowered = collate(lower(collate(sanitized, "UNICODE")), "UTF8_BINARY")
    else:
        lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(coalesce(lowered, lit("")), lit(WORD_PATTERN), 0)


def make_translation_table(
    word_chars: str, replacements: dict[str, str] | None = None
) -> bytes:
    """Build a byte translation table that maps ASCII characters not in ``word_chars`` to spaces.

    A-Z are lowercased, and each key of ``replacements`` is mapped to its value.
    """
    char_map = {char: char.lower() for char in word_chars} | (replacements or {})
    return bytes(
        ord(char_map.get(chr(code), " ")) if code < 128 else code for code in range(256)
    )


ALPHANUMERIC_TABLE = make_translation_table(string.ascii_letters + string.digits)


class TokenizedTexts:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words, at indices ``bounds[i]:bounds[i + 1]``. Word ``j`` is the
    ``lengths[j]`` bytes at offset ``starts[j]`` in ``raw``, the space-joined original texts.
    """

    def __init__(self, texts: pa.Array, table: bytes = ALPHANUMERIC_TABLE):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad so that an 8-byte read from the start of any word stays in bounds.
        joined = b" ".join([*encoded, b" " * 8])
        self.raw = np.frombuffer(joined, np.uint8)
        self._read = np.frombuffer(joined.translate(table), np.uint8)
        edges = np.flatnonzero(np.diff(self._read != _SPACE, prepend=False))
        self.starts = edges[::2].copy()
        self.lengths = edges[1::2] - edges[::2]
        self.text_starts = counts_to_offsets([len(text) + 1 for text in encoded])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def strings(self) -> pa.Array:
        """The normalized words as an Arrow string array."""
        offsets_and_data = (
            counts_to_offsets(self.lengths),
            self._read[self._read != _SPACE],
        )
        buffers = [None, *map(pa.py_buffer, offsets_and_data)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based IDs, comparable only within this batch."""
        return self.strings.dictionary_encode().indices.to_numpy() + 1

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return 64-bit hashes of the selected words, stable across batches and processes."""
        uint64_view = np.ndarray(len(self._read) - 7, "<u8", self._read, strides=1)

        def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return splitmix64(
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
            )

        starts = self.starts[selection]
        lengths = self.lengths[selection]
        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, chunk_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        offset = 8 * (chunk_idx + 1)
        chunk_hashes = hash_chunks(
            starts[word_idx] + offset, lengths[word_idx] - offset
        )
        np.add.at(hashes, word_idx, splitmix64(chunk_hashes + offset.astype(np.uint64)))
        return hashes

    def grams(self, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams of per-word ``values``, one per row, and the n-gram count per text.

        A text with at least one word but fewer than ``width`` yields a single zero-padded row.
        """
        padded_counts = np.where(self.counts > 0, np.maximum(self.counts, width), 0)
        padded = np.insert(
            values, np.repeat(self.bounds[1:], padded_counts - self.counts), 0
        )
        ngram_counts = np.maximum(padded_counts - width + 1, 0)
        if not len(padded):
            return padded.reshape(0, width), ngram_counts
        text_idx, ngram_idx = ragged_indices(ngram_counts)
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)
        return (
            windows[counts_to_offsets(padded_counts)[text_idx] + ngram_idx],
            ngram_counts,
        )
