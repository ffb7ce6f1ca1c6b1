"""Vectorized word tokenization and hashing for batches of texts, with no per-word Python loop."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bookvalue.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_column,
    sizes_to_bounds,
    sliding_uint64_view,
    mix64,
    concat_ranges,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def _build_folding_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps separators to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


# WHITESPACE_FOLDING splits words on ASCII whitespace, PUNCTUATION_FOLDING on any non-alphanumeric
# ASCII character. Non-ASCII bytes are always part of a word.
WHITESPACE_FOLDING = _build_folding_table(string.whitespace)
PUNCTUATION_FOLDING = _build_folding_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)


class Sequences(NamedTuple):
    """A ragged array in which sequence ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Word offsets and sizes in the normalized ``data``; ``bounds`` delimits each text's words."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def split_words(texts: list[bytes], folding_table: bytes) -> Words:
    data = b" ".join([b"", *texts, b""]).translate(folding_table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = edges[0::2] + 1
    bounds = np.searchsorted(starts, sizes_to_bounds([len(text) + 1 for text in texts]))
    return Words(data, starts, edges[1::2] - edges[0::2], bounds)


def to_word_strings(words: Words) -> pa.Array:
    """Return the normalized words as an Arrow binary array."""
    data = np.frombuffer(words.data, np.uint8)
    return to_binary_column(data[data != _SPACE], sizes_to_bounds(words.sizes))


def hash_words(texts: list[bytes], folding_table: bytes) -> Sequences:
    """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
    data, starts, sizes, bounds = split_words(texts, folding_table)
    uint64_view = sliding_uint64_view(data)

    def hash_chunk(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        ) + remaining.view(np.uint64)

    hashes = hash_chunk(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    extra_hashes = mix64(
        hash_chunk(starts[word_idx] + offsets, sizes[word_idx] - offsets)
    )
    hashes[long_words] += np.add.reduceat(
        extra_hashes, sizes_to_bounds(n_extra_chunks)[:-1]
    )
    return Sequences(hashes, bounds)


def pad_sequences(tokens: Sequences, min_length: int) -> Sequences:
    """Right-pad non-empty sequences with zeros to at least ``min_length``."""
    sizes = np.diff(tokens.bounds)
    pad_sizes = np.where(sizes > 0, np.maximum(min_length - sizes, 0), 0)
    values = np.insert(tokens.values, np.repeat(tokens.bounds[1:], pad_sizes), 0)
    return Sequences(values, sizes_to_bounds(sizes + pad_sizes))


def hash_shingles(tokens: Sequences, width: int) -> Sequences:
    """Compute a 64-bit hash of every shingle of ``width`` consecutive tokens within a sequence."""
    count = max(len(tokens.values) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += tokens.values[offset : offset + count]
    sizes = np.maximum(np.diff(tokens.bounds) - width + 1, 0)
    return Sequences(
        mix64(hashes[concat_ranges(tokens.bounds[:-1], sizes)]), sizes_to_bounds(sizes)
    )
