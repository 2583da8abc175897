"""Vectorized word tokenization for batches of texts.

A word is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from storepulse.llm.arrays import to_binary_array, get_binary_buffers, chunk_rows

# Word-level processing uses 10-20x the memory of the input text.
SLICE_BYTES = 1024 * 1024
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in range(0x100)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text `i` is `vocabulary[terms[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.BinaryArray
    terms: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence, stable across batches."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist())
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.terms]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive texts that are small enough to tokenize at once."""
    return (
        slice(start, stop)
        for start, stop in chunk_rows(get_binary_buffers(texts)[1], SLICE_BYTES)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    data, byte_offsets = get_binary_buffers(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    in_word = normalized != 0
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[byte_offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = normalized[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    encoded = words.dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(is_word_start), byte_offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
