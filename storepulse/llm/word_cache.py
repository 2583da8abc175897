"""Word-level tokenization cache. Most words in a corpus repeat, so each is tokenized only once."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storepulse.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    flatten_list_array,
)

CACHE_BYTES = 40 * 1024 * 1024


class WordCache:
    """Cache of token IDs per word. When full, it evicts the least frequently used half."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = CACHE_BYTES
    ):
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(
        self, words: pa.BinaryArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text offsets. `offsets` delimits each text in `words`."""
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(encoded.dictionary.take(misses))
        self._uses[cache_indices] += 1
        token_ids, word_offsets = flatten_list_array(
            self._ids.take(cache_indices[encoded.indices.to_numpy()])
        )
        self._make_room()
        return token_ids, word_offsets[offsets]

    def _learn(self, words: pa.BinaryArray) -> None:
        token_ids = self._encode(words)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, token_ids])
        self._uses = np.append(self._uses, np.zeros(len(words), np.int32))

    def _make_room(self) -> None:
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._capacity
        ):
            top_indices = np.argsort(-self._uses, kind="stable")[
                : len(self._words) // 2
            ]
            self._words, self._ids = self._words.take(top_indices), self._ids.take(
                top_indices
            )
            self._uses = self._uses[top_indices]


def split_before_whitespace(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into words with their leading whitespace; return the words and per-text offsets.

    Splits occur only before a space or newline that follows a visible ASCII character, and before
    a space that precedes one. Tokenizers with standard pre-tokenization patterns never merge
    across these boundaries.
    """
    data, offsets = get_binary_buffers(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == 0x0A))[1:]
    is_boundary[: len(data) - 1] |= is_space[:-1] & is_visible[1:]
    is_boundary[offsets] = True
    word_starts = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_starts), np.searchsorted(word_starts, offsets)


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return os.path.join(folder, filename)
