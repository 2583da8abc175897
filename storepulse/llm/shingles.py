"""Compute word shingle sets, MinHash signatures and exact set intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from storepulse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
)
from storepulse.llm.words import split_words, iter_text_slices

SIGNATURE_LENGTH = 128
SHINGLE_BATCH_SIZE = 1024
_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_ODD_BASE = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles.

    A text with fewer than `width` words yields a single shingle. A text with no words yields one
    hash of its raw bytes, so it matches only identical texts.
    """
    return [
        shingles
        for chunk in iter_text_slices(texts)
        for shingles in _compute_shingle_sets(texts[chunk], width)
    ]


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(texts)
    starts = lengths_to_offsets(words.counts + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    for row in np.flatnonzero(words.counts == 0):
        padded_hashes[starts[row]] = xxhash.xxh3_64_intdigest(texts[row].as_buffer())
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * _ODD_BASE
            + padded_hashes[offset : offset + len(rolling_hashes)]
        )
    hashes = mix64(rolling_hashes)
    ends = starts[:-1] + np.maximum(words.counts - width + 1, 1)
    return [
        _distinct(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def minhash_signature(shingles: np.ndarray) -> bytes:
    """Return the low two bytes of the minimum hash for each of `SIGNATURE_LENGTH` hash functions."""
    hashes32 = shingles.astype(np.uint32)
    batch_minima = [
        np.multiply.outer(
            _MULTIPLIERS, hashes32[start : start + SHINGLE_BATCH_SIZE]
        ).min(axis=1)
        for start in range(0, len(hashes32), SHINGLE_BATCH_SIZE)
    ]
    return np.min(batch_minima, axis=0).astype("<u2").tobytes()


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each set indexed by `left` shares with each other set indexed by `right`.

    Computed as a product of incidence matrices over the shingles that occur in more than one set.
    """
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_ids = offsets_to_row_indices(
        lengths_to_offsets([len(shingles) for shingles in sets])
    )[order]
    is_repeat = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    shingle_ids = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    set_ids = set_ids[is_shared]
    counts = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, shingle_ids.max(initial=-1) + 1, SHINGLE_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(shingle_ids, [start, start + SHINGLE_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(sets), shingle_ids[batch][-1] - start + 1), np.float32
        )
        incidence[set_ids[batch], shingle_ids[batch] - start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int32)
    return counts


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]
