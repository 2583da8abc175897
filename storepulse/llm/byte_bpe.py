"""Byte-level BPE encoding and decoding, implemented in SQL on an embedded DuckDB in each task.

Text is pre-tokenized into words by a regex. Each distinct word starts as one row per byte. A
recursive query joins adjacent token pairs to the merge table and merges each word's leftmost
lowest-ranked pair until no mergeable pair remains. Decoding joins ids to their bytes and
concatenates them in order. Token ids match tiktoken's for the same ranks and pattern.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_uint32,
    chunk_rows,
    flatten_list_array,
)
from storepulse.llm.documents import texts
from storepulse.llm.word_cache import WordCache, split_before_whitespace
from storepulse.llm.workers import Batches, Columns, map_partitions, get_worker_cached

# Pre-tokenization regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WINDOW_BYTES = 192
WINDOW_STRIDE = 128
ROWS_PER_QUERY = 100_000
CACHE_BYTES = 24 * 1024 * 1024
# Encoding uses roughly 30 times the input size in memory.
SLICE_BYTES = 1536 * 1024
_WORD_BOUNDARY_PATTERN = regex.compile(rb" [!-~]")

# Each row holds a token spanning bytes `start` to `stop`, plus the next token. A merged token
# replaces the right row of its pair, so only the row before the pair needs `following` updated.
MERGE_SQL = """
WITH RECURSIVE state(word, start, stop, token, following, final) AS (
    SELECT word, start, start + 1, token, following, false FROM symbols
    UNION ALL (
        WITH best AS (
            SELECT word, min((merged::BIGINT << 40) + (start::BIGINT << 20) + stop) AS choice
            FROM state JOIN merges ON pair = (token::BIGINT << 32) + following
            WHERE NOT final GROUP BY word
        ), chosen AS (
            SELECT word, (choice >> 40)::INT AS merged,
                   ((choice >> 20) & 1048575)::INT AS opens, (choice & 1048575)::INT AS seam
            FROM best
        )
        SELECT word, if(start = seam, opens, start), stop, if(start = seam, merged, token),
               if(stop = opens, merged, following), merged IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT final AND start IS DISTINCT FROM opens
    )
)
SELECT word, token FROM state WHERE final ORDER BY word, start
"""

DECODE_SQL = """
SELECT unhex(string_agg(hex, '' ORDER BY position)) AS decoded
FROM tokens JOIN vocabulary USING (token) GROUP BY part ORDER BY part
"""


class PreTokenizer:
    """Splits text into words by a regex, matching tiktoken's Unicode letter and number classes.

    The `regex` module and tiktoken use different Unicode versions. For matching, any code point
    they classify differently is replaced with a placeholder that both classify the same way.
    """

    # One placeholder per class (a long-established code point that no pattern special-cases), plus
    # one that belongs to neither class.
    _STAND_INS, _UNCLASSED = {r"\p{L}": "ª", r"\p{N}": "²"}, "\uffff"

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        make_encoding = partial(
            tiktoken.Encoding, mergeable_ranks=byte_ranks, special_tokens={}
        )
        self._classes = [
            (regex.compile(char_class), make_encoding(char_class, pat_str=char_class))
            for char_class in self._STAND_INS
        ]
        self._agreed: set[str] = set()
        self._disputed: dict[int, str] = {}

    def split(self, text: str) -> list[str]:
        if text.isascii() or self._agreed.issuperset(text):
            return self._pattern.findall(text)
        for character in set(text) - self._agreed:
            self._compare(character)
        matches = self._pattern.finditer(text.translate(self._disputed))
        return [text[match.start() : match.end()] for match in matches]

    def _compare(self, character: str) -> None:
        regex_classes = [
            compiled.pattern
            for compiled, _ in self._classes
            if compiled.match(character)
        ]
        tiktoken_classes = [
            encoding.name
            for _, encoding in self._classes
            if encoding.encode_ordinary(character)
        ]
        if regex_classes == tiktoken_classes:
            self._agreed.add(character)
        else:
            placeholder = (
                self._STAND_INS[tiktoken_classes[0]]
                if tiktoken_classes
                else self._UNCLASSED
            )
            self._disputed[ord(character)] = placeholder


class BytePairCodec:
    """Per-process BPE codec for one vocabulary, backed by a single-threaded in-memory DuckDB."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        entries = map(bytes.split, rank_file.splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, entries)
        }
        self._splitter = PreTokenizer(pattern)
        self._cuts_at_spaces = pattern == SPLIT_PATTERN
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._ranks = pa.array(ranks.values(), pa.int32())
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        self._lengths[self._ranks.to_numpy()] = pc.binary_length(
            self._tokens
        ).to_numpy()
        self._chunks = WordCache(self._encode_chunks, CACHE_BYTES // 2)
        self._words = WordCache(self._encode_words, CACHE_BYTES)

        merges = [
            ((ranks[token[:split_at]] << 32) + ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        pair_keys, merged_ids = np.array(merges, np.int64).reshape(-1, 2).T
        self._store("merges", pair=pair_keys, merged=merged_ids)
        self._store(
            "vocabulary", token=self._ranks, hex=[token.hex() for token in ranks]
        )

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of non-null texts into flat token ids and row offsets."""
        if not self._cuts_at_spaces:
            return flatten_list_array(self._encode_chunks(batch))
        data, text_offsets = get_binary_buffers(batch)
        split_points = np.union1d(text_offsets, _find_split_points(data))
        segments = to_binary_array(data, split_points)
        ids = [np.zeros(0, np.int32)]
        counts = [np.zeros(0, np.int64)]
        for start, end in chunk_rows(split_points, 2 * SLICE_BYTES):
            segment_ids, offsets = self._chunks.encode(
                *split_before_whitespace(segments[start:end])
            )
            ids.append(segment_ids)
            counts.append(np.diff(offsets))
        segment_offsets = lengths_to_offsets(np.concatenate(counts))
        return (
            np.concatenate(ids),
            segment_offsets[np.searchsorted(split_points, text_offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each row of token ids to bytes. Raise ValueError for an out-of-vocabulary id."""
        decoded = [np.zeros(0, np.uint8)]
        sizes = np.zeros(len(offsets) - 1, np.int64)
        for start in range(0, len(ids), ROWS_PER_QUERY):
            batch_ids = ids[start : start + ROWS_PER_QUERY]
            lengths = self._lengths.take(batch_ids, mode="clip")
            if (
                not lengths.all()
                or batch_ids.min() < 0
                or batch_ids.max() >= len(self._lengths)
            ):
                raise ValueError("an id is not in the vocabulary")
            # A row can span several queries; `part` identifies the portion within this one.
            batch_offsets = np.clip(offsets - start, 0, len(batch_ids))
            part = offsets_to_row_indices(batch_offsets).astype(np.int32)
            position = np.arange(len(batch_ids), dtype=np.int32)
            result = self._query(
                DECODE_SQL, "tokens", part=part, position=position, token=batch_ids
            )
            decoded.append(get_binary_buffers(result["decoded"].combine_chunks())[0])
            sizes += np.diff(lengths_to_offsets(lengths)[batch_offsets])
        return to_binary_array(np.concatenate(decoded), lengths_to_offsets(sizes))

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words_per_chunk = [
            self._splitter.split(chunk)
            for chunk in chunks.cast(pa.string()).to_pylist()
        ]
        words = pa.array(chain.from_iterable(words_per_chunk), pa.string()).cast(
            pa.binary()
        )
        return to_list_array(
            *self._words.encode(
                words,
                lengths_to_offsets(
                    [len(chunk_words) for chunk_words in words_per_chunk]
                ),
            )
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Look up in-vocabulary words and BPE-merge the rest, using windows for long words."""
        vocab_idx = pc.index_in(words, value_set=self._tokens).fill_null(-1).to_numpy()
        fits_window = pc.binary_length(words).to_numpy() <= WINDOW_BYTES
        single_token_idx = np.flatnonzero(vocab_idx >= 0)
        short_idx = np.flatnonzero((vocab_idx < 0) & fits_window)
        long_idx = np.flatnonzero((vocab_idx < 0) & ~fits_window)
        encoded = [
            to_list_array(
                self._ranks.take(vocab_idx[single_token_idx]),
                np.arange(len(single_token_idx) + 1),
            ),
            self._merge(words.take(short_idx)),
            self._merge_long(words.take(long_idx).to_pylist()),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([single_token_idx, short_idx, long_idx]))
        )

    def _merge(self, words: pa.BinaryArray) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        # The recursive CTE retains every iteration, and a word needs up to one iteration per byte,
        # so the cost is quadratic in word length.
        cumulative_cost = lengths_to_offsets(
            pc.binary_length(words).to_numpy().astype(np.int64) ** 2
        )
        for start_row, end_row in chunk_rows(cumulative_cost, 10 * ROWS_PER_QUERY):
            data, offsets = get_binary_buffers(words[start_row:end_row])
            word_idx = offsets_to_row_indices(offsets)
            token_ids = self._byte_tokens[data]
            next_token_ids = np.roll(token_ids, -1)
            next_token_ids[offsets[1:] - 1] = np.iinfo(np.int32).max
            byte_positions = (np.arange(len(data)) - offsets[word_idx]).astype(np.int32)
            result = self._query(
                MERGE_SQL,
                "symbols",
                word=word_idx.astype(np.int32),
                start=byte_positions,
                token=token_ids,
                following=next_token_ids,
            )
            counts = np.bincount(
                result["word"].to_numpy(), minlength=end_row - start_row
            )
            encoded.append(
                to_list_array(
                    result["token"].combine_chunks(), lengths_to_offsets(counts)
                )
            )
        return pa.concat_arrays(encoded)

    def _merge_long(self, words: list[bytes]) -> pa.ListArray:
        """Encode the overlapping windows of all long words in one batch, then stitch each word."""
        window_cache: dict[bytes, list[int]] = {}

        def cache_windows(windows: list[bytes]) -> None:
            window_cache.update(
                zip(windows, self._merge(pa.array(windows, pa.binary())).to_pylist())
            )

        def encode_window(window: bytes) -> list[int]:
            if window not in window_cache:
                cache_windows([window])
            return window_cache[window]

        cache_windows(
            list(
                {
                    word[start : start + WINDOW_BYTES]
                    for word in words
                    for start in _window_starts(word)
                }
            )
        )
        stitched = [
            _stitch_windows(word, encode_window, self._lengths) for word in words
        ]
        return pa.array(stitched, pa.list_(pa.int32()))

    def _store(self, name: str, **columns) -> None:
        self._database.from_arrow(pa.table(columns)).create(name)

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self._database.register(name, pa.table(columns))
        try:
            return self._database.sql(sql).to_arrow_table()
        finally:
            self._database.unregister(name)


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Find offsets roughly `SLICE_BYTES` apart at which `SPLIT_PATTERN` always starts a word."""
    starts = [0]
    while match := _WORD_BOUNDARY_PATTERN.search(data, starts[-1] + SLICE_BYTES):
        starts.append(match.start())
    return np.array(starts)


def _window_starts(word: bytes) -> range:
    return range(0, len(word) - WINDOW_BYTES + WINDOW_STRIDE, WINDOW_STRIDE)


def _stitch_windows(
    word: bytes, merged: Callable[[bytes], list[int]], token_lengths: np.ndarray
) -> list[int]:
    """Encode a long word by stitching its windows' token ids, in linear rather than quadratic time.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is, so two
    encodings can be joined at any token they share at the same byte offset. If a window shares no
    token, it is re-encoded from progressively earlier token boundaries, at worst from the start of
    the word. `merged` returns the token ids of a window.
    """
    ids: list[int] = []
    starts: list[int] = []
    for window_start in _window_starts(word):
        window_end = window_start + WINDOW_BYTES
        backtrack = 1
        while True:
            new_ids = merged(word[window_start:window_end])
            new_starts = list(
                accumulate(token_lengths[new_ids[:-1]].tolist(), initial=window_start)
            )
            overlap_idx = bisect_left(starts, window_start)
            index_by_token = {
                token: overlap_idx + i
                for i, token in enumerate(zip(starts[overlap_idx:], ids[overlap_idx:]))
            }
            candidates = enumerate(zip(new_starts, new_ids))
            splice_points = [
                (index_by_token[token], i)
                for i, token in candidates
                if token in index_by_token
            ]
            if splice_points or not window_start:
                break
            window_start = starts[max(overlap_idx - backtrack, 0)]
            backtrack = 2 * backtrack
        n_keep, n_skip = splice_points[0] if splice_points else (0, 0)
        ids[n_keep:], starts[n_keep:] = new_ids[n_skip:], new_starts[n_skip:]
    return ids


def _map_with_codec(
    df: DataFrame,
    ranks_path: str,
    pattern: str,
    transform: Callable[[BytePairCodec, pa.RecordBatch], Columns],
    schema_ddl: str,
) -> DataFrame:
    ranks_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            # Cache the codec per worker so that later tasks reuse its word caches.
            codec = get_worker_cached(BytePairCodec, ranks_broadcast.value, pattern)
            rows_per_slice = max(batch.num_rows * SLICE_BYTES // batch.nbytes, 1)
            for start in range(0, batch.num_rows, rows_per_slice):
                batch_slice = batch.slice(start, rows_per_slice)
                yield {"doc_id": batch_slice["doc_id"]} | transform(codec, batch_slice)
                # Each slice reallocates the cache arrays, and Arrow would retain the freed memory.
                pa.default_memory_pool().release_unused()

    return map_partitions(
        df, process_partition, f"doc_id long, {schema_ddl}", uses_resident=True
    )


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, using a rank file in tiktoken's format.

    Null and empty texts produce no ids, and special tokens are encoded as ordinary text. The rank
    file only needs to be readable on the driver. `pattern` must not contain capturing groups.
    Duplicate rows get the same ids, and empty input produces empty output. With the default
    pattern, very long texts are encoded in slices.
    """

    def transform(codec: BytePairCodec, batch: pa.RecordBatch) -> Columns:
        return {"token_ids": to_list_array(*codec.encode(batch["text"]))}

    return _map_with_codec(
        texts(docs), ranks_path, pattern, transform, "token_ids array<int>"
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return `doc_id` and the `decoded` bytes of `token_ids`. A null list decodes to empty bytes."""

    def transform(codec: BytePairCodec, batch: pa.RecordBatch) -> Columns:
        return {"decoded": codec.decode(*flatten_list_array(batch["token_ids"]))}

    tokens_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return _map_with_codec(
        tokens_df, ranks_path, SPLIT_PATTERN, transform, "decoded binary"
    )


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `n_tokens`, `token_bytes` and `decoded`.

    `token_bytes` holds the ids as little-endian unsigned 32-bit integers.
    """

    def transform(codec: BytePairCodec, batch: pa.RecordBatch) -> Columns:
        ids, offsets = codec.encode(batch["text"])
        return {
            "n_tokens": np.diff(offsets),
            "token_bytes": pack_uint32(ids, offsets),
            "decoded": codec.decode(ids, offsets),
        }

    schema_ddl = "n_tokens long, token_bytes binary, decoded binary"
    return _map_with_codec(texts(docs), ranks_path, pattern, transform, schema_ddl)
