"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document into segments of a few megabytes of text, so even the most
frequent term never has one large posting list. Token positions run consecutively across the
documents of a segment, and each term has one row of delta-encoded positions. The row for the empty
term stores the segment's document metadata.

A search scans the index once without shuffling it: each segment is searched by the task that reads
its file, after a prefilter drops most postings of non-query terms. Phrase matching starts from the
rarest term and intersects its posting list with those of the other terms, shifted by their offsets
in the phrase, in ascending order of frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    chunk_rows,
    flatten_list_array,
)
from storepulse.llm.documents import row_key, sanitize_text
from storepulse.llm.files import open_mapped
from storepulse.llm.words import split_words
from storepulse.llm.workers import Batches, Columns, map_batches, map_partitions
from storepulse.operators.relational import prefilter_by_key
from storepulse.session import materialize, clone_session, materialize_temporarily

QUERY_BLOCK_BYTES = 4 * 1024 * 1024
CANDIDATE_BATCH_SIZE = 1_000_000
INDEX_SCHEMA = (
    "segment long, term string, gaps array<int>, "
    "documents array<struct<row_key struct<doc_id long, text_hash long>, n_words long>>"
)
MATCH_SCHEMA = "segment long, slot int, query_id string, start long, end long"
_TERM_STRIDE = 1 << 32
# Disable file splitting so that each task sees every row of the segments in its file.
_NO_FILE_SPLIT_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], "1t"
)


@dataclass(frozen=True)
class InvertedIndex:
    rows: DataFrame
    path: str

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> InvertedIndex:
        """Index every word in `docs` and write the index to `path`, without a shuffle."""
        keyed_docs = docs.select(
            row_key().alias("row_key"), sanitize_text().alias("text")
        )
        postings = map_partitions(keyed_docs, _build_segments, INDEX_SCHEMA)
        postings.write.option("compression", "zstd").parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> InvertedIndex:
        return cls(spark.read.schema(INDEX_SCHEMA).parquet(path), path)

    def documents(self) -> DataFrame:
        """Return `row_key` and `n_words` for each indexed row, keyed by `segment` and `slot`."""
        metadata = self.rows.filter(F.col("term") == "")
        metadata = metadata.select(
            "segment", F.posexplode("documents").alias("slot", "document")
        )
        return metadata.select("segment", "slot", "document.*")

    def search(
        self,
        queries: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return `segment`, `slot`, `start` and `end` for each match of a `query_id`'s `text`.

        Positions are zero-based word offsets in the document, and `end` is exclusive. By default a
        query is a single phrase. With `window`, each n-gram of that many words is a phrase; a
        shorter query is still one phrase. With `slop`, the words must occur in order with at most
        that many other words between them in total. Overlapping matches of the same query are
        merged. A query with no words matches nothing, and a null id becomes the empty string.

        Tasks read the queries from shared storage in blocks of about `block_bytes`.
        """
        spark = self.rows.sparkSession
        query_id = F.coalesce(F.col("query_id").cast("string"), F.lit("")).alias(
            "query_id"
        )
        queries = queries.select(query_id, sanitize_text().alias("text")).distinct()
        total_bytes = queries.agg(
            F.sum(F.octet_length("text") + F.octet_length("query_id") + 8)
        ).first()
        n_blocks = max(math.ceil((total_bytes[0] or 0) / block_bytes), 1)
        with materialize_temporarily(
            spark, queries.repartition(n_blocks)
        ) as query_blocks:
            index_df = self.open(
                clone_session(spark, _NO_FILE_SPLIT_CONF), self.path
            ).rows
            postings = prefilter_by_key(
                index_df,
                map_batches(query_blocks, _extract_query_terms, "term string"),
                "term",
            ).select(
                "segment", "term", "gaps", F.col("documents.n_words").alias("lengths")
            )
            block_files = [unquote(path) for path in query_blocks.inputFiles()]
            search_partition = partial(
                _search, block_files=block_files, window=window, slop=slop
            )
            return materialize(
                map_partitions(postings, search_partition, MATCH_SCHEMA), spark
            )


@dataclass(frozen=True)
class Phrases:
    """Tokenized query phrases, stored as flat arrays.

    Phrase `i` belongs to `query_ids[query[i]]` and consists of `terms[offsets[i]:offsets[i + 1]]`.
    """

    query_ids: pa.Array
    vocabulary: pa.Array
    query: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table, window: int | None) -> Phrases:
        words = split_words(queries["text"].combine_chunks())
        phrase_lengths = np.minimum(words.counts, window) if window else words.counts
        phrase_counts = np.where(words.counts > 0, words.counts - phrase_lengths + 1, 0)
        query_idx = np.repeat(np.arange(len(phrase_counts)), phrase_counts)
        terms = words.terms[
            concat_ranges(
                concat_ranges(words.offsets[:-1], phrase_counts),
                phrase_lengths[query_idx],
            )
        ]
        vocabulary = words.vocabulary.cast(pa.string())
        query_ids = queries["query_id"].combine_chunks()
        return cls(
            query_ids,
            vocabulary,
            query_idx,
            terms,
            lengths_to_offsets(phrase_lengths[query_idx]),
        )


def _build_segments(batches: Batches) -> Iterator[Columns]:
    for batch_idx, batch in enumerate(batches):
        words = split_words(batch["text"])
        posting_keys = np.sort(
            words.terms.astype(np.int64) * _TERM_STRIDE + np.arange(len(words.terms))
        )
        offsets = lengths_to_offsets(
            np.bincount(words.terms, minlength=len(words.vocabulary))
        )
        positions = (posting_keys % _TERM_STRIDE).astype(np.int32)
        gaps = np.diff(positions, prepend=np.int32(0))
        gaps[offsets[:-1]] = positions[offsets[:-1]]
        documents = pa.StructArray.from_arrays(
            [batch["row_key"], words.counts], ["row_key", "n_words"]
        )
        n_rows = len(words.vocabulary) + 1
        yield {
            "segment": np.full(
                n_rows, TaskContext.get().partitionId() * _TERM_STRIDE + batch_idx
            ),
            "term": pa.concat_arrays(
                [pa.array([""]), words.vocabulary.cast(pa.string())]
            ),
            "gaps": to_list_array(gaps, np.append(0, offsets)),
            "documents": to_list_array(
                documents, np.append(0, np.full(n_rows, batch.num_rows))
            ),
        }


def _extract_query_terms(queries: pa.RecordBatch) -> Columns:
    """Return the distinct query terms, plus the empty term that keys the document metadata."""
    terms = split_words(queries["text"]).vocabulary.cast(pa.string())
    return {"term": pa.concat_arrays([pa.array([""]), terms])}


def _search(
    postings: Batches, block_files: list[str], window: int | None, slop: int
) -> Iterator[Columns]:
    @lru_cache(maxsize=2)
    def load_phrases(path: str) -> Phrases:
        with open_mapped(path) as source:
            return Phrases.of(pq.ParquetFile(source).read(use_threads=False), window)

    def split_by_segment(batch: pa.RecordBatch) -> Batches:
        boundaries = np.flatnonzero(
            np.diff(batch["segment"].to_numpy(), prepend=-1, append=-1)
        )
        return (batch[start:end] for start, end in pairwise(boundaries))

    chunks = (chunk for batch in postings for chunk in split_by_segment(batch))
    for _, segment_chunks in groupby(chunks, lambda chunk: chunk["segment"][0]):
        segment = pa.Table.from_batches(segment_chunks).combine_chunks()
        for path in block_files:
            yield _search_segment(segment, load_phrases(path), slop)


def _search_segment(segment: pa.Table, phrases: Phrases, slop: int) -> Columns:
    doc_offsets = lengths_to_offsets(
        flatten_list_array(segment["lengths"].combine_chunks())[0]
    )
    term_rows = pc.index_in(
        phrases.vocabulary, value_set=segment["term"].combine_chunks()
    )
    gaps, posting_offsets = flatten_list_array(
        segment["gaps"].combine_chunks().take(term_rows)
    )
    prefix_sums = lengths_to_offsets(gaps)
    term_ids = offsets_to_row_indices(posting_offsets)
    # Pack all postings into one sorted array of (term, position) keys, with a sentinel at each end.
    posting_keys = np.concatenate(
        [
            [-_TERM_STRIDE],
            term_ids * _TERM_STRIDE
            + prefix_sums[1:]
            - prefix_sums[posting_offsets[term_ids]],
            [1 << 62],
        ]
    )

    term_freqs = np.diff(posting_offsets)[phrases.terms]
    freq_order = np.lexsort((term_freqs, offsets_to_row_indices(phrases.offsets)))
    rarest_idx = freq_order[phrases.offsets[:-1]]
    spans = np.zeros((3, 0), np.int64)
    for chunk_start, chunk_end in chunk_rows(
        lengths_to_offsets(term_freqs[rarest_idx]), CANDIDATE_BATCH_SIZE
    ):
        anchors = rarest_idx[chunk_start:chunk_end]
        phrase_idx = np.repeat(np.arange(chunk_start, chunk_end), term_freqs[anchors])
        positions = (
            posting_keys[
                1
                + concat_ranges(
                    posting_offsets[phrases.terms[anchors]], term_freqs[anchors]
                )
            ]
            % _TERM_STRIDE
        )
        phrase_idx, start, end = _intersect_postings(
            posting_keys, phrases, freq_order, phrase_idx, positions, slop
        )
        start_doc, end_doc = np.searchsorted(doc_offsets, [start, end - 1], "right")
        matches = np.stack([phrases.query[phrase_idx], start, end])[
            :, start_doc == end_doc
        ]
        spans = _merge_overlaps(np.concatenate([spans, matches], axis=1))

    query_idx, start, end = spans
    slot = np.searchsorted(doc_offsets, start, "right") - 1
    return {
        "segment": np.full(len(slot), segment["segment"][0].as_py()),
        "slot": slot.astype(np.int32),
        "query_id": phrases.query_ids.take(query_idx),
        "start": start - doc_offsets[slot],
        "end": end - doc_offsets[slot],
    }


def _intersect_postings(
    posting_keys: np.ndarray,
    phrases: Phrases,
    freq_order: np.ndarray,
    phrase_idx: np.ndarray,
    positions: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match each phrase around its rarest term's positions; return phrase index, start and end."""
    term_keys = phrases.terms.astype(np.int64) * _TERM_STRIDE
    first = phrases.offsets[:-1]
    last = phrases.offsets[1:] - 1
    anchor = freq_order[first]
    max_offset = int((last - first).max(initial=0))
    for rank in range(1, max_offset + 1):
        if not len(phrase_idx):
            break
        word_idx = freq_order[np.minimum(first[phrase_idx] + rank, last[phrase_idx])]
        expected_keys = term_keys[word_idx] + positions + word_idx - anchor[phrase_idx]
        in_range = (
            posting_keys[np.searchsorted(posting_keys, expected_keys - slop)]
            <= expected_keys + slop
        )
        phrase_idx = phrase_idx[in_range]
        positions = positions[in_range]
    first = first[phrase_idx]
    anchor = anchor[phrase_idx]
    last = last[phrase_idx]
    if not slop:
        return phrase_idx, positions - (anchor - first), positions + (last - anchor) + 1

    # Per-term proximity guarantees neither word order nor total slop, so expand outwards from the
    # anchor to the nearest occurrence of each successive term.
    start = end = positions
    for step in range(1, max_offset + 1):
        left_key = term_keys[np.maximum(anchor - step, first)]
        right_key = term_keys[np.minimum(anchor + step, last)]
        prev_pos = (
            posting_keys[np.searchsorted(posting_keys, left_key + start) - 1] - left_key
        )
        next_pos = (
            posting_keys[np.searchsorted(posting_keys, right_key + end, "right")]
            - right_key
        )
        start = np.where(
            anchor - step >= first, np.maximum(prev_pos, -_TERM_STRIDE // 2), start
        )
        end = np.where(
            anchor + step <= last, np.minimum(next_pos, _TERM_STRIDE // 2), end
        )
    within_slop = end - start <= last - first + slop
    return phrase_idx[within_slop], start[within_slop], end[within_slop] + 1


def _merge_overlaps(spans: np.ndarray) -> np.ndarray:
    """Merge each query's overlapping spans. The array's rows are query index, start and end."""
    if not spans.size:
        return spans
    query_idx, start, end = spans[:, np.argsort(spans[0] * _TERM_STRIDE + spans[1])]
    running_max_end = np.maximum.accumulate(query_idx * _TERM_STRIDE + end)
    group_starts = np.flatnonzero(
        np.append(True, (query_idx * _TERM_STRIDE + start)[1:] >= running_max_end[:-1])
    )
    return np.stack(
        [
            query_idx[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )
