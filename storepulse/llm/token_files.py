"""Read and write token ids as flat binary files that a trainer can memory-map.

A dataset is a directory of parts, sorted by ascending document id. All numbers are little-endian.

    NAME.tokens   uint16 or uint32 token ids of all documents in the part
    NAME.offsets  uint64 start offset of each document in the part, then the final end offset
    NAME.docs     int64 document ids; the first `n_unnamed` documents have a null id
    manifest/     one Parquet row per part, with `base`, the token count of all preceding parts

The manifest is written last as a commit marker, so readers never see a partial dataset.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache, partial
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storepulse.folders import StorageFolder
from storepulse.llm import files
from storepulse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_uint32,
    chunk_rows,
    flatten_list_array,
)
from storepulse.llm.documents import texts
from storepulse.llm.word_cache import WordCache, split_before_whitespace
from storepulse.llm.workers import Batches, Columns, map_partitions
from storepulse.session import create_local_df

PART_SCHEMA = (
    "name string, dtype string, n_documents long, n_unnamed long, n_tokens long"
)
MANIFEST_SCHEMA = f"{PART_SCHEMA}, base long"
TOKENS_PER_READ = 2_000_000
WORDS_PER_CALL = 10_000
_PROBE_TEXT = "It's  a test,\n\n of 12 words: ça va?  \nYes. "


class TextEncoder:
    """Wrapper around a `tokenizers` tokenizer that encodes special tokens in a text as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._cache = WordCache(self._encode_each)
        probe = pa.array([_PROBE_TEXT])
        per_word_ids, _ = self._cache.encode(*split_before_whitespace(probe))
        self._splits_at_spaces = (
            per_word_ids.tolist() == self._encode_each(probe)[0].as_py()
        )

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and offsets, using the word cache unless it would change the ids."""
        if self._splits_at_spaces:
            return self._cache.encode(*split_before_whitespace(batch))
        return flatten_list_array(self._encode_each(batch))

    def _encode_each(self, strings: pa.Array) -> pa.ListArray:
        encoded = []
        for start in range(0, len(strings), WORDS_PER_CALL):
            chunk = (
                strings[start : start + WORDS_PER_CALL].cast(pa.string()).to_pylist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
            encoded.append(
                to_list_array(np.fromiter(chain.from_iterable(ids), np.int32), offsets)
            )
        return pa.concat_arrays(encoded)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write the token ids to `path`.

    A null or empty text is encoded as just `end_id`. Rows with a null id come first, and rows with
    duplicate ids are all kept, ordered by text hash. Empty input produces no parts. The tokenizer
    file only needs to be readable on the driver.
    """
    spark = docs.sparkSession
    folder = StorageFolder(spark, path)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{path} already holds token files")
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    location = folder.path

    def write_partition(batches: Batches) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is not None:
            yield _write_part(
                chain([first_batch], batches),
                location,
                _get_cached_encoder(definition.value),
                end_id,
            )

    sort_keys = "doc_id", "text_hash"
    hashed_df = texts(docs).withColumn("text_hash", F.xxhash64("text"))
    sorted_df = hashed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    # Collects one row per non-empty partition, in partition order.
    parts = map_partitions(sorted_df, write_partition, PART_SCHEMA).collect()
    base_offsets = accumulate((part.n_tokens for part in parts), initial=0)
    manifest_rows = [(*part, base) for part, base in zip(parts, base_offsets)]
    create_local_df(spark, manifest_rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(
        (folder / "manifest").path
    )


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and `token_ids` per document.

    With `as_bytes`, `token_ids` is a binary column of packed little-endian uint32 values.
    """
    folder = StorageFolder(spark, path)
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet((folder / "manifest").path)
    read_partition = partial(_read_parts, location=folder.path, as_bytes=as_bytes)
    ids_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    return map_partitions(
        manifest_df.repartition(max(manifest_df.count(), 1)), read_partition, schema
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> TextEncoder:
    """Return an encoder cached per Python worker, so its word cache is reused across tasks."""
    return TextEncoder(definition)


def _write_part(
    batches: Batches, location: str, encoder: TextEncoder, end_id: int
) -> Columns:
    part_name = files.unique_part_name()
    dtype = "<u2" if max(encoder.vocabulary_size - 1, end_id) <= 0xFFFF else "<u4"
    n_documents = n_null_ids = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(files.create(f"{location}/{part_name}.{extension}"))
            for extension in ("tokens", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            ids, batch_offsets = encoder.encode(batch["text"])
            end_offsets = (
                n_tokens + batch_offsets[1:] + np.arange(1, len(batch_offsets))
            )
            tokens_file.write(np.insert(ids.astype(dtype), batch_offsets[1:], end_id))
            offsets_file.write(end_offsets.astype("<u8"))
            doc_ids_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            n_documents += batch.num_rows
            n_null_ids += batch["doc_id"].null_count
            n_tokens = int(end_offsets[-1])
    return {
        "name": [part_name],
        "dtype": [dtype],
        "n_documents": [n_documents],
        "n_unnamed": [n_null_ids],
        "n_tokens": [n_tokens],
    }


def _read_parts(batches: Batches, location: str, as_bytes: bool) -> Iterator[Columns]:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        path_prefix = f"{location}/{part['name']}"
        itemsize = np.dtype(part["dtype"]).itemsize
        with files.open_mapped(f"{path_prefix}.offsets") as source:
            offsets = np.frombuffer(source.read_buffer(), "<u8").astype(np.int64)
        with files.open_mapped(f"{path_prefix}.docs") as source:
            raw_doc_ids = np.frombuffer(source.read_buffer(), "<i8")
            doc_ids = pa.array(
                raw_doc_ids, mask=np.arange(len(raw_doc_ids)) < part["n_unnamed"]
            )
        with files.open_mapped(f"{path_prefix}.tokens") as source:
            if (
                source.size() != part["n_tokens"] * itemsize
                or len(doc_ids) != len(offsets) - 1
            ):
                raise ValueError(f"{path_prefix} does not match the manifest")
            for start, end in chunk_rows(offsets, TOKENS_PER_READ):
                chunk_offsets = offsets[start : end + 1] - offsets[start]
                source.seek(int(offsets[start]) * itemsize)
                ids = np.frombuffer(
                    source.read_buffer(int(chunk_offsets[-1]) * itemsize), part["dtype"]
                )
                token_ids = (
                    pack_uint32(ids, chunk_offsets)
                    if as_bytes
                    else to_list_array(ids.astype(np.int32), chunk_offsets)
                )
                yield {
                    "doc_id": doc_ids[start:end],
                    "start": part["base"] + offsets[start:end],
                    "n_tokens": np.diff(chunk_offsets),
                    "token_ids": token_ids,
                }
