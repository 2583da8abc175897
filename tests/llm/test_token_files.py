import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storepulse.llm import jobs
from storepulse.llm.token_files import TextEncoder, read_token_files, write_token_files
from storepulse.llm.word_cache import (
    WordCache,
    split_before_whitespace,
    get_tokenizer_path,
)
from tests.llm.support import documents, generate_text, read_rows
from tests.support import assert_rows

VOCABULARY_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(
        Path(get_tokenizer_path(VOCABULARY_FILE)).read_text(encoding="utf-8")
    )


def test_token_files_match_tokenizer_output_in_doc_id_order(spark, corpus, tokenize):
    actual_rows = sorted(
        jobs.token_file_round_trip(spark, corpus).collect(), key=lambda row: row.start
    )
    docs = read_rows(corpus, "documents", "doc_id", "text")
    tokenized_docs = [
        (doc_id, np.array([*tokenize(text), 1], "<u4")) for doc_id, text in docs
    ]
    expected = [
        (doc_id, len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in tokenized_docs
    ]
    assert_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual_rows], expected
    )
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in actual_rows]
    assert sort_keys == sorted(sort_keys)
    end_offsets = [row.start + row.n_tokens for row in actual_rows]
    assert [row.start for row in actual_rows] == [0, *end_offsets][: len(actual_rows)]


def test_parts_can_be_memory_mapped_and_orphan_files_are_ignored(
    spark, tmp_path, many_slices, tokenize
):
    rows = [(n, generate_text(n, n % 9)) for n in range(200)]
    docs_df = documents(spark, rows[::-1])
    write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(VOCABULARY_FILE), end_id=70_000
    )
    (tmp_path / "part-00000-lost.tokens").write_bytes(b"left by a lost task")
    parts = sorted(
        pq.read_table(tmp_path / "manifest").to_pylist(), key=lambda part: part["base"]
    )
    assert len(parts) > 10 and {part["dtype"] for part in parts} == {"<u4"}
    token_arrays = [
        np.memmap(tmp_path / f"{part['name']}.tokens", part["dtype"], "r")
        for part in parts
    ]
    expected = [(doc_id, [*tokenize(text), 70_000]) for doc_id, text in rows]
    assert np.concatenate(token_arrays).tolist() == [
        token for _, ids in expected for token in ids
    ]
    assert_rows(
        read_token_files(spark, str(tmp_path)).select("doc_id", "token_ids"), expected
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(tmp_path), get_tokenizer_path(VOCABULARY_FILE), 1
        )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("aAΣé'st1.  \n\t \x1c日😀", max_size=20), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenize, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == list(
        map(tokenize, texts)
    )


def test_word_cache_stays_correct_after_eviction():
    def encode_as_lengths(words):
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_lengths, capacity=300)
    for seed in range(5):
        words, offsets = split_before_whitespace(pa.array([generate_text(seed, 100)]))
        assert cache.encode(words, offsets)[0].tolist() == list(
            map(len, words.to_pylist())
        )
