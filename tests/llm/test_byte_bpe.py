import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import byte_bpe, jobs
from storepulse.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec
from storepulse.llm.word_cache import get_tokenizer_path
from tests.llm.support import documents, read_rows
from tests.support import assert_rows

RANKS_FILE = "byte_bpe_50k.tiktoken"


def load_codec_pair(name, pattern=SPLIT_PATTERN):
    content = Path(get_tokenizer_path(name)).read_bytes()
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec(content, pattern), reference


@pytest.fixture(scope="module")
def coders():
    return load_codec_pair(RANKS_FILE)


def assert_same_ids_and_bytes(coders, texts):
    codec, reference = coders
    ids, offsets = codec.encode(pa.array(texts))
    actual = [row.tolist() for row in np.split(ids, offsets[1:-1])]
    assert actual == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


def test_digests_match_tiktoken(spark, corpus, coders):
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        ids = np.array(coders[1].encode_ordinary(text or ""), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(jobs.byte_bpe_round_trip(spark, corpus), expected)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("aé'stl1.=  \n\r \x85\x1c\x00日😀", max_size=30), min_size=1))
def test_encoding_matches_tiktoken_for_arbitrary_text(coders, texts):
    assert_same_ids_and_bytes(coders, texts)


def test_encoding_matches_tiktoken_for_very_long_words(coders):
    rng = random.Random(0)
    units = "a", "=", "-", "0", "ab", "日"
    runs = [prefix + unit * 1501 for prefix in ("", " ", "x") for unit in units]
    random_words = [
        "".join(rng.choices(alphabet, k=3000)) for alphabet in ("ab", "etaoin", "=-_*.")
    ]
    assert_same_ids_and_bytes(
        coders, [*runs, *random_words, "a" * 193, " " * 700 + "x", "z" * 500_000]
    )


def test_pre_tokenizer_matches_tiktoken_for_every_code_point(coders):
    pre_tokenizer = byte_bpe.PreTokenizer(SPLIT_PATTERN)
    reference = coders[1]
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    # The apostrophe stays with the suffix, making "'s" one token, only after a letter or digit.
    (suffix_id,) = reference.encode_ordinary("'s")
    assert pre_tokenizer.split(text).count("'s") == reference.encode_ordinary(
        text
    ).count(suffix_id)
    recent_unicode_chars = "\u0c5c\u1c89\U00010d40\U00011de0\U000323b0"
    assert_same_ids_and_bytes(
        coders, [f"a{char}'s 1{char}2 {char}{char}x" for char in recent_unicode_chars]
    )


def test_long_texts_are_encoded_and_decoded_in_chunks(coders, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLICE_BYTES", 50)
    monkeypatch.setattr(byte_bpe, "ROWS_PER_QUERY", 70)
    random_text = "".join(random.Random(1).choices("aé'st1.   \n日", k=1500))
    assert_same_ids_and_bytes(coders, ["", random_text, "", "x" * 150 + " ", "y z", ""])


def test_supports_custom_vocabulary_and_split_pattern():
    coders = load_codec_pair("byte_bpe_multi_50k.tiktoken", r"\p{L}+ \p{L}+|\s+|\S")
    assert_same_ids_and_bytes(coders, ["Grüße aus Köln, mañana à l'été", ""])


def test_ids_round_trip_and_unknown_ids_raise(spark, coders):
    path = get_tokenizer_path(RANKS_FILE)
    encoded = byte_bpe.encode(
        documents(spark, [(1, "Hello world"), (None, None)]), path
    )
    assert_rows(encoded, [(1, [15496, 995]), (None, [])])
    assert_rows(byte_bpe.decode(encoded, path), [(1, b"Hello world"), (None, b"")])
    with pytest.raises(ValueError):
        coders[0].decode(np.array([50_256]), np.array([0, 1]))
