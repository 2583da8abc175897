"""Test secret scanning. All credentials in these tests are fake."""

import hashlib
import random
import re
import string

import pytest

from storepulse.llm import jobs
from tests.llm.support import documents, generate_text, read_rows, write_corpus
from tests.support import assert_rows

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
CONTEXT_TEMPLATES = [
    'headers = {{"Authorization": "Bearer {}"}}',
    "def connect(settings):\n    signing_key = load('{}')\n    return Client(signing_key)",
    "postgres://admin:{}@db.example.com/shop",
    generate_text(1, 60) + " the session is {} " + generate_text(2, 60),
]


def generate_fake_key(seed, length):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def test_base_matches_agree_with_reference_regexes(spark, corpus):
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        ]
        serialized_spans = ",".join(span[2] for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows(jobs.secret_spans(spark, corpus).drop("spans"), expected)


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    rows = [(1, f"db_Password = '{'z' * 12}'"), (2, f"db_Password = '{'z' * 11}'")]
    result_df = jobs.secret_spans(spark, write_corpus(tmp_path, rows))
    expected = [
        (1, 1, 0, 0, hashlib.sha256(b"assign:3:27").hexdigest(), "assign:3:27"),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
    assert_rows(result_df, expected)


def test_job_reports_novel_spans_alongside_regex_matches(spark, tmp_path):
    text = f"id {'0f' * 8}\nAuthorization: Bearer {generate_fake_key(3, 40)}"
    result_df = jobs.secret_spans(
        spark, write_corpus(tmp_path, [(1, text), (2, generate_text(1, 50))])
    )
    assert_rows(
        result_df.select("doc_id", "spans"), [(1, "hex:3:19,novel:42:82"), (2, "")]
    )
