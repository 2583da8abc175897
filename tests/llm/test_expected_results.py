"""Test SQL-expressible jobs against reference SQL on another engine and against plain Python."""

import hashlib
from collections import defaultdict

import pytest

from storepulse.llm import expected, jobs
from tests.llm.support import lower_ascii, read_rows, run_sql, split_words
from tests.support import assert_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def max_id(ids):
    return max(set(ids) - {None}, default=None)


def reference_exact_copies(docs, _):
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[lower_ascii(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        yield from (
            (row_id, max_id(ids), len(ids), row_id == max_id(ids), sha256(text))
            for row_id in ids
        )


def reference_repeated_lines(docs, _):
    def get_doc_ids(line):
        key = lower_ascii(line.strip(" \t\n\x0b\x0c\r"))
        return ids_by_line[key] if len(key) >= 20 else set()

    ids_by_line = defaultdict(set)
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in docs]
    for doc_id, lines in doc_lines:
        for line in lines:
            get_doc_ids(line).add(doc_id)
    for doc_id, lines in doc_lines:
        kept_lines = [
            line
            for line in lines
            if len(ids := get_doc_ids(line)) < 3 or doc_id == max_id(ids)
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), sha256(
            "\n".join(kept_lines)
        )


def reference_benchmark_overlap(docs, items):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ids_by_ngram[tuple(words[start : start + 10])].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, ids_by_ngram))
    for doc_id, text in docs:
        words = split_words(text)
        positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ids_by_ngram.get(tuple(words[start : start + size])):
                    positions = positions | {*range(start, start + size)}
                    matched_ids = matched_ids | item_ids
        yield doc_id, len(words), len(positions), len(matched_ids), sha256(
            ",".join(sorted(matched_ids))
        ), bool(positions)


REFERENCES_BY_JOB = {
    jobs.benchmark_overlap: (
        expected.BENCHMARK_OVERLAP_SQL,
        reference_benchmark_overlap,
    ),
    jobs.repeated_lines: (expected.REPEATED_LINES_SQL, reference_repeated_lines),
    jobs.exact_copies: (expected.EXACT_COPIES_SQL, reference_exact_copies),
}


@pytest.mark.parametrize("job", REFERENCES_BY_JOB)
def test_job_matches_sql_and_python_references(spark, corpus, job):
    sql, python_reference = REFERENCES_BY_JOB[job]
    expected_columns, expected_rows = run_sql(corpus, sql)
    result_df = job(spark, corpus)
    assert result_df.columns == expected_columns
    assert_rows(actual_rows := result_df.collect(), expected_rows)
    docs = read_rows(corpus, "documents", "doc_id", "text")
    assert_rows(
        actual_rows,
        python_reference(docs, read_rows(corpus, "benchmark", "item_id", "text")),
    )
