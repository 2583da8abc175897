"""Test spelling variant grouping against a brute-force pairwise comparison on synthetic words."""

import random
from itertools import product

import pytest

from storepulse.llm.spelling import count_words, group_variants, extract_words
from storepulse.session import create_local_df
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_rows


def make_word_counts_df(spark, rows):
    return create_local_df(spark, rows, "word string, n long")


def is_one_edit_apart(word, other):
    word, other = sorted((word, other), key=len)
    if len(word) == len(other):
        return sum(left != right for left, right in zip(word, other)) == 1
    return any(other[:i] + other[i + 1 :] == word for i in range(len(other)))


def brute_force_corrections(counts):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 2 * counts[word] else None
    for word, correction in corrections.items():
        root = word
        while corrections[root]:
            root = corrections[root]
        yield word, correction, root, counts[word], len(neighbors[word]), counts.get(
            correction
        )


@pytest.mark.parametrize("block_words", [25, 2048])
def test_variant_groups_match_brute_force(spark, block_words):
    rng = random.Random(1)
    words = ["".join(rng.choices("abé😀\0", k=rng.randint(1, 6))) for _ in range(700)]
    words += [
        "common" + "".join(suffix)
        for size in (4, 5)
        for suffix in product("xyz", repeat=size)
    ]
    counts = {word: 3 * 2 ** rng.randint(0, 9) for word in words}
    result_df = group_variants(
        make_word_counts_df(spark, counts.items()), block_words=block_words
    )
    assert result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert_rows(result_df, brute_force_corrections(counts))


def test_long_correction_chain_resolves_to_single_root(spark):
    counts = {"a" * (5 + step): 3 * 2**step for step in range(40)}
    assert_rows(
        group_variants(make_word_counts_df(spark, counts.items())),
        brute_force_corrections(counts),
    )


def test_transposition_counts_as_two_edits_and_long_words_are_compared_exactly(spark):
    long_word = "ab" * 15_000
    rows = [
        ("angel", 9),
        ("angle", 3),
        (long_word, 2),
        (long_word, 4),
        (long_word[1:], 3),
        ("ba" + long_word[2:], 3),
    ]
    invalid_rows = [(None, 5), ("", 5), ("angels", None), ("anger", 0)]
    result_df = group_variants(make_word_counts_df(spark, rows + invalid_rows)).select(
        "word", "root", "n_near"
    )
    expected = [
        ("angel", "angel", 0),
        ("angle", "angle", 0),
        (long_word, long_word, 1),
        (long_word[1:], long_word, 2),
    ]
    assert_rows(result_df, [*expected, ("ba" + long_word[2:], "ba" + long_word[2:], 1)])


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (12, "Ärger2ärger_tiny Subscribe日本語")]
    )
    expected = [("subscribe", 8), ("newsletter", 7), ("Ärger", 3), ("ärger", 4)]
    counts_df = count_words(
        extract_words(docs_df.filter("doc_id IS NULL OR doc_id < 100"))
    )
    assert_rows(counts_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert group_variants(count_words(extract_words(documents(spark, [])))).count() == 0
