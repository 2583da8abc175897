"""Group spelling variants of a word under its most frequent form.

A single edit changes a word's letter count vector by a squared distance of at most two. For two
blocks of words of equal or adjacent length, one matrix product gives all pairwise distances, and
only the few candidate pairs are verified letter by letter. An edit also leaves one half of the
shorter word intact, so each half is used in turn as a blocking key, and a block is compared only
with blocks that share a key. The cost therefore scales with the vocabulary size rather than its
square, with no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.documents import lower_ascii, sanitize_text
from storepulse.llm.tiles import group_by_tile
from storepulse.session import materialize, materialize_and_cleanup

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 5
MIN_COUNT = 3
DOMINANCE_RATIO = 2
BLOCK_WORDS = 2048
# Caps the letters per block and per verification batch, so both shrink for very long words.
BLOCK_LETTERS = 2**22
STRIP_ROWS = 512
HALF_BINS = 2**16
PAIR_SCHEMA = "word string, n long, other string, other_n long"


def extract_words(docs: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` letters.

    Letters are defined by `LETTER_PATTERN`, and only A-Z is lowercased. Texts are not truncated.
    Null and empty texts yield no words, and duplicate rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
    )
    words_df = docs.select(
        F.col("doc_id").cast("long"), F.explode(matches).alias("word")
    )
    return words_df.withColumn("word", lower_ascii(F.col("word")))


def count_words(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Return each `word` that meets `min_length` and `min_count`, with its occurrence count `n`."""
    filtered_df = occurrences.filter(F.length("word") >= min_length)
    return (
        filtered_df.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


@materialize_and_cleanup
def group_variants(
    counts: DataFrame,
    dominance: float = DOMINANCE_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Map each word to its canonical spelling, given a DataFrame of `word` and `n`.

    Returns `word`, `form`, `root`, `n`, `n_near` and `form_n`. `n_near` counts a word's neighbours:
    words that differ by one inserted, deleted or substituted code point. `form` is the most
    frequent neighbour, with ties broken by code point order, or null unless it is at least
    `dominance` times as frequent as the word. `root` is the last word in the chain of forms.
    Counts of duplicate words are summed. Null and empty words, and those without a positive count,
    are dropped. Words may be of any length, and empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError("a form must be commoner than its word")
    totals_df = (
        counts.filter(F.length("word") > 0).groupBy("word").agg(F.sum("n").alias("n"))
    )
    words_df = materialize(totals_df.filter(F.col("n") > 0))
    directed_edges = (
        F.struct(
            F.col(src).alias("word"),
            (-F.col(dst_count)).alias("rank"),
            F.col(dst).alias("near"),
        )
        for src, dst, dst_count in (
            ("word", "other", "other_n"),
            ("other", "word", "n"),
        )
    )
    neighbours_df = (
        find_single_edit_pairs(words_df, block_words)
        .select(F.inline(F.array(*directed_edges)))
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"), F.min(F.struct("rank", "near")).alias("best")
        )
    )
    form = F.when(-F.col("best.rank") >= dominance * F.col("n"), F.col("best"))
    forms_df = words_df.join(neighbours_df, "word", "left").select(
        "word",
        form["near"].alias("form"),
        F.coalesce(form["near"], "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-form["rank"]).alias("form_n"),
    )
    return _resolve_roots(forms_df)


def find_single_edit_pairs(
    words_df: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return `word`, `n`, `other` and `other_n` once for each pair of words at edit distance one."""
    length = F.length("word")
    shorter_length = F.col("shorter")
    blocking_passes = (
        F.struct(
            (length - length_diff).alias("shorter"), F.lit(by_prefix).alias("by_front")
        )
        for length_diff in (0, 1)
        for by_prefix in (True, False)
    )
    prefix_length = F.shiftright(shorter_length, 1)
    blocking_key = F.when(F.col("by_front"), F.left("word", prefix_length))
    blocking_key = blocking_key.otherwise(
        F.right("word", shorter_length - prefix_length)
    )
    exploded_df = words_df.select(
        "word", "n", F.inline(F.array(*blocking_passes))
    ).filter(shorter_length > 0)
    binned_df = exploded_df.withColumn(
        "bin", F.pmod(F.hash(blocking_key), F.lit(HALF_BINS))
    )
    block_rows = F.least(F.lit(block_words), F.ceil(BLOCK_LETTERS / shorter_length))
    tiles = group_by_tile(binned_df, ["shorter", "by_front"], "word", block_rows)
    return tiles.applyInArrow(_find_pairs_in_tile, PAIR_SCHEMA)


def _find_pairs_in_tile(tile: pa.Table) -> pa.Table:
    """Find the single-edit pairs in a tile.

    To avoid duplicates, the prefix pass emits pairs whose prefixes match and the suffix pass emits
    the rest.
    """
    shorter_length = tile["shorter"][0].as_py()
    by_prefix = tile["by_front"][0].as_py()
    letters, counts = _encode_words(tile["word"].to_pylist(), shorter_length + 1)
    is_longer = letters[:, -1] > 0
    block_ids = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    matches = [np.zeros((0, 2), np.int64)]
    for left_block, right_block in {(low, high), (high, low)}:
        left = np.flatnonzero((block_ids == left_block) & ~is_longer)
        right = np.flatnonzero(block_ids == right_block)
        for candidates in _iter_candidate_pairs(counts, left, right):
            candidates = candidates[
                is_longer[candidates[:, 1]] | (candidates[:, 0] < candidates[:, 1])
            ]
            for pairs in np.array_split(
                candidates, len(candidates) * shorter_length // BLOCK_LETTERS + 1
            ):
                is_edit, edit_position = _check_single_edits(
                    letters[pairs[:, 0]], letters[pairs[:, 1]]
                )
                matches.append(
                    pairs[
                        is_edit & ((edit_position >= shorter_length // 2) == by_prefix)
                    ]
                )
    columns = (
        tile[name].take(indices)
        for indices in np.concatenate(matches).T
        for name in ("word", "n")
    )
    return pa.table(list(columns), names=["word", "n", "other", "other_n"])


def _encode_words(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word as a zero-padded row of one-based letter ids and a row of letter counts."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    alphabet, letter_ids = np.unique(code_points, return_inverse=True)
    is_letter = np.arange(width) < np.array([len(word) for word in words])[:, None]
    letters = np.zeros(is_letter.shape, np.int32)
    letters[is_letter] = letter_ids + 1
    flat_indices = np.nonzero(is_letter)[0] * len(alphabet) + letter_ids
    counts = np.bincount(flat_indices, minlength=len(words) * len(alphabet)).reshape(
        len(words), -1
    )
    # float32 represents integers up to 2^24 exactly.
    return letters, counts.astype(
        np.float32 if width < math.isqrt(2**23) else np.float64
    )


def _iter_candidate_pairs(
    counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield row index pairs with a squared distance of at most two, processing `left` in batches."""
    squared_norms = (counts * counts).sum(axis=1)
    right_counts = counts[right].T
    for start in range(0, len(left), STRIP_ROWS):
        batch = left[start : start + STRIP_ROWS]
        distances = (
            squared_norms[batch, None]
            + squared_norms[right]
            - 2 * (counts[batch] @ right_counts)
        )
        rows, columns = np.nonzero(distances <= 2)
        yield np.column_stack([batch[rows], right[columns]])


def _check_single_edits(
    words: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each pair differs by one substitution or insertion, and its first mismatch."""
    is_mismatch = words != others
    first_mismatch = is_mismatch.argmax(axis=1)
    in_common_prefix = np.arange(words.shape[1] - 1) < first_mismatch[:, None]
    is_insertion = ((words[:, :-1] == others[:, 1:]) | in_common_prefix).all(axis=1)
    return (
        np.where(others[:, -1] > 0, is_insertion, is_mismatch.sum(axis=1) == 1),
        first_mismatch,
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping until convergence. Each iteration halves the longest chain."""
    while True:
        current_df = materialize(forms_df)
        parents_df = current_df.filter("root != word").selectExpr(
            "word AS root", "root AS further"
        )
        if current_df.join(parents_df, "root", "left_semi").isEmpty():
            return current_df
        joined_df = current_df.join(parents_df, "root", "left")
        forms_df = joined_df.withColumn("root", F.coalesce("further", "root")).select(
            *current_df.columns
        )
