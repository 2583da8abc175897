"""Dense text features for toxicity classification, and the learned lexicon they use."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    offsets_to_row_indices,
    flatten_list_array,
)
from storepulse.llm.words import split_words, iter_text_slices
from storepulse.llm.workers import Batches, Columns, map_partitions

# Common insults and profanity, used to bootstrap the model when labels are scarce.
SEED_LEXICON = """
    asshole bastard bitch bullshit clown crap cretin damn disgusting dumb dumbass fool freak fuck
    fucking garbage idiot idiots imbecile jerk loser losers moron morons pathetic scum shit stupid
    trash ugly worthless
""".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros
""".split()
# Leetspeak characters and the letters they replace.
STAND_INS, STOOD_FOR = "013457@$!*", "oieastasi*"
# Leetspeak characters that count as punctuation unless they have letters on both sides.
PUNCTUATION = "!*"

NUM_FOLDS = 3
STEM_LENGTHS = (4, 6)
PROXIMITY_WORDS = 5
LOCAL_WORDS = 100
# Minimum letters in a token for a leading or trailing leetspeak character; excludes `1st`, `mp3`.
MIN_PLAIN_LETTERS = 3
MIN_PRECISION = 0.6
# Log-likelihood ratio thresholds for a term's association with toxic texts.
LIKELY_EVIDENCE, SURE_EVIDENCE = 5.5, 12.0

FEATURE_NAMES = [
    *(
        f"{lexicon}_{metric}"
        for lexicon in ("seed", "sure", "likely", "any")
        for metric in ("density", "local_density", "distinct")
    ),
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
]

_DEOBFUSCATION_TABLE = bytes.maketrans(STAND_INS.encode(), STOOD_FOR.encode())
_IS_LEET_CHAR = bytes(byte in STAND_INS.encode() for byte in range(256))


@dataclass(frozen=True)
class Lexicon:
    """Words and stems (suffixed with `*`) associated with toxic texts.

    `evidence[fold]` holds out-of-fold scores, and the last row of `evidence` uses all folds.
    Training rows use the out-of-fold scores, like unseen texts, to avoid target leakage.
    """

    terms: pa.Array
    evidence: np.ndarray

    @classmethod
    def learn(cls, labelled_df: DataFrame, row_counts: np.ndarray) -> Lexicon:
        """Learn a lexicon from the `text`, `label` and `fold` columns.

        `row_counts[fold, label]` is the number of rows with that fold and label. Every term that
        reaches the score threshold is kept, so only the labelled sample bounds the lexicon size.
        """
        count_cols = [
            f"n_{fold}_{label}" for fold in range(NUM_FOLDS) for label in (0, 1)
        ]
        schema = ", ".join(["term string", *(f"{name} int" for name in count_cols)])

        def count_partition_terms(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield from (
                    _count_terms(batch[chunk], count_cols)
                    for chunk in iter_text_slices(batch["text"])
                )

        counts_df = (
            map_partitions(labelled_df, count_partition_terms, schema)
            .groupBy("term")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
        )
        scores = F.array(
            *(_log_likelihood_ratio(row_counts, fold) for fold in range(NUM_FOLDS + 1))
        )
        selected = (
            counts_df.select("term", scores.alias("evidence"))
            .filter(F.array_max("evidence") >= LIKELY_EVIDENCE)
            .toArrow()
        )
        term_scores = flatten_list_array(selected["evidence"].combine_chunks())[
            0
        ].reshape(-1, NUM_FOLDS + 1)
        return cls(selected["term"].combine_chunks(), term_scores.T.astype(np.float32))

    def evidence_for(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the maximum score of each word and its stems, per fold."""
        scores = np.pad(self.evidence, ((0, 0), (0, 1)))
        form_indices = (
            pc.index_in(form, value_set=self.terms)
            for form in _words_and_stems(vocabulary)
        )
        return np.max(
            [scores[:, indices.fill_null(-1).to_numpy()] for indices in form_indices],
            axis=0,
        )


def extract_features(
    texts: pa.Array, folds: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Return one feature row per text, in `FEATURE_NAMES` order. Empty texts get all zeros."""
    features = np.zeros((len(texts), len(FEATURE_NAMES)))
    for chunk in iter_text_slices(texts):
        features[chunk] = _extract_features(texts[chunk], folds[chunk], lexicon)
    return features


def _extract_features(
    texts: pa.Array, folds: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    data, offsets = get_binary_buffers(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    leet_positions = _find_obfuscated_letters(data, offsets, is_letter)
    normalized = data.copy()
    normalized[leet_positions] = np.frombuffer(
        data[leet_positions].tobytes().translate(_DEOBFUSCATION_TABLE), np.uint8
    )
    words = split_words(to_binary_array(normalized, offsets))
    vocabulary = words.vocabulary.cast(pa.string())
    word_rows = offsets_to_row_indices(words.offsets)
    n_words = np.maximum(words.counts, 1)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(word_rows[positions], minlength=len(texts))

    def match_words(word_list: list[str]) -> np.ndarray:
        return pc.is_in(vocabulary, pa.array(word_list)).to_numpy(zero_copy_only=False)[
            words.terms
        ]

    def compute_lexicon_metrics(is_match: np.ndarray) -> list[np.ndarray]:
        positions = np.flatnonzero(is_match)
        match_rows = word_rows[positions]
        window_ends = np.minimum(positions + LOCAL_WORDS, words.offsets[match_rows + 1])
        max_in_window = np.zeros(len(texts))
        np.maximum.at(
            max_in_window,
            match_rows,
            np.searchsorted(positions, window_ends) - np.arange(len(positions)),
        )
        _, first_indices = np.unique(
            match_rows * len(vocabulary) + words.terms[positions], return_index=True
        )
        return [
            count_per_text(positions) / n_words,
            max_in_window / LOCAL_WORDS,
            count_per_text(positions[first_indices]),
        ]

    def byte_rate(mask: np.ndarray) -> np.ndarray:
        counts = np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
        return counts / np.maximum(np.diff(offsets), 1)

    scores = lexicon.evidence_for(vocabulary)[folds[word_rows], words.terms]
    is_seed = match_words(SEED_LEXICON)
    is_sure = scores >= SURE_EVIDENCE
    is_likely = scores >= LIKELY_EVIDENCE
    insults = np.flatnonzero(is_seed | is_likely)
    pronouns = np.flatnonzero(match_words(SECOND_PERSON_PRONOUNS))
    insult_rows = word_rows[insults]
    context_starts = np.maximum(insults - PROXIMITY_WORDS, words.offsets[insult_rows])
    context_ends = np.minimum(
        insults + PROXIMITY_WORDS + 1, words.offsets[insult_rows + 1]
    )
    is_near_pronoun = np.searchsorted(pronouns, context_starts) < np.searchsorted(
        pronouns, context_ends
    )
    return np.column_stack(
        [
            *chain.from_iterable(
                map(
                    compute_lexicon_metrics,
                    (is_seed, is_sure, is_likely, is_seed | is_sure),
                )
            ),
            count_per_text(pronouns) / n_words,
            count_per_text(insults[is_near_pronoun]) / n_words,
            byte_rate(is_letter & (data < ord("a"))),
            byte_rate(data == ord("!")),
            byte_rate(
                ~is_letter
                & (data > 0x20)
                & (data < 0x7F)
                & (data - np.uint8(ord("0")) > 9)
            ),
            np.diff(np.searchsorted(leet_positions, offsets)) / n_words,
        ]
    )


def _find_obfuscated_letters(
    data: np.ndarray, offsets: np.ndarray, is_letter: np.ndarray
) -> np.ndarray:
    """Return the byte positions of leetspeak within words, as in `1diot`, `f00l` or `stup!d`."""
    is_leet = np.frombuffer(data.tobytes().translate(_IS_LEET_CHAR), bool)
    in_token = is_letter | is_leet
    prev_in_token = np.concatenate([[False], in_token])
    prev_in_token[offsets] = False
    token_starts = np.append(np.flatnonzero(in_token & ~prev_in_token[:-1]), len(data))
    letter_cumsum = np.zeros(len(data) + 1, np.int32)
    np.cumsum(is_letter, dtype=np.int32, out=letter_cumsum[1:])
    positions = np.flatnonzero(is_leet)
    next_token = np.searchsorted(token_starts, positions, "right")
    n_before = letter_cumsum[positions] - letter_cumsum[token_starts[next_token - 1]]
    n_after = letter_cumsum[token_starts[next_token]] - letter_cumsum[positions]
    allowed_at_edge = ~np.isin(data[positions], list(PUNCTUATION.encode()))
    return positions[
        (n_before > 0) & (n_after > 0)
        | allowed_at_edge & (n_before + n_after >= MIN_PLAIN_LETTERS)
    ]


def _words_and_stems(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words, then their stems of each length (null unless the word is longer)."""
    lengths = pc.utf8_length(vocabulary)
    forms = [vocabulary]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.greater(lengths, length), stems, None))
    return forms


def _count_terms(batch: pa.RecordBatch, count_cols: list[str]) -> Columns:
    """Compute each term's document frequency in the batch, by fold and label."""
    words = split_words(batch["text"])
    encoded = pa.concat_arrays(
        _words_and_stems(words.vocabulary.cast(pa.string()))
    ).dictionary_encode()
    term_ids_by_form = (
        encoded.indices.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
    )
    group_ids = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
    word_rows = offsets_to_row_indices(words.offsets)
    n_terms = len(encoded.dictionary)
    counts = np.zeros(len(count_cols) * n_terms, np.int32)
    for form_term_ids in term_ids_by_form:
        term_ids = form_term_ids[words.terms]
        pairs = np.sort((word_rows * n_terms + term_ids)[term_ids >= 0])
        row_idx, term_idx = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], max(n_terms, 1)
        )
        counts += np.bincount(
            group_ids[row_idx] * n_terms + term_idx, minlength=len(counts)
        ).astype(np.int32)
    return {
        "term": encoded.dictionary,
        **dict(zip(count_cols, counts.reshape(len(count_cols), n_terms))),
    }


def _log_likelihood_ratio(row_counts: np.ndarray, held_out_fold: int) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the overall toxic rate."""
    folds = [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
    n_clean, n_toxic = (
        sum(F.col(f"n_{fold}_{label}") for fold in folds) for label in (0, 1)
    )
    prior = (row_counts[folds, 1].sum() + 1) / (row_counts[folds].sum() + 2)
    toxic_rate = (n_toxic + 1e-9) / (n_toxic + n_clean + 2e-9)
    ratio = n_toxic * (F.log(toxic_rate) - math.log(prior)) + n_clean * (
        F.log(1 - toxic_rate + 1e-9) - math.log(1 - prior)
    )
    return F.when(toxic_rate >= max(MIN_PRECISION, (1 + prior) / 2), ratio).otherwise(
        0.0
    )
