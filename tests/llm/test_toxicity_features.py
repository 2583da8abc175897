"""Test toxicity features against a per-word reference implementation, using synthetic insults."""

import re
import string

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm.toxicity_features import (
    NUM_FOLDS,
    SECOND_PERSON_PRONOUNS,
    SEED_LEXICON,
    Lexicon,
    extract_features,
)
from tests.llm.support import generate_text, split_words

TERM_WEIGHTS = {"grumph": 20.0, "blar*": 6.0, "snurkl*": 13.0, "ärge*": 7.0}
LEETSPEAK_MAP = dict(zip("013457@$!*", "oieastasi*"))
TEXT_FRAGMENTS = [
    *"you Your tú IDIOT 1diot f00l stup!d a$$hole f*ck grumph blar blarfy snurkle ärger".split(),
    *"1st mp3 2 ! * $ , 日本語".split(),
    *[" "] * 12,
    "\n",
    f" {generate_text(0, 4)} ",
    f" {generate_text(1, 97)} ",
]


def deobfuscate_token(token):
    """Yield each decoded character and whether it was obfuscated."""
    is_letter = [character.isalpha() for character in token]
    for i, character in enumerate(token):
        is_inner = any(is_letter[:i]) and any(is_letter[i:])
        if not is_letter[i] and (
            is_inner or character not in "!*" and sum(is_letter) >= 3
        ):
            yield LEETSPEAK_MAP[character], True
        else:
            yield character, False


def evidence_for(word):
    stems = [f"{word[:length]}*" for length in (4, 6) if len(word) > length]
    return max(TERM_WEIGHTS.get(term, 0) for term in [word, *stems])


def reference_features(text):
    parts = re.split(r"([A-Za-z013457@$!*]+)", text)
    tokens = [list(deobfuscate_token(token)) for token in parts[1::2]]
    parts[1::2] = ["".join(character for character, _ in token) for token in tokens]
    words = split_words("".join(parts))
    n_words = max(len(words), 1)
    n_bytes = max(len(text.encode()), 1)

    def find_positions(predicate):
        return {pos for pos, word in enumerate(words) if predicate(word)}

    seed_hits = find_positions(SEED_LEXICON.__contains__)
    pronoun_hits = find_positions(SECOND_PERSON_PRONOUNS.__contains__)
    strong_hits = find_positions(lambda w: evidence_for(w) >= 12)
    likely_hits = find_positions(lambda w: evidence_for(w) >= 5.5)
    for hits in (seed_hits, strong_hits, likely_hits, seed_hits | strong_hits):
        yield len(hits) / n_words
        yield max(
            (sum(start <= hit < start + 100 for hit in hits) for start in hits),
            default=0,
        ) / 100
        yield len({words[pos] for pos in hits})
    yield len(pronoun_hits) / n_words
    yield sum(
        any(abs(pos - pronoun_pos) <= 5 for pronoun_pos in pronoun_hits)
        for pos in seed_hits | likely_hits
    ) / n_words
    for charset in (string.ascii_uppercase, "!", string.punctuation):
        yield sum(character in charset for character in text) / n_bytes
    yield sum(
        was_obfuscated for token in tokens for _, was_obfuscated in token
    ) / n_words


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=1
    )
)
def test_batch_features_match_per_text_reference(texts):
    lexicon = Lexicon(
        pa.array(TERM_WEIGHTS.keys()),
        np.tile([*TERM_WEIGHTS.values()], (NUM_FOLDS + 1, 1)),
    )
    actual = extract_features(pa.array(texts), np.zeros(len(texts), int), lexicon)
    np.testing.assert_allclose(
        actual, [list(reference_features(text)) for text in texts]
    )
