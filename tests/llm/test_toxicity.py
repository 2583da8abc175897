"""Test toxicity scoring. The insults are synthetic examples for the model to detect."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from storepulse.llm import jobs
from storepulse.llm.toxicity import ToxicityModel, drop_toxic
from storepulse.llm.toxicity_features import (
    FEATURE_NAMES,
    NUM_FOLDS,
    Lexicon,
    extract_features,
)
from storepulse.session import create_local_df
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, read_rows
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for position in rng.sample(range(80), 4):
        words[position] = rng.choice(["grumph", "blarfy", "snurkle"])
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80) if n % 5 else generate_toxic_text(n))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (999, 1),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, None)])
    return ToxicityModel.fit(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA), max_rows=300
    )


def test_held_out_auc_precision_recall_and_calibration(spark, data_dir):
    corpus = str(data_dir / "sf0.1")
    rows_by_id = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, corpus).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1)
        for n, row in rows_by_id.items()
    )
    labels = read_rows(corpus, "labels", "doc_id", "toxic")
    held_out = [
        (label, rows_by_id[n].score) for n, label in labels if rows_by_id[n].held_out
    ]
    y_true, y_score = np.array(held_out).T
    y_true, y_pred = y_true == 1, y_score >= 0.7
    assert np.mean(y_score[y_true, None] > y_score[~y_true]) > 0.95
    assert y_true[y_pred].mean() > 0.95 and y_pred[y_true].mean() > 0.85
    assert abs(y_score.mean() - y_true.mean()) < 0.03


def test_learns_new_insults_and_preserves_clean_rows(spark, model):
    clean_rows = [(n, generate_text(n, 80)) for n in range(1000, 1050)] + [
        (None, None),
        (7, ""),
        (7, ""),
    ]
    docs_df = documents(
        spark, clean_rows + [(n, generate_toxic_text(n)) for n in range(1000, 1050)]
    )
    assert_rows(drop_toxic(docs_df, model), documents(spark, clean_rows))


def test_scores_every_row_based_only_on_text(spark, model):
    scored_rows = model.score(documents(spark, EDGE_CASE_DOCUMENTS)).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.row.text}) == 1
    assert model.score(documents(spark, [])).count() == 0


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, awkward_corpus):
    assert {
        row.score for row in jobs.toxicity_scores(spark, awkward_corpus).collect()
    } == {0.5}
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    model = ToxicityModel.fit(
        docs_df, create_local_df(spark, [(1, 0), (2, 0)], LABEL_SCHEMA)
    )
    assert {row.score for row in model.score(docs_df).collect()} == {0.25}


def test_drops_no_documents_when_all_labels_are_toxic(spark, caplog):
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 80) if n % 2 else generate_toxic_text(n))
            for n in range(40)
        ],
    )
    model = ToxicityModel.fit(
        docs_df, create_local_df(spark, [(n, 1) for n in range(0, 40, 2)], LABEL_SCHEMA)
    )
    assert {row.score for row in model.score(docs_df).collect()} == {0.5}
    assert drop_toxic(docs_df, model, threshold=0.1).count() == 40
    assert "0 clean and 20 toxic labels" in caplog.text


def test_lexicon_excludes_benign_words_from_duplicated_toxic_text(spark):
    near_duplicates = [(n, f"{generate_toxic_text(0)} harmless {n}") for n in range(20)]
    docs_df = documents(
        spark, near_duplicates + [(n, generate_text(n, 80)) for n in range(20, 120)]
    )
    labels_df = create_local_df(
        spark, [(n, int(n < 20)) for n in range(120)], LABEL_SCHEMA
    )
    assert (
        "harmless"
        not in ToxicityModel.fit(docs_df, labels_df).lexicon.terms.to_pylist()
    )


def test_features_decode_leetspeak_and_do_not_leak_across_texts():
    distant_pronoun_text = "idiot and seven more words come before you"
    texts = ["You STUP1D fool!!", "", "you", distant_pronoun_text, "a", "1b"]
    lexicon = Lexicon(
        pa.array([], pa.string()), np.zeros((NUM_FOLDS + 1, 0), np.float32)
    )
    matrix = extract_features(pa.array(texts), np.zeros(6, int), lexicon)
    features = dict(zip(FEATURE_NAMES, matrix.T.tolist()))
    assert features["seed_density"] == pytest.approx([2 / 3, 0, 0, 1 / 8, 0, 0])
    assert features["second_person_proximity"] == pytest.approx([2 / 3, 0, 0, 0, 0, 0])
    assert features["obfuscation_rate"] == pytest.approx([1 / 3, 0, 0, 0, 0, 0])
    assert (
        features["capitals_rate"][0] == 6 / 17
        and features["exclamation_rate"][0] == 2 / 17
    )


def test_decodes_leetspeak_at_any_position_but_ignores_numbers_and_punctuation():
    obfuscated = "1diot f00l a$$hole stup!d garbag3".split()
    plain = "1st $100 wow! *bold*".split()
    lexicon = Lexicon(
        pa.array([], pa.string()), np.zeros((NUM_FOLDS + 1, 0), np.float32)
    )
    matrix = extract_features(pa.array(obfuscated + plain), np.zeros(9, int), lexicon)
    for name in ("seed_density", "obfuscation_rate"):
        assert (matrix[:, FEATURE_NAMES.index(name)] > 0).tolist() == [True] * 5 + [
            False
        ] * 4
