"""Score texts for toxicity with gradient-boosted trees and isotonic calibration.

The labelled rows are split into folds. For each fold, a GBT model is trained on the other folds,
and the out-of-fold scores are used to fit the calibration. A text's score is the calibrated mean
over all fold models. Features are derived from the text only.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.arrays import to_list_array
from storepulse.llm.documents import sanitize_text, texts
from storepulse.llm.shingles import compute_shingle_sets, minhash_signature
from storepulse.llm.toxicity_features import (
    FEATURE_NAMES,
    NUM_FOLDS,
    Lexicon,
    extract_features,
)
from storepulse.llm.workers import prepare_workers
from storepulse.session import run_in_parallel, materialize

log = logging.getLogger(__name__)

MAX_LABELLED_ROWS = 30_000
NUM_TREES = 14
TREE_DEPTH = 4
LEARNING_RATE = 0.3
MIN_LEAF_ROWS = 3
SHINGLE_WORDS = 5
TOXICITY_THRESHOLD = 0.7
# Calibration maps whole ranges to one value; blending in the raw score preserves their ranking.
TIE_BREAK_WEIGHT = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated GBT ensemble. `raw_scores` and `calibrated` are the calibration curve's knots."""

    lexicon: Lexicon
    trees: list[GBTClassificationModel]
    raw_scores: list[float]
    calibrated: list[float]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS
    ) -> ToxicityModel:
        """Train on a hash-based sample of at most `max_rows` of `labels` (`doc_id`, `toxic`).

        Null ids and null labels are ignored. An id with conflicting labels is treated as toxic, and
        an id with several texts contributes only one. Exact duplicates and most near-duplicates are
        removed. If any fold's training set lacks a class, falls back to a constant model that
        rejects nothing: every text scores the smoothed fraction of toxic labels, capped at 0.5.
        """
        spark = docs.sparkSession
        sample_df = _sample_labelled_rows(docs, labels, max_rows)
        label_counts = np.zeros((NUM_FOLDS, 2), np.int64)
        for fold, label, count in sample_df.groupBy("fold", "label").count().collect():
            label_counts[fold, label] = count
        lexicon = Lexicon.learn(sample_df, label_counts)
        if not (label_counts.sum(axis=0) - label_counts).all():
            n_clean, n_toxic = label_counts.sum(axis=0).tolist()
            log.warning(
                "%d clean and %d toxic labels are too few to reject any text",
                n_clean,
                n_toxic,
            )
            return cls(
                lexicon, [], [0.0], [min((n_toxic + 1) / (n_clean + n_toxic + 2), 0.5)]
            )

        features = _feature_vector(sample_df, lexicon, F.col("text"), F.col("fold"))
        features_df = materialize(
            sample_df.select("doc_id", "fold", "label", features.alias("features"))
        )
        # A fixed row order makes training deterministic. A single partition is safe because the
        # sample is bounded and each row has only about twenty values.
        features_df = features_df.coalesce(1).sortWithinPartitions("doc_id")
        classifier = GBTClassifier(
            maxIter=NUM_TREES,
            maxDepth=TREE_DEPTH,
            stepSize=LEARNING_RATE,
            minInstancesPerNode=MIN_LEAF_ROWS,
            maxBins=128,
            checkpointInterval=-1,
            seed=0,
        )
        holdout_filters = [F.col("fold") == fold for fold in range(NUM_FOLDS)]
        models = run_in_parallel(
            spark,
            [
                partial(classifier.fit, features_df.filter(~is_holdout))
                for is_holdout in holdout_filters
            ],
        )
        out_of_fold_dfs = [
            _with_raw_score(features_df.filter(is_holdout), [model])
            for is_holdout, model in zip(holdout_filters, models)
        ]
        calibrator = IsotonicRegression(featuresCol="raw").fit(
            reduce(DataFrame.union, out_of_fold_dfs)
        )
        return cls(
            lexicon,
            models,
            calibrator.boundaries.tolist(),
            calibrator.predictions.tolist(),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each input row as the struct `row`, with a `score` between 0 and 1.

        Texts are not truncated. Null and empty texts are scored as having no features.
        Duplicate rows get identical scores, and empty input returns no rows.
        """
        rows_df = docs.select(F.struct("*").alias("row"))
        if not self.trees:
            return rows_df.withColumn("score", F.lit(self.calibrated[0]))
        features = _feature_vector(
            docs, self.lexicon, sanitize_text("row.text"), F.lit(NUM_FOLDS)
        )
        scored_df = _with_raw_score(
            rows_df.withColumn("features", features), self.trees
        )
        raw_score = F.col("raw")
        score = (1 - TIE_BREAK_WEIGHT) * self._calibrate(
            raw_score
        ) + TIE_BREAK_WEIGHT * raw_score
        return scored_df.select("row", F.least(score, F.lit(1.0)).alias("score"))

    def _calibrate(self, raw_score: Column) -> Column:
        """Interpolate linearly between the calibration knots, clamping outside their range."""
        knots = list(zip(self.raw_scores, self.calibrated))
        segments = [
            F.lit([x0, x1 - x0, y1 - y0])
            for (x0, y0), (x1, y1) in zip(knots, knots[1:])
            if y1 > y0
        ]
        if not segments:
            return F.lit(self.calibrated[0])

        def add_segment(acc: Column, segment: Column) -> Column:
            x0, dx, dy = segment[0], segment[1], segment[2]
            return acc + dy * F.least(
                F.greatest((raw_score - x0) / dx, F.lit(0.0)), F.lit(1.0)
            )

        return F.aggregate(F.array(*segments), F.lit(self.calibrated[0]), add_segment)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, or all if the model has no trees."""
    if not model.trees:
        return docs
    return model.score(docs).filter(F.col("score") < threshold).select("row.*")


def _sample_labelled_rows(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels_df = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    sampled_labels_df = materialize(
        valid_labels_df.groupBy("doc_id")
        .agg(F.max((F.col("toxic") > 0).cast("int")).alias("label"))
        .join(texts(docs).select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_df = texts(docs).join(F.broadcast(sampled_labels_df), "doc_id")
    unique_docs_df = labelled_df.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    # Deduplicate, since copies of one toxic text would make its benign words look toxic.
    prepare_workers(docs.sparkSession)
    keyed_df = unique_docs_df.withColumn(
        "family", F.arrow_udf(_near_duplicate_keys, "binary")("text")
    )
    deduplicated_df = keyed_df.groupBy("family", "label").agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    )
    fold = F.pmod(F.hash(F.substring("family", 1, 2)), F.lit(NUM_FOLDS))
    return materialize(deduplicated_df.select("first.*", "label", fold.alias("fold")))


def _near_duplicate_keys(batch: pa.Array) -> pa.Array:
    """Return the first two MinHash values of each text, which near-duplicates usually share."""
    shingle_sets = compute_shingle_sets(batch, SHINGLE_WORDS)
    return pa.array(
        [minhash_signature(shingles)[:4] for shingles in shingle_sets], pa.binary()
    )


def _feature_vector(
    df: DataFrame, lexicon: Lexicon, text: Column, fold: Column
) -> Column:
    prepare_workers(df.sparkSession)

    def featurize(batch: pa.Array, folds: pa.Array) -> pa.Array:
        feature_matrix = extract_features(batch, folds.to_numpy(), lexicon)
        return to_list_array(
            feature_matrix.ravel(), np.arange(len(batch) + 1) * len(FEATURE_NAMES)
        )

    return array_to_vector(F.arrow_udf(featurize, "array<double>")(text, fold))


def _with_raw_score(
    features_df: DataFrame, models: list[GBTClassificationModel]
) -> DataFrame:
    """Add `raw`, the mean positive-class probability across the models."""
    weighted_probabilities = []
    for index, model in enumerate(models):
        probability_col = f"probability_{index}"
        disabled_outputs = {model.rawPredictionCol: "", model.predictionCol: ""}
        features_df = model.transform(
            features_df, {model.probabilityCol: probability_col} | disabled_outputs
        )
        weighted_probabilities.append(
            vector_to_array(F.col(probability_col))[1] / len(models)
        )
    return features_df.withColumn("raw", sum(weighted_probabilities))
