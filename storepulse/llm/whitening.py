"""PCA whitening of embeddings, giving uncorrelated leading components with unit variance.

Each partition computes the eigendecomposition of its vectors with centered rank-one updates. The
resulting spectra are merged by tree reduction, also with rank-one updates. A final pass projects
all vectors onto the leading eigenvectors and solves the reduced eigenproblem (Rayleigh-Ritz) to
remove the rounding error accumulated by the updates.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.columns import as_column
from storepulse.llm.arrays import lengths_to_offsets
from storepulse.llm.spectrum import Spectrum
from storepulse.llm.vectors import (
    is_finite_vector,
    to_matrix,
    moments,
    most_common_length,
)
from storepulse.llm.workers import Batches, Columns, map_partitions, prepare_workers
from storepulse.session import create_local_df, materialize_temporarily

NUM_COMPONENTS = 16
SPECTRA_PER_MERGE = 16
# Oversample during refinement, since eigenvectors with nearly equal eigenvalues may be mixed.
EXTRA_COMPONENTS = 16
# Variances below this fraction of the total are indistinguishable from rounding error.
MIN_VARIANCE_RATIO = 1e-14
SPECTRUM_SCHEMA = "part long, count long, mean array<double>, values array<double>, axes array<double>"
MODEL_SCHEMA = (
    "count long, mean array<double>, axes array<double>, variances array<double>, "
    "total_variance double"
)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening model. Columns of `axes` are unit eigenvectors, by descending variance."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "embedding", components: int = NUM_COMPONENTS
    ) -> WhiteningModel:
        """Fit the model on all rows, including duplicates, using the population covariance.

        Vectors that are null, empty, non-finite or not of the most common length are skipped.
        Zero-variance directions cannot be whitened, so the model has fewer than `components` if
        the data has lower rank, and none for empty input. Tied variances get arbitrary orthogonal
        axes. Signs are normalized so that each axis's largest-magnitude element is positive.
        """
        if components < 1:
            raise ValueError("there must be at least one component")
        finite_df = _select_vectors(df, column).filter(
            is_finite_vector(F.col("vector"))
        )
        if not (dimensions := most_common_length(finite_df)):
            return cls(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        vectors_df = finite_df.filter(F.size("vector") == dimensions)
        estimate = _compute_spectrum(vectors_df, dimensions)
        basis = estimate.axes[:, -(components + EXTRA_COMPONENTS) :]
        mean_offset, projected_cov = moments(
            vectors_df, lambda rows: (rows - estimate.mean) @ basis
        )
        variances, rotation = np.linalg.eigh(projected_cov)
        total_variance = float(estimate.values.sum() / estimate.count)
        min_variance = MIN_VARIANCE_RATIO * (total_variance + mean_offset @ mean_offset)
        top_indices = np.flatnonzero(variances > min_variance)[::-1][:components]
        axes = basis @ rotation[:, top_indices]
        axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
        return cls(
            estimate.count,
            estimate.mean + basis @ mean_offset,
            axes,
            variances[top_indices],
            total_variance,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later jobs can apply the same transform."""
        arrays = (
            values.ravel().tolist() for values in (self.mean, self.axes, self.variances)
        )
        row = self.count, *arrays, self.total_variance
        create_local_df(spark, [row], MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        count, *arrays, total_variance = (
            spark.read.schema(MODEL_SCHEMA).parquet(path).first()
        )
        mean, axes, variances = map(np.array, arrays)
        return cls(
            count,
            mean,
            axes.reshape(len(mean), len(variances)),
            variances,
            total_variance,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Return each input row as a `row` struct with its `whitened` vector, without a shuffle.

        `whitened` is null for vectors that `fit` would skip.
        """
        prepare_workers(df.sparkSession)

        def whiten(vectors: pa.Array) -> pa.Array:
            valid = vectors.drop_null()
            null_mask = vectors.is_null()
            values = (
                self._whitened(to_matrix(valid)).ravel() if len(valid) else np.zeros(0)
            )
            offsets = lengths_to_offsets(
                ~null_mask.to_numpy(zero_copy_only=False)
            ) * len(self.variances)
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), values, mask=null_mask
            )

        vector = as_column(column).cast("array<double>")
        whitened = F.arrow_udf(whiten, "array<double>")(
            F.when(self._fits(vector), vector)
        )
        return df.select(F.struct("*").alias("row"), whitened.alias("whitened"))

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float | None:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        Use this on new data to detect drift. Returns None if there are no components or no valid
        vectors.
        """
        vectors_df = _select_vectors(df, column).filter(self._fits(F.col("vector")))
        if not len(self.variances) or vectors_df.isEmpty():
            return None
        _, covariance = moments(vectors_df, self._whitened)
        return float(np.abs(covariance - np.eye(len(covariance))).max())

    def _fits(self, vector: Column) -> Column:
        return is_finite_vector(vector) & (F.size(vector) == len(self.mean))

    def _whitened(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.axes / np.sqrt(self.variances)


def _select_vectors(df: DataFrame, column: str) -> DataFrame:
    return df.select(as_column(column).cast("array<double>").alias("vector"))


def _compute_spectrum(vectors_df: DataFrame, dimensions: int) -> Spectrum:
    """Compute the global spectrum by tree reduction, with bounded fan-in on tasks and driver."""
    spark = vectors_df.sparkSession
    tagged_df = vectors_df.withColumn("part", F.spark_partition_id())
    spectra = map_partitions(
        tagged_df, partial(_decompose, dimensions=dimensions), SPECTRUM_SCHEMA
    )
    with ExitStack() as stack:
        while (
            level_df := stack.enter_context(materialize_temporarily(spark, spectra))
        ).count() > SPECTRA_PER_MERGE:
            parents_df = level_df.withColumn(
                "part", F.floor(F.col("part") / SPECTRA_PER_MERGE)
            )
            spectra = parents_df.groupBy("part").applyInArrow(
                _merge_partition_spectra, SPECTRUM_SCHEMA
            )
        return _merged(level_df.toArrow())


def _decompose(batches: Batches, dimensions: int) -> Iterator[Columns]:
    part, spectrum = None, Spectrum.empty(dimensions)
    for batch in batches:
        part = batch["part"][0].as_py()
        spectrum = spectrum.with_rows(to_matrix(batch["vector"]))
    if spectrum.count:
        yield _spectrum_to_row(part, spectrum)


def _merge_partition_spectra(spectra: pa.Table) -> pa.Table:
    return pa.table(
        _spectrum_to_row(spectra["part"][0].as_py(), _merged(spectra)), spectra.schema
    )


def _merged(spectra: pa.Table) -> Spectrum:
    def row_to_spectrum(count: pa.Scalar, *arrays: pa.ListScalar) -> Spectrum:
        mean, values, axes = (array.values.to_numpy() for array in arrays)
        return Spectrum(count.as_py(), mean, values, axes.reshape(len(mean), -1))

    columns = spectra.select(["count", "mean", "values", "axes"]).columns
    return reduce(Spectrum.merged, map(row_to_spectrum, *columns))


def _spectrum_to_row(part: int, spectrum: Spectrum) -> Columns:
    return {
        "part": [part],
        "count": [spectrum.count],
        "mean": [spectrum.mean],
        "values": [spectrum.values],
        "axes": [spectrum.axes.ravel()],
    }
