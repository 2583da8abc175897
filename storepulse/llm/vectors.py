"""Shared helpers for embedding operators: validation, matrix conversion and distributed moments."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.workers import Batches, Columns, map_partitions


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-empty and has no null, NaN or infinite elements."""
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    is_finite = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(has_no_nulls & is_finite, F.lit(False))


def most_common_length(vectors_df: DataFrame) -> int:
    """Return the most common `vector` length (the larger on a tie), or 0 if there are no rows."""
    lengths_df = vectors_df.groupBy(F.size("vector").alias("length")).count()
    top_row = lengths_df.orderBy(F.desc("count"), F.desc("length")).first()
    return top_row.length if top_row else 0


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length vectors without nulls to the rows of a float64 matrix."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def moments(
    vectors_df: DataFrame, project: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and population covariance of the `vector` column after applying `project`.

    `project` should roughly center the data for numerical stability. Each task emits one matrix
    of partial sums, which Spark adds element-wise. Requires at least one row.
    """

    def compute_gram_matrix(batches: Batches) -> Iterator[Columns]:
        projected = (project(to_matrix(batch["vector"])) for batch in batches)
        augmented = (np.column_stack([np.ones(len(rows)), rows]) for rows in projected)
        partial_sums = np.ravel(sum((rows.T @ rows for rows in augmented), 0.0))
        yield {"cell": np.arange(len(partial_sums)), "value": partial_sums}

    sums_df = map_partitions(
        vectors_df.select("vector"), compute_gram_matrix, "cell long, value double"
    )
    totals = (
        sums_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    gram = totals["value"].to_numpy().reshape(math.isqrt(len(totals)), -1)
    mean = gram[0, 1:] / gram[0, 0]
    return mean, gram[1:, 1:] / gram[0, 0] - np.outer(mean, mean)
