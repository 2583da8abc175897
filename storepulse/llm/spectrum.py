"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Updates follow Bunch, Nielsen and Sorensen, "Rank-one modification of the symmetric
eigenproblem" (1978). To preserve orthogonality, eigenvectors follow Gu and Eisenstat, "A stable and
efficient algorithm for the rank-one modification of the symmetric eigenproblem" (1994).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

ROUNDING_TOLERANCE = 8 * np.finfo(np.float64).eps
# Interpolation converges in about five steps; this limit lets bisection alone reach full precision.
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Spectrum:
    """The `count`, `mean` and eigendecomposed centred scatter matrix of a set of vectors.

    `values` holds the eigenvalues in ascending order, and the columns of `axes` are the
    corresponding unit eigenvectors.
    """

    count: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Return the spectrum with a batch of vectors added, using one update per centred row.

        A batch with more rows than dimensions is first reduced by QR decomposition to a square
        matrix with the same scatter.
        """
        mean = rows.mean(axis=0)
        centred = rows - mean
        if len(rows) > len(mean):
            centred = np.linalg.qr(centred, mode="r")
        return self._with_group(len(rows), mean, centred)

    def merged(self, other: Spectrum) -> Spectrum:
        """Return the spectrum of both sets of vectors, using one update per eigenpair of `other`."""
        scaled_eigenvectors = (other.axes * np.sqrt(other.values)).T
        return self._with_group(other.count, other.mean, scaled_eigenvectors)

    def _with_group(
        self, count: int, mean: np.ndarray, updates: np.ndarray
    ) -> Spectrum:
        """Apply a group's rank-one updates, plus one for the difference between the two means."""
        if not count:
            return self
        total_count = self.count + count
        mean_delta = mean - self.mean
        eigenvalues, eigenvectors = self.values, self.axes
        for update in (
            *updates,
            mean_delta * math.sqrt(self.count * count / total_count),
        ):
            eigenvalues, eigenvectors = rank_one_update(
                eigenvalues, eigenvectors, update
            )
        return Spectrum(
            total_count,
            self.mean + mean_delta * (count / total_count),
            eigenvalues,
            eigenvectors,
        )


def rank_one_update(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and eigenvectors after adding the outer product of `update`."""
    projection = eigenvectors.T @ update
    scale = max(eigenvalues[-1], projection @ projection)
    if not scale:
        return eigenvalues, eigenvectors
    eigenvalues = eigenvalues.copy()
    eigenvectors = eigenvectors.copy()
    projection = projection / math.sqrt(scale)
    active = _deflate(eigenvalues / scale, eigenvectors, projection)
    if not len(active):
        return eigenvalues, eigenvectors
    poles = eigenvalues[active] / scale
    roots, distances = _solve_secular_equation(poles, projection[active] ** 2)
    # Use the weights for which the computed roots are exact, rather than the original weights.
    pole_diffs = poles - poles[:, None] - np.eye(len(poles))
    rotation = (
        np.copysign(
            np.sqrt(np.prod(distances / pole_diffs, axis=0)), projection[active]
        )
        / distances
    )
    rotation /= np.linalg.norm(rotation, axis=1, keepdims=True)
    eigenvalues[active], eigenvectors[:, active] = (
        roots * scale,
        eigenvectors[:, active] @ rotation.T,
    )
    order = np.argsort(eigenvalues, kind="stable")
    return eigenvalues[order], eigenvectors[:, order]


def _deflate(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Return the indices of the eigenpairs that the update affects.

    Eigenvectors with a negligible projection are skipped. For repeated eigenvalues, a Householder
    reflection concentrates the projection on a single eigenvector. Modifies `eigenvectors` and
    `projection` in place.
    """
    significant = np.flatnonzero(
        np.abs(projection) * np.linalg.norm(projection) > ROUNDING_TOLERANCE
    )
    group_starts = np.flatnonzero(
        np.diff(eigenvalues[significant], prepend=-1, append=3) > ROUNDING_TOLERANCE
    )
    for group in np.flatnonzero(np.diff(group_starts) > 1):
        tied = significant[group_starts[group] : group_starts[group + 1]]
        reflector = projection[tied]
        signed_norm = math.copysign(np.linalg.norm(reflector), reflector[-1])
        reflector[-1] += signed_norm
        eigenvectors[:, tied] -= np.outer(
            eigenvectors[:, tied] @ reflector, reflector / (signed_norm * reflector[-1])
        )
        projection[tied[-1]] = -signed_norm
    return significant[group_starts[1:] - 1]


def _solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all roots x of 1 + sum(weights / (poles - x)), and the row `poles - x` for each root.

    One root lies above each pole and below the next. It is computed as an offset from the nearer
    pole to preserve the precision of tiny distances. Each iteration solves a rational approximation
    with only those two poles, and falls back to bisection if the result is outside the bracket.
    """
    gaps = np.append(np.diff(poles), 2 * weights.sum())
    midpoint_values = 1 + (weights / (poles - poles[:, None] - gaps[:, None] / 2)).sum(
        axis=1
    )
    use_upper_pole = np.append(midpoint_values[:-1] < 0, False)
    origins = poles[np.arange(len(poles)) + use_upper_pole]
    shifted_poles = poles - origins[:, None]
    is_below = np.tri(len(poles))
    lower_pole = np.where(use_upper_pole, -gaps, 0)
    upper_pole = np.where(use_upper_pole, 0, gaps)
    low = lower_pole
    high = upper_pole
    offsets = (lower_pole + upper_pole) / 2
    for _ in range(MAX_ITERATIONS):
        distances = shifted_poles - offsets[:, None]
        terms = weights / distances
        residual = 1 + terms.sum(axis=1)
        unconverged = np.abs(residual) > ROUNDING_TOLERANCE * (
            1 + np.abs(terms).sum(axis=1)
        )
        if not unconverged.any():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual < 0, high, offsets)
        slopes = terms / distances
        slopes_below = slopes * is_below
        lower_delta = lower_pole - offsets
        upper_delta = upper_pole - offsets
        lower_weight = lower_delta**2 * slopes_below.sum(axis=1)
        upper_weight = upper_delta**2 * (slopes - slopes_below).sum(axis=1)
        constant_term = (
            residual - lower_weight / lower_delta - upper_weight / upper_delta
        )
        estimate = _stable_quadratic_root(
            constant_term,
            constant_term * (lower_pole + upper_pole) + lower_weight + upper_weight,
            lower_weight * upper_pole + upper_weight * lower_pole,
        )
        estimate = np.where(
            (low < estimate) & (estimate < high), estimate, (low + high) / 2
        )
        offsets = np.where(unconverged, estimate, offsets)
    return origins + offsets, shifted_poles - offsets[:, None]


def _stable_quadratic_root(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the root of a x^2 - b x + c with negative slope, avoiding catastrophic cancellation."""
    sqrt_discriminant = np.sqrt(np.abs(b * b - 4 * a * c))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            b > 0, 2 * c / (b + sqrt_discriminant), (b - sqrt_discriminant) / (2 * a)
        )
