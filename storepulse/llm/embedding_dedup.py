"""Exact search for near-duplicate embeddings, using tiled comparison along the principal axes.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and
concentrates the variance in the leading dimensions. Dot products are computed on those dimensions
first. The remainder is bounded by the product of the two residual norms, so most pairs are pruned
early. Vectors too far apart on the first axis alone are never compared. Identical vectors are
deduplicated first, and each tile emits link counts and a spanning forest instead of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.components import connected_components
from storepulse.llm.tiles import assign_blocks, map_tiles
from storepulse.llm.vectors import (
    is_finite_vector,
    to_matrix,
    moments,
    most_common_length,
)
from storepulse.llm.workers import Columns, prepare_workers
from storepulse.operators.relational import join_aggregate
from storepulse.session import materialize, materialize_and_cleanup

SIMILARITY_THRESHOLD = 0.98
# Total vector elements per block, 8 MB as doubles. A task holds two blocks at a time.
BLOCK_ENTRIES = 2**20
STRIP_ROWS = 256
LEADING_DIMENSIONS = 16
BINS_PER_UNIT = 512
# Far larger than a cosine's rounding error. Pairs within this margin are never pruned.
TOLERANCE = 1e-9
# The equivalent margin for the initial upper bound, which is computed in single precision.
BOUND_TOLERANCE = 1e-5
LINK_SCHEMA = "node long, links long, leader long"

# Left and right row indices within a tile, and a boolean matrix marking the linked pairs.
Links = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return each input row as the struct `row`, with `n_links`, `component_id` and `kept`.

    The input has `vec_id`, `embedding` and `label` columns. Two rows are linked if their labels
    and lengths are equal and their double-precision cosine similarity is at least `threshold`;
    identical vectors always meet the threshold. Rows with a null label, or a null, empty, zero or
    non-finite vector, are never linked. `n_links` counts the other directly linked rows,
    `component_id` is the smallest id in the connected component, and `kept` flags the rows with
    that id. Rows with duplicate ids remain separate, and `component_id` is null only if the
    component has no non-null id. Empty input yields no rows.

    The search is exact, so its cost is quadratic in the number of same-label vectors that are
    close on the first axis. Shuffle size and scratch space grow in proportion, while memory per
    task stays constant.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = _with_vector_key(embeddings)
    vec_id = F.col("row.vec_id").cast("long")
    valid_rows = rows.filter(F.col("is_usable"))
    axes = _principal_axes(valid_rows.select("vector"))
    distinct = valid_rows.groupBy("key", "row.label", "vector").agg(
        F.count("*").alias("copies"), F.min(vec_id).alias("lowest_id")
    )
    binned = distinct.withColumns(
        {"length": F.size("vector"), "bin": _projection_bin(distinct, axes)}
    )
    linked = _find_linked_vectors(binned, axes, threshold, block_entries)
    component_id = F.coalesce("component_id", vec_id)
    return (
        rows.select("row", "key")
        .join(linked, "key", "left")
        .select(
            "row",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            vec_id.eqNullSafe(component_id).alias("kept"),
        )
    )


def deduplicate_embeddings(
    embeddings: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the rows that `find_similar_embeddings` flags as `kept`, preserving all columns."""
    return find_similar_embeddings(embeddings, threshold).filter("kept").select("row.*")


def _with_vector_key(embeddings: DataFrame) -> DataFrame:
    """Return `row`, `vector`, `is_usable` and `key`, a 128-bit hash of the label and vector."""
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_zero = (F.array_min(vector) == 0) & (F.array_max(vector) == 0)
    is_usable = F.col("label").isNotNull() & is_finite_vector(vector) & ~is_zero
    rows = embeddings.select(
        F.struct("*").alias("row"), vector.alias("vector"), is_usable.alias("is_usable")
    )
    hashes = (
        F.xxhash64(F.lit(seed), "is_usable", "row.label", "vector") for seed in (0, 1)
    )
    return rows.withColumn("key", F.struct(*hashes))


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(rows)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rescale_rows(rows: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so squares don't overflow or underflow."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes as columns, in order of decreasing variance.

    They are computed from the normalised vectors of the most common length.
    """
    if not (length := most_common_length(vectors)):
        return np.zeros((0, 0))
    _, covariance = moments(vectors.filter(F.size("vector") == length), _l2_normalize)
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1].copy()


def _projection_bin(df: DataFrame, axes: np.ndarray) -> Column:
    """Bin `vector` by its projection on the first axis. Vectors of other lengths go to bin 0."""
    prepare_workers(df.sparkSession)

    def compute_bins(vectors: pa.Array) -> pa.Array:
        length_matches = vectors.value_lengths().to_numpy() == len(axes)
        bins = np.zeros(len(vectors))
        if length_matches.any():
            bins[length_matches] = (
                _l2_normalize(to_matrix(vectors.filter(length_matches)))
                @ axes[:, 0]
                * BINS_PER_UNIT
            )
        return pa.array(np.floor(bins).astype(np.int32))

    return F.arrow_udf(compute_bins, "int")("vector")


def _find_links(
    nodes: DataFrame, axes: np.ndarray, threshold: float, block_entries: int
) -> DataFrame:
    """Return one or more component representatives (`leader`) for each linked `node`.

    A node's total link count is the sum of `links` over its rows. Each node points to a leader in
    its own block, and only that leader points to the other block. In a dense cluster of near
    duplicates every tile then emits the same leader, so the rows aggregate into one.
    """

    def compare_tile(tile: pa.Table, low: int, high: int) -> Columns:
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = np.zeros(len(node_ids), np.int64)
        leaders = np.arange(len(node_ids))
        for left, right, linked in _Tile(tile, low, high, axes, threshold).links():
            weights = linked.astype(np.float64)
            degrees[left] += (weights @ copies[right]).astype(np.int64)
            degrees[right] += (copies[left] @ weights).astype(np.int64)
            # Only enumerate links between different components; dense clusters have very few.
            if (new_links := linked & (leaders[left, None] != leaders[right])).any():
                rows, columns = np.nonzero(new_links)
                _union_components(leaders, left[rows], right[columns])
        block_leader = _min_per_group(
            node_ids, 2 * leaders + (tile["block"].to_numpy() == high)
        )
        leader = np.where(
            block_leader == node_ids, _min_per_group(node_ids, leaders), block_leader
        )
        return {
            "node": node_ids[degrees > 0],
            "links": degrees[degrees > 0],
            "leader": leader[degrees > 0],
        }

    block_rows = F.ceil(block_entries / F.col("length"))
    bin_radius = math.ceil(_max_distance(threshold) * BINS_PER_UNIT)
    vectors = nodes.select("label", "length", "bin", "node", "copies", "vector")
    keys = ["label", "length"]
    tile_links = map_tiles(
        assign_blocks(vectors, keys, "node", block_rows, bin_radius),
        keys,
        compare_tile,
        LINK_SCHEMA,
    )
    return tile_links.groupBy("node", "leader").agg(F.sum("links").alias("links"))


def _min_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    group_min = np.full(groups.max() + 1, values.max())
    np.minimum.at(group_min, groups, values)
    return group_min[groups]


def _max_distance(threshold: float) -> float:
    return math.sqrt(2 * (1 - threshold + TOLERANCE))


class _Tile:
    """The rotated vectors of one or two blocks, with their residual norms after each stage."""

    def __init__(
        self, tile: pa.Table, low: int, high: int, axes: np.ndarray, threshold: float
    ):
        self.threshold = threshold
        self.vectors = _rescale_rows(to_matrix(tile["vector"].combine_chunks()))
        length = self.vectors.shape[1]
        self.rotated = (
            _l2_normalize(self.vectors) @ axes
            if length == len(axes)
            else _l2_normalize(self.vectors)
        )
        stage_ends = (
            LEADING_DIMENSIONS << stage for stage in range(length.bit_length())
        )
        self.ends = [*(end for end in stage_ends if end < length), length]
        self.rest = {
            end: np.linalg.norm(self.rotated[:, end:], axis=1) for end in self.ends
        }
        # Each row of `outlines` holds the leading dimensions and the residual norm, so the dot
        # product of two rows is an upper bound on their cosine similarity.
        bound_terms = self.rotated[:, : self.ends[0]], self.rest[self.ends[0]]
        self.outlines = np.column_stack(bound_terms).astype(np.float32)
        order = np.argsort(self.rotated[:, 0])
        block = tile["block"].to_numpy()
        self.left = order[block[order] == low]
        self.right = order[block[order] == high]
        self.is_one_block = low == high

    def links(self) -> Iterator[Links]:
        """Yield each link once, comparing only row strips that are in range on the first axis."""
        projections = self.rotated[:, 0]
        radius = _max_distance(self.threshold)
        right_projections = projections[self.right]
        right_bound_terms = self.outlines[self.right]
        for left_start in range(0, len(self.left), STRIP_ROWS):
            left = self.left[left_start : left_start + STRIP_ROWS]
            first, last = np.searchsorted(
                right_projections, projections[left[[0, -1]]] + [-radius, radius]
            )
            left_bound_terms = self.outlines[left]
            for right_start in range(
                left_start if self.is_one_block else first, last, STRIP_ROWS
            ):
                strip = slice(right_start, right_start + STRIP_ROWS)
                candidates = (
                    left_bound_terms @ right_bound_terms[strip].T
                    >= self.threshold - BOUND_TOLERANCE
                )
                if self.is_one_block and right_start == left_start:
                    candidates = np.triu(candidates, 1)
                if candidates.any():
                    yield self._linked(left, self.right[strip], candidates)

    def _linked(
        self, left: np.ndarray, right: np.ndarray, candidates: np.ndarray
    ) -> Links:
        """Accumulate dot products stage by stage, pruning vectors with no remaining candidates."""
        dot_products = np.zeros(candidates.shape)
        for start, end in pairwise([0, *self.ends]):
            rows = candidates.any(axis=1)
            columns = candidates.any(axis=0)
            if not (rows.all() and columns.all()):
                left, right = left[rows], right[columns]
                dot_products = dot_products[rows][:, columns]
                candidates = candidates[rows][:, columns]
            dot_products += (
                self.rotated[left, start:end] @ self.rotated[right, start:end].T
            )
            upper_bound = np.outer(self.rest[end][left], self.rest[end][right])
            upper_bound += dot_products
            candidates &= upper_bound >= self.threshold - TOLERANCE
        if (
            borderline := candidates & (dot_products < self.threshold + TOLERANCE)
        ).any():
            rows, columns = np.nonzero(borderline)
            candidates[rows, columns] = (
                self._cosines(left[rows], right[columns]) >= self.threshold
            )
        return left, right, candidates

    def _cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute cosines from the unrotated vectors to avoid rounding error from the rotation."""
        u, v = self.vectors[left], self.vectors[right]
        return (u * v).sum(axis=1) / np.sqrt((u**2).sum(axis=1) * (v**2).sum(axis=1))


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place. `roots` maps a row to its component's lowest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


@materialize_and_cleanup
def _find_linked_vectors(
    distinct: DataFrame, axes: np.ndarray, threshold: float, block_entries: int
) -> DataFrame:
    """Return `key`, `n_links` and `component_id` for distinct vectors with a link or a duplicate."""
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))
    links = materialize(_find_links(nodes, axes, threshold, block_entries))
    roots = connected_components(
        links.select(F.col("node").alias("a"), F.col("leader").alias("b"))
    )
    degrees = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots, "node", "left")
    )
    members = nodes.join(degrees, "node", "left").select(
        "key",
        "lowest_id",
        F.coalesce("root", "node").alias("root"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    members = members.filter(F.col("n_links") > 0)
    component_ids = members.groupBy("root").agg(
        F.min("lowest_id").alias("component_id")
    )
    return join_aggregate(members, component_ids, ["root"]).select(
        "key", "n_links", "component_id"
    )
