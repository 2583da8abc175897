"""Candidate generation for set similarity joins, based on Christiani, Pagh and Sivertsen, "Scalable
and robust set similarity join" (2018).

Sets are embedded as MinHash signatures, whose entries serve as their tokens. A run starts with all
sets in one bucket. Each bucket samples 1 / threshold positions on average and splits on the tokens
at those positions, so a pair at the threshold is expected to share one child bucket. A bucket stops
splitting when it is small, or when its mean similarity is so high that splits would not shrink it;
it is then compared by brute force. Runs are added until the target recall is reached.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.arrays import get_binary_buffers, lengths_to_offsets
from storepulse.llm.shingles import SIGNATURE_LENGTH
from storepulse.llm.workers import Columns, map_batches
from storepulse.operators.relational import join_aggregate
from storepulse.session import materialize

SMALL_BUCKET_SIZE = 128
SPLITS_PER_LEVEL = 3
PLANNED_LEVELS = 4
DENSE_MARGIN = 0.8
DENSITY_BITS = 48
SKETCH_DEVIATIONS = 4.5
MAX_RUNS = 10_000


def find_candidate_groups(
    sets: DataFrame,
    threshold: float,
    recall: float,
    small_bucket_size: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return `group`, `size` and `node` for each member of each candidate group.

    `sets` has `node` and `signature` columns. A pair of sets whose similarity is exactly
    `threshold` shares a group with probability at least `recall`, and more similar pairs with
    higher probability. Sets that are not similar to any other belong to no group.
    """
    n_sets = sets.count()
    buckets = []
    completed_runs = 0
    target_runs = required_runs(recall, threshold, PLANNED_LEVELS)
    while completed_runs < target_runs:
        levels = _run(
            sets,
            n_sets,
            range(completed_runs, target_runs),
            threshold,
            small_bucket_size,
        )
        buckets += levels
        completed_runs = target_runs
        target_runs = required_runs(recall, threshold, len(levels))
    # Runs often produce identical buckets. Key them by a hash of their members to deduplicate.
    leaf_buckets = reduce(DataFrame.unionByName, buckets)
    leaf_buckets = leaf_buckets.select(
        F.col("members").alias("group"), "size", "node"
    ).distinct()
    small_buckets = (
        leaf_buckets.filter(F.col("size") <= small_bucket_size)
        .join(sets.select("node", "signature"), "node")
        .groupBy("group")
        .agg(F.collect_list(F.struct("node", "signature")).alias("sets"))
    )
    compare = partial(_compare_sketches, agreeing=_min_signature_matches(threshold))
    similar_groups = map_batches(
        small_buckets.select("sets"), compare, "group long, size long, node long"
    )
    return materialize(
        similar_groups.union(
            leaf_buckets.filter(F.col("size") > small_bucket_size)
        ).distinct()
    )


def required_runs(recall: float, threshold: float, levels: int) -> int:
    """Return the number of runs needed to reach `recall` for a pair at the threshold.

    Assumes that the pair must share a bucket through all `levels`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    n_matches = np.arange(_min_signature_matches(threshold), SIGNATURE_LENGTH + 1)
    combinations = np.array(
        [float(math.comb(SIGNATURE_LENGTH, count)) for count in n_matches]
    )
    match_pmf = (
        combinations
        * threshold**n_matches
        * (1 - threshold) ** (SIGNATURE_LENGTH - n_matches)
    )
    n_children, p_extra_child = divmod(1 / threshold, 1)
    p_collision = np.ones(len(n_matches))
    for _ in range(levels * SPLITS_PER_LEVEL):
        p_child_miss = 1 - p_collision * n_matches / SIGNATURE_LENGTH
        p_collision = 1 - p_child_miss**n_children * (
            1 - p_extra_child + p_extra_child * p_child_miss
        )
    for runs in range(1, MAX_RUNS):
        if match_pmf @ (1 - (1 - p_collision) ** runs) >= recall:
            return runs
    raise ValueError(f"a recall of {recall} is out of reach")


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]


def _min_signature_matches(threshold: float) -> int:
    """Return the minimum number of matching signature entries for a candidate pair.

    Pairs with fewer matches are almost certainly below the threshold.
    """
    stddev = math.sqrt(SIGNATURE_LENGTH * threshold * (1 - threshold))
    return max(math.floor(SIGNATURE_LENGTH * threshold - SKETCH_DEVIATIONS * stddev), 1)


def _run(
    sets: DataFrame, n_sets: int, runs: range, threshold: float, small_bucket_size: int
) -> list[DataFrame]:
    """Execute several runs together and return each level's leaf buckets for brute-force comparison.

    A bucket also stops splitting unless it is smaller than its parent by a fixed factor, so the
    number of levels is at most logarithmic in the number of sets.
    """
    signatures = sets.select("node", "signature")
    roots = F.explode(
        F.sequence(F.lit(runs.start), F.lit(runs.stop - 1)).cast("array<long>")
    )
    active = signatures.withColumn("bucket", roots).withColumn(
        "size", F.lit(n_sets).cast("long")
    )
    has_shrunk = F.col("size") < DENSE_MARGIN * threshold**SPLITS_PER_LEVEL * F.col(
        "parent_size"
    )
    can_split = (F.col("size") > small_bucket_size) & has_shrunk
    levels = []
    while True:
        children = materialize(_split(active, threshold))
        sizes = children.groupBy("bucket").agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
        )
        non_singletons = materialize(
            join_aggregate(children, sizes.filter(F.col("size") > 1), ["bucket"])
        )
        large = non_singletons.filter(can_split)
        if large.isEmpty():
            return [*levels, non_singletons]
        with_signatures = materialize(large.join(signatures, "node"))
        similarity = with_signatures.groupBy("bucket").agg(
            _mean_similarity().alias("similarity")
        )
        sparse = materialize(
            similarity.filter(F.col("similarity") < DENSE_MARGIN * threshold)
        )
        dense = large.join(sparse, "bucket", "left_anti")
        levels.append(non_singletons.filter(~can_split).unionByName(dense))
        if sparse.isEmpty():
            return levels
        active = with_signatures.join(sparse, "bucket", "left_semi")


def _mean_similarity() -> Column:
    """Return an aggregate that estimates mean pairwise similarity from 1-bit hashes of some tokens.

    Two sets have the same bit if they share the token, and otherwise with probability 1/2.
    """
    bits = (
        F.hash(_signature_token(F.lit(position))).bitwiseAND(1)
        for position in range(DENSITY_BITS)
    )
    return sum((2 * F.avg(bit) - 1) ** 2 for bit in bits) / DENSITY_BITS


def _signature_token(position: Column) -> Column:
    return F.substring(F.col("signature"), 2 * position + 1, F.lit(2))


def _split(active: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to its child buckets at the next level. The bucket hash seeds the sampling."""
    n_children, p_extra_child = divmod(1 / threshold, 1)
    has_extra_child = F.pmod(F.xxhash64("bucket"), F.lit(1 << 20)) < p_extra_child * (
        1 << 20
    )
    branches = F.explode(
        F.sequence(F.lit(1), int(n_children) + has_extra_child.cast("int"))
    )
    position = F.pmod(F.xxhash64("bucket", "branch"), F.lit(SIGNATURE_LENGTH)).cast(
        "int"
    )
    for _ in range(SPLITS_PER_LEVEL):
        active = active.withColumn("branch", branches)
        active = active.withColumn(
            "bucket", F.xxhash64("bucket", "branch", _signature_token(position))
        )
    return active.select("bucket", "node", F.col("size").alias("parent_size"))


def _compare_sketches(batch: pa.RecordBatch, agreeing: int) -> Columns:
    """Compare all signature pairs in each small bucket and return the non-singleton components."""
    members = batch["sets"].flatten()
    nodes = members.field("node").to_numpy()
    sketches = (
        get_binary_buffers(members.field("signature"))[0]
        .view("<u2")
        .reshape(-1, SIGNATURE_LENGTH)
    )
    offsets = lengths_to_offsets(batch["sets"].value_lengths().to_numpy()).tolist()
    groups = []
    for bucket in map(slice, offsets, offsets[1:]):
        adjacency = (sketches[bucket, None] == sketches[bucket]).sum(
            axis=2, dtype=np.int16
        ) >= agreeing
        roots = find_component_roots(adjacency)
        for root in np.flatnonzero(np.bincount(roots) > 1):
            groups.append(np.sort(nodes[bucket][roots == root]))
    sizes = np.array([len(group) for group in groups], np.int64)
    group_ids = np.array(
        [xxhash.xxh3_64_intdigest(group) for group in groups], np.uint64
    )
    return {
        "group": np.repeat(group_ids.view(np.int64), sizes),
        "size": np.repeat(sizes, sizes),
        "node": np.concatenate([nodes[:0], *groups]),
    }
