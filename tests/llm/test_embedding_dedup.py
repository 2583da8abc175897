"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import embedding_dedup, jobs
from storepulse.llm.components import connected_components
from storepulse.llm.embedding_dedup import (
    deduplicate_embeddings,
    find_similar_embeddings,
)
from storepulse.llm.tiles import assign_blocks, group_by_tile, map_tiles
from storepulse.session import create_local_df
from tests.llm.support import read_rows
from tests.support import assert_rows

RESULT_COLUMNS = "row.vec_id", "n_links", "component_id", "kept"


def make_embeddings_df(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>, label int")
    conflicting_columns = "row vector key node bin block copies n_links kept".split()
    return df.withColumns({name: F.lit("extra") for name in conflicting_columns})


def brute_force_dedup(rows, threshold=0.98):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    min_ids = ids
    while not np.array_equal(
        next_min_ids := np.where(adjacency, min_ids, ids.max()).min(axis=1), min_ids
    ):
        min_ids = next_min_ids
    return zip(
        *(
            column.tolist()
            for column in (ids, adjacency.sum(axis=1) - 1, min_ids, ids == min_ids)
        )
    )


def generate_clustered_vectors(dimensions):
    """Generate random vectors, clusters around the threshold, duplicates and one long chain."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(30, dimensions))
    clustered = centroids[rng.integers(0, 30, 900) // 3] + rng.normal(
        0, 0.14, (900, dimensions)
    )
    angles = np.arange(40)[:, None] * 0.06
    chain = np.cos(angles) * centroids[-1] + np.sin(angles) * centroids[-2]
    vectors = np.vstack(
        [chain, rng.normal(size=(400, dimensions)), clustered, clustered[[0] * 300]]
    )
    labels = np.where(np.arange(len(vectors)) < 40, 0, rng.random(len(vectors)) < 0.2)
    return list(
        zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels.tolist())
    )


@pytest.mark.parametrize(
    "dimensions, block_rows, threshold",
    [(64, 5000, 0.98), (70, 300, 0.98), (3, 90, 0.9995)],
)
def test_links_and_components_match_brute_force(
    spark, dimensions, block_rows, threshold
):
    rows = generate_clustered_vectors(dimensions)
    result_df = find_similar_embeddings(
        make_embeddings_df(spark, rows), threshold, block_rows * dimensions
    )
    assert_rows(result_df.select(*RESULT_COLUMNS), brute_force_dedup(rows, threshold))


def test_job_matches_brute_force(spark, sample_corpus):
    rows = read_rows(sample_corpus, "embeddings", "vec_id", "embedding", "label")
    assert_rows(
        jobs.embedding_components(spark, sample_corpus), brute_force_dedup(rows)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None, 2.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(40, [1.0, 2.0], None), (41, [1.0, 2.0], None), (42, [1.0, 2.0], 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(3, [1.0, 2.0], 1), (3, [1.0, 2.0], 1), (None, [1e-300, 2e-300], 1)]
    rows += [(5, [1e300, 2e300], 1), (5, [-1.0, -2.0], 1), (None, [2.0, -1.0], 1)]
    rows += [(7, [1.0, 2.0, 0.0], 1), (6, [1.0, 2.0, 0.1], 1)]
    expected += [
        (3, 3, 3, True),
        (3, 3, 3, True),
        (None, 3, 3, False),
        (5, 3, 3, False),
    ]
    expected += [
        (5, 0, 5, True),
        (None, 0, None, True),
        (7, 1, 6, False),
        (6, 1, 6, True),
    ]
    assert_rows(
        find_similar_embeddings(make_embeddings_df(spark, rows)).select(
            *RESULT_COLUMNS
        ),
        expected,
    )


def test_cosine_threshold_is_inclusive_and_exact(spark):
    df = make_embeddings_df(spark, [(1, [3.0, 4.0], 0), (2, [4.0, 3.0], 0)])
    assert (
        deduplicate_embeddings(df, 0.96).collect() == df.filter("vec_id = 1").collect()
    )
    assert deduplicate_embeddings(df, math.nextafter(0.96, 1)).count() == 2


def test_classifies_pairs_within_float32_error_of_threshold(spark):
    rng, rows = np.random.default_rng(2), []
    for pair in range(400):
        base, orthogonal = np.linalg.qr(rng.normal(size=(12, 2))).Q.T
        cosine = 0.98 + (1e-11 if pair % 2 else -1e-11)
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(2 * pair, base.tolist(), 0), (2 * pair + 1, rotated.tolist(), 0)]
    result_df = find_similar_embeddings(make_embeddings_df(spark, rows)).select(
        "row.vec_id", "n_links"
    )
    assert_rows(result_df, [(vec_id, vec_id // 2 % 2) for vec_id in range(800)])


def test_counts_dense_cluster_links_across_tiles(spark):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=64) + rng.normal(0, 0.01, (1000, 64))
    vectors = np.vstack([rng.normal(size=(2000, 64)), cluster])
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = find_similar_embeddings(
        make_embeddings_df(spark, rows), block_entries=600 * 64
    )
    assert_rows(result_df.select(*RESULT_COLUMNS), brute_force_dedup(rows))


def test_dense_cluster_emits_about_one_edge_per_vector_across_tiles(spark, monkeypatch):
    rng, edge_counts = np.random.default_rng(4), []

    def connected_components_spy(edges_df):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df)

    monkeypatch.setattr(
        embedding_dedup, "connected_components", connected_components_spy
    )
    cluster = rng.normal(size=16) + rng.normal(0, 0.005, (2000, 16))
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(cluster.tolist())]
    result_df = find_similar_embeddings(
        make_embeddings_df(spark, rows), block_entries=100 * 16
    )
    assert_rows(result_df.select("n_links", "component_id").distinct(), [(1999, 0)])
    assert edge_counts[0] < 1.2 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_embeddings(make_embeddings_df(spark, [])).count() == 0


def test_skewed_bin_is_split_and_distant_bins_are_not_paired(spark):
    skewed_bin = F.when(F.col("id") < 1000, 0).otherwise(F.col("id") - 1000).cast("int")
    df = spark.range(3000).withColumns({"label": F.lit(1), "bin": skewed_bin})
    tile_sizes = (
        group_by_tile(df, ["label"], "id", F.lit(200), reach=5).count().collect()
    )
    assert max(tile["count"] for tile in tile_sizes) < 500
    assert all(tile.high - tile.low <= 1 for tile in tile_sizes if tile.high > 5)


def test_stored_tiles_match_shuffled_tiles(spark):
    def collect_tile_ids(tile, low, high):
        return {"low": [low], "high": [high], "ids": [sorted(tile["id"].to_pylist())]}

    bins = F.greatest(F.col("id") - 300, F.lit(0)).cast("int")
    df = spark.range(900).withColumns(
        {"label": (F.col("id") % 2).cast("string"), "bin": bins}
    )
    tiling_args = df, ["label"], "id", F.lit(40), 25
    stored_df = map_tiles(
        assign_blocks(*tiling_args),
        ["label"],
        collect_tile_ids,
        "low int, high int, ids array<long>",
    )
    assert_rows(
        stored_df,
        group_by_tile(*tiling_args)
        .agg(F.sort_array(F.collect_list("id")))
        .drop("label"),
    )
