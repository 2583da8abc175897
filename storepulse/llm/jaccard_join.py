"""Similarity self-join of a corpus on the Jaccard similarity of word shingles.

1. Texts with identical shingle sets collapse into one node, so duplicates add no further cost.
2. Chosen Path search generates overlapping candidate groups of nodes (`chosen_path`).
3. Each node is assigned to one large nearby group, its home group. A large home group gets a pivot,
   and the nodes within half the maximum Jaccard distance of it form its core. By the triangle
   inequality the core is a clique, so its links are counted without pairwise comparison.
4. The core and non-core nodes of each home group are partitioned into blocks. Two blocks that share
   a candidate group form a tile, unless they belong to the same core. Tiles are bounded in size,
   and no pair of nodes is compared in more than one tile.
5. Each tile computes exact similarities but emits only one row per node: its link count and one
   node in the same connected component. Pairs are never materialized outside the task.
"""

from __future__ import annotations

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.chosen_path import (
    SMALL_BUCKET_SIZE,
    find_candidate_groups,
    find_component_roots,
)
from storepulse.llm.components import connected_components
from storepulse.llm.documents import to_keyed_rows, row_key, sanitize_text
from storepulse.llm.shingles import (
    intersection_sizes,
    compute_shingle_sets,
    minhash_signature,
)
from storepulse.llm.workers import Columns, ddl_to_arrow_schema, map_batches
from storepulse.operators.relational import join_aggregate, prefilter_by_key
from storepulse.session import materialize, materialize_and_cleanup

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
TARGET_RECALL = 0.99
BLOCK_BYTES = 4 * 1024 * 1024
BLOCK_NODES = 1024
# Sample size for building a pivot by majority vote on shingles. Affects cost only, not results.
PIVOT_NODES = 9
SKETCH_SCHEMA = "row_key struct<doc_id long, text_hash long>, text_bytes long, set_key binary, signature binary"
CORE_SCHEMA = "home long, node long, copies long"
TILE_SCHEMA = "node long, links long, neighbour long"


@materialize_and_cleanup
def find_similar_documents(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
    recall: float = TARGET_RECALL,
    small_bucket: int = SMALL_BUCKET_SIZE,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return `row_key`, `class_id`, `class_size`, `n_links` and `representative` for each row.

    Two rows are linked if their sets of `width`-word shingles have a Jaccard similarity of at least
    `threshold`. Every link is verified exactly, and a link at exactly the threshold is found with
    probability at least `recall`. `n_links` counts the other rows linked to this one, including
    duplicates. A class is a connected component. Its id is its smallest `doc_id`, or null if all
    its ids are null. The row with that id, and any exact duplicate of it, is the representative.

    A text shorter than `width` words is a single shingle. Null texts are treated as empty, and a
    text with no words is linked only to identical texts. Empty input returns no rows.
    """
    keyed_docs = docs.select(row_key().alias("row_key"), sanitize_text().alias("text"))
    sketches = materialize(
        map_batches(keyed_docs, partial(_compute_sketches, width=width), SKETCH_SCHEMA)
    )
    sort_key = F.struct(F.isnull("row_key.doc_id").alias("unnamed"), "row_key")
    nodes = materialize(
        sketches.groupBy("set_key")
        .agg(
            F.min(F.struct("text_bytes", "row_key", "signature")).alias("shortest"),
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        )
        .select(F.monotonically_increasing_id().alias("node"), "shortest.*", "*")
        .drop("shortest")
    )
    groups = find_candidate_groups(nodes, threshold, recall, small_bucket)
    node_attrs = nodes.select("node", "row_key", "text_bytes", "copies")
    assigned_nodes = materialize(_assign_home_groups(groups).join(node_attrs, "node"))
    texts = prefilter_by_key(keyed_docs, assigned_nodes, "row_key").dropDuplicates(
        ["row_key"]
    )
    assigned_nodes = materialize(assigned_nodes.join(texts, "row_key"))
    core = materialize(
        _find_core_nodes(
            _assign_blocks(assigned_nodes, ["home"], block_nodes), threshold, width
        )
    )
    tiles = _tiles(assigned_nodes, core, block_nodes)
    schema = ddl_to_arrow_schema(TILE_SCHEMA)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return pa.table(
            _verify_candidates(tile.sort_by("node"), threshold, width), schema
        )

    tile_links = tiles.groupBy("left", "right").applyInArrow(verify_tile, TILE_SCHEMA)
    links = materialize(tile_links.union(_build_core_links(core)))
    return sketches.join(_classes(nodes, links), "set_key").select(
        "row_key",
        F.col("first.row_key.doc_id").alias("class_id"),
        "class_size",
        "n_links",
        (F.col("row_key") == F.col("first.row_key")).alias("representative"),
    )


def deduplicate_documents(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep one representative row per `find_similar_documents` class, with all its columns."""
    duplicates = find_similar_documents(docs, **kwargs).filter(F.col("class_size") > 1)
    # Most rows have no duplicates and bypass the shuffle.
    singletons = prefilter_by_key(
        to_keyed_rows(docs), duplicates, "row_key", passing=False
    )
    candidates = prefilter_by_key(
        to_keyed_rows(docs), duplicates, "row_key"
    ).dropDuplicates(["row_key"])
    keys_to_drop = (
        duplicates.filter(~F.col("representative")).select("row_key").distinct()
    )
    return singletons.union(
        candidates.join(keys_to_drop, "row_key", "left_anti")
    ).select("row.*")


def _compute_sketches(batch: pa.RecordBatch, width: int) -> Columns:
    shingle_sets = compute_shingle_sets(batch["text"], width)
    return {
        "row_key": batch["row_key"],
        "text_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
        "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "signature": [minhash_signature(shingles) for shingles in shingle_sets],
    }


def _assign_home_groups(groups: DataFrame) -> DataFrame:
    """Return each node's `groups` and its `home`, the largest group overlapping any of them.

    The extra hop stops nodes at the edge of a large group from forming many small home groups,
    each of which would have to be compared with every block of the large group.
    """
    node_groups = groups.groupBy("node").agg(
        F.max(F.struct("size", "group")).alias("largest"),
        F.collect_list("group").alias("groups"),
    )
    home_candidates = node_groups.select(F.explode("groups").alias("group"), "largest")
    largest_overlapping = home_candidates.groupBy("group").agg(
        F.max("largest").alias("largest")
    )
    return (
        join_aggregate(groups, largest_overlapping, ["group"])
        .groupBy("node")
        .agg(
            F.max("largest").group.alias("home"),
            F.collect_list("group").alias("groups"),
        )
    )


def _assign_blocks(housed: DataFrame, keys: list[str], block_nodes: int) -> DataFrame:
    """Hash-partition each `keys` group, adding its block count `blocks` and block index `number`."""
    block_fraction = F.greatest(
        F.col("text_bytes") / BLOCK_BYTES, F.lit(1 / block_nodes)
    )
    block_counts = housed.groupBy(*keys).agg(
        F.ceil(F.sum(block_fraction)).alias("blocks")
    )
    block_idx = F.pmod(F.xxhash64("node"), "blocks")
    return join_aggregate(housed, block_counts, keys).withColumn("number", block_idx)


def _find_core_nodes(
    blocked_nodes: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return `home`, `node` and `copies` for the core nodes of each multi-block home group."""

    def filter_near_pivot(block: pa.Table) -> pa.Table:
        shingle_sets = compute_shingle_sets(block["text"].combine_chunks(), width)
        is_sample = block["votes"].to_numpy()
        sampled_shingles, counts = np.unique(
            np.concatenate([*compress(shingle_sets, is_sample)]), return_counts=True
        )
        pivot = sampled_shingles[2 * counts > is_sample.sum()]
        intersection = np.array(
            [
                len(np.intersect1d(shingles, pivot, assume_unique=True))
                for shingles in shingle_sets
            ]
        )
        similarity = intersection / (
            np.array([len(shingles) for shingles in shingle_sets])
            + len(pivot)
            - intersection
        )
        is_core = ~is_sample & (similarity > (1 + threshold) / 2 + 1e-12)
        return block.select(["home", "node", "copies"]).filter(is_core)

    multi_block_nodes = blocked_nodes.filter(F.col("blocks") > 1).withColumn(
        "votes", F.lit(False)
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("home").orderBy(F.xxhash64("node"), "node")
    )
    pivot_sample = (
        multi_block_nodes.withColumn("draw", sample_rank)
        .filter(F.col("draw") <= PIVOT_NODES)
        .drop("draw")
    )
    all_block_indices = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pivot_sample = pivot_sample.withColumn("votes", F.lit(True)).withColumn(
        "number", all_block_indices
    )
    block_rows = multi_block_nodes.union(pivot_sample).select(
        "home", "number", "node", "copies", "text", "votes"
    )
    return block_rows.groupBy("home", "number").applyInArrow(
        filter_near_pivot, CORE_SCHEMA
    )


def _build_core_links(core: DataFrame) -> DataFrame:
    """Return the link rows that a tile containing an entire core would emit."""
    core_stats = core.groupBy("home").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("first")
    )
    return join_aggregate(core, core_stats, ["home"]).selectExpr(
        "node", "rows - copies", "first"
    )


def _tiles(housed: DataFrame, core: DataFrame, block_nodes: int) -> DataFrame:
    """Return the nodes and texts of each tile, keyed by the tile's `left` and `right` blocks."""
    flagged_nodes = housed.drop("text").join(
        core.selectExpr("node", "true AS is_core"), "node", "left"
    )
    keyed_nodes = flagged_nodes.withColumn(
        "wing", F.struct("home", F.isnotnull("is_core").alias("is_core"))
    )
    blocked_nodes = _assign_blocks(materialize(keyed_nodes), ["wing"], block_nodes)
    blocked_nodes = blocked_nodes.withColumn("block", F.struct("wing", "number"))

    memberships = blocked_nodes.select(
        F.explode("groups").alias("group"), "wing", "block"
    )
    group_blocks = materialize(memberships.distinct())
    left = group_blocks.withColumnsRenamed({"wing": "left_wing", "block": "left"})
    right = group_blocks.withColumnsRenamed({"wing": "right_wing", "block": "right"})
    block_pairs = (
        left.drop("left")
        .distinct()
        .join(right.drop("right").distinct(), "group")
        .filter(
            "left_wing < right_wing OR left_wing = right_wing AND NOT left_wing.is_core"
        )
        .join(left, ["group", "left_wing"])
        .join(right, ["group", "right_wing"])
        .filter(F.col("left") <= F.col("right"))
        .select("left", "right")
        .distinct()
    )
    tile_blocks = block_pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    tile_nodes = tile_blocks.join(blocked_nodes.select("block", "node"), "block")
    return tile_nodes.join(housed, "node").select(
        "left",
        "right",
        "node",
        "copies",
        "text",
        (F.col("block") == F.col("left")).alias("on_left"),
        (F.col("block") == F.col("right")).alias("on_right"),
    )


def _verify_candidates(tile: pa.Table, threshold: float, width: int) -> Columns:
    shingle_sets = compute_shingle_sets(tile["text"].combine_chunks(), width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    intersection = intersection_sizes(shingle_sets, left, right)
    union = sizes[left, None] + sizes[right] - intersection
    adjacency = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
    adjacency[np.ix_(left, right)] = intersection / union >= threshold
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    nodes = tile["node"].to_numpy()
    link_counts = adjacency @ tile["copies"].to_numpy()
    roots = nodes[find_component_roots(adjacency)]
    return {
        "node": nodes[link_counts > 0],
        "links": link_counts[link_counts > 0],
        "neighbour": roots[link_counts > 0],
    }


def _classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links` for each `set_key`, with the `class_size` and `first` row of its class."""
    edges = links.select(F.col("node").alias("a"), F.col("neighbour").alias("b"))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    node_components = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "set_key",
            "copies",
            "first",
            F.coalesce("root", "node").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    class_stats = node_components.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    return join_aggregate(
        node_components.select("set_key", "root", "n_links"), class_stats, ["root"]
    )
