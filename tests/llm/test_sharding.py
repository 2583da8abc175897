import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from storepulse.llm import jobs
from storepulse.llm.sharding import (
    SlotMap,
    compute_document_sizes,
    shard_documents,
    write_shards,
)
from tests.llm.support import documents, generate_text, read_rows
from tests.support import assert_rows


def sum_bytes_by_shard(rows):
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += row.size
    return shard_bytes


def compute_skew_ratio(shard_bytes):
    return max(shard_bytes.values()) / min(shard_bytes.values())


def test_assigns_each_row_to_one_shard_with_contiguous_positions(spark, corpus):
    sharded_rows = jobs.byte_balanced_shards(spark, corpus).collect()
    docs = read_rows(corpus, "documents", "doc_id", "text")
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    assert_rows([row[:3] for row in sharded_rows], expected)
    positions_by_shard = defaultdict(list)
    for row in sharded_rows:
        positions_by_shard[row.shard].append(row.slot)
    assert positions_by_shard.keys() <= set(range(24))
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_byte_balanced_and_colocate_duplicates(spark, sample_corpus):
    sharded_rows = jobs.byte_balanced_shards(spark, sample_corpus).collect()
    shard_bytes = sum_bytes_by_shard(sharded_rows)
    assert len(shard_bytes) == 24 and compute_skew_ratio(shard_bytes) < 1.01
    fingerprints = {(row.size, row.text_crc32) for row in sharded_rows}
    assert len({(row.size, row.text_crc32, row.shard) for row in sharded_rows}) == len(
        fingerprints
    )


def test_initial_slot_map_matches_greedy_assignment(spark):
    texts = {n: generate_text(n % 250, 1 + n % 50) for n in range(400)} | {
        400: "",
        401: None,
    }
    encoded = {n: (text or "").encode() for n, text in texts.items()}
    slot_by_doc = {
        n: xxhash.xxh64_intdigest(data, seed=42) % 256 for n, data in encoded.items()
    }
    slot_bytes = Counter()
    shard_bytes = [0] * 5
    shard_by_slot = {}
    for n, data in encoded.items():
        slot_bytes[slot_by_doc[n]] += len(data) + 8
    for slot in sorted(range(256), key=lambda slot: -slot_bytes[slot]):
        shard_by_slot[slot] = shard_bytes.index(min(shard_bytes))
        shard_bytes[shard_by_slot[slot]] += slot_bytes[slot] or 1
    sharded_df = shard_documents(documents(spark, texts.items()), 5, slots=256)
    expected = [(n, slot, shard_by_slot[slot]) for n, slot in slot_by_doc.items()]
    assert_rows(sharded_df.select("doc_id", "virtual_slot", "shard"), expected)


@pytest.mark.parametrize("spread_copies", [False, True])
def test_hot_key_handling_is_consistent_for_new_and_stored_maps(
    spark, tmp_path, spread_copies
):
    docs_df = documents(
        spark, [(n, generate_text(n if n % 3 else 0, 20)) for n in range(3000)]
    )
    map_path = str(tmp_path / "map")
    shard_documents(
        docs_df.filter("doc_id % 3 > 0"), 24, map_path, spread_copies=spread_copies
    )
    for path in (None, map_path):
        sharded_rows = shard_documents(
            docs_df, 24, path, spread_copies=spread_copies
        ).collect()
        shard_bytes = sum_bytes_by_shard(sharded_rows)
        if not spread_copies:
            (hot_shard,) = {row.shard for row in sharded_rows if row.doc_id % 3 == 0}
            positions = sorted(
                row.position for row in sharded_rows if row.shard == hot_shard
            )
            assert positions == list(range(len(positions))) and len(positions) < 1005
            del shard_bytes[hot_shard]
        assert compute_skew_ratio(shard_bytes) < 1.02
    with pytest.raises(ValueError, match="treats copies differently"):
        shard_documents(docs_df, 24, map_path, spread_copies=not spread_copies)


def test_rebalancing_limits_data_movement_and_keeps_previous_version(spark, tmp_path):
    path = str(tmp_path / "map")
    sizes_df = compute_document_sizes(
        documents(spark, [(n, generate_text(n, 5 + n % 40)) for n in range(4000)])
    )
    initial_map = SlotMap.plan(sizes_df, 8)
    initial_map.save(spark, path)
    initial_map.rebalanced(sizes_df, 9).save(spark, path)
    assert SlotMap.load(spark, path, version=1) == initial_map
    rebalanced_map = SlotMap.load(spark, path)
    initial_shard_by_doc = {
        row.doc_id: row.shard for row in initial_map.assign(sizes_df).collect()
    }
    rebalanced_rows = rebalanced_map.assign(sizes_df).collect()
    moved_bytes = sum(
        row.size
        for row in rebalanced_rows
        if row.shard != initial_shard_by_doc[row.doc_id]
    )
    shard_bytes = sum_bytes_by_shard(rebalanced_rows)
    assert (rebalanced_map.version, len(shard_bytes)) == (2, 9) and compute_skew_ratio(
        shard_bytes
    ) < 1.01
    assert moved_bytes < 1.1 * shard_bytes.total() / 9
    assert set(rebalanced_map.rebalanced(sizes_df, 3).shard_of_slot) == {0, 1, 2}


def test_resharding_updates_stored_map(spark, tmp_path):
    path = str(tmp_path / "map")
    docs_df = documents(spark, [(n, generate_text(n, 9)) for n in range(400)])
    before, after = (
        shard_documents(docs_df, num_shards, path).collect() for num_shards in (4, 5)
    )
    shard_by_doc = {row.doc_id: row.shard for row in before}
    assert sum(row.shard != shard_by_doc[row.doc_id] for row in after) < 110
    assert SlotMap.load(spark, path).version == 2


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    docs_df = documents(
        spark, [(n, generate_text(n, 5)) for n in range(50)] + [(None, None)]
    )
    write_shards(
        docs_df,
        SlotMap.plan(compute_document_sizes(docs_df), 4),
        str(tmp_path / "shards"),
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert_rows(spark.read.parquet(str(tmp_path / "shards")).select("row.*"), docs_df)
