import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm.exact_dedup import (
    DigestIndex,
    compute_digests,
    find_exact_duplicates,
    match_history,
)
from storepulse.llm.perfect_hash import PerfectHash
from tests.llm.support import documents
from tests.support import assert_rows


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**63, (count, 4)).astype(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bitmap) <= 4 * count + 200


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_matches_new_documents_against_history_and_within_batch(spark, tmp_path):
    path = str(tmp_path / "index")
    history_df = compute_digests(
        documents(spark, [(n, f"old {n % 100}") for n in range(200)])
    )
    DigestIndex.build(history_df, path, digests_per_shard=5)
    new_rows = [
        (500, "OLD 7"),
        (501, "new"),
        (502, "New"),
        (503, "newer"),
        (None, "old 8"),
    ]
    matched_df = match_history(
        compute_digests(documents(spark, new_rows)),
        history_df,
        DigestIndex.open(spark, path),
    )
    assert_rows(
        matched_df.select("doc_id", "in_history", "keep_id"),
        [(500, True, 107), (None, True, 108)]
        + [(501, False, 502), (502, False, 502), (503, False, 503)],
    )


def test_digest_collision_is_not_treated_as_duplicate(spark, tmp_path):
    def make_colliding_df(rows):
        return compute_digests(documents(spark, rows)).withColumn(
            "digest", F.lit(bytes(32))
        )

    history_df = make_colliding_df([(9, "one text")])
    index = DigestIndex.build(history_df, str(tmp_path / "index"))
    matched_df = match_history(
        make_colliding_df([(1, "ONE text"), (2, "another")]), history_df, index
    )
    assert_rows(matched_df.select("doc_id", "keep_id"), [(1, 9), (2, 2)])


def test_groups_duplicates_when_all_ids_are_null(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(None, "a"), (None, "A"), (None, None)])
    )
    assert_rows(
        result_df.drop("digest"), [(None, None, 2, True)] * 2 + [(None, None, 1, True)]
    )
