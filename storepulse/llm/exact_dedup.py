"""Exact deduplication using a minimal perfect hash over the digests of historical documents.

Distinct digests are hash-partitioned into shards of bounded size. Each shard stores its hash
function and, per slot, the full digest and the id of the canonical document to keep (`winner`). A
lookup probes one slot and compares the digest; the text is then verified byte for byte against the
canonical document. Documents not found in the history are deduplicated among themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.arrays import get_binary_buffers, to_list_array
from storepulse.llm.documents import lower_ascii, texts
from storepulse.llm.perfect_hash import PerfectHash
from storepulse.llm.workers import ddl_to_arrow_schema, prepare_workers
from storepulse.operators.relational import join_aggregate, anti_join, prefilter_by_key
from storepulse.session import materialize, create_scratch_folder

DIGESTS_PER_SHARD = 250_000
DIGEST_WORDS = 4
SHARD_SCHEMA = (
    "shard long, shards long, bitmap binary, level_sizes array<long>, digests binary, "
    "winners array<long>"
)
MEMBER_SCHEMA = "digest binary, winner long"


@dataclass(frozen=True)
class DigestIndex:
    """A persisted index of historical document digests, with one row per shard."""

    rows: DataFrame
    shards: int

    @classmethod
    def build(
        cls, digests: DataFrame, path: str, digests_per_shard: int = DIGESTS_PER_SHARD
    ) -> DigestIndex:
        """Index `doc_id` and `digest` rows at `path`, keeping the largest id for each digest."""
        spark = digests.sparkSession
        prepare_workers(spark)
        canonical_ids = materialize(
            digests.groupBy("digest").agg(F.max("doc_id").alias("winner"))
        )
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_shards = max(
            math.ceil(canonical_ids.count() / digests_per_shard), num_partitions
        )
        schema = ddl_to_arrow_schema(SHARD_SCHEMA)

        def build_shard(entries: pa.Table) -> pa.Table:
            keys = _digests_to_keys(entries)
            perfect_hash = PerfectHash.build(keys)
            slot_order = np.argsort(perfect_hash.slots(keys))
            ids_by_slot = entries["winner"].combine_chunks().take(slot_order)
            shard = {
                "shard": entries["shard"][:1],
                "shards": [num_shards],
                "bitmap": [perfect_hash.bitmap],
                "level_sizes": [perfect_hash.level_sizes],
                "digests": [keys[slot_order].tobytes()],
                "winners": to_list_array(ids_by_slot, np.array([0, len(keys)])),
            }
            return pa.table(shard, schema)

        sharded = canonical_ids.withColumn("shard", _shard_id(num_shards))
        sharded.groupBy("shard").applyInArrow(build_shard, SHARD_SCHEMA).write.parquet(
            path
        )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> DigestIndex:
        rows = spark.read.schema(SHARD_SCHEMA).parquet(path)
        first_shard = rows.select("shards").first()
        return cls(rows, first_shard.shards if first_shard else 1)

    def lookup(self, digests: DataFrame) -> DataFrame:
        """Return `digest` and `winner` for each distinct input digest found in the index."""
        prepare_workers(digests.sparkSession)
        schema = ddl_to_arrow_schema(MEMBER_SCHEMA)

        def probe_shard(queries: pa.Table, shard_rows: pa.Table) -> pa.Table:
            if not (queries.num_rows and shard_rows.num_rows):
                return schema.empty_table()
            keys = _digests_to_keys(queries)
            perfect_hash = PerfectHash(
                shard_rows["bitmap"][0].as_py(), shard_rows["level_sizes"][0].as_py()
            )
            slots = perfect_hash.slots(keys)
            stored_keys = np.frombuffer(
                shard_rows["digests"][0].as_py(), "<u8"
            ).reshape(-1, DIGEST_WORDS)
            is_member = (slots >= 0) & (stored_keys[slots] == keys).all(axis=1)
            canonical_ids = shard_rows["winners"][0].values.take(slots[is_member])
            return pa.table(
                [queries["digest"].filter(is_member), canonical_ids], schema=schema
            )

        # Salt the key with `lane` to bound group sizes when a batch is far larger than the history.
        queries = materialize(digests.select("digest").distinct())
        num_salts = max(
            math.ceil(queries.count() / (self.shards * DIGESTS_PER_SHARD)), 1
        )
        salt = F.pmod(F.hash("digest"), F.lit(num_salts))
        queries = queries.withColumns({"shard": _shard_id(self.shards), "lane": salt})
        shard_rows = self.rows.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        cogrouped = queries.groupBy("shard", "lane").cogroup(
            shard_rows.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(probe_shard, MEMBER_SCHEMA)


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the `text` with A-Z lower-cased, and that text's SHA-256 `digest`."""
    return _lowercase_text(texts(docs)).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )


def match_history(docs: DataFrame, history: DataFrame, index: DigestIndex) -> DataFrame:
    """Return `doc_id`, `digest`, `in_history`, `keep_id` and `group_size` for each row of `docs`.

    Both DataFrames must come from `compute_digests`. A duplicate of a text in `history` gets that
    text's canonical id, regardless of its own id; a row with the canonical id and digest is treated
    as the canonical document. The remaining rows are grouped by digest and get the largest id in
    their group. `group_size` counts only rows of `docs`.
    """
    return _match_keys(_build_match_keys(docs), docs, history, index)


def _build_match_keys(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `digest` and `variant`, a secondary hash that separates digest collisions."""
    return materialize(
        docs.select("doc_id", "digest", F.xxhash64("text").alias("variant"))
    )


def _find_hash_collisions(
    candidates: DataFrame, docs: DataFrame, history: DataFrame
) -> DataFrame:
    """Return `digest` and `variant` for candidate duplicates that differ from the canonical text.

    Only the candidates and their canonical documents are lower-cased again and shuffled.
    """
    canonical_keys = candidates.select(
        "digest", "variant", F.col("winner").alias("doc_id")
    ).distinct()
    canonical_docs = _lowercase_text(
        prefilter_by_key(texts(history), canonical_keys, "doc_id")
    ).distinct()
    candidate_texts = (
        _lowercase_text(prefilter_by_key(texts(docs), candidates, "doc_id"))
        .select("text")
        .distinct()
    )
    keyed_texts = candidate_texts.withColumn("variant", F.xxhash64("text")).join(
        canonical_keys, "variant"
    )
    mismatches = anti_join(keyed_texts, canonical_docs, ["doc_id", "text"])
    return mismatches.select("digest", "variant").distinct()


def _lowercase_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", lower_ascii(F.col("text")))


def _match_keys(
    keys: DataFrame, docs: DataFrame, history: DataFrame, index: DigestIndex
) -> DataFrame:
    index_hits = materialize(index.lookup(keys)).withColumn("is_member", F.lit(True))
    joined = materialize(keys.join(index_hits, "digest", "left"))
    is_member = F.isnotnull("is_member")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("winner"))
    collisions = _find_hash_collisions(
        joined.filter(is_member & ~is_canonical), docs, history
    )
    collisions = collisions.withColumn("differs", F.lit(True))
    in_history = (is_member & (is_canonical | F.isnull("differs"))).alias("in_history")
    verified = join_aggregate(joined, collisions, ["digest", "variant"], "left")
    verified = verified.select("doc_id", "digest", in_history, "winner")
    candidate_id = F.when(F.col("in_history"), F.col("winner")).otherwise(
        F.col("doc_id")
    )
    groups = verified.groupBy("digest", "in_history").agg(
        F.max(candidate_id).alias("keep_id"), F.count("*").alias("group_size")
    )
    return join_aggregate(verified.drop("winner"), groups, ["digest", "in_history"])


def find_exact_duplicates(
    docs: DataFrame, digests_per_shard: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text `digest` for each row.

    Texts are duplicates if they are identical after lower-casing A-Z; null is treated as empty.
    Each group keeps its largest id, or a null id if it has no other. All rows with the kept id and
    its text are flagged as `kept`. Empty input yields no rows.

    The upper half of the ids serves as the history, since its canonical ids are larger than any id
    in the lower half. To deduplicate incrementally against a persistent history, use `DigestIndex`
    and `match_history`.
    """
    hashed_docs = compute_digests(docs)
    median_id = texts(docs).agg(F.percentile_approx("doc_id", 0.5, 100)).first()[0]
    keys = _build_match_keys(hashed_docs)
    is_history = F.col("doc_id") >= F.lit(median_id)
    path = (create_scratch_folder(docs.sparkSession) / "digests").path
    index = DigestIndex.build(keys.filter(is_history), path, digests_per_shard)
    matched = _match_keys(keys, hashed_docs, hashed_docs.filter(is_history), index)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return matched.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_shards)).cast("long")


def _digests_to_keys(entries: pa.Table) -> np.ndarray:
    data, _ = get_binary_buffers(entries["digest"].combine_chunks())
    return np.frombuffer(data.tobytes(), "<u8").reshape(-1, DIGEST_WORDS)
