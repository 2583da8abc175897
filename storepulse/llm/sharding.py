"""Partition documents into shards of nearly equal byte size using fixed virtual slots.

A record's virtual slot is determined by a hash of its text and never changes. Only the small,
versioned slot-to-shard map is persisted. Rebalancing updates that map by reassigning whole slots,
so all other records stay in their shards.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.folders import StorageFolder
from storepulse.llm.documents import sanitize_text
from storepulse.session import materialize, create_scratch_folder, create_local_df

VIRTUAL_SLOTS = 8192
RECORD_OVERHEAD = 8
MAP_SCHEMA = "version int, shards int, shard_of_slot array<int>, spreads_copies boolean"


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map.

    By default, all duplicates of a text hash to the same slot. No shard exceeds its target size by
    more than the largest slot. With `spreads_copies`, the hash is salted with the document id, so
    duplicates are spread across slots and a heavily duplicated text no longer skews one shard.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    spreads_copies: bool

    @classmethod
    def plan(
        cls,
        records: DataFrame,
        num_shards: int,
        slots: int = VIRTUAL_SLOTS,
        spread_copies: bool = False,
    ) -> SlotMap:
        """Build the first version of the map from the output of `compute_document_sizes`."""
        if not 0 < num_shards <= slots:
            raise ValueError("there must be at least one shard, and a slot for each")
        return cls(0, num_shards, [-1] * slots, spread_copies).rebalanced(records)

    def rebalanced(self, records: DataFrame, num_shards: int | None = None) -> SlotMap:
        """Return the next version of the map, rebalanced for new data or a new shard count.

        Oversized shards release slots until they fit the target size. Those slots, and the slots of
        removed shards, are assigned to the least loaded shard, largest slot first.
        """
        num_shards = num_shards or self.shards
        slot_sizes = self.slot_bytes(records)
        target_size = slot_sizes.sum() / num_shards
        assignment = [
            shard if shard < num_shards else -1 for shard in self.shard_of_slot
        ]
        slots_by_size_desc = np.argsort(-slot_sizes, kind="stable").tolist()
        loads = [0] * num_shards
        for slot in slots_by_size_desc:
            shard = assignment[slot]
            if shard >= 0 and (
                not loads[shard] or loads[shard] + slot_sizes[slot] <= target_size
            ):
                loads[shard] += int(slot_sizes[slot])
            else:
                assignment[slot] = -1
        load_heap = sorted(zip(loads, range(num_shards)))
        for slot in slots_by_size_desc:
            if assignment[slot] < 0:
                load, assignment[slot] = load_heap[0]
                # Count an empty slot as one byte so that future records are distributed evenly too.
                heapq.heapreplace(
                    load_heap, (load + max(int(slot_sizes[slot]), 1), assignment[slot])
                )
        return replace(
            self, version=self.version + 1, shards=num_shards, shard_of_slot=assignment
        )

    def slot_bytes(self, records: DataFrame) -> np.ndarray:
        slot_sizes = np.zeros(len(self.shard_of_slot), np.int64)
        for slot, size in (
            records.groupBy(self.virtual_slot()).agg(F.sum("size")).collect()
        ):
            slot_sizes[slot] = size
        return slot_sizes

    def virtual_slot(self) -> Column:
        """Return the virtual slot expression for records from `compute_document_sizes`."""
        key = (
            F.xxhash64("text_hash", "doc_id")
            if self.spreads_copies
            else F.col("text_hash")
        )
        return F.pmod(key, F.lit(len(self.shard_of_slot))).cast("int")

    def assign(self, records: DataFrame) -> DataFrame:
        """Add `virtual_slot` and `shard` to `compute_document_sizes` output, without a shuffle."""
        lookup_df = create_local_df(
            records.sparkSession,
            enumerate(self.shard_of_slot),
            "virtual_slot int, shard int",
        )
        slotted_df = records.withColumn("virtual_slot", self.virtual_slot())
        return slotted_df.join(F.broadcast(lookup_df), "virtual_slot")

    def save(self, spark: SparkSession, path: str) -> None:
        row = self.version, self.shards, self.shard_of_slot, self.spreads_copies
        create_local_df(spark, [row], MAP_SCHEMA).write.mode("append").parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> SlotMap:
        """Load the given version of the map, defaulting to the latest."""
        versions_df = spark.read.schema(MAP_SCHEMA).parquet(path)
        if version is not None:
            versions_df = versions_df.filter(F.col("version") == version)
        row = versions_df.orderBy(F.desc("version")).first()
        if row is None:
            raise LookupError(f"no such version of the slot map in {path}")
        return cls(*row)


def compute_document_sizes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return `doc_id`, `text_hash` and `size` (UTF-8 bytes of the text plus a fixed overhead)."""
    size = F.octet_length(sanitize_text()).cast("long") + RECORD_OVERHEAD
    text_hash = F.xxhash64(sanitize_text()).alias("text_hash")
    return docs.select(
        F.col("doc_id").cast("long"), text_hash, size.alias("size"), *extra_cols
    )


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    map_path: str | None = None,
    slots: int = VIRTUAL_SLOTS,
    spread_copies: bool = False,
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `virtual_slot`, `shard` and `position` for each row.

    Rebalances the map at `map_path` if one exists and builds a new one otherwise, then saves the
    new version there. Positions are zero-based and contiguous within each shard. A null text counts
    as zero bytes. Duplicate texts share a shard unless `spread_copies` is set, which must match the
    stored map. Rows with the same id and text always share a shard and get consecutive positions.
    With fewer texts than shards, some shards stay empty. Empty input returns no rows.
    """
    spark = docs.sparkSession
    map_path = map_path or (create_scratch_folder(spark) / "slot-map").path
    records = materialize(
        compute_document_sizes(
            docs, F.crc32(sanitize_text().cast("binary")).alias("text_crc32")
        )
    )
    if StorageFolder(spark, map_path).exists():
        slot_map = SlotMap.load(spark, map_path).rebalanced(records, num_shards)
    else:
        slot_map = SlotMap.plan(records, num_shards, slots, spread_copies)
    if bool(slot_map.spreads_copies) != spread_copies:
        raise ValueError(
            f"the map in {map_path} treats copies differently; all records would move"
        )
    slot_map.save(spark, map_path)
    sharded_df = _with_positions(slot_map.assign(records))
    return sharded_df.select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", "position"
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents as Parquet partitioned by shard, with all columns in the struct `row`."""
    sharded_df = slot_map.assign(
        compute_document_sizes(docs, F.struct("*").alias("row"))
    ).select("shard", "row")
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _with_positions(assigned_df: DataFrame) -> DataFrame:
    """Add `position`: the row number within a small bucket plus the bucket's offset in its shard.

    To limit skew, each slot is salted into ceil(slot rows / average slot rows) buckets (`lane`).
    """
    bucket_keys = ["shard", "virtual_slot", "lane"]
    rows_per_slot = dict(assigned_df.groupBy("virtual_slot").count().collect())
    avg_rows = sum(rows_per_slot.values()) / max(len(rows_per_slot), 1)
    salt_counts = (
        (slot, math.ceil(count / avg_rows)) for slot, count in rows_per_slot.items()
    )
    salt_counts_df = F.broadcast(
        create_local_df(
            assigned_df.sparkSession, salt_counts, "virtual_slot int, lanes int"
        )
    )
    salt = F.pmod(F.xxhash64("doc_id"), "lanes")
    salted_df = assigned_df.join(salt_counts_df, "virtual_slot").withColumn(
        "lane", salt
    )
    shard_window = Window.partitionBy("shard").orderBy("virtual_slot", "lane")
    offset = F.sum("count").over(shard_window) - F.col("count")
    offsets_df = (
        salted_df.groupBy(bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("base"))
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(bucket_keys).orderBy("doc_id", "text_hash")
        )
        - 1
    )
    # Safe to broadcast: there are at most twice as many buckets as slots.
    return salted_df.join(F.broadcast(offsets_df), bucket_keys).withColumn(
        "position", F.col("base") + row_index
    )
