"""Table compaction and clustering. Both preserve the rows, schema and table name.

Partitioned tables are processed per partition, skipping those that already have the target
layout. After a backfill, only the periods it rewrote need to be processed.
"""

from __future__ import annotations

import logging
import math
import re
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.clustering import cluster_by_range, cluster_by_zorder
from storepulse.session import (
    ScratchFactory,
    run_in_parallel,
    clone_session,
    create_local_df,
    temporary_scratch,
)
from storepulse.sources.catalog_tables import CatalogTable
from storepulse.sources.inventory import list_files
from storepulse.sources.warehouse import Table

log = logging.getLogger(__name__)

AnyTable = Table | CatalogTable

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Allowed deviation of a bin-packed file's input size, as a fraction of the target size.
SIZE_TOLERANCE = 0.125
# Fraction of a partition's files that compaction must eliminate to justify a full rewrite.
MIN_SAVING = 0.05
_CLUSTERED_BY_PREFIX = "clustered_by"
_URI_SCHEME_PATTERN = r"^\w+:/+"


@dataclass(frozen=True)
class FileStats:
    """Data file count and total size in bytes."""

    files: int
    size: int

    def files_needed(self, target_bytes: int) -> int:
        return max(1, math.ceil(self.size / target_bytes))


def get_file_stats(
    table: AnyTable, partition: str | None = None, below: float = math.inf
) -> FileStats:
    """Return stats for files under `below` bytes in an unpartitioned table or one partition."""
    return _get_file_stats_by_condition(table, partition, F.col("length") < below)[0]


def _get_file_stats_by_condition(
    table: AnyTable, partition: str | None, *conditions: Column
) -> list[FileStats]:
    """Return file stats for each condition on `length`, using a single file listing."""
    lengths = (F.when(condition, F.col("length")) for condition in conditions)
    totals = (
        F.struct(F.count(length), F.coalesce(F.sum(length), F.lit(0)))
        for length in lengths
    )
    return [
        FileStats(*stats)
        for stats in _list_files(table, partition).agg(*totals).first()
    ]


def _list_files(table: AnyTable, partition: str | None) -> DataFrame:
    if isinstance(table, Table):
        return list_files(table.spark, table.location(partition))
    # External catalogs do not expose per-file sizes, so assume all files are the same size.
    num_files = table.read().select(F.input_file_name()).distinct().count()
    size = table.size() or num_files * TARGET_FILE_BYTES
    return table.spark.range(num_files).withColumn(
        "length", F.lit(size // max(num_files, 1))
    )


def compact(
    table: AnyTable,
    target_bytes: int = TARGET_FILE_BYTES,
    min_saving: float = MIN_SAVING,
) -> bool:
    """Compact small files into files of about `target_bytes`. Return True if any were rewritten.

    Files under half the target size are undersized. A partition is rewritten if merging them cuts
    its file count by more than the fraction `min_saving`. A partition is a single directory, so
    full-size files are copied too, but fewer than 1 / `min_saving` files are rewritten per file
    eliminated. Existing clustering is preserved.
    """
    clustered_by = table.properties().get(_CLUSTERED_BY_PREFIX)
    columns = clustered_by.split(",") if clustered_by else []
    length = F.col("length")

    def compact_partition(df: DataFrame, partition: str | None) -> DataFrame | None:
        conditions = (
            length < target_bytes / 2,
            ~_is_packable(length, target_bytes),
            F.lit(True),
        )
        undersized, unpackable, total = _get_file_stats_by_condition(
            table, partition, *conditions
        )
        files_saved = undersized.files - undersized.files_needed(target_bytes)
        if files_saved <= min_saving * total.files:
            return None
        log.info(
            "%s: rewriting %d files, %d bytes", table.name, total.files, total.size
        )
        if columns:
            return _cluster_rows(df, columns, total.files_needed(target_bytes), scratch)
        if isinstance(table, CatalogTable):
            return df.repartition(total.files_needed(target_bytes))
        return _bin_pack_files(
            table, partition, target_bytes, round(unpackable.size / target_bytes)
        )

    with temporary_scratch() as scratch:
        return _rewrite_with_layout(
            table, _build_layout_name(columns, target_bytes), compact_partition
        )


def cluster(
    table: AnyTable,
    columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 1,
    split_files: bool = True,
) -> bool:
    """Cluster a table so that each file covers a narrow range of `columns`.

    Uses sorted ranges for one column and Z-ordering for several. The same rewrite sizes the files,
    so no compaction is needed afterwards. If `split_files` is False, the file count is never
    increased to meet the target size. Returns True if any files were rewritten.
    """

    def cluster_partition(df: DataFrame, partition: str | None) -> DataFrame:
        stats = get_file_stats(table, partition)
        num_files = stats.files_needed(target_bytes)
        num_files = num_files if split_files else min(num_files, stats.files)
        return _cluster_rows(df, columns, max(num_files, min_files), scratch)

    with temporary_scratch() as scratch:
        rewritten = _rewrite_with_layout(
            table,
            _build_layout_name(columns, target_bytes, min_files),
            cluster_partition,
        )
    table.set_properties({_CLUSTERED_BY_PREFIX: ",".join(columns)})
    return rewritten


def with_file_numbers(table: Table) -> DataFrame:
    """Read the table and add `file_no`, the zero-based index of each row's file in path order.

    After clustering, path order matches the order of the files' value ranges.
    """
    df = table.read()
    # Reuse the scan's file list. Strip the URI scheme, as input_file_name() uses a different
    # number of slashes.
    paths = sorted(re.sub(_URI_SCHEME_PATTERN, "", path) for path in df.inputFiles())
    file_numbers_df = create_local_df(
        table.spark, enumerate(paths), "file_no int, _file string"
    )
    with_path_df = df.withColumn(
        "_file", F.regexp_replace(F.input_file_name(), _URI_SCHEME_PATTERN, "")
    )
    return with_path_df.join(file_numbers_df, "_file").drop("_file")


def _build_layout_name(
    columns: Sequence[str], target_bytes: int, min_files: int = 1
) -> str:
    return f"{zlib.crc32(','.join(columns).encode()):08x}-{target_bytes}-{min_files}"


def _rewrite_with_layout(
    table: AnyTable,
    layout: str,
    transform: Callable[[DataFrame, str | None], DataFrame | None],
) -> bool:
    """Rewrite partitions that lack `layout`, skipping those for which `transform` returns None."""

    def plan_rewrite(partition: str | None) -> DataFrame | None:
        if table.has_layout(partition, layout):
            return None
        return transform(
            table.read() if partition is None else table.read([partition]), partition
        )

    partitions = table.partitions() if table.is_partitioned() else [None]
    plans = run_in_parallel(
        table.spark, (partial(plan_rewrite, partition) for partition in partitions)
    )
    if rewrites := {
        partition: df for partition, df in zip(partitions, plans) if df is not None
    }:
        table.rewrite(rewrites, layout)
    return bool(rewrites)


def _cluster_rows(
    df: DataFrame, columns: Sequence[str], num_files: int, scratch: ScratchFactory
) -> DataFrame:
    if len(columns) == 1:
        return cluster_by_range(df, columns[0], num_files, scratch)
    return cluster_by_zorder(df, columns, num_files, scratch)


def _is_packable(length: Column, target_bytes: int) -> Column:
    """Check if a file is near the target size, or small enough to overflow only a near-full bin."""
    tolerance_bytes = SIZE_TOLERANCE * target_bytes
    return (length <= 2 * tolerance_bytes) | (
        F.abs(length - target_bytes) <= tolerance_bytes
    )


def _bin_pack_files(
    table: Table, partition: str | None, target_bytes: int, shuffle_partitions: int
) -> DataFrame:
    """Read the data into one Spark partition per output file.

    Spark's scan bin-packs whole files into tasks, largest first, without a shuffle. Only files that
    would underfill or overflow a bin are shuffled, evenly across `shuffle_partitions` partitions.
    """
    scan_conf = {
        "spark.sql.files.maxPartitionBytes": str(
            math.ceil((1 + SIZE_TOLERANCE) * target_bytes)
        ),
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.minPartitionNum": "1",
    }
    reader = clone_session(table.spark, scan_conf).read.schema(table.read().schema)
    df = reader.load(table.location(partition), table.table_format())
    if not shuffle_partitions:
        return df
    is_packable = _is_packable(
        df.metadataColumn("_metadata")["file_size"], target_bytes
    )
    return df.filter(is_packable).union(
        df.filter(~is_packable).repartition(shuffle_partitions)
    )
