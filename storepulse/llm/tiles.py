"""Co-locate candidate matches in tiles, where a tile is a pair of blocks of bounded size.

Use `group_by_tile` when each block is paired with few others: it shuffles a copy of the block to
each tile. Use `map_tiles` when there are many pairs: it writes each block once for tasks to read,
so block data is not shuffled once per tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from storepulse.llm import files
from storepulse.llm.workers import Batches, Columns, map_partitions, prepare_workers
from storepulse.operators.relational import join_aggregate
from storepulse.session import materialize, create_scratch_folder

TileComparator = Callable[[pa.Table, int, int], Columns]


def assign_blocks(
    df: DataFrame, keys: Sequence[str], id_col: str, block_rows: Column, reach: int = 0
) -> DataFrame:
    """Add each row's `block`, and the `first_block` and `last_block` within `reach` bins of it.

    `df` must have an integer `bin` column with a bounded range. Each key's rows are ordered by bin
    and split into blocks of about `block_rows` rows. A skewed bin is spread across several blocks
    by hashing `id_col`.
    """
    bin_window = Window.partitionBy(*keys).orderBy("bin")

    def cumulative_count(offset: int) -> Column:
        running_total = F.sum("count").over(
            bin_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return F.coalesce(running_total, F.lit(0))

    def block_index(position: Column) -> Column:
        return F.floor(position / block_rows)

    bins_df = (
        df.groupBy(*keys, "bin")
        .count()
        .withColumns(
            {
                "start": cumulative_count(-1),
                "first_block": block_index(cumulative_count(-reach - 1)),
                "last_block": block_index(cumulative_count(reach) - 1),
            }
        )
    )
    block = block_index(F.col("start") + F.pmod(F.xxhash64(id_col), "count")).alias(
        "block"
    )
    joined_df = join_aggregate(df, bins_df, [*keys, "bin"])
    return joined_df.select(*df.columns, block, "first_block", "last_block")


def group_by_tile(
    df: DataFrame, keys: Sequence[str], id_col: str, block_rows: Column, reach: int = 0
) -> GroupedData:
    """Group rows so that any two with equal `keys` and within `reach` bins are paired exactly once.

    Tile (`low`, `high`) contains the rows of each of its two blocks that are in range of the other
    block, tagged with their own `block`. Callers should compare rows from the same block only when
    `low` equals `high`.
    """
    prepare_workers(df.sparkSession)
    paired_block = F.explode(F.sequence("first_block", "last_block")).alias("partner")
    replicated_df = assign_blocks(df, keys, id_col, block_rows, reach).select(
        *df.columns, "block", paired_block
    )
    tile_cols = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    tiled_df = (
        replicated_df.withColumns(tile_cols)
        .drop("partner")
        .repartition(_num_tasks(df), *keys, *tile_cols)
    )
    return tiled_df.groupBy(*keys, *tile_cols)


def map_tiles(
    blocks_df: DataFrame, keys: Sequence[str], compare: TileComparator, schema: str
) -> DataFrame:
    """Call `compare` with the rows, `low` and `high` of each tile `group_by_tile` would produce.

    `blocks_df` is the output of `assign_blocks`. Its rows are shuffled once and written to one file
    per block in shared scratch storage. The tiles of a task span few distinct blocks, so per-row
    sums can be partially aggregated within the task.
    """
    spark = blocks_df.sparkSession
    num_tasks = _num_tasks(blocks_df)
    prepare_workers(spark)
    index_schema = blocks_df.select(*keys, "block", "last_block").schema.add(
        "file", "string"
    )
    scratch_path = create_scratch_folder(spark).path
    by_block = blocks_df.repartition(num_tasks, *keys, "block").groupBy(*keys, "block")
    index_df = materialize(
        by_block.applyInArrow(
            lambda block: _store(block, keys, scratch_path), index_schema
        )
    )
    high_block_expr = "explode(sequence(block, last_block)) AS high"
    tiles = index_df.selectExpr(
        *keys, "block AS low", "file AS low_file", high_block_expr
    ).join(
        index_df.selectExpr(*keys, "block AS high", "file AS high_file"),
        [*keys, "high"],
    )
    grid_keys = (F.col(side) % math.isqrt(4 * num_tasks) for side in ("low", "high"))
    partitioned_df = (
        tiles.repartition(num_tasks, *keys, *grid_keys)
        .drop(*keys)
        .sortWithinPartitions("low_file")
    )
    return map_partitions(
        partitioned_df, partial(_compare_stored_tiles, compare), schema
    )


def _num_tasks(df: DataFrame) -> int:
    """Return an explicit partition count, as Spark's byte-based sizing poorly reflects tile cost."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _store(block: pa.Table, keys: Sequence[str], output_dir: str) -> pa.Table:
    file = f"{output_dir}/{files.unique_part_name()}.arrow"
    with files.create(file) as sink, pa.ipc.new_file(sink, block.schema) as writer:
        writer.write_table(block)
    max_last_block_row = block["last_block"].to_numpy().argmax()
    index_entry = block.select([*keys, "block", "last_block"]).slice(
        max_last_block_row, 1
    )
    return index_entry.append_column("file", [[file]])


def _read_block(file: str) -> pa.Table:
    with files.open_mapped(file) as source:
        return pa.ipc.open_file(source).read_all()


def _compare_stored_tiles(compare: TileComparator, tiles: Batches) -> Iterator[Columns]:
    read_cached = lru_cache(maxsize=2)(_read_block)
    for tile in (tile for batch in tiles for tile in batch.to_pylist()):
        low, high = tile["low"], tile["high"]
        low_block = read_cached(tile["low_file"])
        high_block = read_cached(tile["high_file"])
        tables = [low_block.filter(low_block["last_block"].to_numpy() >= high)]
        if high > low:
            tables.append(
                high_block.filter(high_block["first_block"].to_numpy() <= low)
            )
        yield compare(pa.concat_tables(tables), low, high)
