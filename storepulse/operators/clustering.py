"""Range and Z-order clustering of rows across partitions to enable file skipping.

Rows are many times larger in memory than on disk, so a file can hold more than one task should
sort. Such a partition is split into consecutive ranges, called runs. The runs are sorted in
parallel and written to a folder created by `scratch`, and the partition then reads them in order.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.columns import as_column
from storepulse.operators.relational import get_sortable_columns
from storepulse.session import ScratchFactory, create_scratch_folder

DISTINCT_WEIGHT = 2 / 3
SAMPLE_ROWS = 20_000
SAMPLE_ROWS_PER_PARTITION = 20
MIN_RANK_BITS = 5
MAX_RANK_BITS = 12
RUN_ROWS = 1_000_000
# Each run adds a scan to the query plan. At this limit, runs grow larger instead and may spill.
MAX_RUNS = 512

_RUN = "_run"


def cluster_by_range(
    df: DataFrame,
    column: str,
    partitions: int,
    scratch: ScratchFactory = create_scratch_folder,
) -> DataFrame:
    """Range-partition and sort by `column`, balancing both row counts and distinct values.

    Each value's weight combines a fixed part with its row count, and partitions get equal total
    weight. No partition therefore holds much over 1.5 times its share of the distinct values, or 3
    times its share of the rows. A skewed value is split across adjacent partitions by row hash.
    """
    value, num_rows = as_column(column), df.count()
    runs = _get_num_runs(num_rows, partitions)
    if runs == 1:
        return df.coalesce(1).sortWithinPartitions(value)
    boundaries = _compute_weighted_boundaries(df, column, runs, num_rows)
    values = F.lit([bound for bound, _ in boundaries]).cast(_array_type(df, column))
    fractions = F.lit([fraction for _, fraction in boundaries]).cast("array<double>")
    sort_key = F.struct(value.alias("value"), F.col("_fraction").alias("fraction"))

    def is_past_boundary(index: Column) -> Column:
        boundary_value = F.try_element_at(values, index).alias("value")
        boundary = F.struct(
            boundary_value, F.try_element_at(fractions, index).alias("fraction")
        )
        return (index <= len(boundaries)) & (sort_key >= boundary)

    hashed_df = df.withColumn(
        "_fraction", F.pmod(_row_hash(df), F.lit(1 << 32)) / (1 << 32)
    )
    bucketed_df = _with_bucket_index(hashed_df, len(boundaries), is_past_boundary, _RUN)
    routed = bucketed_df.repartitionById(runs, _RUN).drop("_fraction")
    return _sorted_partitions(routed, value, runs, partitions, scratch)


def _get_num_runs(num_rows: int, partitions: int) -> int:
    """Return the total number of runs, which is always a multiple of `partitions`."""
    return partitions * max(
        min(math.ceil(num_rows / partitions / RUN_ROWS), MAX_RUNS // partitions), 1
    )


def _sorted_partitions(
    routed: DataFrame,
    order: Column,
    runs: int,
    partitions: int,
    scratch: ScratchFactory,
) -> DataFrame:
    """Sort input that has one partition per `_RUN`, and concatenate the runs into `partitions`."""
    if runs == partitions:
        return routed.drop(_RUN).sortWithinPartitions(order)
    spark = routed.sparkSession
    path = (scratch(spark) / "runs").path
    routed.sortWithinPartitions(_RUN, order).write.partitionBy(_RUN).parquet(path)
    staged_df = spark.read.schema(routed.schema).parquet(path)
    run_dfs = (staged_df.filter(F.col(_RUN) == run).drop(_RUN) for run in range(runs))
    return _chained(
        [_chained(batch).coalesce(1) for batch in batched(run_dfs, runs // partitions)]
    )


def _chained(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames, preserving partition order. A balanced union tree keeps the plan shallow."""
    mid = len(dfs) // 2
    return _chained(dfs[:mid]).union(_chained(dfs[mid:])) if mid else dfs[0]


def _compute_weighted_boundaries(
    df: DataFrame, column: str, partitions: int, num_rows: int
) -> list[tuple[object, float]]:
    """Return the lower bound of each partition but the first, as (value, fraction of its rows).

    Bounds are estimated from samples of the rows and the distinct values, whatever the input size.
    """
    sample_size = max(SAMPLE_ROWS, SAMPLE_ROWS_PER_PARTITION * partitions)
    values_df = df.select(as_column(column).alias("value"))
    num_distinct = (
        values_df.agg(F.approx_count_distinct("value")).first()[0]
        if num_rows > sample_size
        else num_rows
    )
    row_sample_df = values_df.sample(
        min(sample_size / max(num_rows, 1), 1.0), 0
    ).withColumn("is_row", F.lit(True))
    hash_modulus = math.ceil((num_distinct + 1) / sample_size)
    value_sample_df = values_df.filter(
        F.pmod(F.xxhash64("value"), F.lit(hash_modulus)) == 0
    ).distinct()
    sample = (
        row_sample_df.union(value_sample_df.withColumn("is_row", F.lit(False)))
        .repartition(1)
        .groupBy("value")
        .agg(
            F.count_if("is_row").alias("rows"),
            F.count_if(~F.col("is_row")).alias("values"),
        )
        .sortWithinPartitions(F.col("value").asc_nulls_first())
        .collect()
    )
    if not sample:
        return []
    row_weight = (1 - DISTINCT_WEIGHT) / sum(entry.rows for entry in sample)
    value_weight = DISTINCT_WEIGHT / sum(entry.values for entry in sample)
    weights = [
        row_weight * entry.rows + value_weight * entry.values for entry in sample
    ]
    cumulative_weights = list(accumulate(weights[:-1], initial=0.0))

    def find_boundary(quantile: float) -> tuple[object, float]:
        index = bisect_right(cumulative_weights, quantile) - 1
        return (
            sample[index].value,
            (quantile - cumulative_weights[index]) / weights[index],
        )

    return [
        find_boundary(partition_id / partitions)
        for partition_id in range(1, partitions)
    ]


def cluster_by_zorder(
    df: DataFrame,
    columns: Sequence[str],
    partitions: int,
    scratch: ScratchFactory = create_scratch_folder,
) -> DataFrame:
    """Partition evenly along a Z-order curve, so each partition spans a narrow range of `columns`.

    The curve uses quantile ranks instead of raw values, which makes it insensitive to the
    columns' types, ranges and outliers.
    """
    target_bits = math.ceil(math.log2(partitions) / len(columns)) + 3
    bits = min(max(target_bits, MIN_RANK_BITS), MAX_RANK_BITS, 63 // len(columns))
    rank_cols = [f"_rank_{index}" for index in range(len(columns))]
    ranked_df, num_rows = df, df.count()
    for column, boundaries, rank_col in zip(
        columns, _compute_quantile_boundaries(df, columns, 2**bits, num_rows), rank_cols
    ):
        ranked_df = _with_rank(ranked_df, column, boundaries, rank_col)
    interleaved = " | ".join(
        f"shiftleft(bigint(getbit({rank_col}, {bit})), {bit * len(rank_cols) + index})"
        for index, rank_col in enumerate(rank_cols)
        for bit in range(bits)
    )
    zorder_df = ranked_df.withColumn("_position", F.expr(interleaved)).drop(*rank_cols)
    runs = _get_num_runs(num_rows, partitions)
    z_value = F.col("_position")
    if runs == 1:
        partitioned_df = zorder_df.coalesce(1)
    else:
        partitioned_df = zorder_df.repartitionByRange(runs, z_value, _row_hash(df))
    routed = partitioned_df.withColumn(_RUN, F.spark_partition_id())
    return _sorted_partitions(routed, z_value, runs, partitions, scratch).drop(
        "_position"
    )


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*map(as_column, get_sortable_columns(df)))


def _compute_quantile_boundaries(
    df: DataFrame, columns: Sequence[str], num_buckets: int, num_rows: int
) -> list[list]:
    """Return each column's upper bounds for all but the last of `num_buckets` quantile buckets.

    Bounds are estimated from a sample of about `SAMPLE_ROWS` rows, whatever the input size.
    """
    fraction = min(1.0, SAMPLE_ROWS / max(num_rows, 1))
    samples_df = df.sample(fraction=fraction, seed=0).agg(
        *(F.sort_array(F.collect_list(as_column(column))) for column in columns)
    )
    return [
        (
            [
                values[(len(values) * bucket - 1) // num_buckets]
                for bucket in range(1, num_buckets)
            ]
            if values
            else []
        )
        for values in samples_df.first()
    ]


def _array_type(df: DataFrame, column: str) -> str:
    return f"array<{df.schema[column].dataType.simpleString()}>"


def _with_rank(df: DataFrame, column: str, boundaries: list, name: str) -> DataFrame:
    """Add a rank column: the number of boundaries below the value, or 0 for null."""
    boundary_array = F.lit(boundaries).cast(_array_type(df, column))
    return _with_bucket_index(
        df,
        len(boundaries),
        lambda index: as_column(column) > F.try_element_at(boundary_array, index),
        name,
    )


def _with_bucket_index(
    df: DataFrame,
    num_boundaries: int,
    is_past_boundary: Callable[[Column], Column],
    name: str,
) -> DataFrame:
    """Add the number of ascending, 1-indexed boundaries each row is past, using binary search."""
    bucketed_df = df.withColumn(name, F.lit(0))
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate = F.col(name) + 2**bit
        bucketed_df = bucketed_df.withColumn(
            name, F.when(is_past_boundary(candidate), candidate).otherwise(F.col(name))
        )
    return bucketed_df
