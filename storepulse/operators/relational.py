"""Deduplication, aggregation and joins on nullable keys."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from storepulse.functions.columns import ColumnOrName, as_column, quote_identifier
from storepulse.session import materialize

# Bloom filter size in 64-bit words, which is also the maximum number of rows broadcast.
SIEVE_WORDS = 2**20


def asc_nulls_last(*columns: ColumnOrName) -> list[Column]:
    """Return the library's standard sort order: ascending with nulls last."""
    return [as_column(column).asc_nulls_last() for column in columns]


def get_sortable_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns that Spark can sort by, in schema order."""
    return [field.name for field in df.schema if _is_sortable(field.dataType)]


def _is_sortable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_sortable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_sortable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this keeps NaN."""
    return df.filter(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
    )


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate deterministically, keeping one whole row per key. Null keys compare equal.

    Keeps the first row ordered by `prefer`, with the other columns as tie-breakers in schema order.
    Spark also applies the rank limit before the shuffle, so each task emits only one row even for
    a heavily duplicated key.
    """
    tie_breakers = asc_nulls_last(
        *(name for name in get_sortable_columns(df) if name not in keys)
    )
    order = [*prefer, *tie_breakers] or asc_nulls_last(*keys)
    row_number = F.row_number().over(
        Window.partitionBy(*map(as_column, keys)).orderBy(*order)
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def grouped_sums(
    df: DataFrame, keys: Sequence[ColumnOrName], sums: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Group by `keys` and compute the named sums. Null keys form a group; sums skip nulls."""
    return df.groupBy(*keys).agg(*_build_sum_exprs(sums))


def grouped_count_distinct(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    counts: Mapping[str, ColumnOrName],
    sums: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Group by `keys` and return any sums, followed by exact counts of distinct non-null values.

    The first shuffle key includes the counted value, so a few large groups do not cause skew.
    """
    count_exprs = [
        F.count_distinct(column).alias(name) for name, column in counts.items()
    ]
    return df.groupBy(*keys).agg(*_build_sum_exprs(sums or {}), *count_exprs)


def _build_sum_exprs(sums: Mapping[str, ColumnOrName]) -> list[Column]:
    return [F.sum(column).alias(name) for name, column in sums.items()]


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the aggregate `sum(value * weight) / sum(weight)`, or null if the total weight is 0.

    A row with a null value still adds its weight to the denominator.
    """
    return F.try_divide(
        F.sum(as_column(value) * as_column(weight)), F.sum(as_column(weight))
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count, including duplicates, as a single-row DataFrame."""
    return df.agg(F.count("*").alias("row_count"))


def limit_preview(
    df: DataFrame, num_rows: int = 5, repeatable: bool = True
) -> DataFrame:
    """Return the first rows ordered by all sortable columns, or in read order if not `repeatable`."""
    return (
        df.orderBy(*asc_nulls_last(*get_sortable_columns(df))) if repeatable else df
    ).limit(num_rows)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping one copy of each key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (
            as_column(key).eqNullSafe(as_column(alias))
            for key, alias in right_aliases.items()
        ),
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {
                key: F.coalesce(quote_identifier(key), quote_identifier(alias))
                for key, alias in right_aliases.items()
            }
        )
    return joined_df.drop(*right_aliases.values())


def join_aggregate(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate with one row per key, without sending a hot key to a single task.

    A direct join reuses the aggregate's partitioning, which prevents Spark from splitting a skewed
    key. A materialized copy is broadcast if it is below the session's threshold, and otherwise
    uses a shuffle join whose skewed partitions Spark can split.
    """
    return df.join(materialize(summary), list(keys), how)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is in `other`, which should have few duplicates per key."""
    return null_safe_join(df, other.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `other`."""
    return null_safe_join(df, other.select(*keys), keys, "left_anti")


def prefilter_by_key(
    df: DataFrame, other: DataFrame, key: str, passing: bool = True
) -> DataFrame:
    """Return the rows of `df` whose `key` may be in `other`, without shuffling `df`.

    Use it before an exact join to shuffle fewer wide rows. It applies a single-hash Bloom filter of
    bounded size, with a false positive rate of about 1 in 70 for a million keys and nearly 100% for
    a billion. With `passing=False`, returns the remaining rows, none of which has a key in `other`.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(as_column(key)), 6), F.lit(SIEVE_WORDS))
    bit_index = F.pmod(F.xxhash64(as_column(key)), F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bloom_filter_df = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (F.getbit("_bits", bit_index) > 0)
    return df.join(
        F.broadcast(bloom_filter_df),
        might_contain,
        "left_semi" if passing else "left_anti",
    )
