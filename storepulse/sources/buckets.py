"""Bucketed, sorted tables, and batch lookups that avoid shuffling the existing rows.

Spark cannot use bucketing for null-safe joins. Rows with fully non-null keys therefore use a plain
equi-join, and the few with a null key column are joined separately. The table is first filtered to
the batch's key ranges, which lets the scan skip most of each sorted file.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from storepulse.functions.columns import as_column, quote_identifier
from storepulse.operators.relational import dedup_by_key, semi_join, anti_join
from storepulse.session import materialize
from storepulse.sources import ddl

NUM_KEY_RANGES = 16


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` bucket files, hash-partitioned and sorted by `keys`.

    Rows with the same key go to the same file, so keys should be unique or nearly so to avoid skew.
    """

    keys: tuple[str, ...]
    count: int

    @classmethod
    def sized_for(cls, spark: SparkSession, keys: Sequence[str]) -> BucketSpec:
        """Return a spec with one bucket per shuffle partition, capped at Spark's bucket limit."""
        config_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        return cls(
            tuple(keys),
            min(int(spark.conf.get(config_key)) for config_key in config_keys),
        )

    def clause(self) -> str:
        """Return the bucketing clause for a `CREATE TABLE` statement."""
        keys = ", ".join(map(quote_identifier, self.keys))
        return f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS"

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into one partition per bucket."""
        return df.repartition(self.count, *map(as_column, self.keys))

    def write(
        self, df: DataFrame, path: str, source: str = "parquet", staging_name: str = ""
    ) -> None:
        """Write bucketed files to a new folder via a staging table, as Spark only buckets tables."""
        writer = self.deal(df).write.bucketBy(self.count, *self.keys).sortBy(*self.keys)
        with _temporary_table_name(df.sparkSession, staging_name) as name:
            writer.saveAsTable(name, source, path=path)

    def read(self, spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
        """Read Parquet files produced by `write` as a bucketed table."""
        with _temporary_table_name(spark) as name:
            source = f"USING parquet {self.clause()} LOCATION {ddl.text(path)}"
            spark.sql(f"CREATE TABLE {name} ({schema_ddl}) {source}")
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession, name: str = "") -> Iterator[str]:
    """Yield a table name and drop it from the catalog on exit, leaving the table's files."""
    name = name or f"draft_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class LookupBatch:
    """A batch of rows to match against an existing table, along with its key ranges."""

    rows: DataFrame
    keys: list[str]
    in_ranges: Column
    has_null_keys: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> LookupBatch:
        """Build a lookup batch by computing the key ranges of `df`.

        `df` is read several times, so it should be materialized and have few duplicates per key.
        """
        first_key = as_column(keys[0])
        key_type = df.schema[keys[0]].dataType
        numeric_key = (
            first_key.cast("double")
            if isinstance(key_type, IntegralType)
            else F.lit(0.0)
        )
        if isinstance(key_type, DateType):
            numeric_key = F.unix_date(first_key).cast("double")
        min_key, max_key, null_count = df.agg(
            F.min(numeric_key),
            F.max(numeric_key),
            F.count_if(~_all_keys_not_null(keys)),
        ).first()
        range_id = F.width_bucket(
            numeric_key, F.lit(min_key), F.lit(max_key), NUM_KEY_RANGES
        )
        ranges = (
            df.filter(first_key.isNotNull())
            .groupBy(range_id)
            .agg(F.min(first_key), F.max(first_key))
            .collect()
        )
        predicates = (first_key.between(lower, upper) for _, lower, upper in ranges)
        return cls(
            df,
            list(keys),
            reduce(operator.or_, predicates, F.lit(False)),
            null_count > 0,
        )

    def matches_in(self, existing_df: DataFrame) -> DataFrame:
        """Return the existing rows whose key is in the batch (null-safe semi join)."""
        keys_df = self.rows.select(*map(as_column, self.keys))
        matched_df = existing_df.filter(self.in_ranges).join(
            keys_df, self.keys, "left_semi"
        )
        if self.has_null_keys:
            has_null_key = ~_all_keys_not_null(self.keys)
            null_key_df = semi_join(
                existing_df.filter(has_null_key),
                keys_df.filter(has_null_key),
                self.keys,
            )
            matched_df = matched_df.unionByName(null_key_df)
        return matched_df.select(*map(as_column, existing_df.columns))

    def missing_from(self, existing_df: DataFrame) -> DataFrame:
        """Return the batch rows whose key is not in `existing_df` (null-safe anti join)."""
        keys_df = existing_df.select(*map(as_column, self.keys))
        keys_not_null = _all_keys_not_null(self.keys)
        unmatched_df = self.rows.filter(keys_not_null).join(
            keys_df.filter(self.in_ranges), self.keys, "left_anti"
        )
        if self.has_null_keys:
            null_key_df = anti_join(
                self.rows.filter(~keys_not_null),
                keys_df.filter(~keys_not_null),
                self.keys,
            )
            unmatched_df = unmatched_df.unionByName(null_key_df)
        return unmatched_df.select(*map(as_column, self.rows.columns))


def dedup_against_existing(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate `incoming_df` with `dedup_by_key` and drop keys already in `existing_df`."""
    return LookupBatch.of(
        materialize(dedup_by_key(incoming_df, keys, order_by)), keys
    ).missing_from(existing_df)


def _all_keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(operator.and_, (as_column(key).isNotNull() for key in keys))
