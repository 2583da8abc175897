"""Analysis of duplicate orders and the sensitivity of results to deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.columns import as_column
from storepulse.functions.labels import assign_tier
from storepulse.functions.numbers import finite_or_null
from storepulse.operators.relational import (
    grouped_sums,
    join_aggregate,
    union_by_name,
    drop_null_rows,
)


def find_duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Return one row per duplicated `order_id`, listing the columns in which its rows differ.

    Duplicate IDs are found by scanning only `order_id`, so just their rows are compared in full.
    """
    duplicate_ids = (
        drop_null_rows(bronze, "order_id")
        .groupBy("order_id")
        .count()
        .filter("count > 1")
    )
    duplicate_rows = join_aggregate(
        bronze, duplicate_ids.select("order_id"), ["order_id"], "left_semi"
    )
    versions = duplicate_rows.groupBy(*map(as_column, bronze.columns)).count()

    def column_name_if_conflicting(name: str) -> Column:
        value = as_column(name)
        is_partly_null = F.count(value).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(value) != F.max(value)), name)

    non_key_columns = [name for name in bronze.columns if name != "order_id"]
    return versions.groupBy("order_id").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        F.concat_ws(",", *map(column_name_if_conflicting, non_key_columns)).alias(
            "differing_columns"
        ),
        F.min("sales_amount").alias("min_amount"),
        F.max("sales_amount").alias("max_amount"),
    )


def compute_tier_sensitivity(bronze: DataFrame) -> DataFrame:
    """Return each store's minimum and maximum sales and tier over all deduplication outcomes.

    An order with duplicates in several stores may contribute nothing to any given store, so it only
    widens that store's range. An order that appears in a single store always counts towards it.
    """
    amount = F.coalesce(finite_or_null("sales_amount"), F.lit(0.0))
    zero = F.lit(0.0)
    order_store_bounds = bronze.groupBy("order_id", "store_id").agg(
        F.min(amount).alias("low"), F.max(amount).alias("high")
    )
    zero_inclusive_bounds = order_store_bounds.select(
        "store_id",
        F.least("low", zero).alias("low"),
        F.greatest("high", zero).alias("high"),
    )
    single_store_adjustments = (
        order_store_bounds.groupBy("order_id")
        .agg(
            F.count("*").alias("stores"),
            F.max("store_id").alias("store_id"),
            F.greatest(F.min("low"), zero).alias("low"),
            F.least(F.max("high"), zero).alias("high"),
        )
        .filter(F.col("stores") == 1)
    )
    sales_ranges = grouped_sums(
        union_by_name([zero_inclusive_bounds, single_store_adjustments]),
        ["store_id"],
        {"min_sales": "low", "max_sales": "high"},
    )
    tier_columns = {
        "min_tier": assign_tier("min_sales"),
        "max_tier": assign_tier("max_sales"),
    }
    return sales_ranges.withColumns(tier_columns).withColumn(
        "tier_unstable", F.expr("min_tier != max_tier")
    )
