"""Star schema over silver: an order fact table and an SCD Type 2 store dimension.

The dimension normalises spelling variants of each store ID. Each row is one version of a store,
covering a date range in one region, and every fact references the version valid on its order date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.numbers import finite_or_null
from storepulse.functions.times import day_bucket
from storepulse.schema import SILVER, SILVER_COLUMNS
from storepulse.sources.warehouse import Warehouse

STORE_DIMENSION = "gold.dim_store"
ORDER_FACTS = "gold.fact_orders"

_FACT_COLUMNS = [name for name in SILVER_COLUMNS if name not in ("store_id", "region")]


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact does not match exactly one dimension row."""


def publish_star_schema(warehouse: Warehouse) -> None:
    """Rebuild the dimension and fact tables from silver, and check referential integrity.

    A version's surrogate key is stable for as long as the version exists, so the old facts still
    join to their stores if the run fails between the two writes. A retry completes the run.
    """
    silver = warehouse.read(SILVER)
    dimension_table = warehouse.table(STORE_DIMENSION)
    dimension_table.overwrite(build_store_dimension(silver))
    warehouse.table(ORDER_FACTS).overwrite(
        build_order_facts(silver, dimension_table.read())
    )
    check_referential_integrity(warehouse.read(ORDER_FACTS), dimension_table.read())


def build_store_dimension(silver: DataFrame) -> DataFrame:
    """Return store versions with `store_key`, `store_id`, `region`, `valid_from` and `valid_to`.

    `valid_to` is exclusive, and a null bound is open-ended. A store's region for a day is the most
    frequent among its orders, with ties broken by code point order. Days without a region do not
    close a version. A store that never has a region gets a single version, and all orders without
    a store share one. Windows run over daily aggregates, never over individual orders.
    """
    store = F.col("store_id")
    day = F.col("day")
    region = F.col("region")
    normalised = silver.select(
        _normalise_label("store_id").alias("store_id"),
        day_bucket("order_time").alias("day"),
        _normalise_label("region").alias("region"),
    )
    # Orders missing a store, day or region collapse to one row per store, with null day and region.
    is_complete = store.isNotNull() & day.isNotNull() & region.isNotNull()
    daily_regions = (
        normalised.withColumns(
            {"day": F.when(is_complete, day), "region": F.when(is_complete, region)}
        )
        .groupBy("store_id", "day", "region")
        .count()
        .groupBy("store_id", "day")
        .agg(F.min_by("region", F.struct(-F.col("count"), "region")).alias("region"))
    )
    store_window = Window.partitionBy("store_id").orderBy(day.asc_nulls_last())
    previous_region = F.col("previous")
    versions = (
        daily_regions.withColumn("previous", F.lag("region").over(store_window))
        .filter(previous_region.isNull() | (region != previous_region))
        .withColumn("valid_from", F.when(previous_region.isNotNull(), day))
        .withColumn("valid_to", F.lead("day").over(store_window))
    )
    surrogate_key = F.xxhash64("store_id", "valid_from", "region").alias("store_key")
    return versions.select(
        surrogate_key, "store_id", "region", "valid_from", "valid_to"
    )


def build_order_facts(silver: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Return each order with its `store_key`, using the latest version if `order_time` is null."""
    orders = silver.select(*_FACT_COLUMNS, _normalise_label("store_id").alias("store"))
    day = day_bucket("order_time")
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    is_in_range = F.coalesce(day >= valid_from, F.lit(True)) & (
        valid_to.isNull() | (day < valid_to)
    )
    joined = orders.join(
        dim_store, F.col("store").eqNullSafe(F.col("store_id")) & is_in_range, "left"
    )
    return joined.select("store_key", *_FACT_COLUMNS)


def check_referential_integrity(facts: DataFrame, dim_store: DataFrame) -> None:
    """Raise unless every `store_key` in the facts occurs exactly once in the dimension."""
    key_counts = dim_store.groupBy("store_key").count()
    match_counts = (
        facts.select("store_key").distinct().join(key_counts, "store_key", "left")
    )
    if violations := match_counts.filter(~F.col("count").eqNullSafe(1)).take(3):
        raise ReferentialIntegrityError(
            f"no single store for keys such as {[row[0] for row in violations]}"
        )


def compute_store_version_totals(facts: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Return each store version with its `orders` count and `total_sales` over finite amounts."""
    totals = facts.groupBy("store_key").agg(
        F.count("*").alias("orders"),
        F.sum(finite_or_null("sales_amount")).alias("total_sales"),
    )
    return dim_store.join(totals, "store_key", "left").fillna({"orders": 0})


def _normalise_label(column_name: str) -> Column:
    return F.nullif(F.upper(F.trim(column_name)), F.lit(""))
