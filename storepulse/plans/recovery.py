"""Recover sales that cleaning drops because they have no `order_id`.

The same sale may also have arrived with an `order_id`. In that case it is matched to that record
to avoid double counting.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.columns import as_column
from storepulse.functions.numbers import finite_or_null
from storepulse.functions.times import SECOND
from storepulse.operators.ordered import running_max
from storepulse.operators.relational import join_aggregate, union_by_name
from storepulse.plans.silver import (
    dedup_keep_earliest,
    normalise_orders,
    parse_order_times,
)
from storepulse.schema import BRONZE
from storepulse.session import run_in_parallel, materialize_temporarily
from storepulse.sources.csv_export import cast_order_columns
from storepulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UNIDENTIFIED_SALES = "silver.unidentified_sales"
RECOVERED_ORDERS = "silver.recovered_orders"
INCOMPLETE_SALES = "bronze.incomplete_sales"
MATCH_TOLERANCE_SECONDS = 60

# Deduplication key for records without an `order_id`.
_SALE_KEYS = ["store_id", "order_time", "sales_amount"]
_MATCH_KEYS = ["store_id", "sales_amount"]


@dataclass(frozen=True)
class RecoveryResult:
    sales: int
    amount: float


def recover_sales(
    warehouse: Warehouse, match_seconds: float = MATCH_TOLERANCE_SECONDS
) -> RecoveryResult:
    """Classify bronze sales without an `order_id` and overwrite the three recovery tables.

    The tables hold every such sale with its status, one cleaned row per recovered sale, and all
    raw records of incomplete sales. The silver orders table is not modified.
    """
    bronze = cast_order_columns(warehouse.read(BRONZE))
    classified_table = warehouse.table(UNIDENTIFIED_SALES)
    recovered_table = warehouse.table(RECOVERED_ORDERS)
    with materialize_temporarily(
        warehouse.spark, bronze.filter(F.isnull("order_id"))
    ) as raw_unidentified:
        unidentified = parse_order_times(raw_unidentified)
        identified = parse_order_times(bronze.filter(F.isnotnull("order_id")))
        classified_table.overwrite(
            classify_unidentified_sales(unidentified, identified, match_seconds)
        )
        recoverable = unidentified.join(
            classified_table.read().filter("status = 'recovered'"),
            _SALE_KEYS,
            "left_semi",
        )
        cleaned = normalise_orders(
            dedup_keep_earliest(recoverable, _SALE_KEYS).select(
                *map(as_column, bronze.columns)
            )
        )
        raw_records = raw_unidentified.select(
            F.struct("*").alias("record"), *_SALE_KEYS
        )
        incomplete = (
            parse_order_times(raw_records).filter(~_is_complete()).select("record.*")
        )
        writes = (recovered_table, cleaned), (
            warehouse.table(INCOMPLETE_SALES),
            incomplete,
        )
        run_in_parallel(
            warehouse.spark,
            (partial(table.overwrite, df, replace_schema=True) for table, df in writes),
        )
    sale_count, total_amount = (
        recovered_table.read().agg(F.count("*"), F.sum("sales_amount")).first()
    )
    log.info("recovered %d sales worth %.2f", sale_count, total_amount or 0)
    return RecoveryResult(sale_count, float(total_amount or 0))


def classify_unidentified_sales(
    unidentified: DataFrame,
    identified: DataFrame,
    match_seconds: float = MATCH_TOLERANCE_SECONDS,
) -> DataFrame:
    """Return one row per `unidentified` sale with `copies`, `status` and `matched_order_id`.

    A sale is `incomplete` if it lacks a store, a time or a finite amount. It is `matched` if an
    `identified` record has the same store and amount within `match_seconds`; the nearest record is
    used, with ties broken by lowest `order_id`. All other sales are `recovered`. Order times must
    already be parsed.
    """
    sales = unidentified.groupBy(*_SALE_KEYS).agg(F.count("*").alias("copies"))
    tolerance_micros = round(match_seconds * SECOND)
    nearest = _with_nearest_order(
        sales.filter(_is_complete()),
        identified.filter(_is_complete()),
        tolerance_micros,
    )
    matched_id = F.when(
        F.col("nearest.distance") <= tolerance_micros, F.col("nearest.order_id")
    )
    status = F.when(matched_id.isNull(), "recovered").otherwise("matched")
    classified = nearest.select(
        *sales.columns, status.alias("status"), matched_id.alias("matched_order_id")
    )
    return union_by_name(
        [
            classified,
            sales.filter(~_is_complete()).withColumn("status", F.lit("incomplete")),
        ]
    )


def _is_complete() -> Column:
    return (
        F.isnotnull("store_id")
        & F.isnotnull("order_time")
        & finite_or_null("sales_amount").isNotNull()
    )


def _with_nearest_order(
    sales: DataFrame, identified: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Add a `nearest` struct with the closest record's `distance` and `order_id`, if one is in range.

    A join on store and amount would be quadratic for a store that sells the same item all day.
    Instead, records in nearby time buckets are unioned with the sales and searched with a backward
    and a forward as-of lookup.
    """
    micros = F.unix_micros("order_time")
    time_bucket = F.call_function("div", micros, F.lit(tolerance_micros + 1))
    search_buckets = sales.select(
        *_MATCH_KEYS,
        F.explode(F.sequence(time_bucket - 1, time_bucket + 1)).alias("slot"),
    )
    candidates = (
        identified.select(*_SALE_KEYS, "order_id", time_bucket.alias("slot"))
        .transform(
            join_aggregate,
            search_buckets.distinct(),
            search_buckets.columns,
            "left_semi",
        )
        .groupBy(*_SALE_KEYS)
        .agg(F.min("order_id").alias("order_id"))
    )
    combined = union_by_name([sales, candidates])
    is_sale = F.isnull("order_id")
    sort_keys = {"before": micros, "after": -micros}
    for direction, sort_key in sort_keys.items():
        record = F.when(~is_sale, F.struct(sort_key.alias("clock"), "order_id"))
        combined = running_max(
            combined.withColumn(direction, record),
            _MATCH_KEYS,
            [sort_key, is_sale],
            direction,
        )

    def build_candidate(direction: str) -> Column:
        distance = (sort_keys[direction] - F.col(f"{direction}.clock")).alias(
            "distance"
        )
        return F.when(
            F.isnotnull(direction), F.struct(distance, f"{direction}.order_id")
        )

    return combined.filter(is_sale).withColumn(
        "nearest", F.least(*map(build_candidate, sort_keys))
    )
