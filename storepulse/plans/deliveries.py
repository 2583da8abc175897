"""Daily deliveries of new, late-arriving and corrected orders, and their effect on gold metrics."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.numbers import finite_or_null, round_to_cents
from storepulse.functions.times import day_bucket, is_in_date_range
from storepulse.operators.relational import (
    asc_nulls_last,
    dedup_by_key,
    null_safe_join,
    semi_join,
    anti_join,
    union_by_name,
)
from storepulse.plans.gold import anomaly_trend
from storepulse.plans.merge import merge_orders
from storepulse.plans.silver import (
    dedup_keep_earliest,
    normalise_orders,
    parse_order_times,
)
from storepulse.schema import ANOMALY_TREND, ORDER_COLUMNS, SILVER
from storepulse.session import create_local_df
from storepulse.sources.warehouse import Warehouse

# Silver table property that lists the withdrawn (rolled back) delivery numbers.
WITHDRAWN_DELIVERIES_PROPERTY = "withdrawn_deliveries"

_KEY_COLUMNS = ["order_id"]


def get_latest_delivered_orders(deliveries: DataFrame) -> DataFrame:
    """Return one cleaned row per order: the earliest record in its latest delivery."""
    sort_order = [F.desc("delivery_no"), *asc_nulls_last("order_time")]
    return normalise_orders(
        dedup_by_key(parse_order_times(deliveries), _KEY_COLUMNS, sort_order)
    )


def merge_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Upsert one or more deliveries into silver. A later delivery replaces an order's entire row.

    The merge is idempotent, and deliveries can be merged individually or in batches, in any order.
    Withdrawn deliveries are ignored.
    """
    updates_df = get_latest_delivered_orders(
        filter_active_deliveries(warehouse, deliveries)
    )
    merge_orders(warehouse, updates_df, [F.desc_nulls_last("delivery_no")])


def get_withdrawn_delivery_numbers(warehouse: Warehouse) -> list[int]:
    property_value = (
        warehouse.table(SILVER).properties().get(WITHDRAWN_DELIVERIES_PROPERTY)
    )
    return (
        [int(number) for number in property_value.split(",")] if property_value else []
    )


def filter_active_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that have not been withdrawn."""
    return deliveries.filter(
        ~F.col("delivery_no").isin(get_withdrawn_delivery_numbers(warehouse))
    )


def apply_deliveries(silver: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return `silver` with `deliveries` upserted as in `merge_deliveries`, without writing it."""
    delivered_keys = deliveries.select(*_KEY_COLUMNS).distinct()
    return union_by_name(
        [
            anti_join(silver, delivered_keys, _KEY_COLUMNS),
            get_latest_delivered_orders(deliveries),
        ]
    )


def get_delivery_numbers(deliveries: DataFrame) -> list[int]:
    """Return the distinct delivery numbers in ascending order.

    There is one delivery per day regardless of row count, so the result is safe to collect.
    """
    return sorted(
        row[0] for row in deliveries.select("delivery_no").distinct().collect()
    )


def compute_delivery_effects(silver: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the added, corrected and resent order counts and the net sales change per delivery.

    `silver` is the table before any delivery is merged. Non-finite amounts are treated as 0.
    """
    delivered_df = normalise_orders(
        dedup_keep_earliest(parse_order_times(deliveries), ["order_id", "delivery_no"])
    )
    existing_df = semi_join(
        silver, deliveries.select(*_KEY_COLUMNS).distinct(), _KEY_COLUMNS
    )
    versions_df = union_by_name([existing_df, delivered_df]).withColumn(
        "version", F.struct(*ORDER_COLUMNS)
    )
    version_window = Window.partitionBy(*_KEY_COLUMNS).orderBy(
        F.asc_nulls_first("delivery_no")
    )
    current = F.col("version")
    previous = F.col("previous")

    def sales_or_zero(order: Column) -> Column:
        return F.coalesce(finite_or_null(order["sales_amount"]), F.lit(0.0))

    return (
        versions_df.withColumn("previous", F.lag("version").over(version_window))
        .filter(F.col("delivery_no").isNotNull())
        .groupBy("delivery_no")
        .agg(
            F.count_if(previous.isNull()).alias("added_orders"),
            F.count_if(previous != current).alias("corrected_orders"),
            F.count_if(previous == current).alias("resent_orders"),
            F.sum(sales_or_zero(current) - sales_or_zero(previous)).alias(
                "sales_change"
            ),
        )
    )


def backfill_trend(
    warehouse: Warehouse, silver: DataFrame, start_date: date, end_date: date
) -> None:
    """Recompute the anomaly trend from corrected orders for an inclusive date range.

    Days outside the range keep their published values, and unaffected partitions are not rewritten.
    """
    table = warehouse.table(ANOMALY_TREND)
    is_in_range = F.col("day").between(start_date, end_date)
    backfill_df = anomaly_trend(
        silver.filter(is_in_date_range("order_time", start_date, end_date))
    )
    if not warehouse.in_session_catalog:
        table.replace_where(backfill_df, is_in_range)
        return
    table.partition_by_period("day")
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    periods = warehouse.periods_in(
        create_local_df(warehouse.spark, zip(days), "day date"), "day"
    )
    table.replace_periods(
        union_by_name([table.read(periods).filter(~is_in_range), backfill_df]), periods
    )


def compute_trend_restatement(silver: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the anomaly trend rows that merging `deliveries` would insert, delete or update.

    Each row holds the old and new values for a store and day, aggregated in one scan of silver.
    """
    delivered_df = get_latest_delivered_orders(deliveries)
    delivered_keys = (
        deliveries.select(*_KEY_COLUMNS).distinct().withColumn("replaced", F.lit(True))
    )
    existing_df = null_safe_join(silver, delivered_keys, _KEY_COLUMNS, "left")
    orders = union_by_name(
        [
            existing_df.withColumns(
                {"old": F.lit(True), "new": F.col("replaced").isNull()}
            ),
            delivered_df.withColumns({"old": F.lit(False), "new": F.lit(True)}),
        ]
    )
    measures = {
        "system_anomalies": "anomaly_flag",
        "temp_anomalies": "is_temp_anomaly",
        "sales": "sales_amount",
    }
    sum_exprs = {
        f"{version}_{name}": F.sum(F.when(F.col(version), F.col(source_column)))
        for name, source_column in measures.items()
        for version in ("old", "new")
    }
    comparison_df = orders.groupBy(
        "store_id", day_bucket("order_time").alias("day")
    ).agg(
        F.bool_or("old").alias("in_old"),
        F.bool_or("new").alias("in_new"),
        *(expr.alias(name) for name, expr in sum_exprs.items()),
    )
    is_unchanged = (
        F.col("old_system_anomalies").eqNullSafe(F.col("new_system_anomalies"))
        & F.col("old_temp_anomalies").eqNullSafe(F.col("new_temp_anomalies"))
        & round_to_cents("old_sales").eqNullSafe(round_to_cents("new_sales"))
    )
    change_type = (
        F.when(~F.col("in_old"), "inserted")
        .when(~F.col("in_new"), "deleted")
        .when(~is_unchanged, "updated")
    )
    diff_df = comparison_df.select(
        "store_id", "day", change_type.alias("change"), *sum_exprs
    )
    return diff_df.filter(F.col("change").isNotNull())
