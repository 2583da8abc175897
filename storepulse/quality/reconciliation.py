"""Reconciliation between layers and between sources."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.labels import upper_case
from storepulse.functions.times import is_in_date_range, month_bucket
from storepulse.operators.relational import null_safe_join
from storepulse.plans.silver import parse_order_times

_GROUP_KEYS = ["region", "month"]


def reconcile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the exact duplicate, superseded and retained bronze rows per region and month."""
    month = month_bucket("order_time").alias("month")
    zero = F.lit(0)
    bronze_totals = (
        parse_order_times(bronze.groupBy(bronze.columns).count())
        .groupBy(upper_case("region").alias("region"), month)
        .agg(
            F.sum("count").alias("bronze_rows"),
            F.count("*").alias("distinct_rows"),
            F.sum(F.col("sales_amount") * F.col("count")).alias("bronze_sales"),
        )
    )
    silver_totals = silver.groupBy("region", month).agg(
        F.count("*").alias("silver_rows"), F.sum("sales_amount").alias("silver_sales")
    )
    bronze_rows, distinct_rows, silver_rows = (
        F.coalesce(name, zero)
        for name in ("bronze_rows", "distinct_rows", "silver_rows")
    )
    return null_safe_join(bronze_totals, silver_totals, _GROUP_KEYS, "full").select(
        *_GROUP_KEYS,
        bronze_rows.alias("bronze_rows"),
        (bronze_rows - distinct_rows).alias("exact_repeats"),
        (distinct_rows - silver_rows).alias("superseded_rows"),
        silver_rows.alias("silver_rows"),
        "bronze_sales",
        "silver_sales",
    )


def find_gold_mismatches(reconciled: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Return the region-months that are missing from silver or gold, or whose sales differ.

    An absolute tolerance of half a cent, or a relative tolerance of 1e-9 for large totals, allows
    for floating-point summation order.
    """
    silver_totals = reconciled.filter("silver_rows > 0").select(
        *_GROUP_KEYS, "silver_rows", "silver_sales"
    )
    gold_totals = monthly_sales.select(
        *_GROUP_KEYS,
        F.col("total_sales").alias("gold_sales"),
        F.lit(True).alias("is_published"),
    )
    silver_sales = F.col("silver_sales")
    gold_sales = F.col("gold_sales")
    difference = F.abs(silver_sales - gold_sales)
    is_close = difference < F.greatest(F.lit(0.005), F.abs(silver_sales) * 1e-9)
    is_match = (
        F.col("silver_rows").isNotNull()
        & F.col("is_published")
        & (silver_sales.eqNullSafe(gold_sales) | is_close)
    )
    joined = null_safe_join(silver_totals, gold_totals, _GROUP_KEYS, "full")
    return joined.filter(~is_match.eqNullSafe(True)).select(
        *_GROUP_KEYS, silver_sales, gold_sales
    )


def reconcile_sources(
    export: DataFrame, hub: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the orders that are missing from either cleaned source or differ between them.

    The hub is only expected to contain the export's orders from `first_day` to `last_day`.
    """
    compared_fields = F.struct("store_id", "sales_amount", "quantity")
    is_expected = is_in_date_range("order_time", first_day, last_day)
    has_id = F.col("order_id").isNotNull()
    export_orders = export.filter(has_id).select(
        "order_id", compared_fields.alias("export"), is_expected.alias("is_expected")
    )
    hub_orders = hub.filter(has_id).select("order_id", compared_fields.alias("hub"))
    status = (
        F.when(F.isnull("export"), "hub_only")
        .when(F.isnull("hub"), F.when(F.col("is_expected"), "export_only"))
        .when(F.col("export") != F.col("hub"), "differs")
    )
    comparison = export_orders.join(hub_orders, "order_id", "full").select(
        "order_id",
        status.alias("status"),
        F.col("export.store_id").alias("export_store_id"),
        F.col("hub.store_id").alias("hub_store_id"),
        F.col("export.sales_amount").alias("export_amount"),
        F.col("hub.sales_amount").alias("hub_amount"),
    )
    return comparison.filter(F.col("status").isNotNull())
