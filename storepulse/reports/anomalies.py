"""Anomaly reports: device fault rates, sales impact and agreement between the two detectors."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.anomalies import (
    anomaly_detected,
    is_anomalous_day,
    is_flagged,
    is_temp_anomaly,
)
from storepulse.functions.numbers import is_finite
from storepulse.functions.times import day_bucket
from storepulse.operators.relational import join_aggregate, drop_null_rows
from storepulse.session import materialize


def compute_anomaly_type_impact(silver: DataFrame) -> DataFrame:
    """Aggregate flagged orders by anomaly type and compare their mean value with normal orders."""
    normal_orders = silver.filter((F.col("anomaly_flag") == 0) & ~is_temp_anomaly())
    baseline_avg_sale = normal_orders.agg(F.avg("sales_amount")).scalar()
    type_stats = (
        silver.filter(is_flagged())
        .groupBy("anomaly_type")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("store_id").alias("stores"),
            F.sum("is_temp_anomaly").alias("temp_anomalies"),
            F.sum("sales_amount").alias("total_sales"),
            F.avg("sales_amount").alias("avg_sale"),
        )
    )
    return type_stats.withColumn(
        "sale_ratio", F.try_divide("avg_sale", baseline_avg_sale)
    )


def compute_flag_agreement(silver: DataFrame) -> DataFrame:
    """Count each store's orders flagged by both, one or neither of the two detectors."""
    has_both_inputs = (
        F.col("anomaly_flag").isNotNull() & F.col("temperature").isNotNull()
    )
    system_flag = is_flagged()
    temp_flag = is_temp_anomaly()
    counts = silver.groupBy("store_id").agg(
        F.count_if(has_both_inputs & system_flag & temp_flag).alias("both_orders"),
        F.count_if(has_both_inputs & system_flag & ~temp_flag).alias("system_only"),
        F.count_if(has_both_inputs & ~system_flag & temp_flag).alias("temp_only"),
        F.count_if(has_both_inputs & ~system_flag & ~temp_flag).alias("neither_orders"),
        F.count_if(~has_both_inputs).alias("unknown_orders"),
    )
    detected_count = F.expr("both_orders + system_only + temp_only")
    return counts.withColumn("agreement", F.try_divide("both_orders", detected_count))


def compute_device_fault_rates(orders: DataFrame) -> DataFrame:
    """Compare each device's anomaly rate with that of the other devices in its store.

    Expects silver orders with a `device_id` column. A rate far above the other devices' suggests
    a faulty device; similar rates across all devices point to a store-level fault.
    """
    device_counts = materialize(
        drop_null_rows(orders, "store_id", "device_id")
        .groupBy("store_id", "device_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(anomaly_detected()).alias("anomalous"),
        )
    )
    store_counts = device_counts.groupBy("store_id").agg(
        F.sum("orders").alias("store_orders"),
        F.sum("anomalous").alias("store_anomalous"),
    )
    return join_aggregate(device_counts, store_counts, ["store_id"]).selectExpr(
        "store_id",
        "device_id",
        "orders",
        "anomalous AS anomalous_orders",
        "anomalous / orders AS anomaly_rate",
        "try_divide(store_anomalous - anomalous, store_orders - orders) AS other_devices_rate",
    )


def compute_rolling_anomaly_rate(
    silver: DataFrame, min_anomalous: int = 3, spike_factor: int = 2
) -> DataFrame:
    """Compute each store's rolling 7-day anomaly rate and flag spikes against the prior 28 days.

    The windows run over daily counts, so their size is independent of a store's order volume.
    """
    daily_counts = (
        drop_null_rows(silver, "store_id", "order_time")
        .groupBy("store_id", day_bucket("order_time").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(anomaly_detected()).alias("anomalous"),
        )
    )
    store_window = Window.partitionBy("store_id").orderBy("day_no")
    window_7d = store_window.rangeBetween(-6, 0)
    prior_window = store_window.rangeBetween(-34, -7)
    rolling_counts = daily_counts.withColumn("day_no", F.unix_date("day")).select(
        "store_id",
        "day",
        F.sum("orders").over(window_7d).alias("orders_7d"),
        F.sum("anomalous").over(window_7d).alias("anomalous_7d"),
        F.sum("orders").over(prior_window).alias("prior_orders"),
        F.sum("anomalous").over(prior_window).alias("prior_anomalous"),
    )
    # Cross-multiply to compare the rates exactly. Decimals avoid 64-bit overflow for large stores.
    recent_scaled = F.col("anomalous_7d").cast("decimal(18,0)") * F.col("prior_orders")
    prior_scaled = F.col("prior_anomalous").cast("decimal(18,0)") * F.col("orders_7d")
    is_spike = (F.col("anomalous_7d") >= min_anomalous) & (
        recent_scaled > prior_scaled * spike_factor
    )
    return rolling_counts.select(
        "store_id",
        "day",
        "orders_7d",
        "anomalous_7d",
        (F.col("anomalous_7d") / F.col("orders_7d")).alias("rate_7d"),
        (F.col("prior_anomalous") / F.col("prior_orders")).alias("prior_rate"),
        F.coalesce(is_spike, F.lit(False)).alias("is_spike"),
    )


def estimate_sales_loss(anomaly_trend: DataFrame) -> DataFrame:
    """Estimate each store's lost sales on anomalous days from normal days of the same weekday."""
    daily_sales = drop_null_rows(anomaly_trend, "store_id", "day").filter(
        is_finite("sales")
    )
    is_anomalous = is_anomalous_day()
    weekday_stats = daily_sales.groupBy("store_id", F.dayofweek("day")).agg(
        F.count_if(is_anomalous).alias("days"),
        F.sum(F.when(is_anomalous, F.col("sales"))).alias("actual"),
        F.avg(F.when(~is_anomalous, F.col("sales"))).alias("usual"),
    )
    return (
        weekday_stats.filter((F.col("days") > 0) & F.col("usual").isNotNull())
        .groupBy("store_id")
        .agg(
            F.sum("days").alias("disturbed_days"),
            F.sum("actual").alias("actual_sales"),
            F.sum(F.col("usual") * F.col("days")).alias("expected_sales"),
        )
        .withColumn("lost_sales", F.col("expected_sales") - F.col("actual_sales"))
    )


def find_regional_incidents(
    silver: DataFrame, min_stores: int = 2, share_denominator: int = 3
) -> DataFrame:
    """Find days on which at least 1/`share_denominator` of a region's active stores failed.

    `top_type` is the anomaly type that affected the most stores.
    """
    group_keys = ["region", "day"]
    failure_type = F.when(is_flagged(), F.col("anomaly_type")).alias("failure")
    store_day_counts = (
        drop_null_rows(silver, "region", "store_id", "order_time")
        .groupBy(
            "region", day_bucket("order_time").alias("day"), "store_id", failure_type
        )
        .agg(F.count_if(is_flagged()).alias("flagged"))
    )
    incidents = (
        store_day_counts.groupBy(*group_keys, "store_id")
        .agg(F.sum("flagged").alias("flagged"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("trading_stores"),
            F.count_if(F.col("flagged") > 0).alias("failing_stores"),
            F.sum("flagged").alias("flagged_orders"),
        )
        .filter(F.col("failing_stores") >= min_stores)
        .filter(F.col("failing_stores") * share_denominator >= F.col("trading_stores"))
    )
    top_types = (
        store_day_counts.filter(F.col("flagged") > 0)
        .groupBy(*group_keys, "failure")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.min_by("failure", F.struct(-F.col("count"), "failure")).alias("top_type")
        )
    )
    return incidents.join(top_types, group_keys)


def sweep_temperature_limits(
    silver: DataFrame,
    low_limits: Sequence[int] = (-5, 0, 5, 10),
    high_limits: Sequence[int] = (25, 30, 35, 40),
) -> DataFrame:
    """Compute precision and recall against the system flag for each pair of temperature limits.

    Breaches of each limit are pre-aggregated per store, so all pairs are evaluated in one pass.
    """
    if max(low_limits) > min(high_limits):
        raise ValueError("no low limit may lie above a high one")
    temperature = F.col("temperature")
    breaches = {
        f"below_{index}": temperature < low for index, low in enumerate(low_limits)
    }
    breaches |= {
        f"above_{index}": temperature > high for index, high in enumerate(high_limits)
    }
    flagged = is_flagged()
    conditions = {"flagged": flagged, **breaches}
    conditions |= {f"{name}_hit": breach & flagged for name, breach in breaches.items()}
    store_counts = (
        drop_null_rows(silver, "anomaly_flag")
        .groupBy("store_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    pair_metrics = [
        F.expr(
            f"""named_struct(
                'low_limit', {low:d},
                'high_limit', {high:d},
                'alerts', coalesce(sum(below_{i} + above_{j}), 0),
                'flagged_alerts', coalesce(sum(below_{i}_hit + above_{j}_hit), 0),
                'alert_stores', count_if(store_id IS NOT NULL AND below_{i} + above_{j} > 0))"""
        )
        for (i, low), (j, high) in product(
            enumerate(low_limits), enumerate(high_limits)
        )
    ]
    totals = store_counts.agg(
        F.array(*pair_metrics).alias("pairs"), F.sum("flagged").alias("flagged")
    )
    return (
        totals.select(F.inline("pairs"), "flagged")
        .withColumn("alert_precision", F.try_divide("flagged_alerts", "alerts"))
        .withColumn("alert_recall", F.try_divide("flagged_alerts", "flagged"))
        .drop("flagged")
    )
