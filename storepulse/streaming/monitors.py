"""Feed health monitors for order lateness and stores that have stopped reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions.anomalies import combined_anomaly_flag, out_of_range_flag
from storepulse.functions.times import HOUR, MINUTE, micros_between, micros_to_seconds
from storepulse.operators.relational import union_by_name
from storepulse.plans.silver import parse_order_times
from storepulse.session import materialize_temporarily
from storepulse.sources.messages import order_messages
from storepulse.sources.upserts import upsert
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.alerts import MAX_EARLY_HOURS, MAX_LATE_HOURS
from storepulse.streaming.runner import start

HUB_LATENESS = "gold.hub_lateness"
STORE_STATUS = "gold.store_status"

ON_TIME_THRESHOLD = 5 * MINUTE
SILENCE_THRESHOLD = 24 * HOUR


def monitor_lateness(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count order messages by lateness bucket, per hub partition and hour.

    The state grows by one row per partition and hour regardless of volume, so it needs no
    watermark and the counts stay exact in any arrival order.
    """
    warehouse.require_session_catalog("monitors")
    lag = F.col("lag")
    very_late_threshold = MAX_LATE_HOURS * HOUR
    counts = (
        parse_order_times(order_messages(messages))
        .withColumn("lag", micros_between("order_time", "enqueued_time"))
        .groupBy(
            "hub_partition", F.date_trunc("hour", "enqueued_time").alias("hour_start")
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_if(lag.isNull()).alias("untimed"),
            F.count_if(lag < 0).alias("early"),
            F.count_if(lag.between(0, ON_TIME_THRESHOLD)).alias("on_time"),
            F.count_if((lag > ON_TIME_THRESHOLD) & (lag <= very_late_threshold)).alias(
                "late"
            ),
            F.count_if(lag > very_late_threshold).alias("very_late"),
            micros_to_seconds(F.max(lag)).alias("max_lag_seconds"),
        )
    )
    table = warehouse.table(HUB_LATENESS)

    def write_batch(batch: DataFrame, _: str) -> None:
        with materialize_temporarily(warehouse.spark, batch) as updates:
            upsert(table, ["hub_partition", "hour_start"], updates, "hour_start")

    return start(
        counts, table, write_batch, interval, output_mode="update", state_partitions=4
    )


def get_latest_per_store(reports: DataFrame) -> DataFrame:
    """Return the latest report and last-seen time for each store. This is idempotent."""
    report = F.struct(
        "order_time", "message_id", "order_id", "temperature", "anomaly_detected"
    )
    return (
        reports.groupBy("store_id")
        .agg(F.max(report).alias("latest"), F.max("last_heard").alias("last_heard"))
        .select("store_id", "latest.*", "last_heard")
    )


def monitor_stores(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per store with its latest reading, and flag stores that stopped reporting.

    Inactive stores do not appear in a batch, so every batch overwrites the whole table (one row
    per store).
    """
    warehouse.require_session_catalog("monitors")
    is_plausible = (
        micros_between("enqueued_time", "order_time") <= MAX_EARLY_HOURS * HOUR
    )
    anomaly_detected = combined_anomaly_flag(
        "anomaly_flag", out_of_range_flag("temperature")
    )
    reports = (
        parse_order_times(order_messages(messages))
        .filter(F.col("store_id").isNotNull() & is_plausible)
        .withColumns(
            {"anomaly_detected": anomaly_detected, "last_heard": F.col("enqueued_time")}
        )
    )
    table = warehouse.table(STORE_STATUS)

    def write_batch(batch: DataFrame, _: str) -> None:
        with materialize_temporarily(
            warehouse.spark, get_latest_per_store(batch)
        ) as updates:
            combined = (
                union_by_name([updates, table.read()]) if table.exists() else updates
            )
            max_enqueued_time = combined.agg(F.max("last_heard")).scalar()
            is_silent = (
                micros_between("last_heard", max_enqueued_time) > SILENCE_THRESHOLD
            )
            table.overwrite(
                get_latest_per_store(combined).withColumn("is_silent", is_silent)
            )

    return start(reports, table, write_batch, interval)
