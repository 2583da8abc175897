"""Jobs that run the streaming queries on a replayed archive in a temporary warehouse.

The archive is replayed in chunks. Each query processes one chunk, stops, and restarts for the next.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse import schema
from storepulse.operators.relational import null_safe_join
from storepulse.plans.from_archive import read_cleaned_orders
from storepulse.plans.gold import GOLD_TABLES
from storepulse.plans.refresh import compute_table_totals
from storepulse.session import materialize
from storepulse.sources.archive import Archive, replay_export, replay_messages
from storepulse.sources.messages import stream_messages
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming import alerts, ingest, layers, monitors

# Baselines are computed from the days before the first hub message.
BASELINE_CUTOFF = date(2024, 2, 26)


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest hub messages into bronze exactly once and return the table."""
    warehouse = _replay_messages(
        _create_warehouse(spark), folder, ingest.ingest_messages
    )
    return warehouse.read(ingest.HUB_MESSAGES)


def stream_csv_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each incoming CSV file exactly once and return the totals per file."""
    warehouse = _create_warehouse(spark)
    landing_folder = warehouse.root / "landing"
    for _ in replay_export(Archive(spark, folder).csv_lines(), landing_folder):
        ingest.ingest_csv_folder(warehouse, landing_folder.path).awaitTermination()
    return ingest.compute_file_totals(warehouse.read(ingest.CSV_ORDERS))


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Route hub messages and return the dead letters, which contain no usable order."""
    warehouse = _replay_messages(
        _create_warehouse(spark), folder, ingest.route_messages
    )
    return warehouse.read(ingest.DEAD_LETTERS)


def stream_silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the silver table from hub messages and return it."""
    warehouse = _replay_messages(
        _create_warehouse(spark), folder, layers.maintain_silver
    )
    return warehouse.read(schema.SILVER).select(*schema.SILVER_COLUMNS)


def stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update sales and units per region and month from hub messages."""
    return _build_streamed_gold(spark, folder, schema.MONTHLY_SALES)


def stream_anomaly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the daily anomaly table from hub messages, correcting past days."""
    return _build_streamed_gold(spark, folder, schema.ANOMALY_TREND)


def stream_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Update all seven tables from hub messages and return their row counts and sales totals."""
    return compute_table_totals(
        _replay_messages(_create_warehouse(spark), folder, layers.maintain_all_layers)
    )


def export_hub_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill from the export, cut over to the hub, and compare each store before and after."""
    warehouse = Warehouse.temporary(spark)
    layers.load_history(warehouse, Archive(spark, folder).orders())
    column_renames = {"total_sales": "export_sales", "tier": "export_tier"}
    export_snapshot = materialize(
        warehouse.read(schema.STORE_PERFORMANCE).withColumnsRenamed(column_renames)
    )
    _replay_messages(
        warehouse, folder, partial(layers.maintain_silver, gold_tables=GOLD_TABLES)
    )
    order_counts = (
        warehouse.read(schema.SILVER)
        .groupBy("store_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(layers.FROM_HUB_COLUMN).alias("hub_orders"),
        )
    )
    store_comparison = null_safe_join(
        warehouse.read(schema.STORE_PERFORMANCE), export_snapshot, ["store_id"], "left"
    )
    return null_safe_join(store_comparison, order_counts, ["store_id"], "inner")


def stream_temperature_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every sliding two-hour window in which a store had an out-of-range temperature."""
    warehouse = _replay_messages(
        _create_warehouse(spark), folder, alerts.alert_on_temperatures
    )
    return warehouse.read(alerts.TEMPERATURE_ALERTS)


def stream_anomaly_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each store's stream of flagged orders and return the incidents."""
    warehouse = _replay_messages(
        _create_warehouse(spark), folder, alerts.track_incidents
    )
    return warehouse.read(alerts.INCIDENTS)


def stream_baseline_deviation(
    spark: SparkSession, folder: str, cutoff: date = BASELINE_CUTOFF
) -> DataFrame:
    """Return messages whose temperature is an outlier against the store's historical baseline."""
    warehouse = _create_warehouse(spark)
    baselines = alerts.compute_temperature_baselines(
        read_cleaned_orders(spark, folder), cutoff
    )
    warehouse.table(alerts.TEMPERATURE_BASELINES).overwrite(baselines)
    return _replay_messages(warehouse, folder, alerts.flag_deviations).read(
        alerts.TEMPERATURE_DEVIATIONS
    )


def stream_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lateness metrics per hub partition and hour."""
    warehouse = _replay_messages(
        _create_warehouse(spark), folder, monitors.monitor_lateness
    )
    return warehouse.read(monitors.HUB_LATENESS)


def stream_store_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's latest reading, anomaly state and whether it has stopped reporting."""
    warehouse = _replay_messages(
        _create_warehouse(spark), folder, monitors.monitor_stores
    )
    return warehouse.read(monitors.STORE_STATUS).select(
        "store_id",
        "order_id",
        "order_time",
        "temperature",
        "anomaly_detected",
        "last_heard",
        "is_silent",
    )


def _create_warehouse(spark: SparkSession) -> Warehouse:
    """Create a temporary warehouse with daily partitions.

    Micro-batches are frequent and hold mostly recent data, so each should rewrite days, not months.
    """
    return Warehouse.temporary(spark, grain="day")


def _build_streamed_gold(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    start_query = partial(layers.maintain_silver, gold_tables=[table_name])
    return _replay_messages(_create_warehouse(spark), folder, start_query).read(
        table_name
    )


def _replay_messages(
    warehouse: Warehouse,
    folder: str,
    start_query: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    """Replay all archived messages through a streaming query and return the updated warehouse."""
    spark = warehouse.spark
    landing_folder = warehouse.root / "inbox"
    for _ in replay_messages(Archive(spark, folder).messages(), landing_folder):
        start_query(
            warehouse, stream_messages(spark, landing_folder.path)
        ).awaitTermination()
    return warehouse
