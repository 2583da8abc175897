"""Bronze, silver and gold pipeline jobs that run against an archive in a temporary warehouse."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schema
from storepulse.operators.change_feed import IS_ADDED
from storepulse.operators.relational import union_by_name
from storepulse.plans import (
    bronze,
    deliveries,
    gold,
    history,
    merge,
    recovery,
    refresh,
    rollback,
    silver,
    star_schema,
    tier_history,
)
from storepulse.plans.from_archive import (
    read_cleaned_orders,
    restore_export_to_landing,
    create_bronze_warehouse,
    create_silver_warehouse,
)
from storepulse.session import run_in_parallel
from storepulse.sources.archive import Archive
from storepulse.sources.buckets import BucketSpec, dedup_against_existing
from storepulse.sources.csv_export import read_orders
from storepulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BACKFILL_FIRST_DAY = date(2024, 3, 1)
BACKFILL_LAST_DAY = date(2024, 3, 31)
FAULTY_DELIVERY = 7


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all seven tables from the CSV export and return their row counts and sales totals."""
    warehouse = Warehouse.temporary(spark)
    refresh.refresh_from_csv(warehouse, restore_export_to_landing(warehouse, folder))
    return refresh.compute_table_totals(warehouse)


def inferred_schema_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all seven tables from the CSV export using its headers and schema inference."""
    warehouse = Warehouse.temporary(spark)
    landing_path = restore_export_to_landing(warehouse, folder, own_headers=True)
    refresh.refresh_from_csv(warehouse, landing_path, infer_schema=True)
    return refresh.profile_tables(warehouse)


def catalog_format_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the export as Parquet and the deliveries as ORC to two warehouses in parallel."""
    archive = Archive(spark, folder)
    targets = {
        "first": ("parquet", archive.orders()),
        "second": ("orc", archive.deliveries().select(*schema.ORDER_COLUMNS)),
    }

    def publish(table_format: str, orders: DataFrame) -> Warehouse:
        warehouse = Warehouse.temporary(spark, table_format=table_format)
        refresh.refresh(warehouse, orders)
        return warehouse

    warehouses = run_in_parallel(
        spark, (partial(publish, *target) for target in targets.values())
    )
    return union_by_name(
        refresh.compute_table_totals(warehouse, [name]).select(
            F.lit(target).alias("target"),
            "table_name",
            F.lit(warehouse.table(name).table_format()).alias("table_format"),
            "row_count",
            "sales_total",
        )
        for target, warehouse in zip(targets, warehouses)
        for name in refresh.ALL_TABLES
    )


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw CSV export into bronze and return the table."""
    warehouse = Warehouse.temporary(spark)
    bronze.load_bronze(
        warehouse, read_orders(spark, restore_export_to_landing(warehouse, folder))
    )
    return warehouse.read(schema.BRONZE)


def bronze_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return five rows and the total row count as a sanity check of the ingested data."""
    return bronze.preview_bronze(Archive(spark, folder).orders())


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver from the bronze table and return it."""
    return create_silver_warehouse(spark, folder).read(schema.SILVER)


def order_time_validation(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Publish silver and return unparseable order times. If `strict`, raise on them instead."""
    warehouse = create_bronze_warehouse(spark, folder)
    silver.publish_silver(warehouse, strict)
    return silver.find_invalid_order_times(warehouse.read(schema.BRONZE))


def monthly_sales_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish sales per region and month."""
    return _create_warehouse_with_basic_monthly_sales(spark, folder).read(
        schema.MONTHLY_SALES
    )


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish sales and units per region and month, evolving the table's original schema."""
    return gold.publish_gold(
        _create_warehouse_with_basic_monthly_sales(spark, folder), schema.MONTHLY_SALES
    )


def anomaly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Publish system anomalies, temperature anomalies and sales per store and day."""
    return gold.publish_gold(
        create_silver_warehouse(spark, folder), schema.ANOMALY_TREND
    )


def anomaly_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish sales and order counts by anomaly status."""
    return gold.publish_gold(
        create_silver_warehouse(spark, folder), schema.ANOMALY_IMPACT
    )


def store_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each store's all-time sales and tier."""
    return gold.publish_gold(
        create_silver_warehouse(spark, folder), schema.STORE_PERFORMANCE
    )


def stores_with_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stores that reported system anomalies, with their sales and anomaly count."""
    return gold.stores_with_anomalies(read_cleaned_orders(spark, folder))


def weighted_avg_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish average store sales, weighted by each store's system anomaly count."""
    return gold.publish_gold(
        create_silver_warehouse(spark, folder), schema.WEIGHTED_AVG_SALES
    )


def bronze_append_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Append the deliveries to bronze in overlapping batches and return totals per delivery."""
    warehouse = Warehouse.temporary(spark)
    archive = Archive(spark, folder)
    bronze.load_bronze(warehouse, archive.orders())
    for batch in _split_delivery_batches(archive.deliveries()):
        log.info("appended deliveries %s", bronze.append_deliveries(warehouse, batch))
    return bronze.compute_delivery_totals(warehouse.read(schema.BRONZE))


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the deliveries into silver in overlapping batches and return the table."""
    warehouse = _create_incremental_warehouse(spark, folder)
    for batch in _split_delivery_batches(Archive(spark, folder).deliveries()):
        deliveries.merge_deliveries(warehouse, batch)
    return warehouse.read(schema.SILVER)


def monthly_sales_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the monthly sales table as deliveries are merged, and return it."""
    return _merged(spark, folder, [schema.MONTHLY_SALES]).read(schema.MONTHLY_SALES)


def anomaly_trend_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Update only the anomaly trend rows affected by the merged deliveries and return the table."""
    return _merged(spark, folder, [schema.ANOMALY_TREND]).read(schema.ANOMALY_TREND)


def gold_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update all gold tables, compact the corrections and return table totals."""
    warehouse = _merged(spark, folder, gold.GOLD_TABLES)
    merge.compact_corrections(warehouse)
    return refresh.compute_table_totals(warehouse, [schema.SILVER, *gold.GOLD_TABLES])


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the deliveries and return silver's change feed; `is_added` is false for replaced rows."""
    changes = merge.open_silver_table(_merged(spark, folder)).changes_after(0)
    return changes.select(*schema.SILVER_COLUMNS, "device_id", "delivery_no", IS_ADDED)


def silver_net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net order inserts and updates across all deliveries, with the changed columns."""
    return history.get_orders_changed_since(_merged(spark, folder), 0).select(
        "order_id",
        "action",
        F.array_join("changed_columns", ",").alias("changed_columns"),
        F.col("before.sales_amount").alias("old_sales_amount"),
        F.col("after.sales_amount").alias("new_sales_amount"),
        "after.delivery_no",
    )


def silver_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all deliveries, then time travel to silver's state after the first half of them."""
    warehouse = _create_incremental_warehouse(spark, folder)
    first_batch, second_batch, _ = _split_delivery_batches(
        Archive(spark, folder).deliveries()
    )
    deliveries.merge_deliveries(warehouse, first_batch)
    first_batch_change = history.get_latest_change_number(warehouse)
    deliveries.merge_deliveries(warehouse, second_batch)
    return history.read_silver_as_of(warehouse, first_batch_change)


def unseen_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest record of each delivered order missing from the bucketed silver table."""
    silver_table = Warehouse.temporary(spark).table(schema.SILVER)
    key_columns = ["order_id"]
    silver_table.overwrite(
        read_cleaned_orders(spark, folder),
        buckets=BucketSpec.sized_for(spark, key_columns),
    )
    incoming_df = silver.parse_order_times(Archive(spark, folder).deliveries())
    return dedup_against_existing(incoming_df, silver_table.read(), key_columns)


def delivery_rollback(
    spark: SparkSession, folder: str, delivery_no: int = FAULTY_DELIVERY
) -> DataFrame:
    """Merge all deliveries, roll one back, and return the restored or deleted orders."""
    warehouse = _create_incremental_warehouse(spark, folder)
    archive = Archive(spark, folder)
    deliveries.merge_deliveries(warehouse, archive.deliveries())
    merge.sync_gold(warehouse)
    for _ in range(2):
        rollback.roll_back_delivery(
            warehouse, archive.orders(), archive.deliveries(), delivery_no
        )
    return rollback.build_rollback_report(warehouse, delivery_no)


def anomaly_trend_backfill(
    spark: SparkSession,
    folder: str,
    start_date: date = BACKFILL_FIRST_DAY,
    end_date: date = BACKFILL_LAST_DAY,
) -> DataFrame:
    """Backfill a date range of the anomaly trend from corrected orders and return the table."""
    warehouse = create_silver_warehouse(spark, folder)
    orders = warehouse.read(schema.SILVER)
    trend_table = warehouse.table(schema.ANOMALY_TREND)
    trend_table.overwrite(gold.anomaly_trend(orders), period_from="day")
    corrected_orders = deliveries.apply_deliveries(
        orders, Archive(spark, folder).deliveries()
    )
    deliveries.backfill_trend(warehouse, corrected_orders, start_date, end_date)
    return trend_table.read()


def gold_restatement_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the anomaly trend rows that merging the deliveries would change."""
    deliveries_df = Archive(spark, folder).deliveries()
    return deliveries.compute_trend_restatement(
        read_cleaned_orders(spark, folder), deliveries_df
    )


def delivery_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the added, corrected and resent order counts and the net sales change per delivery."""
    deliveries_df = Archive(spark, folder).deliveries()
    return deliveries.compute_delivery_effects(
        read_cleaned_orders(spark, folder), deliveries_df
    )


def store_tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Track each store's tier changes as deliveries arrive and return the history table."""
    warehouse = create_silver_warehouse(spark, folder)
    orders = warehouse.read(schema.SILVER)
    deliveries_df = Archive(spark, folder).deliveries()
    first_batch, _, _ = _split_delivery_batches(deliveries_df)
    for cumulative_df in (first_batch, deliveries_df, deliveries_df):
        tier_history.update_tier_history(warehouse, orders, cumulative_df)
    return warehouse.read(tier_history.TIER_HISTORY)


def star_schema_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order fact table and store dimension; return orders and sales per store version."""
    warehouse = create_silver_warehouse(spark, folder)
    star_schema.publish_star_schema(warehouse)
    table_names = star_schema.ORDER_FACTS, star_schema.STORE_DIMENSION
    return star_schema.compute_store_version_totals(*map(warehouse.read, table_names))


def unidentified_order_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover sales that are missing an order ID and return them with their recovery status."""
    warehouse = create_bronze_warehouse(spark, folder)
    recovery.recover_sales(warehouse)
    return warehouse.read(recovery.UNIDENTIFIED_SALES)


def _create_warehouse_with_basic_monthly_sales(
    spark: SparkSession, folder: str
) -> Warehouse:
    warehouse = create_silver_warehouse(spark, folder)
    monthly_sales_df = gold.build_monthly_sales_basic(warehouse.read(schema.SILVER))
    warehouse.table(schema.MONTHLY_SALES).overwrite(monthly_sales_df)
    return warehouse


def _create_incremental_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    merge.initialize_silver(warehouse, read_cleaned_orders(spark, folder))
    return warehouse


def _merged(
    spark: SparkSession, folder: str, gold_tables: Collection[str] = ()
) -> Warehouse:
    """Create a warehouse and merge the deliveries in two batches, syncing `gold_tables` after each."""
    warehouse = _create_incremental_warehouse(spark, folder)
    merge.sync_gold(warehouse, gold_tables)
    first_batch, second_batch, _ = _split_delivery_batches(
        Archive(spark, folder).deliveries()
    )
    for batch in (first_batch, second_batch):
        deliveries.merge_deliveries(warehouse, batch)
        merge.sync_gold(warehouse, gold_tables)
    return warehouse


def _split_delivery_batches(deliveries_df: DataFrame) -> list[DataFrame]:
    """Split deliveries into three batches: first half, second half and a replay of the last delivery."""
    delivery_numbers = deliveries.get_delivery_numbers(deliveries_df) or [0]
    delivery_no = F.col("delivery_no")
    midpoint = delivery_numbers[(len(delivery_numbers) - 1) // 2]
    predicates = (
        delivery_no <= midpoint,
        delivery_no > midpoint,
        delivery_no == delivery_numbers[-1],
    )
    return [deliveries_df.filter(predicate) for predicate in predicates]
