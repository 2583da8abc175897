"""Jobs that run the data quality checks on an archive."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storepulse import schema
from storepulse.plans.from_archive import read_cleaned_orders, create_silver_warehouse
from storepulse.plans.gold import publish_gold
from storepulse.plans.silver import clean
from storepulse.quality import duplicates, profile, quarantine, reconciliation
from storepulse.session import materialize
from storepulse.sources.archive import Archive
from storepulse.sources.messages import order_messages
from storepulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Date range over which the hub's messages were captured.
HUB_FIRST_DAY = date(2024, 2, 26)
HUB_LAST_DAY = date(2024, 3, 31)


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid lines of the CSV export and return the quarantined lines with their reasons."""
    warehouse = Warehouse.temporary(spark)
    quarantine.load_with_quarantine(warehouse, Archive(spark, folder).csv_lines())
    return warehouse.read(quarantine.QUARANTINE)


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null, blank and distinct counts and value ranges for every export column."""
    return profile.profile_columns(Archive(spark, folder).orders())


def label_spelling_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return store and region spelling variants that remain after cleaning and split a logical key."""
    return profile.find_spelling_variants(read_cleaned_orders(spark, folder))


def duplicate_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicated orders and the columns in which their rows differ."""
    return duplicates.find_duplicate_conflicts(Archive(spark, folder).orders())


def dedup_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each store's sales and tier depend on which duplicates are kept."""
    return duplicates.compute_tier_sensitivity(Archive(spark, folder).orders())


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile bronze with silver by region and month, and log any mismatch with gold."""
    warehouse = create_silver_warehouse(spark, folder)
    monthly_sales = publish_gold(warehouse, schema.MONTHLY_SALES)
    layers = warehouse.read(schema.BRONZE), warehouse.read(schema.SILVER)
    reconciled = materialize(reconciliation.reconcile_layers(*layers))
    if mismatch_count := reconciliation.find_gold_mismatches(
        reconciled, monthly_sales
    ).count():
        log.warning("silver and gold disagree in %d region-months", mismatch_count)
    return reconciled


def hub_export_reconciliation(
    spark: SparkSession,
    folder: str,
    first_day: date = HUB_FIRST_DAY,
    last_day: date = HUB_LAST_DAY,
) -> DataFrame:
    """Return the orders that differ between the message hub and the file export."""
    hub = clean(
        order_messages(Archive(spark, folder).messages()).select(*schema.ORDER_COLUMNS)
    )
    return reconciliation.reconcile_sources(
        read_cleaned_orders(spark, folder), hub, first_day, last_day
    )
