"""Shared setup helpers for jobs that read from an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans.silver import clean, publish_silver
from storepulse.schema import BRONZE
from storepulse.session import create_sized_session
from storepulse.sources.archive import Archive, restore_export
from storepulse.sources.warehouse import Warehouse


def read_cleaned_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the archived export, returning silver rows without writing them.

    The result uses a session from `create_sized_session`, which bounds the task size for both
    cleaning and downstream transformations.
    """
    orders = Archive(spark, folder).orders()
    sized_session = create_sized_session(spark, orders.count())
    return clean(
        orders if sized_session is spark else Archive(sized_session, folder).orders()
    )


def create_bronze_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a temporary warehouse whose bronze table reads the archived export in place."""
    warehouse = Warehouse.temporary(spark)
    warehouse.table(BRONZE).attach(Archive(spark, folder).path("retail_orders"))
    return warehouse


def create_silver_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a temporary warehouse with the archived export in bronze and cleaned orders in silver."""
    warehouse = create_bronze_warehouse(spark, folder)
    publish_silver(warehouse)
    return warehouse


def restore_export_to_landing(
    warehouse: Warehouse, folder: str, own_headers: bool = False
) -> str:
    """Restore the archived CSV export to the warehouse's landing directory and return its path."""
    landing_path = (warehouse.root / "landing").path
    restore_export(
        Archive(warehouse.spark, folder).csv_lines(),
        landing_path,
        own_headers=own_headers,
    )
    return landing_path
