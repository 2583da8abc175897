"""Jobs that scan, list and cluster files, using an archive restored to a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schema
from storepulse.operators.ordered import values_at_positions
from storepulse.plans import gold
from storepulse.plans.from_archive import (
    read_cleaned_orders,
    restore_export_to_landing,
    create_bronze_warehouse,
)
from storepulse.session import create_local_df
from storepulse.sources.archive import Archive, restore_files
from storepulse.sources.csv_export import infer_columns, scan_csv
from storepulse.sources.inventory import list_files, extract_source_name
from storepulse.sources.maintenance import cluster, with_file_numbers
from storepulse.sources.skipping import count_scanned_rows
from storepulse.sources.warehouse import Warehouse


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV export, taking column names from each file's header and inferring types."""
    return scan_csv(
        spark,
        restore_export_to_landing(Warehouse.temporary(spark), folder, own_headers=True),
    )


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column of the CSV export with the narrowest type that fits all its values."""
    landing = restore_export_to_landing(
        Warehouse.temporary(spark), folder, own_headers=True
    )
    return infer_columns(spark, landing)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bronze table from the catalog by its qualified name."""
    return create_bronze_warehouse(spark, folder).read(schema.BRONZE)


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the name and size of each CSV export file, as reported by the file system."""
    landing = (Warehouse.temporary(spark).root / "landing").path
    restore_files(Archive(spark, folder).csv_lines(), landing)
    files_df = list_files(spark, landing).select(
        extract_source_name("path").alias("file_name"), "length"
    )
    return files_df.filter(~F.col("file_name").rlike("^[_.]"))


def cluster_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the store performance table by sales and return its rows with file numbers."""
    return _build_clustered_gold(spark, folder, schema.STORE_PERFORMANCE, min_files=4)


def zorder_by_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Z-order the daily anomaly table by store and day and return its rows with file numbers."""
    return _build_clustered_gold(spark, folder, schema.ANOMALY_TREND, min_files=16)


def zorder_skipping(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows scanned when filtering on one store or day, before and after Z-ordering.

    The filters select the median store and the median day of the daily anomaly table.
    """
    table = Warehouse.temporary(spark).table(schema.ANOMALY_TREND)
    table.overwrite(gold.anomaly_trend(read_cleaned_orders(spark, folder)))
    columns = gold.GOLD_TABLES[schema.ANOMALY_TREND].cluster_by

    def is_median(column: str) -> Column:
        median_df = values_at_positions(
            table.read(), [], column, {"median": lambda n: n / 2}
        )
        return F.col(column) == F.lit(median_df.first().median)

    filters = {column: is_median(column) for column in columns}
    match_counts = [
        table.read().filter(predicate).count() for predicate in filters.values()
    ]
    before = [
        count_scanned_rows(table.read().filter(predicate))
        for predicate in filters.values()
    ]
    cluster(table, columns, min_files=16)
    after = [
        count_scanned_rows(table.read().filter(predicate))
        for predicate in filters.values()
    ]
    ddl = "filter_column string, matching_rows long, scanned_before long, scanned_after long"
    return create_local_df(spark, zip(filters, match_counts, before, after), ddl)


def _build_clustered_gold(
    spark: SparkSession, folder: str, name: str, min_files: int
) -> DataFrame:
    table = Warehouse.temporary(spark).table(name)
    definition = gold.GOLD_TABLES[name]
    table.overwrite(definition.build(read_cleaned_orders(spark, folder)))
    cluster(table, definition.cluster_by, min_files=min_files)
    return with_file_numbers(table)
