"""Bronze layer: raw orders, stored as received."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.operators.relational import limit_preview, row_count
from storepulse.schema import BRONZE, DELIVERY_SCHEMA
from storepulse.sources.csv_export import cast_columns
from storepulse.sources.csv_headers import read_by_headers, with_aliases
from storepulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_bronze(
    warehouse: Warehouse,
    orders: DataFrame,
    properties: Mapping[str, str] | None = None,
    replace_schema: bool = False,
) -> int:
    """Overwrite the bronze table and return the number of rows written, including duplicates.

    The count is observed during the write, which avoids rescanning the source or the table.
    """
    bronze_table = warehouse.table(BRONZE)
    observation = Observation()
    observed_df = orders.observe(observation, F.count("*").alias("rows"))
    bronze_table.overwrite(
        observed_df, replace_schema=replace_schema, properties=properties
    )
    rows_written = observation.get.get("rows", 0)
    log.info("loaded %d rows into %s", rows_written, bronze_table.name)
    return rows_written


def load_bronze_by_headers(
    warehouse: Warehouse,
    source_path: str,
    cast_schema: StructType = DELIVERY_SCHEMA,
    aliases: Mapping[str, str] | None = None,
) -> int:
    """Load bronze from CSV files with differing headers, using the union of their columns.

    Column names are lowercased and renamed according to `aliases`. Columns in `cast_schema` are
    cast to its types; all others remain strings.
    """
    raw_df = read_by_headers(
        warehouse.spark, source_path, with_aliases(F.lower, aliases)
    )
    if not raw_df.columns:
        raise ValueError(f"{source_path} holds no file with a header")
    return load_bronze(
        warehouse, cast_columns(raw_df, cast_schema), replace_schema=True
    )


def append_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> list[int]:
    """Append the deliveries that are not yet in bronze and return their delivery numbers.

    Existing rows are never rewritten, new columns are merged into the schema, and each delivery
    is committed atomically. If a run is interrupted, retry with the same deliveries.
    """
    load_id = F.format_string("delivery-%010d", "delivery_no")
    appended_ids = warehouse.table(BRONZE).append_loads(
        deliveries, load_id, merge_schema=True
    )
    return [int(appended_id.removeprefix("delivery-")) for appended_id in appended_ids]


def compute_delivery_totals(bronze: DataFrame) -> DataFrame:
    """Return the row count, count of rows with a device ID, and total sales per delivery.

    The initial load has a null `delivery_no`.
    """
    return bronze.groupBy("delivery_no").agg(
        F.count("*").alias("row_count"),
        F.count("device_id").alias("device_rows"),
        F.sum("sales_amount").alias("sales_total"),
    )


def preview_bronze(bronze: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return a deterministic preview of bronze, with the table's row count in `total_rows`."""
    return limit_preview(bronze, num_rows).withColumn(
        "total_rows", row_count(bronze).scalar()
    )
