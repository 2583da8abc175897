"""The silver layer: one cleaned row per order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storepulse.functions.anomalies import out_of_range_flag
from storepulse.functions.labels import fill_null_label, upper_case
from storepulse.functions.times import parse_timestamp
from storepulse.operators.relational import asc_nulls_last, dedup_by_key
from storepulse.schema import BRONZE, SILVER
from storepulse.sources.csv_export import cast_order_columns
from storepulse.sources.warehouse import Warehouse


class InvalidOrderTimesError(ValueError):
    """Raised in strict mode when an order time cannot be parsed."""


def clean(bronze: DataFrame) -> DataFrame:
    """Return one row per `order_id`, with parsed times, normalised labels and `is_temp_anomaly`.

    Deduplication is the only step that drops rows or shuffles. Extra columns pass through
    unchanged.
    """
    return normalise_orders(dedup_keep_earliest(parse_order_times(bronze)))


def parse_order_times(orders: DataFrame) -> DataFrame:
    """Convert a string or typed `order_time` to a timestamp; unparsable values become null."""
    if isinstance(orders.schema["order_time"].dataType, StringType):
        return orders.withColumn("order_time", parse_timestamp("order_time"))
    return orders.withColumn("order_time", F.col("order_time").cast("timestamp"))


def dedup_keep_earliest(
    orders: DataFrame, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Keep the earliest row per key, breaking ties on the raw values of the other columns."""
    return dedup_by_key(orders, keys, prefer=asc_nulls_last("order_time"))


def normalise_orders(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "region": upper_case("region"),
            "anomaly_type": fill_null_label("anomaly_type"),
            "is_temp_anomaly": out_of_range_flag("temperature"),
        }
    )


def find_invalid_order_times(bronze: DataFrame) -> DataFrame:
    """Return each unparsable `order_time` value with its row count and lowest `order_id`."""
    raw_time = F.col("order_time").cast("string")
    return (
        bronze.filter(raw_time.isNotNull() & parse_timestamp(raw_time).isNull())
        .groupBy(raw_time.alias("order_time"))
        .agg(
            F.count("*").alias("row_count"), F.min("order_id").alias("lowest_order_id")
        )
    )


def publish_silver(
    warehouse: Warehouse,
    strict: bool = False,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite silver with the cleaned bronze table and return the stored result.

    If `strict`, any invalid order time raises before the write, even in a duplicate that would
    be dropped.
    """
    bronze = warehouse.read_sized(BRONZE)
    if strict and (
        examples := find_invalid_order_times(bronze).select("order_time").take(3)
    ):
        raise InvalidOrderTimesError(
            f"invalid order times, such as {[row[0] for row in examples]}"
        )
    silver = warehouse.table(SILVER)
    silver.overwrite(
        clean(cast_order_columns(bronze)), merge_schema=True, properties=properties
    )
    return silver.read()
