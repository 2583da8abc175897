"""Exactly-once streaming ingestion into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.schema import ORDER_COLUMNS
from storepulse.sources.csv_export import stream_orders
from storepulse.sources.messages import parse_messages
from storepulse.sources.warehouse import Table, Warehouse
from storepulse.streaming.runner import start_append_stream

HUB_MESSAGES = "bronze.hub_messages"
ROUTED_MESSAGES = "bronze.routed_messages"
HUB_ORDERS = "bronze.hub_orders"
DEAD_LETTERS = "bronze.dead_letters"
CSV_ORDERS = "bronze.csv_orders"

_ROUTES = {
    HUB_ORDERS: ("message_id", "enqueued_time", *ORDER_COLUMNS),
    DEAD_LETTERS: ("message_id", "hub_partition", "body", "reason"),
}


def to_bronze_rows(messages: DataFrame) -> DataFrame:
    """Parse each message into one bronze row with the order columns found in its body."""
    return parse_messages(messages).select(
        "message_id", "enqueued_time", *ORDER_COLUMNS, "is_malformed"
    )


def ingest_messages(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append all messages, including malformed ones, to a bronze table for downstream cleaning."""
    return start_append_stream(
        to_bronze_rows(messages), warehouse.table(HUB_MESSAGES), interval
    )


def ingest_csv_folder(
    warehouse: Warehouse,
    folder: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append the orders from each new CSV file in `folder`, with the source file name."""
    orders = stream_orders(warehouse.spark, folder, files_per_batch)
    return start_append_stream(orders, warehouse.table(CSV_ORDERS), interval)


def compute_file_totals(csv_orders: DataFrame) -> DataFrame:
    """Compute the row count, distinct order count and total sales per source file."""
    return csv_orders.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("sales_amount").alias("sales_total"),
    )


def route_messages(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Route order messages to bronze and all other messages to a dead-letter table.

    Both tables are views over separate partitions of one file sink. Each micro-batch is parsed
    and written once, and is committed to both atomically.
    """
    routed_table = warehouse.table(ROUTED_MESSAGES)
    rejection_reason = (
        F.when(F.isnull("body") | (F.trim("body") == ""), "empty_body")
        .when(F.col("is_malformed"), "not_json_object")
        .when(F.isnull("order_id"), "no_order_id")
    )
    is_rejected = F.col("reason").isNotNull()
    routed_messages = (
        parse_messages(messages)
        .withColumn("reason", rejection_reason)
        .withColumn("body", F.when(is_rejected, F.col("body")))
        .withColumn("route", F.when(is_rejected, DEAD_LETTERS).otherwise(HUB_ORDERS))
        .drop("is_malformed")
    )

    def build_view_definition(name: str) -> tuple[Table, str]:
        columns = ", ".join(_ROUTES[name])
        return (
            warehouse.table(name),
            f"SELECT {columns} FROM {routed_table.sql} WHERE route = '{name}'",
        )

    return start_append_stream(
        routed_messages,
        routed_table,
        interval,
        ["route"],
        [*map(build_view_definition, _ROUTES)],
    )
