"""Read and parse order messages from the event hub."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from storepulse.functions.columns import with_pushdown_barrier
from storepulse.schema import ORDER_COLUMNS, ORDER_SCHEMA

MESSAGE_SCHEMA = (
    "message_id bigint, hub_partition int, enqueued_time timestamp, body string"
)

# Randomized so that a producer cannot spoof the end marker in a message body.
_END_MARKER_FIELD = f"end_{uuid.uuid4().hex[:16]}"
_BODY_TYPE = ArrayType(
    StructType([*ORDER_SCHEMA, StructField(_END_MARKER_FIELD, BooleanType())])
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def stream_messages(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from the Parquet files that event hub capture writes to `folder`."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def from_kafka_records(records_df: DataFrame, partitions: int) -> DataFrame:
    """Convert Kafka source records to messages. `partitions` is the topic's partition count."""
    return records_df.select(
        (F.col("offset") * partitions + F.col("partition")).alias("message_id"),
        F.col("partition").alias("hub_partition"),
        F.col("timestamp").alias("enqueued_time"),
        F.col("value").cast("string").alias("body"),
    )


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add the nine order columns and `is_malformed`, parsing each body once.

    A body is malformed unless it is exactly one complete JSON object; its order columns are then
    null. In a well-formed body, values of the wrong type become null and other fields are kept.
    """
    # Spark's parser ignores content after the first value and reports field and document errors
    # alike. Wrap the body in an array: it is well-formed only if the end marker is parsed second.
    wrapped = F.concat(F.lit("["), "body", F.lit(f',{{"{_END_MARKER_FIELD}":true}}]'))
    parsed = F.from_json(wrapped, _BODY_TYPE, _STRICT_JSON_OPTIONS)
    elements = F.col("_elements")
    is_well_formed = (F.size(elements) == 2) & F.get(elements, 1)[_END_MARKER_FIELD]
    order = F.when(is_well_formed, F.get(elements, 0))
    return (
        messages_df.select("*", with_pushdown_barrier(parsed, "_elements"))
        .select(*messages_df.columns, with_pushdown_barrier(order, "_order"))
        .select(
            *messages_df.columns,
            *(f"_order.{name}" for name in ORDER_COLUMNS),
            F.isnull("_order").alias("is_malformed"),
        )
    )


def order_messages(messages_df: DataFrame) -> DataFrame:
    """Parse messages and keep those with an integer `order_id`."""
    parsed_df = parse_messages(messages_df)
    return parsed_df.filter(F.col("order_id").isNotNull()).drop("body", "is_malformed")
