"""Read CSV exports using the known order schema or schema inference."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from storepulse.functions.columns import as_column
from storepulse.functions.numbers import INTEGER_PATTERN, FLOAT_PATTERN, parse_number
from storepulse.functions.times import parse_timestamp
from storepulse.schema import ORDER_COLUMNS, ORDER_SCHEMA
from storepulse.session import create_local_df
from storepulse.sources.csv_headers import (
    FILE_OPTIONS,
    keep_original_name,
    is_non_blank,
    read_by_headers,
    to_snake_case,
    with_aliases,
)
from storepulse.sources.inventory import extract_source_name, percent_decode

HEADER = ",".join(ORDER_COLUMNS)
# Read fields as strings and cast afterwards, so a malformed number nulls only that field.
TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in ORDER_COLUMNS])
# Inference picks the first of these types that fits every value, falling back to string.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp")


def scan_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    infer_schema: bool = True,
    aliases: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read any CSV export using each file's own header, with column names in snake case.

    No value is lost: a column stays a string unless all its values fit a narrower type. Inference
    costs an extra pass over the files, so prefer `read_orders` for the known schema. `aliases` maps
    alternative names to canonical ones, and every header must then contain the `required` columns.
    """
    if header:
        raw_df = read_by_headers(
            spark, path, with_aliases(to_snake_case, aliases), required
        )
    else:
        raw_df = spark.read.options(**FILE_OPTIONS).csv(path, header=False)
    type_rows = _infer_types(raw_df).collect() if infer_schema else []
    fields = [
        StructField(row.column_name, DataType.fromDDL(row.inferred_type))
        for row in type_rows
    ]
    return cast_columns(raw_df, StructType(fields))


def cast_columns(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the string columns listed in `schema` to their types. Invalid values become null."""

    def cast_column(name: str) -> Column:
        target_type = schema[name].dataType if name in schema.names else StringType()
        if target_type == TimestampType():
            return parse_timestamp(name)
        if isinstance(target_type, NumericType):
            return parse_number(name, target_type)
        return as_column(name).try_cast(target_type)

    return raw_df.select(*(cast_column(name).alias(name) for name in raw_df.columns))


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read one order row per data line, in a single pass.

    Fields map to columns by position. Short lines are padded, extra fields are dropped, and
    values that are invalid for their column's numeric type become null.
    """
    raw_df = spark.read.options(**FILE_OPTIONS).schema(TEXT_SCHEMA).csv(path)
    return _drop_repeated_headers(raw_df).select(*typed_order_columns())


def stream_orders(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming files, parsed as in `read_orders`, adding each row's `file_name`."""
    reader = spark.readStream.options(**FILE_OPTIONS).schema(TEXT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_name = extract_source_name(percent_decode(F.col("_metadata.file_path"))).alias(
        "file_name"
    )
    return _drop_repeated_headers(reader.csv(path)).select(
        *typed_order_columns(), file_name
    )


def typed_order_columns() -> list[Column]:
    """Return expressions that cast the order columns from strings to their schema types."""
    return [
        (
            F.col(field.name)
            if isinstance(field.dataType, StringType)
            else parse_number(field.name, field.dataType).alias(field.name)
        )
        for field in ORDER_SCHEMA
    ]


def is_data_line(line: Column) -> Column:
    """Check that a line is neither blank nor the header, quoted or unquoted."""
    return is_non_blank(line) & (F.replace(line, F.lit('"')) != HEADER)


def cast_order_columns(orders_df: DataFrame) -> DataFrame:
    """Cast the order columns to their schema types, overriding inference, and put them first.

    Values invalid for their column's numeric type become null. A timestamp `order_time` is kept.
    """
    if missing := [name for name in ORDER_COLUMNS if name not in orders_df.columns]:
        raise ValueError(f"the orders have no column {missing}")

    def cast_column(field: StructField) -> Column:
        value = F.col(field.name)
        source_type = orders_df.schema[field.name].dataType
        if source_type == field.dataType or (field.name, source_type) == (
            "order_time",
            TimestampType(),
        ):
            return value
        if isinstance(field.dataType, StringType):
            return value.cast("string")
        if isinstance(source_type, StringType):
            return parse_number(value, field.dataType)
        number = value.try_cast(field.dataType)
        is_integral = isinstance(field.dataType, IntegralType)
        return F.when(number == value, number) if is_integral else number

    extra_cols = [
        as_column(name) for name in orders_df.columns if name not in ORDER_COLUMNS
    ]
    return orders_df.select(
        *(cast_column(field).alias(field.name) for field in ORDER_SCHEMA), *extra_cols
    )


def infer_columns(spark: SparkSession, path: str) -> DataFrame:
    """Return `position`, `column_name`, `inferred_type` and `filled_count` for each header column.

    Every value in every file is checked, in one pass that shuffles a single row per task.
    """
    return _infer_types(read_by_headers(spark, path, keep_original_name))


def _infer_types(raw_df: DataFrame) -> DataFrame:
    spark, names = raw_df.sparkSession, raw_df.columns
    values = F.array(*map(as_column, names)).cast("array<string>")
    values_df = raw_df.select(F.posexplode(values).alias("index", "text"))
    text = F.col("text")
    long_value = F.col("whole")
    type_checks = {
        "int": long_value.between(-(2**31), 2**31 - 1),
        "bigint": long_value.isNotNull(),
        "double": long_value.isNotNull() | text.rlike(FLOAT_PATTERN),
        "date": text.rlike(r"^\d{4}-\d\d-\d\d\z") & text.try_cast("date").isNotNull(),
        "timestamp": text.contains("-") & parse_timestamp(text).isNotNull(),
    }
    type_counts_df = (
        values_df.filter(text.isNotNull())
        .withColumn("whole", F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long")))
        .groupBy("index")
        .agg(
            F.count("*").alias("filled_count"),
            *(F.count_if(type_checks[name]).alias(name) for name in INFERRED_TYPES),
        )
    )
    header_df = create_local_df(
        spark, enumerate(names), "index int, column_name string"
    )
    candidate_types = [
        F.when(F.col(name) == F.col("filled_count"), name) for name in INFERRED_TYPES
    ]
    return header_df.join(type_counts_df, "index", "left").select(
        (F.col("index") + 1).alias("position"),
        "column_name",
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        F.coalesce("filled_count", F.lit(0)).alias("filled_count"),
    )


def _drop_repeated_headers(raw_df: DataFrame) -> DataFrame:
    """Drop header lines left inside a file by concatenating exports."""
    header_checks = (as_column(name).eqNullSafe(name) for name in raw_df.columns)
    return raw_df.filter(~reduce(operator.and_, header_checks))
