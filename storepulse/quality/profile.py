"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from storepulse.functions.columns import as_column
from storepulse.functions.labels import upper_case
from storepulse.functions.numbers import finite_or_null
from storepulse.operators.relational import get_sortable_columns, union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null, blank, NaN and exact distinct counts and value ranges.

    Each column is grouped by value in its own union branch, which reads only that column. Together
    the branches scan the table once, and frequent values are pre-aggregated before the shuffle.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    aggregates = [
        count_rows_where(F.lit(True)).alias("row_count"),
        count_rows_where(F.isnull("value")).alias("null_count"),
        F.count("value").alias("distinct_count"),
        count_rows_where(F.trim("text") == "").alias("blank_count"),
        count_rows_where(F.isnan("number")).alias("nan_count"),
        F.min(finite_or_null("number")).alias("min_value"),
        F.max(finite_or_null("number")).alias("max_value"),
        F.max(F.length("text")).alias("max_length"),
    ]

    def profile_column(name: str) -> DataFrame:
        data_type = df.schema[name].dataType
        numeric_value = (
            F.col("value") if isinstance(data_type, NumericType) else F.lit(None)
        )
        string_value = (
            F.col("value") if isinstance(data_type, StringType) else F.lit(None)
        )
        return (
            df.groupBy(as_column(name).alias("value"))
            .count()
            .withColumns(
                {
                    "number": numeric_value.cast("double"),
                    "text": string_value.cast("string"),
                }
            )
            .agg(F.lit(name).alias("column_name"), *aggregates)
        )

    return union_by_name(map(profile_column, get_sortable_columns(df)))


def find_spelling_variants(
    silver: DataFrame, columns: Sequence[str] = ("store_id", "region")
) -> DataFrame:
    """Return labels that differ only in case or surrounding spaces, and so split a logical key.

    `is_dominant` marks the spelling with the most orders.
    """
    totals = (
        silver.unpivot("sales_amount", list(columns), "column_name", "label")
        .filter(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("orders"), F.sum("sales_amount").alias("total_sales"))
        .withColumn("canonical", upper_case(F.trim("label")))
    )
    variant_window = Window.partitionBy("column_name", "canonical")
    rank = F.row_number().over(variant_window.orderBy(F.desc("orders"), "label"))
    return (
        totals.withColumns(
            {"is_dominant": rank == 1, "spellings": F.count("*").over(variant_window)}
        )
        .filter(F.col("spellings") > 1)
        .select(
            "column_name", "label", "canonical", "orders", "total_sales", "is_dominant"
        )
    )
