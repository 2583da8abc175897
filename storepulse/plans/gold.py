"""Gold layer: five KPI tables, each built from silver in one pass with partial aggregation."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse import schema
from storepulse.functions.anomalies import anomaly_detected
from storepulse.functions.labels import assign_tier
from storepulse.functions.times import day_bucket, month_bucket
from storepulse.operators.relational import grouped_sums, weighted_mean
from storepulse.sources.warehouse import Warehouse

# Maps each measure in the anomaly trend table to the silver column it sums.
TREND_SUM_COLUMNS = {
    "system_anomalies": "anomaly_flag",
    "temp_anomalies": "is_temp_anomaly",
    "sales": "sales_amount",
}


def monthly_sales(silver: DataFrame) -> DataFrame:
    """Aggregate sales and units sold by region and month."""
    return grouped_sums(
        silver,
        ["region", month_bucket("order_time").alias("month")],
        {"total_sales": "sales_amount", "units_sold": "quantity"},
    )


def build_monthly_sales_basic(silver: DataFrame) -> DataFrame:
    """Build the monthly sales table with its original schema, which has no `units_sold`."""
    return monthly_sales(silver).drop("units_sold")


def anomaly_trend(silver: DataFrame) -> DataFrame:
    """Aggregate system anomalies, temperature anomalies and sales by store and day.

    An order can count toward both anomaly types.
    """
    return grouped_sums(
        silver, ["store_id", day_bucket("order_time").alias("day")], TREND_SUM_COLUMNS
    )


def anomaly_impact(silver: DataFrame) -> DataFrame:
    """Aggregate sales and order counts by anomaly status: detected, not detected or unknown.

    `order_id` is unique in silver, so a plain count gives the exact distinct count without
    shuffling individual orders.
    """
    return silver.groupBy(anomaly_detected().alias("anomaly_detected")).agg(
        F.sum("sales_amount").alias("total_sales"), F.count("order_id").alias("orders")
    )


def store_performance(silver: DataFrame) -> DataFrame:
    """Return each store's all-time sales and tier."""
    store_totals = grouped_sums(silver, ["store_id"], {"total_sales": "sales_amount"})
    return store_totals.withColumn("tier", assign_tier("total_sales"))


def stores_with_anomalies(silver: DataFrame) -> DataFrame:
    """Return all-time sales and anomaly counts for stores with at least one system anomaly."""
    store_totals = grouped_sums(
        silver,
        ["store_id"],
        {"total_sales": "sales_amount", "anomaly_count": "anomaly_flag"},
    )
    return store_totals.filter(F.col("anomaly_count") > 0)


def weighted_avg_sales(silver: DataFrame) -> DataFrame:
    """Return a single row with average store sales, weighted by system anomaly count."""
    weighted_avg = weighted_mean("total_sales", "anomaly_count")
    return stores_with_anomalies(silver).agg(weighted_avg.alias("weighted_avg_sales"))


def daily_subtotals(silver: DataFrame) -> DataFrame:
    """Pre-aggregate silver by day, region, store and anomaly status.

    Every gold table can be rolled up from the result. It keeps silver's column names so that the
    gold table definitions can be reused.
    """
    day = F.date_trunc("day", "order_time").alias("order_time")
    group_keys = day, "region", "store_id", anomaly_detected().alias("anomaly_detected")
    sum_columns = "sales_amount", "quantity", "anomaly_flag", "is_temp_anomaly"
    sum_exprs = (F.sum(name).alias(name) for name in sum_columns)
    return silver.groupBy(*group_keys).agg(
        *sum_exprs, F.count("order_id").alias("orders")
    )


def roll_up_subtotals(name: str, subtotals: DataFrame) -> DataFrame:
    """Build a gold table from the output of `daily_subtotals` instead of silver."""
    if name == schema.ANOMALY_IMPACT:
        sum_columns = {"total_sales": "sales_amount", "orders": "orders"}
        return grouped_sums(subtotals, ["anomaly_detected"], sum_columns)
    return GOLD_TABLES[name].build(subtotals)


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition: its name, build function, sales column and clustering columns."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    sales_column: str
    cluster_by: tuple[str, ...] = ()


GOLD_TABLES = {
    table.name: table
    for table in (
        GoldTable(schema.MONTHLY_SALES, monthly_sales, "total_sales", ("month",)),
        GoldTable(schema.ANOMALY_TREND, anomaly_trend, "sales", ("store_id", "day")),
        GoldTable(
            schema.ANOMALY_IMPACT, anomaly_impact, "total_sales", ("anomaly_detected",)
        ),
        GoldTable(
            schema.STORE_PERFORMANCE, store_performance, "total_sales", ("total_sales",)
        ),
        GoldTable(schema.WEIGHTED_AVG_SALES, weighted_avg_sales, "weighted_avg_sales"),
    )
}


def publish_gold(
    warehouse: Warehouse,
    name: str,
    properties: Mapping[str, str] | None = None,
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Rebuild a gold table from silver with schema evolution and return the stored table.

    Pass the output of `daily_subtotals` as `subtotals` to roll up from it instead, so that several
    tables can share one scan of silver.
    """
    table = warehouse.table(name)
    read_table = warehouse.read_sized if subtotals is None else warehouse.read
    gold_df = GOLD_TABLES[name].build(read_table(schema.SILVER))
    if subtotals is not None:
        # Each sum increases decimal precision, so cast back to the types of a direct aggregation.
        typed_columns = [
            F.col(field.name).cast(field.dataType) for field in gold_df.schema
        ]
        gold_df = roll_up_subtotals(name, subtotals).select(typed_columns)
    table.overwrite(gold_df, merge_schema=True, properties=properties)
    return table.read()
