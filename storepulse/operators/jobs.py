"""Jobs that run a single pipeline step on an archive's full export, to inspect it in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import anomalies, labels, times
from storepulse.operators import relational
from storepulse.plans.silver import dedup_keep_earliest, parse_order_times
from storepulse.sources.archive import Archive


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select order columns, upper-case the region in place and append a unit price."""
    orders_df = Archive(spark, folder).orders()
    return orders_df.select(
        "order_id", "region", "sales_amount", "quantity"
    ).withColumns(
        {
            "region": labels.upper_case("region"),
            "unit_price": F.try_divide("sales_amount", "quantity"),
        }
    )


def out_of_range_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each temperature reading with its out-of-range flag."""
    flag = anomalies.out_of_range_flag("temperature").alias("is_temp_anomaly")
    return Archive(spark, folder).orders().select("order_id", "temperature", flag)


def combined_anomaly_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's system, temperature and combined anomaly flags."""
    orders_df = Archive(spark, folder).orders()
    flagged_df = orders_df.withColumn(
        "is_temp_anomaly", anomalies.out_of_range_flag("temperature")
    )
    detected = anomalies.anomaly_detected().alias("anomaly_detected")
    return flagged_df.select("order_id", "anomaly_flag", "is_temp_anomaly", detected)


def threshold_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each store a sales tier from its raw records, including duplicates."""
    orders_df = Archive(spark, folder).orders()
    totals_df = relational.grouped_sums(
        orders_df, ["store_id"], {"raw_sales": "sales_amount"}
    )
    return totals_df.withColumn("tier", labels.assign_tier("raw_sales"))


def filter_having(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stores whose raw records sum to at least one system anomaly."""
    orders_df = Archive(spark, folder).orders()
    totals_df = relational.grouped_sums(
        orders_df, ["store_id"], {"anomaly_count": "anomaly_flag"}
    )
    return totals_df.filter("anomaly_count > 0")


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate orders as the silver layer does, without normalising their labels."""
    return dedup_keep_earliest(parse_order_times(Archive(spark, folder).orders()))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records in the export."""
    return relational.row_count(Archive(spark, folder).orders())


def grouped_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum raw sales, units and system anomalies by raw region value and store."""
    sums = {
        "sales": "sales_amount",
        "units": "quantity",
        "system_anomalies": "anomaly_flag",
    }
    return relational.grouped_sums(
        Archive(spark, folder).orders(), ["region", "store_id"], sums
    )


def grouped_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw sales and the exact distinct order count for each system anomaly flag value."""
    return relational.grouped_count_distinct(
        Archive(spark, folder).orders(),
        ["anomaly_flag"],
        counts={"orders": "order_id"},
        sums={"sales": "sales_amount"},
    )


def weighted_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean order value, weighted by quantity."""
    mean = relational.weighted_mean("sales_amount", "quantity").alias("weighted_mean")
    return Archive(spark, folder).orders().agg(mean)


def limit_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's first five records, ordered by all columns."""
    return relational.limit_preview(Archive(spark, folder).orders())


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's raw and parsed order time."""
    parsed = times.parse_timestamp("order_time").alias("parsed_time")
    return Archive(spark, folder).orders().select("order_id", "order_time", parsed)


def upper_case(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw region value with its normalised label and record count."""
    region_counts_df = (
        Archive(spark, folder)
        .orders()
        .groupBy("region")
        .agg(F.count("*").alias("records"))
    )
    return region_counts_df.select(
        "region", labels.upper_case("region").alias("label"), "records"
    )


def fill_null_label(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per anomaly type after filling nulls, and report how many were filled."""
    filled = labels.fill_null_label("anomaly_type").alias("label")
    return (
        Archive(spark, folder)
        .orders()
        .groupBy(filled)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.isnull("anomaly_type")).alias("filled"),
        )
    )


def month_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per month to reveal timestamps from misconfigured clocks."""
    orders_df = parse_order_times(Archive(spark, folder).orders())
    month = times.month_bucket("order_time").alias("month")
    return orders_df.groupBy(month).agg(F.count("*").alias("records"))


def day_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per calendar day to reveal gaps in the export."""
    orders_df = parse_order_times(Archive(spark, folder).orders())
    day = times.day_bucket("order_time").alias("day")
    return orders_df.groupBy(day).agg(F.count("*").alias("records"))
