"""Job entry points that run each report on an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans import gold
from storepulse.plans.deliveries import get_latest_delivered_orders
from storepulse.plans.from_archive import read_cleaned_orders
from storepulse.reports import anomalies, estimates, sales, timelines
from storepulse.session import materialize
from storepulse.sources.archive import Archive
from storepulse.sources.warehouse import Warehouse


def daily_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily sales and units per region, with trailing 7-day sales."""
    return sales.compute_daily_sales(read_cleaned_orders(spark, folder))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales and anomaly counts from store-month level to the grand total."""
    return sales.compute_sales_rollup(read_cleaned_orders(spark, folder))


def monthly_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each region's month-over-month growth, year-to-date sales and monthly share."""
    return sales.compute_monthly_growth(
        gold.monthly_sales(read_cleaned_orders(spark, folder))
    )


def top_stores_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five stores by sales for each region and month."""
    return sales.get_top_stores(read_cleaned_orders(spark, folder))


def store_sales_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stores by sales and compute their cumulative share."""
    return sales.compute_sales_concentration(
        gold.store_performance(read_cleaned_orders(spark, folder))
    )


def tier_anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three store tiers by anomaly rate and anomaly-weighted sales."""
    return sales.summarise_tiers(read_cleaned_orders(spark, folder))


def order_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose amount is an outlier for their store."""
    amounts = read_cleaned_orders(spark, folder).select(
        "order_id", "store_id", "sales_amount"
    )
    # The report reads its input twice, so materialize it to avoid recomputing the cleaning step.
    return sales.find_amount_outliers(materialize(amounts))


def sales_by_temperature_band(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, flagged orders and sales by region and five-degree temperature band."""
    return sales.aggregate_by_temperature_band(read_cleaned_orders(spark, folder))


def anomaly_type_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the affected orders, stores and sales for each anomaly type."""
    return anomalies.compute_anomaly_type_impact(read_cleaned_orders(spark, folder))


def anomaly_flag_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between the system flag and the temperature rule for each store."""
    return anomalies.compute_flag_agreement(read_cleaned_orders(spark, folder))


def device_fault_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each device's anomaly rate in the deliveries with its store's other devices."""
    return anomalies.compute_device_fault_rates(
        get_latest_delivered_orders(Archive(spark, folder).deliveries())
    )


def rolling_anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's rolling 7-day anomaly rate and flag spikes against the prior 28 days."""
    return anomalies.compute_rolling_anomaly_rate(read_cleaned_orders(spark, folder))


def anomaly_sales_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each store's lost sales on anomalous days from normal days of the same weekday."""
    return anomalies.estimate_sales_loss(
        gold.anomaly_trend(read_cleaned_orders(spark, folder))
    )


def regional_incident_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which many stores in the same region had failures."""
    return anomalies.find_regional_incidents(read_cleaned_orders(spark, folder))


def temperature_limit_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate sixteen pairs of temperature limits against the system flag."""
    return anomalies.sweep_temperature_limits(read_cleaned_orders(spark, folder))


def temperature_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive out-of-range readings per store, with the sales during each run."""
    return timelines.find_temperature_excursions(read_cleaned_orders(spark, folder))


def failure_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's failure count, mean time to recovery and mean time between failures."""
    return timelines.compute_failure_intervals(read_cleaned_orders(spark, folder))


def orders_after_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Find unflagged orders placed within two hours after a flagged order in the same store."""
    return timelines.find_orders_after_anomaly(read_cleaned_orders(spark, folder))


def store_silence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of more than three days in which a store sent no orders."""
    return timelines.find_inactivity_gaps(read_cleaned_orders(spark, folder))


def hourly_temperature_series(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each store's temperatures hourly, interpolating gaps of up to 12 hours."""
    return timelines.resample_hourly_temperatures(read_cleaned_orders(spark, folder))


def approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches of the raw export, and estimate distinct orders and stores from them."""
    sketch_table = Warehouse.temporary(spark).table(estimates.DAILY_SKETCHES)
    sketch_table.overwrite(
        estimates.build_daily_sketches(Archive(spark, folder).orders())
    )
    return estimates.estimate_distinct_counts(sketch_table.read())


def approx_order_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of order value and temperature per region and month."""
    return estimates.estimate_quantiles(read_cleaned_orders(spark, folder))


def approx_heavy_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the ten stores with the most rows in the raw feed."""
    return estimates.find_heavy_hitter_stores(Archive(spark, folder).orders())


def stratified_order_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic, weighted sample of orders, stratified by region and anomaly state."""
    return estimates.draw_stratified_sample(read_cleaned_orders(spark, folder))
