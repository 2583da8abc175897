"""Per-store temperature baselines and sensor drift detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.numbers import clamp, is_finite
from storepulse.functions.times import day_bucket
from storepulse.operators.ordered import values_at_positions
from storepulse.operators.relational import (
    join_aggregate,
    union_by_name,
    drop_null_rows,
)
from storepulse.session import materialize


def compute_sigma_clipped_baselines(
    silver: DataFrame, num_stddevs: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute each store's temperature mean and standard deviation with iterative sigma clipping.

    The retained readings always lie between two bounds, so only one row per store is carried
    between iterations. Each iteration aggregates a histogram of the readings for the stores that
    have not yet converged.
    """
    readings_df = drop_null_rows(silver, "store_id").filter(is_finite("temperature"))
    histogram_df = materialize(readings_df.groupBy("store_id", "temperature").count())
    max_deviation = num_stddevs * F.col("stddev_temp") + 1e-6
    low = F.col("mean_temp") - max_deviation
    high = F.col("mean_temp") + max_deviation
    has_outliers = (F.col("lowest") < low) | (F.col("highest") > high)
    inliers_df = histogram_df.withColumn("readings", F.lit(None).cast("long"))
    converged_dfs = []
    for iteration in range(max_iterations + 1):
        stats_df = materialize(
            _compute_moments(inliers_df).withColumn("rounds", F.lit(iteration))
        )
        if iteration == max_iterations or stats_df.filter(has_outliers).isEmpty():
            break
        converged_dfs.append(stats_df.filter(~has_outliers))
        bounds = F.greatest(low, "lowest").alias("low"), F.least(high, "highest").alias(
            "high"
        )
        unconverged_df = stats_df.filter(has_outliers).select(
            "store_id", "readings", *bounds
        )
        inliers_df = histogram_df.join(unconverged_df, "store_id").filter(
            "temperature BETWEEN low AND high"
        )
    columns = "store_id", "readings", "kept", "rounds", "mean_temp", "stddev_temp"
    return union_by_name([*converged_dfs, stats_df]).select(*columns)


def _compute_moments(histogram_df: DataFrame) -> DataFrame:
    """Compute per-store statistics, using two-pass variance to stay accurate with extreme values."""
    value = F.col("temperature")
    weight = F.col("count")
    stats_df = histogram_df.groupBy("store_id").agg(
        F.coalesce(F.max("readings"), F.sum(weight)).alias("readings"),
        F.sum(weight).alias("kept"),
        (F.sum(weight * value) / F.sum(weight)).alias("mean_temp"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    deviation = value - F.col("mean_temp")
    stddev = F.sqrt(F.sum(weight * deviation * deviation) / F.col("kept"))
    return (
        join_aggregate(
            histogram_df.select("store_id", value, weight), stats_df, ["store_id"]
        )
        .groupBy(*stats_df.columns)
        .agg(
            F.when(F.col("lowest") < F.col("highest"), stddev)
            .otherwise(0.0)
            .alias("stddev_temp")
        )
    )


def detect_sensor_drift(
    silver: DataFrame,
    baseline_days: int = 28,
    slack: float = 2,
    max_step: float = 5,
    threshold: float = 20,
) -> DataFrame:
    """Find the first day a two-sided CUSUM detects drift in each store's daily median temperature.

    A cumulative sum that resets at zero equals the plain running sum minus its running minimum,
    so the recurrence can be computed with two window functions over the store's days.
    """
    readings_df = (
        drop_null_rows(silver, "store_id", "order_time")
        .filter((F.col("anomaly_flag") == 0) & is_finite("temperature"))
        .withColumn("day", day_bucket("order_time"))
    )
    median_positions = {
        "lower": lambda n: F.ceil(n / 2),
        "upper": lambda n: F.floor(n / 2) + 1,
    }
    daily_df = values_at_positions(
        readings_df, ["store_id", "day"], "temperature", median_positions
    )
    store_window = Window.partitionBy("store_id")
    running_window = store_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_baseline_day = F.col("day_no") <= baseline_days
    deviation = clamp(F.col("median") - F.col("baseline"), -max_step, max_step)
    increments = {"up": deviation - slack, "down": -deviation - slack}

    def exceeds_threshold(name: str) -> Column:
        # The 0.001 tolerance stops rounding errors from raising an alarm exactly at the threshold.
        return (
            F.col(name) - F.least(F.min(name).over(running_window), F.lit(0.0))
            > threshold + 0.001
        )

    cusum_df = (
        daily_df.withColumn("median", (F.col("lower") + F.col("upper")) / 2)
        .withColumn("day_no", F.count("*").over(running_window))
        .withColumn(
            "baseline",
            F.median(F.when(is_baseline_day, F.col("median"))).over(store_window),
        )
        .filter(~is_baseline_day)
        .withColumns(
            {
                name: F.sum(increment).over(running_window)
                for name, increment in increments.items()
            }
        )
        .withColumn(
            "direction",
            F.when(exceeds_threshold("up"), "up").when(
                exceeds_threshold("down"), "down"
            ),
        )
    )
    alarm_day = F.when(F.col("direction").isNotNull(), F.col("day"))
    return cusum_df.groupBy("store_id").agg(
        F.max("day_no").alias("days"),
        F.max("baseline").alias("baseline"),
        F.min(alarm_day).alias("alarm_day"),
        F.min_by("direction", alarm_day).alias("direction"),
    )
