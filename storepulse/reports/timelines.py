"""Per-store time series reports: temperature excursions, failures and inactivity gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.anomalies import is_flagged, is_temp_anomaly
from storepulse.functions.times import (
    HOUR,
    day_bucket,
    micros_between,
    micros_to_seconds,
)
from storepulse.operators.ordered import find_runs, running_max
from storepulse.operators.relational import drop_null_rows

_STORE_KEYS = ["store_id"]
_TIMELINE_COLUMNS = ["order_id", "store_id", "order_time"]


def find_temperature_excursions(silver: DataFrame) -> DataFrame:
    """Return one row per run of out-of-range readings. Only an in-range reading ends a run."""
    non_nan_temperature = F.when(~F.isnan("temperature"), F.col("temperature"))
    runs = find_runs(
        drop_null_rows(silver, *_TIMELINE_COLUMNS, "temperature"),
        _STORE_KEYS,
        time="order_time",
        row_id="order_id",
        hit=is_temp_anomaly(),
        measures={
            "min_temp": (F.min, non_nan_temperature),
            "max_temp": (F.max, non_nan_temperature),
            "sales": (F.sum, F.col("sales_amount")),
        },
    )
    return runs.withColumnsRenamed({"first_id": "first_order_id", "length": "readings"})


def compute_failure_intervals(silver: DataFrame) -> DataFrame:
    """Count each store's failures (runs of flagged orders) and compute its MTTR and MTBF."""
    failures = find_runs(
        drop_null_rows(silver, *_TIMELINE_COLUMNS, "anomaly_flag"),
        _STORE_KEYS,
        time="order_time",
        row_id="order_id",
        hit=is_flagged(),
    )
    # The gaps between consecutive starts add up to the time from the first start to the last.
    start_span_micros = micros_between(F.min("start_time"), F.max("start_time"))
    return failures.groupBy(*_STORE_KEYS).agg(
        F.count("*").alias("failures"),
        F.avg(micros_between("start_time", "recovered_at") / HOUR).alias(
            "mean_hours_to_recover"
        ),
        F.try_divide(start_span_micros / HOUR, F.count("*") - 1).alias(
            "mean_hours_between"
        ),
        F.bool_or(F.isnull("recovered_at")).alias("is_failing"),
    )


def find_orders_after_anomaly(
    silver: DataFrame, lookback_hours: float = 2
) -> DataFrame:
    """As-of join unflagged orders to their store's latest flagged order within `lookback_hours`."""
    events = drop_null_rows(silver, *_TIMELINE_COLUMNS).select(
        *_TIMELINE_COLUMNS,
        "sales_amount",
        (~is_flagged()).alias("is_unflagged"),
        F.when(is_flagged(), F.struct("order_time", "order_id", "anomaly_type")).alias(
            "anomaly"
        ),
    )
    # Flagged orders sort first on ties, so unflagged orders with the same timestamp match them.
    with_latest_anomaly = running_max(
        events, _STORE_KEYS, ["order_time", "is_unflagged", "order_id"], "anomaly"
    )
    elapsed_micros = micros_between(F.col("anomaly.order_time"), "order_time")
    return with_latest_anomaly.filter(
        F.col("is_unflagged") & (elapsed_micros <= lookback_hours * HOUR)
    ).select(
        "order_id",
        "store_id",
        "sales_amount",
        F.col("anomaly.order_id").alias("anomaly_order_id"),
        "anomaly.anomaly_type",
        micros_to_seconds(elapsed_micros).alias("seconds_after"),
    )


def find_inactivity_gaps(silver: DataFrame, threshold_hours: int = 72) -> DataFrame:
    """Find gaps over `threshold_hours` between a store's orders, marking those after an anomaly.

    Such a gap always crosses a day boundary, so only each day's first and last order are compared.
    """
    if threshold_hours < 24:
        raise ValueError("a silence must last at least 24 hours")
    order_time = F.col("order_time")
    daily_bounds = (
        drop_null_rows(silver, "store_id", "order_time")
        .groupBy("store_id", day_bucket(order_time))
        .agg(
            F.min(order_time).alias("opened"),
            F.max(order_time).alias("gap_start"),
            F.max(F.when(is_flagged(), order_time)).alias("last_flagged"),
        )
    )
    next_order_time = F.lead("opened").over(
        Window.partitionBy(*_STORE_KEYS).orderBy("opened")
    )
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        daily_bounds.withColumn("gap_end", next_order_time)
        .filter(gap_micros > threshold_hours * HOUR)
        .select(
            "store_id",
            "gap_start",
            "gap_end",
            (gap_micros / HOUR).alias("gap_hours"),
            F.col("last_flagged").eqNullSafe(F.col("gap_start")).alias("after_anomaly"),
        )
    )


def resample_hourly_temperatures(
    silver: DataFrame, max_gap_hours: int = 12
) -> DataFrame:
    """Resample each store's temperatures to hourly means, linearly interpolating short gaps.

    Readings outside -50 to 100 degrees are ignored. Gaps are filled between measured hours that
    start at most `max_gap_hours` apart, and interpolated rows have 0 `readings`. The window runs
    over hourly aggregates rather than individual orders.
    """
    hourly_means = (
        drop_null_rows(silver, "store_id", "order_time")
        .filter(F.col("temperature").between(-50, 100))
        .groupBy("store_id", F.date_trunc("hour", "order_time").alias("hour"))
        .agg(F.count("*").alias("readings"), F.avg("temperature").alias("mean"))
    )
    store_window = Window.partitionBy("store_id").orderBy("hour")
    hours_to_next = (
        micros_between("hour", F.lead("hour").over(store_window)) / HOUR
    ).cast("int")
    intervals = hourly_means.withColumns(
        {"apart": hours_to_next, "next_mean": F.lead("mean").over(store_window)}
    )
    last_step = F.when(F.col("apart") <= max_gap_hours, F.col("apart") - 1).otherwise(0)
    step = F.col("step")
    is_measured = F.col("step") == 0
    interpolated = F.col("mean") + (F.col("next_mean") - F.col("mean")) * step / F.col(
        "apart"
    )
    return intervals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), last_step))
    ).select(
        "store_id",
        (F.col("hour") + F.make_dt_interval(hours=step)).alias("hour_start"),
        F.when(is_measured, F.col("readings")).otherwise(0).alias("readings"),
        F.when(is_measured, F.col("mean")).otherwise(interpolated).alias("temperature"),
    )
