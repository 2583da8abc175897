"""Streaming alerts for temperature anomalies and device failures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse.functions.anomalies import (
    is_flagged,
    is_temp_anomaly,
    out_of_range_flag,
)
from storepulse.functions.times import HOUR, is_before, micros_between
from storepulse.operators.relational import union_by_name
from storepulse.plans.silver import parse_order_times
from storepulse.session import materialize_temporarily
from storepulse.sources.messages import order_messages
from storepulse.sources.upserts import upsert
from storepulse.sources.warehouse import Table, Warehouse
from storepulse.streaming.runner import append_batch, start, start_append_stream

TEMPERATURE_ALERTS = "gold.temperature_alerts"
TEMPERATURE_BASELINES = "gold.temperature_baselines"
TEMPERATURE_DEVIATIONS = "gold.temperature_deviations"
READINGS = "silver.temperature_readings"
FLAGGED_ORDERS = "silver.flagged_orders"
INCIDENTS = "gold.incidents"

# Order times further than this from the enqueued time are too stale or unreliable to alert on.
MAX_LATE_HOURS = 24
MAX_EARLY_HOURS = 1
ALERT_WINDOW = 2 * HOUR
INCIDENT_GAP = 6 * HOUR

_WINDOW_KEY = ["store_id", "window_start"]


def filter_timely_orders(messages: DataFrame) -> DataFrame:
    """Return orders with a store ID and an order time within tolerance of the enqueued time."""
    lag = micros_between("order_time", "enqueued_time")
    is_timely = lag.between(-MAX_EARLY_HOURS * HOUR, MAX_LATE_HOURS * HOUR)
    return parse_order_times(order_messages(messages)).filter(
        F.col("store_id").isNotNull() & is_timely
    )


def alert_on_temperatures(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert an alert for each store and sliding two-hour window with an out-of-range reading.

    A watermark would drop readings when a backlog is processed out of order. Instead, each
    micro-batch's readings are deduplicated and stored, and the affected windows are recomputed.
    """
    warehouse.require_session_catalog("alerts")
    readings_table = warehouse.table(READINGS)
    alerts_table = warehouse.table(TEMPERATURE_ALERTS)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        append_batch(readings_table, batch_df.distinct(), load_id)
        with materialize_temporarily(
            warehouse.spark,
            _compute_alerts(readings_table.read(), readings_table.read([load_id])),
        ) as alerts:
            upsert(alerts_table, _WINDOW_KEY, alerts, "window_start")

    readings = filter_timely_orders(messages).filter(F.col("temperature").isNotNull())
    columns = "order_id", "store_id", "order_time", "temperature"
    return start(readings.select(*columns), alerts_table, write_batch, interval)


def _compute_alerts(readings: DataFrame, new_readings: DataFrame) -> DataFrame:
    """Compute alerts for the windows affected by `new_readings`."""
    min_micros, max_micros = new_readings.agg(
        *(F.unix_micros(agg_fn("order_time")) for agg_fn in (F.min, F.max))
    ).first()
    lower_bound = F.timestamp_micros(F.lit((min_micros or 0) - ALERT_WINDOW))
    upper_bound = F.timestamp_micros(F.lit((max_micros or 0) + ALERT_WINDOW))
    candidate_readings = readings.filter(
        F.col("order_time").between(lower_bound, upper_bound)
    ).distinct()
    affected_windows = (
        _assign_sliding_windows(new_readings).select(*_WINDOW_KEY).distinct()
    )
    window_stats = (
        _assign_sliding_windows(candidate_readings)
        .groupBy(*_WINDOW_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.sum(out_of_range_flag("temperature")).alias("out_of_range"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
        )
    )
    return window_stats.filter(F.col("out_of_range") > 0).join(
        affected_windows, _WINDOW_KEY, "left_semi"
    )


def _assign_sliding_windows(readings: DataFrame) -> DataFrame:
    window = F.window("order_time", f"{ALERT_WINDOW // HOUR} hours", "30 minutes")
    return readings.withColumn("window", window).withColumn(
        "window_start", F.col("window.start")
    )


def compute_temperature_baselines(
    silver: DataFrame, cutoff: date, min_readings: int = 30
) -> DataFrame:
    """Compute the mean and standard deviation of each store's normal readings before `cutoff`.

    Stores with fewer than `min_readings` readings or with zero variance are excluded.
    """
    is_normal = (F.col("anomaly_flag") == 0) & ~is_temp_anomaly()
    return (
        silver.filter(is_normal & is_before("order_time", cutoff))
        .filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.avg("temperature").alias("baseline_mean"),
            F.stddev_samp("temperature").alias("baseline_stddev"),
            F.count("temperature").alias("readings"),
            (F.min("temperature") < F.max("temperature")).alias("varies"),
        )
        .filter((F.col("readings") >= min_readings) & F.col("varies"))
        .drop("varies")
    )


def flag_deviations(
    warehouse: Warehouse,
    messages: DataFrame,
    max_z: float = 4,
    interval: str | None = None,
) -> StreamingQuery:
    """Append readings more than `max_z` standard deviations from their store's baseline."""
    z_score = (F.col("temperature") - F.col("baseline_mean")) / F.col("baseline_stddev")
    deviations = (
        order_messages(messages)
        .join(warehouse.read(TEMPERATURE_BASELINES), "store_id")
        .filter(F.abs(z_score) > max_z)
        .select(
            "message_id",
            "order_id",
            "store_id",
            "temperature",
            "baseline_mean",
            z_score.alias("z_score"),
            (out_of_range_flag("temperature") == 0).alias("inside_limits"),
        )
    )
    return start_append_stream(
        deviations, warehouse.table(TEMPERATURE_DEVIATIONS), interval
    )


def sessionize_incidents(flagged_orders: DataFrame) -> DataFrame:
    """Sessionize each store's flagged orders into incidents, split by gaps over `INCIDENT_GAP`.

    Orders are grouped into time slots of that length, so no slot can contain such a gap. The
    window function then runs over a few slots per store and day instead of every order, and the
    orders can be aggregated without moving all of a store's rows to one partition.
    """
    slotted_orders = flagged_orders.withColumn(
        "slot", F.floor(F.unix_micros("order_time") / INCIDENT_GAP)
    )
    slot_bounds = slotted_orders.groupBy("store_id", "slot").agg(
        F.min("order_time").alias("earliest"), F.max("order_time").alias("latest")
    )
    store_window = Window.partitionBy("store_id").orderBy("slot")
    gap = micros_between(F.lag("latest").over(store_window), "earliest")
    new_session_start = F.when(gap.isNull() | (gap > INCIDENT_GAP), F.col("earliest"))
    session_starts = slot_bounds.withColumn("opening", new_session_start).select(
        "store_id", "slot", F.max("opening").over(store_window).alias("start_time")
    )
    return (
        slotted_orders.join(session_starts, ["store_id", "slot"])
        .groupBy("store_id", "start_time")
        .agg(
            F.max("order_time").alias("end_time"),
            F.count_distinct("order_id").alias("orders"),
            F.max("temperature").alias("max_temp"),
        )
    )


def track_incidents(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update each store's incidents, including those still open.

    Spark's session windows emit only closed sessions and cannot count distinct orders. Instead,
    flagged orders are stored, and each micro-batch recomputes the incidents that it can affect.
    """
    warehouse.require_session_catalog("incidents")
    flagged_table = warehouse.table(FLAGGED_ORDERS)
    incidents_table = warehouse.table(INCIDENTS)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        append_batch(flagged_table, batch_df, load_id)
        if incidents_table.exists():
            _rebuild_incidents(
                incidents_table, flagged_table.read(), flagged_table.read([load_id])
            )
        else:
            incidents_table.overwrite(
                sessionize_incidents(flagged_table.read()), period_from="start_time"
            )

    orders = filter_timely_orders(messages).filter(is_flagged())
    return start(
        orders.select("store_id", "order_id", "order_time", "temperature"),
        incidents_table,
        write_batch,
        interval,
    )


def _rebuild_incidents(
    table: Table, flagged_orders: DataFrame, new_orders: DataFrame
) -> None:
    """Rebuild each affected store's incidents from the earliest one that a new order can extend.

    A rebuilt incident starts either at a replaced incident's start time or at a new order. Only
    those period partitions are rewritten, no matter how long ago a store's incident began.
    """
    warehouse = table.warehouse
    max_gap = F.make_dt_interval(hours=F.lit(INCIDENT_GAP // HOUR))
    min_end_time = new_orders.agg(F.min("order_time") - max_gap).scalar()
    is_affected = F.col("end_time") >= F.col("earliest") - max_gap
    cutoffs_query = (
        new_orders.groupBy("store_id")
        .agg(F.min("order_time").alias("earliest"))
        .join(
            table.read().filter(F.col("end_time") >= min_end_time), "store_id", "left"
        )
        .groupBy("store_id")
        .agg(
            F.min(F.least("earliest", F.when(is_affected, F.col("start_time")))).alias(
                "since"
            )
        )
    )
    with materialize_temporarily(warehouse.spark, cutoffs_query) as store_cutoffs:
        min_cutoff = F.min("since")
        lower_bounds = store_cutoffs.agg(
            F.unix_micros(min_cutoff), warehouse.period_of(min_cutoff)
        )
        cutoff_micros, first_period = lower_bounds.first()
        if cutoff_micros is None:
            return
        candidate_incidents = table.read(
            [period for period in table.partitions() if period >= first_period]
        )
        stale_incidents = candidate_incidents.join(store_cutoffs, "store_id").filter(
            "start_time >= since"
        )
        start_times = stale_incidents.select("start_time").union(
            new_orders.select("order_time")
        )
        affected_periods = warehouse.periods_in(start_times, "start_time")
        recent_orders = flagged_orders.filter(
            F.col("order_time") >= F.timestamp_micros(F.lit(cutoff_micros))
        )
        rebuilt_incidents = sessionize_incidents(
            recent_orders.join(store_cutoffs, "store_id").filter("order_time >= since")
        )
        unchanged_incidents = table.read(affected_periods).join(
            store_cutoffs, "store_id", "left"
        )
        unchanged_incidents = unchanged_incidents.filter(
            "since IS NULL OR start_time < since"
        ).drop("since")
        table.replace_periods(
            union_by_name([unchanged_incidents, rebuilt_incidents]), affected_periods
        )
