"""Anomaly detection rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.columns import ColumnOrName, as_column

# Inclusive bounds of the normal store temperature range.
MIN_NORMAL_TEMPERATURE = 0
MAX_NORMAL_TEMPERATURE = 35
# Readings outside this range indicate a faulty sensor.
PLAUSIBLE_TEMPERATURE_RANGE = (-50, 100)


def out_of_range_flag(
    reading: ColumnOrName,
    low: float = MIN_NORMAL_TEMPERATURE,
    high: float = MAX_NORMAL_TEMPERATURE,
) -> Column:
    """Return 1 if the reading is out of range or NaN, and 0 if it is in range or null."""
    return F.when(~as_column(reading).between(low, high), 1).otherwise(0)


def combined_anomaly_flag(
    first_flag: ColumnOrName, *other_flags: ColumnOrName
) -> Column:
    """Return whether the flags sum to more than 0, or null if any flag is null."""
    return sum(map(as_column, other_flags), as_column(first_flag).cast("long")) > 0


def anomaly_detected() -> Column:
    """Return whether a silver order is anomalous, combining its system and temperature flags."""
    return combined_anomaly_flag("anomaly_flag", "is_temp_anomaly")


def is_flagged() -> Column:
    """Return whether the store's system reported a fault, treating a null flag as false."""
    return F.coalesce(F.col("anomaly_flag") > 0, F.lit(False))


def is_temp_anomaly() -> Column:
    """Return whether a silver order's temperature was out of range."""
    return F.col("is_temp_anomaly") == 1


def is_plausible_reading() -> Column:
    """Return whether the temperature is plausible: false for NaN, null for a null reading."""
    return F.col("temperature").between(*PLAUSIBLE_TEMPERATURE_RANGE)


def is_anomalous_day() -> Column:
    """Return whether a row of the daily anomaly table has any system or temperature anomalies."""
    return F.greatest("system_anomalies", "temp_anomalies") > 0
