"""Period partition values for tables that are overwritten one day or month at a time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"
PERIOD_FORMATS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}


def format_period(timestamp: Column, grain: str) -> Column:
    return F.coalesce(F.date_format(timestamp, PERIOD_FORMATS[grain]), F.lit(UNDATED))
