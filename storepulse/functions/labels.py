"""Category normalization and tier assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.columns import ColumnOrName, as_column

# A store is assigned the first tier whose threshold its total sales exceed.
SALES_TIERS = ((50000, "High"), (20000, "Medium"))
DEFAULT_TIER = "Low"
# Placeholder for a null anomaly type in silver.
NO_ANOMALY_TYPE = "None"


def upper_case(label: ColumnOrName) -> Column:
    """Upper-case a category without trimming it, so `north ` and `north` remain distinct."""
    return F.upper(as_column(label))


def fill_null_label(label: ColumnOrName, fallback: str = NO_ANOMALY_TYPE) -> Column:
    """Replace a null category with the literal `fallback`."""
    return F.coalesce(as_column(label), F.lit(fallback))


def assign_tier(
    value: ColumnOrName,
    tiers: Sequence[tuple[float, str]] = SALES_TIERS,
    default: str = DEFAULT_TIER,
) -> Column:
    """Return the tier with the highest threshold that the value strictly exceeds.

    Null gets the default tier, and NaN gets the highest tier.
    """
    label = F.lit(default)
    for threshold, tier_name in sorted(tiers):
        label = F.when(as_column(value) > threshold, tier_name).otherwise(label)
    return label
