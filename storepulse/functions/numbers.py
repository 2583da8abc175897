"""Numeric parsing and validation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from storepulse.functions.columns import ColumnOrName, as_column

INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
FLOAT_PATTERN = r"(?i)^ *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan) *\z"


def parse_number(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is not a valid number of that type."""
    text = as_column(text)
    if isinstance(data_type, IntegralType):
        return text.try_cast(data_type)
    # The cast also accepts Java literals such as `1d` and `0x1p3`. The regex that rejects them is
    # expensive, so only evaluate it for strings that could be such a literal.
    ends_in_digit = F.substring(text.cast("binary"), -1, 1).between(b"0", b"9")
    is_safe_to_cast = ends_in_digit & ~text.contains("x") & ~text.contains("X")
    return F.when(is_safe_to_cast | text.rlike(FLOAT_PATTERN), text.try_cast(data_type))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite: false for NaN and infinities, null for null."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to cents for comparison, since floating-point sums are order-dependent."""
    return F.round(as_column(amount), 2)


def is_positive_amount(amount: ColumnOrName) -> Column:
    """Return whether the amount is finite and rounds to at least one cent."""
    amount = as_column(amount)
    return (amount >= 0.005) & (amount < math.inf)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
