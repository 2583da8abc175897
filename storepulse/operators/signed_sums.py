"""Retractable sums, for maintaining totals incrementally as rows are added and removed.

Subtracting from a sum of doubles would accumulate rounding errors, and could never retract a NaN,
an infinity or the last value. Each value is therefore split into retractable components: an exact
decimal of scale 10, and counts of non-null values, NaNs and positive and negative infinities.

Spark stores such wide decimals as objects, which are slow to allocate and add per row. Large inputs
are therefore summed as digit groups held in longs, which are recombined once per grouping key.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from storepulse.functions.columns import ColumnOrName, as_column
from storepulse.functions.numbers import is_finite

# The component that counts a group's rows. The group no longer exists once this reaches zero.
ROW_COUNT = "_rows"
MAX_EXACT_MAGNITUDE = 1e15
_EXACT_DECIMAL_TYPE = DecimalType(38, 10)
_SCALE_FACTOR = 10**_EXACT_DECIMAL_TYPE.scale
# A long can sum more than 10^11 digit groups below this base without overflowing.
_DIGIT_BASE = 10**7
_NUM_DIGIT_GROUPS = 4
# Below this limit, doubles have a much finer resolution than ten decimal places.
_FAST_ROUNDING_LIMIT = 1e5


class SignedSums:
    """Retractable sums of numeric `columns`, for DataFrames with the same types as `template_df`."""

    def __init__(
        self,
        template_df: DataFrame,
        columns: Iterable[str],
        counted: Iterable[str] = (),
    ):
        """Build the component expressions. `counted` columns track only a non-null count."""
        sums_df = template_df.agg(
            *(F.sum(as_column(name)).alias(name) for name in columns)
        )
        self._types = {field.name: field.dataType for field in sums_df.schema}
        self._parts = {ROW_COUNT: F.lit(1)}
        for name in [*self._types, *counted]:
            self._parts |= {
                f"_{name}_{kind}": part for kind, part in self._split(name).items()
            }

    @property
    def part_names(self) -> list[str]:
        return list(self._parts)

    def parts(self, is_added: Column) -> list[Column]:
        """Return a row's signed components: unchanged if `is_added`, and negated otherwise."""
        return [
            F.when(is_added, part).otherwise(-part).alias(name)
            for name, part in self._parts.items()
        ]

    def added(self) -> list[Column]:
        """Return aggregates that sum the components of either rows or earlier partial sums."""
        return [F.sum(as_column(name)).alias(name) for name in self._parts]

    def summed(self, df: DataFrame, keys: Sequence[str], is_added: Column) -> DataFrame:
        """Sum the signed components by `keys`, like `parts` then `added`, but avoid per-row decimals."""
        parts, recombined = dict(self._parts), {}
        for name in self._doubles():
            exact_col = f"_{name}_exact"
            digit_cols = [f"{exact_col}_{index}" for index in range(_NUM_DIGIT_GROUPS)]
            df = _with_digit_groups(df, name, digit_cols)
            del parts[exact_col]
            parts |= {digit_col: as_column(digit_col) for digit_col in digit_cols}
            recombined[exact_col] = _from_digit_groups(digit_cols)
        signed_parts = (
            F.when(is_added, part).otherwise(-part) for part in parts.values()
        )
        sums_df = df.groupBy(*keys).agg(
            *(F.sum(part).alias(alias) for alias, part in zip(parts, signed_parts))
        )
        return sums_df.withColumns(recombined).select(
            *map(as_column, [*keys, *self._parts])
        )

    def count(self, name: str) -> Column:
        """Return a column's non-null count from the aggregated components."""
        return as_column(f"_{name}_values")

    def total(self, name: str) -> Column:
        """Return the `sum` of a column over the remaining rows from the aggregated components."""

        def get_part(kind: str) -> Column:
            return as_column(f"_{name}_{kind}")

        total = get_part("exact").cast(self._types[name])
        if self._types[name] == DoubleType():
            has_pos_inf = get_part("rising") > 0
            has_neg_inf = get_part("falling") > 0
            total = (
                F.when((get_part("nan") > 0) | (has_pos_inf & has_neg_inf), math.nan)
                .when(has_pos_inf, math.inf)
                .when(has_neg_inf, -math.inf)
                .otherwise(F.zeroifnull(total) + F.zeroifnull(get_part("huge")))
            )
        return F.when(self.count(name) > 0, total)

    def leaves_a_trace(self) -> Column:
        """Check for a value too large for the decimal, whose rounding error would survive retraction."""
        return F.lit(True).isin(
            [_exceeds_exact_range(as_column(name)) for name in self._doubles()]
        )

    def _doubles(self) -> list[str]:
        return [
            name for name, sum_type in self._types.items() if sum_type == DoubleType()
        ]

    def _split(self, name: str) -> dict[str, Column]:
        value = as_column(name)
        sum_type = self._types.get(name)
        parts = {"values": _indicator(value.isNotNull())}
        if sum_type == DoubleType():
            return parts | {
                "exact": F.when(F.abs(value) < MAX_EXACT_MAGNITUDE, value).cast(
                    _EXACT_DECIMAL_TYPE
                ),
                "huge": F.when(_exceeds_exact_range(value), value),
                "nan": _indicator(F.isnan(value)),
                "rising": _indicator(value == math.inf),
                "falling": _indicator(value == -math.inf),
            }
        if isinstance(sum_type, DecimalType):
            # Use maximum precision so that re-aggregating sums does not widen the type.
            return parts | {"exact": value.cast(DecimalType(38, sum_type.scale))}
        return parts | {"exact": value.cast(sum_type)} if sum_type else parts


def _with_digit_groups(
    df: DataFrame, name: str, digit_cols: Sequence[str]
) -> DataFrame:
    """Split a double's exact component into signed `digit_cols`, least significant first.

    As a fast path, a small value that is unchanged by rounding to ten decimal places is scaled
    directly to a long. Only the remaining values need a cast to decimal.
    """
    value = as_column(name).cast("double")
    half_base = _DIGIT_BASE**2
    rounded = F.rint(value * _SCALE_FACTOR)
    is_fast_path = (F.abs(value) < _FAST_ROUNDING_LIMIT) & (
        rounded / _SCALE_FACTOR == value
    )
    decimal_value = F.when(
        ~is_fast_path & (F.abs(value) < MAX_EXACT_MAGNITUDE), value
    ).cast(DecimalType(25, 10))
    scaled = {
        "_plain": F.when(is_fast_path, rounded).cast("long"),
        "_other": decimal_value * _SCALE_FACTOR,
    }
    long_value, decimal_value = map(F.col, scaled)
    halves = {
        "_lower": F.coalesce(
            long_value % half_base, (decimal_value % half_base).cast("long")
        ),
        "_upper": F.coalesce(
            _div(long_value, half_base), _div(decimal_value, half_base)
        ),
    }
    digits = (
        part
        for half in halves
        for part in (F.col(half) % _DIGIT_BASE, _div(half, _DIGIT_BASE))
    )
    split_df = (
        df.withColumns(scaled)
        .withColumns(halves)
        .withColumns(dict(zip(digit_cols, digits)))
    )
    return split_df.drop(*scaled, *halves)


def _from_digit_groups(digit_cols: Sequence[str]) -> Column:
    """Recombine summed digit groups into a decimal, or null if the groups are null."""
    multipliers = (
        Decimal(_DIGIT_BASE**index) / _SCALE_FACTOR for index in range(len(digit_cols))
    )
    terms = (
        as_column(digit_col) * F.lit(multiplier)
        for digit_col, multiplier in zip(digit_cols, multipliers)
    )
    # Reserve one digit of precision so that Spark keeps all ten decimal places when adding.
    operand_type = DecimalType(
        _EXACT_DECIMAL_TYPE.precision - 1, _EXACT_DECIMAL_TYPE.scale
    )
    return reduce(
        lambda acc, term: acc.cast(operand_type) + term.cast(operand_type), terms
    )


def _div(value: ColumnOrName, divisor: int) -> Column:
    return F.call_function("div", as_column(value), F.lit(divisor))


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _exceeds_exact_range(value: Column) -> Column:
    return is_finite(value) & (F.abs(value) >= MAX_EXACT_MAGNITUDE)
