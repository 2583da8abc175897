"""Validate the CSV export line by line and quarantine invalid lines."""

from __future__ import annotations

import logging
import operator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from storepulse.functions.columns import with_pushdown_barrier
from storepulse.functions.numbers import parse_number
from storepulse.functions.times import parse_timestamp
from storepulse.schema import BRONZE, ORDER_COLUMNS, ORDER_SCHEMA
from storepulse.session import run_in_parallel, materialize_temporarily
from storepulse.sources.csv_export import TEXT_SCHEMA, is_data_line, typed_order_columns
from storepulse.sources.csv_headers import FIELD_OPTIONS
from storepulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "bronze.quarantine"


@dataclass(frozen=True)
class LineCounts:
    good: int
    bad: int


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its typed order columns and first rejection `reason`, if any."""
    parsed_line = F.from_csv("line", TEXT_SCHEMA.simpleString(), FIELD_OPTIONS)
    fields = (
        lines.filter(is_data_line(F.col("line")))
        .select("*", with_pushdown_barrier(parsed_line, "_fields"))
        .select(*lines.columns, "_fields.*")
    )
    unquoted = F.regexp_replace("line", '"[^"]*"', "")
    comma_count = F.octet_length(unquoted) - F.octet_length(
        F.replace(unquoted, F.lit(","))
    )
    invalid_number_conditions = (
        F.col(field.name).isNotNull()
        & parse_number(field.name, field.dataType).isNull()
        for field in ORDER_SCHEMA
        if isinstance(field.dataType, NumericType)
    )
    reason = (
        F.when(comma_count != len(ORDER_COLUMNS) - 1, "field_count")
        .when(reduce(operator.or_, invalid_number_conditions), "bad_number")
        .when(F.col("order_id").isNull(), "missing_order_id")
        .when(
            F.col("order_time").isNotNull() & parse_timestamp("order_time").isNull(),
            "bad_time",
        )
    )
    return fields.select(*lines.columns, *typed_order_columns(), reason.alias("reason"))


def load_with_quarantine(warehouse: Warehouse, lines: DataFrame) -> LineCounts:
    """Overwrite bronze with the valid lines and the quarantine table with the invalid ones.

    Lines are parsed once. Only invalid lines keep their raw text in the intermediate result.
    """
    is_invalid = F.col("reason").isNotNull()

    def overwrite_and_count(name: str, df: DataFrame) -> int:
        warehouse.table(name).overwrite(df)
        return warehouse.read(name).count()

    pruned = validate_lines(lines).withColumn("line", F.when(is_invalid, F.col("line")))
    with materialize_temporarily(warehouse.spark, pruned) as validated:
        write_valid = partial(
            overwrite_and_count,
            BRONZE,
            validated.filter(~is_invalid).select(*ORDER_COLUMNS),
        )
        write_invalid = partial(
            overwrite_and_count,
            QUARANTINE,
            validated.filter(is_invalid).select(*lines.columns, "reason"),
        )
        counts = LineCounts(
            *run_in_parallel(warehouse.spark, [write_valid, write_invalid])
        )
    log.info("loaded %d lines and quarantined %d", counts.good, counts.bad)
    return counts
