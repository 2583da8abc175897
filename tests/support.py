"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import count

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.plans.silver import clean
from storepulse.session import create_local_df
from storepulse.sources.messages import MESSAGE_SCHEMA
from storepulse.sources.warehouse import Table

Rows = DataFrame | Iterable[Sequence]

ORDER_DDL = (
    "order_id bigint, order_time string, store_id string, region string, sales_amount double, "
    "quantity int, temperature double, anomaly_flag int, anomaly_type string"
)
DELIVERY_DDL = f"{ORDER_DDL}, device_id string, delivery_no int"
ARCHIVE_TABLES = (
    "retail_orders",
    "order_increments",
    "order_csv_lines",
    "order_messages",
)

_ORDER_DEFAULTS = {
    "order_time": "2024-03-05 10:00:00",
    "store_id": "S1",
    "region": "North",
    "sales_amount": 10.0,
    "quantity": 1,
    "temperature": 19.0,
    "anomaly_flag": 0,
    "anomaly_type": None,
}


def order(order_id: int | None, **values) -> dict:
    """Build an order record, overriding the defaults with `values`."""
    return {"order_id": order_id, **_ORDER_DEFAULTS, **values}


def orders(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return create_local_df(spark, (record.values() for record in records), ORDER_DDL)


def make_silver_orders(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return clean(orders(spark, records))


def make_delivery_df(
    spark: SparkSession, delivery_no: int, records: Iterable[dict]
) -> DataFrame:
    rows = ([*record.values(), f"D{delivery_no}", delivery_no] for record in records)
    return create_local_df(spark, rows, DELIVERY_DDL)


def messages(
    spark: SparkSession, records: Iterable[tuple[int, str, dict | str | None]]
) -> DataFrame:
    """Build a DataFrame of hub messages from (message id, enqueued time, order or raw body)."""
    rows = []
    for message_id, enqueued_time, body in records:
        text = json.dumps(body) if isinstance(body, dict) else body
        rows.append((message_id, 0, datetime.fromisoformat(enqueued_time), text))
    return create_local_df(spark, rows, MESSAGE_SCHEMA)


def make_failing_df(df: DataFrame, column: str) -> DataFrame:
    """Return a DataFrame with the same columns and types that raises when `column` is evaluated."""
    return df.withColumn(
        column, F.raise_error("made to fail").cast(df.schema[column].dataType)
    )


def inject_failure_after(
    monkeypatch: pytest.MonkeyPatch, num_statements: int, table_class: type = Table
) -> None:
    """Allow `num_statements` catalog statements, then raise KeyboardInterrupt on all later ones."""
    statement_counter = count()
    original_run = table_class._run

    def run_or_interrupt(table: Table, statement: str) -> DataFrame | None:
        if next(statement_counter) >= num_statements:
            raise KeyboardInterrupt
        return original_run(table, statement)

    monkeypatch.setattr(table_class, "_run", run_or_interrupt)


def collect_sorted_rows(rows: Rows) -> list[tuple]:
    """Collect rows, sorting by non-float values first so rounding errors cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "float" if isinstance(value, float) else repr(value) for value in row
        ]
        floats = [value for value in row if isinstance(value, float)]
        return exact_values, [
            (1, 0) if math.isnan(value) else (0, value) for value in floats
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_rows(actual: Rows, expected: Rows) -> None:
    """Assert rows are equal as multisets, with a float tolerance and NaN equal to NaN."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def run_sql(archive: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query an archive with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in ARCHIVE_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{archive}/{table}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, archive: str, sql: str) -> None:
    columns, rows = run_sql(archive, sql)
    assert df.columns == columns
    assert_rows(df, rows)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffled_scans(df: DataFrame) -> list[str]:
    """Return the file scans that feed a shuffle with only filters and projections in between."""
    pattern = r"\bExchange .*\n(?:.*- (?:Filter|Project) .*\n)*.*(FileScan .*)"
    return re.findall(pattern, get_executed_plan(df))
