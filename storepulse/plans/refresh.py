"""Full refresh of all seven tables from an export, and gold file layout optimization."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from storepulse.functions.numbers import parse_number
from storepulse.operators.relational import union_by_name
from storepulse.plans.bronze import load_bronze
from storepulse.plans.gold import GOLD_TABLES, daily_subtotals, publish_gold
from storepulse.plans.merge import open_trend_table
from storepulse.plans.silver import publish_silver
from storepulse.schema import ANOMALY_TREND, BRONZE, ORDER_COLUMNS, SILVER
from storepulse.session import run_in_parallel, materialize_temporarily
from storepulse.sources.csv_export import read_orders, scan_csv
from storepulse.sources.maintenance import TARGET_FILE_BYTES, cluster, compact
from storepulse.sources.warehouse import Warehouse

ALL_TABLES = (BRONZE, SILVER, *GOLD_TABLES)


@dataclass(frozen=True)
class FileCounts:
    before: int
    after: int


def refresh_from_csv(
    warehouse: Warehouse,
    source: str,
    *,
    infer_schema: bool = False,
    aliases: Mapping[str, str] | None = None,
    run_id: str | None = None,
    strict: bool = False,
    target_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Run `refresh` on a folder of CSV files.

    With `infer_schema`, columns are resolved by header name, in any order. Bronze then keeps every
    field with the types inferred for this export, and extra columns pass through to silver.
    `aliases` maps alternative header names to canonical ones. A `strict` run writes nothing if any
    file lacks an order column: without `order_id`, all its rows would be deduplicated to one order.
    """
    if infer_schema:
        required = ORDER_COLUMNS if strict else ()
        orders = scan_csv(warehouse.spark, source, aliases=aliases, required=required)
    elif aliases:
        raise ValueError(
            "aliases need infer_schema; without it, columns go by their position"
        )
    else:
        orders = read_orders(warehouse.spark, source)
    options = {"run_id": run_id, "strict": strict, "target_bytes": target_bytes}
    return refresh(warehouse, orders, replace_schema=infer_schema, **options)


def refresh(
    warehouse: Warehouse,
    orders: DataFrame,
    *,
    replace_schema: bool = False,
    run_id: str | None = None,
    strict: bool = False,
    target_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Overwrite bronze, silver and gold, optimize the gold layout, and return the loaded row count.

    Each table is replaced atomically, so an interrupted run is safe to retry.
    Retrying with the same `run_id` skips the tables that the interrupted run completed.
    Orders whose schema differs from bronze are rejected unless `replace_schema` is set.
    Silver is scanned once, into daily subtotals that all five gold tables are rolled up from.
    """
    run_properties = {"run_id": run_id or uuid.uuid4().hex}

    def is_done(name: str) -> bool:
        return (
            run_id is not None
            and warehouse.table(name).properties().get("run_id") == run_id
        )

    def refresh_gold_table(name: str, subtotals: DataFrame | None) -> None:
        if name in stale_tables:
            publish_gold(warehouse, name, run_properties, subtotals)
        _optimize_table_layout(warehouse, name, target_bytes)

    needs_rebuild = not is_done(BRONZE)
    if needs_rebuild:
        row_count = load_bronze(warehouse, orders, run_properties, replace_schema)
    else:
        row_count = warehouse.read(BRONZE).count()
    needs_rebuild = needs_rebuild or not is_done(SILVER)
    if needs_rebuild:
        publish_silver(warehouse, strict, run_properties)
    stale_tables = [name for name in GOLD_TABLES if needs_rebuild or not is_done(name)]
    silver = warehouse.read_sized(SILVER, row_count)
    with (
        materialize_temporarily(silver.sparkSession, daily_subtotals(silver))
        if stale_tables
        else nullcontext()
    ) as subtotals:
        run_in_parallel(
            warehouse.spark,
            (partial(refresh_gold_table, name, subtotals) for name in GOLD_TABLES),
        )
    return row_count


def optimize_gold_layout(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, FileCounts]:
    """Cluster and compact the five gold tables, and return their file counts."""

    def optimize_and_count_files(name: str) -> FileCounts:
        files_before = len(warehouse.read(name).inputFiles())
        _optimize_table_layout(warehouse, name, target_bytes)
        return FileCounts(files_before, len(warehouse.read(name).inputFiles()))

    file_counts = run_in_parallel(
        warehouse.spark,
        (partial(optimize_and_count_files, name) for name in GOLD_TABLES),
    )
    return dict(zip(GOLD_TABLES, file_counts))


def _optimize_table_layout(warehouse: Warehouse, name: str, target_bytes: int) -> None:
    """Cluster or compact a table in at most one rewrite, never increasing its file count.

    While the daily anomaly table is maintained by merges, it keeps their bucketed layout, sorted
    by day and store.
    """
    if name == ANOMALY_TREND and warehouse.table(name).is_defined_by_query():
        open_trend_table(warehouse).fold()
    elif cluster_columns := GOLD_TABLES[name].cluster_by:
        cluster(warehouse.table(name), cluster_columns, target_bytes, split_files=False)
    else:
        compact(warehouse.table(name), target_bytes)


def compute_table_totals(
    warehouse: Warehouse, names: Iterable[str] = ALL_TABLES
) -> DataFrame:
    """Return each table's `row_count` and `sales_total` for reconciling the layers."""
    return profile_tables(warehouse, names).select(
        "table_name", "row_count", "sales_total"
    )


def profile_tables(
    warehouse: Warehouse, names: Iterable[str] = ALL_TABLES
) -> DataFrame:
    """Return the `compute_table_totals` columns plus each sales column's type and non-null count."""

    def profile_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        sales_column = (
            GOLD_TABLES[name].sales_column if name in GOLD_TABLES else "sales_amount"
        )
        sales_type = dict(df.dtypes)[sales_column]
        amount = (
            parse_number(sales_column, DoubleType())
            if sales_type == "string"
            else F.col(sales_column)
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(sales_type).alias("sales_type"),
            F.count(sales_column).alias("sales_rows"),
            F.sum(amount.cast("double")).alias("sales_total"),
        )

    return union_by_name(map(profile_table, names))
