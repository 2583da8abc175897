"""Upserts of new and corrected orders into silver, and incremental maintenance of gold.

Silver is stored as a merge-on-read table, so a merge writes only the added rows and the rows they
replace. Gold is updated from the delta between the two, without scanning silver. The anomaly trend
table has nearly as many rows as silver and is also merge-on-read. The other four gold tables are
small and are published from running totals at their own grain. Each downstream table commits its
last applied change number together with its data, so no change is applied twice.

External catalogs manage their own change storage, so upserts there use Spark's `MERGE`.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse import schema
from storepulse.functions.anomalies import anomaly_detected
from storepulse.functions.times import day_bucket, month_bucket
from storepulse.operators.change_feed import IS_ADDED
from storepulse.operators.relational import union_by_name
from storepulse.operators.signed_sums import ROW_COUNT, SignedSums
from storepulse.plans import gold
from storepulse.session import run_in_parallel, materialize_temporarily
from storepulse.sources.buckets import LookupBatch
from storepulse.sources.corrections import MergeOnReadTable
from storepulse.sources.warehouse import Warehouse

RUNNING_TOTALS = "gold.running_totals"

_KEY_COLUMNS = ["order_id"]
# Table properties: the ID of the silver build a table derives from, and its last applied change.
_SILVER_BUILD_PROPERTY = "silver_build"
_APPLIED_CHANGE_PROPERTY = "applied_change"
# Grouping columns of each small gold table; `order_time` is truncated to the month.
_GRAINS = {
    schema.MONTHLY_SALES: ("region", "order_time"),
    schema.ANOMALY_IMPACT: ("anomaly_detected",),
    schema.STORE_PERFORMANCE: ("store_id",),
    schema.WEIGHTED_AVG_SALES: ("store_id",),
}
_GRAIN_COLUMNS = sorted({column for grain in _GRAINS.values() for column in grain})
# Each grain is a subset of one of these grouping sets. Grouping by all columns at once would give
# each task nearly one group per order, so partial aggregation would barely reduce the shuffle.
_SUBTOTAL_GROUPING_SETS = ("store_id",), ("region", "order_time", "anomaly_detected")


def initialize_silver(warehouse: Warehouse, silver: DataFrame) -> None:
    """Overwrite silver with cleaned orders, in a layout that is ready for merges."""
    if warehouse.in_session_catalog:
        MergeOnReadTable(warehouse, schema.SILVER, _KEY_COLUMNS).start(
            silver, {_SILVER_BUILD_PROPERTY: uuid.uuid4().hex}
        )
    else:
        warehouse.table(schema.SILVER).overwrite(silver, replace_schema=True)


def open_silver_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Open silver as a merge-on-read table, rewriting it once if a full refresh left a plain table."""
    silver_table = MergeOnReadTable(warehouse, schema.SILVER, _KEY_COLUMNS)
    if not silver_table.is_started():
        silver_table.start(
            silver_table.view.read(),
            silver_table.view.properties() | {_SILVER_BUILD_PROPERTY: uuid.uuid4().hex},
        )
    return silver_table


def open_trend_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Open the anomaly trend as a merge-on-read table, hiding its aggregation state columns."""
    state_columns = _build_trend_sums(warehouse.read(schema.SILVER)).part_names
    return MergeOnReadTable(
        warehouse, schema.ANOMALY_TREND, ["day", "store_id"], hidden=state_columns
    )


def merge_orders(
    warehouse: Warehouse, updates: DataFrame, precedence: Sequence[Column]
) -> None:
    """Upsert cleaned orders into silver, creating the table or evolving its schema as needed.

    `updates` must have one row per order ID. A row replaces the existing one only if it sorts
    strictly before it by `precedence`, which makes the merge idempotent.
    """
    table = warehouse.table(schema.SILVER)
    with materialize_temporarily(warehouse.spark, updates) as incoming_df:
        if not table.exists():
            initialize_silver(warehouse, incoming_df)
        elif warehouse.in_session_catalog:
            silver_table = open_silver_table(warehouse)
            silver_table.apply(
                _resolve_upserts(
                    incoming_df, silver_table.look_up(incoming_df), precedence
                )
            )
        else:
            changes = _resolve_upserts(
                incoming_df,
                LookupBatch.of(incoming_df, _KEY_COLUMNS).matches_in(table.read()),
                precedence,
            )
            with materialize_temporarily(
                warehouse.spark, changes.filter(IS_ADDED).drop(IS_ADDED)
            ) as upserts_df:
                if not upserts_df.isEmpty():
                    table.merge(upserts_df, _KEY_COLUMNS)


def _resolve_upserts(
    incoming_df: DataFrame, existing_df: DataFrame, precedence: Sequence[Column]
) -> DataFrame:
    """Return a change set of the incoming rows to upsert and the existing rows they replace."""
    row_number = F.row_number().over(
        Window.partitionBy(*_KEY_COLUMNS).orderBy(*precedence, IS_ADDED)
    )
    ranked_df = build_change_set(entering=incoming_df, leaving=existing_df).withColumn(
        "_wins", row_number == 1
    )
    return ranked_df.filter(F.col("_wins") == F.col(IS_ADDED)).drop("_wins")


def build_change_set(entering: DataFrame, leaving: DataFrame) -> DataFrame:
    """Build a silver change set from added (`entering`) and removed (`leaving`) rows.

    `leaving` must contain the rows exactly as stored, because their values are subtracted from gold.
    """
    inputs = (leaving, False), (entering, True)
    return union_by_name(
        df.withColumn(IS_ADDED, F.lit(is_added)) for df, is_added in inputs
    )


def sync_gold(
    warehouse: Warehouse, names: Collection[str] = tuple(gold.GOLD_TABLES)
) -> None:
    """Apply all pending silver changes to the given gold tables.

    A table is fully recomputed from silver only if it has no incremental state, needs changes that
    are no longer retained, or would have to subtract an amount of 10^15 or more. In external
    catalogs no change feed is kept, so the tables are rebuilt from a single scan of silver.
    """
    if not warehouse.in_session_catalog:
        _rebuild_gold_tables(warehouse, names)
        return
    feed = _PendingChanges(open_silver_table(warehouse))
    sync_tasks = (
        [partial(_sync_trend, warehouse, feed)] if schema.ANOMALY_TREND in names else []
    )
    if summary_tables := [name for name in names if name in _GRAINS]:
        sync_tasks.append(
            partial(_sync_summary_tables, warehouse, feed, summary_tables)
        )
    run_in_parallel(warehouse.spark, sync_tasks)


def _rebuild_gold_tables(warehouse: Warehouse, names: Collection[str]) -> None:
    with materialize_temporarily(
        warehouse.spark, gold.daily_subtotals(warehouse.read(schema.SILVER))
    ) as subtotals:
        publish = partial(gold.publish_gold, warehouse, subtotals=subtotals)
        run_in_parallel(warehouse.spark, (partial(publish, name) for name in names))


def compact_corrections(warehouse: Warehouse) -> list[str]:
    """Force compaction of silver and the anomaly trend; return the tables that had corrections."""
    tables = MergeOnReadTable(warehouse, schema.SILVER, _KEY_COLUMNS), open_trend_table(
        warehouse
    )
    return [table.view.name for table in tables if table.is_started() and table.fold()]


class _PendingChanges:
    """Provides the silver changes that a downstream table has not applied yet."""

    def __init__(self, silver: MergeOnReadTable):
        self._silver = silver
        self.build = silver.view.properties()[_SILVER_BUILD_PROPERTY]
        self.last = silver.last_change()
        self.all_orders = silver.view.read().withColumn(IS_ADDED, F.lit(True))

    def missed(self, last_applied: int | None, sums: SignedSums) -> DataFrame | None:
        """Return the change rows after `last_applied`, or None if a full recompute is required."""
        changes = (
            None if last_applied is None else self._silver.changes_after(last_applied)
        )
        can_apply_incrementally = changes is not None and (
            changes.filter(~F.col(IS_ADDED) & sums.leaves_a_trace()).isEmpty()
        )
        return changes if can_apply_incrementally else None


def _build_trend_sums(orders: DataFrame) -> SignedSums:
    return SignedSums(orders, gold.TREND_SUM_COLUMNS.values())


def _sync_trend(warehouse: Warehouse, feed: _PendingChanges) -> None:
    trend_table = open_trend_table(warehouse)
    sums = _build_trend_sums(feed.all_orders)

    def aggregate_by_day(orders: DataFrame) -> DataFrame:
        orders_with_day = orders.withColumn("day", day_bucket("order_time"))
        return sums.summed(orders_with_day, trend_table.keys, F.col(IS_ADDED))

    def finalize_totals(daily_df: DataFrame) -> DataFrame:
        total_exprs = (
            sums.total(source_column).alias(name)
            for name, source_column in gold.TREND_SUM_COLUMNS.items()
        )
        return daily_df.select("store_id", "day", *total_exprs, *sums.part_names)

    is_same_build = (
        trend_table.is_started()
        and trend_table.view.properties()[_SILVER_BUILD_PROPERTY] == feed.build
    )
    last_applied = trend_table.last_change() if is_same_build else None
    if last_applied == feed.last:
        return
    if (changes := feed.missed(last_applied, sums)) is None:
        trend_table.start(
            finalize_totals(aggregate_by_day(feed.all_orders)),
            {_SILVER_BUILD_PROPERTY: feed.build},
            feed.last,
        )
        return
    with materialize_temporarily(
        warehouse.spark, aggregate_by_day(changes)
    ) as deltas_df:
        updated_df = (
            union_by_name([deltas_df, trend_table.look_up(deltas_df)])
            .groupBy(*trend_table.keys)
            .agg(*sums.added())
        )
        trend_table.apply(
            finalize_totals(updated_df).withColumn(IS_ADDED, F.col(ROW_COUNT) > 0),
            feed.last,
        )


def _sync_summary_tables(
    warehouse: Warehouse, feed: _PendingChanges, names: Collection[str]
) -> None:
    sum_columns = "sales_amount", "quantity", "anomaly_flag"
    sums = SignedSums(feed.all_orders, sum_columns, counted=_KEY_COLUMNS)
    totals_table = warehouse.table(RUNNING_TOTALS)
    sync_state = {
        _SILVER_BUILD_PROPERTY: feed.build,
        _APPLIED_CHANGE_PROPERTY: str(feed.last),
    }
    properties = totals_table.properties()
    last_applied = (
        int(properties[_APPLIED_CHANGE_PROPERTY])
        if properties.get(_SILVER_BUILD_PROPERTY) == feed.build
        else None
    )
    if last_applied != feed.last:
        changes = feed.missed(last_applied, sums)
        deltas_df = _aggregate_by_grain(
            feed.all_orders if changes is None else changes, sums
        )
        combined_df = (
            deltas_df
            if changes is None
            else union_by_name([totals_table.read(), deltas_df])
        )
        updated_df = combined_df.groupBy("grain", *_GRAIN_COLUMNS).agg(*sums.added())
        totals_table.overwrite(
            updated_df.filter(F.col(ROW_COUNT) > 0),
            replace_schema=True,
            properties=sync_state,
        )

    def publish_if_stale(name: str) -> None:
        if sync_state.items() <= warehouse.table(name).properties().items():
            return
        subtotals = (
            totals_table.read()
            .filter(F.col("grain") == ",".join(_GRAINS[name]))
            .select(
                *_GRAINS[name],
                *(sums.total(column).alias(column) for column in sum_columns),
                sums.count("order_id").alias("orders"),
            )
        )
        gold.publish_gold(warehouse, name, sync_state, subtotals)

    run_in_parallel(
        warehouse.spark, (partial(publish_if_stale, name) for name in names)
    )


def _aggregate_by_grain(orders: DataFrame, sums: SignedSums) -> DataFrame:
    """Compute partial sums for each of `_SUBTOTAL_GROUPING_SETS`, repeated per grain it covers."""
    derived_columns = {
        "order_time": month_bucket("order_time"),
        "anomaly_detected": anomaly_detected(),
    }
    orders = orders.withColumns(derived_columns)

    def build_grain_key(grain: tuple[str, ...]) -> Column:
        typed_nulls = {
            name: F.lit(None).cast(orders.schema[name].dataType)
            for name in _GRAIN_COLUMNS
        }
        key_columns = (
            (F.col(name) if name in grain else typed_nulls[name]).alias(name)
            for name in typed_nulls
        )
        return F.struct(F.lit(",".join(grain)).alias("grain"), *key_columns)

    def compute_subtotals(grouping_set: tuple[str, ...]) -> DataFrame:
        covered_grains = sorted(
            {grain for grain in _GRAINS.values() if {*grain} <= {*grouping_set}}
        )
        grain_keys = F.inline(F.array(*map(build_grain_key, covered_grains)))
        return sums.summed(orders, grouping_set, F.col(IS_ADDED)).select(
            grain_keys, *sums.part_names
        )

    return union_by_name(map(compute_subtotals, _SUBTOTAL_GROUPING_SETS))
