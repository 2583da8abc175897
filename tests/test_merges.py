"""Tests for merging deliveries: upserts, preservation of unaffected data and failure recovery."""

import math
from datetime import date, datetime
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from storepulse import schema
from storepulse.operators.change_feed import IS_ADDED
from storepulse.operators.signed_sums import SignedSums
from storepulse.plans import (
    bronze,
    deliveries,
    gold,
    merge,
    refresh,
    rollback,
    tier_history,
)
from storepulse.plans.silver import clean
from storepulse.quality.reconciliation import find_gold_mismatches, reconcile_layers
from storepulse.session import create_local_df
from storepulse.sources import corrections
from storepulse.sources.archive import Archive
from storepulse.sources.warehouse import Table, Warehouse
from tests.support import (
    assert_rows,
    make_delivery_df,
    make_failing_df,
    order,
    orders,
    get_executed_plan,
    collect_sorted_rows,
    make_silver_orders,
    inject_failure_after,
)

EXPORT_ORDERS = [
    order(1, order_time="2024-01-10 09:00", anomaly_flag=1),
    order(2, order_time="2024-02-10 09:00", region="South", sales_amount=math.nan),
    order(3, order_time="2024-03-10 09:00"),
    order(4, order_time="2024-03-20 09:00"),
    order(None, order_time=None),
]
# Order 2 moves to another region and month, which removes its old group and that group's NaN total.
FIRST_DELIVERY = [
    order(2, order_time="2024-03-11 09:00", store_id="S2", sales_amount=5.0),
    order(5),
]
SECOND_DELIVERY = [
    order(5, order_time="2024-04-01 09:00", sales_amount=None),
    order(None, quantity=7),
]


@pytest.fixture
def delivered(spark):
    return make_delivery_df(spark, 1, FIRST_DELIVERY), make_delivery_df(
        spark, 2, SECOND_DELIVERY
    )


@pytest.fixture
def final_rows(spark, delivered):
    deliveries_df = delivered[0].union(delivered[1])
    return collect_sorted_rows(
        deliveries.apply_deliveries(
            make_silver_orders(spark, EXPORT_ORDERS), deliveries_df
        )
    )


def assert_gold_is_current(warehouse):
    silver_df = warehouse.read(schema.SILVER)
    for name, table in gold.GOLD_TABLES.items():
        assert warehouse.read(name).dtypes == table.build(silver_df).dtypes
        assert_rows(warehouse.read(name), table.build(silver_df))


def test_merge_handles_out_of_order_and_replayed_deliveries(
    spark, warehouse, delivered, final_rows
):
    merge.initialize_silver(warehouse, make_silver_orders(spark, EXPORT_ORDERS))
    for delivery_df in (delivered[1], delivered[0], delivered[0]):
        deliveries.merge_deliveries(warehouse, delivery_df)
    merged_df = warehouse.read(schema.SILVER)
    assert_rows(merged_df, final_rows)
    assert merged_df.columns == [*schema.SILVER_COLUMNS, "device_id", "delivery_no"]


@pytest.mark.parametrize("after_each", [False, True])
def test_merge_and_gold_sync_do_not_rewrite_existing_files(
    spark, warehouse, delivered, after_each
):
    merge.initialize_silver(warehouse, make_silver_orders(spark, EXPORT_ORDERS))
    merge.sync_gold(warehouse)
    large_tables = schema.SILVER, schema.ANOMALY_TREND
    files_before = {
        name: set(warehouse.read(name).inputFiles()) for name in large_tables
    }
    for delivery_df in delivered:
        deliveries.merge_deliveries(warehouse, delivery_df)
        if after_each or delivery_df is delivered[-1]:
            merge.sync_gold(warehouse)
            assert_gold_is_current(warehouse)
    assert all(
        files_before[name] < set(warehouse.read(name).inputFiles())
        for name in large_tables
    )


def test_merges_and_full_refreshes_can_alternate(spark, warehouse, delivered):
    for export_records, delivery_df in (
        (EXPORT_ORDERS, delivered[0]),
        (EXPORT_ORDERS[:3], delivered[1]),
    ):
        refresh.refresh(warehouse, orders(spark, export_records))
        deliveries.merge_deliveries(warehouse, delivery_df)
        merge.sync_gold(warehouse)
        assert_gold_is_current(warehouse)
        expected_df = deliveries.apply_deliveries(
            make_silver_orders(spark, export_records), delivery_df
        )
        assert_rows(warehouse.read(schema.SILVER), expected_df)


def test_failed_merge_leaves_silver_unchanged(spark, warehouse, delivered):
    merge.initialize_silver(warehouse, make_silver_orders(spark, EXPORT_ORDERS))
    with pytest.raises(PySparkException):
        deliveries.merge_deliveries(
            warehouse, make_failing_df(delivered[0], "quantity")
        )
    assert_rows(warehouse.read(schema.SILVER), make_silver_orders(spark, EXPORT_ORDERS))


@pytest.mark.parametrize("starts_plain", [False, True])
def test_silver_merge_is_atomic_when_interrupted_at_any_catalog_step(
    spark, delivered, final_rows, monkeypatch, starts_plain
):
    initial_df = make_silver_orders(spark, EXPORT_ORDERS)
    deliveries_df = delivered[0].union(delivered[1])
    num_columns = len(schema.SILVER_COLUMNS)
    valid_states = [
        repr(collect_sorted_rows(row[:num_columns] for row in rows))
        for rows in (initial_df.collect(), final_rows)
    ]
    observed_states = set()
    for steps_done in count():
        warehouse = Warehouse.temporary(spark)
        if starts_plain:
            warehouse.table(schema.SILVER).overwrite(initial_df)
        else:
            merge.initialize_silver(warehouse, initial_df)
        with monkeypatch.context() as patch:
            inject_failure_after(patch, steps_done)
            try:
                deliveries.merge_deliveries(warehouse, deliveries_df)
                break
            except KeyboardInterrupt:
                pass
        silver_df = warehouse.read(schema.SILVER).select(*schema.SILVER_COLUMNS)
        observed_states.add(repr(collect_sorted_rows(silver_df)))
    assert observed_states == set(valid_states)


@pytest.mark.parametrize("steps_done", [0, 3, 5, 8, 13, 18])
def test_merge_interrupted_at_any_catalog_step_completes_on_retry(
    spark, warehouse, delivered, final_rows, monkeypatch, steps_done
):
    merge.initialize_silver(warehouse, make_silver_orders(spark, EXPORT_ORDERS))
    merge.sync_gold(warehouse)

    def merge_and_sync():
        deliveries.merge_deliveries(warehouse, delivered[0].union(delivered[1]))
        merge.sync_gold(warehouse)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_failure_after(patch, steps_done)
        merge_and_sync()
    merge_and_sync()
    assert_rows(warehouse.read(schema.SILVER), final_rows)
    assert_gold_is_current(warehouse)


def count_rows_on_disk(folder):
    files = Path(folder.path.removeprefix("file:")).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_merge_has_low_write_amplification_and_gold_sync_skips_silver_base(
    spark, warehouse, data_dir
):
    archive = Archive(spark, str(data_dir / "sf0.1"))
    merge.initialize_silver(warehouse, clean(archive.orders()))
    merge.sync_gold(warehouse)
    layer_folders = [
        warehouse.root / f"{warehouse.namespace}_{name}" for name in ("silver", "gold")
    ]
    counts_before = list(map(count_rows_on_disk, layer_folders))
    delivery_df = archive.deliveries().filter("delivery_no = 1")
    deliveries.merge_deliveries(warehouse, delivery_df)
    base = merge.open_silver_table(warehouse).base
    location = base.location()
    spark.sql(f"ALTER TABLE {base.sql} SET LOCATION '{location}.out-of-reach'")
    merge.sync_gold(warehouse)
    spark.sql(f"ALTER TABLE {base.sql} SET LOCATION '{location}'")
    for folder, count_before in zip(layer_folders, counts_before):
        assert (
            0
            < count_rows_on_disk(folder) - count_before
            < 1.5 * delivery_df.count()
            < count_before / 20
        )
    assert_gold_is_current(warehouse)


def test_gold_syncs_across_compaction_and_rebuilds_when_changes_are_unavailable(
    spark, warehouse, delivered, monkeypatch
):
    monkeypatch.setattr(corrections, "MIN_FOLD_ROWS", 1)
    merge.initialize_silver(warehouse, make_silver_orders(spark, EXPORT_ORDERS))
    merge.sync_gold(warehouse)
    silver_table = merge.open_silver_table(warehouse)
    for delivery_df in delivered:
        deliveries.merge_deliveries(warehouse, delivery_df)
    assert (
        silver_table.corrections.partitions() == ["0000000002"]
        and silver_table.changes_after(0) is None
    )
    merge.sync_gold(warehouse)
    assert_gold_is_current(warehouse)
    deliveries.merge_deliveries(
        warehouse, make_delivery_df(spark, 3, [order(77), order(1), order(3)])
    )
    assert not silver_table.fold() and silver_table.changes_after(2).count() == 5
    merge.sync_gold(warehouse)
    assert warehouse.read(schema.SILVER).filter("order_id = 77").count() == 1
    assert_gold_is_current(warehouse)


def test_retracting_extreme_amounts_restores_exact_gold_totals(spark, warehouse):
    amounts = [0.1, 1e300, 1e16, math.inf, -math.inf, math.nan]
    export_records = [
        order(index, sales_amount=amount) for index, amount in enumerate(amounts)
    ]
    merge.initialize_silver(warehouse, make_silver_orders(spark, export_records))
    merge.sync_gold(warehouse)
    for index, (order_ids, expected_total) in enumerate(
        [((5, 4), math.inf), ((3, 1), 1e16), ((2,), 0.1)], 1
    ):
        voided_orders = [order(order_id, sales_amount=None) for order_id in order_ids]
        deliveries.merge_deliveries(
            warehouse, make_delivery_df(spark, index, voided_orders)
        )
        merge.sync_gold(warehouse, [schema.ANOMALY_TREND, schema.STORE_PERFORMANCE])
        assert warehouse.read(schema.ANOMALY_TREND).first().sales == expected_total
        assert (
            warehouse.read(schema.STORE_PERFORMANCE).first().total_sales
            == expected_total
        )


def test_digit_group_sums_match_decimal_sums(spark):
    rng = Random(0)
    edge_cases = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        5e-11,
        0.1 + 0.2,
        99_999.99,
        1e5,
    ]
    edge_cases += [
        1_234_567.89,
        999_999_999_999_999.9,
        -999_999_999_999_999.9,
        1e15,
        -1e300,
    ]
    random_amounts = [
        rng.uniform(-1, 1) * 10 ** rng.randint(-12, 15) for _ in range(3000)
    ]
    amounts = [
        *edge_cases,
        *random_amounts,
        *(round(amount, rng.randint(0, 11)) for amount in random_amounts),
    ]
    records = [
        (n, n % 7, amount, rng.random() < 0.7) for n, amount in enumerate(amounts)
    ]
    df = create_local_df(
        spark, records, "id int, store int, amount double, enters boolean"
    )
    sums = SignedSums(df, ["amount"])
    for key in ("id", "store"):
        expected_df = (
            df.select(key, *sums.parts(F.col("enters"))).groupBy(key).agg(*sums.added())
        )
        actual_df = sums.summed(df, [key], F.col("enters"))
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows(actual_df, expected_df)


def test_running_totals_avoid_decimal_sums_and_store_by_month_grouping(spark):
    silver_df = make_silver_orders(spark, EXPORT_ORDERS).withColumn(
        IS_ADDED, F.lit(True)
    )
    plan = get_executed_plan(
        merge._aggregate_by_grain(silver_df, SignedSums(silver_df, ["sales_amount"]))
    )
    partial_aggs = [line for line in plan.splitlines() if "partial_sum" in line]
    grouping_keys = [agg.partition("functions=")[0] for agg in partial_aggs]
    assert partial_aggs and not any(
        "store_id" in key and "order_time" in key for key in grouping_keys
    )
    assert not any("_exact#" in agg or "decimal" in agg for agg in partial_aggs)


def test_merge_preserves_decimal_type(spark, warehouse):
    decimal_columns = {"sales_amount": F.col("sales_amount").cast("decimal(12,2)")}
    merge.initialize_silver(
        warehouse,
        make_silver_orders(spark, [order(1), order(2)]).withColumns(decimal_columns),
    )
    merge.sync_gold(warehouse)
    deliveries.merge_deliveries(
        warehouse,
        make_delivery_df(spark, 1, FIRST_DELIVERY).withColumns(decimal_columns),
    )
    merge.sync_gold(warehouse)
    assert_gold_is_current(warehouse)


def test_rollback_fully_reverts_deliveries_even_after_interruption(
    spark, warehouse, delivered, monkeypatch
):
    export_df = orders(spark, EXPORT_ORDERS)
    deliveries_df = delivered[0].union(delivered[1])
    merge.initialize_silver(warehouse, make_silver_orders(spark, EXPORT_ORDERS))
    deliveries.merge_deliveries(warehouse, deliveries_df)
    merge.sync_gold(warehouse)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_failure_after(patch, 8)
        rollback.roll_back_delivery(warehouse, export_df, deliveries_df, 1)
    for delivery_no in (1, 1, 99):
        rollback.roll_back_delivery(warehouse, export_df, deliveries_df, delivery_no)
    deliveries.merge_deliveries(warehouse, deliveries_df)
    without_first_df = deliveries.apply_deliveries(
        make_silver_orders(spark, EXPORT_ORDERS), delivered[1]
    )
    assert_rows(warehouse.read(schema.SILVER), without_first_df)
    assert_gold_is_current(warehouse)

    rollback.roll_back_delivery(warehouse, export_df, deliveries_df, 2)
    report_df = rollback.build_rollback_report(warehouse, 2).select(
        "order_id", "action"
    )
    assert_rows(report_df, [(5, "deleted"), (None, "restored")])
    restored_df = warehouse.read(schema.SILVER).select(*schema.SILVER_COLUMNS)
    assert_rows(restored_df, make_silver_orders(spark, EXPORT_ORDERS))
    assert_gold_is_current(warehouse)


def test_first_append_preserves_attached_bronze_files(spark, warehouse, tmp_path):
    orders(spark, EXPORT_ORDERS).write.parquet(str(tmp_path / "export"))
    table = warehouse.table(schema.BRONZE)
    table.attach(str(tmp_path / "export"))
    files_before = set(table.read().inputFiles())
    bronze.append_deliveries(warehouse, make_delivery_df(spark, 1, FIRST_DELIVERY))
    assert files_before < set(table.read().inputFiles())


def test_interrupted_append_resumes_from_first_uncommitted_delivery(
    spark, warehouse, monkeypatch
):
    bronze.load_bronze(warehouse, orders(spark, EXPORT_ORDERS))
    first_df, second_df, third_df = (
        make_delivery_df(spark, delivery_no, FIRST_DELIVERY)
        for delivery_no in (1, 2, 10)
    )
    assert bronze.append_deliveries(warehouse, first_df) == [1]
    original_alter = Table._alter

    def failing_alter(table, clause, *args):
        if "0010" in clause:
            raise KeyboardInterrupt
        original_alter(table, clause, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_alter", failing_alter)
        bronze.append_deliveries(warehouse, third_df.union(second_df))
    assert bronze.append_deliveries(
        warehouse, first_df.union(second_df).union(third_df)
    ) == [10]
    totals_df = bronze.compute_delivery_totals(warehouse.read(schema.BRONZE)).drop(
        "sales_total"
    )
    assert_rows(totals_df, [(None, 5, 0), (1, 2, 2), (2, 2, 2), (10, 2, 2)])


def test_backfill_overwrites_only_requested_date_range(spark, warehouse):
    table = warehouse.table(schema.ANOMALY_TREND)
    table.overwrite(
        gold.anomaly_trend(make_silver_orders(spark, EXPORT_ORDERS)), period_from="day"
    )
    unaffected_rows = [
        row for row in collect_sorted_rows(table.read()) if row[1] != date(2024, 3, 10)
    ]
    january_location = table.location("2024-01")
    corrected_df = make_silver_orders(
        spark,
        [
            order(3, order_time="2024-03-15 23:59"),
            order(6, order_time="2024-03-16 00:00"),
        ],
    )
    date_range = date(2024, 3, 1), date(2024, 3, 15)
    with pytest.raises(PySparkException):
        deliveries.backfill_trend(
            warehouse, make_failing_df(corrected_df, "sales_amount"), *date_range
        )
    assert table.read().count() == len(unaffected_rows) + 1
    for _ in range(2):
        deliveries.backfill_trend(warehouse, corrected_df, *date_range)
        assert_rows(
            table.read(), [*unaffected_rows, ("S1", date(2024, 3, 15), 0, 0, 10.0)]
        )
    assert table.location("2024-01") == january_location


def test_tier_history_updates_incrementally_per_delivery(spark, warehouse):
    silver_df = make_silver_orders(spark, [order(1), order(2, store_id="S2")])
    batches = [
        (1, [order(3, sales_amount=30000.0)]),
        (2, [order(2, store_id="S1")]),
        (4, [order(3, sales_amount=1.0), order(4, store_id="S2")]),
    ]
    deliveries_df = make_delivery_df(spark, 1, [])
    for delivery_no, records in batches:
        deliveries_df = deliveries_df.union(
            make_delivery_df(spark, delivery_no, records)
        )
        tier_history.update_tier_history(warehouse, silver_df, deliveries_df)
    tier_history.update_tier_history(warehouse, silver_df, deliveries_df)
    assert_rows(
        warehouse.read(tier_history.TIER_HISTORY),
        [
            ("S1", 0, 1, "Low", 10.0),
            ("S1", 1, 4, "Medium", 30010.0),
            ("S1", 4, None, "Low", 21.0),
            ("S2", 0, 2, "Low", 10.0),
            ("S2", 4, None, "Low", 10.0),
        ],
    )


def test_tier_history_retracts_non_finite_amounts_and_reads_only_affected_orders(
    spark, warehouse
):
    export_records = [
        order(1, sales_amount=20000.0),
        order(2, sales_amount=math.nan),
        order(3),
    ]
    first_df = make_delivery_df(
        spark, 1, [order(2, sales_amount=0.1), order(3, sales_amount=-math.inf)]
    )
    second_df = make_delivery_df(
        spark, 2, [order(2, sales_amount=None), order(3, sales_amount=0.0)]
    )
    tier_history.update_tier_history(
        warehouse, make_silver_orders(spark, export_records), first_df
    )
    # The incremental update only needs the orders whose IDs appear in the new delivery.
    tier_history.update_tier_history(
        warehouse,
        make_silver_orders(spark, export_records[1:]),
        first_df.union(second_df),
    )
    expected_rows = [("S1", 0, 1, "High", math.nan), ("S1", 1, None, "Low", -math.inf)]
    assert_rows(warehouse.read(tier_history.TIER_HISTORY), expected_rows)
    state_columns = "_rows", "_sales_amount_values", "_sales_amount_exact"
    assert_rows(
        warehouse.read(tier_history.STORE_TOTALS).select(*state_columns),
        [(3, 2, 20000)],
    )


def test_stale_gold_is_reported(spark):
    published_df = gold.monthly_sales(make_silver_orders(spark, EXPORT_ORDERS))
    reconciled_df = reconcile_layers(
        orders(spark, EXPORT_ORDERS), make_silver_orders(spark, EXPORT_ORDERS)
    )
    assert_rows(find_gold_mismatches(reconciled_df, published_df), [])
    updated_records = [*EXPORT_ORDERS[1:], order(9)]
    updated_reconciled_df = reconcile_layers(
        orders(spark, updated_records), make_silver_orders(spark, updated_records)
    )
    january = datetime(2024, 1, 1)
    march = datetime(2024, 3, 1)
    expected_rows = [("NORTH", january, None, 10.0), ("NORTH", march, 30.0, 20.0)]
    assert_rows(
        find_gold_mismatches(updated_reconciled_df, published_df), expected_rows
    )
