"""Tests for cleaning, the five gold tables and the full refresh, using hand-checkable data."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse import schema
from storepulse.plans import gold, refresh, silver
from storepulse.sources.warehouse import Table
from tests.support import (
    assert_rows,
    order,
    orders,
    get_executed_plan,
    collect_sorted_rows,
)

# Synthetic data with one order per rule. The header uses an external tool's naming convention.
EXPORT_CSV = """\
OrderID,OrderTime,StoreID,Region,SalesAmount,Quantity,Temperature,AnomalyFlag,AnomalyType
1,2024-02-05 10:00:00,S1,north,999.0,9,50.0,1,PowerLoss
1,2024-01-31 23:59:59,S1,north,30000.0,3,0.0,0,
2,2024-02-01 00:00:00,S1,North,20000.0,2,35.0,1,SensorFault
2,2024-02-01 00:00:00,S1,North,20000.0,2,35.0,1,SensorFault
3,2024-02-29 08:00:00,S2,NORTH,50000.0,5,35.5,1,Overheat
4,2024-02-29 09:00:00,S2,north,0.25,1,20.0,1,SensorFault
5,2024-01-10 12:00:00,S3,south,20000.0,4,-0.5,0,None
6,2024-01-10 12:00:00,S4,south,20000.25,,,0,
7,2024-01-11 12:00:00,S5,,,1,40.0,,
8,,S6,east,5.0,1,NaN,0,
,,S6,east,10.0,1,20.0,0,
,2024-03-01 00:00:00,S6,east,20.0,2,20.0,0,
"""
JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))
EXPECTED_GOLD = {
    schema.MONTHLY_SALES: [
        ("NORTH", JANUARY, 30000.0, 3),
        ("NORTH", FEBRUARY, 70000.25, 8),
        ("SOUTH", JANUARY, 40000.25, 4),
        ("EAST", MARCH, 20.0, 2),
        ("EAST", None, 5.0, 1),
        (None, JANUARY, None, 1),
    ],
    schema.ANOMALY_TREND: [
        ("S1", date(2024, 1, 31), 0, 0, 30000.0),
        ("S1", date(2024, 2, 1), 1, 0, 20000.0),
        ("S2", date(2024, 2, 29), 2, 1, 50000.25),
        ("S3", date(2024, 1, 10), 0, 1, 20000.0),
        ("S4", date(2024, 1, 10), 0, 0, 20000.25),
        ("S5", date(2024, 1, 11), None, 1, None),
        ("S6", date(2024, 3, 1), 0, 0, 20.0),
        ("S6", None, 0, 1, 5.0),
    ],
    schema.ANOMALY_IMPACT: [(True, 90005.25, 5), (False, 50020.25, 2), (None, None, 1)],
    schema.STORE_PERFORMANCE: [
        ("S1", 50000.0, "Medium"),
        ("S2", 50000.25, "High"),
        ("S3", 20000.0, "Low"),
        ("S4", 20000.25, "Medium"),
        ("S5", None, "Low"),
        ("S6", 25.0, "Low"),
    ],
    schema.WEIGHTED_AVG_SALES: [(150000.5 / 3,)],
}

orders_strategy = st.lists(
    st.builds(
        order,
        st.sampled_from([1, 2, 3, None]),
        order_time=st.sampled_from(
            ["2024-01-31 23:00", "2024-02-01T00:00+01:00", "2024-02-02", "junk"]
        ),
        store_id=st.sampled_from(["S1", "S2", None]),
        region=st.sampled_from(["north", "North", None]),
        sales_amount=st.sampled_from([-2.5, 10.0, 60000.0, None]),
        temperature=st.sampled_from([19.0, 40.0, math.nan, None]),
        anomaly_flag=st.sampled_from([0, 1, None]),
    ),
    max_size=12,
)
fast_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def export(tmp_path):
    (tmp_path / "orders.csv").write_text(EXPORT_CSV)
    return str(tmp_path)


def snapshot_tables(warehouse):
    return {
        name: repr(collect_sorted_rows(warehouse.read(name)))
        for name in refresh.ALL_TABLES
    }


@pytest.mark.parametrize("infer_schema", [False, True])
def test_refresh_builds_all_gold_tables(warehouse, export, infer_schema):
    assert refresh.refresh_from_csv(warehouse, export, infer_schema=infer_schema) == 12
    assert warehouse.read(schema.SILVER).count() == 9
    for name, expected_rows in EXPECTED_GOLD.items():
        assert_rows(warehouse.read(name), expected_rows)


def test_refresh_scans_silver_once_for_all_gold_tables(warehouse, export, monkeypatch):
    original_overwrite = Table.overwrite
    input_files = {}

    def spy_overwrite(table, df, **options):
        input_files[table.name] = frozenset(df.inputFiles())
        original_overwrite(table, df, **options)

    monkeypatch.setattr(Table, "overwrite", spy_overwrite)
    refresh.refresh_from_csv(warehouse, export)
    (shared_files,) = {
        input_files[warehouse.table(name).name] for name in gold.GOLD_TABLES
    }
    assert shared_files and shared_files.isdisjoint(
        warehouse.read(schema.SILVER).inputFiles()
    )


def test_refresh_matches_single_table_rebuild_for_decimal_amounts(spark, warehouse):
    decimal_amount = F.col("sales_amount").cast("decimal(12,2)")
    bronze_df = orders(
        spark, [order(1, sales_amount=0.1), order(2, sales_amount=0.2, anomaly_flag=1)]
    )
    refresh.refresh(warehouse, bronze_df.withColumn("sales_amount", decimal_amount))
    for name in gold.GOLD_TABLES:
        refreshed_rows = collect_sorted_rows(warehouse.read(name))
        assert_rows(gold.publish_gold(warehouse, name), refreshed_rows)


def test_refresh_is_idempotent(warehouse, export):
    refresh.refresh_from_csv(warehouse, export)
    first_snapshot = snapshot_tables(warehouse)
    refresh.refresh_from_csv(warehouse, export)
    assert snapshot_tables(warehouse) == first_snapshot


def test_empty_input_produces_empty_tables_and_null_weighted_avg(spark, warehouse):
    assert refresh.refresh(warehouse, orders(spark, [])) == 0
    row_counts = {
        row.table_name: row.row_count
        for row in refresh.compute_table_totals(warehouse).collect()
    }
    assert row_counts == dict.fromkeys(refresh.ALL_TABLES, 0) | {
        schema.WEIGHTED_AVG_SALES: 1
    }
    assert_rows(warehouse.read(schema.WEIGHTED_AVG_SALES), [(None,)])


@pytest.mark.parametrize("stop_at", [schema.SILVER, schema.ANOMALY_IMPACT])
def test_interrupted_refresh_resumes_on_retry(spark, warehouse, monkeypatch, stop_at):
    old_df = orders(spark, [order(1)])
    new_df = orders(spark, [order(1), order(2, anomaly_flag=1)])
    refresh.refresh(warehouse, new_df)
    expected = snapshot_tables(warehouse)
    refresh.refresh(warehouse, old_df, run_id="monday")
    before = snapshot_tables(warehouse)
    original_overwrite = Table.overwrite

    def failing_overwrite(table, *args, **kwargs):
        if table.name == warehouse.table(stop_at).name:
            raise KeyboardInterrupt
        original_overwrite(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "overwrite", failing_overwrite)
        refresh.refresh(warehouse, new_df, run_id="tuesday")
    after_failure = snapshot_tables(warehouse)
    assert all(
        after_failure[name] in (before[name], expected[name]) for name in after_failure
    )
    assert after_failure[stop_at] == before[stop_at]

    bronze_location = warehouse.table(schema.BRONZE).location()
    refresh.refresh(warehouse, new_df, run_id="tuesday")
    assert snapshot_tables(warehouse) == expected
    assert warehouse.table(schema.BRONZE).location() == bronze_location


def test_strict_mode_rejects_invalid_timestamps_and_preserves_silver(spark, warehouse):
    bronze_table = warehouse.table(schema.BRONZE)
    bronze_table.overwrite(orders(spark, [order(1), order(2, order_time=None)]))
    published_rows = collect_sorted_rows(silver.publish_silver(warehouse, strict=True))
    bronze_table.overwrite(orders(spark, [order(3), order(3, order_time="junk")]))
    with pytest.raises(silver.InvalidOrderTimesError, match="junk"):
        silver.publish_silver(warehouse, strict=True)
    assert_rows(warehouse.read(schema.SILVER), published_rows)
    assert_rows(silver.publish_silver(warehouse).select("order_id"), [(3,)])


def test_dedup_breaks_ties_on_raw_values(spark):
    duplicates = [
        order(1, region="north", quantity=1),
        order(1, region="North", quantity=2),
    ]
    assert_rows(
        silver.clean(orders(spark, duplicates)).select("region", "quantity"),
        [("NORTH", 2)],
    )


def test_clean_preserves_extra_columns_and_decimal_amounts(spark):
    bronze_df = orders(
        spark, [order(1, sales_amount=0.1), order(2, sales_amount=0.2)]
    ).withColumns(
        {
            "till": F.lit("T7"),
            "sales_amount": F.col("sales_amount").cast("decimal(12,2)"),
        }
    )
    cleaned_df = silver.clean(bronze_df)
    assert cleaned_df.columns == [*schema.ORDER_COLUMNS, "till", "is_temp_anomaly"]
    assert_rows(gold.store_performance(cleaned_df), [("S1", Decimal("0.30"), "Low")])


def test_store_with_null_sales_contributes_only_its_weight(spark):
    records = [
        order(1, anomaly_flag=1),
        order(2, store_id="S2", anomaly_flag=3, sales_amount=None),
    ]
    assert_rows(gold.weighted_avg_sales(silver.clean(orders(spark, records))), [(2.5,)])


def test_gold_prunes_columns_and_shuffles_once(spark, warehouse):
    warehouse.table(schema.SILVER).overwrite(silver.clean(orders(spark, [order(1)])))
    silver_df = warehouse.read(schema.SILVER)
    pruned_schema = "ReadSchema: struct<store_id:string,sales_amount:double>"
    assert pruned_schema in get_executed_plan(gold.store_performance(silver_df))
    for build in (gold.monthly_sales, gold.anomaly_trend, gold.anomaly_impact):
        assert get_executed_plan(build(silver_df)).count("Exchange") == 1


@fast_settings
@given(records=orders_strategy, chance=st.randoms())
def test_clean_is_idempotent_and_ignores_row_order_and_duplicates(
    spark, records, chance
):
    cleaned_df = silver.clean(orders(spark, records))
    assert_rows(
        silver.clean(orders(spark, chance.sample(records * 2, 2 * len(records)))),
        cleaned_df,
    )
    assert_rows(silver.clean(cleaned_df), cleaned_df)


@fast_settings
@given(records=orders_strategy)
def test_gold_sales_totals_match_silver(spark, records):
    cleaned_df = silver.clean(orders(spark, records))
    silver_total = collect_sorted_rows(cleaned_df.agg(F.sum("sales_amount")))
    for table in gold.GOLD_TABLES.values():
        if table.name != schema.WEIGHTED_AVG_SALES:
            assert_rows(
                table.build(cleaned_df).agg(F.sum(table.sales_column)), silver_total
            )
