import math
import random
from datetime import datetime, timedelta

from storepulse import schema
from storepulse.plans import recovery
from storepulse.plans.silver import parse_order_times
from tests.support import assert_rows, order, orders

NOON = datetime(2024, 3, 5, 12)


def time_after_noon(seconds):
    return str(NOON + timedelta(seconds=seconds))


def test_classifies_sales_as_recovered_matched_or_incomplete(spark, warehouse):
    incomplete = [
        order(None, order_time="soon"),
        *[order(None, sales_amount=math.nan)] * 2,
    ]
    records = [
        *incomplete,
        order(None, order_time=time_after_noon(0)),
        order(9, order_time=time_after_noon(-60)),
        order(8, order_time=time_after_noon(60)),
        order(
            None, order_time=time_after_noon(120.5), region="south", temperature=40.0
        ),
        order(None, order_time=f" {time_after_noon(120.5)}Z", region="west"),
        order(7, order_time=time_after_noon(120.5), store_id="s1"),
    ]
    warehouse.table(schema.BRONZE).overwrite(orders(spark, records))
    assert recovery.recover_sales(warehouse) == recovery.RecoveryResult(1, 10.0)
    expected_incomplete = [(1, "incomplete", None), (2, "incomplete", None)]
    assert_rows(
        warehouse.read(recovery.UNIDENTIFIED_SALES).select(
            "copies", "status", "matched_order_id"
        ),
        [*expected_incomplete, (1, "matched", 8), (2, "recovered", None)],
    )
    recovered_row = (
        None,
        NOON + timedelta(seconds=120.5),
        "S1",
        "SOUTH",
        10.0,
        1,
        40.0,
        0,
        "None",
        1,
    )
    assert_rows(warehouse.read(recovery.RECOVERED_ORDERS), [recovered_row])
    assert_rows(warehouse.read(recovery.INCOMPLETE_SALES), orders(spark, incomplete))
    assert recovery.recover_sales(
        warehouse, match_seconds=61
    ) == recovery.RecoveryResult(0, 0.0)


def test_matching_on_skewed_key_agrees_with_brute_force(spark, many_slices):
    rng = random.Random(2)
    identified = [(rng.randrange(30_000), rng.randrange(-50, 50)) for _ in range(600)]
    sale_offsets = rng.sample(range(30_000), 900)
    records = [
        order(order_id, order_time=time_after_noon(second))
        for second, order_id in identified
    ]
    sales = [order(None, order_time=time_after_noon(second)) for second in sale_offsets]
    classified_df = recovery.classify_unidentified_sales(
        *(parse_order_times(orders(spark, rows)) for rows in (sales, records))
    )
    nearest = [
        min((abs(second - other), order_id) for other, order_id in identified)
        for second in sale_offsets
    ]
    expected_rows = [
        (NOON + timedelta(seconds=second), order_id if distance <= 60 else None)
        for second, (distance, order_id) in zip(sale_offsets, nearest)
    ]
    assert_rows(classified_df.select("order_time", "matched_order_id"), expected_rows)
