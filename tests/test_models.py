"""Tests that validate fitted models against brute-force implementations or held-out data."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from storepulse.models import sales, sensors, stores
from storepulse.plans.bronze import load_bronze
from storepulse.plans.from_archive import read_cleaned_orders
from tests import brute_force
from tests.support import assert_rows, order, run_sql, make_silver_orders

FAULT_CUTOFF = datetime(2024, 3, 1)


def silver_rows(spark, archive):
    return read_cleaned_orders(spark, archive).collect()


def make_numbered_orders(spark, records):
    """Build a silver DataFrame from dicts of column values, assigning sequential order IDs."""
    return make_silver_orders(
        spark, [order(order_id, **values) for order_id, values in enumerate(records)]
    )


def test_sigma_clipping_stops_after_ten_iterations_with_extreme_outliers(spark):
    readings = {
        "ladder": [19.1] * 30 + [100.0**power for power in range(1, 14)],
        "flat": [0.1] * 3,
    }
    silver_df = make_numbered_orders(
        spark,
        (
            {"store_id": store_id, "temperature": value}
            for store_id in readings
            for value in readings[store_id]
        ),
    )
    expected_rows = list(brute_force.compute_clipped_baselines(silver_df.collect()))
    assert max(row[3] for row in expected_rows) == 10
    assert_rows(sensors.compute_sigma_clipped_baselines(silver_df), expected_rows)


def test_drift_is_detected_in_both_directions_but_not_at_threshold(spark):
    post_baseline = {
        "up": [23.1] * 15,
        "down": [30.0] * 3 + [5.0] * 12,
        "edge": [23.1, 22.9] + [23.0] * 8,
    }
    days = [str(date(2024, 1, 1) + timedelta(2 * n)) for n in range(50)]
    records = [
        {"store_id": store_id, "order_time": day, "temperature": reading}
        for store_id, readings in post_baseline.items()
        for day, reading in zip(days, [19.0] * 28 + readings)
    ]
    silver_df = make_numbered_orders(spark, records)
    drift_df = sensors.detect_sensor_drift(silver_df)
    assert_rows(drift_df, brute_force.detect_drift_alarms(silver_df.collect()))
    expected_directions = [("up", "up"), ("down", "down"), ("edge", None)]
    assert_rows(drift_df.select("store_id", "direction"), expected_directions)


def test_anomaly_effects_are_null_for_collinear_predictors(spark):
    predictors_by_region = {
        "together": [(0, 19.0), (1, 40.0)],
        "opposed": [(1, 19.0), (0, 40.0)],
        "flag only": [(0, 19.0), (1, 19.0)],
    }
    records = [
        {
            "region": region,
            "anomaly_flag": flag,
            "temperature": reading,
            "sales_amount": n / 7,
        }
        for region, pairs in predictors_by_region.items()
        for n, (flag, reading) in enumerate(pairs * 3 + pairs[:1])
    ]
    effects_df = sales.estimate_anomaly_effects(make_numbered_orders(spark, records))
    assert_rows(effects_df.select("flag_effect", "temp_effect"), [(None, None)] * 3)


@pytest.mark.parametrize("store_count", [0, 1, 3])
def test_segmentation_handles_fewer_stores_than_segments(spark, store_count):
    records = [{"store_id": f"S{n}"} for n in range(store_count) for _ in range(30 + n)]
    assignments = stores.segment_stores(make_numbered_orders(spark, records)).collect()
    assert len(assignments) == store_count and all(
        0 <= row.segment <= 3 for row in assignments
    )
