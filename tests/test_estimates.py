"""Test sketch estimates and samples against exact results."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from storepulse import expected
from storepulse.plans.from_archive import read_cleaned_orders
from storepulse.reports import estimates, jobs
from storepulse.sources.archive import Archive
from tests.support import assert_rows, collect_sorted_rows, run_sql


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, archive
):
    _, exact_rows = run_sql(
        archive,
        f"""
        SELECT ['month', 'region', NULL, 'total'][grouping(label, month) + 1], label, month,
               count(*), count(DISTINCT order_id), count(DISTINCT store_id)
        FROM (SELECT *, upper(region) AS label, date_trunc('month', order_time)::TIMESTAMP AS month
              FROM ({expected.compose_query("timed_orders")}))
        GROUP BY ROLLUP (label, month)""",
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(jobs.approx_distinct_orders(spark, archive))
    }
    assert actual.keys() == {row[:3] for row in exact_rows}
    for row in exact_rows:
        row_count, *approx_counts = actual[row[:3]]
        assert row_count == row[3]
        for approx_count, exact_count in zip(approx_counts, row[4:]):
            assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_percentiles_are_within_rank_tolerance(spark, archive):
    values_by_group = defaultdict(list)
    silver_df = read_cleaned_orders(spark, archive).withColumn(
        "month", F.date_trunc("month", "order_time")
    )
    for row in silver_df.collect():
        for measure in ("sales_amount", "temperature"):
            if row[measure] is not None and math.isfinite(row[measure]):
                values_by_group[row.region, row.month, measure].append(row[measure])
    actual = jobs.approx_order_quantiles(spark, archive).collect()
    assert Counter(row[:3] for row in actual) == dict.fromkeys(values_by_group, 5)
    for row in actual:
        sorted_values = sorted(values_by_group[row[:3]])
        min_rank = bisect_left(sorted_values, row.estimate) + 1
        max_rank = bisect_right(sorted_values, row.estimate)
        expected_rank = row.percentile * len(sorted_values) / 100
        tolerance = 0.002 * len(sorted_values) + 1
        assert row.value_count == len(sorted_values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= expected_rank <= max_rank + tolerance
        )


def test_heavy_hitters_are_exact_when_all_stores_fit_in_sketch(spark, archive):
    store_counts = Counter(
        row.store_id for row in Archive(spark, archive).orders().collect()
    )
    del store_counts[None]
    actual = sorted(jobs.approx_heavy_stores(spark, archive).collect())
    assert [row.heavy_rank for row in actual] == list(range(1, 11))
    assert [row.est_rows for row in actual] == [
        count for _, count in store_counts.most_common(10)
    ]
    assert all(row.est_rows == store_counts[row.store_id] for row in actual)
    assert {row.total_rows for row in actual} == {store_counts.total()}


def test_heavy_hitters_are_detected_when_stores_exceed_sketch_capacity(spark):
    store_id = F.when(F.col("id") % 3 == 0, F.col("id") % 30).otherwise(
        F.col("id") + 100
    )
    orders_df = spark.range(300_000).select(store_id.cast("string").alias("store_id"))
    actual_df = estimates.find_heavy_hitter_stores(orders_df)
    assert {int(row.store_id) for row in actual_df.collect()} == set(range(0, 30, 3))
    assert all(abs(row.est_rows - 10_000) <= 300 for row in actual_df.collect())


def test_heavy_hitters_return_ten_stores_for_uniform_distribution(spark):
    actual_df = estimates.find_heavy_hitter_stores(
        spark.range(100_000).selectExpr("string(id) AS store_id")
    )
    assert len({row.store_id for row in actual_df.collect()}) == 10


def test_stratified_sample_is_weighted_unbiased_and_deterministic(spark, archive):
    silver_df = read_cleaned_orders(spark, archive)
    strata = defaultdict(list)
    for row in silver_df.filter("order_id IS NOT NULL").collect():
        is_anomaly = (
            None
            if row.anomaly_flag is None
            else row.anomaly_flag + row.is_temp_anomaly > 0
        )
        strata[row.region, is_anomaly].append(row.order_id)
    sample = jobs.stratified_order_sample(spark, archive).collect()
    for stratum, ids in strata.items():
        sampled_rows = sorted(
            (row for row in sample if row[:2] == stratum), key=lambda row: row.order_id
        )
        assert [row.draw_no for row in sampled_rows] == list(
            range(1, min(len(ids), 100) + 1)
        )
        assert {row.order_id for row in sampled_rows} <= set(ids)
        assert {row.stratum_rows for row in sampled_rows} == {len(ids)}
        assert {row.weight for row in sampled_rows} == {len(ids) / len(sampled_rows)}
        if len(ids) > 100:
            assert (
                30
                <= sum(row.order_id < statistics.median(ids) for row in sampled_rows)
                <= 70
            )
    assert_rows(estimates.draw_stratified_sample(silver_df.repartition(5)), sample)
