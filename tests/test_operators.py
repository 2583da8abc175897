"""Tests comparing generic operators with plain Python, with a hot key spanning many partitions."""

import math
import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from storepulse.operators import relational
from storepulse.reports import timelines
from storepulse.session import create_local_df
from tests.support import assert_rows, order, get_executed_plan, make_silver_orders

pytestmark = pytest.mark.usefixtures("many_slices")


def generate_events(seed: int, hit_probability: float = 0.5) -> list[tuple]:
    """Generate sorted (key, time, id, value, hit) tuples, skewed toward one key and one time."""
    rng = random.Random(seed)
    keys = ["hot"] * 8 + ["a", "b", "z", None]
    rows = [
        (rng.choice(keys), rng.choice([5, rng.randrange(40)]), row_id, rng.randrange(9))
        for row_id in range(400)
    ]
    rows.sort(key=lambda row: (str(row[0]), row[1], row[2]))
    return [(*row, rng.random() < hit_probability) for row in rows]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def make_events_df(spark, rows):
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    return create_local_df(
        spark, shuffled_rows, "key string, time int, id int, value int, hit boolean"
    )


def test_excursions_use_fixed_partition_count_and_filter_before_aggregating(spark):
    plan = get_executed_plan(
        timelines.find_temperature_excursions(
            make_silver_orders(spark, [order(1), order(2)])
        )
    )
    (range_exchange,) = (
        line for line in plan.splitlines() if "rangepartitioning" in line
    )
    assert "REPARTITION_BY_NUM" in range_exchange
    first_agg_plan = plan[plan.rindex("Aggregate") :]
    assert "Filter" in first_agg_plan[: first_agg_plan.index("Window ")]


def test_dedup_keeps_whole_row_and_treats_nulls_as_one_key(spark):
    rows = [(1, 2, "a"), (1, 1, None), (1, 1, "b"), (None, None, "x"), (None, 9, "y")]
    df = create_local_df(spark, rows, "id int, `rank.no` int, note string")
    with_map_df = df.withColumn("tags", F.create_map(F.lit("k"), "id"))
    deduped_df = relational.dedup_by_key(with_map_df, ["id"]).drop("tags")
    assert_rows(deduped_df, [(1, 1, "b"), (None, 9, "y")])
    preferred_df = relational.dedup_by_key(
        df, ["id"], prefer=[F.asc_nulls_last("note")]
    )
    assert_rows(preferred_df, [(1, 2, "a"), (None, None, "x")])


def test_dedup_reduces_duplicates_map_side_and_shuffles_once(spark):
    plan = get_executed_plan(
        relational.dedup_by_key(make_events_df(spark, generate_events(6)), ["key"])
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("Partial")


def test_joins_are_null_safe(spark):
    left_df = create_local_df(
        spark, [(1, "a"), (None, "b"), (2, "c")], "key int, mine string"
    )
    right_df = create_local_df(spark, [(None, "x"), (3, "y")], "key int, theirs string")
    assert_rows(relational.semi_join(left_df, right_df, ["key"]), [(None, "b")])
    assert_rows(relational.anti_join(left_df, right_df, ["key"]), [(1, "a"), (2, "c")])
    full_join_rows = [(1, "a", None), (None, "b", "x"), (2, "c", None), (3, None, "y")]
    assert_rows(
        relational.null_safe_join(left_df, right_df, ["key"], "full"), full_join_rows
    )


def test_weighted_mean_is_null_when_weights_sum_to_zero(spark):
    df = create_local_df(
        spark, [(4.0, 1), (None, 1), (9.0, -2)], "value double, weight int"
    )
    mean = relational.weighted_mean("value", "weight")
    assert_rows(df.agg(mean), [(None,)])
    assert_rows(df.filter("weight > 0").agg(mean), [(2.0,)])


def test_unordered_preview_returns_subset_of_input(spark):
    rows = generate_events(7)
    preview_rows = relational.limit_preview(
        make_events_df(spark, rows), repeatable=False
    ).collect()
    assert len(preview_rows) == 5 and {tuple(row) for row in preview_rows} <= set(rows)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter("id IS NULL OR id % 100 = 0")
    candidates_df = relational.prefilter_by_key(df, keys_df, "id")
    assert keys_df.exceptAll(candidates_df).isEmpty() and candidates_df.count() < 2050
    assert (
        candidates_df.union(
            relational.prefilter_by_key(df, keys_df, "id", passing=False)
        ).count()
        == 200_000
    )
