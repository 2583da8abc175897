"""Test net changes and time travel against snapshots taken after each change."""

import math
import random

import pytest

from storepulse import schema
from storepulse.operators import relational
from storepulse.operators.change_feed import compute_net_changes, revert_changes
from storepulse.plans import deliveries, history, merge
from storepulse.session import session_settings, create_local_df
from tests.support import (
    assert_rows,
    make_delivery_df,
    order,
    collect_sorted_rows,
    find_shuffled_scans,
    make_silver_orders,
)

KEYS = ["number", "name"]
TABLE_SCHEMA = "number long, name string, value int"
CHANGE_FEED_SCHEMA = f"{TABLE_SCHEMA}, change_no long, is_added boolean"


def generate_history(num_changes):
    """Return successive table states as dictionaries and the change feed that produces them."""
    rng = random.Random(7)
    keys = [
        (number, name) for number in (None, *range(15)) for name in (None, "a", "b")
    ]
    states = [dict.fromkeys(keys[::2], 0)]
    feed_rows = []
    for change_no in range(1, num_changes + 1):
        state = dict(states[-1])
        for key in rng.sample(keys, 20):
            if key in state:
                feed_rows.append((*key, state.pop(key), change_no, False))
            if rng.random() < 0.7:
                state[key] = rng.choice([None, 0, 1])
                feed_rows.append((*key, state[key], change_no, True))
        states.append(state)
    rng.shuffle(feed_rows)
    return states, feed_rows


def state_to_rows(state):
    return [(*key, value) for key, value in state.items()]


@pytest.mark.parametrize("since, sieve_words", [(0, 2**20), (3, 1), (4, 2**20)])
def test_net_changes_and_reverted_state_match_snapshots(
    spark, monkeypatch, since, sieve_words
):
    monkeypatch.setattr(relational, "SIEVE_WORDS", sieve_words)
    states, feed_rows = generate_history(4)
    old, new = states[since], states[-1]
    feed_df = (
        create_local_df(spark, feed_rows, CHANGE_FEED_SCHEMA)
        .filter(f"change_no > {since}")
        .repartition(3)
    )
    expected = [(*key, "inserted", None, new[key]) for key in new.keys() - old.keys()]
    expected += [(*key, "deleted", old[key], None) for key in old.keys() - new.keys()]
    common_keys = old.keys() & new.keys()
    expected += [
        (*key, "updated", old[key], new[key])
        for key in common_keys
        if old[key] != new[key]
    ]
    actual_df = compute_net_changes(feed_df, KEYS).select(
        *KEYS, "action", "before.value", "after.value"
    )
    assert_rows(actual_df, expected)
    assert_rows(
        revert_changes(
            create_local_df(spark, state_to_rows(new), TABLE_SCHEMA), feed_df, KEYS
        ),
        state_to_rows(old),
    )


def test_silver_history_is_readable_until_second_compaction(spark, warehouse):
    initial_records = [order(1, temperature=math.nan), order(2), order(3), order(None)]
    batches = [
        [initial_records[0], order(2, quantity=5), order(4)],
        [
            order(2),
            order(4, sales_amount=1.0),
            order(None, store_id="S2", quantity=None),
        ],
    ]
    merge.initialize_silver(warehouse, make_silver_orders(spark, initial_records))
    snapshots = [collect_sorted_rows(warehouse.read(schema.SILVER))]
    for change_no, records in enumerate(batches, 1):
        deliveries.merge_deliveries(
            warehouse, make_delivery_df(spark, change_no, records)
        )
        snapshots.append(
            collect_sorted_rows(
                warehouse.read(schema.SILVER).select(schema.SILVER_COLUMNS)
            )
        )
    assert history.get_latest_change_number(warehouse) == 2

    silver_table = merge.open_silver_table(warehouse)
    changes_df = history.get_orders_changed_since(warehouse, 0)
    assert_rows(
        changes_df.select("order_id", "action"), [(4, "inserted"), (None, "updated")]
    )
    assert changes_df.filter("order_id IS NULL").first().changed_columns == [
        "store_id",
        "quantity",
    ]
    assert not set(changes_df.inputFiles()) & set(silver_table.base.read().inputFiles())
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_scans = find_shuffled_scans(history.read_silver_as_of(warehouse, 1))
        # The only base table row that may be shuffled is the one with a null order_id.
        assert all(
            "isnull(order_id" in scan for scan in shuffled_scans if "__base" in scan
        )

    assert silver_table.fold()
    for change_no, snapshot in enumerate(snapshots):
        assert_rows(
            history.read_silver_as_of(warehouse, change_no).select(
                schema.SILVER_COLUMNS
            ),
            snapshot,
        )
    deliveries.merge_deliveries(warehouse, make_delivery_df(spark, 3, [order(5)]))
    assert silver_table.fold()
    assert_rows(
        history.get_orders_changed_since(warehouse, 2).select("order_id"), [(5,)]
    )
    for change_no in (-1, 1, 4):
        with pytest.raises(history.UnknownChangeError):
            history.read_silver_as_of(warehouse, change_no)


def test_history_queries_do_not_modify_unmerged_silver(spark, warehouse):
    table = warehouse.table(schema.SILVER)
    table.overwrite(make_silver_orders(spark, [order(1)]))
    assert history.get_latest_change_number(warehouse) == 0
    with pytest.raises(history.UnknownChangeError, match="nothing has been merged"):
        history.get_orders_changed_since(warehouse, 0)
    assert not table.is_defined_by_query()
