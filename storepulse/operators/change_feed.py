"""Change data feed operators: compute net changes and reconstruct a table's prior state.

A feed has the columns of a keyed table plus `change_no` and `is_added`. For each key, a change
holds the removed row (pre-image), the added row (post-image), or both. Key matching is null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.columns import as_column
from storepulse.operators.relational import anti_join, prefilter_by_key, union_by_name
from storepulse.session import materialize

# True for a row that a change adds to the table, false for one that it removes.
IS_ADDED = "is_added"
CHANGE_NO = "change_no"


def compute_net_changes(
    feed: DataFrame, keys: Sequence[str], compare_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the net change per key: `action`, `changed_columns`, and `before` and `after` images.

    The action is `inserted`, `updated` or `deleted`, and a missing image is null. Only
    `compare_columns` (default: all) are compared; null equals null and NaN equals NaN. Keys with
    no net change, including those inserted and then deleted, are omitted.
    """
    if compare_columns is None:
        compare_columns = [
            name for name in feed.columns if name not in (*keys, CHANGE_NO, IS_ADDED)
        ]
    before, after = F.col("before"), F.col("after")
    diff_exprs = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in compare_columns
    )
    changed_columns = F.array_compact(F.array(*diff_exprs).cast("array<string>"))
    action = (
        F.when(before.isNull() & after.isNotNull(), "inserted")
        .when(before.isNotNull() & after.isNull(), "deleted")
        .when(F.size(changed_columns) > 0, "updated")
    )
    output_columns = (
        action.alias("action"),
        changed_columns.alias("changed_columns"),
        before,
        after,
    )
    return (
        _get_before_after_images(feed, keys)
        .select(*map(as_column, keys), *output_columns)
        .filter("action IS NOT NULL")
    )


def revert_changes(
    current_df: DataFrame, feed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Reconstruct the state of `current_df` before `feed` was applied.

    A bounded-size Bloom filter on the first key avoids shuffling rows known to be unchanged.
    """
    before_images_df = materialize(_get_before_after_images(feed, keys).drop("after"))
    unchanged_df, candidates_df = (
        prefilter_by_key(current_df, before_images_df, keys[0], passing)
        for passing in (False, True)
    )
    restored_df = before_images_df.filter(F.col("before").isNotNull()).select(
        "before.*"
    )
    return union_by_name(
        [unchanged_df, anti_join(candidates_df, before_images_df, keys), restored_df]
    )


def _get_before_after_images(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the pre-image of each key's first change and the post-image of its last change."""
    row = F.struct(*map(as_column, feed.drop(CHANGE_NO, IS_ADDED).columns))
    sequence_no = 2 * F.col(CHANGE_NO) + F.col(IS_ADDED).cast("int")
    return feed.groupBy(*map(as_column, keys)).agg(
        F.min_by(F.when(~F.col(IS_ADDED), row), sequence_no).alias("before"),
        F.max_by(F.when(F.col(IS_ADDED), row), sequence_no).alias("after"),
    )
