"""Change feed and time travel queries for silver.

Both are derived from the corrections that merges already store, so no snapshots are needed.
Change numbers restart at 1 after each rebuild of silver; 0 is the state before the first change.
History is retained back to the second most recent compaction, but does not extend past changes
that have been bundled together. Results must be consumed before the next merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from storepulse.operators.change_feed import compute_net_changes, revert_changes
from storepulse.schema import ORDER_COLUMNS, SILVER
from storepulse.sources.corrections import MergeOnReadTable
from storepulse.sources.warehouse import Warehouse

_KEY_COLUMNS = ["order_id"]


class UnknownChangeError(LookupError):
    """Raised when a change number does not exist or the changes after it are no longer retained."""


def get_latest_change_number(warehouse: Warehouse) -> int:
    """Return silver's latest change number, for use as a checkpoint in later history queries."""
    silver_table = MergeOnReadTable(warehouse, SILVER, _KEY_COLUMNS)
    return silver_table.last_change() if silver_table.is_started() else 0


def get_orders_changed_since(warehouse: Warehouse, change_number: int) -> DataFrame:
    """Return the net changes to silver after `change_number`, without scanning the base table.

    Orders that were resent with identical values are excluded.
    """
    return compute_net_changes(
        _read_change_feed(warehouse, change_number), _KEY_COLUMNS, ORDER_COLUMNS[1:]
    )


def read_silver_as_of(warehouse: Warehouse, change_number: int) -> DataFrame:
    """Read silver as of `change_number`. Columns added since then are null."""
    change_feed = _read_change_feed(warehouse, change_number)
    return revert_changes(warehouse.read(SILVER), change_feed, _KEY_COLUMNS)


def _read_change_feed(warehouse: Warehouse, change_number: int) -> DataFrame:
    silver_table = MergeOnReadTable(warehouse, SILVER, _KEY_COLUMNS)
    if not silver_table.is_started():
        raise UnknownChangeError(
            "nothing has been merged into silver since it was rebuilt"
        )
    latest_change = silver_table.last_change()
    if not 0 <= change_number <= latest_change:
        raise UnknownChangeError(
            f"silver has no change {change_number}; its latest is {latest_change}"
        )
    if (
        change_feed := silver_table.changes_after(change_number, numbered=True)
    ) is None:
        raise UnknownChangeError(
            f"the changes after {change_number} are no longer kept"
        )
    return change_feed
