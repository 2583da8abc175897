"""Table upserts that rewrite only the affected period partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from storepulse.operators.relational import anti_join, union_by_name
from storepulse.sources.warehouse import Table


def upsert(
    table: Table, keys: Sequence[str], updates_df: DataFrame, time_column: str
) -> None:
    """Upsert rows by `keys`, which must include `time_column`, creating the table if needed."""
    if not table.exists():
        table.overwrite(updates_df, period_from=time_column)
    elif periods := table.warehouse.periods_in(updates_df, time_column):
        unchanged_df = anti_join(table.read(periods), updates_df, keys)
        table.replace_periods(
            union_by_name([unchanged_df, updates_df]), periods, merge_schema=True
        )
