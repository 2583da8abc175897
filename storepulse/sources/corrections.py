"""Large merge-on-read tables whose write cost scales with the changed rows, however scattered.

Each table is a view over two others. `<name>__base` is bucketed and sorted by the key.
`<name>__corrections` stores each change as one load, committed by a single catalog statement. The
view returns the latest correction for each key, falling back to the base row. Once corrections
reach a threshold fraction of the base, they are compacted into it. Applying a correction is
idempotent, so every step can be interrupted at any point and retried.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.columns import as_column, quote_identifier
from storepulse.operators.change_feed import CHANGE_NO, IS_ADDED
from storepulse.operators.relational import union_by_name
from storepulse.sources import ddl
from storepulse.sources.buckets import LookupBatch, BucketSpec
from storepulse.sources.schemas import LOAD_COLUMN
from storepulse.sources.warehouse import Warehouse

COMPACTION_THRESHOLD_RATIO = 0.25
# Below this row count, merging corrections on read is cheaper than compacting them.
MIN_FOLD_ROWS = 1_000_000
LOADS_PER_BUNDLE = 100

_COMPACTED_CHANGE_PROPERTY = "folded_change"


class MergeOnReadTable:
    """A merge-on-read table with one row per value of `keys`, compared with null-safe equality.

    Columns in `hidden` are stored and returned by lookups, but excluded from the view.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        hidden: Sequence[str] = (),
    ):
        warehouse.require_session_catalog("stored corrections")
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.keys, self.hidden = list(keys), list(hidden)
        self.view = warehouse.table(name)
        self.base = warehouse.table(f"{name}__base")
        self.corrections = warehouse.table(f"{name}__corrections")

    def is_started(self) -> bool:
        """Return whether the view exists and has not been overwritten with a regular table."""
        return self.view.is_defined_by_query()

    def start(
        self, df: DataFrame, properties: Mapping[str, str], number: int = 0
    ) -> None:
        """Replace the table with `df`, as its snapshot after change `number`."""
        if self.is_started():
            # Replace the old view before its base, or readers would see a mix of old and new data.
            self.view.overwrite(df.drop(*self.hidden), replace_schema=True)
        buckets = BucketSpec.sized_for(self.spark, self.keys)
        self.base.overwrite(df, replace_schema=True, buckets=buckets)
        self.corrections.clear_loads(df.withColumn(IS_ADDED, F.lit(True)).schema)
        compacted_id = _format_load_id(number)
        self.view.define(
            self._query(compacted_id, self.hidden),
            {**properties, _COMPACTED_CHANGE_PROPERTY: compacted_id},
        )

    def last_change(self) -> int:
        """Return the number of the latest change visible in the table."""
        return _parse_change_number(
            max([self._folded(), *self.corrections.partitions()])
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for a materialized `keys_df`, without shuffling the base."""
        batch = LookupBatch.of(keys_df, self.keys)
        pending_df = self.spark.sql(self._pending(self._folded()))
        base_df = batch.matches_in(self.base.read()).withColumn(IS_ADDED, F.lit(True))
        versions = union_by_name([batch.matches_in(pending_df), base_df])
        return self._latest(versions).filter(IS_ADDED).drop(IS_ADDED)

    def apply(self, change: DataFrame, number: int | None = None) -> None:
        """Commit a change atomically, adding any new columns to the schema.

        For each key, `change` holds an added row, a removed row, or both; see `IS_ADDED`. `number`
        defaults to the next change number, but may be higher. An empty change consumes no number.
        """
        last_number = self.last_change()
        if number is not None and number <= last_number:
            raise ValueError(f"{self.view.name} already has change {number}")
        load_id = F.lit(_format_load_id(number or last_number + 1))
        self.corrections.append_loads(change, load_id, merge_schema=True)
        visible_df = self.corrections.read().drop(IS_ADDED, *self.hidden)
        if visible_df.columns != self.view.read().columns:
            self.view.define(self._query(self._folded(), self.hidden), {})
        self._tidy()

    def changes_after(self, number: int, numbered: bool = False) -> DataFrame | None:
        """Return all changes after `number` as written, or None if any are no longer retained."""
        load_ids = [
            _format_load_id(change_no)
            for change_no in range(number + 1, self.last_change() + 1)
        ]
        if not {*load_ids} <= {*self.corrections.partitions()}:
            return None
        changes_df = self.spark.table(self.corrections.sql).filter(
            F.col(LOAD_COLUMN).isin(load_ids)
        )
        if numbered:
            changes_df = changes_df.withColumn(
                CHANGE_NO, F.col(LOAD_COLUMN).try_cast("long")
            )
        return changes_df.drop(LOAD_COLUMN)

    def fold(self) -> bool:
        """Compact all pending corrections into the base, and return whether there were any.

        Their loads are retained until the next compaction, for in-flight queries and downstream
        tables.
        """
        compacted_id = self._folded()
        latest_id = _format_load_id(self.last_change())
        if compacted_id == latest_id:
            return False
        buckets = BucketSpec.sized_for(self.spark, self.keys)
        self.base.overwrite(
            self.spark.sql(self._query(compacted_id)),
            merge_schema=True,
            buckets=buckets,
        )
        self.view.define(
            self._query(latest_id, self.hidden), {_COMPACTED_CHANGE_PROPERTY: latest_id}
        )
        self.corrections.drop_loads(
            [
                load_id
                for load_id in self.corrections.partitions()
                if load_id <= compacted_id
            ]
        )
        return True

    def _tidy(self) -> None:
        """Compact if due; otherwise bundle old loads to limit the catalog's partition count."""
        compacted_id = self._folded()
        pending_df = self.spark.sql(self._pending(compacted_id))
        row_count = pending_df.count()
        if (
            row_count >= MIN_FOLD_ROWS
            and row_count >= COMPACTION_THRESHOLD_RATIO * self.base.read().count()
        ):
            self.fold()
            return
        unbundled_ids = [
            load_id
            for load_id in self.corrections.partitions()
            if load_id > compacted_id and load_id.isdigit()
        ]
        if len(unbundled_ids) >= 2 * LOADS_PER_BUNDLE:
            oldest_ids = unbundled_ids[:-LOADS_PER_BUNDLE]
            bundle_df = self._latest(
                pending_df.filter(F.col(LOAD_COLUMN).isin(oldest_ids))
            )
            self.corrections.append(bundle_df, f"{oldest_ids[-1]}-bundle")
            self.corrections.drop_loads(oldest_ids)

    def _folded(self) -> str:
        return self.view.properties()[_COMPACTED_CHANGE_PROPERTY]

    def _pending(self, compacted_id: str) -> str:
        return f"SELECT * FROM {self.corrections.sql} WHERE {LOAD_COLUMN} > {ddl.text(compacted_id)}"

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_first = F.desc_nulls_last(LOAD_COLUMN), F.desc(IS_ADDED)
        row_number = F.row_number().over(
            Window.partitionBy(*map(as_column, self.keys)).orderBy(*latest_first)
        )
        return (
            versions.withColumn("_age", row_number)
            .filter("_age = 1")
            .drop("_age", LOAD_COLUMN)
        )

    def _query(self, compacted_id: str, exclude_cols: Sequence[str] = ()) -> str:
        """Build the current snapshot query. Null keys are joined separately to allow bucket joins."""
        schema = self.corrections.read().drop(IS_ADDED, *exclude_cols).schema
        base_cols = self.base.read().columns
        keys = [quote_identifier(key) for key in self.keys]
        base_projection = ", ".join(
            (
                quote_identifier(field.name)
                if field.name in base_cols
                else ddl.null_column(field)
            )
            for field in schema
        )
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)

        def build_anti_join(condition: str, equality_op: str) -> str:
            join_condition = " AND ".join(
                f"base.{key} {equality_op} pending.{key}" for key in keys
            )
            return f"""
                SELECT {base_projection} FROM (SELECT * FROM {self.base.sql} WHERE {condition}) base
                ANTI JOIN ({self._pending(compacted_id)} AND {condition}) pending ON {join_condition}"""

        window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {LOAD_COLUMN} DESC, {IS_ADDED} DESC"
        return f"""
            {build_anti_join(keys_not_null, "=")}
            UNION ALL {build_anti_join(f"NOT ({keys_not_null})", "<=>")}
            UNION ALL SELECT {", ".join(map(quote_identifier, schema.names))}
            FROM (SELECT *, row_number() OVER ({window_spec}) AS _age FROM ({self._pending(compacted_id)}))
            WHERE _age = 1 AND {IS_ADDED}"""


def _format_load_id(number: int) -> str:
    return f"{number:010d}"


def _parse_change_number(load_id: str) -> int:
    return int(load_id.partition("-")[0])
