"""Tables outside the session catalog, written with Spark's `DataFrame.writeTo`.

The catalog manages file locations and commits, so this module never specifies a location or a
partition. Tables support overwrites, adding columns, appends and layout rewrites. Merges, selective
overwrites and streaming are also delegated to Spark, and work where the catalog supports them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from storepulse.functions.columns import quote_identifier
from storepulse.sources import ddl
from storepulse.sources.schemas import LOAD_COLUMN, align_to_schema

if TYPE_CHECKING:
    from storepulse.sources.warehouse import Warehouse

_LAYOUT_PROPERTY = "layout"


class CatalogTable:
    """A table in a catalog plugin. Its methods have the same semantics as those of `Table`."""

    def __init__(self, warehouse: Warehouse, schema: str, table: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = f"{schema}.{table}"
        self._table = table
        self._format = warehouse.table_format
        self._schema_sql = (
            f"{quote_identifier(warehouse.catalog)}.{quote_identifier(schema)}"
        )
        self._successor = f"{table}__next"
        self.sql = self._sibling(table)

    def exists(self) -> bool:
        # If only the successor exists, `_take_name` was interrupted after its drop. Finish the swap.
        if not self._is_listed(self._table) and self._is_listed(self._successor):
            self._rename(self._successor, self._table)
        return self._is_listed(self._table)

    def read(self) -> DataFrame:
        self.exists()
        return self.spark.table(self.sql).drop(LOAD_COLUMN)

    def is_partitioned(self) -> bool:
        return False

    def is_defined_by_query(self) -> bool:
        return False

    def table_format(self) -> str:
        return self._details().get("Provider", "").lower()

    def size(self) -> int | None:
        """Return the size of the current data in bytes, if the catalog reports it."""
        size_match = re.match(r"(\d+) bytes", self._details().get("Statistics", ""))
        return size_match and int(size_match[1])

    def properties(self) -> dict[str, str]:
        rows = (
            self._run(f"SHOW TBLPROPERTIES {self.sql}").collect()
            if self.exists()
            else []
        )
        return {
            key: value
            for key, value in ddl.parse_properties(dict(rows)).items()
            if value
        }

    def set_properties(self, properties: Mapping[str, str]) -> None:
        if properties:
            self._run(f"ALTER TABLE {self.sql} SET {ddl.properties(properties)}")

    def create_schema(self) -> None:
        self._run(f"CREATE NAMESPACE IF NOT EXISTS {self._schema_sql}")

    def overwrite(
        self,
        df: DataFrame,
        *,
        merge_schema: bool = False,
        replace_schema: bool = False,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Replace the data, schema and properties, atomically if the catalog supports staging.

        Other catalogs would drop the old table before writing, so the data goes to a staging table
        that is then swapped in. An interrupted swap is completed the next time the table is used.
        """
        exists = self.exists()
        if exists and not replace_schema:
            df, _ = align_to_schema(df, self.name, self.read().schema, merge_schema)
        self.create_schema()
        target = (
            self._table
            if not exists or self._replaces_atomically()
            else _generate_staging_name()
        )
        writer = df.writeTo(self._sibling(target)).using(self._format)
        # Some catalogs carry properties over to the new table, so clear the old values.
        for key, value in (
            dict.fromkeys(self.properties(), "") | dict(properties or {})
        ).items():
            writer = writer.tableProperty(ddl.property_name(key), value)
        writer.createOrReplace()
        if target != self._table:
            self._take_name(target)

    def append_loads(
        self, df: DataFrame, load_id: Column, *, merge_schema: bool = False
    ) -> list[str]:
        """Append all loads not yet in the table in one commit, and return their IDs."""
        if not self.exists():
            self.overwrite(df.limit(0))
        aligned_df, _ = align_to_schema(df, self.name, self.read().schema, merge_schema)
        existing_df = self.spark.table(self.sql)
        aligned_df, new_fields = align_to_schema(
            aligned_df.withColumn(LOAD_COLUMN, load_id),
            self.name,
            existing_df.schema,
            True,
        )
        load_ids_df = aligned_df.select(LOAD_COLUMN).distinct()
        new_ids_df = (
            load_ids_df.subtract(existing_df.select(LOAD_COLUMN))
            if LOAD_COLUMN in existing_df.columns
            else load_ids_df
        )
        if new_ids := sorted(row[0] for row in new_ids_df.collect()):
            self._before_change(new_fields)
            aligned_df.filter(F.col(LOAD_COLUMN).isin(new_ids)).writeTo(
                self.sql
            ).append()
        return new_ids

    def merge(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert one row per key in one commit, after adding any new columns.

        Key matching is null-safe. Matched rows are fully replaced: columns not in `df` become null.
        """
        aligned_df, new_fields = align_to_schema(
            df, self.name, self.read().schema, True
        )
        self._before_change(new_fields)
        key_conditions = (
            f"{self.sql}.{key} <=> incoming.{key}"
            for key in map(quote_identifier, keys)
        )
        writer = aligned_df.alias("incoming").mergeInto(
            self.sql, F.expr(" AND ".join(key_conditions))
        )
        writer.whenMatched().updateAll().whenNotMatched().insertAll().merge()

    def replace_where(self, df: DataFrame, condition: Column) -> None:
        """Overwrite rows matching `condition` with the matching rows of `df`, in one commit."""
        aligned_df, new_fields = align_to_schema(
            df, self.name, self.read().schema, False
        )
        self._before_change(new_fields)
        aligned_df.filter(condition).writeTo(self.sql).overwrite(condition)

    def rewrite(self, partition_dfs: Mapping[None, DataFrame], layout: str) -> None:
        if LOAD_COLUMN in self.spark.table(self.sql).columns:
            raise ValueError(
                f"{self.name} holds loads; leave its files to its own catalog"
            )
        self.overwrite(
            partition_dfs[None],
            properties=self.properties() | {_LAYOUT_PROPERTY: layout},
        )

    def has_layout(self, partition: None, layout: str) -> bool:
        return self.properties().get(_LAYOUT_PROPERTY) == layout

    def _before_change(self, new_fields: list[StructField]) -> None:
        if new_fields:
            self._run(f"ALTER TABLE {self.sql} ADD COLUMNS ({ddl.columns(new_fields)})")
        if _LAYOUT_PROPERTY in self.properties():
            self.set_properties({_LAYOUT_PROPERTY: ""})

    def _take_name(self, staging_name: str) -> None:
        """Swap in a fully written staging table.

        The old table is dropped only after the staging table has been renamed to the successor.
        """
        if self._is_listed(self._successor):
            self._rename(self._successor, _generate_staging_name())
        self._rename(staging_name, self._successor)
        self._run(f"DROP TABLE {self.sql}")
        self.exists()

    def _sibling(self, table: str) -> str:
        return f"{self._schema_sql}.{quote_identifier(table)}"

    def _is_listed(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._sibling(table))

    def _rename(self, table: str, new_name: str) -> None:
        self._run(
            f"ALTER TABLE {self._sibling(table)} RENAME TO {quote_identifier(new_name)}"
        )

    def _replaces_atomically(self) -> bool:
        statement = f"CREATE OR REPLACE TABLE {self.sql} USING {quote_identifier(self._format)} AS SELECT 1 x"
        return "AtomicReplaceTable" in self._run(f"EXPLAIN {statement}").first()[0]

    def _details(self) -> dict[str, str]:
        rows = self._run(f"DESCRIBE TABLE EXTENDED {self.sql}").collect()
        return {row.col_name: row.data_type for row in rows}

    def _run(self, statement: str) -> DataFrame:
        return self.spark.sql(statement)


def _generate_staging_name() -> str:
    return f"draft_{uuid.uuid4().hex}"
