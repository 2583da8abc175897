"""Catalog tables with atomic overwrites and appends, so a failed write is never visible.

Overwriting a file-based table in place deletes its data first. Here every write is staged in a new
folder and then committed by pointing the catalog at it. Readers see the old rows until the commit,
and a table can be overwritten with data read from itself. A single writer per table is assumed.

A table is unpartitioned (optionally bucketed), partitioned by load if it is append-only, or
partitioned by period if whole periods get replaced. A period-partitioned table is a view that
selects the current version of each partition from a backing table, so that a single statement
commits any number of partitions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from storepulse.folders import StorageFolder
from storepulse.functions.columns import ColumnOrName, as_column, quote_identifier
from storepulse.session import (
    configure_session,
    run_in_parallel,
    create_scratch_folder,
    create_sized_session,
)
from storepulse.sources import ddl
from storepulse.sources.buckets import BucketSpec
from storepulse.sources.catalog_tables import CatalogTable
from storepulse.sources.periods import PERIOD_FORMATS, format_period
from storepulse.sources.retention import VersionTracker
from storepulse.sources.schemas import LOAD_COLUMN, align_to_schema

PERIOD_COLUMN = "stored_in_period"
VERSION_COLUMN = "stored_in_version"
INITIAL_LOAD = "initial"
SESSION_CATALOG = "spark_catalog"
# Table property marking that a streaming file sink owns the data files and their metadata log.
FILE_SINK = "file_sink"
# Maximum rows per Parquet row group or ORC stripe, the smallest unit that a task can read.
BLOCK_ROWS = 250_000
_BLOCK_ROWS_OPTIONS = {
    "parquet": "parquet.block.row.count.limit",
    "orc": "orc.stripe.row.count",
}


class Warehouse:
    """The bronze, silver and gold schemas of one namespace, with their files under `root`.

    With namespace `shop`, the table `gold.monthly_sales` is `shop_gold.monthly_sales` in `catalog`.
    In the session catalog, `table_format` is a file source such as `parquet` or `orc`; in other
    catalogs, it is any format they support. `grain` is the granularity, `month` or `day`, of
    period-partitioned tables. Files that this instance wrote and later replaced are deleted after
    `retention`, which should exceed the duration of the longest query.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "",
        grain: str = "month",
        retention: timedelta = timedelta(hours=6),
        *,
        catalog: str = SESSION_CATALOG,
        table_format: str = "parquet",
    ):
        if grain not in PERIOD_FORMATS:
            raise ValueError(
                f"grain must be one of {sorted(PERIOD_FORMATS)}, not {grain!r}"
            )
        if catalog != SESSION_CATALOG and not spark.conf.get(
            f"spark.sql.catalog.{catalog}", None
        ):
            raise ValueError(f"the session has no catalog {catalog!r}")
        self.spark = configure_session(spark)
        self.root = StorageFolder(spark, root)
        self.namespace = namespace
        self.grain = grain
        self.catalog = catalog
        self.in_session_catalog = catalog == SESSION_CATALOG
        self.table_format = table_format.lower()
        self.versions = VersionTracker(spark, retention)

    @classmethod
    def temporary(
        cls, spark: SparkSession, grain: str = "month", **options: str
    ) -> Warehouse:
        """Create an empty warehouse in shared scratch space for the application's lifetime."""
        namespace = f"run_{uuid.uuid4().hex[:12]}"
        return cls(
            spark, create_scratch_folder(spark).path, namespace, grain, **options
        )

    def table(self, name: str) -> Table | CatalogTable:
        """Return a handle to the table `layer.name`, whether or not it exists yet."""
        layer, table = name.split(".")
        schema = f"{self.namespace}_{layer}" if self.namespace else layer
        return (Table if self.in_session_catalog else CatalogTable)(self, schema, table)

    def require_session_catalog(self, feature: str) -> None:
        if not self.in_session_catalog:
            raise ValueError(
                f"{feature} need the session's catalog, not {self.catalog!r}"
            )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_sized(self, name: str, max_rows: int | None = None) -> DataFrame:
        """Read a table via `create_sized_session`, for full-table sorts or aggregations.

        Counts the table unless `max_rows` gives an upper bound. Other catalogs plan their own
        scans, so their tables are read in the session that writes them.
        """
        df = self.read(name)
        if not self.in_session_catalog:
            return df
        sized_session = create_sized_session(
            self.spark, df.count() if max_rows is None else max_rows
        )
        if sized_session is self.spark:
            return df
        return sized_session.table(self.table(name).sql).drop(
            LOAD_COLUMN, PERIOD_COLUMN
        )

    def period_of(self, time_column: ColumnOrName) -> Column:
        """Return the period partition value for a date or timestamp column."""
        return format_period(as_column(time_column), self.grain)

    def periods_in(self, df: DataFrame, time_column: ColumnOrName) -> list[str]:
        """Collect the distinct periods in `df`. The result scales with date range, not row count."""
        return sorted(
            row[0]
            for row in df.select(self.period_of(time_column)).distinct().collect()
        )


@dataclass(frozen=True)
class _CatalogEntry:
    """Table metadata. If `versions` is set, the other fields describe the backing table."""

    sql: str
    location: str | None
    table_format: str
    kind: str
    partition_column: str | None
    buckets: BucketSpec | None
    properties: dict[str, str]
    versions: dict[str, str] | None


class Table:
    """An external, file-based table."""

    def __init__(self, warehouse: Warehouse, schema: str, table: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = f"{schema}.{table}"
        self._schema = schema
        self._table = table
        self._schema_sql = (
            f"{quote_identifier(warehouse.catalog)}.{quote_identifier(schema)}"
        )
        self.sql = self._sibling(table)
        self._successor_sql = self._sibling(f"{table}__next")

    @property
    def folder(self) -> StorageFolder:
        """The root folder for all versions of the table's files."""
        return self.warehouse.root / f"{self._schema}/{self._table}"

    # Reading

    def exists(self) -> bool:
        if self.spark.catalog.tableExists(self.sql):
            return True
        # Recover if `_take_name` was interrupted between dropping the table and the final rename.
        if self.spark.catalog.tableExists(self._successor_sql):
            self._rename(self._successor_sql, self._table)
            return True
        return False

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, dropping the partition column."""
        self.exists()
        df = self.spark.table(self.sql)
        if partitions is not None:
            partition_column = (
                PERIOD_COLUMN if PERIOD_COLUMN in df.columns else LOAD_COLUMN
            )
            df = df.filter(F.col(partition_column).isin(list(partitions)))
        return df.drop(LOAD_COLUMN, PERIOD_COLUMN)

    def is_partitioned(self) -> bool:
        return self.exists() and self._entry().partition_column is not None

    def is_by_period(self) -> bool:
        """Return whether the table is partitioned by period at the warehouse's grain."""
        return self.properties().get("grain") == self.warehouse.grain

    def is_defined_by_query(self) -> bool:
        return self.exists() and self._entry().kind == "VIEW"

    def buckets(self) -> BucketSpec | None:
        return self._entry().buckets

    def partitions(self) -> list[str]:
        """Return the partition values (load IDs or periods) in ascending order."""
        entry = self._entry() if self.exists() else None
        if entry is None or entry.partition_column != LOAD_COLUMN:
            return sorted(entry and entry.versions or ())
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.sql}").collect()
        return sorted(_parse_partition_value(row[0]) for row in partition_rows)

    def location(self, partition: str | None = None) -> str:
        """Return the current data location of an unpartitioned table or of one partition."""
        entry = self._entry()
        if partition is None:
            return entry.location
        return self._describe(
            f"{entry.sql} {_build_partition_clause(entry, partition)}"
        )["location"]

    def table_format(self) -> str:
        """Return the table's file format, as reported by the catalog."""
        return self._entry().table_format

    def properties(self) -> dict[str, str]:
        """Return the table properties that jobs set for the current data. Overwrites clear them."""
        return self._entry().properties if self.exists() else {}

    def superseded_folders(self) -> list[str]:
        """List the folders of old versions and uncommitted writes, for a retention job to delete.

        A run deletes only files that it wrote itself, so anything it leaves behind is listed here.
        """
        folder = self.folder
        active_locations = [
            self.location(partition) for partition in self.partitions() or [None]
        ]
        active_folders = {
            folder.child_holding(location) for location in active_locations if location
        }
        return [
            f"{folder.path}/{name}"
            for name in folder.subfolders()
            if name not in active_folders
        ]

    # Full overwrites

    def overwrite(
        self,
        df: DataFrame,
        *,
        merge_schema: bool = False,
        replace_schema: bool = False,
        period_from: str | None = None,
        buckets: BucketSpec | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create the table or replace all its rows.

        Columns are matched by name, and those missing from `df` are filled with nulls. New columns
        and type changes are rejected by default: `merge_schema` allows new columns, and
        `replace_schema` adopts the schema of `df` as is. With `period_from`, the table is
        partitioned by the period of that column, as `replace_periods` requires. Otherwise it can
        be bucketed with `buckets`.
        """
        properties = dict(properties or {})
        entry = self._entry() if self.exists() else None
        keeps_schema = entry and not (
            replace_schema and df.dtypes != self.read().dtypes
        )
        aligned_df, new_fields = (
            self._conform(df, merge_schema) if keeps_schema else (df, [])
        )
        if period_from:
            properties |= {"period_from": period_from, "grain": self.warehouse.grain}
            self._install_periods(
                aligned_df.schema,
                properties,
                self._stage_periods(aligned_df, period_from),
            )
            return
        staged_path = self._stage(aligned_df, buckets=buckets).path
        is_compatible = (
            keeps_schema and self._is_own_format(entry) and entry.buckets == buckets
        )
        if is_compatible and not entry.partition_column:
            if entry.properties:
                self._alter(ddl.unset_properties(entry.properties))
            self._add_columns(new_fields)
            self._alter(f"SET LOCATION {ddl.text(staged_path)}")
            self.set_properties(properties)
        else:
            self._install(aligned_df.schema, staged_path, properties, buckets=buckets)
        self.warehouse.versions.switched(
            self.name, {None: staged_path}, whole_table=True
        )

    def attach(
        self, path: str, schema: StructType | None = None, **properties: str
    ) -> None:
        """Point the table at existing data in the warehouse's format, without taking ownership."""
        location = StorageFolder(self.spark, path).path
        self.warehouse.versions.spare(location)
        schema = (
            schema or self.spark.read.load(location, self.warehouse.table_format).schema
        )
        self._install(schema, location, properties)

    def define(self, query: str, properties: Mapping[str, str]) -> None:
        """Define the table as a view. An existing query-defined view keeps its other properties."""
        if self.is_defined_by_query():
            self._run(f"ALTER VIEW {self.sql} AS {query}")
            self.set_properties(properties)
        else:
            self._install_view(f"{ddl.properties(properties)} AS {query}")
            self.warehouse.versions.switched(self.name, {}, whole_table=True)

    def set_properties(self, properties: Mapping[str, str]) -> None:
        if properties:
            entry = self._entry()
            kind = "VIEW" if entry.kind == "VIEW" else "TABLE"
            self._run(f"ALTER {kind} {entry.sql} SET {ddl.properties(properties)}")

    # Appending loads

    def clear_loads(self, schema: StructType) -> None:
        """Create or replace the table as an empty table partitioned by load."""
        self._install(schema, self.folder.path, loads={})
        self.warehouse.versions.switched(self.name, {}, whole_table=True)

    def append(
        self, df: DataFrame, load_id: str, *, merge_schema: bool = False
    ) -> bool:
        """Atomically append `df` as one load. Return False if `load_id` already exists."""
        if self._has_load(load_id):
            return False
        aligned_df, new_fields = (
            self._conform(df, merge_schema) if self.exists() else (df, [])
        )
        self._add_loads(
            aligned_df.schema, new_fields, {load_id: self._stage(aligned_df).path}
        )
        return True

    def append_loads(
        self, df: DataFrame, load_id: Column, *, merge_schema: bool = False
    ) -> list[str]:
        """Append several loads in a single pass over `df`, skipping those that already exist.

        Loads are committed one at a time in load ID order. Returns the appended load IDs.
        """
        aligned_df, new_fields = (
            self._conform(df, merge_schema) if self.exists() else (df, [])
        )
        pending_df = aligned_df.withColumn(LOAD_COLUMN, load_id).filter(
            ~F.col(LOAD_COLUMN).isin(self.partitions())
        )
        staged_paths = self._stage_partitions(pending_df, LOAD_COLUMN)
        if staged_paths or new_fields:
            self._add_loads(aligned_df.schema, new_fields, staged_paths)
        return list(staged_paths)

    def drop_loads(self, load_ids: Collection[str]) -> None:
        if load_ids:
            self._alter(
                ddl.drop_partitions({LOAD_COLUMN: load_id} for load_id in load_ids)
            )
            self.warehouse.versions.switched(self.name, dict.fromkeys(load_ids))

    def fold_loads(self, load_ids: Collection[str], compacted_id: str) -> None:
        """Atomically compact the given loads into a single load with few files.

        The original load IDs are discarded, so `append` no longer detects them as duplicates.
        """
        entry = self._writable_entry()
        df = self.read(load_ids)
        compacted = {compacted_id: self._stage(df.hint("rebalance")).path}
        unchanged = {
            name: self.location(name)
            for name in self.partitions()
            if name not in load_ids
        }
        self._install(
            df.schema, self.folder.path, entry.properties, unchanged | compacted
        )
        self.warehouse.versions.switched(self.name, dict.fromkeys(load_ids) | compacted)

    # Overwriting period partitions

    def partition_by_period(self, time_column: str) -> None:
        """Rewrite the table partitioned by period, unless it is already partitioned that way."""
        if not self.is_by_period():
            self.overwrite(
                self.read(), period_from=time_column, properties=self.properties()
            )

    def replace_periods(
        self, df: DataFrame, periods: Collection[str], *, merge_schema: bool = False
    ) -> None:
        """Overwrite the given partitions with `df`, leaving other partitions' files untouched.

        The change is atomic for readers, even if the call is interrupted.
        """
        if not self.is_by_period():
            raise ValueError(
                f"{self.name} is not partitioned by {self.warehouse.grain}"
            )
        aligned_df, new_fields = self._conform(df, merge_schema)
        staged_paths = self._stage_periods(aligned_df, self.properties()["period_from"])
        if unexpected_periods := staged_paths.keys() - set(periods):
            raise ValueError(
                f"rows fall outside the periods being replaced: {sorted(unexpected_periods)}"
            )
        self._switch_periods(dict.fromkeys(periods) | staged_paths, new_fields)

    # Optimizing file layout

    def rewrite(
        self, partition_dfs: Mapping[str | None, DataFrame], layout: str
    ) -> None:
        """Rewrite partitions to new files with the same rows. Use the key None if unpartitioned."""
        entry = self._writable_entry()
        if entry.buckets:
            raise ValueError(f"{self.name} is bucketed; only an overwrite changes that")
        write_tasks = (
            partial(self._stage, df, layout=layout) for df in partition_dfs.values()
        )
        staged_paths = dict(
            zip(
                partition_dfs,
                (folder.path for folder in run_in_parallel(self.spark, write_tasks)),
            )
        )
        if entry.versions is not None:
            self._switch_periods(staged_paths)
            return
        for name, path in staged_paths.items():
            self._alter(
                f"{_build_partition_clause(entry, name)} SET LOCATION {ddl.text(path)}"
            )
            self.warehouse.versions.switched(self.name, {name: path})

    def has_layout(self, partition: str | None, layout: str) -> bool:
        """Return whether the current files were written by `rewrite` with this layout."""
        return self.location(partition).endswith(f".{layout}")

    # Staging files

    def _conform(
        self, df: DataFrame, merge_schema: bool
    ) -> tuple[DataFrame, list[StructField]]:
        return align_to_schema(df, self.name, self.read().schema, merge_schema)

    def _stage(
        self,
        df: DataFrame,
        *partition_by: str,
        layout: str = "plain",
        buckets: BucketSpec | None = None,
    ) -> StorageFolder:
        """Write `df`, optionally partitioned, to a new staging folder not yet visible to readers."""
        staging = self.folder / f"{uuid.uuid4().hex}.{layout}"
        try:
            if buckets:
                buckets.write(
                    df, staging.path, self.warehouse.table_format, self._draft()
                )
            else:
                writer = df.write.partitionBy(*partition_by)
                if option := _BLOCK_ROWS_OPTIONS.get(self.warehouse.table_format):
                    writer = writer.option(option, BLOCK_ROWS)
                writer.save(staging.path, self.warehouse.table_format)
        except Exception:
            staging.remove()
            raise
        return staging

    def _stage_partitions(self, df: DataFrame, partition_column: str) -> dict[str, str]:
        staging = self._stage(df, partition_column)
        folder_names = [
            name
            for name in staging.subfolders()
            if name.startswith(f"{partition_column}=")
        ]
        return {
            _parse_partition_value(name): f"{staging.path}/{name}"
            for name in folder_names
        }

    def _stage_periods(self, df: DataFrame, time_column: str) -> dict[str, str]:
        rebalanced_df = df.withColumn(
            PERIOD_COLUMN, self.warehouse.period_of(time_column)
        ).hint("rebalance", PERIOD_COLUMN)
        return self._stage_partitions(rebalanced_df, PERIOD_COLUMN)

    # Catalog operations

    def _sibling(self, table: str) -> str:
        return f"{self._schema_sql}.{quote_identifier(table)}"

    def _draft(self, prefix: str = "draft") -> str:
        """Return a unique table name in this table's schema, creating the schema if needed."""
        schema_location = ddl.text(f"{self.warehouse.root.path}/{self._schema}")
        self._run(
            f"CREATE SCHEMA IF NOT EXISTS {self._schema_sql} LOCATION {schema_location}"
        )
        return self._sibling(f"{prefix}_{uuid.uuid4().hex[:12]}")

    def _run(self, statement: str) -> None:
        """Execute a DDL statement. All catalog changes go through this method."""
        self.spark.sql(statement)

    def _describe(self, target: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {target} AS JSON").head()[0]
        )

    def _entry(self) -> _CatalogEntry:
        identifier = self.sql
        metadata = self._describe(self.sql)
        versions = None
        if metadata["type"] == "VIEW" and not ddl.parse_properties(
            metadata.get("table_properties", {})
        ):
            identifier, versions = ddl.parse_current_versions_query(
                metadata["view_text"]
            )
            metadata = self._describe(identifier)
        bucket_keys = tuple(metadata.get("bucket_columns", ()))
        return _CatalogEntry(
            sql=identifier,
            location=metadata.get("location"),
            table_format=metadata.get("provider", "a view").lower(),
            kind=metadata["type"],
            partition_column=next(iter(metadata.get("partition_columns", [])), None),
            buckets=(
                BucketSpec(bucket_keys, int(metadata["num_buckets"]))
                if bucket_keys
                else None
            ),
            properties=ddl.parse_properties(metadata.get("table_properties", {})),
            versions=versions,
        )

    def _is_own_format(self, entry: _CatalogEntry) -> bool:
        return entry.table_format == self.warehouse.table_format

    def _writable_entry(self) -> _CatalogEntry:
        entry = self._entry()
        if not self._is_own_format(entry):
            raise ValueError(
                f"{self.name} is {entry.table_format}; only an overwrite changes that"
            )
        if FILE_SINK in entry.properties:
            raise ValueError(f"the files of {self.name} belong to its stream")
        return entry

    def _has_load(self, load_id: str) -> bool:
        if not self.is_partitioned():
            return False
        query = f"SHOW PARTITIONS {self.sql} {ddl.partition({LOAD_COLUMN: load_id})}"
        return bool(self.spark.sql(query).collect())

    def _alter(self, clause: str, target: str | None = None) -> None:
        self._run(f"ALTER TABLE {target or self.sql} {clause}")
        self.spark.catalog.refreshTable(target or self.sql)

    def _add_columns(
        self, fields: list[StructField], target: str | None = None
    ) -> None:
        if fields:
            self._alter(f"ADD COLUMNS ({ddl.columns(fields)})", target)

    def _add_loads(
        self,
        schema: StructType,
        new_fields: list[StructField],
        loads: Mapping[str, str],
    ) -> None:
        entry = self._writable_entry() if self.exists() else None
        if entry and entry.partition_column:
            self._add_columns(new_fields)
            for load_id, path in loads.items():
                self._alter(ddl.add_partitions([({LOAD_COLUMN: load_id}, path)]))
        else:
            # An unpartitioned table's folder becomes the initial load. A single file cannot be
            # a partition location, so it is restaged first.
            initial_load = {}
            if entry:
                current_location = StorageFolder(self.spark, entry.location)
                folder = (
                    current_location
                    if current_location.is_folder()
                    else self._stage(self.read())
                )
                initial_load[INITIAL_LOAD] = folder.path
            self._install(schema, self.folder.path, loads=initial_load | loads)
        self.warehouse.versions.switched(self.name, loads)

    def _create(
        self, identifier: str, fields: list[StructField], location: str, *clauses: str
    ) -> None:
        self.folder.create()
        source_clause = f"USING {quote_identifier(self.warehouse.table_format)} LOCATION {ddl.text(location)}"
        self._run(
            f"CREATE TABLE {identifier} ({ddl.columns(fields)}) {source_clause} {' '.join(clauses)}"
        )

    def _install(
        self,
        schema: StructType,
        location: str,
        properties: Mapping[str, str] | None = None,
        loads: Mapping[str, str] | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Register data files under the table's name, replacing any existing definition."""
        staging_table = self._draft()
        target = staging_table if loads or self.exists() else self.sql
        layout = (
            buckets.clause()
            if buckets
            else "" if loads is None else ddl.partitioned_by(LOAD_COLUMN)
        )
        self._create(
            target, schema.fields, location, layout, ddl.properties(properties or {})
        )
        if loads:
            specs = [({LOAD_COLUMN: load_id}, path) for load_id, path in loads.items()]
            self._alter(ddl.add_partitions(specs), staging_table)
        if target == staging_table:
            self._take_name(staging_table)

    def _install_view(self, definition: str) -> None:
        self._run(f"CREATE VIEW {(staging_view := self._draft())} {definition}")
        self._take_name(staging_view)

    def _install_periods(
        self,
        schema: StructType,
        properties: Mapping[str, str],
        staged_paths: Mapping[str, str],
    ) -> None:
        """Register staged period partitions in a new backing table and point the view at it."""
        entry = self._entry() if self.exists() else None
        backing_table = self._draft(f"{self._table}_")
        layout = ddl.partitioned_by(PERIOD_COLUMN, VERSION_COLUMN)
        self._create(
            backing_table,
            schema.fields,
            self.folder.path,
            layout,
            ddl.properties(properties),
        )
        query = ddl.build_current_versions_query(
            backing_table,
            PERIOD_COLUMN,
            VERSION_COLUMN,
            self._register(backing_table, staged_paths),
        )
        cleanup = None
        if entry and entry.versions is not None:
            self._run(f"ALTER VIEW {self.sql} AS {query}")
            cleanup = partial(self._run, f"DROP TABLE IF EXISTS {entry.sql}")
        else:
            self._install_view(f"AS {query}")
        self.warehouse.versions.switched(
            self.name, staged_paths, whole_table=True, cleanup=cleanup
        )

    def _switch_periods(
        self,
        staged_paths: Mapping[str, str | None],
        new_fields: Collection[StructField] = (),
    ) -> None:
        """Point the view at the staged period partitions, dropping periods mapped to None."""
        entry = self._writable_entry()
        # A call interrupted before its commit may already have added columns to the backing table.
        existing_columns = self.spark.table(entry.sql).columns if new_fields else []
        self._add_columns(
            [field for field in new_fields if field.name not in existing_columns],
            entry.sql,
        )
        unchanged = {
            name: version
            for name, version in entry.versions.items()
            if name not in staged_paths
        }
        versions = unchanged | self._register(entry.sql, staged_paths)
        query = ddl.build_current_versions_query(
            entry.sql, PERIOD_COLUMN, VERSION_COLUMN, versions
        )
        self._run(f"ALTER VIEW {self.sql} AS {query}")
        # Defer dropping the old versions, since queries started before the commit still read them.
        replaced_periods = entry.versions.keys() - unchanged.keys()
        old_specs = [
            {PERIOD_COLUMN: name, VERSION_COLUMN: entry.versions[name]}
            for name in replaced_periods
        ]
        cleanup = (
            partial(self._drop_versions, entry.sql, old_specs) if old_specs else None
        )
        self.warehouse.versions.switched(self.name, staged_paths, cleanup=cleanup)

    def _register(
        self, backing_table: str, staged_paths: Mapping[str, str | None]
    ) -> dict[str, str]:
        """Add period partitions to a backing table under a new version that no view selects yet."""
        version = uuid.uuid4().hex[:12]
        specs = [
            ({PERIOD_COLUMN: name, VERSION_COLUMN: version}, path)
            for name, path in staged_paths.items()
            if path
        ]
        if specs:
            self._alter(ddl.add_partitions(specs), backing_table)
        return {spec[PERIOD_COLUMN]: version for spec, _ in specs}

    def _drop_versions(self, backing_table: str, specs: list[dict[str, str]]) -> None:
        if self.spark.catalog.tableExists(backing_table):
            self._alter(ddl.drop_partitions(specs), backing_table)

    def _take_name(self, staging_table: str) -> None:
        """Swap in a staging table or view by renaming it. `exists` recovers an interrupted swap."""
        if not self.exists():
            self._rename(staging_table, self._table)
            return
        entry = self._entry()
        if entry.kind == "MANAGED":
            raise ValueError(
                f"{self.name} is a managed table; replacing it would delete its files"
            )
        if self.spark.catalog.tableExists(self._successor_sql):
            self._run(f"DROP {self._kind(self._successor_sql)} {self._successor_sql}")
        self._rename(staging_table, f"{self._table}__next")
        self._run(f"DROP {self._kind(self.sql)} {self.sql}")
        self.exists()
        if entry.versions is not None:
            self._run(f"DROP TABLE {entry.sql}")

    def _rename(self, identifier: str, table: str) -> None:
        self._run(
            f"ALTER {self._kind(identifier)} {identifier} RENAME TO {quote_identifier(self._schema)}.{quote_identifier(table)}"
        )

    def _kind(self, identifier: str) -> str:
        return "VIEW" if self._describe(identifier)["type"] == "VIEW" else "TABLE"


def _build_partition_clause(entry: _CatalogEntry, partition: str | None) -> str:
    if partition is None:
        return ""
    if entry.versions is None:
        return ddl.partition({LOAD_COLUMN: partition})
    return ddl.partition(
        {PERIOD_COLUMN: partition, VERSION_COLUMN: entry.versions[partition]}
    )


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])
