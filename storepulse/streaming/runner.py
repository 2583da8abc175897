"""Start streaming queries that write micro-batches to warehouse tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from storepulse.folders import StorageFolder
from storepulse.session import session_settings
from storepulse.sources.catalog_tables import CatalogTable
from storepulse.sources.maintenance import AnyTable
from storepulse.sources.warehouse import FILE_SINK, Table

LOADS_PER_FOLD = 100

# No stream here waits for a watermark to emit rows, so a batch without data would write nothing.
_QUERY_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# The file sink's metadata log, which lists the files committed by each batch.
_SINK_METADATA_DIR = "_spark_metadata"
# A query copies the session config on startup, so queries must not start concurrently.
_START_LOCK = threading.Lock()
_POLL_SECONDS = 1


def start(
    stream: DataFrame,
    target: AnyTable,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Call `write_batch` with each batch and its load id, checkpointing under `target`'s name.

    After a restart, Spark replays an uncommitted batch with the same rows and id, so processing
    is exactly-once as long as `write_batch` is idempotent.
    `state_partitions` overrides the session's shuffle partitions for a query with little state.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and not target.exists():
            raise RuntimeError(
                f"{target.name} is not in the catalog, but its stream has made progress; "
                "resuming needs the metastore of the earlier runs"
            )
        # Batch ids reset with a new checkpoint; the query id avoids collisions with existing loads.
        query_id = target.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_batch(batch, f"{query_id}-{batch_id:010d}")

    writer = (
        _build_stream_writer(stream, target, interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    settings = dict(_QUERY_SETTINGS)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _START_LOCK, session_settings(stream.sparkSession, settings):
        return writer.start()


def start_append_stream(
    stream: DataFrame,
    target: AnyTable,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
    views: Sequence[tuple[Table, str]] = (),
) -> StreamingQuery:
    """Append a stream to a dedicated table, exactly once, using Spark's file sink.

    Readers see only the files committed to the sink's metadata log. The catalog entry never
    changes and is recreated if missing, so resuming needs no persistent metastore. The same applies
    to `views`, each paired with its query over `target`. `partition_by` enables partition pruning.
    A table in another catalog is written through that catalog's sink and does not support views.
    """
    if isinstance(target, CatalogTable) and not views:
        target.create_schema()
    else:
        _register_sink(target, stream.schema, views)
    writer = _build_stream_writer(stream, target, interval)
    with _START_LOCK:
        return writer.toTable(
            target.sql, target.warehouse.table_format, "append", [*partition_by]
        )


def _register_sink(
    target: Table, schema: StructType, views: Sequence[tuple[Table, str]]
) -> None:
    target.warehouse.require_session_catalog("views of a stream")
    sink_folder = target.folder / "stream"
    for table in (target, *(view for view, _ in views)):
        if table.exists() and FILE_SINK not in table.properties():
            raise RuntimeError(
                f"{table.name} holds rows that this stream did not write"
            )
    if not target.exists():
        sink_folder.create()
        target.attach(sink_folder.path, schema, **{FILE_SINK: "true"})
    for view, query in views:
        if not view.exists():
            view.define(query, {FILE_SINK: "true"})
    # With a new checkpoint, the sink would skip the first batches as already committed.
    if (sink_folder / _SINK_METADATA_DIR).exists() and not _get_checkpoint_folder(
        target
    ).exists():
        raise RuntimeError(
            f"{target.name} has been written to, but its checkpoint is gone"
        )
    _get_checkpoint_folder(target).create()


class ChainedQuery:
    """Run two queries as one: append `stream` to `target`, and read `target` downstream.

    The downstream query sees only committed batches and can lag without blocking ingestion.
    Without an `interval`, all available data is ingested before `start_downstream` is called.
    """

    def __init__(
        self,
        stream: DataFrame,
        target: AnyTable,
        start_downstream: Callable[[DataFrame], StreamingQuery],
        interval: str | None = None,
    ):
        self.landing = start_append_stream(stream, target, interval)
        self._runs_on = bool(interval)
        try:
            if not self._runs_on:
                self.landing.awaitTermination()
            self.follower = start_downstream(target.spark.readStream.table(target.sql))
        except BaseException:
            self.landing.stop()
            raise

    def awaitTermination(self) -> None:
        """Block until both queries finish or one terminates early, and propagate any failure."""
        try:
            while not self.follower.awaitTermination(_POLL_SECONDS):
                if self._runs_on and not self.landing.isActive:
                    break
        finally:
            self.stop()
        self.landing.awaitTermination()

    def processAllAvailable(self) -> None:
        self.landing.processAllAvailable()
        self.follower.processAllAvailable()

    def stop(self) -> None:
        self.landing.stop()
        self.follower.stop()


def _get_checkpoint_folder(target: AnyTable) -> StorageFolder:
    return target.warehouse.root / "checkpoints" / target.name


def _build_stream_writer(
    stream: DataFrame, target: AnyTable, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.queryName(target.name).trigger(**trigger)
    return writer.option("checkpointLocation", _get_checkpoint_folder(target).path)


def append_batch(table: Table, batch: DataFrame, load_id: str) -> None:
    """Append a batch from `start` as one load, and periodically compact earlier loads.

    Without compaction, every batch would add a catalog partition. Each row is compacted only once.
    The current load keeps its id, since Spark may replay that batch but never an earlier one.
    """
    table.append(batch, load_id)
    query_id, _, batch_id = load_id.rpartition("-")
    if int(batch_id) > 0 and int(batch_id) % LOADS_PER_FOLD == 0:
        query_loads = (
            name for name in table.partitions() if name.rpartition("-")[0] == query_id
        )
        if earlier_loads := [name for name in query_loads if name < load_id]:
            table.fold_loads(earlier_loads, f"{earlier_loads[-1]}-folded")
