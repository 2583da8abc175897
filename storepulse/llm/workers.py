"""Helpers for running Arrow transforms on executors with bounded batch sizes."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storepulse.session import create_scratch_folder

BATCH_BYTES = 8 * 1024 * 1024
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_app_ids: set[str] = set()

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]


def prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes and make this package importable on the executors."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    sc = spark.sparkContext
    if sc.applicationId in _prepared_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            zip_file.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    folder = create_scratch_folder(spark, lasting=True)
    sc.addPyFile(folder.add_file(f"{_PACKAGE_DIR.name}.zip", buffer.getvalue()))
    _prepared_app_ids.add(sc.applicationId)


@lru_cache(maxsize=1)
def get_worker_cached[T](build: Callable[..., T], *arguments: Hashable) -> T:
    """Return `build(*arguments)`, cached in the Python worker until a task no longer needs it."""
    return build(*arguments)


def _clear_worker_cache() -> None:
    if get_worker_cached.cache_info().currsize:
        get_worker_cached.cache_clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


def map_partitions(
    df: DataFrame,
    transform: Callable[[Batches], Iterable[Columns]],
    ddl: str,
    uses_resident: bool = False,
) -> DataFrame:
    """Apply `transform` to each partition's batches. It must yield column dicts matching `ddl`.

    Unless `uses_resident` is set, each task first clears the `get_worker_cached` cache.
    """
    prepare_workers(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def process_partition(batches: Batches) -> Batches:
        if not uses_resident:
            _clear_worker_cache()
        for columns in transform(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, schema)
        # Workers are reused across tasks and would otherwise retain freed memory the JVM needs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, ddl)


def map_batches(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Like `map_partitions`, but apply `transform` to each batch independently."""
    return map_partitions(df, lambda batches: map(transform, batches), ddl)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def rows_to_columns(rows: list[tuple], column_names: Iterable[str]) -> Columns:
    return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
