"""Session settings, shared scratch space and concurrent job submission."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storepulse.folders import StorageFolder

REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # If enabled, Spark 4.1 treats a union of bucketed scans as bucketed and groups it incorrectly.
    "spark.sql.unionOutputPartitioning": "false",
}
MAX_CONCURRENT_ACTIONS = 8
# Target number of rows per task for sorts and aggregations.
TASK_ROWS = 1_000_000

ScratchFactory = Callable[[SparkSession], StorageFolder]

# Scratch folders created so far by the innermost active `materialize_and_cleanup` call.
_INTERMEDIATE_FOLDERS: ContextVar[list[StorageFolder] | None] = ContextVar(
    "intermediates", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("storepulse")
    if master:
        builder = builder.master(master)
    return configure_session(builder.config(map=dict(settings or {})).getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that the jobs require, notably UTC for day and month boundaries."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with `settings` overridden, without affecting concurrent work in `spark`."""
    new_session = spark.newSession()
    inherited_settings = new_session.conf.getAll
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if inherited_settings.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def create_sized_session(spark: SparkSession, rows: int) -> SparkSession:
    """Return a session with at least `rows` / `TASK_ROWS` partitions for file scans and shuffles.

    Spark splits scans by on-disk size, but orders are over ten times larger in memory. Partition
    counts are never lowered, and `spark` itself is returned if none needs to be raised.
    """
    num_partitions = math.ceil(rows / TASK_ROWS)
    default_parallelism = str(spark.sparkContext.defaultParallelism)
    conf_keys = "spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"
    current_counts = spark.conf.get(conf_keys[0], default_parallelism), spark.conf.get(
        conf_keys[1]
    )
    overrides = {
        key: str(num_partitions)
        for key, count in zip(conf_keys, current_counts)
        if int(count) < num_partitions
    }
    return clone_session(spark, overrides) if overrides else spark


def create_scratch_folder(spark: SparkSession, lasting: bool = False) -> StorageFolder:
    """Create a folder that all executors can access. It is removed when the application exits.

    Inside a `materialize_and_cleanup` call, it is removed when the call ends unless `lasting` is set.
    """
    folder = (
        StorageFolder(spark, _get_scratch_root(spark))
        / f"storepulse-{uuid.uuid4().hex}"
    )
    folder.create()
    folder.remove_on_exit()
    if (
        not lasting
        and (intermediate_folders := _INTERMEDIATE_FOLDERS.get()) is not None
    ):
        intermediate_folders.append(folder)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[ScratchFactory]:
    """Yield a factory like `create_scratch_folder` whose folders are removed when the block exits."""

    def create_folder(spark: SparkSession) -> StorageFolder:
        folder = create_scratch_folder(spark)
        exit_stack.callback(folder.remove)
        return folder

    with ExitStack() as exit_stack:
        yield create_folder


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="storepulse-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back in `spark`, or in its own session by default.

    Unlike a cache, the copy survives the loss of an executor, and its known size lets Spark
    decide whether to use a broadcast join.
    """
    return _write_and_reload(create_scratch_folder(spark or df.sparkSession), df)


@contextmanager
def materialize_temporarily(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` in the `spark` session and remove the copy when the block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield _write_and_reload(folder, df)
    finally:
        folder.remove()


def materialize_and_cleanup[**P](
    compute: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result, then remove its intermediate scratch folders."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        intermediate_folders: list[StorageFolder] = []
        call_context = copy_context()
        call_context.run(_INTERMEDIATE_FOLDERS.set, intermediate_folders)
        try:
            return materialize(call_context.run(compute, *args, **kwargs))
        finally:
            for folder in intermediate_folders:
                folder.remove()

    return wrapper


def _write_and_reload(folder: StorageFolder, df: DataFrame) -> DataFrame:
    path = (folder / "rows").path
    df.write.parquet(path)
    return folder.spark.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel[T](
    spark: SparkSession, tasks: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
