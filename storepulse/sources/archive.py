"""Read archived inputs and replay them in their original format."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.folders import StorageFolder
from storepulse.operators.ordered import running_sums
from storepulse.session import configure_session, materialize
from storepulse.sources.csv_export import HEADER, is_data_line
from storepulse.sources.csv_headers import is_non_blank

CSV_PART_BYTES = 64 * 1024 * 1024


class Archive:
    """A folder with one Parquet table per order input format."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def orders(self) -> DataFrame:
        """Read the full raw export, including duplicates and unparsed timestamps."""
        return self.spark.read.parquet(self.path("retail_orders"))

    def deliveries(self) -> DataFrame:
        """Read new, late and corrected orders, with `device_id` and a 1-based `delivery_no`."""
        return self.spark.read.parquet(self.path("order_increments"))

    def csv_lines(self) -> DataFrame:
        """Read an export as raw text lines: `line_id`, `file_name` and `line`."""
        return self.spark.read.parquet(self.path("order_csv_lines"))

    def messages(self) -> DataFrame:
        """Read captured hub messages: `message_id`, `hub_partition`, `enqueued_time` and `body`."""
        raw_df = self.spark.read.parquet(self.path("order_messages"))
        return raw_df.withColumn(
            "enqueued_time", F.col("enqueued_time").cast("timestamp")
        )


def restore_export(
    lines_df: DataFrame,
    folder: str,
    part_bytes: int = CSV_PART_BYTES,
    own_headers: bool = False,
) -> None:
    """Append archived lines to a folder as CSV files, in one `file_name=NAME` subfolder per export.

    Large exports are split into parts, each with a header, so no single task writes a whole export.
    With `own_headers`, the header is the export's first non-blank line, regardless of its content.
    Otherwise the standard order header is assumed, and all other lines are treated as data.
    """
    line = F.col("line")
    num_parts = F.ceil(F.sum(F.octet_length("line") + 1) / part_bytes)
    first_line = F.min_by("line", F.when(is_non_blank(line), F.col("line_id")))
    header = F.coalesce(first_line, F.lit("")) if own_headers else F.lit(HEADER)
    exports_df = materialize(
        lines_df.groupBy("file_name").agg(
            num_parts.alias("parts"), header.alias("header")
        )
    )
    headers_df = exports_df.select(
        "file_name",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.lit(None).cast("long").alias("line_id"),
        F.col("header").alias("line"),
    )
    data_df = (
        lines_df.join(exports_df, "file_name")
        .filter(is_data_line(line) & (line != F.col("header")))
        .withColumn("part", F.pmod(F.xxhash64("line_id"), "parts"))
        .select(*headers_df.columns)
    )
    _write_lines(headers_df.union(data_df), ["file_name", "part"], folder)


def restore_files(lines_df: DataFrame, folder: str) -> None:
    """Append archived lines to a folder byte for byte, as exactly one file per `file_name`."""
    _write_lines(lines_df, ["file_name"], folder)


def _write_lines(lines_df: DataFrame, partition_cols: list[str], folder: str) -> None:
    sorted_df = lines_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "line_id"
    )
    sorted_df.select(*partition_cols, "line").write.mode("append").partitionBy(
        *partition_cols
    ).text(folder)


def replay_export(
    lines_df: DataFrame, folder: StorageFolder, waves: int = 2
) -> Iterator[None]:
    """Restore exports in name order, split evenly into up to `waves` batches; yield after each."""
    names_df = running_sums(
        lines_df.select("file_name").distinct(), [], ["file_name"], {"n": F.lit(1)}
    )
    by_batch = names_df.groupBy(
        F.ceil(F.col("n") * waves / F.col("n_total")).alias("wave")
    )
    batch_starts = sorted(by_batch.agg(F.min("file_name")).filter("wave > 1").collect())
    boundaries = [F.lit(name) for _, name in batch_starts]
    folder.create()
    for batch_df in _split(lines_df, "file_name", boundaries):
        restore_export(batch_df, folder.path)
        yield


def replay_messages(
    messages_df: DataFrame, folder: StorageFolder, waves: int = 3
) -> Iterator[None]:
    """Write messages in enqueue order, in `waves` batches of similar size; yield after each."""
    fractions = [batch_no / waves for batch_no in range(1, waves)]
    quantiles = F.percentile_approx(
        F.unix_micros("enqueued_time"), fractions, accuracy=100
    )
    boundaries = [
        F.timestamp_micros(F.lit(micros))
        for micros in messages_df.agg(quantiles).first()[0] or []
    ]
    for batch_df in _split(messages_df, "enqueued_time", boundaries):
        batch_df.write.mode("append").parquet(folder.path)
        yield


def _split(
    df: DataFrame, column: str, boundaries: Sequence[Column]
) -> Iterator[DataFrame]:
    """Yield one DataFrame per range of `column`, split at the ascending `boundaries`."""
    remaining_df = df
    for boundary in boundaries:
        yield remaining_df.filter(F.col(column) < boundary)
        remaining_df = df.filter(F.col(column) >= boundary)
    yield remaining_df
