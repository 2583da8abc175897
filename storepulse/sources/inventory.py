"""List files as a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.columns import ColumnOrName, as_column


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path`, `length` and `modification_time` of a folder's data files.

    File contents are not read. Empty files and names starting with `_` or `.` are skipped.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.select(
        "path", "length", F.col("modificationTime").alias("modification_time")
    )


def extract_source_name(path: ColumnOrName) -> Column:
    """Return the name of the export that the file at `path` belongs to.

    This is `NAME` for part files under a `file_name=NAME` folder, and the file name otherwise.
    """
    path = as_column(path)
    partition_value = F.regexp_extract(path, r"/file_name=([^/]+)/", 1)
    return F.when(partition_value != "", percent_decode(partition_value)).otherwise(
        F.substring_index(path, "/", -1)
    )


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URI or partition folder name."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
