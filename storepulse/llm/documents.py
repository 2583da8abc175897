"""Shared helpers for document tables: text normalisation, row keys and row filtering."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, mapping null to the empty string and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. `lower` changes other letters too, but is far cheaper on pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text`, to avoid name collisions with operator columns."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def row_key() -> Column:
    """Return a join key that distinguishes rows by text even when ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return `row_key` and a `row` struct containing all input columns."""
    return docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_keys` on `row_key`, preserving all columns."""
    return (
        to_keyed_rows(docs)
        .join(excluded_keys.select("row_key"), "row_key", "left_anti")
        .select("row.*")
    )
