"""Align incoming data with the schema of an existing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from storepulse.functions.columns import quote_identifier
from storepulse.sources import ddl

# Column identifying the load that appended each row.
LOAD_COLUMN = "stored_in_load"


class SchemaMismatch(ValueError):
    """Raised when a column is not in the table schema or has a different type."""


def align_to_schema(
    df: DataFrame, table_name: str, target_schema: StructType, merge_schema: bool
) -> tuple[DataFrame, list[StructField]]:
    """Return `df` in target column order, with nulls for missing columns, and any new fields."""
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for field in target_schema:
        target_type = field.dataType.simpleString()
        source_field = source_fields.pop(field.name.lower(), None)
        if not source_field:
            columns.append(ddl.null_column(field))
        elif (source_type := source_field.dataType.simpleString()) == target_type:
            columns.append(
                f"{quote_identifier(source_field.name)} AS {quote_identifier(field.name)}"
            )
        else:
            raise SchemaMismatch(
                f"{table_name}.{field.name} is {target_type}, not {source_type}"
            )
    new_fields = list(source_fields.values())
    if new_fields and not merge_schema:
        raise SchemaMismatch(
            f"{table_name} has no column {[field.name for field in new_fields]}"
        )
    return (
        df.selectExpr(
            *columns, *(quote_identifier(field.name) for field in new_fields)
        ),
        new_fields,
    )
