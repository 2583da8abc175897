"""SQL fragments for the DDL statements that `Table` issues."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql.types import StructField

from storepulse.functions.columns import quote_identifier

# Namespaces the library's table properties to avoid collisions with Spark and user properties.
_PROPERTY_PREFIX = "storepulse."


def text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def columns(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in fields
    )


def null_column(field: StructField) -> str:
    return f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"


def partitioned_by(*keys: str) -> str:
    return f"PARTITIONED BY ({', '.join(f'{key} string' for key in keys)})"


def partition(values: Mapping[str, str]) -> str:
    return f"PARTITION ({', '.join(f'{key} = {text(value)}' for key, value in values.items())})"


def add_partitions(locations: Iterable[tuple[Mapping[str, str], str]]) -> str:
    specs = (f"{partition(values)} LOCATION {text(path)}" for values, path in locations)
    return "ADD " + " ".join(specs)


def drop_partitions(specs: Iterable[Mapping[str, str]]) -> str:
    return "DROP IF EXISTS " + ", ".join(map(partition, specs))


def build_current_versions_query(
    table: str, partition_col: str, version_col: str, versions: Mapping[str, str]
) -> str:
    """Build a query that selects the given version of each partition of `table`."""
    in_list = (
        ", ".join(text(f"{name}/{versions[name]}") for name in sorted(versions)) or "''"
    )
    is_current = f"{partition_col} || '/' || {version_col} IN ({in_list})"
    return f"SELECT * EXCEPT ({version_col}) FROM {table} WHERE {is_current}"


def parse_current_versions_query(query: str) -> tuple[str, dict[str, str]]:
    """Extract the table and versions from a query built by `build_current_versions_query`."""
    match = re.fullmatch(
        r"SELECT \* EXCEPT \(\w+\) FROM (.+) WHERE .+ IN \((.*)\)", query
    )
    if not match:
        raise ValueError("the name belongs to a view that this library did not make")
    return match[1], dict(re.findall(r"'([^'/]+)/(\w+)'", match[2]))


def property_name(key: str) -> str:
    return _PROPERTY_PREFIX + key


def properties(values: Mapping[str, str]) -> str:
    pairs = (
        f"{text(property_name(key))} = {text(value)}" for key, value in values.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})" if values else ""


def unset_properties(keys: Iterable[str]) -> str:
    return (
        f"UNSET TBLPROPERTIES ({', '.join(text(property_name(key)) for key in keys)})"
    )


def parse_properties(all_properties: Mapping[str, str]) -> dict[str, str]:
    """Return the library's table properties without their prefix; the inverse of `properties`."""
    return {
        key.removeprefix(_PROPERTY_PREFIX): all_properties[key]
        for key in all_properties
        if key.startswith(_PROPERTY_PREFIX)
    }
