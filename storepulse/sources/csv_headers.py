"""Read CSV files with differing headers, aligning columns by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.session import materialize, materialize_temporarily

# A quote inside a field is escaped by doubling it, and a backslash is a literal character.
FIELD_OPTIONS = {"escape": '"'}
FILE_OPTIONS = {**FIELD_OPTIONS, "header": "true", "recursiveFileLookup": "true"}

_NON_BLANK_PATTERN = r"[^\x00-\x20]"
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

NameNormaliser = Callable[[Column], Column]


class MissingColumnsError(ValueError):
    """Raised when a file's header is missing a required column."""


def is_non_blank(line: Column) -> Column:
    return line.rlike(_NON_BLANK_PATTERN)


def keep_original_name(name: Column) -> Column:
    return name


def to_snake_case(name: Column) -> Column:
    """Convert a name to snake case: `OrderID` and `Order ID` become `order_id`."""
    words = F.regexp_replace(F.trim(name), r"(?<=[a-z0-9])(?=[A-Z])", "_")
    return F.lower(F.regexp_replace(words, r"(?U)\W+", "_"))


def with_aliases(
    normalise: NameNormaliser, aliases: Mapping[str, str] | None
) -> NameNormaliser:
    """Wrap `normalise` to also resolve `aliases`, whose keys and values are normalised too."""

    def resolve_name(name: Column) -> Column:
        pairs = (
            (normalise(F.lit(old)), normalise(F.lit(new)))
            for old, new in (aliases or {}).items()
        )
        return F.coalesce(
            *(F.when(normalise(name) == old, new) for old, new in pairs),
            normalise(name),
        )

    return resolve_name


def read_by_headers(
    spark: SparkSession,
    path: str,
    normalise: NameNormaliser = F.lower,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read all fields as strings, naming columns by applying `normalise` to each file's header.

    A file's first non-blank line is its header, regardless of content, and later copies of that
    line are dropped. Names are matched case-insensitively. An empty name becomes `_c` plus its
    0-based position, and a duplicate is suffixed with `__` and its position. Empty fields and
    missing columns are null, and extra fields are dropped. If no file has a header, the result has
    no columns. Raises `MissingColumnsError` if a file lacks any of the `required` columns.

    Headers are matched in Spark, so there may be any number of them; only the column names reach
    the driver. Columns follow the order of the most common header, with any others at the end.
    """
    with (
        materialize_temporarily(spark, _read_header_lines(spark, path)) as files_df,
        materialize_temporarily(
            spark, _parse_header_layouts(files_df, normalise)
        ) as layouts_df,
    ):
        default_layout = layouts_df.orderBy(F.desc("files"), "header").first()
        if default_layout is None:
            return spark.range(0).select()
        if required:
            _check_required_columns(files_df, layouts_df, required)
        names_df = layouts_df.select(F.posexplode("names").alias("place", "name"))
        position_ranges = (
            names_df.groupBy("name").agg(F.min("place"), F.max("place")).collect()
        )
        extra_cols = sorted(
            (min_pos, name)
            for name, min_pos, _ in position_ranges
            if name not in default_layout.names
        )
        names = [*default_layout.names, *(name for _, name in extra_cols)]
        positions = F.transform(
            F.lit(names), lambda name: F.array_position("names", name) - 1
        )
        # Only files with a non-default header need a position lookup, and there are usually few.
        overrides_df = files_df.join(
            layouts_df.filter(F.col("header") != default_layout.header), "header"
        )
        overrides_df = materialize(
            overrides_df.select("file", "texts", positions.alias("places"))
        )

    positional_cols = [
        f"_{pos}"
        for pos in range(max(max_pos for _, _, max_pos in position_ranges) + 1)
    ]
    reader = spark.read.options(**FILE_OPTIONS).schema(
        ", ".join(f"{column} string" for column in positional_cols)
    )
    lines_df = reader.csv(path).select(
        _file_path_column(), F.array(*positional_cols).alias("fields")
    )
    raw_names = F.coalesce("texts", F.lit(default_layout.texts).cast("array<string>"))
    is_header = (F.slice("fields", 1, F.size(raw_names)) == raw_names) & F.array_max(
        raw_names
    ).isNotNull()

    def get_field(index: int) -> Column:
        default_pos = F.lit(index if index < len(default_layout.names) else -1)
        return F.get(
            "fields", F.coalesce(F.col("places")[index], default_pos).cast("int")
        )

    data_df = lines_df.join(overrides_df, "file", "left").filter(~is_header)
    return data_df.select(
        *(get_field(index).alias(name) for index, name in enumerate(names))
    )


def _check_required_columns(
    files_df: DataFrame, layouts_df: DataFrame, required: Sequence[str]
) -> None:
    missing = F.array_except(F.lit(list(required)), "names").alias("missing")
    invalid_df = (
        layouts_df.select("header", missing)
        .filter(F.size("missing") > 0)
        .join(files_df, "header")
    )
    if examples := invalid_df.orderBy("file").take(3):
        details = "; ".join(
            f"{row.file} lacks {', '.join(row.missing)}" for row in examples
        )
        raise MissingColumnsError(
            f"incomplete headers in {invalid_df.count()} of the files: {details}"
        )


def _file_path_column() -> Column:
    return F.col("_metadata.file_path").alias("file")


def _read_header_lines(spark: SparkSession, path: str) -> DataFrame:
    lines_df = spark.read.option("recursiveFileLookup", True).text(path)
    return (
        lines_df.filter(F.col("_metadata.file_block_start") == 0)
        .select(
            _file_path_column(), "value", F.monotonically_increasing_id().alias("place")
        )
        .filter(is_non_blank(F.col("value")))
        .groupBy("file")
        .agg(F.min_by("value", "place").alias("header"))
    )


def _parse_header_layouts(files_df: DataFrame, normalise: NameNormaliser) -> DataFrame:
    """Return each distinct `header` with its `files` count, raw `texts` and normalised `names`."""
    fields = F.regexp_extract_all(F.concat("header", F.lit(",")), F.lit(_FIELD_PATTERN))
    field = F.col("field")
    pos = F.col("place")
    name = F.col("name")
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    raw_name = F.nullif(
        F.when(field.rlike(r'(?s)^".*"\z'), unquoted).otherwise(field), F.lit("")
    )
    # Prefer mixed case: `OrderID` marks word boundaries, `ORDERID` doesn't, and `3DS` only seems to.
    is_mixed_case = (F.upper("text") != F.col("text")) & (
        F.lower("text") != F.col("text")
    )
    spelling = F.max(F.struct(is_mixed_case, "text")).over(
        Window.partitionBy(F.lower("text"))
    )
    normalised_name = F.coalesce(
        F.nullif(normalise(spelling["text"]), F.lit("")), F.concat(F.lit("_c"), pos)
    )
    is_duplicate = pos > F.min(pos).over(Window.partitionBy("header", "name"))
    return (
        files_df.groupBy("header")
        .agg(F.count("*").alias("files"))
        .select("*", F.posexplode(fields).alias("place", "field"))
        .withColumn("text", raw_name)
        .withColumn("name", normalised_name)
        .withColumn(
            "name", F.when(is_duplicate, F.concat_ws("__", name, pos)).otherwise(name)
        )
        .groupBy("header", "files")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "text", "name"))).alias(
                "fields"
            )
        )
        .selectExpr("header", "files", "fields.text AS texts", "fields.name AS names")
    )
