"""Helpers for building small test corpora. All text in these tests is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.session import create_local_df

Rows = Sequence[Sequence]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key text_hash digest hash lines dropped score raw features node size shard segment "
    "count kept_text"
).split()
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnrstvz" for vowel in "aeio"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


BOILERPLATE = "Subscribe to our Newsletter for more"
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, "?!"),
    (5, f"{BOILERPLATE}\nonly in five\n{BOILERPLATE}"),
    (5, f"{BOILERPLATE}\nonly in five\n{BOILERPLATE}"),
    (5, "the same id with another text"),
    (6, f"  {BOILERPLATE.upper()}\r\nÄrger über Straßen, 日本語 😀 it's 42\n"),
    (7, f"\x0b{BOILERPLATE}\t"),
    (8, "ÄRGER"),
    (9, "ärger"),
    (10, "äRGER"),
    (None, f"{BOILERPLATE}\nwithout an id"),
    (None, "ärger"),
    (None, None),
    (-3, "a\x00b <|endoftext|> c   d\x1c\x1d e"),
    (2**62, "\n".join(generate_text(line, 100) for line in range(600))),
    (11, "x" * 30_000),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, plus columns that collide with internal names."""
    df = create_local_df(spark, rows, "doc_id long, text string")
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(folder: Path, docs: Rows, items: Rows = (), labels: Rows = ()) -> str:
    def write_table(name: str, rows: Rows, **types: pa.DataType) -> None:
        records = [dict(zip(types, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(types)), folder / f"{name}.parquet"
        )

    int_type, str_type = pa.int64(), pa.string()
    doc_rows = [(*row, None, len(row[1] or ""), "extra") for row in docs]
    write_table(
        "documents",
        doc_rows,
        doc_id=int_type,
        text=str_type,
        source=str_type,
        n_chars=int_type,
        row=str_type,
    )
    write_table("benchmark", items, item_id=int_type, text=str_type)
    write_table("labels", labels, doc_id=int_type, toxic=pa.int32())
    write_table(
        "pages",
        [(*row, None) for row in docs],
        page_id=int_type,
        html=str_type,
        url=str_type,
    )
    return str(folder)


def read_rows(corpus: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{corpus}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def run_sql(corpus: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()
