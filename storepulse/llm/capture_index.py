"""A two-level index that maps URLs to record locations in web archives.

Captures are sorted by a URL key with the host reversed, so that a site's pages are contiguous. They
are stored as text lines in gzip blocks. Each block file has a sparse sidecar index with the first
and last key of every block, and a Parquet manifest lists the files. A lookup binary-searches the
sparse index, reads only the blocks whose key range covers the key, and searches within those.
"""

from __future__ import annotations

import gzip
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.folders import StorageFolder
from storepulse.llm import files
from storepulse.llm.workers import (
    Batches,
    Columns,
    rows_to_columns,
    map_partitions,
    prepare_workers,
)

CAPTURES_PER_BLOCK = 1000
CAPTURE_COLUMNS = ("url_key", "file", "offset", "length")
CAPTURE_SCHEMA = "url_key string, file string, offset long, length long"
INDEX_FILE_SCHEMA = "first_key string, last_key string, name string"

_URL = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*)://)?(?:[^/?#@]*@)?(?P<host>\[[^\]]*\]|[^/?#:]*)"
    r"(?::(?P<port>[^/?#]*))?(?P<path>[^?#]*)(?:\?(?P<query>[^#]*))?"
)
_DEFAULT_PORTS = {("http", "80"), ("https", "443")}
_VISIBLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))


def escape_url(url: str) -> str:
    """Percent-encode all but visible ASCII, so that a URL cannot break a header or index line."""
    return quote(url, safe=_VISIBLE_ASCII)


def url_key(url: str | None) -> str:
    """`https://www.Example.com/a?y=1&x=2#top` becomes `com,example)/a?x=2&y=1`; null is `)/`."""
    parts = _URL.match(escape_url(url or "").lower())
    host = parts["host"].strip(".").removeprefix("www.")
    key = ",".join(reversed(host.split(".")))
    if parts["port"] and (parts["scheme"], parts["port"]) not in _DEFAULT_PORTS:
        key += f":{parts['port']}"
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{key}){parts['path'] or '/'}{query}"


def write_index(
    captures: DataFrame, folder: StorageFolder, block_size: int = CAPTURES_PER_BLOCK
) -> None:
    """Sort `captures` and write the index. The manifest is written last and commits the files."""
    sorted_captures = captures.repartitionByRange(
        *CAPTURE_COLUMNS
    ).sortWithinPartitions(*CAPTURE_COLUMNS)
    write = partial(_write_blocks, location=folder.path, block_size=block_size)
    map_partitions(sorted_captures, write, INDEX_FILE_SCHEMA).write.parquet(
        (folder / "files").path
    )


def find_captures(urls: DataFrame, folder: StorageFolder) -> DataFrame:
    """Return each capture that matches the key of any `url`, once. Unknown URLs yield no rows."""
    spark = folder.spark
    prepare_workers(spark)
    manifest = spark.read.schema(INDEX_FILE_SCHEMA).parquet((folder / "files").path)
    # The manifest has only one row per partition that wrote blocks.
    index_files = sorted(map(tuple, manifest.collect()))
    url_key_udf = F.arrow_udf(_url_keys, "string")
    keys = urls.select(
        url_key_udf(F.col("url").cast("string")).alias("url_key")
    ).distinct()
    locate = partial(_locate_blocks, location=folder.path, index_files=index_files)
    blocks = map_partitions(
        keys.sortWithinPartitions("url_key"), locate, CAPTURE_SCHEMA
    )
    # Repartition by block to avoid skew: the captures of a hot URL span many blocks.
    by_block = repartition_for_reads(blocks, F.col("offset"))
    return map_partitions(
        by_block, partial(_search_blocks, location=folder.path), CAPTURE_SCHEMA
    )


def repartition_for_reads(pointers: DataFrame, partition_key: Column) -> DataFrame:
    """Repartition file pointers by `file` and `partition_key`, and sort them by file and offset.

    A pointer is tiny compared to the data it references, so Spark must not coalesce these
    partitions by size.
    """
    num_partitions = int(pointers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pointers.repartition(
        num_partitions, "file", partition_key
    ).sortWithinPartitions("file", "offset")


def iter_rows(
    batch: pa.RecordBatch, columns: Sequence[str] = CAPTURE_COLUMNS
) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in columns))


def _url_keys(urls: pa.Array) -> pa.Array:
    return pa.array(map(url_key, urls.to_pylist()), pa.string())


def _write_blocks(
    batches: Batches, location: str, block_size: int
) -> Iterator[Columns]:
    blocks = batched(chain.from_iterable(map(iter_rows, batches)), block_size)
    if (first_block := next(blocks, None)) is None:
        return
    name = files.unique_part_name()
    block_index = []
    offset = 0
    with files.create(f"{location}/{name}.cdx.gz") as sink:
        for block in chain([first_block], blocks):
            lines = "".join(" ".join(map(str, capture)) + "\n" for capture in block)
            length = sink.write(gzip.compress(lines.encode(), 6, mtime=0))
            block_index.append((block[0][0], block[-1][0], offset, length))
            offset += length
    with files.create(f"{location}/{name}.idx") as sink:
        sink.write(json.dumps(block_index).encode())
    yield {
        "first_key": [block_index[0][0]],
        "last_key": [block_index[-1][1]],
        "name": [name],
    }


def _find_covering_spans(spans: Sequence[Sequence], key: str) -> Sequence[Sequence]:
    """Return the spans that cover `key`, given sorted `(first_key, last_key, ...)` spans."""
    first = bisect_left(spans, key, key=itemgetter(1))
    return spans[first : bisect_right(spans, key, first, key=itemgetter(0))]


def _locate_blocks(
    batches: Batches, location: str, index_files: list[tuple]
) -> Iterator[Columns]:
    @lru_cache(maxsize=4)
    def read_block_index(name: str) -> list[list]:
        with files.open_mapped(f"{location}/{name}.idx") as source:
            return json.loads(source.read())

    for batch in batches:
        blocks = [
            (key, name, offset, length)
            for key in batch["url_key"].to_pylist()
            for _, _, name in _find_covering_spans(index_files, key)
            for _, _, offset, length in _find_covering_spans(
                read_block_index(name), key
            )
        ]
        yield rows_to_columns(blocks, CAPTURE_COLUMNS)


def _search_blocks(batches: Batches, location: str) -> Iterator[Columns]:
    @lru_cache(maxsize=1)
    def read_block(name: str, offset: int, length: int) -> list[tuple]:
        with files.open_mapped(f"{location}/{name}.cdx.gz") as source:
            lines = (
                gzip.decompress(source.read_at(length, offset)).decode().splitlines()
            )
        return [
            (key, file, int(start), int(size))
            for key, file, start, size in map(str.split, lines)
        ]

    def search_block(key: str, *block_pointer) -> list[tuple]:
        captures = read_block(*block_pointer)
        first = bisect_left(captures, key, key=itemgetter(0))
        return captures[first : bisect_right(captures, key, first, key=itemgetter(0))]

    captures = (
        capture
        for batch in batches
        for row in iter_rows(batch)
        for capture in search_block(*row)
    )
    for chunk in batched(captures, 10 * CAPTURES_PER_BLOCK):
        yield rows_to_columns(chunk, CAPTURE_COLUMNS)
