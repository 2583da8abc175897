"""Read and write web pages as WARC 1.1 archives with per-record gzip and a capture index.

Payloads are deduplicated: each is stored once, and other pages with the same payload get a revisit
record that refers to it. Page IDs are stored in the extension fields `WARC-Page-ID` and
`WARC-Refers-To-Page-ID`.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.folders import StorageFolder
from storepulse.llm import capture_index, files
from storepulse.llm.capture_index import (
    CAPTURE_COLUMNS,
    CAPTURE_SCHEMA,
    escape_url,
    iter_rows,
)
from storepulse.llm.documents import sanitize_text
from storepulse.llm.workers import (
    BATCH_BYTES,
    Batches,
    Columns,
    rows_to_columns,
    map_partitions,
)
from storepulse.session import materialize

COMPRESSION_LEVEL = 3
READ_SPAN_BYTES = 1024 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
UNKNOWN_URL = "urn:unknown"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long, "
    "payload_digest string, refers_to long, refers_to_url string"
)
RECORD_COLUMNS = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]


def write_archive(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    block_size: int = capture_index.CAPTURES_PER_BLOCK,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row and index the records by URL.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the lowest page ID gets the response record and the rest
    get revisit records. Smaller payloads are always responses. Null IDs sort last, and rows tied
    for the lowest ID are all responses. A null URL is written as `urn:unknown`. Empty input
    produces an empty archive.
    """
    folder = StorageFolder(pages_df.sparkSession, path)
    if (folder / "index").exists():
        raise FileExistsError(f"{path} already holds an archive")
    hashed_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("payload_key", F.unhex(F.sha2("payload", 256)))
    canonical_page = F.min(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url")
    )
    originals_df = materialize(
        hashed_df.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("payload_key")
        .agg(canonical_page.alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    records_df = hashed_df.join(originals_df, "payload_key", "left").select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("original.page_id")).alias("refers_to"),
        F.col("original.url").alias("refers_to_url"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_records, location=folder.path, date=date)
    captures_df = materialize(
        map_partitions(records_df, write_partition, CAPTURE_SCHEMA)
    )
    capture_index.write_index(captures_df, folder / "index", block_size)


def read_records(urls_df: DataFrame, path: str) -> DataFrame:
    """Read all records whose URL key matches an input `url`, using one range read per record.

    Response payloads are verified against their digests. Revisit records have a null `payload`
    but report the length and digest of the original payload.
    """
    folder = StorageFolder(urls_df.sparkSession, path)
    captures_df = capture_index.find_captures(urls_df, folder / "index")
    sorted_df = capture_index.repartition_for_reads(
        captures_df, F.floor(F.col("offset") / READ_SPAN_BYTES)
    )
    return map_partitions(
        sorted_df, partial(_read_records, location=folder.path), RECORD_SCHEMA
    )


def read_pages(urls_df: DataFrame, path: str) -> DataFrame:
    """Read `page_id`, `url` and `html` for the given URLs, resolving revisits to their payloads."""
    records_df = materialize(read_records(urls_df, path))
    revisits_df = records_df.filter(F.col("record_type") == "revisit").drop("payload")
    originals_df = (
        read_records(revisits_df.select(F.col("refers_to_url").alias("url")), path)
        .filter(F.col("record_type") == "response")
        .select(F.col("page_id").alias("refers_to"), "payload_digest", "payload")
        .dropDuplicates(["refers_to", "payload_digest"])
    )
    pages_df = records_df.filter(F.col("record_type") == "response").unionByName(
        revisits_df.join(originals_df, ["refers_to", "payload_digest"])
    )
    return pages_df.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return UNKNOWN_URL if url is None else escape_url(url)


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {_target_uri(url)} {digest} {date}').urn}>"


def _serialize_record(
    date: str, page_id, url, payload: bytes, refers_to, refers_to_url
) -> bytes:
    digest = _payload_digest(payload)
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, refers_to_url, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(refers_to_url),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def _write_records(batches: Batches, location: str, date: str) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    filename = f"{files.unique_part_name()}.warc.gz"
    offset = 0
    with files.create(f"{location}/{filename}") as sink:
        for batch in chain([first_batch], batches):
            captures = []
            for page_id, url, *content in iter_rows(batch, batch.schema.names):
                record = _serialize_record(date, page_id, url, *content)
                length = sink.write(gzip.compress(record, COMPRESSION_LEVEL, mtime=0))
                captures.append((capture_index.url_key(url), filename, offset, length))
                offset += length
            yield rows_to_columns(captures, CAPTURE_COLUMNS)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> tuple:
    fields, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _payload_digest(payload) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    def get_url_field(name: str) -> str | None:
        return None if fields.get(name) == UNKNOWN_URL else fields.get(name)

    return (
        get_int_field("WARC-Page-ID"),
        get_url_field("WARC-Target-URI"),
        fields["WARC-Type"],
        payload if is_response else None,
        len(payload) if is_response else int(http_headers["Content-Length"]),
        digest,
        get_int_field("WARC-Refers-To-Page-ID"),
        get_url_field("WARC-Refers-To-Target-URI"),
    )


def _read_records(batches: Batches, location: str) -> Iterator[Columns]:
    records, buffered_bytes = [], 0
    for filename, captures in groupby(
        chain.from_iterable(map(iter_rows, batches)), itemgetter(1)
    ):
        with files.open_mapped(f"{location}/{filename}") as source:
            for _, _, offset, length in captures:
                record = gzip.decompress(source.read_at(length, offset))
                records.append(_parse_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= BATCH_BYTES:
                    yield rows_to_columns(records, RECORD_COLUMNS)
                    records, buffered_bytes = [], 0
    yield rows_to_columns(records, RECORD_COLUMNS)
