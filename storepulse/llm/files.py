"""Helpers for custom-format files that tasks read and write directly on shared storage.

Every task attempt writes to a unique file name, and a file becomes visible only once a table
committed by Spark references it. A failed or retried task leaves at worst an orphaned file.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def unique_part_name() -> str:
    return f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:16]}"


def create(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_mapped(uri: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping if local and range reads otherwise."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
