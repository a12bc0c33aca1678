"""Executor-side file access through Arrow file systems (local, HDFS, S3, GCS, Azure).

This module is pickled by value with each task, so executors do not need dimwright installed.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import cloudpickle

_MAX_CONCURRENT_FILES = 64


def open_folder(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and path."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location).rstrip("/")
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", location))
    return filesystem, path.rstrip("/")


def list_children(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """List each input directory under ``root``, yielding ``path`` and ``is_folder`` per entry."""
    filesystem, base_path = open_folder(root)
    schema = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_CONCURRENT_FILES):
            entries = [
                {
                    "path": f"{path}/{info.base_name}".lstrip("/"),
                    "is_folder": not info.is_file,
                }
                for path in batch["path"]
                .slice(start, _MAX_CONCURRENT_FILES)
                .to_pylist()
                for info in filesystem.get_file_info(
                    fs.FileSelector(f"{base_path}/{path}")
                )
                if info.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            yield pa.RecordBatch.from_pylist(entries, schema)


def read_contents(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Read each input file under ``root`` in full, yielding its ``path`` and ``file_bytes``."""
    filesystem, base_path = open_folder(root)

    def read_bytes(path: str) -> bytes:
        with filesystem.open_input_stream(
            f"{base_path}/{path}", compression=None
        ) as stream:
            return stream.read()

    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_CONCURRENT_FILES):
            paths = batch["path"].slice(start, _MAX_CONCURRENT_FILES)
            contents = pa.array(list(map(read_bytes, paths.to_pylist())), pa.binary())
            yield pa.record_batch([paths, contents], ["path", "file_bytes"])


def read_column_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the column ``names`` from the footer of the Parquet file at each ``uri``."""

    def read_footer_columns(uri: str) -> list[str]:
        filesystem, path = open_folder(unquote(uri) if uri.startswith("file:") else uri)
        return parquet.read_schema(path, filesystem=filesystem).names

    for batch in batches:
        names = pa.array(
            map(read_footer_columns, batch["uri"].to_pylist()), pa.list_(pa.string())
        )
        yield pa.record_batch([names], ["names"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
