"""Hash and validate the records of WARC files, either uncompressed or gzipped per record.

Record boundaries are detected by their magic bytes rather than by declared lengths, so a task can
start at any offset and a corrupt record does not hide later ones. Each record extends to the start
of the next, so every byte of a file belongs to exactly one record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from dimwright.llm.file_blocks import file_blocks, open_files
from dimwright.llm.frames import Batches, Columns, map_batches

WARC_FILE_PATTERN = r"(?i)\.warc(\.gz)?$"

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MEMBER = re.compile(rb"\x1f\x8b\x08")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**20
_PEEK_BYTES = 2**10


def _is_compressed(path: str) -> bool:
    return path.lower().endswith(".gz")


def _find_record_starts(data: bytes, compressed: bool) -> Iterator[int]:
    for match in (_GZIP_MEMBER if compressed else _VERSION_LINE).finditer(data):
        head = data[match.start() : match.start() + _PEEK_BYTES]
        try:
            head = (
                zlib.decompressobj(wbits=31).decompress(head, 10)
                if compressed
                else head
            )
        except zlib.error:
            continue
        if _VERSION_LINE.match(head):
            yield match.start()


def _hash_records_in_range(
    file: pa.NativeFile, start: int, stop: int, compressed: bool
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, length and SHA-256 of each record that starts in the given byte range."""
    offset = None if start else 0
    digest = hashlib.sha256()
    size = file.size()
    for position in range(start, size, _READ_BYTES):
        if offset is None and position >= stop:
            return
        data = file.read_at(_READ_BYTES + _PEEK_BYTES, position)
        consumed = 0
        for boundary in _find_record_starts(data, compressed):
            if boundary >= _READ_BYTES or position + boundary == 0:
                continue
            digest.update(data[consumed:boundary])
            if offset is not None:
                yield offset, position + boundary - offset, digest.digest()
            if position + boundary >= stop:
                return
            offset = position + boundary
            digest = hashlib.sha256()
            consumed = boundary
        digest.update(data[consumed:_READ_BYTES])
    if offset is not None:
        yield offset, size - offset, digest.digest()


def _hash_blocks(batches: Batches, block_bytes: int) -> Iterator[Columns]:
    for row, file in open_files(batches):
        start = row["block"] * block_bytes
        records = list(
            _hash_records_in_range(
                file, start, start + block_bytes, _is_compressed(row["path"])
            )
        )
        file_columns = {name: [row[name]] * len(records) for name in ("root", "path")}
        yield file_columns | dict(zip(("offset", "length", "digest"), zip(*records)))


def hash_records(files: DataFrame, block_bytes: int) -> DataFrame:
    """Return the ``root``, ``path``, ``offset``, ``length`` and ``digest`` of each stored record.

    Records are hashed without decompression. Any bytes before a file's first record count as a
    record, as does an empty file.
    """
    return map_batches(
        file_blocks(files, block_bytes),
        partial(_hash_blocks, block_bytes=block_bytes),
        "root string, path string, offset long, length long, digest binary",
    )


def _is_valid_block(
    stream: pa.NativeFile, data: bytes, headers: dict[str, str]
) -> bool:
    """Return whether ``data`` and the rest of the stream match the declared length and digest."""
    algorithm, _, expected_digest = headers.get("warc-block-digest", "sha1:").partition(
        ":"
    )
    digest = hashlib.new(algorithm.replace("-", ""))
    remaining = int(headers["content-length"])
    while len(data) < remaining and (chunk := stream.read(_READ_BYTES)):
        digest.update(data)
        data, remaining = chunk, remaining - len(data)
    digest.update(data[:remaining])
    base32 = base64.b32encode(digest.digest()).decode().rstrip("=")
    digest_matches = expected_digest.upper().rstrip("=") in (
        "",
        base32,
        digest.hexdigest().upper(),
    )
    trailer = data[remaining:] + stream.read(len(_BLANK_LINE) + 1)
    return digest_matches and trailer == _BLANK_LINE


def _inspect_record(file: pa.NativeFile, row: dict) -> tuple[str | None, bool]:
    stream = file.get_stream(row["offset"], row["length"])
    headers = {}
    try:
        if _is_compressed(row["path"]):
            stream = pa.CompressedInputStream(stream, "gzip")
        head, _, data = stream.read(_READ_BYTES).partition(_BLANK_LINE)
        fields = (
            line.partition(":") for line in head.decode(errors="replace").split("\r\n")
        )
        headers = {name.lower(): value.strip() for name, _, value in fields}
        is_valid = bool(_VERSION_LINE.match(head)) and _is_valid_block(
            stream, data, headers
        )
    except (KeyError, ValueError):
        is_valid = False
    except OSError as error:
        # Arrow raises OSError for both corrupt gzip and I/O errors; I/O errors must fail the task.
        if not re.search("zlib|compress", str(error)):
            raise
        is_valid = False
    return headers.get("warc-target-uri"), is_valid


def _inspect_batches(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        uris, is_valid = zip(
            *(_inspect_record(file, row) for row, file in open_files([batch]))
        )
        yield {
            **dict(zip(batch.column_names, batch.columns)),
            "target_uri": uris,
            "sound": is_valid,
        }


def inspect_records(records: DataFrame) -> DataFrame:
    """Re-read records and add their ``target_uri`` and a ``sound`` validity flag.

    A record is valid if it matches its gzip checksum, declared length and block digest.
    """
    schema = f"{records.schema.toNullable().toDDL()}, target_uri string, sound boolean"
    return map_batches(records, _inspect_batches, schema)
