"""Per-document token counts for flat token files that have no index.

Each file is a sequence of token ids with a separator after each document. Tasks scan its blocks for
separators independently. A prefix scan over per-block summaries then gives each block the number of
preceding documents and the end offset of the last one, which handles documents that span blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dimwright.functions.sql import record
from dimwright.llm.file_blocks import file_blocks, list_matching_files, open_files
from dimwright.llm.frames import Batches, Columns, map_batches
from dimwright.sources.scratch import materialize


def list_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``.bin`` files in a directory."""
    return list_matching_files(spark, directory, r"\.bin$")


def _find_separators(
    batches: Batches, separator: int, token_type: np.dtype, block_tokens: int
) -> Iterator[Columns]:
    width = token_type.itemsize
    for row, file in open_files(batches):
        offset, (file_tokens, trailing_bytes) = row["block"] * block_tokens, divmod(
            row["size"], width
        )
        data = file.read_at(
            min(block_tokens, file_tokens - offset) * width, offset * width
        )
        ends = offset + np.flatnonzero(np.frombuffer(data, token_type) == separator)
        is_last_block = 0 < row["size"] <= (offset + block_tokens) * width
        if is_last_block and (trailing_bytes or file_tokens - 1 not in ends[-1:]):
            ends = np.append(ends, file_tokens)
        if len(ends):
            yield {
                "root": [row["root"]],
                "path": [row["path"]],
                "block": [row["block"]],
                "file_tokens": [file_tokens],
                "n_ends": [len(ends)],
                "last_end": ends[-1:],
                "ends": [ends],
            }


def _prefix_scan(blocks: DataFrame, section_blocks: int) -> DataFrame:
    """Add ``ends_before`` and ``previous_end`` by scanning within and across file sections."""
    blocks = blocks.withColumn("section", expr(f"block DIV {section_blocks}"))
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    file_window = f"OVER (PARTITION BY root, path ORDER BY section {window_frame})"
    section_window = (
        f"OVER (PARTITION BY root, path, section ORDER BY block {window_frame})"
    )
    section_keys = ["root", "path", "section"]
    section_offsets = (
        blocks.groupBy(*section_keys)
        .agg(F.sum("n_ends").alias("n"), F.max("last_end").alias("last"))
        .selectExpr(
            *section_keys,
            f"sum(n) {file_window} AS carried",
            f"max(last) {file_window} AS carried_end",
        )
    )
    return blocks.join(section_offsets, section_keys).selectExpr(
        "*",
        f"coalesce(carried, 0) + coalesce(sum(n_ends) {section_window}, 0) AS ends_before",
        f"coalesce(max(last_end) {section_window}, carried_end, -1) AS previous_end",
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    *,
    token_type: str = "<u2",
    block_tokens: int = 2**21,
    section_blocks: int = 256,
) -> DataFrame:
    """Return one row per document in ``files``, a listing such as ``list_token_files`` returns.

    The result has the file's ``root`` and ``path``, ``doc_index`` and ``start`` (the document and
    token offsets within the file), ``n_tokens`` (excluding the separator) and ``terminated``.
    ``token_type`` is a NumPy dtype. Block and section sizes affect performance, not the result.

    Consecutive separators produce an empty document, and a document may span any number of blocks.
    Any data after a file's last separator, even a partial token, is an unterminated document. An
    empty file or an empty listing produces no rows. Duplicate files are counted once, rows with a
    null ``root`` or ``path`` are skipped, and other columns are ignored.
    """
    dtype = np.dtype(token_type)
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"No token of type {token_type} can be {separator}")
    block_ends = map_batches(
        file_blocks(files, block_tokens * dtype.itemsize),
        partial(
            _find_separators,
            separator=separator,
            token_type=dtype,
            block_tokens=block_tokens,
        ),
        "root string, path string, block long, file_tokens long, n_ends long, last_end long,"
        " ends array<long>",
    )
    start = "(1 + IF(i = 0, previous_end, ends[i - 1]))"
    document = record(
        doc_index="ends_before + i",
        start=start,
        n_tokens=f"stop - {start}",
        terminated="stop < file_tokens",
    )
    return _prefix_scan(materialize(block_ends), section_blocks).selectExpr(
        "root", "path", f"inline(transform(ends, (stop, i) -> {document}))"
    )
