"""Split files of any size into byte ranges and distribute them across tasks."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from dimwright.llm.frames import Batches, Columns, map_batches
from dimwright.sources.file_tree import list_files
from dimwright.sources.filesystem import HadoopFolder
from dimwright.sources.scratch import materialize_measured
from dimwright.sources.task_files import open_folder

_BYTES_PER_TASK = 128 * 2**20
_FILE_OPEN_COST_BYTES = 2**16


def list_matching_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``root`` and relative ``path`` of each file whose path matches a regex."""
    root = lit(HadoopFolder(spark, folder).qualified())
    return (
        list_files(spark, folder)
        .filter(col("path").rlike(pattern))
        .withColumn("root", root)
    )


def open_files(batches: Batches) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each row with the file at its ``root`` and ``path``, opened for random access."""
    filesystem_cache = {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["root"] not in filesystem_cache:
                filesystem_cache[row["root"]] = open_folder(row["root"])
            filesystem, base_path = filesystem_cache[row["root"]]
            with filesystem.open_input_file(f"{base_path}/{row['path']}") as file:
                yield row, file


def _read_file_sizes(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        sizes = [file.size() for _, file in open_files([batch])]
        yield {"root": batch["root"], "path": batch["path"], "size": sizes}


def file_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Return each block's ``root``, ``path``, file ``size`` and ``block`` number, repartitioned.

    An empty file has one block. Files are deduplicated, and null roots or paths are skipped.
    """
    paths = files.select("root", "path").dropna()
    file_sizes, metrics = materialize_measured(
        map_batches(
            paths, _read_file_sizes, "root string, path string, size long"
        ).distinct(),
        cost=F.sum(col("size") + _FILE_OPEN_COST_BYTES),
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, ceil((metrics["cost"] or 0) / _BYTES_PER_TASK))
    blocks = expr(f"explode(sequence(0L, greatest(size - 1, 0) DIV {block_bytes}))")
    return file_sizes.withColumn("block", blocks).repartition(n_partitions)
