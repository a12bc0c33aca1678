"""Recursively list and read whole files from a folder tree.

Spark's built-in file sources skip empty files and names that start with '_' or '.', which would
silently drop such uploads. Instead, Spark tasks list the tree breadth-first.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index

from dimwright.functions.sql import literal
from dimwright.operators.sizing import clamp_partition_count
from dimwright.sources.filesystem import HadoopFolder
from dimwright.sources.scratch import materialize_measured
from dimwright.sources.task_files import list_children, read_contents

PATHS_PER_TASK = 1000


def _repartition_paths(paths_df: DataFrame, path_count: int) -> DataFrame:
    """Repartition based on the number of paths, since each requires a file system call."""
    num_partitions = clamp_partition_count(
        paths_df.sparkSession, path_count // PATHS_PER_TASK
    )
    return paths_df.repartition(num_partitions, "path")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list each file's ``path`` relative to ``root``, partitioned across tasks."""
    list_entries = partial(list_children, root=HadoopFolder(spark, root).qualified())
    folders_df = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    files_by_level, file_count = [], 0
    while True:
        entries_df, counts = materialize_measured(
            folders_df.mapInArrow(list_entries, "path string, is_folder boolean"),
            folders=expr("count_if(is_folder)"),
            files=expr("count_if(NOT is_folder)"),
        )
        files_by_level.append(entries_df.filter("NOT is_folder").select("path"))
        file_count += counts["files"]
        if not counts["folders"]:
            return _repartition_paths(
                reduce(DataFrame.union, files_by_level), file_count
            )
        folders_df = _repartition_paths(
            entries_df.filter("is_folder"), counts["folders"]
        )


def read_files(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """Return path, file_name and file_bytes for files ending in ``suffix`` (case-insensitive)."""
    read_batches = partial(read_contents, root=HadoopFolder(spark, root).qualified())
    return (
        list_files(spark, root)
        .filter(f"endswith(lower(path), {literal(suffix.lower())})")
        .mapInArrow(read_batches, "path string, file_bytes binary")
        .withColumn("file_name", substring_index("path", "/", -1))
    )
