"""Audit the replicas of a web archive using Merkle trees.

Each file has its own tree. A leaf hashes, in order, the records that start in one offset range, and
each internal node hashes its children. Matching roots prove that a file's replicas are identical.
Otherwise, the audit traverses only the mismatched subtrees, down to the individual records.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, size

from dimwright.functions.sql import Sql, literal, map_lookup
from dimwright.llm.file_blocks import list_matching_files
from dimwright.llm.warc import WARC_FILE_PATTERN, hash_records, inspect_records
from dimwright.sources.filesystem import HadoopFolder
from dimwright.sources.scratch import materialize, materialize_measured


class MerkleForest(NamedTuple):
    """Materialized record hashes and tree levels (``node``, ``digest``), from leaves to roots."""

    records: DataFrame
    levels: list[DataFrame]
    leaf_bytes: int
    fan_out: int

    @property
    def roots(self) -> DataFrame:
        """Each file's root ``digest``, for use as its fixity value. Independent of other files."""
        return self.levels[-1].drop("node")


def _hash_parent_level(children: DataFrame, position: Sql, width: int) -> DataFrame:
    """Hash each ``width`` positions into a parent. A single child at 0 keeps its digest."""
    serialized = (
        "transform(children, child -> concat(child.at, ':', hex(child.digest)))"
    )
    digest = f"unhex(sha2(concat({width}, '/', array_join({serialized}, ',')), 256))"
    return (
        children.groupBy("root", "path", expr(f"{position} DIV {width} AS node"))
        .agg(
            expr(
                f"sort_array(collect_list(struct({position} AS at, digest))) AS children"
            )
        )
        .withColumn(
            "digest", expr(f"IF(children.at = array(0L), children[0].digest, {digest})")
        )
        .drop("children")
    )


def build_forest(
    files: DataFrame,
    *,
    leaf_bytes: int = 2**16,
    fan_out: int = 16,
    block_bytes: int = 2**25,
) -> MerkleForest:
    """Build a Merkle tree per WARC file (``root``, ``path``), reading blocks of ``block_bytes``.

    The file list is deduplicated, rows with nulls are skipped, and other columns are ignored.
    """
    records, metrics = materialize_measured(
        hash_records(files, block_bytes), end=F.max("offset")
    )
    levels = [materialize(_hash_parent_level(records, "offset", leaf_bytes))]
    last_node = (metrics["end"] or 0) // leaf_bytes
    while last_node:
        levels.append(materialize(_hash_parent_level(levels[-1], "node", fan_out)))
        last_node //= fan_out
    return MerkleForest(records, levels, leaf_bytes, fan_out)


def _mismatched_nodes(nodes: DataFrame, num_replicas: int) -> DataFrame:
    """Return nodes that are missing or differ in any replica, as parent keys for the next level."""
    return (
        nodes.groupBy("path", col("node").alias("parent"))
        .agg(
            expr(
                f"count(*) < {num_replicas} OR size(collect_set(digest)) > 1 AS disputed"
            )
        )
        .filter("disputed")
    )


def _filter_by_parents(df: DataFrame, parent_key: Sql, parents: DataFrame) -> DataFrame:
    df = df.withColumn("parent", expr(parent_key))
    return df.join(parents, ["path", "parent"], "left_semi").drop("parent")


def differing_records(forest: MerkleForest, num_replicas: int) -> DataFrame:
    """Return the records that are not present at the same offset in every replica.

    ``copies`` counts the replicas with the record at that offset, and ``moved`` is true if every
    replica has it somewhere in the file. Each level's mismatches are materialized so that Spark
    knows when they are small enough to broadcast, which avoids shuffling the level below.
    """
    mismatches = materialize(_mismatched_nodes(forest.levels[-1], num_replicas))
    for level in reversed(forest.levels[:-1]):
        children = _filter_by_parents(level, f"node DIV {forest.fan_out}", mismatches)
        mismatches = materialize(_mismatched_nodes(children, num_replicas))
    diff_df = materialize(
        _filter_by_parents(
            forest.records, f"offset DIV {forest.leaf_bytes}", mismatches
        )
        .withColumn("copies", expr("count(*) OVER (PARTITION BY path, offset, digest)"))
        .filter(col("copies") < num_replicas)
    )
    moved_flags = diff_df.groupBy("path", "digest").agg(
        (size(collect_set("root")) == num_replicas).alias("moved")
    )
    return diff_df.join(materialize(moved_flags), ["path", "digest"])


def audit_replicas(
    spark: SparkSession, replicas: Mapping[str, str], **options: int
) -> DataFrame:
    """Compare named replica folders of WARC files. ``options`` are passed to ``build_forest``.

    For each ``path`` and ``offset`` where they differ, return one row per ``replica`` with its
    record's ``length``, ``sha256`` and ``target_uri``, and a ``verdict``:

    - corrupt: the record fails its integrity checks, or the bytes cannot be parsed as a record;
    - missing: the replica lacks a valid record that another has, or lacks the whole file;
    - moved: every replica has the record, but bytes were deleted or inserted before it;
    - intact: it is valid and has more copies than any other valid version, so it can be used to
      repair the other replicas;
    - outvoted, disputed: it is valid, but another valid version has more copies (outvoted) or the
      same number (disputed).

    Identical or empty replicas produce no rows. An empty file counts as one corrupt record, and
    there is no size limit on records or files. Corruption shared by all replicas is not detected.
    """
    names = {
        HadoopFolder(spark, folder).qualified(): name
        for name, folder in replicas.items()
    }
    if len(names) < max(len(replicas), 2):
        raise ValueError(
            "An audit needs at least two replicas, each in a folder of its own"
        )
    files = reduce(
        DataFrame.union,
        (list_matching_files(spark, root, WARC_FILE_PATTERN) for root in names),
    )
    diff_df = differing_records(build_forest(files, **options), len(names))
    versions = (
        "collect_list(struct(root, length, digest, copies, moved, sound, target_uri))"
    )
    conflicts = (
        "filter(versions, v -> v.sound AND NOT v.moved AND v.digest <> own.digest)"
    )
    verdict = f"""CASE
        WHEN own IS NULL THEN IF(exists(versions, v -> v.sound AND NOT v.moved), 'missing', NULL)
        WHEN NOT own.sound THEN 'corrupt'
        WHEN own.moved THEN 'moved'
        WHEN own.copies < array_max({conflicts}.copies) THEN 'outvoted'
        WHEN own.copies = array_max({conflicts}.copies) THEN 'disputed'
        ELSE 'intact' END"""
    valid_uri = "array_min(filter(versions, v -> v.sound).target_uri)"
    return (
        inspect_records(diff_df.repartition(spark.sparkContext.defaultParallelism))
        .groupBy("path", "offset")
        .agg(expr(f"{versions} AS versions"))
        .withColumn("root", explode(expr(literal(list(names)))))
        .withColumn("own", expr("get(filter(versions, v -> v.root = root), 0)"))
        .selectExpr(
            "path",
            "offset",
            f"{map_lookup('root', names)} AS replica",
            f"{verdict} AS verdict",
            "own.length",
            "lower(hex(own.digest)) AS sha256",
            f"IF(own.sound, own.target_uri, coalesce({valid_uri}, own.target_uri)) AS target_uri",
        )
        .filter("verdict IS NOT NULL")
    )
