"""Partition vectors into overlapping clusters that each fit in one task.

Oversized shards are split recursively with k-means. Centroids are fitted inside tasks on a bounded
sample, and every vector is then assigned. A vector's primary (``is_home``) copy goes to its nearest
centroid and replicas go to the next nearest, so that neighbours across a boundary share a shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, pmod, xxhash64

from dimwright.llm.arrays import columns, pack_lists, mix64, unpack_lists
from dimwright.llm.frames import Batches, Columns, map_groups, stream_groups
from dimwright.operators.skew import lookup_join
from dimwright.sources.scratch import materialize, materialize_measured

MAX_CENTROIDS = 64
SAMPLES_PER_CENTROID = 100
"""Approximate number of vectors sampled per centroid when fitting a shard's centroids."""

_ASSIGNMENT_COLUMNS = ("shard", "vec_id", "is_home", "copies", "vector")
_KMEANS_ITERATIONS = 8
_ROWS_PER_TASK = 20_000


def get_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Return ``vector`` as L2-normalized rows. It is shuffled as is, often at half the size."""
    raw = (
        unpack_lists(batch["vector"])[0].reshape(batch.num_rows, -1).astype(np.float64)
    )
    scaled = raw / np.abs(raw).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _centroid_distances(
    batch: pa.RecordBatch, centroids: np.ndarray, level: int
) -> np.ndarray:
    """Return squared distances minus a constant, with jitter so identical vectors can be split."""
    jitter = mix64(
        mix64(batch["vec_id"].to_numpy() ^ level)[:, None]
        + mix64(np.arange(len(centroids)))
    )
    return (
        (centroids**2).sum(axis=1)
        - 2 * get_unit_vectors(batch) @ centroids.T
        + jitter * 2.0**-96
    )


def _fit_centroids(sample: pa.RecordBatch, level: int) -> Columns:
    vectors = get_unit_vectors(sample)
    n_centroids = sample["n_centres"][0].as_py()
    centroids = np.resize(vectors, (n_centroids, vectors.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        members = (
            _centroid_distances(sample, centroids, level).argmin(axis=1)
            == np.c_[:n_centroids]
        )
        non_empty = members.any(axis=1)
        centroids[non_empty] = (
            members[non_empty] @ vectors / members[non_empty].sum(axis=1, keepdims=True)
        )
    flattened = pack_lists(centroids.ravel(), np.array([0, centroids.size]))
    return {
        "shard": sample["shard"][:1],
        "blocks": sample["blocks"][:1],
        "centres": flattened,
    }


def _assign_to_centroids(parts: Batches, overlap: int, level: int) -> Iterator[Columns]:
    """Assign vectors to their nearest centroids. The first row holds the flattened centroids."""
    first_batch = next(parts)
    for batch in filter(len, chain([first_batch[1:]], parts)):
        centroids = unpack_lists(first_batch["centres"][:1])[0].reshape(
            -1, len(batch["vector"][0])
        )
        shard, is_home = columns(batch, "shard", "is_home")
        nearest = np.argsort(_centroid_distances(batch, centroids, level), axis=1)
        row, rank = np.nonzero(
            np.arange(overlap) < np.where(is_home, overlap, 1)[:, None]
        )
        yield {
            "shard": mix64(shard[row]).view(np.int64) ^ nearest[row, rank],
            "is_home": is_home[row] & (rank == 0),
            **{name: batch[name].take(row) for name in ("vec_id", "copies", "vector")},
        }


def _split_shards(df: DataFrame, overlap: int, level: int) -> DataFrame:
    id_hash = xxhash64("vec_id", lit(level))
    sample = df.filter(pmod(id_hash, "size") < col("n_centres") * SAMPLES_PER_CENTROID)
    fit = partial(_fit_centroids, level=level)
    centroids = map_groups(
        sample,
        ["shard"],
        fit,
        "shard long, blocks long, centres array<double>",
        order=[id_hash],
    ).selectExpr("shard", "centres", "explode(sequence(0, blocks - 1)) AS block")
    blocks = df.select(*_ASSIGNMENT_COLUMNS, pmod(id_hash, "blocks").alias("block"))
    return stream_groups(
        blocks.unionByName(centroids, allowMissingColumns=True),
        ["shard", "block"],
        partial(_assign_to_centroids, overlap=overlap, level=level),
        df.select(*_ASSIGNMENT_COLUMNS).schema.toNullable().toDDL(),
        order=[asc_nulls_first("vec_id")],
    )


def assign_overlapping_shards(
    vectors: DataFrame, shard_size: int, overlap: int
) -> DataFrame:
    """Assign every ``vec_id`` to shards of at most ``shard_size`` rows from a single ``space``."""
    assigned = vectors.selectExpr(
        "space AS shard", "vec_id", "true AS is_home", "copies", "vector"
    )
    finalized = []
    for level in count():
        oversized, metrics = materialize_measured(
            assigned.groupBy("shard")
            .agg(F.count("*").alias("size"))
            .filter(col("size") > shard_size)
            .selectExpr(
                "*",
                f"least(ceil(1.4D * {overlap} * size / {shard_size}), {MAX_CENTROIDS}) AS n_centres",
                f"ceil(size / {_ROWS_PER_TASK}) AS blocks",
            ),
            shards=F.count("*"),
        )
        if not metrics["shards"]:
            return reduce(DataFrame.union, finalized, assigned)
        with_sizes = lookup_join(assigned, oversized, "shard", spread_by=["vec_id"])
        finalized.append(with_sizes.filter("size IS NULL").select(*_ASSIGNMENT_COLUMNS))
        assigned = materialize(
            _split_shards(with_sizes.filter("size IS NOT NULL"), overlap, level)
        )
