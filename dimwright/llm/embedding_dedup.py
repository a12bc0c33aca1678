"""Near-duplicate detection for embeddings by cosine similarity on a robust-pruned proximity graph.

Vectors are partitioned into overlapping shards, a graph is built per shard, and each vector's
adjacency lists are merged across its shards. Each vector is then used to query its shards, starting
from their medoids. If it matches a vector with a different home shard, the search continues in that
shard on the next pass.

Each pair is counted only in the home shard of its higher id, after its cosine similarity is
verified in double precision. Tasks therefore emit counts and spanning forests rather than every
pair in a dense cluster.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    struct,
)

from dimwright.llm.arrays import (
    columns,
    pack_lists,
    lengths_to_offsets,
    find_runs,
    spanning_edges,
    unpack_lists,
)
from dimwright.llm.components import components
from dimwright.llm.frames import Batches, Columns, map_groups, stream_groups
from dimwright.llm.vector_graph import RangeSearch, build_graph
from dimwright.llm.vector_shards import assign_overlapping_shards, get_unit_vectors
from dimwright.operators.skew import lookup_join
from dimwright.sources.scratch import materialize, materialize_measured

logger = logging.getLogger(__name__)

ATTEMPTS = 3

# Also expand nodes just below the similarity threshold, since they often lead to more matches.
_RANGE_SLACK = 0.02
_QUERIES_PER_BATCH = 512
_AUDIT_BLOCK = 2048
_SEARCH_RESULT_SCHEMA = "vec_id long, links long, linked_to long, shard long"


@dataclass(frozen=True)
class GraphSettings:
    """Index parameters that trade compute for recall."""

    shard_size: int = 2048
    overlap: int = 2
    degree: int = 16
    beam: int = 24

    def widened(self) -> GraphSettings:
        return replace(
            self, overlap=self.overlap + 1, degree=self.degree + 8, beam=2 * self.beam
        )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add hash keys.

    Comparable vectors share a ``space``; identical ones also share ``digest`` and ``check``.
    """
    is_finite_nonzero = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    return (
        embeddings.groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(struct("label", "embedding")).alias("chosen"))
        .select("vec_id", "chosen.*")
        .selectExpr(
            "vec_id",
            "xxhash64(label, size(embedding)) AS space",
            f"IF(vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite_nonzero}, embedding, NULL) AS vector",
        )
        .selectExpr(
            "*", "xxhash64(space, vector) AS digest", "xxhash64(vector, space) AS check"
        )
    )


def _build_shard_graph(shard: pa.RecordBatch, settings: GraphSettings) -> Columns:
    graph = build_graph(
        get_unit_vectors(shard).astype(np.float32), settings.degree, settings.beam
    )
    neighbours = shard["vec_id"].to_numpy()[graph[graph >= 0]]
    adjacency = pack_lists(neighbours, lengths_to_offsets((graph >= 0).sum(axis=1)))
    return {**dict(zip(shard.column_names, shard.columns)), "neighbours": adjacency}


def build_index(vectors: DataFrame, settings: GraphSettings) -> DataFrame:
    """Build a materialized index of each vector's ``home``, ``shards`` and ``neighbours``."""
    sharded_vectors = assign_overlapping_shards(
        vectors, settings.shard_size, settings.overlap
    )
    schema = f"{sharded_vectors.schema.toNullable().toDDL()}, neighbours array<long>"
    shard_graphs = map_groups(
        sharded_vectors,
        ["shard"],
        partial(_build_shard_graph, settings=settings),
        schema,
        ["vec_id"],
    )
    return materialize(
        shard_graphs.groupBy("vec_id").agg(
            first("copies").alias("copies"),
            # Shuffle only the home shard's copy of the vector.
            expr("first(IF(is_home, vector, NULL), true) AS vector"),
            expr("max(IF(is_home, shard, NULL)) AS home"),
            collect_set("shard").alias("shards"),
            expr("array_distinct(flatten(collect_list(neighbours))) AS neighbours"),
        )
    )


class _Shard:
    """The subgraph of the merged proximity graph induced by one shard's nodes."""

    def __init__(self, nodes: pa.RecordBatch, beam: int) -> None:
        self.name = nodes["shard"][0].as_py()
        self.ids, self.copies, self.homes = columns(nodes, "vec_id", "copies", "home")
        self.vectors = get_unit_vectors(nodes)
        neighbours, degrees = unpack_lists(nodes["neighbours"])
        sources = np.repeat(np.arange(len(degrees)), degrees)
        targets = self._nodes_of(neighbours)
        sources = sources[targets >= 0]
        targets = targets[targets >= 0]
        self.index = RangeSearch(
            self.vectors.astype(np.float32), sources, targets, beam
        )

    def _nodes_of(self, ids: np.ndarray) -> np.ndarray:
        node_idx = np.searchsorted(self.ids, ids)
        return np.where(self.ids.take(node_idx, mode="clip") == ids, node_idx, -1)

    def visit(self, query_batch: pa.RecordBatch, threshold: float) -> Iterator[Columns]:
        """Yield follow-up shards for both ends of each match, link counts and a spanning forest."""
        ids, copies, home_shards = columns(query_batch, "vec_id", "copies", "home")
        queries = get_unit_vectors(query_batch)
        is_candidate = self.index.around(
            queries.astype(np.float32), self._nodes_of(ids), threshold - _RANGE_SLACK
        )
        candidates = np.flatnonzero(is_candidate.any(axis=0))
        query_idx, candidate_idx = np.nonzero(
            is_candidate[:, candidates]
            & (queries @ self.vectors[candidates].T >= threshold)
        )
        node_idx = candidates[candidate_idx]

        endpoint_ids = np.concatenate([ids[query_idx], self.ids[node_idx]])
        target_shards = np.concatenate([self.homes[node_idx], home_shards[query_idx]])
        cross_shard_idx = np.flatnonzero(
            np.tile(home_shards[query_idx] != self.homes[node_idx], 2)
        )
        cross_shard_idx = cross_shard_idx[
            np.lexsort((target_shards[cross_shard_idx], endpoint_ids[cross_shard_idx]))
        ]
        cross_shard_idx = cross_shard_idx[
            find_runs(endpoint_ids[cross_shard_idx], target_shards[cross_shard_idx])[0]
        ]
        yield {
            "vec_id": endpoint_ids[cross_shard_idx],
            "shard": target_shards[cross_shard_idx],
        }

        should_count = (self.homes[node_idx] == self.name) & (
            ids[query_idx] < self.ids[node_idx]
        )
        query_idx = query_idx[should_count]
        node_idx = node_idx[should_count]
        for vec_ids, endpoint_idx, weights in (
            (ids, query_idx, self.copies[node_idx]),
            (self.ids, node_idx, copies[query_idx]),
        ):
            link_counts = np.bincount(endpoint_idx, weights, len(vec_ids)).astype(
                np.int64
            )
            yield {
                "vec_id": vec_ids[link_counts > 0],
                "links": link_counts[link_counts > 0],
            }
        forest = spanning_edges(ids[query_idx], self.ids[node_idx])
        yield {"vec_id": forest["src"], "linked_to": forest["dst"]}


def _search_shard(
    parts: Batches, threshold: float, beam: int, own: bool
) -> Iterator[Columns]:
    """Search one shard, given its node rows followed by query rows.

    If ``own`` is set, the nodes are also used as queries. Nodes are buffered in memory, while
    queries are streamed because there may be many of them.
    """
    buffer = []
    for batch in parts:
        buffer.append(batch)
        if batch["neighbours"].null_count:
            break
    buffer = pa.concat_batches(buffer)
    n_nodes = buffer.num_rows - buffer["neighbours"].null_count
    shard = _Shard(buffer[:n_nodes], beam)
    for query_batch in chain([buffer if own else buffer[n_nodes:]], parts):
        for start in range(0, query_batch.num_rows, _QUERIES_PER_BATCH):
            yield from shard.visit(
                query_batch.slice(start, _QUERIES_PER_BATCH), threshold
            )


def search_index(index: DataFrame, threshold: float, beam: int) -> DataFrame:
    """Run a range search for every vector. Each row has a ``links`` count or a ``linked_to`` id."""
    nodes = index.withColumn("shard", explode("shards")).drop("shards")

    def run_search_pass(df: DataFrame, own: bool) -> DataFrame:
        search = partial(_search_shard, threshold=threshold, beam=beam, own=own)
        sort_cols = [isnull("neighbours"), "vec_id"]
        return materialize(
            stream_groups(df, ["shard"], search, _SEARCH_RESULT_SCHEMA, sort_cols)
        )

    results = pass_results = run_search_pass(nodes, own=True)
    visited = nodes.select("vec_id", "shard")
    while True:
        frontier = (
            pass_results.filter("shard IS NOT NULL")
            .select("vec_id", "shard")
            .subtract(visited)
        )
        frontier, metrics = materialize_measured(frontier, visits=count("*"))
        if not metrics["visits"]:
            return results.filter("shard IS NULL").drop("shard")
        shard_nodes = nodes.join(
            frontier.select("shard").distinct(), "shard", "left_semi"
        )
        queries = frontier.join(index.drop("neighbours", "shards"), "vec_id")
        pass_results = run_search_pass(
            shard_nodes.unionByName(queries, allowMissingColumns=True), own=False
        )
        results = results.union(pass_results)
        visited = visited.union(frontier)


def _count_exact_links(tile: pa.RecordBatch, threshold: float) -> Columns:
    ids, copies, is_query = columns(tile, "vec_id", "copies", "is_query")
    vectors = get_unit_vectors(tile)
    is_linked = vectors[is_query] @ vectors[~is_query].T >= threshold
    is_linked &= ids[is_query, None] != ids[~is_query]
    return {"vec_id": ids[is_query], "links": is_linked @ copies[~is_query]}


def audit_recall(vectors: DataFrame, found: DataFrame, threshold: float) -> float:
    """Return the mean recall of the link counts in ``found`` over the ``audited`` vectors.

    Ground truth comes from a blockwise brute-force comparison with all vectors in the same space.
    Recall is 1 if there are no true links.
    """
    block_counts = vectors.groupBy("space").agg(
        expr(f"ceil(count(*) / {_AUDIT_BLOCK}) AS n_cols"),
        expr(f"ceil(count_if(audited) / {_AUDIT_BLOCK}) AS n_rows"),
    )
    block_counts = materialize(block_counts.filter("n_rows > 0"))
    with_block_counts = lookup_join(
        vectors, block_counts, "space", spread_by=["vec_id"], how="inner"
    )

    def assign_tiles(
        df: DataFrame, hash_axis: str, replicate_axis: str, is_query: bool
    ) -> DataFrame:
        return df.selectExpr(
            *("space", "vec_id", "copies", "vector", f"{is_query} AS is_query"),
            f"pmod(hash(vec_id), n_{hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, n_{replicate_axis}s - 1)) AS {replicate_axis}",
        )

    tiles = assign_tiles(with_block_counts.filter("audited"), "row", "col", True)
    tiles = tiles.unionByName(assign_tiles(with_block_counts, "col", "row", False))
    count_links = partial(_count_exact_links, threshold=threshold)
    return (
        map_groups(
            tiles, ["space", "row", "col"], count_links, "vec_id long, links long"
        )
        .filter("links > 0")
        .groupBy("vec_id")
        .agg(F.sum("links").alias("true_links"))
        .join(found, "vec_id", "left")
        .selectExpr("coalesce(round(avg(coalesce(links, 0) / true_links), 6), 1D)")
        .first()[0]
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.93,
    settings: GraphSettings = GraphSettings(),
    audit_every: int = 50,
    min_recall: float = 0.9,
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each ``vec_id``.

    Two ``embedding`` vectors are linked if they have the same ``label`` and dimension and the
    search finds them with a cosine similarity of at least ``threshold``. Exact duplicates are
    always linked. ``component_id`` is the lowest id in the connected component, and that vector
    is marked as ``kept``.

    Recall is audited by brute force for ids divisible by ``audit_every``; increase it as the table
    grows. If recall is below ``min_recall``, the index is rebuilt with higher-recall settings. The
    job fails after three attempts.

    A vector is never linked if it has no label, is null, empty or all zeros, or contains a null or
    non-finite element. Duplicate ids are resolved by keeping the greatest (label, embedding) pair.
    Rows with a null id collapse into one row, which has no component and is kept. Other columns
    are ignored, and empty input returns no rows.
    """
    prepared_df = materialize(_prepare_vectors(embeddings))
    valid_df = prepared_df.filter("vector IS NOT NULL")
    vectors = materialize(
        valid_df.groupBy("space", "digest", "check").agg(
            F.min("vec_id").alias("vec_id"),
            count("*").alias("copies"),
            bool_or(col("vec_id") % audit_every == 0).alias("audited"),
            first("vector").alias("vector"),
        )
    )
    for _ in range(ATTEMPTS):
        results = search_index(build_index(vectors, settings), threshold, settings.beam)
        link_counts = results.groupBy("vec_id").agg(F.sum("links").alias("links"))
        if (recall := audit_recall(vectors, link_counts, threshold)) >= min_recall:
            break
        logger.warning("Recall is only %.3f with %s", recall, settings)
        settings = settings.widened()
    else:
        raise RuntimeError(
            f"Recall is {recall:.3f} after {ATTEMPTS} attempts; widen the settings"
        )

    edges = results.selectExpr("vec_id AS src", "linked_to AS dst")
    component_labels = components(edges, "vec_id", "lowest")
    duplicate_groups = materialize(
        vectors.join(link_counts, "vec_id", "left")
        .join(component_labels, "vec_id", "left")
        .selectExpr(
            "digest",
            "check AS class_check",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(lowest, vec_id) AS component_id",
        )
    )
    members = valid_df.select("vec_id", "digest", "check")
    return (
        lookup_join(
            members, duplicate_groups, "digest", spread_by=["vec_id"], how="inner"
        )
        .filter("check = class_check")
        .select("vec_id", "n_links", "component_id")
        .union(
            prepared_df.filter("vector IS NULL").selectExpr(
                "vec_id", "0L", "vec_id AS component_id"
            )
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
        .withColumn("audited_recall", lit(recall))
    )
