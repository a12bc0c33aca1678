"""Exact Jaccard similarity links within neighbourhoods of sets, for any neighbourhood size.

Each task compares a block of sets with one matrix product and emits only a spanning forest. A
neighbourhood larger than a block is randomly partitioned into blocks twice, which connects most of
any duplicate cluster. Each remaining set is either pruned by an upper bound on its overlap or
compared with the rest of its neighbourhood, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from dimwright.functions.sql import Sql
from dimwright.llm.arrays import (
    columns,
    pack_lists,
    mix64,
    slice_by_size,
    find_runs,
    spanning_edges,
    unpack_lists,
)
from dimwright.llm.components import EDGE_SCHEMA, components
from dimwright.llm.frames import Batches, Columns, map_batches, map_groups
from dimwright.operators.skew import lookup_join
from dimwright.session import get_shuffle_partitions
from dimwright.sources.scratch import materialize, materialize_measured

BLOCK_WEIGHT = 500_000
"""Average block size in elements. Each set adds an overhead of 1,000 to cap the sets per block."""

BLOCKS_PER_STRIPE = 5
"""Blocks are shuffled in stripes of this size, so that each block is replicated fewer times."""

_BASE_SET_WEIGHT = 1000
_WEIGHT_EXPR = f"{_BASE_SET_WEIGHT} + n_elements"
_MIN_PARTITION_WEIGHT = 50_000
_COLUMN_BATCH_SIZE = 2048


def _count_intersections(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes. Elements in the same sets share one matrix column."""
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts, counts = find_runs(elements[order])
    shared = np.flatnonzero(counts > 1)
    signatures = np.add.reduceat(mix64(set_ids), starts)[shared]
    _, first_idx, weights = np.unique(signatures, return_index=True, return_counts=True)
    col_idx = np.full(len(starts), -1)
    col_idx[shared[first_idx]] = np.arange(len(first_idx))
    col_idx = np.repeat(col_idx, counts)
    set_ids = set_ids[col_idx >= 0]
    col_idx = col_idx[col_idx >= 0]
    exact_dtype = np.float32 if sizes.max() < 2**24 else np.float64
    overlaps = np.zeros((len(sizes), len(sizes)), exact_dtype)
    for offset in range(0, len(weights), _COLUMN_BATCH_SIZE):
        batch_weights = weights[offset : offset + _COLUMN_BATCH_SIZE].astype(
            exact_dtype
        )
        in_batch = (col_idx >= offset) & (col_idx < offset + len(batch_weights))
        incidence = np.zeros((len(sizes), len(batch_weights)), exact_dtype)
        incidence[set_ids[in_batch], col_idx[in_batch] - offset] = 1
        overlaps += (incidence * batch_weights) @ incidence.T
    return overlaps


def _build_spanning_forest(
    blocks: Sequence[pa.RecordBatch], threshold: Fraction
) -> list[np.ndarray]:
    block = pa.concat_batches(blocks)
    ids = block["doc_id"].to_numpy()
    elements, sizes = unpack_lists(block["elements"])
    overlaps = _count_intersections(elements, sizes)
    sizes = sizes.astype(np.int64)
    left, right = np.nonzero(np.triu(overlaps >= np.floor(float(threshold) * sizes), 1))
    intersection = overlaps[left, right].astype(np.int64)
    union = sizes[left] + sizes[right] - intersection
    is_match = threshold.denominator * intersection >= threshold.numerator * union
    return list(spanning_edges(ids[left[is_match]], ids[right[is_match]]).values())


def _split_into_blocks(sets: pa.RecordBatch, block_weight: int) -> list[pa.RecordBatch]:
    weights = _BASE_SET_WEIGHT + sets["n_elements"].to_numpy()
    return [sets[rows] for rows in slice_by_size(weights, block_weight)]


def _link_tile(tile: pa.RecordBatch, threshold: Fraction, block_weight: int) -> Columns:
    """Compare sets within one stripe or across two stripes, two blocks at a time."""
    stripes = map(tile.slice, *find_runs(tile["stripe"].to_numpy()))
    blocks, *others = (_split_into_blocks(stripe, block_weight) for stripe in stripes)
    pairs = (
        product(blocks, *others)
        if others
        else combinations(blocks, min(len(blocks), 2))
    )
    return spanning_edges(
        *np.hstack([_build_spanning_forest(pair, threshold) for pair in pairs])
    )


def _find_links_in_tiles(
    sets: DataFrame, tiles: Sql, threshold: Fraction, weight: int
) -> DataFrame:
    """Compare sets within each (row, col) tile. ``tiles`` is an array of (row, col, stripe)."""
    tile_columns = f"inline({tiles}) AS (row, col, stripe)"
    tiled = sets.selectExpr(
        "neighbourhood", "doc_id", "n_elements", "elements", tile_columns
    )
    compare = partial(_link_tile, threshold=threshold, block_weight=weight)
    return map_groups(
        tiled, ["neighbourhood", "row", "col"], compare, EDGE_SCHEMA, order=["stripe"]
    )


def _check_single_component(
    elements: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run starts of sorted elements and a mask of entries whose run has one label."""
    starts, counts = find_runs(elements)
    is_uniform = np.minimum.reduceat(labels, starts) == np.maximum.reduceat(
        labels, starts
    )
    return starts, np.repeat(is_uniform, counts)


def _shard_elements(batches: Batches, shards: int) -> Iterator[Columns]:
    """Shard elements by hash, emitting core and cross-component elements only once per block."""
    for batch in batches:
        for block in _split_into_blocks(batch, BLOCK_WEIGHT):
            elements, sizes = unpack_lists(block["elements"])
            ids, labels, in_core = columns(block, "doc_id", "component_id", "in_core")
            order = np.argsort(elements.view(np.uint64))
            elements = elements[order]
            row = np.repeat(np.arange(len(ids)), sizes)[order]
            starts, is_exclusive = _check_single_component(elements, labels[row])
            counted = is_exclusive & ~in_core[row]
            emit_mask = counted.copy()
            emit_mask[starts] = True
            elements = elements[emit_mask]
            row = row[emit_mask]
            counted = counted[emit_mask]
            shard = ((elements.view(np.uint64) >> 32) * shards >> 32).view(np.int64)
            shard_starts, _ = find_runs(shard)
            offsets = np.append(shard_starts, len(shard))
            yield {
                "shard": shard[shard_starts],
                "elements": pack_lists(elements, offsets),
                "ids": pack_lists(ids[row], offsets),
                "labels": pack_lists(labels[row], offsets),
                "counted": pack_lists(counted.view(np.int8), offsets),
            }


def _count_exclusive_elements(shard: pa.RecordBatch) -> Columns:
    entries = [
        unpack_lists(shard[name])[0]
        for name in ("elements", "ids", "labels", "counted")
    ]
    order = np.argsort(entries[0])
    elements, ids, labels, counted = (values[order] for values in entries)
    is_exclusive = (
        _check_single_component(elements, labels)[1]
        & _check_single_component(elements, counted)[1]
    )
    doc_ids, counts = np.unique(ids[is_exclusive & (counted > 0)], return_counts=True)
    return {"doc_id": doc_ids, "n_private": counts}


def _find_link_candidates(
    members: DataFrame, shards: int, threshold: Fraction
) -> DataFrame:
    """Return the non-core ids whose overlap with other components could reach the threshold."""
    sharded = map_batches(
        members.select("doc_id", "component_id", "in_core", "n_elements", "elements"),
        partial(_shard_elements, shards=shards),
        "shard long, elements array<long>, ids array<long>, labels array<long>,"
        " counted array<byte>",
    )
    exclusive_counts = (
        map_groups(
            sharded, ["shard"], _count_exclusive_elements, "doc_id long, n_private long"
        )
        .groupBy("doc_id")
        .agg(F.sum("n_private").alias("n_private"))
    )
    # For a duplicate id, the total set size bounds the overlap and the minimum bounds the union.
    sizes = (
        members.filter("NOT in_core")
        .groupBy("doc_id")
        .agg(
            F.sum("n_elements").alias("total"),
            F.min("n_elements").alias("own"),
            F.min("smallest").alias("smallest"),
        )
    )
    min_union = "greatest(own, own + smallest - shared)"
    return (
        sizes.join(exclusive_counts, "doc_id", "left")
        .withColumn("shared", expr("total - coalesce(n_private, 0)"))
        .filter(
            f"{threshold.denominator} * shared >= {threshold.numerator} * {min_union}"
        )
        .select("doc_id")
    )


def _mark_core_components(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Flag each neighbourhood's largest component; drop single-component neighbourhoods."""
    labelled = sets.join(labels, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    cores = materialize(
        labelled.groupBy("neighbourhood", "component_id")
        .agg(
            expr(f"sum({_WEIGHT_EXPR}) AS weight"),
            F.min("n_elements").alias("smallest"),
        )
        .groupBy("neighbourhood")
        .agg(
            expr("max(struct(weight, component_id)).component_id AS core"),
            F.min("smallest").alias("smallest"),
            count("*").alias("n_components"),
        )
        .filter("n_components > 1")
    )
    joined = lookup_join(
        labelled,
        cores,
        "neighbourhood",
        spread_by=["doc_id"],
        how="inner",
        keys_from=sets,
    )
    return joined.withColumn("in_core", expr("component_id = core"))


def _find_cross_block_links(
    members: DataFrame, candidates: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Compare each candidate stripe with every candidate stripe and every core stripe."""
    flagged = members.join(
        candidates.withColumn("outside", lit(True)), "doc_id", "left"
    )
    sets = flagged.filter("in_core OR outside")
    count_stripes = f"ceil(sum(IF({{}}, {_WEIGHT_EXPR}, 0)) / {BLOCKS_PER_STRIPE * block_weight})".format
    stripe_counts = materialize(
        sets.groupBy("neighbourhood")
        .agg(
            expr(f"{count_stripes('outside')} AS n_outer"),
            expr(f"{count_stripes('in_core')} AS n_core"),
        )
        .filter("n_outer > 0")
    )
    stripe_id = (
        "IF(in_core, n_outer + pmod(hash(doc_id), n_core), pmod(hash(doc_id), n_outer))"
    )
    joined = lookup_join(
        sets, stripe_counts, "neighbourhood", spread_by=["doc_id"], how="inner"
    )
    target_stripes = "sequence(0, n_outer - 1 + IF(in_core, 0, n_core))"
    tiles = f"transform({target_stripes}, other -> struct(least(own, other), greatest(own, other), own))"
    return _find_links_in_tiles(
        joined.withColumn("own", expr(stripe_id)), tiles, threshold, block_weight
    )


def link_sets(
    sets: DataFrame, threshold: Fraction, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return the ``component_id`` of every ``doc_id`` linked within its ``neighbourhood``.

    ``sets`` is a materialized table that also has distinct 64-bit ``elements`` and ``n_elements``.
    ``block_weight`` is reduced if it exceeds the average weight per shuffle partition.
    """
    total_weight = sets.selectExpr(f"coalesce(sum({_WEIGHT_EXPR}), 0)").first()[0]
    partition_weight = max(
        total_weight // get_shuffle_partitions(sets.sparkSession), _MIN_PARTITION_WEIGHT
    )
    block_weight = min(block_weight, partition_weight)
    oversized, block_metrics = materialize_measured(
        sets.groupBy("neighbourhood")
        .agg(expr(f"int(ceil(sum({_WEIGHT_EXPR}) / {block_weight})) AS blocks"))
        .filter("blocks > 1"),
        blocks=F.sum("blocks"),
    )
    sets = lookup_join(sets, oversized, "neighbourhood", spread_by=["doc_id"])
    tiles = (
        "transform(sequence(1, nvl2(blocks, 2, 1)),"
        " deal -> struct(deal, pmod(xxhash64(doc_id, deal), coalesce(blocks, 1)), 0))"
    )
    links = _find_links_in_tiles(sets, tiles, threshold, block_weight)
    labels = components(links, "doc_id", "component_id")
    if not block_metrics["blocks"]:
        return labels
    members = _mark_core_components(sets.filter("blocks IS NOT NULL"), labels)
    candidates, candidate_metrics = materialize_measured(
        _find_link_candidates(members, block_metrics["blocks"], threshold),
        rows=count("*"),
    )
    if not candidate_metrics["rows"]:
        return labels
    cross_block_links = _find_cross_block_links(
        members, candidates, threshold, block_weight
    )
    return components(cross_block_links.union(labels), "doc_id", "component_id")
