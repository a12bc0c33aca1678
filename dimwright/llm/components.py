"""Connected components of an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from dimwright.llm.arrays import columns, spanning_edges
from dimwright.llm.frames import Batches, Columns, map_batches
from dimwright.operators.graph import connected_components
from dimwright.sources.scratch import materialize

EDGE_SCHEMA = "src long, dst long"

LINKS_PER_TASK = 500_000
"""Approximate number of edges a task buffers before contracting them (8 MB at 16 bytes per edge)."""


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    buffered_batches, edge_count = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        edge_count += batch.num_rows
        if edge_count >= LINKS_PER_TASK:
            yield spanning_edges(
                *columns(pa.concat_batches(buffered_batches), "src", "dst")
            )
            buffered_batches, edge_count = [], 0
    if buffered_batches:
        yield spanning_edges(
            *columns(pa.concat_batches(buffered_batches), "src", "dst")
        )


def components(links: DataFrame, node_col: str, component_col: str) -> DataFrame:
    """Return a materialized DataFrame mapping each connected node to its component.

    ``node_col`` holds the node ID and ``component_col`` the minimum node ID in its component.
    Each task first contracts its local edges into star graphs, which a distributed
    connected components algorithm then merges.
    """
    non_root_labels = connected_components(
        map_batches(links.filter("src <> dst"), _contract_edges, EDGE_SCHEMA)
    )
    all_labels = non_root_labels.union(
        non_root_labels.selectExpr("component AS node", "component").distinct()
    )
    return materialize(all_labels.toDF(node_col, component_col))
