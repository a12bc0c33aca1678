"""Graph algorithms over a ``src``/``dst`` edge list, for graphs of any depth.

The whole-graph algorithms roughly halve path lengths per iteration instead of advancing one edge
at a time. Each iteration is materialized to shared storage, which truncates the lineage and
provides the counts used to check convergence. All joins handle skew from high-degree nodes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, isnull

from dimwright.functions.sql import explode_structs, record, values_where
from dimwright.operators.sizing import estimate_bytes
from dimwright.operators.skew import lookup_join, many_to_many_join
from dimwright.sources.scratch import materialize, materialize_measured

_INFINITE_DISTANCE = 2**40


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from ``high`` to ``low``."""
    size_bytes = estimate_bytes(edges)

    def with_min_neighbour(df: DataFrame, key: str) -> DataFrame:
        min_neighbours = df.groupBy(col("high").alias(key)).agg(
            F.min("low").alias("lowest")
        )
        return lookup_join(
            df, min_neighbours, key, spread_by=["high", "low"], lookup_bytes=size_bytes
        )

    large_star_edges = with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )
    return (
        with_min_neighbour(large_star_edges, "high")
        .groupBy(
            expr("IF(low = lowest, high, low) AS high"), col("lowest").alias("low")
        )
        .agg(expr("bool_or(moved OR low <> lowest) AS moved"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by the minimum node ID.

    The minimum node of each component is omitted from the result. Uses the alternating algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
    never grows.
    """
    edges = links.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low", "true AS moved"
    )
    while True:
        edges, metrics = materialize_measured(edges, moved=count_if("moved"))
        if not metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS component")
        edges = _contract_stars(edges.drop("moved"))


def fewest_hops(links: DataFrame) -> DataFrame:
    """Return the shortest path length in ``hops`` from each ``src`` to every other reachable node.

    Uses path doubling: once all distances up to k are known, any longer shortest path of up to 2k
    edges is a path of exactly k edges followed by a known path. Each iteration writes only newly
    discovered pairs.
    """
    candidates = links.filter("src <> dst").selectExpr("src", "dst", "1 AS hops")
    known_paths, max_hops = candidates.limit(0), 1
    while True:
        shortest = (
            known_paths.union(candidates)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        new_paths, metrics = materialize_measured(
            shortest.filter(col("hops") > max_hops // 2),
            at_reach=count_if(col("hops") == max_hops),
        )
        known_paths = known_paths.union(new_paths)
        if not metrics["at_reach"]:
            return known_paths
        prefixes = new_paths.filter(col("hops") == max_hops).selectExpr(
            "src", "dst AS via"
        )
        extended = many_to_many_join(
            prefixes, known_paths.withColumnRenamed("src", "via"), "via"
        )
        candidates = extended.filter("src <> dst").selectExpr(
            "src", "dst", f"hops + {max_hops}"
        )
        max_hops *= 2


def find_reachable_nodes(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node``, origins included, with its nearest ``origin`` and ``hops``.

    Ties are broken by the lowest origin ID. This is a multi-source breadth-first search that
    expands only the frontier, so it takes one iteration per hop but never stores all pairs.
    """
    start_nodes = origins.selectExpr("origin AS node", "origin", "0 AS hops").distinct()
    visited = frontier = materialize(start_nodes)
    while True:
        frontier_sources = frontier.withColumnRenamed("node", "src")
        frontier, metrics = materialize_measured(
            lookup_join(links, frontier_sources, "src", spread_by=["dst"], how="inner")
            .groupBy(col("dst").alias("node"))
            .agg(F.min("origin").alias("origin"), (F.min("hops") + 1).alias("hops"))
            .join(visited, "node", "left_anti"),
            nodes=count("*"),
        )
        if not metrics["nodes"]:
            return visited
        visited = visited.union(frontier)


def _substitute_dependencies(bounds: DataFrame) -> DataFrame:
    """Replace each ``src`` that has at most one unresolved dependency with its own bounds."""
    substitutable = (
        bounds.groupBy(col("dst").alias("node"))
        .agg(
            count("src").alias("unknowns"),
            F.max("src").alias("via"),
            expr("max(nvl2(src, length, NULL)) AS via_length"),
            expr("max(nvl2(src, NULL, length)) AS known_length"),
        )
        .filter("unknowns <= 1")
        .withColumnRenamed("node", "src")
    )
    # Lengths on a cycle double every iteration; the cap exists only to prevent overflow.
    combined_length = f"least(length + via_length, {_INFINITE_DISTANCE})"
    replacements = values_where(
        [
            (record(src="src", length="length"), "unknowns IS NULL"),
            (record(src="NULL", length="length + known_length"), "unknowns <= 1"),
            (record(src="via", length=combined_length), "unknowns = 1"),
        ]
    )
    return lookup_join(
        bounds,
        substitutable,
        "src",
        spread_by=["dst"],
        lookup_bytes=estimate_bytes(bounds),
    ).selectExpr("dst", f"inline({replacements})", "unknowns <=> 0 AS settled")


def _drop_isolated_nodes(bounds: DataFrame) -> DataFrame:
    """Drop nodes with no unresolved dependencies and no remaining dependents."""
    unresolved = bounds.filter("src IS NOT NULL")
    endpoints = unresolved.selectExpr("explode(array(src, dst)) AS dst").distinct()
    return unresolved.unionByName(
        bounds.filter("src IS NULL").join(endpoints, "dst", "left_semi")
    )


def longest_depths(links: DataFrame) -> DataFrame:
    """Return the length of the longest path to each ``node`` as ``depth``.

    ``depth`` is null for nodes on or downstream of a cycle.

    Each row of the working table encodes depth(dst) >= depth(src) + length, where a null ``src``
    has depth zero. Substitution eliminates dependencies until an iteration encounters no resolved
    node; any node still unresolved then depends on a cycle. The table never exceeds edges plus
    nodes in size. Resolved nodes stay in the output of the iteration that materialized them, so
    the cost of an iteration depends only on the nodes still active.
    """
    initial_bounds = [
        record(dst="dst", src="src", length="1L"),
        record(dst="dst", src="NULL", length="0L"),
        record(dst="src", src="NULL", length="0L"),
    ]
    bounds = links.selectExpr(explode_structs(initial_bounds), "true AS settled")
    resolved_bounds = []
    while True:
        bounds, metrics = materialize_measured(
            bounds.groupBy("dst", "src").agg(
                F.max("length").alias("length"), bool_or("settled").alias("settled")
            ),
            settled=count_if("settled"),
            unknowns=count("src"),
            nodes=count_if(isnull("src")),
        )
        if not (metrics["settled"] and metrics["unknowns"]):
            depth_expr = "IF(count(src) = 0, CAST(max(nvl2(src, 0, length)) AS INT), NULL) AS depth"
            all_bounds = reduce(DataFrame.union, resolved_bounds, bounds)
            return all_bounds.groupBy(col("dst").alias("node")).agg(expr(depth_expr))
        # Each dependency keeps at most two nodes active, so pruning only surely helps above that.
        if metrics["nodes"] > 2 * metrics["unknowns"]:
            resolved_bounds.append(bounds.filter("src IS NULL"))
            bounds = _drop_isolated_nodes(bounds)
        bounds = _substitute_dependencies(bounds.drop("settled"))
