"""Brute-force reference graph algorithms, used to verify the Spark implementations."""

from __future__ import annotations

from collections import defaultdict
from functools import cache


def _shortest_path_lengths(links) -> dict:
    """Return each node's hop count to every reachable node, including itself if it is on a cycle."""
    successors = defaultdict(set)
    for src, dst in links:
        successors[src].add(dst)
    path_lengths = {}
    for start in list(successors):
        distances, frontier, hops = {}, {start}, 0
        while frontier:
            hops += 1
            frontier = {
                dst for src in frontier for dst in successors[src]
            } - distances.keys()
            distances |= dict.fromkeys(frontier, hops)
        path_lengths[start] = distances
    return path_lengths


def connected_components(links) -> list[tuple]:
    path_lengths = _shortest_path_lengths([*links, *((dst, src) for src, dst in links)])
    return [
        (node, min(reachable))
        for node, reachable in path_lengths.items()
        if min(reachable) < node
    ]


def fewest_hops(links) -> list[tuple]:
    return [
        (src, dst, hops)
        for src, distances in _shortest_path_lengths(links).items()
        for dst, hops in distances.items()
        if src != dst
    ]


def longest_depths(links) -> list[tuple]:
    reachable_from_cycle = {
        dst
        for src, reachable in _shortest_path_lengths(links).items()
        if src in reachable
        for dst in reachable
    }

    @cache
    def get_depth(node):
        return max((get_depth(src) + 1 for src, dst in links if dst == node), default=0)

    nodes = {node for edge in links for node in edge}
    return [
        (node, None if node in reachable_from_cycle else get_depth(node))
        for node in nodes
    ]
