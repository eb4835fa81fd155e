"""Reference implementation of connected components using depth-first search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    adjacency, component_ids = defaultdict(list), {}
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
