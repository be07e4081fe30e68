"""Reference implementations of standard graph algorithms for small inputs."""

from collections.abc import Callable, Iterable, Mapping

import numpy as np


def components(nodes: Iterable, edges: Iterable[tuple]) -> list[set]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def min_transport_cost(surplus: Mapping, distance: Callable) -> float:
    """Return the minimum cost to balance all surpluses, using successive shortest paths (Bellman-Ford)."""
    nodes = [node for node in surplus if surplus[node]]
    remaining = np.array([surplus[node] for node in nodes])
    unit_cost = np.array([[distance(a, b) for b in nodes] for a in nodes])
    flow = np.zeros_like(unit_cost)
    while remaining.any():
        # Reverse edges have negative cost because they cancel existing flow.
        residual_cost = np.where(flow.T > 0, -unit_cost, unit_cost)
        path_cost = np.where(remaining > 0, 0, np.inf)
        predecessor = np.full(len(nodes), -1)
        while (
            improved := (candidate_cost := path_cost[:, None] + residual_cost).min(
                axis=0
            )
            < path_cost - 1e-9
        ).any():
            predecessor[improved] = candidate_cost.argmin(axis=0)[improved]
            path_cost[improved] = candidate_cost.min(axis=0)[improved]
        path = [np.where(remaining < 0, path_cost, np.inf).argmin()]
        while predecessor[path[-1]] >= 0:
            path.append(predecessor[path[-1]])
        edges = list(zip(path[1:], path))
        amount = min(
            remaining[path[-1]],
            -remaining[path[0]],
            *(flow[b, a] for a, b in edges if flow[b, a]),
        )
        for a, b in edges:
            if flow[b, a]:
                flow[b, a] -= amount
            else:
                flow[a, b] += amount
        remaining[path[-1]] -= amount
        remaining[path[0]] += amount
    return float((flow * unit_cost).sum())
