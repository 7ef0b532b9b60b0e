"""Brute-force reference implementations of graph metrics, suitable only for small graphs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from functools import cached_property
from itertools import combinations

# Connected four-node motifs, keyed by the sorted degree sequence of the induced subgraph.
_MOTIFS = {
    (1, 1, 2, 2): "path",
    (1, 1, 1, 3): "star",
    (2, 2, 2, 2): "square",
    (1, 2, 2, 3): "tailed_triangle",
    (2, 2, 3, 3): "diamond",
    (3, 3, 3, 3): "clique",
}


class SmallGraph:
    """Undirected graph built from `(src, dst, ...)` rows. Edges and cliques are sorted tuples."""

    def __init__(self, rows: Iterable[tuple]):
        pairs = (row[:2] for row in rows)
        self.edges = {(min(p), max(p)) for p in pairs if None not in p and p[0] != p[1]}
        self.neighbors: dict[int, set[int]] = {
            node: set() for edge in self.edges for node in edge
        }
        for a, b in self.edges:
            self.neighbors[a].add(b)
            self.neighbors[b].add(a)

    def degree(self, node: int) -> int:
        return len(self.neighbors[node])

    def common(self, *nodes: int) -> set[int]:
        return set.intersection(*(self.neighbors.get(node, set()) for node in nodes))

    def cliques(self, size: int) -> list[tuple[int, ...]]:
        cliques = sorted(self.edges)
        for _ in range(size - 2):
            cliques = [
                (*clique, node)
                for clique in cliques
                for node in self.common(*clique)
                if node > clique[-1]
            ]
        return cliques

    @cached_property
    def triangles(self) -> list[tuple[int, ...]]:
        return self.cliques(3)

    @cached_property
    def node_triangles(self) -> Counter[int]:
        return Counter(node for triangle in self.triangles for node in triangle)

    def responsible(self, clique: Iterable[int]) -> int:
        return min(clique, key=lambda node: (self.degree(node), node))

    def maximal_cliques(self, min_size: int) -> set[tuple[int, ...]]:
        maximal, cliques = set(), self.cliques(min_size)
        while cliques:
            maximal |= {clique for clique in cliques if not self.common(*clique)}
            cliques = [
                (*clique, node)
                for clique in cliques
                for node in self.common(*clique)
                if node > clique[-1]
            ]
        return maximal

    def motifs(self) -> dict[str, int]:
        neighbors, subsets = self.neighbors, set(map(frozenset, self.edges))
        for _ in range(2):
            subsets = {
                subset | {v}
                for subset in subsets
                for u in subset
                for v in neighbors[u] - subset
            }
        counts = Counter(
            tuple(sorted(len(neighbors[node] & subset) for node in subset))
            for subset in subsets
        )
        return {name: counts[degrees] for degrees, name in _MOTIFS.items()}


def connected_components(
    nodes: Iterable[Hashable], hyperedges: Iterable[Iterable[Hashable]]
) -> list[set]:
    """Return the connected components of `nodes`, where each hyperedge connects all its members."""
    component_by_node = {node: {node} for node in nodes}
    for edge in hyperedges:
        for x, y in combinations(edge, 2):
            smaller, larger = sorted(
                (component_by_node[x], component_by_node[y]), key=len
            )
            if smaller is not larger:
                larger |= smaller
                component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def peeling_levels(hyperedges: Iterable[tuple]) -> dict[Hashable, int]:
    """Return the largest `k` at which each item survives peeling items of degree below `k`."""
    hyperedges, levels, k = list(hyperedges), {}, 1
    while hyperedges:
        degrees = Counter(item for edge in hyperedges for item in edge)
        remaining = [
            edge for edge in hyperedges if all(degrees[item] >= k for item in edge)
        ]
        if len(remaining) == len(hyperedges):
            levels.update(dict.fromkeys(degrees, k))
            k += 1
        hyperedges = remaining
    return levels


def group_by_key(pairs: Iterable[tuple]) -> dict[Hashable, list]:
    """Group the values of `(key, value)` pairs by key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)
