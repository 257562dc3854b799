"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    A positive terminal capacity represents an edge from the source, and a negative one an edge to
    the sink. An edge `(u, v, capacity)` gives the cost of separating two nodes. If there are
    multiple minimum cuts, the one with the smallest source side is chosen.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    # Once a node cannot reach the sink, no augmentation can reconnect it, so later searches skip it.
    is_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not is_source_side[start]:
            parents, end = _find_augmenting_path(
                start, supply, residual, is_source_side
            )
            if end is None:
                for node in parents:
                    is_source_side[node] = True
            else:
                _augment(start, end, parents, supply, residual)
    return is_source_side


def _find_augmenting_path(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    is_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Search breadth-first for the nearest node with residual capacity to the sink, if any."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not is_source_side[neighbour]:
                parents[neighbour] = node
                if supply[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None


def _augment(
    start: int,
    end: int,
    parents: dict[int, int],
    supply: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(supply[start], -supply[end], *(residual[u][v] for u, v in path))
    supply[start] -= flow
    supply[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
