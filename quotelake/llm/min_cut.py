"""Minimum-cost binary labelling of a small graph using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes that maximize total gain minus the weight of edges to unselected nodes.

    A positive gain is the capacity from the source to the node; a negative gain gives the capacity from the node to
    the sink. Flow is pushed along shortest augmenting paths until none remain. The nodes still reachable from the
    source form the source side of a minimum cut. If several cuts tie, this is the smallest source side.
    """
    terminal_capacity = list(gains)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacity]
    for left, right, weight in edges:
        residual[left][right] = residual[right][left] = (
            residual[left].get(right, 0) + weight
        )

    source_side = [False] * len(terminal_capacity)
    for start in range(len(terminal_capacity)):
        while terminal_capacity[start] > 0 and not source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, terminal_capacity, residual, source_side
            )
            if end is None:
                # No more flow can leave these nodes, so later searches skip them.
                for node in predecessors:
                    source_side[node] = True
            else:
                _augment_flow(start, end, predecessors, terminal_capacity, residual)
    return source_side


def _find_augmenting_path(
    start: int,
    terminal_capacity: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Return the nearest node with residual capacity to the sink (or ``None``) and the BFS predecessor map."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity > 0
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if terminal_capacity[neighbour] < 0:
                    return neighbour, predecessors
                queue.append(neighbour)
    return None, predecessors


def _augment_flow(
    start: int,
    end: int,
    predecessors: dict[int, int],
    terminal_capacity: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(
        terminal_capacity[start],
        -terminal_capacity[end],
        *(residual[tail][head] for tail, head in path)
    )
    terminal_capacity[start] -= flow
    terminal_capacity[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
