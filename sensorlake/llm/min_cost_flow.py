"""Plan data transfers between shards as a minimum-cost flow problem.

Bytes that stay on their shard cost nothing. Moving them through the zone's hub costs 1, and moving
them to another zone through the central hub costs more. Hubs keep the network size linear in the
number of shards.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

_SOURCE = "source"
_SINK = "sink"
_CENTRE = "centre"


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    back: "_Arc" = field(init=False, repr=False)


class _FlowNetwork:
    """A flow network solved by the primal-dual method, saturating all shortest paths per phase."""

    def __init__(self) -> None:
        self._residual = defaultdict(list)
        self._forward = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> None:
        arc = _Arc(head, capacity, cost)
        reverse_arc = _Arc(tail, 0, -cost)
        arc.back, reverse_arc.back = reverse_arc, arc
        self._forward[tail].append(arc)
        self._residual[tail].append(arc)
        self._residual[head].append(reverse_arc)

    def _distances(self) -> dict[Hashable, int]:
        distances = {_SOURCE: 0}
        queue = deque([(_SOURCE, 0)])
        while queue:
            node, distance = queue.popleft()
            for arc in self._residual[node] if distance == distances[node] else ():
                if arc.room and distance + arc.cost < distances.get(
                    arc.head, float("inf")
                ):
                    distances[arc.head] = distance + arc.cost
                    queue.append((arc.head, distance + arc.cost))
        return distances

    def solve(self) -> None:
        while _SINK in (distances := self._distances()):
            admissible_arcs = {
                node: [
                    arc
                    for arc in self._residual[node]
                    if distances.get(arc.head) == distance + arc.cost
                ]
                for node, distance in distances.items()
            }
            for path in _find_augmenting_paths(admissible_arcs, lambda arc: arc.room):
                _push_flow(path, min(arc.room for arc in path))

    def routes(self) -> Iterator[tuple[list[Hashable], int]]:
        """Decompose the flow into source-to-sink paths, yielding each path's nodes and amount."""
        for path in _find_augmenting_paths(self._forward, lambda arc: arc.back.room):
            amount = min(arc.back.room for arc in path)
            _push_flow(path, -amount)
            yield [arc.head for arc in path], amount


def _push_flow(path: list[_Arc], amount: int) -> None:
    for arc in path:
        arc.room -= amount
        arc.back.room += amount


def _find_augmenting_paths(
    remaining_arcs: dict[Hashable, list[_Arc]], has_capacity: Callable[[_Arc], int]
) -> Iterator[list[_Arc]]:
    """Yield source-to-sink paths with capacity by depth-first search, pruning dead-end arcs."""
    path, visited = [], {_SOURCE}
    while path or remaining_arcs[_SOURCE]:
        node = path[-1].head if path else _SOURCE
        if node == _SINK:
            yield path
            path, visited = [], {_SOURCE}
        elif not remaining_arcs[node]:
            visited.remove(node)
            remaining_arcs[path.pop().back.head].pop()
        elif has_capacity(arc := remaining_arcs[node][-1]) and arc.head not in visited:
            path.append(arc)
            visited.add(arc.head)
        else:
            remaining_arcs[node].pop()


def plan_min_cost_transfers(
    sizes: Sequence[int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
    cross_zone_cost: int = 10,
) -> dict[tuple[int, int], int]:
    """Return the byte count for each (old shard, new shard) pair, including bytes left in place.

    Old and new shards with the same index are the same shard. The plan minimises the bytes moved
    and, if ``zones`` maps shards to zones, cross-zone traffic.
    """
    total_bytes, zones = sum(sizes), zones or {}
    if total_bytes > sum(capacities):
        raise ValueError("The new shards are too small for the data.")
    network = _FlowNetwork()
    for shard, size in enumerate(sizes):
        network.connect(_SOURCE, ("old", shard), size)
        network.connect(("old", shard), ("hub", zones.get(shard)), total_bytes, 1)
        network.connect(("old", shard), ("new", shard), total_bytes)
    for shard, capacity in enumerate(capacities):
        network.connect(("hub", zones.get(shard)), ("new", shard), total_bytes)
        network.connect(("new", shard), _SINK, capacity)
    for zone in dict.fromkeys([None, *zones.values()]):
        network.connect(("hub", zone), _CENTRE, total_bytes, cross_zone_cost - 1)
        network.connect(_CENTRE, ("hub", zone), total_bytes)
    network.solve()

    transfers = defaultdict(int)
    for ((_, old_shard), *_, (_, new_shard), _), amount in network.routes():
        transfers[old_shard, new_shard] += amount
    return dict(transfers)
