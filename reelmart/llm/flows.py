"""Plan data transfers between shards as a minimum-cost flow problem."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

MOVE_COST = 1
CROSS_ZONE_COST = 2


class Transfer(NamedTuple):
    """Bytes assigned from a source shard to a target shard. No data moves if the two are the same."""

    source: int
    target: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Plan how to rebalance shards of the given sizes into shards 0, 1, ... of the given capacities.

    The plan minimizes the bytes moved and, if `zones` (such as racks) are given, cross-zone traffic. Transfers are
    routed through one hub per zone and a global hub, so the network is linear rather than quadratic in shard count.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ValueError(
            f"{sum(sizes.values())} bytes do not fit into a capacity of {sum(capacities)}"
        )

    def iter_hubs(shard: int) -> Iterator[tuple[Hashable, int]]:
        yield ("stay", shard), 0
        if zones and shard in zones:
            yield ("zone", zones[shard]), MOVE_COST
        yield "anywhere", CROSS_ZONE_COST

    network = FlowNetwork()
    senders = defaultdict(list)
    receivers = defaultdict(list)
    for shard, size in sorted(sizes.items()):
        network.connect("start", ("old", shard), size, 0)
        for hub, cost in iter_hubs(shard):
            senders[hub].append(
                (shard, network.connect(("old", shard), hub, size, cost))
            )
    for shard, capacity in enumerate(capacities):
        network.connect(("new", shard), "end", capacity, 0)
        for hub, _ in iter_hubs(shard):
            receivers[hub].append(
                (shard, network.connect(hub, ("new", shard), capacity, 0))
            )
    network.saturate("start", "end")
    return sorted(
        transfer
        for hub in senders
        for transfer in _decompose_flow(senders[hub], receivers[hub])
    )


@dataclass(eq=False, repr=False, slots=True)
class Arc:
    head: Hashable
    room: int
    cost: int
    reverse: Arc | None = None

    @property
    def flow(self) -> int:
        return self.reverse.room


class FlowNetwork:
    """Min-cost max-flow solver that repeatedly pushes a blocking flow along the minimum-cost paths."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[Arc]] = defaultdict(list)

    def connect(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> Arc:
        arc = Arc(head, capacity, cost)
        arc.reverse = Arc(tail, 0, -cost, arc)
        self._arcs[tail].append(arc)
        self._arcs[head].append(arc.reverse)
        return arc

    def saturate(self, source: Hashable, sink: Hashable) -> None:
        while sink in (admissible_arcs := self._cheapest_arcs(source)):
            while self._push(source, sink, inf, admissible_arcs):
                continue

    def _cheapest_arcs(self, source: Hashable) -> dict[Hashable, list[Arc]]:
        """Return each reachable node's arcs on minimum-cost paths, breaking ties by hop count to prevent cycles."""
        dist, queue = {source: (0, 0)}, deque([source])

        def distance_via(node: Hashable, arc: Arc) -> tuple[int, int]:
            return dist[node][0] + arc.cost, dist[node][1] + 1

        while queue:
            node = queue.popleft()
            for arc in self._arcs[node]:
                if arc.room and distance_via(node, arc) < dist.get(arc.head, (inf, 0)):
                    dist[arc.head] = distance_via(node, arc)
                    queue.append(arc.head)
        return {
            node: [
                arc
                for arc in reversed(self._arcs[node])
                if arc.room and distance_via(node, arc) == dist[arc.head]
            ]
            for node in dist
        }

    def _push(
        self,
        node: Hashable,
        sink: Hashable,
        limit: float,
        admissible_arcs: dict[Hashable, list[Arc]],
    ) -> int:
        if node == sink:
            return limit
        while admissible_arcs[node]:
            arc = admissible_arcs[node][-1]
            if arc.room and (
                pushed := self._push(
                    arc.head, sink, min(limit, arc.room), admissible_arcs
                )
            ):
                arc.room -= pushed
                arc.reverse.room += pushed
                return pushed
            admissible_arcs[node].pop()
        return 0


def _decompose_flow(
    senders: list[tuple[int, Arc]], receivers: list[tuple[int, Arc]]
) -> Iterator[Transfer]:
    """Decompose the flow through a hub into direct shard-to-shard transfers."""
    demands = ((shard, arc.flow) for shard, arc in receivers if arc.flow)
    demand = 0
    for source, arc in senders:
        supply = arc.flow
        while supply:
            if not demand:
                target, demand = next(demands)
            size = min(supply, demand)
            yield Transfer(source, target, size)
            supply, demand = supply - size, demand - size
