"""Allocate words from overlapping pools to source quotas, minimising the cost of repetition."""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

_ORIGIN, _SINK = 0, 1


class SourcePool(NamedTuple):
    """Texts shared by the same set of sources. ``words`` is their deduplicated word count, and
    ``limits`` is the maximum number of words each source can take from the pool."""

    words: int
    limits: Mapping[int, int]


def repetition_cost_breakpoints() -> Iterator[float]:
    """Yield the epoch counts at which the marginal cost of a word from a pool increases."""
    epochs = 0.0
    while True:
        epochs += 0.25 if epochs < 4 else epochs
        yield epochs


def min_cost_max_flow(
    pools: Sequence[SourcePool], quotas: Sequence[int]
) -> list[dict[int, int]]:
    """Return the word count each pool allocates to each of its sources in a min-cost maximum flow.

    The network is origin -> pool -> source -> sink. Only origin -> pool arcs have a cost: each word
    costs the index of its repetition step, so the cost is convex. An augmenting path therefore
    costs the same as its first arc, and the successive shortest path algorithm reduces to raising
    capacity one step at a time and pushing the maximum flow at each step.
    """
    network = _ResidualNetwork(2 + len(quotas) + len(pools))
    for source, quota in enumerate(quotas):
        network.connect(2 + source, _SINK, quota)
    supply_arcs, allocation_arcs = [], []
    for node, pool in enumerate(pools, 2 + len(quotas)):
        supply_arcs.append(network.connect(_ORIGIN, node, 0))
        allocation_arcs.append(
            {s: network.connect(node, 2 + s, n) for s, n in pool.limits.items()}
        )

    max_epochs = max(
        (sum(p.limits.values()) / p.words for p in pools if p.words), default=0
    )
    unmet_demand = sum(quotas)
    for epochs in repetition_cost_breakpoints():
        for arc, pool in zip(supply_arcs, pools):
            network.room[arc] = int(epochs * pool.words) - network.flow(arc)
        unmet_demand -= network.saturate()
        if not unmet_demand or epochs > max_epochs:
            break
    return [
        {source: network.flow(arc) for source, arc in arcs.items()}
        for arcs in allocation_arcs
    ]


class _ResidualNetwork:
    """A residual network for Dinic's algorithm. Arc ``a ^ 1`` is the reverse of arc ``a``."""

    def __init__(self, n_nodes: int):
        self.leaving = [[] for _ in range(n_nodes)]
        self.head, self.room = [], []

    def connect(self, tail: int, head: int, capacity: int) -> int:
        arc = len(self.head)
        self.leaving[tail].append(arc)
        self.leaving[head].append(arc ^ 1)
        self.head += [head, tail]
        self.room += [capacity, 0]
        return arc

    def flow(self, arc: int) -> int:
        return self.room[arc ^ 1]

    def saturate(self) -> int:
        """Push flow until no augmenting path remains, and return the total flow added."""
        added_flow = 0
        while level_graph := self._shortest_path_arcs():
            path = []
            while path or level_graph[_ORIGIN]:
                node = self.head[path[-1]] if path else _ORIGIN
                if node == _SINK:
                    bottleneck = min(self.room[arc] for arc in path)
                    for arc in path:
                        self.room[arc] -= bottleneck
                        self.room[arc ^ 1] += bottleneck
                    added_flow, path = added_flow + bottleneck, []
                elif not level_graph[node]:
                    level_graph[self.head[path.pop() ^ 1]].pop()
                elif self.room[level_graph[node][-1]]:
                    path.append(level_graph[node][-1])
                else:
                    level_graph[node].pop()
        return added_flow

    def _shortest_path_arcs(self) -> dict[int, list[int]] | None:
        """Return the BFS level graph as arcs per node, or ``None`` if the sink is unreachable."""
        depth = {_ORIGIN: 0}
        level_graph = {}
        queue = deque([_ORIGIN])
        while queue:
            node = queue.popleft()
            level_graph[node] = []
            for arc in self.leaving[node]:
                if self.room[arc]:
                    head = self.head[arc]
                    if head not in depth:
                        depth[head] = depth[node] + 1
                        queue.append(head)
                    if depth[head] > depth[node]:
                        level_graph[node].append(arc)
        return level_graph if _SINK in depth else None
