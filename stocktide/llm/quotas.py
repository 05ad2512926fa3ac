"""Compute per-source word quotas and allocate them across groups of documents.

Documents that belong to the same sources form a membership pattern. Allocation is a min-cost flow of words from
patterns to their sources' quotas. The cost is convex: the more of a pattern is used, the higher its cost per word.
"""

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]

# Number of times the cost per word increases during one pass over a pattern.
COST_STEPS = 16


def allocate_capped_targets(
    limits: Mapping[Source, float], weights: Mapping[Source, float], total: float
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at its limit and redistributing the excess to the others."""
    targets = dict.fromkeys(limits, 0.0)
    uncapped = [source for source in limits if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in uncapped)
    uncapped.sort(key=lambda source: limits[source] / weights[source], reverse=True)
    while (
        uncapped
        and limits[uncapped[-1]] * remaining_weight < total * weights[uncapped[-1]]
    ):
        capped_source = uncapped.pop()
        targets[capped_source] = float(limits[capped_source])
        total, remaining_weight = (
            total - limits[capped_source],
            remaining_weight - weights[capped_source],
        )
    return targets | {
        source: total * weights[source] / remaining_weight for source in uncapped
    }


def solve_min_cost_flow(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Pattern, dict[Source, int]]:
    """Return word counts by pattern and source that fill the quotas as far as possible at minimum cost.

    Uses the successive shortest path algorithm. Only the edges into the patterns have a cost, so any path starting
    with the cheapest unsaturated cost step is a shortest path, and the steps can be processed in order.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_passes * COST_STEPS):
        for pattern, size in pattern_sizes.items():
            network.send(
                pattern, size * (step + 1) // COST_STEPS - size * step // COST_STEPS
            )
    return {
        pattern: {source: network.flow[source][pattern] for source in pattern}
        for pattern in pattern_sizes
    }


class _FlowNetwork:
    """The current flow from patterns to sources, and each source's remaining quota."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.flow = {source: defaultdict(int) for source in quotas}
        self._lacking = dict(quotas)
        self._closed: set[Source] = set()

    def send(self, pattern: Pattern, supply: int) -> None:
        """Push up to ``supply`` words from ``pattern`` to unfilled quotas, rerouting existing flow where needed."""
        while supply and (path := self._open_path(pattern)):
            end, reroutes = path
            amount = min(
                supply,
                self._lacking[end],
                *(self.flow[old][rerouted] for old, rerouted, _ in reroutes),
            )
            for old, rerouted, new in reroutes:
                self.flow[old][rerouted] -= amount
                self.flow[new][rerouted] += amount
            self.flow[reroutes[0][0] if reroutes else end][pattern] += amount
            self._lacking[end] -= amount
            supply -= amount

    def _open_path(
        self, pattern: Pattern
    ) -> tuple[Source, list[tuple[Source, Pattern, Source]]] | None:
        """Find an augmenting path by breadth-first search, or return None if there is none.

        Returns the nearest source with remaining quota and the reroutes (old source, pattern, new source) to reach it.
        """
        paths = {
            source: []
            for source in sorted(pattern, key=self._lacking.get, reverse=True)
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self._lacking[source]:
                return source, paths[source]
            if source in self._closed:
                continue
            for supplier in (
                supplier for supplier, amount in self.flow[source].items() if amount
            ):
                for neighbour in (
                    neighbour for neighbour in supplier if neighbour not in paths
                ):
                    paths[neighbour] = [*paths[source], (source, supplier, neighbour)]
                    queue.append(neighbour)
        self._closed.update(paths)
        return None
