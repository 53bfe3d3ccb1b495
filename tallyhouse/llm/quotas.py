"""Compute per-source quotas for a data mix and fill them using min-cost flow.

A pattern groups documents that belong to the same set of sources. Words flow from a pattern to any
of its sources, then to the sink up to each source's quota. A pattern's marginal cost increases with
the fraction already used, so the min-cost flow minimizes repetition.
"""

from collections import Counter, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]

# Number of per-word cost increments in each full pass over a pattern.
PRICE_STEPS = 8


def compute_capped_targets(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess until no source exceeds its cap."""
    targets = dict.fromkeys(caps, 0.0)
    weighted_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = min(
            float(caps[source]), total * weights[source] / remaining_weight
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


class _FlowNetwork:
    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.inflow: dict[Source, Counter[Pattern]] = {
            source: Counter() for source in quotas
        }
        self._unmet = dict(quotas)
        self._cut_off: set[Source] = set()

    def _path(self, start: Pattern) -> list[tuple[Source, Pattern, Source]]:
        """Find an augmenting path to an unmet quota and return it in reverse order.

        Each edge ``(src, pattern, dst)`` reroutes a pattern's words from one source to another.
        The last edge adds new flow from ``start`` without reducing any source's inflow.
        """
        parent_edges = {
            src: (src, start, src) for src in start if src not in self._cut_off
        }
        queue = deque(parent_edges)
        while queue:
            source = queue.popleft()
            if self._unmet[source]:
                path = [parent_edges[source]]
                while path[-1][0] != path[-1][2]:
                    path.append(parent_edges[path[-1][0]])
                return path
            for pattern in +self.inflow[source]:
                for neighbor in pattern:
                    if neighbor not in parent_edges and neighbor not in self._cut_off:
                        parent_edges[neighbor] = (source, pattern, neighbor)
                        queue.append(neighbor)
        self._cut_off.update(parent_edges)
        return []

    def push(self, start: Pattern, supply: int) -> int:
        """Push up to ``supply`` words from the ``start`` pattern and return the number pushed."""
        remaining = supply
        while remaining and (path := self._path(start)):
            reroutes, end = path[:-1], path[0][2]
            bottleneck = min(
                remaining,
                self._unmet[end],
                *(self.inflow[src][via] for src, via, _ in reroutes),
            )
            for src, pattern, _ in reroutes:
                self.inflow[src][pattern] -= bottleneck
            for _, pattern, dst in path:
                self.inflow[dst][pattern] += bottleneck
            self._unmet[end] -= bottleneck
            remaining -= bottleneck
        return supply - remaining


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter[Pattern]]:
    """Return the word count each source draws from each pattern in a min-cost maximum flow.

    Uses successive shortest paths. Only edges into patterns have a cost, so every path starting
    at the cheapest unsaturated cost step is a shortest path.
    """
    network, used = _FlowNetwork(quotas), Counter()
    for step in range(1, max_repeats * PRICE_STEPS + 1):
        for pattern, size in sizes.items():
            used[pattern] += network.push(
                pattern, size * step // PRICE_STEPS - used[pattern]
            )
    return network.inflow
