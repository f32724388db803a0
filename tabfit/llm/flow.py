"""Token allocation for source mixing: derive quotas from weights and fill them by min-cost flow.

Operates only on totals per source and per source set, never on individual documents.
"""

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise

Source = str | None
SourceSet = tuple[Source, ...]

# Number of increasing-cost edges per epoch (one pass over a source set's documents).
STEPS_PER_EPOCH = 16


def allocate_budget(
    budget: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's cap."""
    allocations = dict.fromkeys(caps, Fraction(0))
    active_weights = {
        source: Fraction(weights[source])
        for source in allocations
        if weights.get(source)
    }
    total_weight = sum(active_weights.values())
    # Process sources in the order they reach their cap, so a single pass is enough.
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        allocations[source] = min(
            budget * active_weights[source] / total_weight, caps[source]
        )
        budget -= allocations[source]
        total_weight -= active_weights[source]
    return allocations


def solve_min_cost_flow(
    sizes: Mapping[SourceSet, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter]:
    """Return the token count each source takes from each source set, minimizing repetition.

    Tokens enter a source set through parallel edges of increasing cost, each with a capacity of
    ``1 / STEPS_PER_EPOCH`` of its size, so the cost is convex in the number of epochs. They then
    flow at zero cost to the set's sources, up to their quotas. The result is a maximum flow:
    quotas go unmet only if the combined demand of overlapping sources exceeds what their
    documents can supply.

    Uses the successive shortest paths algorithm. Only the first edge of a path has a cost, so
    shortest paths are found by enabling those edges in ascending order of cost.
    """
    graph = _ResidualGraph(quotas)
    supplied = Counter()
    for step in range(1, max_repeats * STEPS_PER_EPOCH + 1):
        for source_set, size in sizes.items():
            capacity = size * step // STEPS_PER_EPOCH
            while pushed := graph.augment(source_set, capacity - supplied[source_set]):
                supplied[source_set] += pushed
    return {source: +flow for source, flow in graph.drawn.items()}


class _ResidualGraph:
    """The residual graph between source sets and sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.drawn = {source: Counter() for source in quotas}
        self._unmet = dict(quotas)
        self._dead_ends: set[Source] = set()

    def augment(self, source_set: SourceSet, supply: int) -> int:
        """Push up to ``supply`` tokens along one augmenting path and return the amount pushed."""
        path = self._path_from(source_set) if supply else []
        if not path:
            return 0
        # Each intermediate source reroutes an equal flow from another set to the next source.
        reverse_edges = [
            (edge_set, source) for (_, source), (edge_set, _) in pairwise(path)
        ]
        last_source = path[-1][1]
        residuals = (self.drawn[source][edge_set] for edge_set, source in reverse_edges)
        bottleneck = min(supply, self._unmet[last_source], *residuals)
        for edge_set, source in path:
            self.drawn[source][edge_set] += bottleneck
        for edge_set, source in reverse_edges:
            self.drawn[source][edge_set] -= bottleneck
        self._unmet[last_source] -= bottleneck
        return bottleneck

    def _path_from(self, start: SourceSet) -> list[tuple[SourceSet, Source]]:
        """Find a shortest path to an unmet quota by BFS and return its set-to-source edges."""
        visited, queue = set(), deque([(start, [])])
        while queue:
            source_set, path = queue.popleft()
            for source in source_set:
                if self._unmet[source]:
                    return [*path, (source_set, source)]
            for source in source_set:
                if source not in visited and source not in self._dead_ends:
                    visited.add(source)
                    next_path = [*path, (source_set, source)]
                    queue += ((next_set, next_path) for next_set in +self.drawn[source])
        self._dead_ends |= visited
        return []
