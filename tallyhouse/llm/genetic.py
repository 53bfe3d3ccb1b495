"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin, so offspring inherit sets of items that fit well together.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Sequence
from random import Random
from typing import NamedTuple

_MAX_INJECTED_BINS = 16
_MUTATION_BINS = 3
# Relative noise applied to item sizes to randomize the best-fit insertion order.
_SIZE_JITTER = 0.1


class Bin(NamedTuple):
    """The total size and indices of the items in a bin."""

    fill: int
    items: tuple[int, ...]


Packing = list[Bin]


def cost(packing: Packing) -> tuple[int, int]:
    """Rank by fewest bins, then most uneven fill, since nearly empty bins are easy to eliminate."""
    return len(packing), -sum(fill * fill for fill, _ in packing)


class Island:
    """Evolves a population of packings for items with the given sizes."""

    def __init__(self, sizes: Sequence[int], capacity: int, rng: Random) -> None:
        self._sizes = sizes
        self._capacity = capacity
        self._random = rng
        num_large_items = sum(2 * size > capacity for size in sizes)
        self._fewest_possible = max(-(-sum(sizes) // capacity), num_large_items, 1)

    def packing_of(self, bins: Iterable[Sequence[int]]) -> Packing:
        """Build a packing from the item indices of each bin."""
        return [
            Bin(sum(self._sizes[item] for item in items), tuple(items))
            for items in bins
        ]

    def best_fit(self, bins: Packing, items: Iterable[int], blur: float = 0) -> Packing:
        """Add items to ``bins`` using best-fit decreasing, with the order jittered by ``blur``."""
        sizes = self._sizes
        capacity = self._capacity
        uniform = self._random.uniform
        free_space = sorted(
            (capacity - fill, bin_idx) for bin_idx, (fill, _) in enumerate(bins)
        )
        for item in sorted(
            items, key=lambda item: -sizes[item] * uniform(1 - blur, 1 + blur)
        ):
            pos = bisect_left(free_space, (sizes[item], 0))
            if pos == len(free_space):
                free_space.append((capacity, len(bins)))
                bins.append(Bin(0, ()))
            remaining, bin_idx = free_space.pop(pos)
            bins[bin_idx] = Bin(
                bins[bin_idx].fill + sizes[item], (*bins[bin_idx].items, item)
            )
            insort(free_space, (remaining - sizes[item], bin_idx))
        return bins

    def crossover(self, recipient: Packing, donor: Packing) -> Packing:
        """Inject well-filled donor bins into the recipient and repack the displaced items.

        As a mutation, the recipient's emptiest bin and a few random non-full bins are repacked too.
        """
        fullest_bins = sorted(donor, key=lambda bin_: -bin_.fill)[: len(donor) // 2 + 1]
        num_injected = self._random.randint(
            1, min(len(fullest_bins), _MAX_INJECTED_BINS)
        )
        child = self._random.sample(fullest_bins, num_injected)
        injected = {item for _, items in child for item in items}
        non_full = [bin_ for bin_ in recipient if bin_.fill < self._capacity]
        to_repack = {
            min(recipient),
            *self._random.sample(non_full, min(len(non_full), _MUTATION_BINS)),
        }
        displaced = []
        for bin_ in recipient:
            if bin_ in to_repack or not injected.isdisjoint(bin_.items):
                displaced += [item for item in bin_.items if item not in injected]
            else:
                child.append(bin_)
        return self.best_fit(child, displaced, self._random.choice((0, _SIZE_JITTER)))

    def evolve(
        self, population: Sequence[Packing], pop_size: int, num_offspring: int
    ) -> list[Packing]:
        """Fill the population to ``pop_size``, breed ``num_offspring`` and return it sorted by cost.

        An empty population is seeded with best-fit decreasing, so the result is never worse than
        that. If a packing reaches the lower bound on bins, the search stops and returns only it.
        """
        by_cost = {cost(packing): packing for packing in population}
        for step in range(min(len(population), pop_size) - pop_size, num_offspring):
            if by_cost and min(by_cost)[0] == self._fewest_possible:
                return [by_cost[min(by_cost)]]
            if step < 0:
                child = self.best_fit(
                    [], range(len(self._sizes)), _SIZE_JITTER if by_cost else 0
                )
            else:
                parents = (
                    min(self._random.choices(list(by_cost), k=2)) for _ in range(2)
                )
                child = self.crossover(*(by_cost[parent] for parent in parents))
            by_cost[cost(child)] = child
            while len(by_cost) > pop_size:
                del by_cost[max(by_cost)]
        return [by_cost[key] for key in sorted(by_cost)]
