"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), applied to the items of one pool.

A *packing* is an array that maps each item to its bin index. Bin indices are contiguous and start at 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
# Minimum fraction of its capacity at which a bin counts as well filled.
_WELL_FILLED_RATIO = 0.99
# Number of least-filled bins, and of random non-full bins, that a mutation empties.
_EMPTIEST, _AT_RANDOM = 4, 24
# Standard deviation of the noise added to sizes when sorting unassigned items, as a fraction of the capacity.
_NOISE_SCALE = 0.02


class Island:
    """Evolves packings of items with the given ``sizes``, each at most ``capacity``, using its own random generator."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.sizes = sizes
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = -(-int(sizes.sum()) // capacity)

    def founders(self, count: int) -> list[np.ndarray]:
        """Create the initial population: best-fit decreasing, so no result is worse than it, plus noisy variants."""
        empty = np.full(len(self.sizes), _UNASSIGNED)
        return [self._best_fit(empty, _NOISE_SCALE * i) for i in range(count)]

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_children: int
    ) -> list[np.ndarray]:
        """Breed up to ``num_children`` one at a time, keeping the best ``population_size``; return those best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_children):
            costs = sorted(by_cost)[:population_size]
            if costs[0][0] == self.fewest_bins:
                break
            by_cost = {cost: by_cost[cost] for cost in costs}
            # Select the recipient by binary tournament and the donor uniformly at random.
            *tournament, donor_rank = self.random.integers(len(costs), size=3)
            child = self.mutate(
                self.cross(by_cost[costs[min(tournament)]], by_cost[costs[donor_rank]])
            )
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by fewest bins, then by largest sum of squared fills, which favours full and nearly empty bins."""
        fills = self._fills(packing)
        return len(fills), -int(fills @ fills)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Cross two packings by injecting some of the donor's well-filled bins, intact, into the recipient.

        Recipient bins that then contain a duplicate item are removed, and displaced items are reinserted by best fit.
        """
        fills = self._fills(donor)
        # A donor bin is more likely to be chosen when the recipient wastes more space around its items.
        waste = np.bincount(donor, (self.capacity - self._fills(recipient))[recipient])
        probs = (0.01 + waste / self.capacity) * self.random.random()
        injected = (
            (fills >= _WELL_FILLED_RATIO * self.capacity)
            & (self.random.random(len(fills)) < probs)
        )[donor]
        child = np.where(
            np.isin(recipient, recipient[injected]), _UNASSIGNED, recipient
        )
        child[injected] = donor[injected] + len(recipient)
        return self._best_fit(child, 0)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack the least-filled bins and a few random ones by best fit; return the better of mutant and original."""
        fills = self._fills(packing)
        sampled_bins = self.random.permutation(np.flatnonzero(fills < self.capacity))[
            :_AT_RANDOM
        ]
        emptied_bins = np.concatenate(
            [np.argsort(fills, kind="stable")[:_EMPTIEST], sampled_bins]
        )
        mutant = self._best_fit(
            np.where(np.isin(packing, emptied_bins), _UNASSIGNED, packing), _NOISE_SCALE
        )
        return min(mutant, packing, key=self.cost)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def _best_fit(self, partial_packing: np.ndarray, noise_scale: float) -> np.ndarray:
        """Place each unassigned item, in decreasing order of noisy size, in the fullest bin it fits or a new one."""
        fills = self._fills(partial_packing)
        packing = np.append(np.cumsum(fills > 0) - 1, _UNASSIGNED)[partial_packing]
        free_space = self.capacity - fills[fills > 0]
        unassigned = np.flatnonzero(partial_packing == _UNASSIGNED)
        noise = self.random.normal(0, noise_scale * self.capacity, len(unassigned))
        unassigned = unassigned[
            np.argsort(noise - self.sizes[unassigned], kind="stable")
        ]

        # Encode each open bin as free space * scale + bin index, so that a sorted list orders bins by free space.
        scale = len(self.sizes)
        num_bins = len(free_space)
        assigned_bins = []
        open_bins = np.sort(
            (free_space * scale + np.arange(num_bins))[free_space > 0]
        ).tolist()
        for scaled_size in (self.sizes[unassigned] * scale).tolist():
            index = bisect_left(open_bins, scaled_size)
            if index < len(open_bins):
                bin_key = open_bins.pop(index) - scaled_size
            else:
                bin_key = self.capacity * scale + num_bins - scaled_size
                num_bins = num_bins + 1
            assigned_bins.append(bin_key % scale)
            if bin_key >= scale:
                insort(open_bins, bin_key)
        packing[unassigned] = assigned_bins
        return packing
