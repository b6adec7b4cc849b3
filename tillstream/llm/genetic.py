"""One island of a grouping genetic algorithm for bin packing (after Falkenauer, 1996).

A packing is an array that maps each item to a bin id, numbered consecutively from 0. The bins are
the genes. Fitness favors fewer bins, with ties broken in favor of fuller bins.
"""

from collections import defaultdict

import numpy as np

_BINS_TO_EMPTY = 4
_MAX_INJECTED_BINS = 24


class Island:
    """Evolves packings for items with the given `sizes`, each at most `capacity`."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: list[int]):
        self.sizes, self.capacity = sizes, capacity
        self.random = np.random.default_rng(seed)
        self.fewest_bins = lower_bound(sizes, capacity)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing with increasing sort noise.

        The first packing has no noise, so the best is never worse than plain best-fit decreasing.
        """
        unassigned = np.full(len(self.sizes), -1)
        population = []
        for roughness in np.linspace(0, 0.2, population_size):
            population.append(self._best_fit(unassigned, roughness))
            if self.is_optimal(population[-1]):
                break
        return population

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Run up to `num_offspring` crossovers and return the top `population_size`, best first."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda entry: entry[0],
        )
        for _ in range(num_offspring):
            if self.is_optimal(ranked[0][1]):
                break
            recipient_index, donor_index = self.random.integers(
                len(ranked), size=(2, 2)
            ).min(axis=1)
            child = self.crossover(ranked[recipient_index][1], ranked[donor_index][1])
            if (cost := self.cost(child)) not in [
                existing_cost for existing_cost, _ in ranked
            ]:
                ranked = sorted([*ranked, (cost, child)], key=lambda entry: entry[0])[
                    :population_size
                ]
        return [packing for _, packing in ranked[:population_size]]

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled `donor` bins into `recipient` and repack displaced items by best fit.

        Recipient bins that share an item with an injected bin are removed. A few of the
        recipient's emptiest bins are also removed as a mutation.
        """
        fullest_bins = np.argsort(-self._noisy_loads(donor))[: donor.max() // 2 + 1]
        num_injected = min(
            self.random.integers(1, _MAX_INJECTED_BINS + 1), len(fullest_bins)
        )
        is_injected = np.isin(
            donor, self.random.choice(fullest_bins, num_injected, replace=False)
        )
        emptiest_bins = np.argsort(self._noisy_loads(recipient))[:_BINS_TO_EMPTY]
        child = np.where(
            np.isin(recipient, np.append(recipient[is_injected], emptiest_bins)),
            -1,
            recipient,
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        return self._best_fit(child, roughness=self.random.choice([0, 0.1]))

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which lies in (0, 1]."""
        fill_ratios = np.bincount(packing, self.sizes) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def is_optimal(self, packing: np.ndarray) -> bool:
        return bool(packing.max() < self.fewest_bins)

    def _noisy_loads(self, packing: np.ndarray) -> np.ndarray:
        """Return bin loads with random jitter to break ties."""
        loads = np.bincount(packing, self.sizes)
        return loads + self.random.random(len(loads))

    def _best_fit(self, partial_packing: np.ndarray, roughness: float) -> np.ndarray:
        """Pack unassigned items by best-fit decreasing, with sort noise scaled by `roughness`."""
        is_assigned = partial_packing >= 0
        unassigned = np.flatnonzero(partial_packing < 0)
        noisy_sizes = self.sizes[unassigned] * (
            1 + roughness * self.random.standard_normal(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-noisy_sizes, kind="stable")]
        residuals = self.capacity - np.bincount(
            partial_packing[is_assigned], self.sizes[is_assigned]
        ).astype(np.int64)
        open_bins = np.flatnonzero((residuals > 0) & (residuals < self.capacity))

        # Bit r of `residual_mask` is set if some bin has a residual capacity of exactly r.
        bins_by_residual: dict[int, list[int]] = defaultdict(list)
        for bin_id, residual in zip(open_bins.tolist(), residuals[open_bins].tolist()):
            bins_by_residual[residual].append(bin_id)
        residual_mask = sum(1 << residual for residual in bins_by_residual)
        num_bins = len(residuals)
        assignments = []
        for size in self.sizes[unassigned].tolist():
            if feasible_mask := residual_mask >> size:
                residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
                bin_id = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
            else:
                bin_id, residual, num_bins = num_bins, self.capacity, num_bins + 1
            assignments.append(bin_id)
            bins_by_residual[residual - size].append(bin_id)
            residual_mask |= 1 << residual - size

        packing = partial_packing.copy()
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required (Martello and Toth, 1990).

    For any k up to half the capacity, an item larger than capacity - k cannot share a bin with
    an item of size k or more.
    """
    counts = np.bincount(sizes, minlength=capacity + 2)
    suffix_counts = np.cumsum(counts[::-1])[::-1]
    suffix_volumes = np.cumsum((counts * np.arange(len(counts)))[::-1])[::-1]
    min_sizes = np.arange(capacity // 2 + 1)
    large_cutoffs = capacity - min_sizes + 1
    bounds = (
        suffix_counts[large_cutoffs]
        - (suffix_volumes[large_cutoffs] - suffix_volumes[min_sizes]) // capacity
    )
    return int(max(bounds.max(), suffix_counts[capacity // 2 + 1]))
