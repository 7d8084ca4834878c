"""Packing pieces into bins: every exchange between any two bins is looked for."""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np

from fleetlens.llm.packing import fewest_bins, pack

CAPACITY = 2048


def _helps(low: list[int], high: list[int], capacity: int) -> bool:
    """Whether ``high`` can take one or two pieces of ``low``, for at most one of its own, and be fuller."""
    give = {*low, *(a + b for a, b in combinations(low, 2))}
    return any(0 < size - out <= capacity - sum(high) for size in give for out in (0, *high))


def test_no_exchange_between_any_two_bins_is_left():
    sizes = np.random.default_rng(5).integers(500, 900, 600)
    packed = pack(sizes, CAPACITY)
    bins = [sizes[packed == b].tolist() for b in np.unique(packed)]
    assert sum(map(len, bins)) == len(sizes) and max(map(sum, bins)) <= CAPACITY
    assert len(bins) == fewest_bins(sizes, CAPACITY) or not any(
        _helps(low, high, CAPACITY) for low, high in permutations(bins, 2) if sum(low) <= sum(high))


def test_no_packing_goes_below_the_fewest_bins():
    def best(sizes: list[int], loads: tuple[int, ...] = ()) -> int:
        if not sizes:
            return len(loads)
        tries = {tuple(sorted((*loads[:k], load + sizes[0], *loads[k + 1:]))) for k, load in enumerate(loads) if load + sizes[0] <= 10}
        return min(best(sizes[1:], t) for t in {*tries, tuple(sorted((*loads, sizes[0])))})

    random = np.random.default_rng(2)
    for _ in range(60):
        sizes = random.integers(1, 11, 6)
        assert fewest_bins(sizes, 10) <= best(sizes.tolist()) <= len(np.unique(pack(sizes, 10)))
