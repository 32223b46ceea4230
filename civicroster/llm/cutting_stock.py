"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram of sizes, so runtime depends on the capacity rather than the number of
items. A pattern specifies how many items of each size are packed into one bin.
"""

import numpy as np

_TOLERANCE = 1e-7

# Also generate candidate patterns of up to this many items, as they allow larger simplex steps.
_SHORT_PATTERNS = 4


def plan_bins(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that satisfy the demand exactly.

    The LP solution is rounded down, leaving less than one bin of items per size. The remaining
    items are packed greedily, largest first.
    """
    plan, remaining = [], demand.copy()

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        in_pattern = pattern > 0
        bin_count = min(
            max_bins, int((remaining[in_pattern] // pattern[in_pattern]).min())
        )
        if bin_count > 0:
            plan.append((pattern, bin_count))
            remaining[:] -= bin_count * pattern

    if remaining.any():
        for pattern, bin_count in zip(
            *solve_relaxation(sizes, demand, capacity), strict=True
        ):
            allocate_bins(pattern, int(bin_count + _TOLERANCE))
    while remaining.any():
        allocate_bins(_greedy_pattern(sizes, remaining, capacity), int(remaining.max()))
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and fractional bin counts within ``gap`` of the LP optimum.

    The simplex basis holds one pattern per size. Its dual prices feed a knapsack pricing problem,
    which finds patterns whose value exceeds their cost of one bin, or proves that none exist.
    """
    # Perturb the demand to break ties between pivots and prevent cycling.
    perturbed_demand = demand + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    basis = _SimplexBasis(sizes, perturbed_demand, capacity)
    lower_bound = perturbed_demand @ sizes / capacity
    prev_objective = np.inf
    while lower_bound * (1 + gap) < basis.bins.sum() < prev_objective:
        prev_objective = basis.bins.sum()
        candidates = _best_patterns(sizes, basis.prices(), capacity)
        pattern_idx, item_idx = np.nonzero(candidates)
        for step in range(len(sizes)):
            values = np.bincount(
                pattern_idx,
                candidates[pattern_idx, item_idx] * basis.prices()[item_idx],
            )
            if step == 0:
                lower_bound = max(lower_bound, prev_objective / values.max())
            if values.max() <= 1 + _TOLERANCE:
                break
            basis.enter(candidates[values.argmax()])
    return basis.patterns, np.maximum((basis.inverse * demand).sum(axis=1), 0)


class _SimplexBasis:
    """A simplex basis: one pattern per size, bin counts that meet demand, and the basis inverse."""

    def __init__(self, sizes: np.ndarray, demand: np.ndarray, capacity: int):
        """Initialize by packing largest first, using each pattern until a size is exhausted."""
        self.patterns = np.eye(len(sizes), dtype=np.int64)
        self.inverse = np.eye(len(sizes))
        self.bins = demand.copy()
        unpacked = np.ones(len(sizes), bool)
        for _ in sizes:
            unpacked[
                self.enter(_greedy_pattern(sizes, unpacked * capacity, capacity))
            ] = False

    def prices(self) -> np.ndarray:
        return self.inverse.sum(axis=0)

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot the pattern into the basis and return the index of the leaving pattern."""
        items = np.flatnonzero(pattern)
        direction = (self.inverse[:, items] * pattern[items]).sum(axis=1)
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            (self.bins[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot_row = self.inverse[leaving] / direction[leaving]
        bin_count = self.bins[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(direction)
        self.inverse[affected_rows] -= direction[affected_rows, None] * pivot_row
        self.bins = np.maximum(self.bins - direction * bin_count, 0)
        self.patterns[leaving], self.inverse[leaving], self.bins[leaving] = (
            pattern,
            pivot_row,
            bin_count,
        )
        return leaving


def _best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, plus the best short patterns.

    The knapsack table stores the best pattern for each capacity. Each pass allows one more item.
    """
    capacities = np.arange(capacity + 1)
    unit_patterns = np.eye(len(sizes), dtype=np.int32)
    residual = capacities[:, None] - sizes
    gain = np.where(residual >= 0, prices, -np.inf)
    residual = np.maximum(residual, 0)
    values = np.zeros(len(capacities))
    patterns = np.zeros(gain.shape, np.int32)
    candidates = []
    while True:
        trial_values = gain[capacities] + values[residual[capacities]]
        items = trial_values.argmax(axis=1)
        best_values = trial_values.max(axis=1)
        improved = best_values > values[capacities] + _TOLERANCE / capacity
        if not improved.any():
            return np.concatenate(
                [*candidates, patterns[capacity - sizes] + unit_patterns]
            )
        capacities = capacities[improved]
        items = items[improved]
        values[capacities], patterns[capacities] = (
            best_values[improved],
            patterns[residual[capacities, items]] + unit_patterns[items],
        )
        if len(candidates) + 1 < _SHORT_PATTERNS:
            candidates.append(patterns[capacity - sizes] + unit_patterns)
        capacities = np.arange(capacities[0], capacity + 1)


def _greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    while len(
        feasible_items := np.flatnonzero(
            (pattern < available) & (sizes <= free_capacity)
        )
    ):
        item = feasible_items[sizes[feasible_items].argmax()]
        pattern[item] = min(available[item], free_capacity // sizes[item])
        free_capacity -= pattern[item] * sizes[item]
    return pattern
