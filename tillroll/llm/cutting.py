"""Solve the cutting-stock problem for a length histogram using column generation.

See Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem", 1961. A
pattern specifies how many items of each size are packed into one sequence. Runtime depends only on
the number of sizes and the capacity, not on the number of items.
"""

import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops once the solution is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 2e-4
MAX_PRICING_ROUNDS = 100
SMOOTHING_RADIUS = 0.03
POOL_PER_SIZE = 8

_TOLERANCE = 1e-7


class Pattern(NamedTuple):
    """A packing pattern for ``copies`` sequences, each with ``counts[i]`` items of size class i."""

    counts: np.ndarray
    copies: int


class Layout(NamedTuple):
    """A packing plan: size classes (``sizes``, ascending) and their ``patterns``."""

    sizes: np.ndarray
    patterns: list[Pattern]

    def size_of(self, lengths: np.ndarray | int) -> np.ndarray:
        """Round each length up to its size class."""
        return self.sizes[np.searchsorted(self.sizes, lengths)]


def plan_layout(histogram: Mapping[int, int], capacity: int, max_sizes: int) -> Layout:
    """Plan a layout with a slot for every item in the length histogram."""
    lengths, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    sizes, demands = size_classes(lengths, counts, max_sizes)
    return Layout(sizes, plan_patterns(sizes, demands, capacity) if histogram else [])


def plan_layout_with_splits(
    histogram: Mapping[int, int], capacity: int, max_sizes: int, max_padding: float
) -> tuple[Layout, dict[int, list[int]]]:
    """Return a layout with at most roughly ``max_padding``, and the parts of each split length.

    While the layout needs too many sequences, the largest splittable item of each underfilled
    pattern is split at 1/2, 1/4, 1/8, ... of the capacity. The resulting heads pack tightly
    together, and the shorter tails fill gaps. Nothing is split if the items already pack well.
    """
    n_tokens = sum(length * count for length, count in histogram.items())
    max_sequences = math.ceil(n_tokens / (capacity * (1 - max_padding)))
    splits = {length: [length] for length in histogram}
    layout = plan_layout(histogram, capacity, max_sizes)
    for _ in range(capacity.bit_length()):
        if sum(copies for _, copies in layout.patterns) <= max_sequences:
            break
        sizes_to_split = _find_sizes_to_split(layout, capacity, max_padding)
        counts = Counter()
        for length, parts in splits.items():
            splits[length] = []
            for part in parts:
                should_split = layout.size_of(part) in sizes_to_split
                splits[length] += (
                    _split_length(part, capacity) if should_split else [part]
                )
            for part in splits[length]:
                counts[part] += histogram[length]
        layout = plan_layout(counts, capacity, max_sizes)
    return layout, {length: parts for length, parts in splits.items() if len(parts) > 1}


def _find_sizes_to_split(layout: Layout, capacity: int, max_padding: float) -> set[int]:
    """Return the largest splittable size in each pattern that exceeds ``max_padding``."""
    is_splittable = np.array(
        [len(_split_length(size, capacity)) > 1 for size in layout.sizes]
    )
    return {
        layout.sizes[is_splittable & (counts > 0)].max(initial=0)
        for counts, _ in layout.patterns
        if layout.sizes @ counts < capacity * (1 - max_padding)
    }


def _split_length(length: int, capacity: int) -> list[int]:
    head = capacity
    while head > length:
        head //= 2
    return [head, length - head] if head < length else [length]


def size_classes(
    lengths: np.ndarray, counts: np.ndarray, max_sizes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ascending lengths into at most ``max_sizes`` classes; return their sizes and counts.

    Each step rounds one length up to the next larger one, choosing the merge with least padding.
    """
    counts = counts.copy()
    while len(lengths) > max_sizes:
        merge_idx = np.argmin(counts[:-1] * np.diff(lengths))
        counts[merge_idx + 1] += counts[merge_idx]
        lengths = np.delete(lengths, merge_idx)
        counts = np.delete(counts, merge_idx)
    return lengths, counts


def plan_patterns(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[Pattern]:
    """Return an integer solution with exactly ``demands`` slots for the ascending ``sizes``.

    The LP solution is rounded down, then up where the remaining demand allows. Leftover items are
    packed using first-fit decreasing.
    """
    patterns, copies = solve_lp_relaxation(sizes, demands, capacity)
    selected, remaining = [], demands.copy()

    def add_pattern(counts: np.ndarray, max_copies: int) -> None:
        used = counts > 0
        if (
            n_copies := int(min(max_copies, (remaining[used] // counts[used]).min()))
        ) > 0:
            selected.append(Pattern(counts, n_copies))
            remaining[used] -= n_copies * counts[used]

    fractional_parts, integer_parts = np.modf(copies + 1e-3)
    for counts, integer_part in zip(patterns, integer_parts):
        add_pattern(counts, integer_part)
    for row in np.argsort(-fractional_parts)[
        : np.count_nonzero(fractional_parts > 0.5)
    ]:
        add_pattern(patterns[row], 1)
    while remaining.any():
        counts, free_space = np.zeros_like(remaining), capacity
        while len(
            candidates := np.flatnonzero((counts < remaining) & (sizes <= free_space))
        ):
            largest = candidates[-1]
            counts[largest] = min(remaining[largest], free_space // sizes[largest])
            free_space -= counts[largest] * sizes[largest]
        add_pattern(counts, remaining.max())
    return selected


def solve_lp_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (rows) and fractional copy counts that meet demand in the fewest sequences.

    The master problem's dual prices oscillate, so they are smoothed (Wentges, 1997) towards
    ``stability_center``, the prices with the best lower bound so far. The smoothing radius grows
    only when no improving column is found.
    """
    master = _MasterProblem(capacity // sizes, demands)
    stability_center = sizes / capacity
    pool = master.patterns[:0]
    radius = SMOOTHING_RADIUS
    for _ in range(MAX_PRICING_ROUNDS):
        prices = stability_center + radius * (master.prices - stability_center)
        columns, best_value = _solve_pricing_problem(sizes, prices, capacity)
        if prices @ demands / best_value > stability_center @ demands:
            stability_center = prices / best_value
        if master.copies.sum() <= stability_center @ demands * (1 + OPTIMALITY_GAP):
            break
        columns = columns[columns @ master.prices > 1 + _TOLERANCE]
        radius = SMOOTHING_RADIUS if len(columns) else min(2 * radius, 1)
        pool = np.vstack([columns, pool[: POOL_PER_SIZE * len(sizes)]])
        master.improve(pool)
    return master.patterns, master.copies


class _MasterProblem:
    """The restricted master LP over the patterns generated so far, solved by revised simplex."""

    def __init__(self, alone: np.ndarray, demands: np.ndarray):
        """Start with one pattern per size; ``alone`` is how many of each size fit in a sequence."""
        self.patterns = np.diag(alone)
        self.inverse = np.diag(1 / alone)
        self.prices = 1 / alone
        # Perturb the demands so that the simplex does not stall on degenerate pivots.
        self.copies = (
            demands + 1e-5 * np.random.default_rng(0).random(len(alone))
        ) / alone

    def improve(self, pool: np.ndarray) -> None:
        """Pivot the pool's best pattern into the basis while its reduced cost is negative."""
        rows, items = np.nonzero(pool)
        counts = pool[rows, items]
        for _ in range(len(pool)):
            values = np.bincount(rows, counts * self.prices[items])
            if values[best := values.argmax()] <= 1 + _TOLERANCE:
                return
            self._enter(pool[best], values[best])

    def _enter(self, pattern: np.ndarray, value: float) -> None:
        used = np.flatnonzero(pattern)
        direction = self.inverse[:, used] @ pattern[used]
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(self.copies[candidates] / direction[candidates])]
        row = self.inverse[leaving] / direction[leaving]
        step = self.copies[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        self.inverse[affected_rows] -= np.outer(direction[affected_rows], row)
        self.copies = np.maximum(self.copies - step * direction, 0)
        self.prices = self.prices + (1 - value) * row
        self.patterns[leaving], self.inverse[leaving], self.copies[leaving] = (
            pattern,
            row,
            step,
        )


def _solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, float]:
    """Return the highest-value pattern containing each size, and the maximum pattern value.

    All sizes share one unbounded knapsack table: ``best[c]`` is the maximum value for capacity
    ``c``, and ``choice[c]`` is an item in that solution, or -1 if the solution is empty.
    """
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > _TOLERANCE):
        size, price = sizes[item], prices[item]
        # Binary decomposition: doubling the item on each pass covers every possible count.
        while size <= capacity and best[size] < price + _TOLERANCE:
            improved = np.flatnonzero(
                (new_values := best[:-size] + price) > best[size:] + 1e-12
            )
            best[size + improved], choice[size + improved] = new_values[improved], item
            size, price = 2 * size, 2 * price

    rows = items = np.arange(len(sizes))
    columns = np.zeros((len(sizes), len(sizes)), np.int64)
    remaining = np.full(len(sizes), capacity)
    while len(rows):
        columns[rows, items] += 1
        remaining = remaining - sizes[items]
        has_next = choice[remaining] >= 0
        rows = rows[has_next]
        remaining = remaining[has_next]
        items = choice[remaining]
    return columns, best[capacity]
