"""Bin packing over a histogram of lengths, using linear grouping.

Follows Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear
time" (1981), and solves the linear program with the column generation method of Gilmore and Gomory
(1961). Sequences with the same packing pattern are handled as one run, so time and memory scale
with the capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

GROUPS = 512
SMALL_SHARE = 1 / 5

_TOLERANCE = 1e-6
# Stop once within this optimality gap or after this many pricing passes. Stopping early is safe
# because every basis is feasible.
_OPTIMALITY_GAP = 1e-4
_PRICING_PASSES = 100
_FREE_SPACE_KEY = attrgetter("free")


class Run(NamedTuple):
    """A count of ``sequences`` with the same ``(length, repeats)`` slots and ``free`` capacity."""

    sequences: int
    free: int
    slots: tuple[tuple[int, int], ...] = ()


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    num_groups: int = GROUPS,
    small_share: float = SMALL_SHARE,
) -> list[Run]:
    """Return runs of sequences that hold exactly ``counts[length]`` items of each length.

    Items longer than ``small_share`` of the capacity are rounded up within ``num_groups``
    equal-count groups and packed by solving a linear program. Smaller items, and the few left over
    from rounding down the fractional solution, are packed with best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be between 1 and the capacity of {capacity}")
    counts = {length: n for length, n in counts.items() if n}
    full_length_runs = (
        [Run(counts[capacity], 0, ((capacity, 1),))] if capacity in counts else []
    )
    large_counts = {
        size: n
        for size, n in counts.items()
        if small_share * capacity < size < capacity
    }
    groups = round_up_in_groups(large_counts, num_groups)
    demands = {size: sum(n for _, n in queue) for size, queue in groups.items()}
    runs = [
        run
        for sizes, num_sequences in solve_cutting_stock(demands, capacity)
        for run in _assign_actual_lengths(sizes, num_sequences, groups, capacity)
    ]
    remaining = Counter(
        {
            size: n
            for size, n in counts.items()
            if size < capacity and size not in large_counts
        }
    )
    for queue in groups.values():
        for length, n in queue:
            remaining[length] += n
    return full_length_runs + _pack_best_fit(runs, remaining, capacity)


def round_up_in_groups(
    counts: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split items into equal-count groups in descending order of length.

    Returns queues of ``(length, count)`` pairs, keyed by each group's maximum length.
    """
    queue = deque(sorted(counts.items(), reverse=True))
    group_size = -(-sum(counts.values()) // num_groups)
    groups: dict[int, deque[tuple[int, int]]] = {}
    while queue:
        groups.setdefault(queue[0][0], deque()).extend(_pop_items(queue, group_size))
    return groups


def solve_cutting_stock(
    demands: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return packing patterns (lists of sizes that fit one sequence) with integer usage counts.

    Uses the revised simplex method to solve the LP relaxation, minimizing the number of sequences
    needed to meet the demands.
    """
    if not demands:
        return []
    sizes = np.array(list(demands))
    # Randomly perturb the demands so the simplex method does not stall on degenerate pivots.
    perturbed_demands = list(demands.values()) * np.random.default_rng(0).uniform(
        1, 1 + 1e-5, len(sizes)
    )
    basis = _build_greedy_basis(sizes, perturbed_demands, capacity)
    for _ in range(_PRICING_PASSES):
        inverse = np.linalg.inv(basis.T)
        pattern_counts = inverse @ perturbed_demands
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_pricing_problem(sizes, dual_prices, capacity)
        # The optimum is bounded below by the total size divided by the capacity, and by the
        # current objective divided by the highest candidate value (Farley's bound).
        lower_bound = max(
            sizes @ perturbed_demands / capacity,
            pattern_counts.sum() / (candidates @ dual_prices).max(),
        )
        if pattern_counts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP) + 0.25:
            break
        _pivot(basis, inverse, pattern_counts, candidates)
    integer_counts = (
        np.floor(np.linalg.solve(basis.T, perturbed_demands) + 1e-3)
        .astype(np.int64)
        .tolist()
    )
    return [
        (np.repeat(sizes, pattern).tolist(), n)
        for pattern, n in zip(basis, integer_counts)
        if n > 0
    ]


def _build_greedy_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial feasible basis.

    Each pattern is filled longest size first and repeated until the demand for one size is met.
    """
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    remaining = demands.copy()
    pending_indices = np.argsort(-sizes).tolist()
    for pattern in basis:
        free_space = capacity
        for index in pending_indices:
            pattern[index], free_space = divmod(free_space, int(sizes[index]))
        used_indices = np.flatnonzero(pattern)
        exhausted_index = used_indices[
            np.argmin(remaining[used_indices] / pattern[used_indices])
        ]
        remaining -= pattern * (remaining[exhausted_index] / pattern[exhausted_index])
        pending_indices.remove(exhausted_index)
    return basis


def _pivot(
    basis: np.ndarray,
    inverse: np.ndarray,
    pattern_counts: np.ndarray,
    candidates: np.ndarray,
) -> None:
    """Pivot candidates with negative reduced cost into ``basis`` in place, most negative first."""
    dual_prices = inverse.sum(axis=0)
    candidate_indices, size_indices = np.nonzero(candidates)
    item_counts = candidates[candidate_indices, size_indices]
    for _ in candidates:
        candidate_values = np.bincount(
            candidate_indices, item_counts * dual_prices[size_indices]
        )
        if candidate_values.max() <= 1 + _TOLERANCE:
            return
        entering = candidates[candidate_values.argmax()]
        direction = inverse[:, entering > 0] @ entering[entering > 0]
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        # Break near ties with the largest pivot element to keep the inverse numerically stable.
        leaving = eligible_rows[
            np.argmin(
                np.maximum(pattern_counts[eligible_rows], _TOLERANCE**2)
                / direction[eligible_rows]
            )
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        step = max(pattern_counts[leaving], 0) / direction[leaving]
        direction[leaving] -= 1
        affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
        inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        pattern_counts -= direction * step
        dual_prices += (1 - candidate_values.max()) * pivot_row
        basis[leaving] = entering


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size by solving an unbounded knapsack."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + dual_prices, 0
        )
        best_value[capacities] = np.maximum(values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )

    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free_space] >= 0)):
        size_indices = last_item[free_space[active_rows]]
        patterns[active_rows, size_indices] += 1
        free_space[active_rows] -= sizes[size_indices]
    return patterns


def _assign_actual_lengths(
    sizes: list[int],
    num_sequences: int,
    groups: dict[int, deque[tuple[int, int]]],
    capacity: int,
) -> list[Run]:
    """Fill a pattern's slots with actual item lengths, removing those items from ``groups``."""
    runs = [Run(num_sequences, capacity)]
    for size in sizes:
        previous_runs, runs = runs, []
        for run in previous_runs:
            items = list(_pop_items(groups[size], run.sequences))
            runs += [
                Run(n, run.free - length, (*run.slots, (length, 1)))
                for length, n in items
            ]
            if num_unfilled := run.sequences - sum(n for _, n in items):
                runs.append(run._replace(sequences=num_unfilled))
    return [run for run in runs if run.slots]


def _pop_items(queue: deque[tuple[int, int]], limit: int) -> Iterator[tuple[int, int]]:
    """Pop up to ``limit`` items from the front of a queue of ``(length, count)`` pairs."""
    while limit and queue:
        length, n = queue.popleft()
        if n > limit:
            queue.appendleft((length, n - limit))
        yield length, min(n, limit)
        limit -= min(n, limit)


def _pack_best_fit(
    runs: list[Run], counts: Mapping[int, int], capacity: int
) -> list[Run]:
    """Pack items with best-fit decreasing: longest first, into the fullest sequence with room."""
    runs = sorted(runs, key=_FREE_SPACE_KEY)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(runs, length, key=_FREE_SPACE_KEY)
            new_run = Run(-(-remaining // (capacity // length)), capacity)
            run = runs.pop(index) if index < len(runs) else new_run
            repeats = min(run.free // length, remaining)
            num_filled = min(run.sequences, remaining // repeats)
            slots = (*run.slots, (length, repeats))
            insort(
                runs,
                Run(num_filled, run.free - repeats * length, slots),
                key=_FREE_SPACE_KEY,
            )
            if num_filled < run.sequences:
                insort(
                    runs,
                    run._replace(sequences=run.sequences - num_filled),
                    key=_FREE_SPACE_KEY,
                )
            remaining -= num_filled * repeats
    return runs
