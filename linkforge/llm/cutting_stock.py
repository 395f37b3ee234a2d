"""Cutting stock by column generation.

Items of whole sizes, given as a histogram, are to fill as few bins of one
capacity as possible.  A linear program over filling patterns is solved by the
simplex method; a knapsack dynamic program finds the next pattern worth adding.
Work and memory depend on the capacity alone, not on the number of items.
"""

from __future__ import annotations

import numpy as np

# The program stops this near to the least number of bins.
GAP = 1e-3

Patterns = list[tuple[dict[int, int], int]]


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of one bin: its value and the copies of each size."""
    best, taken = np.zeros(capacity + 1), [-1] * (capacity + 1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right").tolist()
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            worth = best[room - sizes[:n]] + values[:n]
            top = worth.argmax()
            if worth[top] > best[room] + 1e-12:
                best[room], taken[room] = worth[top], int(top)
    copies = np.zeros(len(sizes))
    room = capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            copies[taken[room]] += 1
            room -= int(sizes[taken[room]])
    return float(best[capacity]), copies


def solve_relaxed(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (a column each) and how often to use them, as fractions."""
    patterns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / patterns.diagonal())
    for _ in range(50 * len(sizes)):
        value, column = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + GAP:
            break
        used, change = inverse @ demand, inverse @ column
        ratios = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        patterns[:, leaving] = column
        pivot = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, pivot)
        inverse[leaving] = pivot
    return patterns, np.linalg.solve(patterns, demand)


def plan_bins(histogram: dict[int, int], capacity: int) -> Patterns:
    """Patterns ``{size: copies}`` with the number of bins to fill by each.

    Together they hold exactly the items of ``histogram``.  Rounded-down patterns
    of the linear program take most items; the few left are placed largest first.
    """
    sizes = np.array(sorted(size for size, n in histogram.items() if n), int)
    if not len(sizes):
        return []
    left = np.array([histogram[s] for s in sizes.tolist()], np.int64)
    patterns, used = solve_relaxed(sizes, left.astype(float), capacity)
    plan: Patterns = []

    def take(copies: np.ndarray, times: int) -> None:
        left[:] -= copies * times
        plan.append(({int(sizes[i]): int(copies[i]) for i in np.flatnonzero(copies)}, times))

    for column, times in zip(patterns.T.round().astype(np.int64), used, strict=True):
        wanted = column > 0
        if (whole := min(int(times + 1e-6), int((left[wanted] // column[wanted]).min()))) > 0:
            take(column, whole)
    while left.any():
        room, copies = capacity, np.zeros(len(sizes), np.int64)
        for i in range(len(sizes) - 1, -1, -1):
            copies[i] = min(left[i], room // sizes[i])
            room -= copies[i] * sizes[i]
        filled = copies > 0
        take(copies, int((left[filled] // copies[filled]).min()))
    return plan
