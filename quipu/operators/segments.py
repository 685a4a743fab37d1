"""Lasting changes of level in a series."""

from __future__ import annotations

import numpy as np

SAME = 1e-9  # costs that differ by less than this part of the largest one are equal


def level_segments(values: np.ndarray, least: int = 3, weight: float = 3.0) -> list[int]:
    """The first places of the segments that a series falls into, each ``least`` long or more, at the lowest cost.

    The cost is the sum of squared deviations from the segments' means plus, for each segment, ``weight * v * ln(n)``, where
    ``v`` is half the mean squared change from one value to the next.  Ties go to fewer segments, then to earlier cuts.
    """
    values = np.asarray(values, float)
    n = len(values)
    if n < 2 * least or values.min() == values.max():
        return [0]
    values = (values - values.mean()) / np.abs(values - values.mean()).max()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values ** 2))
    price = weight * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    same = SAME * (squares[-1] + price)
    # From the end: the lowest cost of everything from a place on, its number of segments, and where the second begins.
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - least, -1, -1):
        ends = np.arange(start + least, n + 1)
        total = sums[ends] - sums[start]
        costs = squares[ends] - squares[start] - total ** 2 / (ends - start) + price + cost[ends]
        tied = ends[costs <= costs.min() + same]
        following[start] = tied[np.argmin(count[tied])]
        cost[start], count[start] = costs[following[start] - start - least], count[following[start]] + 1
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts
