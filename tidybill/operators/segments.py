"""Cuts a series where it moves to a new lasting level."""

from __future__ import annotations

import numpy as np


def segment_starts(values: np.ndarray, least: int = 7) -> list[int]:
    """First places of the segments of least total cost, each of at least ``least`` values.

    The cost is the squared distance of the values to the mean of their segment, plus v * ln(n) for each segment; v is half the mean
    squared step between neighbours, an estimate of the noise that a change of level hardly moves. Series that are
    too short for two segments stay whole.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    x = values - values.mean()
    price = np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    sums, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)]
    best, before = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        cost = best[start] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + price
        before[end] = np.argmin(cost)
        best[end] = cost[before[end]]
    starts, end = [], n
    while end:
        end = int(before[end])
        starts.append(end)
    return starts[::-1]
