"""Suffix sorting by doubling: exact ranks of runs of neighbouring numbers."""

from __future__ import annotations

import numpy as np


def pair_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dense ranks of the pairs (left[i], right[i]) in their order."""
    pairs = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    out = np.empty(len(pairs), np.int64)
    out[order] = np.cumsum(np.r_[0, pairs[1:] != pairs[:-1]]) if len(pairs) else 0
    return out


def run_ranks(ids: np.ndarray, length: int) -> np.ndarray:
    """Rank of ids[i:i + length] among all such runs; equal runs, and only they, have equal ranks."""
    if len(ids) < length:
        return np.zeros(0, np.int64)
    ranks, size = ids, 1
    while 2 * size <= length:
        ranks, size = pair_ranks(ranks[:-size], ranks[size:]), 2 * size
    return pair_ranks(ranks[:-(length - size)], ranks[length - size:]) if size < length else ranks


def longest_repeats(ids: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest run starting there that also starts elsewhere.

    Builds the suffix array by doubling, sorting again only suffixes that are still tied, then finds the
    common prefix of neighbours from the ranks kept on the way. The deeper of the two intervals beside
    a suffix holds the longest repeated run that starts with it.
    """
    n = len(ids)
    if n < 2:
        return np.zeros(n, np.int64)
    order = np.argsort(ids, kind="stable")
    ranks = np.empty(n, np.int64)
    head = np.r_[True, ids[order][1:] != ids[order][:-1]]
    ranks[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    levels, size = [ranks], 1
    while True:
        tied = np.flatnonzero(np.bincount(ranks, minlength=n)[ranks] > 1)
        if not len(tied):
            break
        after = np.full(len(tied), -1)
        inside = tied + size < n
        after[inside] = ranks[tied[inside] + size]
        by = np.lexsort((after, ranks[tied]))
        group, after = ranks[tied][by], after[by]
        opens = np.r_[True, group[1:] != group[:-1]]
        parts = opens | np.r_[True, after[1:] != after[:-1]]
        at = np.arange(len(by))
        ranks = ranks.copy()
        ranks[tied[by]] = group + np.maximum.accumulate(np.where(parts, at, 0)) - np.maximum.accumulate(np.where(opens, at, 0))
        levels.append(ranks)
        size *= 2
    suffix = np.empty(n, np.int64)
    suffix[ranks] = np.arange(n)
    left, right, common = suffix[:-1], suffix[1:], np.zeros(n - 1, np.int64)
    live = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right, found = left[live], right[live], np.zeros(len(live), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + found, right + found
        inside = np.maximum(a, b) < n
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        found[same] += 1 << k
    common[live] = found
    out = np.empty(n, np.int64)
    out[suffix] = np.maximum(np.r_[0, common], np.r_[common, 0])
    return out
