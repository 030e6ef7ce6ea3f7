"""Hierarchical index over 64-bit codes in Gray order, for codes within a few differing bits.

Neighbours in Gray order share most bits. Each node holds the bits on which all its codes agree; its children
hold only what they agree on beyond that. A search adds up the differences on the way down, and drops a whole
group once the sum is over the limit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FAN_OUT = 8
#: Pairs of query and node held at once.
FRONT = 1 << 19


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


@dataclass(frozen=True)
class GrayIndex:
    """Codes sorted by (group, Gray rank); ``levels`` from the leaves up: own mask, pattern and first child of each node."""

    order: np.ndarray
    codes: np.ndarray
    roots: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, groups: np.ndarray, codes: np.ndarray) -> GrayIndex:
        """An index with a tree for each group; only codes of one group are compared."""
        order = np.lexsort((gray_rank(codes), groups))
        groups, codes = groups[order], codes[order]
        mask, pattern, group = np.full(len(codes), ~np.uint64(0)), codes, groups
        levels, child = [], np.arange(len(codes) + 1)
        while True:
            head = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            if len(head) == len(group):
                levels.append((mask, pattern, child))
                break
            inside = np.arange(len(group)) - np.repeat(head, np.diff(np.r_[head, len(group)]))
            first = np.flatnonzero(inside % FAN_OUT == 0)
            every, some = np.bitwise_and.reduceat(pattern, first), np.bitwise_or.reduceat(pattern, first)
            shared = np.bitwise_and.reduceat(mask, first) & ~(every ^ some)
            below = np.repeat(shared, np.diff(np.r_[first, len(group)]))
            levels.append((mask & ~below, pattern, child))
            mask, pattern, group, child = shared, every & shared, group[first], np.r_[first, len(group)]
        roots = np.searchsorted(group, groups)
        return cls(order, codes, roots, levels)

    def pairs(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Places (in the input) of codes of one group with at most ``most`` differing bits, each pair once."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        todo = [(len(self.levels) - 1, part, self.roots[part], np.zeros(len(part), np.int64))
                for part in np.array_split(np.arange(len(self.codes)), len(self.codes) // FRONT + 1)]
        while todo:
            level, query, node, sum_ = todo.pop()
            mask, pattern, child = self.levels[level]
            sum_ = sum_ + np.bitwise_count((self.codes[query] ^ pattern[node]) & mask[node])
            near = sum_ <= most
            query, node, sum_ = query[near], node[near], sum_[near]
            if not level:
                found.append((query[node > query], node[node > query]))
                continue
            counts = child[node + 1] - child[node]
            for part in np.split(np.arange(len(query)), np.searchsorted(np.cumsum(counts), np.arange(FRONT, counts.sum(), FRONT))):
                n = counts[part]
                below = np.repeat(child[node[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())
                todo.append((level - 1, np.repeat(query[part], n), below, np.repeat(sum_[part], n)))
        left, right = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        return self.order[left], self.order[right]


def leaders(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` places the smallest place linked to it through the pairs."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new]
        while (new != new[new]).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new
