"""K-d trees over the letter-count vectors of words, with vectorized level-by-level build and search.

A word's vector has one count for each of 32 letter classes, with a separate class for each of a-z.
Counts are unary-encoded in four bits, so a vector fits in two 64-bit integers, an axis split tests a
single bit, and the L1 distance from a point to a bounding box is a popcount. Merging letters into
classes and capping counts at four can only reduce distances, so neither causes false negatives.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from leadmill.llm.arrays import run_start_mask

_CLASSES, _MOST_COUNTED = 32, 4


def letter_count_vectors(code_points: np.ndarray) -> np.ndarray:
    """Return the bit-packed letter-count vector for each row of ``code_points``."""
    bins = np.arange(len(code_points))[:, None] * _CLASSES + code_points % _CLASSES
    counts = np.bincount(bins.ravel(), minlength=len(code_points) * _CLASSES)
    return _pack_bits(
        (counts[:, None] > np.arange(_MOST_COUNTED)).reshape(
            -1, _CLASSES * _MOST_COUNTED
        )
    )


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree.

    Each node has a bounding box from ``low`` to ``high``. ``first_child`` is the index of the first of
    its two children, or 0 for a leaf.
    """

    low: np.ndarray
    high: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: float = 1, tight: bool = True
    ) -> Self:
        """Build a tree from non-empty ``points``, choosing the most balanced axis split at each node.

        Splitting stops when a node has at most ``leaf_size`` points or all its points are equal. If
        ``tight`` is true, nodes have minimal bounding boxes. Otherwise the leaves partition the whole
        space, so a tree built from a sample can assign any point to a leaf.
        """
        bits = np.unpackbits(points.view(np.uint8), axis=1)
        low, high = np.zeros((1, bits.shape[1]), bool), np.ones(
            (1, bits.shape[1]), bool
        )
        node_ids = np.zeros(len(bits), np.int64)
        levels = []
        num_nodes = 0
        while len(bits):
            ends = np.flatnonzero(np.roll(run_start_mask(node_ids), -1))
            sizes = np.diff(ends, prepend=-1)[:, None]
            bit_counts = np.diff(
                np.cumsum(bits, axis=0, dtype=np.int32)[ends],
                axis=0,
                prepend=np.int32(0),
            )
            imbalance = np.abs(2 * bit_counts - sizes.astype(np.int32))
            split_bits = imbalance.argmin(axis=1)
            is_internal = (imbalance.min(axis=1) < sizes[:, 0]) & (
                sizes[:, 0] > leaf_size
            )
            children = 2 * (np.cumsum(is_internal) - 1)
            num_nodes = num_nodes + len(is_internal)
            if tight:
                low, high = bit_counts == sizes, bit_counts > 0
            levels.append(
                (
                    _pack_bits(low),
                    _pack_bits(high),
                    np.where(is_internal, num_nodes + children, 0),
                )
            )

            low, high = (
                np.repeat(bound[is_internal], 2, axis=0) for bound in (low, high)
            )
            (
                high[children[is_internal], split_bits[is_internal]],
                low[children[is_internal] + 1, split_bits[is_internal]],
            ) = (False, True)
            remaining = np.flatnonzero(is_internal[node_ids])
            node_ids = (
                children[node_ids[remaining]]
                + bits[remaining, split_bits[node_ids[remaining]]]
            )
            order = np.argsort(node_ids, kind="stable")
            bits = bits[remaining[order]]
            node_ids = node_ids[order]
        return cls(*map(np.concatenate, zip(*levels)))

    def search(
        self, queries: np.ndarray, surplus: int, deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, leaf) index pairs where the query is within range of the leaf's bounding box.

        Summed over all axes, a query may be at most ``surplus`` above the box and ``deficit`` below it.
        """
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        matches = []
        while True:
            points = queries.take(query_ids, axis=0)
            in_range = _size(points & ~self.high.take(nodes, axis=0)) <= surplus
            in_range &= _size(self.low.take(nodes, axis=0) & ~points) <= deficit
            children = self.first_child[nodes]
            at_leaf = in_range & (children == 0)
            descend = in_range & (children > 0)
            matches.append((query_ids[at_leaf], nodes[at_leaf]))
            if not descend.any():
                return tuple(map(np.concatenate, zip(*matches)))
            query_ids = np.repeat(query_ids[descend], 2)
            nodes = np.repeat(children[descend], 2)
            nodes[1::2] += 1

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf containing each point. A tight tree is only guaranteed to cover its own points."""
        query_ids, leaves = self.search(points, 0, 0)
        return leaves[np.argsort(query_ids)]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def _size(vectors: np.ndarray) -> np.ndarray:
    counts = np.bitwise_count(vectors)
    return counts[:, 0] + counts[:, 1]
