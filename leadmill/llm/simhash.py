"""Sliding-window SimHash and exact search for fingerprints within a Hamming radius."""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np

from leadmill.llm.arrays import gather_spans, run_start_mask
from leadmill.llm.counting import Bitmap

_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_CHUNK_SIZE = 2**14


def window_simhashes(
    features: np.ndarray, window_sizes: Iterable[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Compute the SimHash of every window of each size over the 64-bit ``features`` (Charikar, STOC 2002).

    A bit is set if it is set in a majority of the window's features. Prefix sums of the bits make the
    cost independent of window size. Yields (window size, start position, fingerprints) per chunk.
    """
    window_sizes = sorted(window_sizes)
    for start in range(0, len(features) if window_sizes else 0, _CHUNK_SIZE):
        chunk = np.ascontiguousarray(
            features[start : start + _CHUNK_SIZE + window_sizes[-1] - 1]
        )
        bits = np.zeros((len(chunk) + 1, 64), np.min_scalar_type(window_sizes[-1]))
        bits[1:] = np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64)
        # Several counters are packed into each machine word. Carries between them cancel in the subtraction below.
        prefix_sums = np.cumsum(bits.view(np.uint64), axis=0)
        for size in window_sizes:
            num_windows = min(_CHUNK_SIZE, len(prefix_sums) - size)
            if num_windows > 0:
                bit_counts = (
                    prefix_sums[size : size + num_windows] - prefix_sums[:num_windows]
                ).view(bits.dtype)
                yield size, start, np.packbits(bit_counts > size // 2).view(np.uint64)


class HammingIndex:
    """Hamming radius search using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

    Fingerprints within ``radius`` bits of each other differ by at most ``radius // 4`` bits in at least
    one of four blocks. Each block's table indexes the stored fingerprints under every key within that
    distance, so four lookups are guaranteed to find all matches. Instead of storing its keys, a table
    keeps a bitmap of those in use, and a key's rank in the bitmap is the index of its posting list.
    """

    def __init__(self, stored: np.ndarray, radius: int) -> None:
        self._stored = stored
        self._radius = radius
        self._tables = []
        flip_masks = np.array(
            [
                sum(1 << bit for bit in flipped_bits)
                for num_flips in range(radius // _NUM_BLOCKS + 1)
                for flipped_bits in combinations(range(_BLOCK_BITS), num_flips)
            ],
            np.int32,
        )
        for block in _blocks(stored):
            keys = (block.astype(np.int32)[:, None] ^ flip_masks).ravel()
            order = np.argsort(keys)
            postings = (order // len(flip_masks)).astype(
                np.min_scalar_type(len(stored))
            )
            offsets = np.append(
                np.flatnonzero(run_start_mask(keys[order])), len(keys)
            ).astype(np.int32)
            self._tables.append((Bitmap.of(keys, 2**_BLOCK_BITS), offsets, postings))

    def within_radius(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``probes`` and ``stored`` indices of all pairs within the radius, each up to four times."""
        candidates = []
        for block, (key_bitmap, offsets, postings) in zip(
            _blocks(probes), self._tables
        ):
            hits = np.flatnonzero(key_bitmap.holds(block))
            list_ids = key_bitmap.ranks(block[hits])
            entries = gather_spans(
                postings, offsets[list_ids], offsets[list_ids + 1] - offsets[list_ids]
            )
            candidates.append((np.repeat(hits, entries.lengths), entries.values))
        probe_indices, stored_indices = map(np.concatenate, zip(*candidates))
        is_match = (
            np.bitwise_count(probes[probe_indices] ^ self._stored[stored_indices])
            <= self._radius
        )
        return probe_indices[is_match], stored_indices[is_match]


def _blocks(fingerprints: np.ndarray) -> Iterator[np.ndarray]:
    for block_index in range(_NUM_BLOCKS):
        yield fingerprints.view(
            np.int64
        ) >> block_index * _BLOCK_BITS & 2**_BLOCK_BITS - 1
