"""Two-stage suffix sorting (Itoh and Tanaka, SPIRE 1999) and longest common prefix (LCP) arrays.

Both compare only the first ``depth`` bytes of each suffix and treat the text as zero-padded at the end.
"""

import numpy as np

from leadmill.llm.arrays import RaggedArray, run_start_mask
from leadmill.llm.hashing import sliding_uint64


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted directly. They fill the end
    of their first byte's bucket. Each L-type suffix sorts after its successor, so a single scan of
    the buckets can induce its position at the front of its own bucket. A run of identical bytes would
    be induced one byte at a time, so the whole run is placed in one step once its last byte is placed.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    is_s_type = _s_type_mask(text)
    bucket_sizes = np.bincount(text, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    s_type_counts = np.bincount(text[is_s_type], minlength=256)
    suffixes = np.empty(len(text), np.int64)
    heads = bucket_ends - bucket_sizes
    s_type_slots = RaggedArray.ranges(bucket_ends - s_type_counts, s_type_counts).values
    suffixes[s_type_slots] = _sort_suffixes(text, np.flatnonzero(is_s_type), depth)
    run_offsets = RaggedArray(
        text, np.append(np.flatnonzero(run_start_mask(text)), len(text))
    ).places()
    prev_is_larger = np.concatenate([[False], text[:-1] > text[1:], [True]])

    def induce(successors: np.ndarray) -> None:
        starts = successors[prev_is_larger[successors]] - 1
        counts = np.bincount(text[starts], minlength=256)
        suffixes[RaggedArray.ranges(heads, counts).values] = starts[
            np.argsort(text[starts], kind="stable")
        ]
        heads[:] += counts

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_sizes):
        bucket_start = bucket_ends[byte] - bucket_sizes[byte]
        head = heads[byte]
        run_ends = suffixes[bucket_start:head][
            run_offsets[suffixes[bucket_start:head]] > 0
        ]
        distances = RaggedArray.ranges(1, run_offsets[run_ends])
        run_suffixes = run_ends[distances.owners()] - distances.values
        suffixes[head : head + len(run_suffixes)] = run_suffixes[
            np.argsort(distances.values, kind="stable")
        ]
        induce(suffixes[bucket_start : bucket_ends[byte]])
    return suffixes


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each of the sorted ``suffixes`` with the previous one, capped at ``depth``.

    If two adjacent suffixes start with the same byte and their successors are also adjacent, their
    LCP is the successors' LCP plus one. Only the remaining, irreducible pairs are compared directly
    (Karkkainen, Manzini and Puglisi, 2009).
    """
    if not len(text):
        return np.zeros(0, np.int64)
    prev_suffix = np.empty_like(suffixes)
    prev_suffix[suffixes] = np.append(suffixes[0], suffixes[:-1])
    is_reducible = np.append(prev_suffix[1:] == prev_suffix[:-1] + 1, False) & (
        text == text[prev_suffix]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible + _match_lengths(
        text, irreducible, prev_suffix[irreducible], depth
    )
    lengths = (
        np.repeat(match_ends, np.diff(irreducible, prepend=-1))[suffixes] - suffixes
    )
    lengths[0] = 0
    return np.minimum(lengths, depth)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    run_starts = np.flatnonzero(run_start_mask(text))
    values = text[run_starts]
    return np.repeat(
        np.append(values[:-1] < values[1:], False),
        np.diff(run_starts, append=len(text)),
    )


def _sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time, re-sorting only the tied groups that are out of order."""
    blocks = sliding_uint64(text, depth)
    keys = blocks[starts].byteswap()
    order = np.argsort(keys)
    result = starts[order]
    is_group_start = run_start_mask(keys[order])
    positions = np.arange(len(result))
    starts = result.copy()
    for offset in range(8, depth, 8):
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        if 8 * np.count_nonzero(is_singleton) > len(is_singleton):
            tied = np.flatnonzero(~is_singleton)
            positions = positions[tied]
            starts = starts[tied]
            is_group_start = is_group_start[tied]
        keys = blocks[offset:][starts].byteswap(inplace=True)
        inversions = np.flatnonzero((keys[1:] < keys[:-1]) & ~is_group_start[1:])
        if len(inversions):
            groups = RaggedArray(
                keys, np.append(np.flatnonzero(is_group_start), len(keys))
            )
            unsorted = groups.owner_of(inversions)
            unsorted = unsorted[run_start_mask(unsorted)]
            members = RaggedArray.ranges(
                groups.starts[unsorted], groups.ends[unsorted] - groups.starts[unsorted]
            )
            order = members.values[np.lexsort((keys[members.values], members.owners()))]
            starts[members.values], keys[members.values] = starts[order], keys[order]
            result[positions[members.values]] = starts[members.values]
        is_group_start |= run_start_mask(keys)
    return result


def _match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    blocks = sliding_uint64(text, depth)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, depth, 8):
        diff_bits = blocks[offset:][left] ^ blocks[offset:][right]
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - 1))
        lengths[active] += trailing_zeros >> 3
        equal = np.flatnonzero(diff_bits == 0)
        active = active[equal]
        left = left[equal]
        right = right[equal]
    return lengths
