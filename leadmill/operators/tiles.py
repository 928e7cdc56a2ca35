"""Tiled similarity join for large inputs that avoids shuffling key segments.

``blocking`` emits one row per probe segment, and about ten more each time a skewed bucket is split.
Larger inputs have more skewed buckets, so those rows grow faster than the input. Here Spark shuffles
only the keys. The keys of each length are hash-partitioned into shards of bounded size (the ``share``
columns), and every left and right shard with compatible lengths forms a *tile*. Each pair of keys
belongs to one tile, which runs the same segment filter, bitmask filter and exact comparison on arrays.

A key is shuffled once per shard that it could match, regardless of segment skew. Each shard is
shuffled as sorted, compressed *blocks*, which are a fraction of the size of the equivalent rows.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from math import ceil, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions.similarity import match_score
from leadmill.operators.blocking import BlockingConfig, KeySet, match_length_bounds

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TILE_KEY = ("left_size", "left_share", "right_size", "right_share")
_SHARD_KEY = ("own", "share")

# Approximate size of a task's sort buffer in bytes, and the maximum number of keys per block.
_SORTED_BYTES, _BLOCK_KEYS = 2**24, 2**13

# Keys longer than this count proportionally more towards the tile size limit.
_TYPICAL_KEY_LENGTH = 32

# Number of pairs compared per batch, chosen so that the arrays fit in the CPU cache.
_BATCH_SIZE = 2**16

# Buckets with at most this many pairs are expanded in one vectorized pass instead of individually.
_SMALL_BUCKET_SIZE = 2**11

# Sample size for choosing split points, and the longest key for which every segment is evaluated.
_KEYS_TO_CHOOSE_CUTS = 192
_LONGEST_TO_CHOOSE_CUTS = 128

# Bits per character class in the 64-bit mask, most frequent class first. Each bit counts one occurrence.
_MASK_BITS = (4,) * 2 + (3,) * 10 + (2,) * 10 + (1,) * 6

Pairs = tuple[np.ndarray, np.ndarray]


def tiled_matches(
    left: KeySet, right: KeySet, threshold: int, blocking: BlockingConfig, one_way: bool
) -> DataFrame:
    """Return the matching, non-identical ``left_key`` and ``right_key`` pairs with their ``score``.

    If ``one_way``, both sides must hold the same keys, and each pair is returned in only one order.
    """
    num_cores = left.rows.sparkSession.sparkContext.defaultParallelism
    key_sets = {"left": left, "right": right}

    def get_num_shards(side: str) -> Column:
        """Return the shard count for a row's key length.

        There are enough shards to bound the tile size, and to use every core even with a single length.
        """
        lengths = key_sets[side].lengths
        size = F.col(f"{side}_size")
        target_shard_size = max(
            blocking.crowded_bucket, sum(lengths.values()) / sqrt(4 * num_cores)
        )
        shard_counts = {
            length: ceil(
                key_count
                / min(
                    target_shard_size,
                    blocking.tile_keys * min(1, _TYPICAL_KEY_LENGTH / length),
                )
            )
            for length, key_count in lengths.items()
        }
        cases = (
            F.when(size == length, count)
            for length, count in shard_counts.items()
            if count > 1
        )
        return F.coalesce(*cases, F.lit(1))

    def assign_to_tiles(side: str, other_side: str) -> DataFrame:
        compatible_lengths = f"explode(sequence({', '.join(match_length_bounds(threshold))})) AS {other_side}_size"
        return (
            key_sets[side]
            .rows.withColumn(f"{side}_size", F.length("key"))
            .withColumn(
                "share",
                F.pmod(F.xxhash64("key", F.lit("share")), get_num_shards(side)).cast(
                    "int"
                ),
            )
            .selectExpr(f"{side}_size AS own", "share", "binary(key) AS key")
            .mapInArrow(_pack_key_blocks, "own int, share int, block binary")
            .selectExpr(
                "block",
                f"own AS {side}_size",
                f"share AS {side}_share",
                compatible_lengths,
            )
            .filter(
                F.col(f"{other_side}_size").isin(list(key_sets[other_side].lengths))
            )
            .withColumn(
                f"{other_side}_share",
                F.explode(F.sequence(F.lit(0), get_num_shards(other_side) - 1)),
            )
            .selectExpr(*_TILE_KEY, f"{side == 'left'} AS is_left", "block")
        )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_key, tile_batches in groupby(
            _split_sorted_batches(batches, _TILE_KEY), itemgetter(0)
        ):
            key_table = _unpack_key_blocks(
                pa.Table.from_batches(map(itemgetter(1), tile_batches))
            )
            yield from _tile_matches(
                tile_key, key_table, threshold, max_direct_pairs, one_way
            )

    max_direct_pairs = 2 * blocking.crowded_bucket**2
    tile_blocks = assign_to_tiles("left", "right").union(
        assign_to_tiles("right", "left")
    )
    if one_way:
        tile_blocks = tile_blocks.filter(
            "(left_size, left_share) <= (right_size, right_share)"
        )
    num_partitions = max(
        2 * num_cores,
        sum(sum(key_set.lengths.values()) for key_set in key_sets.values()) // 40_000,
    )
    return (
        tile_blocks.repartition(num_partitions, *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(match_partition, "left_key binary, right_key binary, common int")
        .filter("left_key <> right_key")
        .distinct()
        .selectExpr(
            "string(left_key) AS left_key", "string(right_key) AS right_key", "common"
        )
        .select(
            "left_key",
            "right_key",
            match_score(F.col("common"), "left_key", "right_key").alias("score"),
        )
    )


def _split_sorted_batches(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split batches sorted on the ``by`` columns at group boundaries, yielding (group key, slice) pairs."""
    for batch in filter(len, batches):
        group_keys = np.stack([batch[name].to_numpy() for name in by], axis=1)
        boundaries = np.flatnonzero(np.diff(group_keys, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield group_keys[start].tolist(), batch[start:end]


def _pack_key_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack keys into compressed blocks, grouped by length and shard."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _SORTED_BYTES:
            yield from _blocks(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _blocks(buffer)


def _blocks(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the keys and encode each block as a small Parquet file with prefix (delta) encoding."""
    sorted_table = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in (*_SHARD_KEY, "key")]
    )
    for _, shard_batch in _split_sorted_batches(
        sorted_table.combine_chunks().to_batches(_BLOCK_KEYS), _SHARD_KEY
    ):
        sink = pa.BufferOutputStream()
        pq.write_table(
            pa.table({"key": shard_batch["key"]}),
            sink,
            compression="zstd",
            use_dictionary=False,
            column_encoding="DELTA_BYTE_ARRAY",
            write_statistics=False,
            store_schema=False,
        )
        block = pa.array([sink.getvalue().to_pybytes()], shard_batch["key"].type)
        yield pa.record_batch(
            {**{name: shard_batch[name][:1] for name in _SHARD_KEY}, "block": block}
        )


def _unpack_key_blocks(blocks: pa.Table) -> pa.Table:
    """Decode blocks into a table with ``key`` and ``is_left`` columns."""
    files = (
        pq.ParquetFile(pa.BufferReader(block.as_buffer())) for block in blocks["block"]
    )
    key_tables = [file.read(use_threads=False) for file in files]
    is_left = blocks["is_left"].to_numpy().repeat(list(map(len, key_tables)))
    return pa.concat_tables(key_tables).append_column("is_left", pa.array(is_left))


def _tile_matches(
    tile_key: list[int],
    key_table: pa.Table,
    threshold: int,
    max_direct_pairs: int,
    one_way: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's matches with their LCS length (``common``). A pair may repeat once per shared segment."""
    left_size, left_shard, right_size, right_shard = tile_key
    is_self_join = one_way and (left_size, left_shard) == (right_size, right_shard)
    left = pc.unique(key_table["key"].filter(key_table["is_left"]))
    right = (
        left
        if is_self_join
        else pc.unique(key_table["key"].filter(pc.invert(key_table["is_left"])))
    )
    if not len(left) or not len(right):
        return
    min_lcs_length = -(-(left_size + right_size) * threshold // 200)
    tile = _Tile(
        _code_points(left, left_size),
        _code_points(right, right_size),
        min_lcs_length,
        max_direct_pairs,
    )
    candidates = tile.candidates(np.arange(len(left)), np.arange(len(right)))
    if is_self_join:
        candidates = ((a[a < b], b[a < b]) for a, b in candidates)
    for left_idx, right_idx in _batch_pairs(
        candidates, max(1, 8 * _BATCH_SIZE // (left_size + right_size))
    ):
        left_idx, right_idx, lcs = tile.matches(left_idx, right_idx)
        if len(left_idx):
            yield pa.record_batch(
                {
                    "left_key": left.take(left_idx),
                    "right_key": right.take(right_idx),
                    "common": lcs,
                }
            )


def _code_points(keys: pa.Array, size: int) -> np.ndarray:
    decoded_keys = (
        key.decode(errors="replace") for key in keys.to_numpy(zero_copy_only=False)
    )
    return (
        np.fromiter(decoded_keys, f"U{size}", len(keys))
        .view(np.uint32)
        .reshape(-1, size)
    )


def _batch_pairs(pairs: Iterator[Pairs], size: int) -> Iterator[Pairs]:
    buffer, count = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= size:
            yield from zip(
                *(
                    np.array_split(np.concatenate(side), count // size)
                    for side in zip(*buffer)
                )
            )
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _compute_letter_masks(char_codes: np.ndarray) -> np.ndarray:
    """Encode each key's character counts as a unary bitmask, so that an edit changes at most one bit."""
    bit_widths = np.array(_MASK_BITS)
    num_classes = len(_MASK_BITS)
    masks = []
    for chunk in np.array_split(char_codes, ceil(len(char_codes) / 2**12)):
        bins = chunk % num_classes + num_classes * np.arange(len(chunk))[:, None]
        counts = np.bincount(bins.ravel(), minlength=num_classes * len(chunk)).reshape(
            -1, num_classes
        )
        masks.append(
            (
                ((1 << np.minimum(counts, bit_widths)) - 1)
                << (bit_widths.cumsum() - bit_widths)
            ).sum(axis=1)
        )
    return np.concatenate(masks).view(np.uint64)


class _Tile:
    """In-memory similarity join of left keys of one length with right keys of one length.

    A pair matches if its longest common subsequence (LCS) has at least ``min_lcs_length`` characters.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        min_lcs_length: int,
        max_direct_pairs: int,
    ) -> None:
        # Encode characters by frequency rank, starting at 2. Those in no right key map to 1, and 0 is padding.
        char_counts = np.bincount(right.ravel(), minlength=int(left.max()) + 1)
        alphabet = np.flatnonzero(char_counts)
        char_codes = np.ones(len(char_counts), np.min_scalar_type(len(alphabet) + 1))
        char_codes[alphabet[np.argsort(-char_counts[alphabet])]] = (
            np.arange(len(alphabet)) + 2
        )
        self.left = char_codes[left]
        self.right = char_codes[right]
        self.left_masks, self.right_masks = _compute_letter_masks(
            self.left - 2
        ), _compute_letter_masks(self.right - 2)
        self.left_spare = left.shape[1] - min_lcs_length
        self.right_spare = right.shape[1] - min_lcs_length
        self.budget = self.left_spare + self.right_spare
        self.direct_pairs = max_direct_pairs
        self.weights = np.random.default_rng(0).integers(
            2**64, size=right.shape[1], dtype=np.uint64
        )

    def candidates(self, left: np.ndarray, right: np.ndarray) -> Iterator[Pairs]:
        """Yield candidate index pairs that include every match between the given rows.

        Buckets are split recursively for as long as splitting prunes enough pairs.
        """
        segments = (
            self._pieces(left, right)
            if len(left) * len(right) > self.direct_pairs
            else []
        )
        if not segments:
            right_masks = self.right_masks[right]
            step = max(1, _BATCH_SIZE // len(right))
            for start in range(0, len(left), step):
                left_batch = left[start : start + step]
                within_budget = (
                    np.bitwise_count(self.left_masks[left_batch][:, None] ^ right_masks)
                    <= self.budget
                )
                left_idx, right_idx = np.divmod(
                    np.flatnonzero(within_budget), len(right)
                )
                yield left_batch[left_idx], right[right_idx]
        for probe_buckets, index_buckets, probe_counts, index_counts in segments:
            probe_rows = left[np.argsort(probe_buckets, kind="stable") % len(left)]
            index_rows = right[np.argsort(index_buckets, kind="stable")]
            probe_offsets = probe_counts.cumsum() - probe_counts
            index_offsets = index_counts.cumsum() - index_counts
            is_large = probe_counts * index_counts > min(
                _SMALL_BUCKET_SIZE, self.direct_pairs
            )
            offsets = index_offsets.repeat(probe_counts)
            counts = (index_counts * ~is_large).repeat(probe_counts)
            yield from self._listed(probe_rows, index_rows, offsets, counts)
            spans = np.stack(
                [probe_offsets, probe_counts, index_offsets, index_counts], axis=1
            )
            for i, num_probe, j, num_index in spans[is_large].tolist():
                yield from self.candidates(
                    probe_rows[i : i + num_probe], index_rows[j : j + num_index]
                )

    def _listed(
        self,
        probe_rows: np.ndarray,
        index_rows: np.ndarray,
        offsets: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[Pairs]:
        """Pair each probe row with ``counts`` index rows starting at ``offsets``, and apply the bitmask filter."""
        ends = counts.cumsum()
        masks = self.right_masks[index_rows]
        for low, high in pairwise(
            [
                0,
                *np.searchsorted(ends, range(_BATCH_SIZE, ends[-1], _BATCH_SIZE)),
                len(ends),
            ]
        ):
            probe_batch = probe_rows[low:high]
            repeats = counts[low:high]
            positions = np.arange(repeats.sum()) + (
                offsets[low:high] - repeats.cumsum() + repeats
            ).repeat(repeats)
            hamming_distances = np.bitwise_count(
                self.left_masks[probe_batch].repeat(repeats) ^ masks[positions]
            )
            within_budget = np.flatnonzero(hamming_distances <= self.budget)
            yield probe_batch.repeat(repeats)[within_budget], index_rows[
                positions[within_budget]
            ]

    def _shifts(self, piece: int) -> range:
        """Return the possible shifts of a right-key segment in the left key, given exactly ``piece`` earlier edits."""
        min_shift = max(-piece, piece - 2 * self.right_spare)
        max_shift = min(piece, 2 * self.left_spare - piece)
        return range(min_shift, max_shift + 1, 2)

    def _pieces(
        self, left: np.ndarray, right: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Return both sides' bucket ids and bucket sizes for each segment.

        The list is empty unless bucketing would prune most pairs.
        """
        if self.budget >= self.right.shape[1]:
            return []
        probe_keys = self.left[left]
        index_keys = self.right[right]
        hash_bits = min(16, len(right).bit_length() + 2)

        def hash_segment(keys: np.ndarray, start: int, end: int) -> np.ndarray:
            return (
                keys[:, start:end] @ self.weights[: end - start] >> 64 - hash_bits
            ).astype(np.uint16)

        segments, num_pairs = [], 0
        for i, (start, end) in enumerate(pairwise(self._cuts(index_keys))):
            probe_buckets = np.concatenate(
                [
                    hash_segment(probe_keys, start + shift, end + shift)
                    for shift in self._shifts(i)
                ]
            )
            index_buckets = hash_segment(index_keys, start, end)
            probe_counts, index_counts = (
                np.bincount(side, minlength=2**hash_bits)
                for side in (probe_buckets, index_buckets)
            )
            segments.append((probe_buckets, index_buckets, probe_counts, index_counts))
            num_pairs += int(probe_counts @ index_counts)
            if 3 * num_pairs > len(left) * len(right):
                return []
        return segments

    def _cuts(self, keys: np.ndarray) -> list[int]:
        """Return the boundaries of the ``budget + 1`` segments that minimize collisions.

        The choice only affects performance: no set of boundaries loses a match.
        """
        key_length = keys.shape[1]
        num_segments = self.budget + 1
        if key_length > _LONGEST_TO_CHOOSE_CUTS:
            return [
                segment * key_length // num_segments
                for segment in range(num_segments + 1)
            ]
        sample = keys[:: ceil(len(keys) / _KEYS_TO_CHOOSE_CUTS)]
        prefix_hashes = np.pad(sample * self.weights, ((0, 0), (1, 0))).cumsum(axis=1).T
        starts, ends = np.triu_indices(key_length + 1, 1)
        hashes = np.sort(prefix_hashes[ends] - prefix_hashes[starts])
        ranks = np.arange(1, len(sample))
        run_starts = np.maximum.accumulate(
            (hashes[:, 1:] != hashes[:, :-1]) * ranks, axis=1
        )
        observed_rates = 2 * (ranks - run_starts).sum(axis=1) / len(sample) ** 2
        # Estimate collisions too rare to appear in the sample by assuming that positions are independent.
        cum_log_probs = np.append(
            0, np.log(np.maximum(observed_rates[ends - starts == 1], 0.01)).cumsum()
        )
        collision_probs = np.full((key_length + 1, key_length + 1), np.inf)
        collision_probs[starts, ends] = np.maximum(
            observed_rates, np.exp(cum_log_probs[ends] - cum_log_probs[starts])
        )

        min_costs = np.append(0, np.full(key_length, np.inf))
        backpointers = []
        for segment in range(num_segments):
            costs = min_costs[:, None] + len(self._shifts(segment)) * collision_probs
            min_costs = costs.min(axis=0)
            backpointers.append(costs.argmin(axis=0))
        boundaries = [key_length]
        for best_starts in reversed(backpointers):
            boundaries.append(int(best_starts[boundaries[-1]]))
        return boundaries[::-1]

    def matches(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matching index pairs and their LCS lengths.

        Runs the standard LCS dynamic program, vectorized over all pairs and banded to the diagonals
        that a match can reach.
        """
        left_length = self.left.shape[1]
        band_width = self.budget + 1
        a = np.ascontiguousarray(self.left.take(left, axis=0).T)
        b = np.zeros((left_length + self.budget, len(right)), a.dtype)
        b[self.left_spare : left_length + self.right_spare] = self.right.take(
            right, axis=0
        ).T
        lcs = np.zeros((band_width, len(left)), np.min_scalar_type(left_length))
        for i in range(1, left_length + 1):
            prev_lcs, lcs = lcs, lcs + (b[i - 1 : i + self.budget] == a[i - 1]).view(
                np.uint8
            )
            np.maximum(lcs[:-1], prev_lcs[1:], out=lcs[:-1])
            for step in range(self.budget.bit_length()):
                lcs[2**step :] = np.maximum(lcs[2**step :], lcs[: -(2**step)])
            can_match = lcs[-1] >= max(0, i - self.left_spare)
            if i == left_length or 4 * np.count_nonzero(can_match) < len(left):
                left, right = left[can_match], right[can_match]
                a, b, lcs = (
                    matrix.compress(can_match, axis=1) for matrix in (a, b, lcs)
                )
                if not len(left):
                    break
        return left, right, lcs[-1].astype(np.int32)
