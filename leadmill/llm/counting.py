"""Corpus-wide fingerprint counting, with map-side aggregation before shuffling."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray, tally
from leadmill.llm.tasks import Batches, as_uint64, map_groups, map_texts
from leadmill.scratch import materialize

_NUM_RANGES = 2**10
_BUFFERED_CELLS = 2**22


def rebatch_arrays(
    arrays: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate ``arrays`` into batches of about ``batch_size`` elements."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= batch_size:
            batch = np.concatenate(buffer)
            buffer = []
            count = 0
            yield batch
    if count:
        yield np.concatenate(buffer)


def pack_by_hash_range(
    keys: np.ndarray, num_ranges: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition entries by their hash ``keys`` into one row per ``range``, with columns packed as bytes.

    Shuffling a few large rows avoids Spark's per-row overhead.
    """
    range_ids = ((keys >> 32) * num_ranges >> 32).astype(np.min_scalar_type(num_ranges))
    order, (distinct_ids, sizes) = np.argsort(range_ids, kind="stable"), tally(
        range_ids
    )
    packed = {
        name: RaggedArray.of(values[order], sizes).to_binary()
        for name, values in columns.items()
    }
    return pa.record_batch({"range": distinct_ids.astype(np.int64), **packed})


def unpack_columns(batch: pa.RecordBatch, **dtypes: type) -> list[np.ndarray]:
    """Unpack the named columns of a ``pack_by_hash_range`` batch into flat arrays of the given dtypes."""
    return [
        RaggedArray.from_binary(batch[name], dtype).values
        for name, dtype in dtypes.items()
    ]


def compute_histogram(
    docs: DataFrame,
    get_bins: Callable[[pa.RecordBatch], np.ndarray],
    num_bins: int,
    build_output: Callable[[int, np.ndarray, int], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Count the bin indices that ``get_bins`` returns across all ``docs``. ``num_bins`` must be a power of two.

    Bins are partitioned into ranges, and tasks shuffle one compressed partial histogram per range
    instead of one row per bin. ``build_output`` receives a range's first bin index, its counts, and the
    total count across all ranges.
    """
    width = num_bins // _NUM_RANGES

    def compute_partial_counts(batches: Batches) -> Batches:
        compress = zstandard.ZstdCompressor(level=1).compress
        for bins in rebatch_arrays(
            (get_bins(batch).astype(np.uint32) for batch in batches), _BUFFERED_CELLS
        ):
            bins.sort()
            chunks = np.split(
                bins,
                np.searchsorted(
                    bins, np.arange(width, num_bins, width, dtype=np.uint32)
                ),
            )
            payloads = [
                compress(_encode_byte_planes(*tally(chunk % width))) for chunk in chunks
            ]
            totals = np.full(_NUM_RANGES, len(bins))
            yield pa.record_batch(
                {"range": np.arange(_NUM_RANGES), "total": totals, "tally": payloads}
            )

    def merge_counts(batches: Batches) -> Batches:
        counts = np.zeros(width, np.int64)
        total = 0
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            first_bin = batch["range"][0].as_py() * width
            total = total + int(batch["total"].to_numpy().sum())
            for payload in batch["tally"].to_pylist():
                indices, partial_counts = _decode_byte_planes(decompress(payload))
                counts[indices] += partial_counts
        yield build_output(first_bin, counts, total)

    partial_histograms = map_texts(
        docs, compute_partial_counts, "range bigint, total bigint, tally binary"
    )
    return map_groups(partial_histograms, "range", merge_counts, schema)


def _encode_byte_planes(indices: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize index deltas and counts as byte planes, lowest first. The higher planes are nearly all zero."""
    values = np.concatenate([np.diff(indices, prepend=0), counts]).astype("<u4")
    return values.view(np.uint8).reshape(-1, 4).T.tobytes()


def _decode_byte_planes(planes: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = (
        np.frombuffer(planes, np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<u4")
        .reshape(2, -1)
    )
    return np.cumsum(deltas, dtype=np.int64), counts


@dataclass(frozen=True)
class Bitmap:
    """A set of integers below a fixed size, stored as one bit per possible value."""

    bits: np.ndarray

    @classmethod
    def of(cls, indices: np.ndarray, size: int) -> Self:
        mask = np.zeros(size, bool)
        mask[indices] = True
        return cls(np.packbits(mask, bitorder="little"))

    @classmethod
    def gather(cls, df: DataFrame, size: int) -> Self:
        """Build a bitmap from the ``cell`` column of ``df``, collecting at most one row per 64-bit word."""
        words = (
            df.groupBy(F.expr("shiftright(cell, 6)").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(cell & 63))) AS bits"))
            .toArrow()
        )
        bits = np.zeros(size // 64, "<u8")
        bits[words["word"].to_numpy()] = as_uint64(words["bits"])
        return cls(bits.view(np.uint8))

    def holds(self, indices: np.ndarray) -> np.ndarray:
        return ((self.bits[indices >> 3] >> (indices.astype(np.uint8) & 7)) & 1).view(
            bool
        )

    def ranks(self, indices: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each index. The bitmap size must be a multiple of 64."""
        word_ids = indices >> 6
        low_masks = (1 << (indices & 63).astype(np.uint64)) - 1
        return self._before_word[word_ids] + np.bitwise_count(
            self.bits.view("<u8")[word_ids] & low_masks
        )

    @cached_property
    def _before_word(self) -> np.ndarray:
        counts = np.bitwise_count(self.bits.view("<u8"))
        return np.cumsum(counts, dtype=np.int64) - counts


def find_duplicates_with_min_holder(occurrences: DataFrame) -> DataFrame:
    """Return the rows with a duplicate ``fingerprint``, adding its minimum ``holder`` as ``least``.

    This tolerates heavy skew, such as one fingerprint on a third of all rows: counts are partially
    aggregated in each task, and adaptive query execution splits the skewed join partition.
    """
    duplicates = (
        occurrences.groupBy("fingerprint")
        .agg(F.min("holder").alias("least"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .drop("occurrences")
    )
    return occurrences.join(materialize(duplicates, "repeated"), "fingerprint")
