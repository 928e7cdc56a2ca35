"""Pack documents into training sequences with hierarchical best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", ICML 2024). The pieces are distributed across groups of bounded size, and each group is
packed with best-fit decreasing. Nearly full bins are final. The remaining bins become the items of
the next level, which has fewer groups. This repeats until all items fit in a single group or a
level barely reduces the number of bins.
"""

from bisect import bisect_left, insort
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray
from leadmill.llm.tasks import (
    Batches,
    frugal,
    combine_batches,
    map_groups,
    map_texts,
    materialize_result,
)
from leadmill.llm.tokens import TwoTierEncoder
from leadmill.operators.numbering import number_rows
from leadmill.scratch import materialize

ITEMS_PER_GROUP = 2**14


def tokenize_into_pieces(
    docs: DataFrame, encoder: Broadcast[TwoTierEncoder], capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    A document's last piece may be shorter. The output columns are ``doc_id``, ``piece`` (0-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32).

    A null or empty text produces only ``end_id``. Rows with null or duplicate ids each produce their
    own pieces. Other columns are ignored, and empty input returns no rows. Invalid UTF-8 is replaced
    with U+FFFD. Each text is encoded in full, using tens of times its size in memory.
    """

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            token_ids = encoder.value.ids(RaggedArray.from_binary(batch["text"]))
            doc_lengths = token_ids.lengths + 1
            pieces = RaggedArray.ranges(0, -(-doc_lengths // capacity))
            row_indices = pieces.owners()
            starts = pieces.values * capacity
            lengths = np.minimum(doc_lengths[row_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": pieces.values.astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids": RaggedArray.of(
                        np.insert(token_ids.values, token_ids.ends, end_id), lengths
                    ).to_binary(),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    return map_texts(texts, tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    nearly_full: float = 0.99,
    items_per_group: int = ITEMS_PER_GROUP,
    least_saving: float = 0.001,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises an error. Existing ``sequence_id`` and ``offset`` columns are overwritten, and other
    columns are preserved. The merge levels shuffle only the lengths, not the full rows. Duplicate
    rows are packed separately, and the result is independent of input order and partitioning. Empty
    input returns no rows.

    Merging stops after a level that reduces its bin count by no more than the fraction
    ``least_saving``. With 0, merging continues as long as it eliminates at least one sequence.
    """
    pieces_with_ids = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("item")
    )
    with frugal(pieces.sparkSession):
        materialized = materialize(
            pieces_with_ids.selectExpr("*", "xxhash64(string(row)) AS draw"), "pieces"
        )
    items = materialized.selectExpr("item", "draw", "bigint(row.length) AS length")
    compute_assignments = partial(
        _assign_bins, items, capacity, nearly_full, items_per_group, least_saving
    )
    assignments = materialize_result(pieces.sparkSession, compute_assignments, "places")
    return materialized.join(assignments, "item").selectExpr(
        "row.*", "bin AS sequence_id", "offset"
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` output into one row per sequence.

    Each row has the sequence's ``doc_ids``, their ``offsets`` and the concatenated token ``ids``.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        )
    )


def pack_best_fit(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough remaining capacity.

    Returns each item's bin index and offset, and each bin's total length.
    """
    bins, offsets, bin_sizes = [], [], []
    open_bins: list[tuple[int, int]] = []
    for length in lengths:
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {capacity}."
            )
        index = bisect_left(open_bins, (length, 0))
        if index < len(open_bins):
            _, best_bin = open_bins.pop(index)
        else:
            best_bin = len(bin_sizes)
            bin_sizes.append(0)
        bins.append(best_bin)
        offsets.append(bin_sizes[best_bin])
        bin_sizes[best_bin] += length
        if bin_sizes[best_bin] < capacity:
            insort(open_bins, (capacity - bin_sizes[best_bin], best_bin))
    return bins, offsets, bin_sizes


def _assign_bins(
    items: DataFrame,
    capacity: int,
    nearly_full: float,
    items_per_group: int,
    least_saving: float,
) -> DataFrame:
    """Return the final ``bin`` and ``offset`` of each ``item``."""
    levels, num_items = [], items.count()
    for level in count():
        num_groups = max(1, ceil(num_items / items_per_group))
        packed = materialize(_pack_groups(items, num_groups, level, capacity), "bins")
        levels.append(packed.select("item", "bin", "offset"))
        if num_groups == 1:
            break
        bins = packed.filter("offset = 0")
        is_underfull = F.col("fill") < nearly_full * capacity
        num_bins, num_underfull = bins.select(
            F.count("*"), F.count_if(is_underfull)
        ).first()
        if num_underfull < 2 or (
            level > 0 and num_bins >= (1 - least_saving) * num_items
        ):
            break
        items = bins.filter(is_underfull).selectExpr(
            "bin AS item", "xxhash64(bin) AS draw", "fill AS length"
        )
        num_items = num_underfull

    assignments = levels.pop()
    for lower_level in reversed(levels):
        assignments = lower_level.join(
            assignments.toDF("bin", "merged_into", "base"), "bin", "left"
        ).selectExpr(
            "item",
            "coalesce(merged_into, bin) AS bin",
            "coalesce(base, 0) + offset AS offset",
        )
    return assignments


def _pack_groups(
    items: DataFrame, num_groups: int, level: int, capacity: int
) -> DataFrame:
    def pack_group(batches: Batches) -> Batches:
        group = combine_batches(batches)
        bins, offsets, bin_sizes = map(
            np.array, pack_best_fit(group["length"].to_pylist(), capacity)
        )
        bin_ids = level << 48 | bins * num_groups + group["group"].to_numpy()
        yield pa.record_batch(
            {
                "item": group["item"],
                "bin": bin_ids,
                "offset": offsets,
                "fill": bin_sizes[bins],
            }
        )

    # Assign groups round-robin by rank rather than by hash, so group size stays bounded under skew,
    # even if a third of the rows are identical.
    group_id = F.lit(0)
    if num_groups > 1:
        items = number_rows(items, ["draw", "item"], "rank")
        group_id = F.col("rank") % num_groups
    return map_groups(
        items.select("item", "draw", "length", group_id.alias("group")),
        "group",
        pack_group,
        "item bigint, bin bigint, offset bigint, fill bigint",
        order=[F.desc("length"), "draw", "item"],
        most_tasks=num_groups,
    )
