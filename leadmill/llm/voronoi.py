"""Exact Jaccard set similarity join using recursive Voronoi partitioning.

Based on Jacox and Samet, "Metric Space Similarity Joins", TODS 2008, and Silva and Reed, SIGMOD 2012.

Each region is partitioned around a few of its members, the pivots. Every member is assigned to the
cell of its nearest pivot, within a slack. By the triangle inequality, a match within distance e can
only be assigned to a pivot that is at most 2e + slack farther than the member's nearest, so the
member is replicated into a window for each such pivot. The child regions are the cells and the
pairs of opposite windows, and every matching pair occurs in exactly one of them.

Regions too large for one task are split by Spark, and the rest are split locally within a task. The
slack grows with each Spark-level split, so even equidistant members end up in regions of bounded size.

Pivots cannot separate a large cluster of near-duplicates, so a large cell first has its *core*
extracted: the members close enough to one centre to be connected without pairwise comparison. The
core is placed in a single window, which is joined against the other members near it.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray, run_start_mask, tally
from leadmill.llm.hashing import GOLDEN_GAMMA, mix64
from leadmill.llm.tasks import Batches, as_uint64, combine_batches, map_groups
from leadmill.operators.relational import skew_join, union_all
from leadmill.scratch import materialize

MEMBERS_PER_TASK = 2**10

# A cell is self-joined. In a window pair, the left side is joined against the right side. Members of
# a core are not compared with each other.
_CELL, _LEFT, _RIGHT, _CORE = range(4)
_ELEMENTS_PER_TASK = 2**20
_MAX_PIVOTS = 24
_LOCAL_PIVOTS = 6
_SMALL_REGION_SIZE = 8
_DENSE_COLUMNS = 2**10
_MEMBER_SCHEMA = (
    "region bigint, side int, node bigint, copies bigint, size bigint, elements binary"
)


def metric_join(
    members: DataFrame,
    threshold: Fraction,
    members_per_task: int = MEMBERS_PER_TASK,
    count_links: bool = True,
) -> DataFrame:
    """Link the sets within each region whose Jaccard similarity is at least ``threshold``.

    ``members`` has the columns ``region``, ``node`` (unique), ``copies`` (the number of duplicates the
    row represents), ``elements`` (distinct 64-bit integers) and ``size`` (the element count).

    Matching pairs are not output. Instead, each matched node gets one or more rows whose ``links``
    sum to the total copies of its matches, and the ``node`` to ``root`` edges have the same connected
    components as the similarity graph. If ``count_links`` is false, the components are unchanged but
    the sum only indicates whether the node has a match.
    """
    results = []
    regions = members.withColumn("side", F.lit(_CELL))
    for level in count():
        level_members = materialize(regions, "regions")
        if level:
            results.append(
                _link_core_members(level_members.filter(F.col("side") == _CORE))
            )
        level_members = level_members.filter(F.col("side") != _CORE)
        sizes = materialize(_region_sizes(level_members, members_per_task), "sizes")
        small_load, large_parts = sizes.selectExpr(
            "sum(IF(parts = 1, load, 0))", "sum(IF(parts > 1, parts, 0))"
        ).first()
        with_sizes = level_members.join(sizes.drop("load"), "region")
        results.append(
            _join_in_tasks(
                with_sizes.filter("parts = 1"), threshold, int(small_load or 0) + 1
            )
        )
        if not large_parts:
            return union_all(results)
        slack = max(float(1 - threshold), 0.1) * 2**level
        regions = _split_regions(
            with_sizes.filter("parts > 1"), threshold, slack, large_parts, count_links
        )


def _region_sizes(members: DataFrame, members_per_task: int) -> DataFrame:
    """Return the ``load`` (in tasks) and partition count (``parts``) of each region with a candidate pair."""
    load = f"greatest(count(*) / {members_per_task}, sum(size) / {_ELEMENTS_PER_TASK})"
    has_pair = f"count(*) > 1 AND (max(side) = {_CELL} OR min(side) < max(side))"
    sizes = members.groupBy("region").agg(
        F.expr(f"{load} AS load"),
        F.expr(f"IF(count(*) > {_SMALL_REGION_SIZE}, ceil({load}), 1) AS parts"),
        F.expr(f"IF(max(side) = {_CELL}, 0.5, avg(int(side = {_LEFT}))) AS left_share"),
        F.expr(f"{has_pair} AS has_pair"),
    )
    return sizes.filter("has_pair").drop("has_pair")


def _link_core_members(members: DataFrame) -> DataFrame:
    cores = members.groupBy("region").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return skew_join(members, cores, ["region"], "inner").selectExpr(
        "node", "root", "total - copies AS links"
    )


def _split_regions(
    members: DataFrame, threshold: Fraction, slack: float, parts: int, count_links: bool
) -> DataFrame:
    """Split large regions into child regions."""
    member_hash = F.xxhash64("node", "region")
    pivot = F.pmod(member_hash, F.least(3 * F.col("parts"), F.lit(_MAX_PIVOTS))).alias(
        "pivot"
    )
    pivots = members.groupBy("region", "parts", pivot).agg(
        F.min_by("elements", member_hash).alias("elements")
    )
    members = members.withColumn("part", F.pmod(member_hash, "parts"))
    if not count_links:
        pivots = materialize(pivots, "pivots")
        pivots = union_all(
            [
                pivots,
                _find_hub_pivots(members.filter(F.col("side") == _CELL), pivots, parts),
            ]
        )
    route = partial(
        _route_to_child_regions,
        threshold=threshold,
        slack=slack,
        count_links=count_links,
    )
    return _map_region_parts(members, pivots, route, _MEMBER_SCHEMA, parts)


def _map_region_parts(
    members: DataFrame,
    pivots: DataFrame,
    func: Callable[[pa.RecordBatch, RaggedArray], Batches],
    schema: str,
    parts: int,
) -> DataFrame:
    """Apply ``func`` to each region partition, passing its rows and the member sets followed by the pivot sets."""

    def apply(batches: Batches) -> Batches:
        rows = combine_batches(batches)
        member_rows = rows[: rows["pivot"].null_count]
        if len(member_rows):
            yield from func(
                member_rows, RaggedArray.from_binary(rows["elements"], np.uint64)
            )

    task_rows = union_all(
        [
            members,
            pivots.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))),
        ]
    )
    task_rows = task_rows.withColumn("task", F.xxhash64("region", "part"))
    return map_groups(task_rows, "task", apply, schema, ["pivot"], parts)


def _find_hub_pivots(members: DataFrame, pivots: DataFrame, parts: int) -> DataFrame:
    """Return each region's hub, the member nearest to its centroid, as the last pivot.

    The result is materialized so that a retried task cannot break ties differently.
    """

    def find_nearest_to_centroid(
        member_rows: pa.RecordBatch, sets: RaggedArray
    ) -> Batches:
        common, union = _compare_to_pivots(
            len(member_rows), _append_centroid(len(member_rows), sets)
        )
        scored = member_rows.append_column(
            "distance", pa.array(1 - common[:, -1] / union[:, -1])
        )
        yield scored.select(["region", "parts", "distance", "elements"]).sort_by(
            "distance"
        )[:1]

    schema = "region bigint, parts bigint, distance double, elements binary"
    hubs = (
        _map_region_parts(members, pivots, find_nearest_to_centroid, schema, parts)
        .groupBy("region", "parts")
        .agg(
            F.min_by("elements", "distance").alias("elements"),
            F.lit(_MAX_PIVOTS).alias("pivot"),
        )
    )
    return materialize(hubs, "hubs")


def _append_centroid(members: int, sets: RaggedArray) -> RaggedArray:
    """Return ``sets`` with a centroid appended: the elements that occur in a majority of the pivots."""
    elements, counts = tally(sets.values[sets.offsets[members] :])
    centroid = elements[2 * counts > len(sets) - members]
    return RaggedArray.of(
        np.append(sets.values, centroid), np.append(sets.lengths, len(centroid))
    )


def _compare_to_pivots(
    members: int, sets: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    return _Space(sets).compare(np.arange(members), np.arange(members, len(sets)))


def _route_to_child_regions(
    members: pa.RecordBatch,
    sets: RaggedArray,
    threshold: Fraction,
    slack: float,
    count_links: bool,
) -> Batches:
    """Yield ``members`` assigned to their child regions.

    The core holds the members within half the maximum match distance of the centroid, so any two of them
    match. If links are not counted, it holds every member that matches the hub, which is itself a member.
    """
    sides = members["side"].to_numpy()
    max_distance = 1 - threshold
    has_hub = not count_links and sides[0] == _CELL
    common, union = _compare_to_pivots(
        len(members), sets if has_hub else _append_centroid(len(members), sets)
    )
    distances = 1 - common / union
    radius = max_distance if has_hub else max_distance / 2
    in_core = _meets_threshold(common[:, -1], union[:, -1], 1 - radius) & (
        sides == _CELL
    )
    near_core = np.flatnonzero(
        _is_within_bound(distances[:, -1], radius + max_distance) & (sides == _CELL)
    )

    cells, windows = _assign_cells_and_windows(
        members, distances[:, :-1], max_distance, slack
    )
    children = [
        (_MAX_PIVOTS**2, np.flatnonzero(in_core), np.full(in_core.sum(), _CORE)),
        (_MAX_PIVOTS**2 + 1, near_core, np.where(in_core[near_core], _LEFT, _RIGHT)),
        *_iter_child_regions(cells, windows & ~in_core[:, None], sides),
    ]
    regions = as_uint64(members["region"])
    for child_id, rows, child_sides in children:
        routed = members.select(["node", "copies", "size", "elements"]).take(rows)
        routed = routed.add_column(0, "side", pa.array(child_sides, pa.int32()))
        yield routed.add_column(
            0,
            "region",
            pa.array(mix64(regions[rows] * GOLDEN_GAMMA + child_id).view(np.int64)),
        )


def _assign_cells_and_windows(
    members: pa.RecordBatch, distances: np.ndarray, max_distance: Fraction, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's cell and a mask of the cells that may contain its matches.

    The smaller side of a window pair is partitioned by proportionally fewer pivots, so that the
    large side of a skewed pair is distributed without being replicated.
    """
    pivots = np.arange(distances.shape[1], dtype=np.uint64)
    left_share = members["left_share"].to_numpy()
    is_right = members["side"].to_numpy() == _RIGHT
    max_share = np.maximum(left_share, 1 - left_share)
    num_left, num_right = (
        np.ceil(share / max_share * len(pivots))
        for share in (left_share, 1 - left_share)
    )

    def excess_distances(num_pivots: np.ndarray) -> np.ndarray:
        masked = np.where(pivots < num_pivots[:, None], distances, np.inf)
        return masked - masked.min(axis=1, keepdims=True)

    hashes = mix64(
        mix64(as_uint64(members["node"]) ^ as_uint64(members["region"]))[:, None]
        + pivots
    )
    cells = np.where(
        excess_distances(np.where(is_right, num_right, num_left)) <= slack,
        hashes | 1,
        0,
    ).argmax(axis=1)
    return cells, _is_within_bound(
        excess_distances(np.where(is_right, num_left, num_right)),
        2 * max_distance + slack,
    )


def _iter_child_regions(
    cells: np.ndarray, windows: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each child's id, row indices and sides. When splitting a cell, ``windows`` includes ``cells``."""
    rows, target_cell = np.nonzero(windows)
    cell, side = cells[rows], sides[rows]
    side = np.select(
        [side != _CELL, cell < target_cell, cell > target_cell],
        [side, _LEFT, _RIGHT],
        _CELL,
    )
    num_pivots = windows.shape[1]
    child_ids = np.where(
        side == _RIGHT, target_cell * num_pivots + cell, cell * num_pivots + target_cell
    )
    order = np.argsort(child_ids, kind="stable")
    for group in np.split(order, np.flatnonzero(run_start_mask(child_ids[order])))[1:]:
        yield int(child_ids[group[0]]), rows[group], side[group]


def _join_in_tasks(members: DataFrame, threshold: Fraction, load: int) -> DataFrame:
    def join_region(batches: Batches) -> Batches:
        region = combine_batches(batches)
        nodes = region["node"].to_numpy()
        copies = region["copies"].to_numpy()
        space = _Space(RaggedArray.from_binary(region["elements"], np.uint64))
        pairs = list(
            _find_similar_pairs(
                space, np.arange(len(region)), region["side"].to_numpy(), threshold
            )
        )
        if pairs:
            left, right = map(np.concatenate, zip(*pairs))
            links = np.bincount(
                np.append(left, right), copies[np.append(right, left)], len(nodes)
            )
            roots = nodes[_label_components(len(nodes), left, right)]
            result = pa.record_batch(
                {"node": nodes, "root": roots, "links": links.astype(np.int64)}
            )
            yield result.filter(links > 0)

    schema = "node bigint, root bigint, links bigint"
    return map_groups(
        members.drop("parts", "size", "left_share"),
        "region",
        join_region,
        schema,
        most_tasks=8 * load,
    )


def _find_similar_pairs(
    space: "_Space", members: np.ndarray, sides: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a region's matching pairs, splitting it recursively while that saves at least 20% of the comparisons."""
    if len(members) > _SMALL_REGION_SIZE:
        common, union = space.compare(
            members, members[:: len(members) // _LOCAL_PIVOTS][:_LOCAL_PIVOTS]
        )
        distances = 1 - common / union
        windows = _is_within_bound(
            distances - distances.min(axis=1, keepdims=True), 2 * (1 - threshold)
        )
        children = list(_iter_child_regions(distances.argmin(axis=1), windows, sides))
        if sum(
            _pair_count(child_sides) for *_, child_sides in children
        ) <= 0.8 * _pair_count(sides):
            for _, rows, child_sides in children:
                if _pair_count(child_sides):
                    yield from _find_similar_pairs(
                        space, members[rows], child_sides, threshold
                    )
            return
    left = members[sides != _RIGHT]
    right = members[sides != _LEFT]
    is_match = _meets_threshold(*space.compare(left, right), threshold)
    rows, columns = np.nonzero(np.triu(is_match, 1) if sides[0] == _CELL else is_match)
    yield left[rows], right[columns]


def _pair_count(sides: np.ndarray) -> int:
    num_cell, num_left, num_right = np.bincount(sides, minlength=3)
    return num_cell * (num_cell - 1) // 2 + num_left * num_right


def _meets_threshold(
    common: np.ndarray, union: np.ndarray, similarity: Fraction
) -> np.ndarray:
    return common * similarity.denominator >= union * similarity.numerator


def _is_within_bound(distances: np.ndarray, bound: float | Fraction) -> np.ndarray:
    """Check ``distances <= bound`` with a tolerance, so rounding errors never drop a member from a window."""
    return distances <= float(bound) + 1e-9


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


class _Space:
    """Sets indexed for exact comparison. Elements that occur in the same sets share one weighted column."""

    def __init__(self, sets: RaggedArray) -> None:
        order = np.argsort(sets.values)
        run_starts = np.flatnonzero(run_start_mask(sets.values[order]))
        postings = RaggedArray(sets.owners()[order], np.append(run_starts, len(order)))
        shared = np.flatnonzero(postings.lengths > 1)
        posting_hashes = postings.holding(
            mix64(postings.values.view(np.uint64))
        ).sums()[shared]
        _, first_indices, self._weights = np.unique(
            posting_hashes, return_index=True, return_counts=True
        )
        columns = postings.take(shared[first_indices])
        columns_by_set = columns.owners()[np.argsort(columns.values, kind="stable")]
        self._columns = RaggedArray.of(
            columns_by_set, np.bincount(columns.values, minlength=len(sets))
        )
        self._sizes = sets.lengths

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes of the ``left`` and ``right`` sets."""
        left_sets = self._columns.take(left)
        right_sets = self._columns.take(right)
        shared_columns = np.intersect1d(left_sets.values, right_sets.values)
        products = np.zeros((len(left), len(right)))
        for start in range(0, len(shared_columns), _DENSE_COLUMNS):
            columns = shared_columns[start : start + _DENSE_COLUMNS]
            products += (
                _to_dense_matrix(left_sets, columns) * self._weights[columns]
            ) @ _to_dense_matrix(right_sets, columns).T
        common = np.where(
            left[:, None] == right, self._sizes[right], products.astype(np.int64)
        )
        return common, self._sizes[left, None] + self._sizes[right] - common


def _to_dense_matrix(rows: RaggedArray, columns: np.ndarray) -> np.ndarray:
    positions = np.minimum(np.searchsorted(columns, rows.values), len(columns) - 1)
    is_present = columns[positions] == rows.values
    matrix = np.zeros((len(rows), len(columns)))
    matrix[rows.owners()[is_present], positions[is_present]] = 1
    return matrix
