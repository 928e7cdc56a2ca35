"""A hierarchical k-means tree whose leaves are the inverted lists of a vector index.

Each node is split on an executor using a bounded sample of its rows. The sample size limits a node's
fanout but not the number of lists: larger tables produce deeper trees. Only the root's children are
broadcast. At deeper levels, a shuffle co-locates rows with their node's child centroids, and large
nodes are salted into buckets of bounded size (the ``lane`` column). Child i of node n has the id
``n * fanout + i``.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from math import ceil, isqrt
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray
from leadmill.llm.tasks import (
    Batches,
    combine_batches,
    sample_by_min_hash,
    map_groups,
    map_partitions,
)
from leadmill.operators.relational import union_all
from leadmill.scratch import materialize

ROWS_PER_BATCH = 256
ROWS_PER_LANE = 2**17

_SAMPLE_PER_CENTROID = 16
_CALIBRATION_QUERIES = 200
_CALIBRATION_NEIGHBOURS = 20


@dataclass(frozen=True)
class ChildNodes:
    """The child ``nodes`` of one parent, sorted by id, with their ``centroids`` and row counts (``sizes``)."""

    nodes: np.ndarray
    centroids: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> Self:
        table = table.sort_by("node")
        centroids = as_matrix(table["centroid"].combine_chunks(), dimensions)
        return cls(table["node"].to_numpy(), centroids, table["size"].to_numpy())

    def by_promise(self, queries: pa.Array) -> np.ndarray:
        """Return the child indices for each query, sorted by descending inner product."""
        scores = as_matrix(queries, self.centroids.shape[1]) @ self.centroids.T
        return np.argsort(-scores, axis=1, kind="stable")

    def probed(
        self, queries: pa.RecordBatch, probes: int, min_rows: int
    ) -> tuple[np.ndarray, ...]:
        """Return each probe's query row, its child index, and whether it is on the query's best path.

        Each query probes its top ``probes`` children, plus more if needed to cover ``min_rows`` rows.
        """
        order = self.by_promise(queries["vector"])
        rows_before = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        rows, ranks = np.nonzero(
            (np.arange(len(self.nodes)) < probes) | (rows_before < min_rows)
        )
        return (
            rows,
            order[rows, ranks],
            (ranks == 0) & queries["best"].to_numpy(zero_copy_only=False)[rows],
        )


NodeVisitor = Callable[[ChildNodes, pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class TreeLevel:
    """The ``nodes`` at one tree depth and the number of children a query probes per parent."""

    nodes: DataFrame
    dimensions: int
    of_root: Broadcast[ChildNodes] | None = None
    probes: int = 1

    def visit(self, df: DataFrame, visitor: NodeVisitor, schema: str) -> DataFrame:
        """Apply ``visitor`` to small batches of ``df``, passing the children of each batch's current node.

        ``df`` must have ``id``, ``node`` and ``size`` columns. The node's ``size`` determines the number
        of salt buckets.
        """
        columns = df.columns
        dimensions = self.dimensions
        root_children = self.of_root

        def visit_root(batches: Batches) -> Batches:
            if len(root_children.value.nodes):
                yield from (
                    visitor(root_children.value, batch)
                    for batch in split_batches(batches)
                )

        def visit_bucket(batches: Batches) -> Batches:
            child_arrays, children = [], None
            for batch in batches:
                if num_child_rows := batch["id"].null_count:
                    child_arrays.append(batch["child"][:num_child_rows])
                for sub_batch in split_batches(
                    [batch[num_child_rows:].select(columns)]
                ):
                    if children is None:
                        child_table = pa.Table.from_struct_array(
                            pa.concat_arrays(child_arrays)
                        )
                        children = ChildNodes.of(child_table, dimensions)
                    yield visitor(children, sub_batch)

        if root_children is not None:
            return map_partitions(df, visit_root, schema)
        replicated_children = self.nodes.selectExpr(
            "parent AS node",
            f"explode(sequence(0L, parent_size div {ROWS_PER_LANE})) AS lane",
            "struct(node, centroid, size) AS child",
        )
        salted = df.withColumn(
            "lane", F.expr(f"pmod(xxhash64(id), size div {ROWS_PER_LANE} + 1)")
        )
        combined = union_all([salted, replicated_children]).withColumn(
            "lane", F.expr("shiftleft(node, 24) + lane")
        )
        return map_groups(combined, "lane", visit_bucket, schema, ["id"])


@dataclass(frozen=True)
class ListTree:
    """A tree over ``total`` vectors, with ``levels`` ordered top-down. The leaves are the inverted lists."""

    levels: tuple[TreeLevel, ...]
    total: int

    @property
    def lists(self) -> TreeLevel:
        return self.levels[-1]

    def narrowed(self) -> Self:
        """Return a copy with one probe per level, so each query follows only its best path."""
        return replace(
            self, levels=tuple(replace(level, probes=1) for level in self.levels)
        )

    def descend(self, queries: DataFrame, min_rows: int) -> DataFrame:
        """Route ``queries`` down the tree, returning one row per probed leaf parent for ``lists.visit``."""

        def probe_children(
            probes: int, children: ChildNodes, batch: pa.RecordBatch
        ) -> pa.RecordBatch:
            rows, child_indices, is_best = children.probed(batch, probes, min_rows)
            node_columns = {
                "node": children.nodes[child_indices],
                "size": children.sizes[child_indices],
                "best": is_best,
            }
            return pa.record_batch(
                {**{name: batch[name].take(rows) for name in columns}, **node_columns}
            )

        columns = queries.columns
        routed = queries.selectExpr(
            "*", "0L AS node", f"{self.total}L AS size", "true AS best"
        )
        for level in self.levels[:-1]:
            routed = level.visit(
                routed, partial(probe_children, level.probes), routed.schema.toDDL()
            )
        return routed


def build_tree(
    vectors: DataFrame,
    path: str,
    list_rows: int,
    sample_values: int,
    target_recall: float,
    seed: int,
) -> tuple[ListTree, DataFrame]:
    """Build a tree, write it under ``path``, and return it along with the assigned vectors.

    Each returned vector has its ``list``, plus the parent ``node`` and ``size`` needed by ``lists.visit``.

    ``vectors`` must have a unique ``id`` and a finite ``vector``. The target list size is ``list_rows``
    or the square root of the vector count, whichever is smaller.
    """
    spark = vectors.sparkSession
    total, dimensions = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    fanout = max(2, sample_values // dimensions // _SAMPLE_PER_CENTROID)
    list_rows = max(1, min(list_rows, isqrt(total)))
    depth = next(depth for depth in count(1) if list_rows * fanout**depth >= total)
    levels = []
    rows = vectors.selectExpr("id", "vector", "0L AS node", f"{total}L AS size")

    def make_level(nodes: DataFrame) -> TreeLevel:
        root_children = (
            None
            if levels
            else spark.sparkContext.broadcast(
                ChildNodes.of(nodes.toArrow(), dimensions)
            )
        )
        return TreeLevel(nodes, dimensions, root_children)

    for levels_left in range(depth, 0, -1):
        centroids = materialize(
            _split_nodes(rows, dimensions, fanout, list_rows, levels_left, seed),
            "centroids",
        )
        assigned = make_level(centroids).visit(
            rows, _assign_lists, f"{rows.schema.toDDL()}, list bigint"
        )
        assigned = materialize(assigned, "listed")
        sized_nodes = centroids.drop("size").join(
            assigned.groupBy("list").count().toDF("node", "size"), "node"
        )
        sized_nodes.write.parquet(f"{path}/level-{len(levels)}")
        levels.append(
            make_level(
                spark.read.schema(sized_nodes.schema).parquet(
                    f"{path}/level-{len(levels)}"
                )
            )
        )
        sizes = levels[-1].nodes.select("node", "size")
        rows = assigned.selectExpr("id", "vector", "list AS node").join(sizes, "node")
    return (
        ListTree(
            _calibrate_probes(levels, assigned, fanout, target_recall, seed), total
        ),
        assigned,
    )


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert ``vectors`` to a dense matrix, zero-padding or truncating each to ``dimensions``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    rows = RaggedArray.of(
        vectors.flatten().to_numpy(), pc.list_value_length(vectors).to_numpy()
    )
    if (rows.lengths == dimensions).all():
        return rows.values.reshape(-1, dimensions).astype(np.float64)
    matrix = np.zeros((len(rows), dimensions))
    matrix[np.arange(dimensions) < rows.lengths[:, None]] = rows.values[
        rows.places() < dimensions
    ]
    return matrix


def split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield batch.slice(start, ROWS_PER_BATCH)


def _split_nodes(
    rows: DataFrame,
    dimensions: int,
    fanout: int,
    list_rows: int,
    levels_left: int,
    seed: int,
) -> DataFrame:
    """Fit the child centroids of each node, with ``size`` initialized to zero.

    The number of children is chosen so that ``levels_left`` even splits yield lists of about ``list_rows``.
    """
    sample_rows = fanout * _SAMPLE_PER_CENTROID

    def fit_centroids(batches: Batches) -> Batches:
        sample = combine_batches(batches)[:sample_rows]
        parent = sample["node"][0].as_py()
        size = sample["size"][0].as_py()
        num_clusters = min(fanout, ceil((size / list_rows) ** (1 / levels_left)))
        centroids = _k_means(as_matrix(sample["vector"], dimensions), num_clusters)
        yield pa.record_batch(
            {
                "parent": np.full(len(centroids), parent),
                "parent_size": np.full(len(centroids), size),
                "node": parent * fanout + np.arange(len(centroids)),
                "centroid": list(centroids),
                "size": np.zeros(len(centroids), np.int64),
            }
        )

    # Oversample by 2x so that sampling variance does not leave a node with too few rows.
    hashed = rows.withColumn("draw", F.xxhash64("id", F.lit(seed), F.lit(levels_left)))
    schema = "parent bigint, parent_size bigint, node bigint, centroid array<double>, size bigint"
    return map_groups(
        hashed.filter(f"pmod(draw, size) < {2 * sample_rows}"),
        "node",
        fit_centroids,
        schema,
        ["draw"],
    )


def _k_means(sample: np.ndarray, num_clusters: int, iterations: int = 8) -> np.ndarray:
    centroids = np.unique(sample[:num_clusters], axis=0)
    for _ in range(iterations):
        nearest = _nearest_centroids(sample, centroids)
        sums = np.stack([np.bincount(nearest, column) for column in sample.T], axis=1)
        sizes = np.bincount(nearest)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    parts = np.array_split(vectors, len(vectors) // 1024 + 1)
    return np.concatenate(
        [(part @ centroids.T - half_squared_norms).argmax(axis=1) for part in parts]
    )


def _assign_lists(children: ChildNodes, batch: pa.RecordBatch) -> pa.RecordBatch:
    nearest = _nearest_centroids(
        as_matrix(batch["vector"], children.centroids.shape[1]), children.centroids
    )
    return batch.append_column("list", pa.array(children.nodes[nearest]))


def _calibrate_probes(
    levels: list[TreeLevel],
    assigned: DataFrame,
    fanout: int,
    target_recall: float,
    seed: int,
) -> tuple[TreeLevel, ...]:
    """Tune each level's probe count on sampled queries, splitting the allowed recall loss evenly."""
    hashed = assigned.select(
        "id", "vector", F.xxhash64("id", F.lit(seed)).alias("draw")
    )
    sample = sample_by_min_hash(hashed, _CALIBRATION_QUERIES).toArrow()
    if len(sample) < 2:
        return tuple(levels)
    queries = sample["vector"].combine_chunks()
    neighbours = _find_exact_neighbours(
        assigned, sample["id"].to_numpy(), as_matrix(queries, levels[0].dimensions)
    )
    neighbours = materialize(neighbours, "trials")

    def rank_target_child(
        children: ChildNodes, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        ranked_nodes = children.nodes[children.by_promise(queries.take(batch["id"]))]
        return pa.record_batch(
            {
                "turn": (ranked_nodes == batch["wanted"].to_numpy()[:, None]).argmax(
                    axis=1
                )
            }
        )

    def calibrate_level(level: TreeLevel, levels_left: int) -> TreeLevel:
        targets = neighbours.selectExpr(
            "id",
            f"list div {fanout**levels_left} AS node",
            "0L AS size",
            f"list div {fanout ** (levels_left - 1)} AS wanted",
        )
        ranks = (
            level.visit(targets, rank_target_child, "turn bigint")
            .toArrow()["turn"]
            .to_numpy()
        )
        level_recall = 1 - (1 - target_recall) / len(levels)
        return replace(
            level, probes=int(np.quantile(ranks, level_recall, method="higher")) + 1
        )

    return tuple(map(calibrate_level, levels, range(len(levels), 0, -1)))


def _find_exact_neighbours(
    assigned: DataFrame, ids: np.ndarray, queries: np.ndarray
) -> DataFrame:
    """Find the exact nearest neighbours of ``queries`` in a single brute-force scan.

    Returns one row per neighbour, with the query's index as ``id`` and the neighbour's ``list``.
    """

    def top_k_per_partition(batches: Batches) -> Batches:
        scores, lists = np.zeros((len(ids), 0)), np.zeros((len(ids), 0), np.int64)
        for batch in batches:
            batch_scores = queries @ as_matrix(batch["vector"], queries.shape[1]).T
            batch_scores[ids[:, None] == batch["id"].to_numpy()] = -np.inf
            scores = np.hstack([scores, batch_scores])
            lists = np.hstack(
                [lists, np.broadcast_to(batch["list"].to_numpy(), batch_scores.shape)]
            )
            if scores.shape[1] > _CALIBRATION_NEIGHBOURS:
                top_indices = np.argpartition(-scores, _CALIBRATION_NEIGHBOURS, axis=1)[
                    :, :_CALIBRATION_NEIGHBOURS
                ]
                scores, lists = (
                    np.take_along_axis(values, top_indices, axis=1)
                    for values in (scores, lists)
                )
        query_indices = np.repeat(np.arange(len(ids)), scores.shape[1])
        yield pa.record_batch(
            {"id": query_indices, "score": scores.ravel(), "list": lists.ravel()}
        )

    candidates = map_partitions(
        assigned, top_k_per_partition, "id bigint, score double, list bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("score"), "list")
    )
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= _CALIBRATION_NEIGHBOURS)
        .select("id", "list")
    )
