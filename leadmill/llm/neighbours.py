"""Approximate maximum inner product search using inverted lists and an adaptive dimension scan.

Each vector is stored in one list, a leaf of a centroid tree that deepens as the table grows. Lists
are split into chunks of bounded size, so large lists are spread across many tasks, and consecutive
chunks form a shard. Each query is routed to the shards of the lists it probes; neither side is
broadcast. The query's best list is searched first to obtain a score threshold (the ``floor`` column)
for pruning candidates in the remaining lists.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray, run_start_mask
from leadmill.llm.dimension_scan import DimensionScan, pairwise_sums
from leadmill.llm.list_tree import (
    ChildNodes,
    ListTree,
    as_matrix,
    split_batches,
    build_tree,
)
from leadmill.llm.tasks import Batches, frugal, combine_batches, map_groups
from leadmill.operators.relational import union_all
from leadmill.scratch import materialize, new_scratch_path, scratch_scope

SAMPLE_VALUES = 2**21
CHUNK_ROWS = 256

_CHUNKS_PER_SHARD = 32
_CHUNK_SCHEMA = "chunk bigint, list bigint, ids binary, originals binary, blocks binary"


@dataclass(frozen=True)
class ChunkLayout:
    """The layout of ``total`` vectors, with each list split into chunks of about ``chunk_rows`` rows."""

    total: int
    chunk_rows: int

    def firsts(self, parent: int, lists: ChildNodes) -> np.ndarray:
        """Return chunk id offsets. The parent's list i spans chunks ``[offsets[i], offsets[i + 1])``."""
        first_chunk = parent * self.most_shards * _CHUNKS_PER_SHARD
        return np.cumsum([first_chunk, *-(-lists.sizes // self.chunk_rows)])

    @property
    def most_shards(self) -> int:
        """Upper bound on the number of shards per parent, allowing for one partial chunk per list."""
        max_lists = max(self.total // self.chunk_rows, self.chunk_rows) + 2
        return (self.total // self.chunk_rows + max_lists) // _CHUNKS_PER_SHARD + 1


@dataclass(frozen=True)
class VectorIndex:
    """The persisted ``chunks`` of the ``tree``'s lists, and the ``scan`` whose rotation was applied to them."""

    chunks: DataFrame
    tree: ListTree
    layout: ChunkLayout
    scan: Broadcast[DimensionScan]


def build_index(
    vectors: DataFrame,
    target_recall: float = 0.97,
    significance: float = 0.001,
    sample_values: int = SAMPLE_VALUES,
    chunk_rows: int = CHUNK_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over the valid rows of ``vectors``, which has ``vec_id`` and ``embedding`` columns.

    Lists hold about ``chunk_rows`` vectors regardless of table size. Each node's children are fitted
    on a sample of at most ``sample_values`` scalar values or 32 vectors, whichever is larger. Probe
    counts are calibrated to reach ``target_recall`` using the exact neighbours of 200 sampled rows,
    computed over the full table. Unclustered data requires probing most children. Each pruning test in
    the scan discards a true neighbour with probability at most ``significance``.

    Rows are dropped if the id is null, or if the vector is null, all zeros, or has a null or non-finite
    component. Duplicate ids are resolved by keeping the lexicographically smallest vector. Shorter
    vectors are zero-padded. Other columns are ignored. Empty input produces an index with no matches.
    """
    spark = vectors.sparkSession
    path = new_scratch_path(spark, "index")
    with scratch_scope(spark), frugal(spark):
        valid_vectors = materialize(_get_valid_vectors(vectors), "vectors")
        tree, assigned = build_tree(
            valid_vectors, path, chunk_rows, sample_values, target_recall, seed
        )
        scan = DimensionScan(
            tree.lists.dimensions, significance, np.random.default_rng(seed)
        )
        layout, scan = ChunkLayout(
            tree.total, chunk_rows
        ), spark.sparkContext.broadcast(scan)
        _build_chunks(assigned, tree, layout, scan).write.parquet(f"{path}/chunks")
    return VectorIndex(
        spark.read.schema(_CHUNK_SCHEMA).parquet(f"{path}/chunks"), tree, layout, scan
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product.

    The result has ``query_id``, ``rank``, ``vec_id`` and ``score`` columns. ``queries`` has ``vec_id``
    and ``embedding`` columns; invalid and duplicate rows are handled as in ``build_index``. Scores are
    exact, computed in double precision on the original vectors. Ranks start at 1, and ties are broken
    by ascending id. Each query returns ``k`` rows if the index has that many candidates.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    valid_queries = materialize(_get_valid_vectors(queries), "queries")
    best_list_queries = _route_queries(
        index, valid_queries.withColumn("floor", F.lit(-np.inf)), k, best_list=True
    )
    first_pass = materialize(
        _best(_search_shards(index, best_list_queries, k, skip_own_id), k), "first"
    )
    thresholds = first_pass.where(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    with_thresholds = valid_queries.join(thresholds, "id", "left").fillna(
        {"floor": -np.inf}
    )
    second_pass = _search_shards(
        index,
        _route_queries(index, with_thresholds, k, best_list=False),
        k,
        skip_own_id,
    )
    return _best(first_pass.drop("rank").unionByName(second_pass), k)


def estimate_search_costs(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Count the ``lists`` and ``vectors`` a search would scan per ``query_id``, without scanning them."""
    routed = union_all(
        _route_queries(index, _get_valid_vectors(queries), k, best_list)
        for best_list in (True, False)
    )
    probed = routed.selectExpr("id AS query_id", "explode(lists) AS node").distinct()
    with_sizes = probed.join(index.tree.lists.nodes, "node")
    return with_sizes.groupBy("query_id").agg(
        F.count("*").alias("lists"), F.sum("size").alias("vectors")
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    element_type = (
        "float"
        if vectors.schema["embedding"].dataType.simpleString() == "array<float>"
        else "double"
    )
    rows = vectors.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS array<{element_type}>) AS vector"
    )
    is_valid = "forall(vector, x -> abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)"
    return (
        rows.where(f"id IS NOT NULL AND {is_valid}")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _build_chunks(
    assigned: DataFrame,
    tree: ListTree,
    layout: ChunkLayout,
    scan: Broadcast[DimensionScan],
) -> DataFrame:
    """Return one row per chunk with its serialized ids, original vectors and column blocks."""

    def assign_chunks(lists: ChildNodes, batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets = layout.firsts(batch["node"][0].as_py(), lists)
        list_indices = np.searchsorted(lists.nodes, batch["list"].to_numpy())
        chunk_ids = (
            offsets[list_indices]
            + batch["draw"].to_numpy() % np.diff(offsets)[list_indices]
        )
        return batch.select(["id", "vector", "list"]).append_column(
            "chunk", pa.array(chunk_ids)
        )

    def serialize_chunk(batches: Batches) -> Batches:
        chunk = combine_batches(batches)
        matrix = as_matrix(chunk["vector"], scan.value.dimensions)
        yield pa.record_batch(
            {
                "chunk": chunk["chunk"][:1],
                "list": chunk["list"][:1],
                "ids": [chunk["id"].to_numpy().tobytes()],
                "originals": [
                    matrix.astype(
                        chunk["vector"].type.value_type.to_pandas_dtype()
                    ).tobytes()
                ],
                "blocks": [scan.value.to_bytes(matrix)],
            }
        )

    schema = f"{assigned.select('id', 'vector', 'list').schema.toDDL()}, chunk bigint"
    with_chunk_ids = tree.lists.visit(
        assigned.withColumn("draw", F.xxhash64("id")), assign_chunks, schema
    )
    return map_groups(with_chunk_ids, "chunk", serialize_chunk, _CHUNK_SCHEMA, ["id"])


def _route_queries(
    index: VectorIndex, queries: DataFrame, k: int, best_list: bool
) -> DataFrame:
    """Replicate each query to the shards of its best list if ``best_list``, else of its other probed lists."""
    tree, min_rows = (index.tree.narrowed(), 0) if best_list else (index.tree, k + 1)
    layout = index.layout
    probes = tree.lists.probes
    columns = queries.columns

    def assign_shards(lists: ChildNodes, batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, list_indices, is_best = lists.probed(batch, probes, min_rows)
        rows = rows[is_best == best_list]
        list_indices = list_indices[is_best == best_list]
        offsets = layout.firsts(batch["node"][0].as_py(), lists)
        first_shard = offsets[list_indices] // _CHUNKS_PER_SHARD
        last_shard = (offsets[list_indices + 1] - 1) // _CHUNKS_PER_SHARD
        shards = RaggedArray.ranges(first_shard, last_shard - first_shard + 1)
        probe_indices = shards.owners()
        return _group_probes_by_shard(
            batch.select(columns),
            rows[probe_indices],
            shards.values,
            lists.nodes[list_indices[probe_indices]],
        )

    schema = f"{queries.schema.toDDL()}, shard bigint, lists array<bigint>"
    return tree.lists.visit(tree.descend(queries, min_rows), assign_shards, schema)


def _group_probes_by_shard(
    queries: pa.RecordBatch, rows: np.ndarray, shards: np.ndarray, lists: np.ndarray
) -> pa.RecordBatch:
    """Return one row per query and shard, with the ``lists`` the query probes in that shard."""
    order = np.lexsort((shards, rows))
    group_starts = np.flatnonzero(run_start_mask(rows[order], shards[order]))
    routed = queries.take(rows[order[group_starts]]).append_column(
        "shard", pa.array(shards[order[group_starts]])
    )
    return routed.append_column(
        "lists",
        RaggedArray(lists[order], np.append(group_starts, len(order))).to_lists(),
    )


def _search_shards(
    index: VectorIndex, routed_queries: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    """Return each shard's top ``k`` candidates for every query routed to it."""
    scan = index.scan

    def search_shard(batches: Batches) -> Batches:
        chunks = []
        for batch in batches:
            num_chunk_rows = batch["id"].null_count
            chunks += (
                batch[:num_chunk_rows]
                .select(["list", "ids", "originals", "blocks"])
                .to_pylist()
            )
            for query_batch in split_batches([batch[num_chunk_rows:]]):
                yield _scan_shard(scan.value, chunks, query_batch, k, skip_own_id)

    combined = union_all(
        [
            index.chunks.withColumn("shard", F.expr(f"chunk div {_CHUNKS_PER_SHARD}")),
            routed_queries,
        ]
    )
    schema = "query_id bigint, vec_id bigint, score double"
    return map_groups(
        combined,
        "shard",
        search_shard,
        schema,
        ["id", "chunk"],
        index.layout.most_shards,
    )


def _scan_shard(
    scan: DimensionScan,
    chunks: list[dict],
    queries: pa.RecordBatch,
    k: int,
    skip_own_id: bool,
) -> pa.RecordBatch:
    query_ids = queries["id"].to_numpy()
    thresholds = queries["floor"].to_numpy().copy()
    matrix = as_matrix(queries["vector"], scan.dimensions)
    query_blocks = scan.column_blocks(matrix)
    probe_rows = pc.list_parent_indices(queries["lists"]).to_numpy()
    lists = queries["lists"].flatten().to_numpy()
    top_k = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for chunk in chunks:
        query_rows, ids = probe_rows[lists == chunk["list"]], np.frombuffer(
            chunk["ids"], np.int64
        )
        if not len(query_rows):
            continue
        chunk_blocks = scan.from_bytes(chunk["blocks"])
        rows, columns = scan.survivors(
            query_blocks[:, query_rows], chunk_blocks, thresholds[query_rows]
        )
        rows = query_rows[rows]
        if skip_own_id:
            not_self = query_ids[rows] != ids[columns]
            rows, columns = rows[not_self], columns[not_self]
        itemsize = len(chunk["originals"]) // (len(ids) * matrix.shape[1])
        originals = np.frombuffer(chunk["originals"], f"f{itemsize}").reshape(
            len(ids), -1
        )
        candidates = (
            rows,
            ids[columns],
            pairwise_sums(np.multiply, matrix, rows, originals, columns),
        )
        rows, ids, scores = map(np.concatenate, zip(top_k, candidates))
        order, ranks = (
            np.lexsort((ids, -scores, rows)),
            RaggedArray.ranges(1, np.bincount(rows)).values,
        )
        thresholds[rows[order[ranks == k]]] = scores[order[ranks == k]]
        top_k = tuple(column[order[ranks <= k]] for column in (rows, ids, scores))
    return pa.record_batch(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
