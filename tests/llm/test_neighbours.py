from itertools import product

import numpy as np
import pytest

from leadmill.llm import list_tree, queries
from leadmill.llm.dimension_scan import DimensionScan
from leadmill.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    estimate_search_costs,
)
from tests.llm.corpus import table, collect_sorted_tuples, add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


@pytest.mark.parametrize(("clusters", "kind"), [(0, "float"), (30, "double")])
def test_recall_is_at_least_90_percent_and_scores_are_exact(spark, clusters, kind):
    rng = np.random.default_rng(clusters)
    vectors = rng.standard_normal((3000, 48))
    if clusters:
        vectors += (
            2 * rng.standard_normal((clusters, 48))[rng.integers(clusters, size=3000)]
        )
        vectors *= rng.lognormal(0, 0.3, (3000, 1))
    if kind == "float":
        vectors = vectors.astype(np.float32).astype(np.float64)
    vectors_df = table(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA.replace("double", kind)
    )
    index = build_index(vectors_df, sample_values=48 * 2000)
    actual = collect_sorted_tuples(
        find_nearest_neighbours(index, vectors_df.filter("vec_id % 30 = 0"), k=20)
    )
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 30)
        for vec_id in brute_force_knn(vectors, query_id, 20)
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 3000, 30) for rank in range(1, 21)
    ]
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], rel=1e-12
    )
    assert index.tree.lists.probes < index.tree.lists.nodes.count()
    assert index.chunks.selectExpr("sum(length(ids)) / 8").first()[0] == 3000


def recall_at_k(neighbours_df, vectors: np.ndarray, step: int, k: int) -> float:
    query_ids = range(0, len(vectors), step)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in brute_force_knn(vectors, query_id, k)
    }
    return len(
        expected & set(collect_sorted_tuples(neighbours_df, "query_id", "vec_id"))
    ) / len(expected)


def test_larger_table_builds_deeper_tree_and_scans_smaller_fraction(spark):
    rng = np.random.default_rng(3)
    depths = []
    scan_fractions = []
    for size in (500, 4000, 32000):
        vectors = np.repeat(rng.standard_normal((size // 25, 8)), 25, axis=0)
        vectors += 0.1 * rng.standard_normal(vectors.shape)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
        index = build_index(vectors_df, sample_values=8 * 400, chunk_rows=32)
        queries_df = vectors_df.filter(f"vec_id % {size // 100} = 0")
        assert (
            recall_at_k(
                find_nearest_neighbours(index, queries_df, k=20),
                vectors,
                size // 100,
                20,
            )
            >= 0.9
        )
        assert index.chunks.selectExpr("sum(length(ids)) / 8").first()[0] == size
        depths.append(len(index.tree.levels))
        scan_fractions.append(
            estimate_search_costs(index, queries_df, k=20)
            .selectExpr("avg(vectors)")
            .first()[0]
            / size
        )
    assert depths == [1, 2, 3]
    assert (
        scan_fractions[0] > scan_fractions[1] > scan_fractions[2]
        and scan_fractions[2] < 0.05
    )


def test_deep_tree_splits_skewed_node_and_returns_all_k_neighbours(spark, monkeypatch):
    monkeypatch.setattr(list_tree, "ROWS_PER_LANE", 8)
    vectors = np.random.default_rng(4).integers(1, 9, (60, 4)).astype(float)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, sample_values=4 * 48, chunk_rows=3, significance=0)
    assert len(index.tree.levels) == 3
    actual = collect_sorted_tuples(
        find_nearest_neighbours(index, vectors_df.filter("vec_id < 2"), k=59)
    )
    assert [row[2] for row in actual] == brute_force_knn(
        vectors, 0, 59
    ) + brute_force_knn(vectors, 1, 59)


def test_embedding_neighbours_queries_every_twentieth_embedding(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ids, vectors = zip(
        *collect_sorted_tuples(
            queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    neighbours_df = queries.embedding_neighbours(spark, data_dir)
    assert ids == tuple(range(len(ids)))
    assert (
        neighbours_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert collect_sorted_tuples(neighbours_df, "query_id", "rank") == list(
        product(ids[::20], range(1, 21))
    )
    assert recall_at_k(neighbours_df, np.array(vectors), 20, 20) >= 0.9


def test_duplicate_vectors_are_split_across_chunks_and_ties_break_by_smallest_id(spark):
    vectors = np.random.default_rng(1).standard_normal((900, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, chunk_rows=10)
    assert index.chunks.selectExpr("max(length(ids)) / 8").first()[0] <= 30
    actual = collect_sorted_tuples(
        find_nearest_neighbours(index, vectors_df.filter("vec_id IN (3, 600)"), k=4),
        "query_id",
        "rank",
        "vec_id",
    )
    assert [vec_id for *_, vec_id in actual] == [0, 6, 9, 12, 0, 3, 6, 9]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (10, [5.0, 5.0]),
        (11, [2.0]),
        (12, [-1.0, 3.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_vector_rows], VECTOR_SCHEMA),
        "id",
        "vector",
        "score",
    )
    assert collect_sorted_tuples(
        find_nearest_neighbours(
            build_index(vectors_df), vectors_df.filter("vec_id <= 10"), k=20
        )
    ) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, -1.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(table(spark, [], VECTOR_SCHEMA))
    assert (
        find_nearest_neighbours(
            index, table(spark, [(1, [1.0, 2.0])], VECTOR_SCHEMA), k=3
        ).count()
        == 0
    )


def test_dimension_scan_prunes_distant_candidates_with_few_false_negatives():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((2000, 64)) * np.linspace(3, 0.1, 64)
    scores = vectors[:50] @ vectors.T
    score_thresholds = np.sort(scores, axis=1)[:, -20]
    expected = set(zip(*np.nonzero(scores >= score_thresholds[:, None])))

    def get_unpruned_pairs(significance):
        scan = DimensionScan(64, significance, rng)
        return set(
            zip(
                *scan.survivors(
                    scan.column_blocks(vectors[:50]),
                    scan.column_blocks(vectors),
                    score_thresholds,
                )
            )
        )

    assert get_unpruned_pairs(0) == expected
    assert (
        len(get_unpruned_pairs(0.3))
        < 0.98 * len(expected)
        <= len(get_unpruned_pairs(0.001) & expected)
    )
