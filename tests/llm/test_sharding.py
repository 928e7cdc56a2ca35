from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from leadmill.llm import sharding
from leadmill.llm.sharding import (
    communication_matrix,
    shard_sizes,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    table,
    collect_sorted_tuples,
    add_conflicting_columns,
)


def ids(spark, count, num_partitions=3):
    return spark.range(count, numPartitions=num_partitions).toDF("doc_id")


def list_shard_slots(num_rows, num_shards):
    return [
        (shard, slot)
        for shard, size in enumerate(shard_sizes(num_rows, num_shards))
        for slot in range(size)
    ]


def test_communication_matrix_follows_hypergeometric_distribution():
    frequencies = Counter(
        communication_matrix([5, 3, 4], [4, 6, 2], seed)[0, 1] for seed in range(4000)
    )
    for count in range(6):
        assert frequencies[count] / 4000 == pytest.approx(
            comb(5, count) * comb(7, 6 - count) / comb(12, 6), abs=0.025
        )


def test_communication_matrix_has_exact_sums_for_trillions_of_rows():
    source_sizes = [10**10 + i for i in range(500)] + [0]
    matrix = communication_matrix(
        source_sizes, shard_sizes(sum(source_sizes), 7), seed=1
    )
    assert matrix.sum(axis=1).tolist() == source_sizes and matrix.min() >= 0
    assert matrix.sum(axis=0).tolist() == shard_sizes(sum(source_sizes), 7)


@pytest.mark.parametrize(("rows", "shards"), [(0, 8), (3, 8), (500, 1), (20_003, 8)])
def test_shard_sizes_are_exact_and_slots_are_contiguous(spark, rows, shards):
    actual = collect_sorted_tuples(shuffle_into_shards(ids(spark, rows), shards))
    assert [row[0] for row in actual] == list(range(rows))
    assert sorted(row[1:] for row in actual) == list_shard_slots(rows, shards)


def test_shuffle_matches_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_MOST_PARTITIONS", 5)
    monkeypatch.setattr(sharding, "_LEAST_SEGMENTS", 6)
    hash_exprs = [
        f"xxhash64(7, '{salt}', xxhash64(doc_id), 0L) {salt}"
        for salt in ("source", "sending", "arriving")
    ]
    rows = sorted(
        ids(spark, 400).selectExpr("doc_id", *hash_exprs).collect(),
        key=lambda row: row.sending,
    )
    sources = [[row for row in rows if row.source % 5 == source] for source in range(5)]
    matrix = communication_matrix([*map(len, sources)], shard_sizes(400, 3), seed=7)
    expected = []
    for shard, counts in enumerate(matrix.T):
        shard_rows = [
            source.pop(0)
            for source, count in zip(sources, counts)
            for _ in range(count)
        ]
        shard_rows.sort(key=lambda row: (row.arriving % 2, row.arriving))
        expected += [(row.doc_id, shard, slot) for slot, row in enumerate(shard_rows)]
    assert collect_sorted_tuples(
        shuffle_into_shards(ids(spark, 400), 3, seed=7)
    ) == sorted(expected)


def test_order_is_random_and_depends_on_seed_not_partitioning(spark):
    actual = np.array(collect_sorted_tuples(shuffle_into_shards(ids(spark, 16_000), 4)))
    assert np.abs(np.corrcoef(actual.T) - np.eye(3)).max() < 0.03
    assert np.abs(np.bincount(actual[:-1, 1] * 4 + actual[1:, 1]) - 1000).max() < 130
    assert np.array_equal(
        actual, collect_sorted_tuples(shuffle_into_shards(ids(spark, 16_000, 7), 4))
    )
    reseeded = np.array(
        collect_sorted_tuples(shuffle_into_shards(ids(spark, 16_000), 4, seed=1))
    )
    assert np.mean(actual[:, 1] == reseeded[:, 1]) == pytest.approx(0.25, abs=0.02)


def test_shard_sizes_are_exact_with_null_and_duplicate_keys(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (99, "x" * 2_000_000),
        *[(None, "no id")] * 20,
        *[(7, "again")] * 20,
    ]
    docs = add_conflicting_columns(
        table(spark, rows), "shard", "source", "segment", "at"
    )
    sharded_df = shuffle_into_shards(docs, 8)
    assert collect_sorted_tuples(sharded_df, "shard", "slot") == list_shard_slots(
        len(rows), 8
    )
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot")
    ) == collect_sorted_tuples(docs.drop("shard"))


def test_composite_key_distributes_rows_with_same_id(spark):
    df = spark.range(2000).selectExpr(
        "7 AS doc_id", "id AS line", "map('a', id) AS notes"
    )
    actual = np.array(
        collect_sorted_tuples(
            shuffle_into_shards(df, 2, keys=["doc_id", "line"]), "line", "shard", "slot"
        )
    )
    assert np.abs(np.corrcoef(actual.T) - np.eye(3)).max() < 0.08


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_hot_key_does_not_skew_partitions_or_shards(spark, monkeypatch, hot_id):
    def create_skewed_df(num_partitions, id_expr):
        return (
            spark.range(12_000, numPartitions=num_partitions)
            .selectExpr(f"{id_expr} AS id")
            .selectExpr(
                f"IF(id % 3 = 0, {hot_id}, IF(id < 600, id div 3, id)) AS doc_id",
                "IF(id % 3 = 0, 'same', string(id)) AS text",
            )
        )

    def spy_communication_matrix(sources, targets, seed):
        assert max(sources) < 20
        return communication_matrix(sources, targets, seed)

    monkeypatch.setattr(sharding, "communication_matrix", spy_communication_matrix)
    actual = collect_sorted_tuples(shuffle_into_shards(create_skewed_df(3, "id"), 4))
    assert [row[:2] for row in actual] == collect_sorted_tuples(
        create_skewed_df(3, "id")
    )
    assert sorted(row[2:] for row in actual) == list_shard_slots(12_000, 4)
    hot_rows_per_bucket = Counter(
        (shard, slot // 1000) for _, text, shard, slot in actual if text == "same"
    )
    assert len(hot_rows_per_bucket) == 12 and all(
        abs(count - 333) < 60 for count in hot_rows_per_bucket.values()
    )
    assert actual == collect_sorted_tuples(
        shuffle_into_shards(create_skewed_df(7, "11999 - id"), 4)
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(shuffle_into_shards(ids(spark, 1001), 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(501))
