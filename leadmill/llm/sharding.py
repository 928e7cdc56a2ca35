"""Shuffle rows uniformly at random into shards of exact sizes, using a communication matrix.

Based on Gustedt, "Efficient sampling of random permutations", J. Discrete Algorithms 2008. In a
uniform shuffle, the row counts that each source partition sends to each shard follow a
multivariate hypergeometric distribution. The algorithm has three steps:

1. Sample that matrix using only the partition sizes.
2. Sort each partition by a random key, and split it according to its row of the matrix.
3. Exchange the rows, and sort each shard by a second random key.

Source partitions are defined by a hash of the id, so they are deterministic across clusters and
executor failures. Rows with duplicate ids are numbered first, so that each gets its own random keys.
Step 2 sorts only the keys, and step 3 shuffles each full row once. Each shard is split into many
segments, so that no task has to hold or sort an entire shard. All row-level processing uses built-in
Spark functions.
"""

import json
from collections.abc import Sequence
from itertools import accumulate
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.operators.numbering import number_rows
from leadmill.scratch import materialize

ROWS_PER_SEGMENT = 2**16

# Bounds on driver-side planning and broadcast sizes, independent of the row count.
_MOST_PARTITIONS = 2**12
_MOST_CELLS = 2**20
_LEAST_SEGMENTS = 2**11

_UNIQUE_ROW_KEYS = ["key", "copy"]


def shard_sizes(num_rows: int, shards: int) -> list[int]:
    """Return shard sizes that differ by at most one, largest first."""
    return [num_rows // shards + (shard < num_rows % shards) for shard in range(shards)]


def communication_matrix(
    source_sizes: Sequence[int], target_sizes: Sequence[int], seed: int
) -> np.ndarray:
    """Sample the number of rows each source sends to each target in a uniformly random shuffle.

    Each column is sampled by binomial thinning, and any surplus or shortfall is corrected the same
    way until the total is exact. Every step treats all rows equally, so the result is a uniform
    subset. This gives the hypergeometric distribution without the 10**9-row limit of NumPy's sampler.
    """
    rng = np.random.default_rng(seed)
    remaining = np.array(source_sizes, np.int64)
    matrix = np.zeros((len(source_sizes), len(target_sizes)), np.int64)
    for allocated, target_size in zip(matrix.T, target_sizes):
        while shortfall := target_size - allocated.sum():
            pool = remaining - allocated if shortfall > 0 else allocated
            allocated += np.sign(shortfall) * rng.binomial(
                pool, abs(shortfall) / pool.sum()
            )
        remaining -= allocated
    return matrix


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot`` in that shard, contiguous from 0.

    Shard sizes differ by at most one. The result depends only on ``seed`` and the row contents, not
    on input order or partitioning. Existing ``shard`` and ``slot`` columns are overwritten, and text
    passes through unchanged regardless of its content. Rows with null or duplicate ``keys``, including
    identical rows, are distributed as uniformly as any others. Rows with duplicate keys need an extra
    materialization and sort, so unique keys are cheaper. Empty input returns no rows.
    """
    if not 0 < shards <= _MOST_CELLS:
        raise ValueError(f"shards must be from 1 to {_MOST_CELLS}, not {shards}.")
    num_partitions = min(_MOST_PARTITIONS, _MOST_CELLS // shards)
    hashes = [
        F.xxhash64(F.lit(seed), F.lit(salt), *_UNIQUE_ROW_KEYS)
        for salt in ("source", "sending", "arriving")
    ]
    keyed = _with_unique_keys(df.drop("shard", "slot"), keys).select(
        "*",
        F.pmod(hashes[0], F.lit(num_partitions)).cast("int").alias("source"),
        hashes[1].alias("sending_key"),
        hashes[2].alias("arriving_key"),
    )
    source_sizes = _count_by_value(keyed, "source", num_partitions)
    num_rows = sum(source_sizes)
    boundaries = _cuts(
        keyed, communication_matrix(source_sizes, shard_sizes(num_rows, shards), seed)
    )

    segments_per_shard = min(
        ceil(max(num_rows / ROWS_PER_SEGMENT, _LEAST_SEGMENTS) / shards),
        _MOST_CELLS // shards,
    )
    target_expr = "array_min(filter(cuts, cut -> sending_key <= cut.last_key)).target"
    segment_expr = f"int({target_expr} * {segments_per_shard} + pmod(arriving_key, {segments_per_shard})) AS segment"
    routed = keyed.join(F.broadcast(boundaries), "source").selectExpr(
        "row", *_UNIQUE_ROW_KEYS, "arriving_key", segment_expr
    )
    segment_offsets = list(
        accumulate(
            _count_by_value(routed, "segment", shards * segments_per_shard), initial=0
        )
    )
    segment_window = Window.partitionBy("segment").orderBy(
        "arriving_key", *_UNIQUE_ROW_KEYS
    )
    segment_offset = _array_literal(segment_offsets, "array<bigint>")[F.col("segment")]
    indexed = routed.select(
        "row", (segment_offset + F.row_number().over(segment_window) - 1).alias("at")
    )

    base_size, remainder = divmod(num_rows, shards)
    shard_expr = (
        f"greatest(at div {base_size + 1}, (at - {remainder}) div {max(base_size, 1)})"
    )
    return indexed.selectExpr(
        "row.*",
        f"int({shard_expr}) AS shard",
        f"at - {shard_expr} * {base_size} - least({shard_expr}, {remainder}) AS slot",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields rows in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``row`` with a hash ``key`` and a ``copy`` number that together identify it uniquely.

    Duplicate keys are tracked in a bounded number of hash buckets (``cell``), so their rows can be
    selected with a broadcast join instead of a shuffle. Those rows are numbered in sorted ranges,
    which also splits up large groups of identical rows.
    """
    hashed = df.select(F.struct("*").alias("row"), F.xxhash64(*keys).alias("key"))
    bucket = F.pmod("key", F.lit(_MOST_CELLS))
    default_copy = F.lit(0).cast("bigint").alias("copy")
    duplicate_keys = hashed.groupBy("key").count().filter("count > 1")
    duplicate_buckets = materialize(
        duplicate_keys.select(bucket.alias("cell")).distinct(), "cells"
    )
    if duplicate_buckets.isEmpty():
        return hashed.select("*", default_copy)
    unique_rows, colliding_rows = (
        hashed.join(F.broadcast(duplicate_buckets), bucket == F.col("cell"), how)
        for how in ("anti", "semi")
    )
    content_hash = F.expr("xxhash64(string(row)) AS content")
    row_id = F.monotonically_increasing_id()
    materialized = materialize(
        colliding_rows.select("*", content_hash, row_id.alias("place")), "crowded"
    )
    numbered = number_rows(materialized, ["key", "content", "place"], "copy")
    return unique_rows.select("*", default_copy).unionByName(
        numbered.select("row", *_UNIQUE_ROW_KEYS)
    )


def _cuts(keyed: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Return the last key each source sends to each target, with at most one entry per matrix cell."""
    rank = F.row_number().over(Window.partitionBy("source").orderBy("sending_key"))
    end_ranks = _array_literal(matrix.cumsum(axis=1).tolist(), "array<array<int>>")[
        F.col("source")
    ]
    ranked = keyed.select(
        "source", F.col("sending_key").alias("last_key"), rank.alias("rank")
    )
    boundaries = ranked.withColumn(
        "target", F.array_position(end_ranks, F.col("rank")) - 1
    ).filter("target >= 0")
    return materialize(
        boundaries.groupBy("source").agg(
            F.expr("collect_list(struct(target, last_key)) AS cuts")
        ),
        "cuts",
    )


def _count_by_value(df: DataFrame, column: str, num_values: int) -> list[int]:
    """Return the row count for each value of ``column`` in ``range(num_values)``."""
    counts = dict(df.groupBy(column).count().collect())
    return [counts.get(value, 0) for value in range(num_values)]


def _array_literal(values: list, kind: str) -> Column:
    """Encode a long list as a single literal, which is far cheaper to plan than one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), kind)
