"""Detect dense clusters: many spellings of one employer's name that all match each other.

Identical keys are deduplicated before any join, but n distinct spellings of one name still produce
n * n / 2 matching pairs. Jobs that don't output those pairs check for dense clusters first to
avoid the quadratic blowup.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from leadmill.config import MATCH_THRESHOLD
from leadmill.operators.graphs import connected_components
from leadmill.operators.relational import union_all
from leadmill.operators.similarity_join import similar_pairs, similarity_join
from leadmill.scratch import materialize

# Average number of matches per key, over all keys, at which matches count as dense.
DENSE_MATCHES_PER_KEY = 32


def sample_dense_matches(
    key_positions: DataFrame, threshold: int, matches_per_key: int
) -> list[Row]:
    """Sample matches as ``name_key`` and ``place`` rows, sorted by ``place``; empty if not dense.

    Each distinct key is compared with one pseudorandom other key, so the number of similar pairs
    estimates the matches per key. Each sample is one such pair, reported at the later of its two
    positions. A sample represents half a pair per key, so the keys up to one of the first samples
    have a linear number of pairs.
    """
    num_buckets = 8 * key_positions.sparkSession.sparkContext.defaultParallelism
    # Repartition before the window so the shuffle excludes the sort hash and the copy for ``lag``.
    bucketed = key_positions.selectExpr(
        "*", f"pmod(hash(name_key), {num_buckets}) AS lane"
    ).repartition("lane")
    window_spec = "PARTITION BY lane ORDER BY xxhash64(name_key)"
    max_distance = (
        f"int((length(name_key) + length(other.name_key)) * {100 - threshold} div 100)"
    )
    samples = (
        bucketed.selectExpr(
            "*", f"lag(struct(name_key, place)) OVER ({window_spec}) AS other"
        )
        .filter(f"levenshtein(name_key, other.name_key, {max_distance}) >= 0")
        .selectExpr("name_key", "greatest(place, other.place) AS place")
        .orderBy("place")
        .take(matches_per_key)
    )
    return samples if len(samples) == matches_per_key else []


def has_dense_matches(keys: DataFrame, threshold: int) -> bool:
    """Estimate whether matching pairs far outnumber the distinct ``name_key`` values."""
    return bool(
        sample_dense_matches(
            keys.selectExpr("name_key", "0L AS place"), threshold, DENSE_MATCHES_PER_KEY
        )
    )


def connecting_pairs(
    keys: DataFrame,
    threshold: int = MATCH_THRESHOLD,
    matches_per_key: int = DENSE_MATCHES_PER_KEY,
) -> DataFrame:
    """Return enough matching pairs (``key_a``, ``key_b``) to preserve the connected components.

    The matches of a few sampled keys are enough to connect a dense cluster. Its other internal
    pairs are never computed, only the pairs that link it to keys outside the cluster.
    """
    keys, edge_dfs = keys.toDF("name_key"), []
    position_exprs = ("name_key", "xxhash64(name_key, 'place') AS place")
    while samples := sample_dense_matches(
        keys.selectExpr(*position_exprs), threshold, matches_per_key
    ):
        seeds = keys.filter(F.col("name_key").isin([row.name_key for row in samples]))
        seed_edges = materialize(
            similarity_join(seeds, keys, threshold).drop("score"), "stars"
        )
        components = connected_components(seed_edges)
        largest = (
            components.groupBy("component")
            .count()
            .orderBy(F.desc("count"), "component")
            .limit(1)
        )
        cluster_keys = materialize(
            components.join(largest, "component", "left_semi").selectExpr(
                "node AS name_key"
            ),
            "flood",
        )
        keys = materialize(keys.join(cluster_keys, "name_key", "left_anti"), "keys")
        external_matches = similarity_join(cluster_keys, keys, threshold).groupBy(
            "right_key"
        )
        edge_dfs += [
            seed_edges,
            external_matches.agg(F.min("left_key").alias("left_key")),
        ]
        matches_per_key *= 2
    edge_dfs.append(similar_pairs(keys, threshold).drop("score"))
    return union_all(pairs.toDF("key_a", "key_b") for pairs in edge_dfs)
