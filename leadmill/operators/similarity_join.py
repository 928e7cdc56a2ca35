"""Similarity join on the match score that avoids an all-pairs comparison.

``blocking`` generates the candidate pairs. Two cheap lower bounds on edit distance prune nearly all
of them inside the join, and the remaining pairs are scored exactly. If the keys would produce too
many segments to shuffle, the same steps run within ``tiles`` instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.config import MATCH_THRESHOLD
from leadmill.functions.rows import pushdown_barrier
from leadmill.functions.similarity import lcs_length, match_score
from leadmill.operators.blocking import (
    BlockingConfig,
    Buckets,
    KeySet,
    first_buckets,
    has_skewed_buckets,
    estimate_max_probe_bytes,
    get_signature_buckets,
    split_skewed_buckets,
)
from leadmill.operators.templates import INDEX_DELETIONS, PROBE_DELETIONS
from leadmill.operators.tiles import tiled_matches
from leadmill.parallel import run_concurrently, task_count
from leadmill.scratch import materialize, materialize_with_cleanup

_PAIR_COLUMNS = ("left_key", "right_key")


def similar_pairs(
    keys: DataFrame,
    threshold: int = MATCH_THRESHOLD,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Self-join ``keys`` and return the matching pairs as ``key_a`` < ``key_b`` with their ``score``.

    ``keys`` is a single column of distinct values. It is read more than once, so it should be cheap
    to recompute.
    """
    return _find_matches(keys, keys, threshold, blocking, one_way=True).selectExpr(
        "least(left_key, right_key) AS key_a",
        "greatest(left_key, right_key) AS key_b",
        "score",
    )


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: int = MATCH_THRESHOLD,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return the matching, non-identical ``left_key`` and ``right_key`` pairs with their ``score``.

    Each side is a single column of distinct values and is read more than once. A right key costs a
    fifth as much as a left key, so pass the larger table as ``right``.
    """
    return _find_matches(left, right, threshold, blocking, one_way=False)


def join_signed(
    left: DataFrame,
    signed: DataFrame,
    threshold: int = MATCH_THRESHOLD,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Run ``similarity_join`` against a right side with precomputed signatures.

    ``signed`` must come from ``sign_keys`` at this threshold or a lower one. If the left side is
    small, only its keys are segmented, and ``signed`` is scanned without a shuffle. If a large
    ``signed`` must be shuffled, its signatures are dropped first and its keys are segmented again.
    """
    _validate_threshold(threshold)
    probe_keys, unsigned_keys = _collect_length_counts(
        left, signed.filter("signatures IS NULL").select("key")
    )
    probe_count = sum(probe_keys.lengths.values())
    is_skewed = probe_count > blocking.crowded_bucket and has_skewed_buckets(
        signed, threshold, blocking
    )
    if is_skewed or not _fits_broadcast(probe_keys, threshold, blocking):
        key_sets = _collect_length_counts(left, signed.select("key"))
        if _exceeds_shuffle_limit(key_sets, threshold, blocking):
            return materialize(
                tiled_matches(*key_sets, threshold, blocking, one_way=False), "matches"
            )
    tasks = _get_num_tasks(left, probe_count + (signed.count() if is_skewed else 0))
    buckets = get_signature_buckets(
        signed, probe_keys.rows.repartition(tasks, F.xxhash64("key")), threshold
    )
    matches = _scored(
        buckets, probe_keys, threshold, blocking, tasks, is_skewed, one_way=False
    )
    max_match_length = (
        max(probe_keys.lengths, default=0) * (200 - threshold) // threshold
    )
    if any(length <= max_match_length for length in unsigned_keys.lengths):
        matches = matches.union(
            similarity_join(left, unsigned_keys.rows, threshold, blocking)
        )
    return matches


def _find_matches(
    left: DataFrame,
    right: DataFrame,
    threshold: int,
    blocking: BlockingConfig,
    one_way: bool,
) -> DataFrame:
    """Index ``right`` and probe it with ``left``. If ``one_way``, only the shorter key of a pair probes."""
    _validate_threshold(threshold)
    key_sets, is_skewed = run_concurrently(
        left.sparkSession,
        lambda: _collect_length_counts(left, right),
        lambda: has_skewed_buckets(right.toDF("key"), threshold, blocking),
    )
    needs_shuffle = (
        is_skewed and sum(key_sets[0].lengths.values()) > blocking.crowded_bucket
    )
    needs_shuffle = needs_shuffle or not _fits_broadcast(
        key_sets[0], threshold, blocking
    )
    if needs_shuffle and _exceeds_shuffle_limit(key_sets, threshold, blocking):
        return materialize(
            tiled_matches(*key_sets, threshold, blocking, one_way), "matches"
        )
    tasks = _get_num_tasks(
        left, sum(sum(key_set.lengths.values()) for key_set in key_sets)
    )
    probe_keys, index_keys = (
        KeySet(key_set.rows.repartition(tasks, F.xxhash64("key")), key_set.lengths)
        for key_set in key_sets
    )
    buckets = first_buckets(index_keys, probe_keys, threshold, blocking, one_way)
    return _scored(buckets, probe_keys, threshold, blocking, tasks, is_skewed, one_way)


def _validate_threshold(threshold: int) -> None:
    if not 0 < threshold <= 100:
        raise ValueError(f"threshold must be 1 to 100, got {threshold}")


def _fits_broadcast(
    probe_keys: KeySet, threshold: int, blocking: BlockingConfig
) -> bool:
    return (
        estimate_max_probe_bytes(probe_keys.lengths, threshold)
        <= blocking.broadcast_bytes
    )


def _exceeds_shuffle_limit(
    key_sets: list[KeySet], threshold: int, blocking: BlockingConfig
) -> bool:
    return any(
        estimate_max_probe_bytes(key_set.lengths, threshold) > blocking.shuffle_bytes
        for key_set in key_sets
    )


def _get_num_tasks(df: DataFrame, keys: int) -> int:
    return task_count(
        df.sparkSession, keys, least_per_task=2_000, most_per_task=200_000
    )


def _scored(
    buckets: Buckets,
    probe_keys: KeySet,
    threshold: int,
    blocking: BlockingConfig,
    tasks: int,
    is_skewed: bool,
    one_way: bool,
) -> DataFrame:
    def join_and_verify(join_buckets: Buckets, strategy: str) -> DataFrame:
        return _verify_candidates(
            _candidates(join_buckets, one_way, strategy), threshold, tasks
        )

    # With few probe keys, the number of comparisons stays linear even in a skewed bucket.
    if is_skewed and sum(probe_keys.lengths.values()) > blocking.crowded_bucket:
        spark = probe_keys.rows.sparkSession
        return materialize_with_cleanup(
            spark,
            lambda: join_and_verify(
                split_skewed_buckets(buckets, blocking, tasks), "merge"
            ),
            "matches",
        )
    # Set the join strategy explicitly because Spark's size estimates ignore the fan-out into segments.
    return join_and_verify(
        buckets,
        "broadcast" if _fits_broadcast(probe_keys, threshold, blocking) else "merge",
    )


def _collect_length_counts(left: DataFrame, right: DataFrame) -> list[KeySet]:
    """Return each side's non-empty keys with their counts by length.

    The collected result is small: n distinct lengths require n * n / 2 characters of input.
    """
    key_sets = [
        KeySet(keys.toDF("key").filter("key <> ''"), {}) for keys in (left, right)
    ]
    lengths = key_sets[0].rows.selectExpr("0 AS side", "length(key) AS length")
    lengths = lengths.union(key_sets[1].rows.selectExpr("1", "length(key)"))
    for side, length, key_count in lengths.groupBy("side", "length").count().collect():
        key_sets[side].lengths[length] = key_count
    return key_sets


def _candidates(buckets: Buckets, one_way: bool, strategy: str) -> DataFrame:
    """Return the pairs that share a bucket and pass the bitmask and Levenshtein filters.

    The cheaper bitmask filter runs first. A key's ``spare`` column is the maximum number of its
    characters that may be missing from the other key.
    """
    probes = buckets.probes.selectExpr(
        "bucket",
        "key AS left_key",
        "mask AS left_mask",
        f"{PROBE_DELETIONS} AS left_spare",
        f"{INDEX_DELETIONS} AS right_spare",
    )
    index = buckets.index.selectExpr("bucket", "key AS right_key", "mask AS right_mask")
    one_way_filter = "left_spare < right_spare OR left_key < right_key"
    return (
        probes.hint(strategy)
        .join(index, "bucket")
        .filter(f"""bit_count(left_mask & ~right_mask) <= left_spare
            AND bit_count(right_mask & ~left_mask) <= right_spare
            AND ({one_way_filter if one_way else "left_key <> right_key"})
            AND levenshtein(left_key, right_key, left_spare + right_spare) >= 0""")
        .select(*_PAIR_COLUMNS)
    )


def _verify_candidates(candidates: DataFrame, threshold: int, tasks: int) -> DataFrame:
    score = pushdown_barrier(match_score(lcs_length(*_PAIR_COLUMNS), *_PAIR_COLUMNS))
    return (
        candidates.repartition(tasks, *_PAIR_COLUMNS)
        .distinct()
        .select(*_PAIR_COLUMNS, score.alias("score"))
        .filter(f"score >= {threshold}")
    )
