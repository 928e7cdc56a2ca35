"""Fuzzy deduplication to one row per employer, treating near-identical names as duplicates.

Rows are processed in order, and a row is kept unless its ``name_key`` matches an earlier
*survivor* (a row that was kept). Matching is not transitive: if A matches B and B matches C,
but A does not match C, both A and C are kept.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.config import MATCH_THRESHOLD
from leadmill.operators.floods import DENSE_MATCHES_PER_KEY, sample_dense_matches
from leadmill.operators.graphs import find_dominated_nodes
from leadmill.operators.relational import skew_join, first_per_group, union_all
from leadmill.operators.similarity_join import similar_pairs, similarity_join
from leadmill.scratch import materialize


def fuzzy_dedupe(
    df: DataFrame,
    threshold: int = MATCH_THRESHOLD,
    order: str = "seq",
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate ``df`` by fuzzy matching on ``name_key``, which must not be empty.

    ``order`` is a bigint column that is unique across the table. The ``within`` columns, which
    must not be null, define groups that are deduplicated independently but in the same joins.
    """
    first_rows = prune_dense_matches(
        first_sightings(df, order, within), threshold, order, within
    )
    pairs = similar_pairs(distinct_keys(first_rows, within), threshold)
    return select_survivors(first_rows, pairs, order, within)


def first_sightings(
    df: DataFrame, order: str = "seq", within: Sequence[str] = ()
) -> DataFrame:
    """Materialize the first row for each exact key. Later rows are always duplicates."""
    return materialize(
        first_per_group(df, [*within, "name_key"], [order]), "first-sightings"
    )


def distinct_keys(first_rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the distinct keys of ``first_sightings``, where keys can only repeat across groups."""
    keys = first_rows.select("name_key")
    return materialize(keys.distinct(), "keys") if within else keys


def select_survivors(
    first_rows: DataFrame,
    pairs: DataFrame,
    order: str = "seq",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the ``first_sightings`` rows to keep, given the ``similar_pairs`` of their keys."""
    positions = first_rows.select(*within, "name_key", order)
    edges = (
        pairs.join(positions.toDF(*within, "key_a", "place_a"), "key_a")
        .join(positions.toDF(*within, "key_b", "place_b"), [*within, "key_b"])
        .selectExpr(
            "least(place_a, place_b) AS earlier", "greatest(place_a, place_b) AS later"
        )
    )
    return first_rows.join(find_dominated_nodes(edges).toDF(order), order, "left_anti")


def prune_dense_matches(
    first_rows: DataFrame,
    threshold: int,
    order: str = "seq",
    within: Sequence[str] = (),
) -> DataFrame:
    """Drop duplicates from ``first_sightings`` until the number of matching pairs is linear.

    Only the earliest rows of a dense cluster are deduplicated pairwise. Their few survivors then
    eliminate the rest of the cluster in one join. If there is no dense cluster, this returns the
    ``first_rows`` object itself.
    """
    survivor_dfs = []
    for head_samples in count(2, 2):
        positioned = _add_group_position(first_rows, order, within)
        earliest = (
            positioned.groupBy("name_key").agg(F.min("place").alias("place"))
            if within
            else positioned
        )
        samples = sample_dense_matches(
            earliest, threshold, max(head_samples, DENSE_MATCHES_PER_KEY)
        )
        if not samples:
            break
        in_head = F.col("place") <= samples[head_samples - 1].place
        head = positioned.filter(in_head).drop("place")
        tail = positioned.filter(~in_head).drop("place")
        pairs = similar_pairs(distinct_keys(head, within), threshold)
        survivors = materialize(
            select_survivors(head, pairs, order, within), "survivors"
        )
        duplicates = (
            _build_survivor_matches(
                distinct_keys(survivors, within), distinct_keys(tail, within), threshold
            )
            .join(
                survivors.selectExpr(*within, "name_key AS survivor_key"),
                "survivor_key",
            )
            .select(*within, "name_key")
        )
        first_rows = materialize(
            tail.join(duplicates, [*within, "name_key"], "left_anti"), "undecided"
        )
        survivor_dfs.append(survivors)
    return union_all([*survivor_dfs, first_rows])


def _add_group_position(
    first_rows: DataFrame, order: str, within: Sequence[str]
) -> DataFrame:
    """Add ``place``, the offset from the start of the group, so one cutoff applies to all groups."""
    if not within:
        return first_rows.selectExpr("*", f"`{order}` AS place")
    starts = first_rows.groupBy(*within).agg(F.min(order).alias("start"))
    return skew_join(first_rows, starts, within).selectExpr(
        "* EXCEPT (start)", f"`{order}` - start AS place"
    )


def _build_survivor_matches(
    survivor_keys: DataFrame, keys: DataFrame, threshold: int
) -> DataFrame:
    """Return scored pairs of each ``survivor_key`` with itself and every matching ``name_key``."""
    return _build_self_pairs(survivor_keys).union(
        similarity_join(survivor_keys, keys, threshold)
    )


def _build_self_pairs(keys: DataFrame) -> DataFrame:
    return keys.selectExpr("name_key AS survivor_key", "name_key", "100D AS score")


def assign_to_survivors(
    df: DataFrame, threshold: int = MATCH_THRESHOLD, order: str = "seq"
) -> DataFrame:
    """Assign each row to the best-scoring survivor at or before it, preferring the earliest on ties.

    Adds ``survivor`` (its ``order`` value), ``survivor_key`` and ``score``. The best match is
    computed per key as validity intervals, so the input rows only need a join and are never ranked.
    """
    first_rows = first_sightings(df.select("name_key", order), order)
    keys = first_rows.select("name_key")
    candidates = prune_dense_matches(first_rows, threshold, order)
    pairs = materialize(
        similar_pairs(candidates.select("name_key"), threshold), "pairs"
    )
    survivors = select_survivors(candidates, pairs, order)
    if candidates is first_rows:
        matches = (
            _build_self_pairs(keys)
            .union(pairs)
            .union(pairs.select("key_b", "key_a", "score"))
        )
    else:
        matches = _build_survivor_matches(survivors.select("name_key"), keys, threshold)
    survivor_matches = matches.join(
        survivors.selectExpr("name_key AS survivor_key", f"`{order}` AS survivor"),
        "survivor_key",
    )
    key_window = Window.partitionBy("name_key").orderBy("survivor")
    running_best = F.expr(
        "max_by(struct(survivor, survivor_key, score), struct(score, -survivor))"
    )
    intervals = survivor_matches.select(
        "name_key",
        running_best.over(key_window).alias("best"),
        F.col("survivor").alias("valid_from"),
        F.lead("survivor").over(key_window).alias("valid_until"),
    )
    return (
        df.join(materialize(intervals, "timeline"), "name_key")
        .filter(
            f"`{order}` >= valid_from AND (valid_until IS NULL OR `{order}` < valid_until)"
        )
        .select(*df.columns, "best.*")
    )
