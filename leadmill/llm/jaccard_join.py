"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs (links) are found by the metric-space join in ``voronoi``, after two lossless steps:

1. Documents with identical shingle sets are deduplicated into one representative member.
2. The corpus is partitioned into initial regions that no link can cross. Pivots alone cannot do this:
   unrelated texts are all at distance 1, so every text would fall in every window.

Step 2 uses prefix filtering. Each set is hashed into buckets. Two similar sets differ in few buckets,
so under any fixed ordering their prefixes must share a bucket (Arasu, Ganti and Kaushik, VLDB 2006).
Buckets with the most rare shingles sort first, which prevents boilerplate from merging regions. Sets
that share a prefix bucket are assigned to the same region, without generating candidate pairs.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.arrays import RaggedArray, run_start_mask, tally
from leadmill.llm.counting import (
    Bitmap,
    rebatch_arrays,
    find_duplicates_with_min_holder,
)
from leadmill.llm.hashing import mix64, shingles, hash_words
from leadmill.llm.tasks import Batches, map_texts, materialize_result
from leadmill.llm.voronoi import MEMBERS_PER_TASK, metric_join
from leadmill.operators.graphs import connected_components
from leadmill.operators.relational import skew_join
from leadmill.scratch import materialize

_SET_KEYS = ["set_key", "set_check"]
_NUM_BUCKETS = 2**26
_MAX_COMMON_SHINGLES = 2**18
_BUFFERED_SHINGLES = 2**22


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    members_per_task: int = MEMBERS_PER_TASK,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``text_hash`` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text is represented by its set of
    distinct shingles; a text shorter than a shingle counts as a single one. Two rows are linked if
    their Jaccard similarity is at least ``min_similarity``, evaluated in integer arithmetic.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of
    directly linked rows. If ``count_links`` is false, ``n_links`` is capped at 1. This gives the same
    groups but avoids comparing the many near-duplicates of one original with each other.

    A null text or one with no words has an empty set and no links. Every input row produces an output
    row, and duplicate rows link to each other. Null ids are ignored when choosing the smallest id.
    ``text_hash`` distinguishes rows that share an id. Other columns are ignored. An empty input gives
    an empty result.
    """
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_similarity above 0 and at most 1."
        )
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )

    def build() -> DataFrame:
        signatures = _compute_set_signatures(texts, shingle_words, threshold)
        signatures = materialize(
            signatures.withColumn("row", F.monotonically_increasing_id()), "described"
        )
        sets = (
            signatures.filter("n_shingles > 0")
            .groupBy(*_SET_KEYS)
            .agg(
                F.min("row").alias("node"),
                F.min("doc_id").alias("first_id"),
                F.count("*").alias("copies"),
            )
        )
        sets = materialize(sets, "sets")
        members = materialize(
            sets.join(_assign_initial_regions(signatures), "set_key"), "members"
        )
        members = members.join(
            _load_member_shingles(members, texts, shingle_words), _SET_KEYS
        ).drop("first_id", *_SET_KEYS)
        links = materialize(
            metric_join(members, threshold, members_per_task, count_links), "links"
        )
        components = _connected_components(links, sets)
        n_links_expr = "coalesce(links, 0) + coalesce(copies - 1, 0)"
        return skew_join(
            signatures, sets.join(components, "node", "left"), _SET_KEYS
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, first_id, doc_id) AS component_id",
            (
                f"{n_links_expr} AS n_links"
                if count_links
                else f"least({n_links_expr}, 1) AS n_links"
            ),
            "text_hash",
        )

    return materialize_result(docs.sparkSession, build, "groups")


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the row of ``docs`` with the smallest id in each group from ``find_near_duplicate_groups``.

    Rows are returned unchanged. Duplicate rows are reduced to one, unless their text has no words.
    A row with a null id is dropped if its group has a non-null id.
    """
    groups = find_near_duplicate_groups(docs, count_links=False, **options).filter(
        "n_links > 0"
    )
    row_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text_hash"
    ).alias("identity")
    duplicate_keys = groups.groupBy(row_key).agg(
        F.expr("bool_and(doc_id <=> component_id) AS stays"), F.count("*").alias("rows")
    )
    duplicate_keys = materialize(
        duplicate_keys.filter("NOT stays OR rows > 1"), "fates"
    )
    hashed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    keyed_docs = hashed_docs.select("row", row_key)
    deduplicated = keyed_docs.join(duplicate_keys, "identity", "left_anti")
    retained_keys = duplicate_keys.filter("stays")
    if not retained_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(retained_keys, "identity", "left_semi").dropDuplicates(
                ["identity"]
            )
        )
    return deduplicated.select("row.*")


def _build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingles in ascending order."""
    sets = shingles(hash_words(RaggedArray.from_binary(texts)), width)
    for start, end in pairwise(sets.offsets.tolist()):
        sets.values[start:end].sort()
    distinct_mask = run_start_mask(sets.values)
    distinct_mask[sets.starts[sets.lengths > 0]] = True
    return sets.only(np.flatnonzero(distinct_mask))


def _fingerprint_sets(sets: RaggedArray) -> dict[str, np.ndarray]:
    """Return a 128-bit fingerprint of each set, as two 64-bit key columns."""
    halves = (sets.sums(), sets.holding(mix64(sets.values)).sums())
    return {name: half.view(np.int64) for name, half in zip(_SET_KEYS, halves)}


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & _NUM_BUCKETS - 1


def _find_common_shingles(texts: DataFrame, width: int) -> Bitmap:
    """Return a bitmap of the most frequent shingles, estimated from per-task counts.

    The bitmap only affects bucket ordering, not the join result.
    """

    def count_shingles(batches: Batches) -> Batches:
        sets = (_build_shingle_sets(batch["text"], width).values for batch in batches)
        for hashes in rebatch_arrays(sets, _BUFFERED_SHINGLES):
            hashes.sort()
            frequent, counts = tally(hashes[2:][hashes[2:] == hashes[:-2]])
            yield pa.record_batch({"cell": _hash_buckets(frequent), "count": counts})

    counts = (
        map_texts(texts.select("text"), count_shingles, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    top_cells = (
        counts.orderBy(F.desc("sum(count)"), "cell")
        .limit(_MAX_COMMON_SHINGLES)
        .select("cell")
    )
    return Bitmap.of(top_cells.toArrow()["cell"].to_numpy(), _NUM_BUCKETS)


def _compute_set_signatures(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    common_shingles = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(texts, width)
    )

    def compute_signatures(batches: Batches) -> Batches:
        for batch in batches:
            sets = _build_shingle_sets(batch["text"], width)
            buckets = _prefix_filter_buckets(
                sets,
                ~common_shingles.value.holds(_hash_buckets(sets.values)),
                threshold,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    **_fingerprint_sets(sets),
                    "n_shingles": sets.lengths,
                    "buckets": buckets.holding(
                        buckets.values.view(np.int64)
                    ).to_lists(),
                }
            )

    key_fields = "doc_id bigint, text_hash bigint, set_key bigint, set_check bigint"
    return map_texts(
        texts,
        compute_signatures,
        f"{key_fields}, n_shingles bigint, buckets array<bigint>",
    )


def _prefix_filter_buckets(
    sets: RaggedArray, is_rare: np.ndarray, threshold: Fraction
) -> RaggedArray:
    """Return prefix fingerprints per set, such that any two sets that meet ``threshold`` share at least one.

    The bucket count is a power of two determined by the smaller set of a pair, so each set is hashed
    once for every count that it or a smaller matching set could use. If a matching set could differ in
    all non-empty buckets, the individual shingles are emitted as a fallback.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    sizes, set_ids = sets.lengths, sets.owners()
    max_diffs = sizes * (denominator - numerator) // numerator
    min_diffs = (
        -(-sizes * numerator // denominator) * (denominator - numerator) // numerator
    )
    parts = [(set_ids[:0], sets.values[:0])]
    prev_limit = -1
    for bits in range(1, 64):
        diff_limit = 2**bits * 4 // 5 - 1
        in_class = (max_diffs > prev_limit) & (min_diffs <= diff_limit) & (sizes > 0)
        prev_limit = diff_limit
        if not in_class.any():
            continue
        indices = np.flatnonzero(in_class[set_ids])
        bucket_starts = np.flatnonzero(
            run_start_mask(set_ids[indices], sets.values[indices] >> (64 - bits))
        )
        rows = set_ids[indices[bucket_starts]]
        hashes = mix64(np.add.reduceat(sets.values[indices], bucket_starts) + bits)
        rarity_rank = 63 - np.minimum(
            np.add.reduceat(is_rare[indices], bucket_starts), 63
        )
        order = np.argsort(
            rows << 46 | rarity_rank << 40 | (hashes >> 24).view(np.int64),
            kind="stable",
        )
        bucket_counts = np.bincount(rows, minlength=len(sets))
        allowed_diffs = np.minimum(max_diffs, diff_limit)
        prefix = order[
            RaggedArray.ranges(0, bucket_counts).values <= allowed_diffs[rows]
        ]
        fallback = indices[(bucket_counts <= allowed_diffs)[set_ids[indices]]]
        parts += [
            (rows[prefix], hashes[prefix]),
            (set_ids[fallback], sets.values[fallback]),
        ]
    rows, hashes = map(np.concatenate, zip(*parts))
    return RaggedArray.of(
        hashes[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(sets))
    )


def _assign_initial_regions(signatures: DataFrame) -> DataFrame:
    """Assign a ``region`` to each ``set_key`` that shares a prefix bucket with another set."""
    set_buckets = signatures.select(
        F.col("set_key").alias("holder"), F.explode("buckets").alias("fingerprint")
    )
    edges = (
        find_duplicates_with_min_holder(set_buckets)
        .select("holder", "least")
        .distinct()
    )
    return connected_components(edges).toDF("set_key", "region")


def _load_member_shingles(
    members: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Recompute the members' shingle sets, filtering by a broadcast id bitmap to avoid shuffling texts."""
    cell_template = f"xxhash64({{}}) & {_NUM_BUCKETS - 1} AS cell"
    id_bitmap = Bitmap.gather(
        members.selectExpr(cell_template.format("first_id")), _NUM_BUCKETS
    )
    bitmap_broadcast = texts.sparkSession.sparkContext.broadcast(id_bitmap)

    def rebuild_sets(batches: Batches) -> Batches:
        for batch in batches:
            sets = _build_shingle_sets(
                batch["text"].filter(
                    bitmap_broadcast.value.holds(batch["cell"].to_numpy())
                ),
                width,
            )
            yield pa.record_batch(
                {
                    **_fingerprint_sets(sets),
                    "size": sets.lengths,
                    "elements": sets.to_binary(),
                }
            )

    schema = "set_key bigint, set_check bigint, size bigint, elements binary"
    return map_texts(
        texts.selectExpr(cell_template.format("doc_id"), "text"), rebuild_sets, schema
    ).dropDuplicates(_SET_KEYS)


def _connected_components(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its total ``links`` and the smallest id in its component."""
    nodes = connected_components(links.select("node", "root").distinct()).join(
        sets, "node"
    )
    component_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        skew_join(nodes, component_ids, ["component"], "inner")
        .select("node", "component_id")
        .join(link_counts, "node")
    )
