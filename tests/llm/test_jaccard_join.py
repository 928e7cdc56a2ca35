from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm import jaccard_join, voronoi
from leadmill.llm.arrays import RaggedArray
from leadmill.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    table,
    collect_sorted_tuples,
    add_conflicting_columns,
    words_of,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(texts, width, percent):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    components, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((components[a], components[b]))
            if low != high:
                components = [
                    low if component == high else component for component in components
                ]
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in range(len(shingle_sets))
    ]


def build_mixed_corpus():
    generator = TextGenerator(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    footer = generator.text(40)
    for num_words in [3, 5, 8, 12, 20, 40, 90, 200, 20_000]:
        original = generator.text(num_words)
        texts += [
            original,
            original.upper(),
            *(generator.edited(original, num_edits) for num_edits in (1, 1, 2, 3, 6)),
        ]
    edit_chain = [generator.text(120)]
    for _ in range(70):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts += edit_chain + [
        f"{generator.text(generator.random.randint(1, 30))} {footer}" for _ in range(60)
    ]
    generator.random.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "members_per_task"),
    [(4, 85, 1024), (5, 80, 30), (1, 50, 1024), (2, 100, 1024)],
)
def test_groups_and_link_counts_match_brute_force(
    spark, width, percent, members_per_task
):
    texts = build_mixed_corpus()
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), width, percent / 100, members_per_task
    )
    assert collect_sorted_tuples(groups_df, *COLUMNS) == brute_force_jaccard_join(
        texts, width, percent
    )


def test_large_near_duplicate_cluster_is_split_into_bounded_regions(spark, monkeypatch):
    generator = TextGenerator(2)
    region_sizes = []
    original_join = voronoi._join_in_tasks
    original = generator.text(150)
    texts = [generator.edited(original, i % 5) for i in range(400)]

    def join_spy(members_df, *args):
        region_sizes.extend(
            row["count"] for row in members_df.groupBy("region").count().collect()
        )
        return original_join(members_df, *args)

    monkeypatch.setattr(voronoi, "_join_in_tasks", join_spy)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), 4, 0.85, members_per_task=64
    )
    assert collect_sorted_tuples(groups_df, *COLUMNS) == brute_force_jaccard_join(
        texts, 4, 85
    )
    assert len(region_sizes) > 10 and max(region_sizes) <= 64


@pytest.fixture
def routed_rows(monkeypatch):
    """Record the number of rows materialized at each level of the join."""
    row_counts = []
    original_materialize = voronoi.materialize

    def materialize_spy(df, label):
        materialized_df = original_materialize(df, label)
        if label == "regions":
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(voronoi, "materialize", materialize_spy)
    return row_counts


def test_dense_cluster_is_not_replicated_per_pivot(spark, routed_rows):
    generator = TextGenerator(4)
    original = generator.text(150)
    texts = [
        generator.edited(original, num_edits)
        for num_edits in [1] * 600 + [2, 2, 3, 3, 4]
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), 4, 0.85, members_per_task=64
    )
    assert collect_sorted_tuples(groups_df, *COLUMNS) == brute_force_jaccard_join(
        texts, 4, 85
    )
    assert len(routed_rows) > 1 and max(routed_rows) < 3 * len(texts)


def test_variants_of_one_document_are_grouped_without_pairwise_comparison(
    spark, routed_rows
):
    generator = TextGenerator(5)
    original = generator.text(150)
    texts = [generator.edited(original, 3) for _ in range(600)] + [original]
    texts += [
        generator.edited(texts[0], 2),
        generator.edited(texts[1], 2),
        generator.edited(original, 6),
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), members_per_task=64, count_links=False
    )
    assert collect_sorted_tuples(groups_df, *COLUMNS) == [
        (*row, min(n_links, 1))
        for *row, n_links in brute_force_jaccard_join(texts, 5, 80)
    ]
    assert len(routed_rows) > 1 and max(routed_rows) < 3 * len(texts)


@given(
    st.integers(50, 100),
    st.floats(0, 1),
    st.floats(0, 0.5),
    st.booleans(),
    st.integers(0, 2**32),
)
@settings(deadline=None, max_examples=150)
def test_region_split_covers_each_similar_pair_exactly_once(
    percent, left_share, slack, count_links, seed
):
    rng, num_sets = np.random.default_rng(seed), 40
    flip_mask = rng.random((num_sets, 120)) < rng.random((num_sets, 1)) / 5
    membership = (
        flip_mask ^ (rng.random((2, 120)) < 0.6)[rng.integers(2, size=num_sets)]
    )
    sets = RaggedArray.of(
        np.nonzero(membership)[1].astype(np.uint64), membership.sum(axis=1)
    )
    sides = np.where(
        np.arange(num_sets) < left_share * num_sets, voronoi._LEFT, voronoi._RIGHT
    )
    if seed % 2 or len(set(sides)) == 1:
        sides = np.full(num_sets, voronoi._CELL)
        left_share = 0.5
    members = pa.record_batch(
        {
            "node": np.arange(num_sets),
            "side": sides,
            "size": sets.lengths,
            "elements": sets.to_binary(),
        }
        | {
            "region": [1] * num_sets,
            "copies": [1] * num_sets,
            "left_share": [left_share] * num_sets,
        }
    )
    sets_with_pivots = sets.take(
        np.append(np.arange(num_sets), rng.choice(num_sets, 7))
    )
    pair_counts = Counter()
    for child in voronoi._route_to_child_regions(
        members, sets_with_pivots, Fraction(percent, 100), slack, count_links
    ):
        assignments = zip(child["node"].to_pylist(), child["side"].to_pylist())
        for (a, side_a), (b, side_b) in combinations(sorted(assignments), 2):
            pair_counts[a, b] += side_a != side_b or side_a in (
                voronoi._CELL,
                voronoi._CORE,
            )
    for a, b in combinations(range(num_sets), 2):
        if (
            100 * (membership[a] & membership[b]).sum()
            >= percent * (membership[a] | membership[b]).sum()
        ):
            assert pair_counts[a, b] == (
                sides[a] != sides[b] or sides[a] == voronoi._CELL
            )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    groups_df = find_near_duplicate_groups(documents(spark, texts), 1, 0.85)
    assert collect_sorted_tuples(groups_df, "component_id") == [(0,), (0,), (2,)]


@given(
    st.integers(1, 300), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
@settings(deadline=None, max_examples=500)
def test_sets_at_threshold_share_a_prefix_bucket(overlap, percent, left_fraction, seed):
    num_differences = overlap * (100 - percent) // percent
    elements = np.random.default_rng(seed).integers(
        2**64, size=overlap + num_differences, dtype=np.uint64
    )
    num_left_only = int(num_differences * left_fraction)
    pair = [
        np.sort(elements[: num_left_only + overlap]),
        np.sort(elements[num_left_only:]),
    ]
    sets = RaggedArray.of(np.concatenate(pair), np.array([*map(len, pair)]))
    is_rare = ~np.isin(sets.values, elements[num_left_only : num_left_only + overlap])
    left_buckets, right_buckets = (
        jaccard_join._prefix_filter_buckets(sets, is_rare, Fraction(percent, 100))
        .to_lists()
        .to_pylist()
    )
    assert set(left_buckets) & set(right_buckets)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    generator = TextGenerator(3)
    first, second, third = (generator.text(200) for _ in range(3))
    retained_rows = [
        (1, first),
        (2, second),
        (3, None),
        (4, ""),
        (4, ""),
        (None, third),
    ]
    duplicate_rows = [
        (1, first),
        (2, generator.edited(first, 1)),
        (9, second),
        (None, second),
    ]
    docs_df, expected_df = (
        add_conflicting_columns(table(spark, rows), "text_hash", "identity")
        for rows in (duplicate_rows + retained_rows, retained_rows)
    )
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
