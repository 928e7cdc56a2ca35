"""Tests for dense match clusters, using hundreds of mostly matching variants of one synthetic agency name."""

from functools import cache
from itertools import combinations
from random import Random
from string import ascii_lowercase

from leadmill.learning.name_matcher import predict_name_matches
from leadmill.operators import dedupe, matching
from leadmill.operators.floods import connecting_pairs
from leadmill.reports.tuning import match_threshold_sweep
from leadmill.schemas import COMPANIES, NAME_REVIEWS, POSTINGS
from tests import brute_force
from tests.scenario import company
from tests.support import RUN_TIME, columns, create_df, collect_tuples


@cache
def flooded_keys():
    rng = Random(11)
    variants = {
        brute_force.misspell(rng, "umbrella staffing us", num_edits, ascii_lowercase)
        for num_edits in [1, 2, 2, 2, 2, 2, 3, 5] * 45
    }
    unrelated_keys = {"".join(rng.choices(ascii_lowercase, k=10)) for _ in range(20)}
    keys = sorted(variants | unrelated_keys | {f"{key}s" for key in unrelated_keys})
    rng.shuffle(keys)
    return keys


@cache
def all_pairs():
    return brute_force.find_matching_pairs(flooded_keys())


def score_of(a, b):
    return 100 if a == b else all_pairs().get((min(a, b), max(a, b)), 0)


def test_pruning_dense_matches_preserves_survivors_per_day(spark):
    daily_keys = [flooded_keys(), flooded_keys()[::-1]]
    rows = [(day, key) for day, keys in enumerate(daily_keys) for key in keys]
    day, key = map(list, zip(*rows))
    names_df = columns(spark, seq=range(len(rows)), day=day, name_key=key)

    pruned_df = dedupe.prune_dense_matches(names_df, 90, within=["day"])
    assert pruned_df.count() < len(rows) / 2
    deduped_df = dedupe.fuzzy_dedupe(pruned_df, within=["day"])
    assert [
        row[1:] for row in collect_tuples(deduped_df, "seq", "day", "name_key")
    ] == [
        (day, key)
        for day, keys in enumerate(daily_keys)
        for key in brute_force.greedy_independent_set(keys, score_of)
    ]


def test_pruned_variants_are_assigned_to_best_matching_survivor(spark):
    keys = flooded_keys()
    survivor_seqs = [
        keys.index(key) for key in brute_force.greedy_independent_set(keys, score_of)
    ]
    expected = [
        (
            seq,
            max(
                (i for i in survivor_seqs if i <= seq),
                key=lambda i: score_of(keys[i], key),
            ),
        )
        for seq, key in enumerate(keys)
    ]
    assigned_df = dedupe.assign_to_survivors(
        columns(spark, seq=range(len(keys)), name_key=keys)
    )
    assert collect_tuples(assigned_df, "seq", "survivor") == expected


def test_connecting_pairs_preserves_components_with_fewer_edges(spark):
    edges = connecting_pairs(columns(spark, key=flooded_keys())).collect()
    assert brute_force.groups(edges) == brute_force.groups(all_pairs())
    assert len(edges) < len(all_pairs()) / 3


def test_best_matches_avoids_enumerating_all_pairs_when_both_sides_are_dense(
    spark, monkeypatch
):
    posting_keys = flooded_keys()[:250]
    company_keys = flooded_keys()[200:] + ["umbrella staffing us"]
    pair_dfs = []
    original_join = matching.similarity_join
    monkeypatch.setattr(
        matching,
        "similarity_join",
        lambda *args: pair_dfs.append(original_join(*args)) or pair_dfs[-1],
    )
    companies_df = columns(
        spark, id=range(len(company_keys)), normalized_key=company_keys
    )
    actual = collect_tuples(
        matching.best_matches(columns(spark, name_key=posting_keys), companies_df),
        "name_key",
        "company_id",
    )
    scores_by_key = {
        key: [brute_force.score(key, candidate) for candidate in company_keys]
        for key in posting_keys
    }
    assert actual == sorted(
        (key, row.index(max(row)))
        for key, row in scores_by_key.items()
        if max(row) >= 90
    )
    fuzzy_match_count = sum(
        90 <= score < 100 for row in scores_by_key.values() for score in row
    )
    assert sum(pairs_df.count() for pairs_df in pair_dfs) < fuzzy_match_count / 4


def test_threshold_sweep_counts_are_exact_for_dense_cluster(spark):
    keys = [key for key in flooded_keys() if key == " ".join(key.split())]
    postings_df = columns(spark, seq=range(len(keys)), company=keys)
    companies_df = columns(spark, id=[1], normalized_key=["nobody"])
    actual = collect_tuples(
        match_threshold_sweep(postings_df, companies_df, (90, 95)),
        "threshold",
        "pairs",
        "survivors",
    )
    assert actual == [
        (
            threshold,
            sum(score_of(*pair) >= threshold for pair in combinations(keys, 2)),
            len(
                brute_force.greedy_independent_set(
                    keys, lambda a, b: score_of(a, b) >= threshold
                )
            ),
        )
        for threshold in (90, 95)
    ]


def test_learned_matcher_returns_each_dense_cluster_pair_once_in_key_order(spark):
    companies_df = create_df(
        spark, COMPANIES, [company(i, key) for i, key in enumerate(flooded_keys())]
    )
    pairs_df = predict_name_matches(
        POSTINGS.empty(spark), companies_df, NAME_REVIEWS.empty(spark), RUN_TIME
    )
    actual = [
        (row.key_a, row.key_b) for row in pairs_df.filter("NOT is_match").collect()
    ]
    assert sorted(pair for pair in actual if brute_force.matches(*pair)) == sorted(
        all_pairs()
    )
