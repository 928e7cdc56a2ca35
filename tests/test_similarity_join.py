import re
from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import combinations
from random import Random
from string import ascii_lowercase, digits

import pytest

from leadmill.operators import similarity_join as joins
from leadmill.operators.blocking import (
    BlockingConfig,
    estimate_max_probe_bytes,
    sign_keys,
)
from leadmill.operators.similarity_join import (
    join_signed,
    similar_pairs,
    similarity_join,
)
from leadmill.scratch import materialize
from tests import brute_force
from tests.support import columns, get_physical_plan

ALWAYS_SEGMENT_BLOCKING = BlockingConfig(rare_length=0)
SHUFFLE_BLOCKING = replace(ALWAYS_SEGMENT_BLOCKING, broadcast_bytes=0)
SKEWED_BLOCKING = replace(SHUFFLE_BLOCKING, crowded_bucket=8, sample_step=1)


@pytest.fixture
def joined_buckets(monkeypatch):
    """Record the buckets used by each join during the test."""
    captured_buckets = []
    original_candidates = joins._candidates
    monkeypatch.setattr(
        joins,
        "_candidates",
        lambda *args: captured_buckets.append(args[0]) or original_candidates(*args),
    )
    return captured_buckets


@cache
def families():
    """Generate keys of various lengths and alphabets, each with variants at and near the similarity threshold."""
    rng = Random(7)
    keys = {""}
    for alphabet in ("ab", ascii_lowercase, "aé𠮷 z"):
        for length in (1, 4, 5, 9, 10, 11, 15, 19, 20, 21, 30, 45):
            text = "".join(rng.choices(alphabet, k=length))
            edit_counts = (rng.randint(0, length // 5 + 1) for _ in range(10))
            keys.update(
                brute_force.misspell(rng, text, count, alphabet)
                for count in edit_counts
            )
    return sorted(keys)


@cache
def agencies():
    """Generate skewed keys whose similar lengths and common suffix put them all in the same buckets."""
    rng = Random(3)
    stems = ["".join(rng.choices(ascii_lowercase, k=13)) for _ in range(100)]
    typos = [
        brute_force.misspell(rng, stem, rng.randint(1, 5), "xyz") for stem in stems
    ]
    return sorted({f"{stem} staffing" for stem in stems + typos})


def scores(pairs_df):
    rows = pairs_df.collect()
    scores_by_pair = {(a, b): score for a, b, score in rows}
    assert len(scores_by_pair) == len(rows)
    return scores_by_pair


@pytest.mark.parametrize(
    "threshold, blocking",
    [
        (90, BlockingConfig()),
        (90, SHUFFLE_BLOCKING),
        (85, ALWAYS_SEGMENT_BLOCKING),
        (70, ALWAYS_SEGMENT_BLOCKING),
        (100, ALWAYS_SEGMENT_BLOCKING),
    ],
)
def test_self_join_matches_brute_force(spark, threshold, blocking):
    result_df = similar_pairs(
        columns(spark, key=[*families(), None]), threshold, blocking
    )
    assert scores(result_df) == brute_force.find_matching_pairs(families(), threshold)


def test_two_sided_join_matches_brute_force(spark):
    left, right = families()[::2], families()[::3]
    result_df = similarity_join(
        columns(spark, key=left),
        columns(spark, key=right),
        blocking=ALWAYS_SEGMENT_BLOCKING,
    )
    expected_pairs = [
        (a, b) for a in left for b in right if a != b and brute_force.matches(a, b)
    ]
    assert scores(result_df) == {
        pair: brute_force.score(*pair) for pair in expected_pairs
    }


@pytest.mark.parametrize("recuts, share_of_comparisons", [(0, 1), (2, 1 / 4)])
def test_splits_skewed_buckets_without_losing_matches(
    spark, joined_buckets, recuts, share_of_comparisons
):
    keys_df = columns(spark, key=agencies())
    similar_pairs(keys_df, blocking=ALWAYS_SEGMENT_BLOCKING)
    result_df = similar_pairs(keys_df, blocking=replace(SKEWED_BLOCKING, recuts=recuts))
    assert scores(result_df) == brute_force.find_matching_pairs(agencies())

    unsplit_buckets = joined_buckets[0]
    split_buckets = joins.split_skewed_buckets(
        unsplit_buckets, replace(SKEWED_BLOCKING, recuts=recuts), tasks=2
    )
    comparisons_before, comparisons_after = (
        index.join(probes, "bucket").count()
        for index, probes in (unsplit_buckets, split_buckets)
    )
    assert comparisons_after <= comparisons_before * share_of_comparisons
    assert (
        split_buckets.index.groupBy("bucket").count().agg({"count": "max"}).first()[0]
        <= 24
    )


def numbered(count):
    return [f"customer {number:09}" for number in range(count)]


def test_join_on_numbered_keys_matches_brute_force(spark):
    keys = [
        *numbered(130),
        "customer 00000012",
        "customer 0000001",
        "customer 00000012345",
        "customers 000000012",
    ]
    result_df = similar_pairs(
        columns(spark, key=keys), blocking=replace(SKEWED_BLOCKING, crowded_bucket=40)
    )
    assert scores(result_df) == brute_force.find_matching_pairs(keys)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each bucket join during the test, including self-pairs."""
    candidate_counts = []
    original_candidates = joins._candidates

    def spy_candidates(buckets, *args):
        candidate_counts.append(buckets.index.join(buckets.probes, "bucket").count())
        return original_candidates(buckets, *args)

    monkeypatch.setattr(joins, "_candidates", spy_candidates)
    return candidate_counts


@pytest.mark.parametrize("count", [2000, 8000, 32_000])
def test_candidate_count_scales_with_matches_for_numbered_keys(spark, compared, count):
    match_count = similar_pairs(columns(spark, key=numbered(count))).count()
    assert compared[0] <= 12 * match_count < count * 1000


def generate_keys_from_template(template, count):
    """Generate distinct keys by replacing each # in the template with a random digit."""
    rng = Random(count)
    return sorted(
        {re.sub("#", lambda _: rng.choice(digits), template) for _ in range(count)}
    )


@pytest.mark.parametrize(
    "template, count",
    [
        ("customer no ######", 8000),
        ("customer account ########", 2000),
        ("customer account ########", 8000),
        ("regional customer accounts no ##########", 2000),
    ],
)
def test_candidate_count_scales_with_matches_for_templated_keys(
    spark, compared, template, count
):
    keys, num_digits = generate_keys_from_template(template, count), template.count("#")
    keys_by_subsequence = {}
    for key in keys:
        for subsequence in combinations(
            key[-num_digits:], num_digits - len(template) // 10
        ):
            keys_by_subsequence.setdefault(subsequence, set()).add(key)
    expected_pairs = {
        pair
        for group in keys_by_subsequence.values()
        for pair in combinations(sorted(group), 2)
    }
    assert scores(similar_pairs(columns(spark, key=keys))).keys() == expected_pairs
    assert compared[0] <= 60 * len(expected_pairs)


def test_join_on_mixed_and_misspelled_templates_matches_brute_force(spark):
    templates = [
        "customer account ###0####",
        "supplier account ###0####",
        "store #### of the west zone ####",
    ]
    keys, rng = [
        key
        for template in templates
        for key in generate_keys_from_template(template, 90)
    ], Random(5)
    keys += [
        brute_force.misspell(rng, key, rng.randint(1, 5), "ac 01") for key in keys[::5]
    ]
    result_df = similar_pairs(
        columns(spark, key=sorted(set(keys))),
        blocking=replace(SKEWED_BLOCKING, crowded_bucket=40),
    )
    assert scores(result_df) == brute_force.find_matching_pairs(keys)


def test_broadcast_size_estimate_is_upper_bound(spark, joined_buckets):
    keys_df = columns(spark, key=["𠮷" * length for length in range(1, 60)])
    similarity_join(keys_df, keys_df, 85, ALWAYS_SEGMENT_BLOCKING)
    for key, probe_count in Counter(
        row.key for row in joined_buckets[0].probes.collect()
    ).items():
        assert probe_count * (64 + len(key.encode())) <= estimate_max_probe_bytes(
            {len(key): 1}, 85
        )


def test_oversized_keys_are_compared_in_full(spark):
    text = "".join(Random(1).choices(ascii_lowercase, k=3000))
    variant = f"0{text[1:1500]}1{text[1501:-1]}2"
    keys_df = columns(
        spark, key=[text, variant, text[:1500] + text[:1500][::-1], text * 10, "acme"]
    )
    assert scores(similar_pairs(keys_df)) == {(variant, text): 200 * 2997 / 6000}


def test_plan_has_only_equi_joins_and_no_python_udfs(spark):
    plan = get_physical_plan(
        similar_pairs(spark.range(10_000).selectExpr("md5(string(id))"))
    )
    assert "SortMergeJoin" in plan
    assert not any(
        keyword in plan
        for keyword in ("Cartesian", "Broadcast", "Python", "SinglePartition")
    )


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        similar_pairs(columns(spark, key=["acme"]), threshold=0)


def test_finds_all_variants_at_max_edit_distance(spark):
    rng = Random(4)
    names = ["".join(rng.choices(ascii_lowercase, k=22)) for _ in range(8000)]
    variant_pairs = [
        (name, brute_force.misspell(rng, name, 4, ascii_lowercase)) for name in names
    ]
    expected = {
        pair: score
        for variant_pair in variant_pairs
        for pair, score in brute_force.find_matching_pairs(variant_pair).items()
    }
    keys_df = columns(
        spark,
        key=sorted({key for variant_pair in variant_pairs for key in variant_pair}),
    )
    assert scores(similar_pairs(keys_df)) == expected


@pytest.mark.parametrize(
    "signed_at, threshold, blocking",
    [(90, 90, BlockingConfig()), (70, 85, SHUFFLE_BLOCKING), (90, 90, SKEWED_BLOCKING)],
)
def test_join_with_precomputed_signatures_matches_brute_force(
    spark, signed_at, threshold, blocking
):
    keys = agencies() if blocking is SKEWED_BLOCKING else families()
    left, right = keys[::2], keys[::3] + keys[1::3]
    signatures_df = materialize(
        sign_keys(columns(spark, key=[*right, None]), signed_at), "signed"
    )
    assert signatures_df.filter("signatures IS NULL").isEmpty() == (signed_at == 90)
    result_df = join_signed(
        columns(spark, key=left), signatures_df, threshold, blocking
    )
    expected_pairs = [
        (a, b)
        for a in left
        for b in right
        if a != b and brute_force.matches(a, b, threshold)
    ]
    assert scores(result_df) == {
        pair: brute_force.score(*pair) for pair in expected_pairs
    }
