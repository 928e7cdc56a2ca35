"""Test that Bloom filter prefiltering keeps rows out of a shuffle without changing results."""

import pytest

from leadmill.operators import sieve
from leadmill.plans.backfill import backfill
from leadmill.queries.trial import trial
from leadmill.schemas import POSTINGS
from tests.expected import SqlOracle
from tests.support import NO_BROADCAST_CONFIG, assert_same_rows, columns, configured
from tests.test_whole_runs import assert_same_state


@pytest.fixture(autouse=True)
def large_tables(spark):
    with configured(spark, NO_BROADCAST_CONFIG):
        yield


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 128)
    df = spark.range(-5000, 5000)
    keys = range(-5000, 5000, 10)
    bloom_filter = sieve.BloomFilter(columns(spark, id=keys))
    candidate_ids, rejected_ids = (
        {*filter_fn(df, "id").toPandas()["id"]}
        for filter_fn in (bloom_filter.passing, bloom_filter.others)
    )
    assert candidate_ids >= {*keys} and len(candidate_ids) < 1500
    assert rejected_ids == {*range(-5000, 5000)} - candidate_ids


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_deduplication_with_nulls_matches_distinct_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = columns(spark, seq=[*range(200), *range(0, 200, 7), None, None])
    assert_same_rows(sieve.deduplicate_by_key(df, "seq"), df.distinct())


def test_matches_join_keys_of_different_types(spark):
    keys_df = spark.range(90).selectExpr("int(id) AS id")
    unmatched_df = sieve.apply_to_candidates(
        spark.range(100), keys_df, "id", lambda df: df.join(keys_df, "id", "left_anti")
    )
    assert_same_rows(unmatched_df, spark.range(90, 100))


def test_backfill_with_saturated_bloom_filters_produces_expected_state(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 4)
    expected = SqlOracle(awkward_dir)
    expected.run_each_day()
    store, inputs = trial(spark, awkward_dir)
    backfill(store, inputs, inputs.read(POSTINGS))
    assert_same_state(store, expected)
