"""Test that stored registry signatures update incrementally and give the same results as a full recompute."""

import pytest

from leadmill.operators import matching, similarity_join
from leadmill.operators.postings import filter_named_postings
from leadmill.plans import signatures
from leadmill.plans.audit import run_part_name
from leadmill.plans.lead_run import run_leads
from leadmill.plans.signatures import current_signatures, sign_registry
from leadmill.queries.trial import create_temp_store, trial
from leadmill.schemas import COMPANIES, JOBS, POSTINGS, REGISTRY_SIGNATURES
from tests.scenario import company, posting
from tests.support import RUN_TIME, create_df, collect_tuples


@pytest.fixture
def signed_keys(monkeypatch):
    """Record the keys passed to each ``sign_keys`` call during the test."""
    calls = []
    original_sign_keys = signatures.sign_keys

    def spy_sign_keys(keys_df, threshold):
        calls.append({row.key for row in keys_df.collect()})
        return original_sign_keys(keys_df, threshold)

    monkeypatch.setattr(signatures, "sign_keys", spy_sign_keys)
    return calls


def test_small_run_segments_only_its_own_keys_and_finds_same_matches(
    spark, data_root, signed_keys, monkeypatch
):
    store, inputs = trial(spark, str(data_root / "sf0.01"))
    registry_df = store.read(COMPANIES)
    existing_keys = [
        row.normalized_key
        for row in registry_df.filter("length(normalized_key) > 14").take(8)
    ]
    names = [
        *existing_keys[:3],
        *(key[:2] + key[3:] for key in existing_keys[3:]),
        "Quorvex Dynamics",
        "Zylbrant Foods",
    ]
    postings_df = create_df(
        spark, POSTINGS, [posting(seq, name) for seq, name in enumerate(names)]
    )
    expected = collect_tuples(
        matching.resolve_postings(postings_df, registry_df),
        "job_url",
        "company_id",
        "score",
    )
    assert sum(score not in (None, 100) for *_, score in expected) == 5

    sign_registry(store)
    indexed_keys = set()
    original_first_buckets = similarity_join.first_buckets

    def spy_first_buckets(keys, *args):
        indexed_keys.update(row.key for row in keys.rows.collect())
        return original_first_buckets(keys, *args)

    monkeypatch.setattr(similarity_join, "first_buckets", spy_first_buckets)
    run_id = run_leads(store, inputs, postings_df, RUN_TIME)
    assert collect_tuples(
        store.read(JOBS, run_part_name(run_id)), "url", "company_id"
    ) == [row[:2] for row in expected]
    assert indexed_keys == {
        row.name_key for row in filter_named_postings(postings_df).collect()
    }
    assert signed_keys[1:] == [{"quorvex dynamics", "zylbrant foods"}]


@pytest.mark.parametrize("signed_before", [False, True])
def test_precomputed_signatures_are_not_duplicated(spark, signed_before):
    store = create_temp_store(spark)
    new_companies_df = create_df(spark, COMPANIES, [company(2, "b")])
    with store.transaction() as txn:
        txn.append(COMPANIES, create_df(spark, COMPANIES, [company(1, "a")]))
        if signed_before:
            current_signatures(txn, 90)
        current_signatures(txn, 90, new_companies_df)
        txn.upsert(COMPANIES, new_companies_df)
    sign_registry(store)
    assert collect_tuples(store.read(REGISTRY_SIGNATURES), "company_id", "key") == [
        (1, "a"),
        (2, "b"),
    ]


def test_signatures_update_incrementally_and_rebuild_only_for_lower_threshold(
    spark, signed_keys, monkeypatch
):
    monkeypatch.setattr(signatures, "MAX_PARTS", 2)
    store = create_temp_store(spark)
    for company_id, (name, threshold) in enumerate(
        [("a", 90), ("b", 95), ("c", 90), (None, 90), (None, 80)]
    ):
        with store.transaction() as txn:
            txn.append(
                COMPANIES,
                create_df(
                    spark, COMPANIES, [company(company_id, name)] if name else []
                ),
            )
            assert current_signatures(txn, threshold).count() == min(company_id + 1, 3)
            assert len(txn.folders(REGISTRY_SIGNATURES)) <= 2
    assert signed_keys == [{"a"}, {"b"}, {"c"}, {"a", "b", "c"}]
