"""Test that steps affecting a few rows of a large table don't shuffle the rest. All test data is synthetic."""

from hashlib import sha512

import pytest

from leadmill import schemas
from leadmill.operators import export, floods, identity, integrity, matching, numbering
from leadmill.plans import company_jobs, contact_jobs, maintenance, steps
from leadmill.plans.deletion import delete_companies
from leadmill.plans.lead_run import run_leads
from leadmill.queries.trial import trial
from leadmill.schemas import COMPANIES, CONTACTS, POSTINGS
from leadmill.streaming import scrapes
from leadmill.streaming.postings import daily_lead_runs
from tests.scenario import (
    TABLES,
    make_ack,
    company,
    make_contact,
    make_finder_response,
    make_enrichment_response,
    posting,
    make_verification,
)
from tests.support import (
    RUN_TIME,
    columns,
    create_df,
    append_input_file,
    shuffling_at_most,
    collect_tuples,
    write_input_tables,
)

# Filler rows unrelated to the step under test, by ID. The texts are hashes so that shuffle compression can't hide them.
FILLER_TEXTS = {
    row_id: sha512(b"%d" % row_id).hexdigest() for row_id in range(1000, 11_000)
}
TOTAL_FILLER_BYTES = sum(map(len, FILLER_TEXTS.values()))
MAX_SHUFFLE_BYTES = TOTAL_FILLER_BYTES // 4


def with_filler_companies(*companies):
    return [
        *companies,
        *(company(key, text, "no") for key, text in FILLER_TEXTS.items()),
    ]


def with_filler_contacts(*contacts):
    return [
        *contacts,
        *(
            make_contact(key, key, text, synced_at=RUN_TIME)
            for key, text in FILLER_TEXTS.items()
        ),
    ]


def create_resolved_postings(spark):
    """Return two postings that need a lookup, one of them for a company not yet in the registry."""
    name_columns = {"name": ["Northwind", "Acme"], "name_key": ["northwind", "acme"]}
    return columns(
        spark, seq=[1, 2], company_id=[1, 4], status=["pending", "new"], **name_columns
    )


def test_stream_drops_replayed_postings_without_shuffling_unique_ones(
    spark, tmp_path, monkeypatch
):
    posting_rows = [posting(seq, text) for seq, text in FILLER_TEXTS.items()]
    backfilled_rows = []
    store, inputs = trial(
        spark, write_input_tables(tmp_path, {POSTINGS: posting_rows + posting_rows[:3]})
    )
    with store.transaction() as txn:
        txn.register(schemas.STAGED_POSTINGS, "batch-0", inputs.path(POSTINGS))

    def fake_backfill(_store, _inputs, postings, _settings):
        backfilled_rows.extend(collect_tuples(postings, "seq", "company"))

    monkeypatch.setattr("leadmill.streaming.postings.backfill", fake_backfill)
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        daily_lead_runs(store, inputs, inputs.stream(POSTINGS)).release()
    assert backfilled_rows == list(FILLER_TEXTS.items())


def test_buffering_scrape_shuffles_only_duplicate_postings(spark, tmp_path):
    posting_rows = [posting(seq, text) for seq, text in FILLER_TEXTS.items()]
    store, inputs = trial(
        spark,
        write_input_tables(tmp_path, {POSTINGS: posting_rows + posting_rows[-3:]}),
    )
    batch_df = inputs.read(POSTINGS).selectExpr(
        "*", "DATE '2025-06-02' AS scrape_day", "1L AS posting_count"
    )
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES), store.transaction() as txn:
        scrapes._buffer_postings(txn, batch_df.filter("seq < 1005"), 0)
        scrapes._buffer_postings(txn, batch_df, 1)
    assert collect_tuples(store.read(scrapes.HELD_POSTINGS), "seq", "company") == list(
        FILLER_TEXTS.items()
    )
    assert scrapes.open_scrapes(store.snapshot())["2025-06-02"].arrived == len(
        FILLER_TEXTS
    )


@pytest.mark.parametrize("often", [False, True])
def test_table_read_shuffles_only_upserted_rows(spark, tmp_path, often):
    stored = with_filler_companies(
        company(1, "Acme"), company(2, "Globex"), company(3, "Keyless", id=None)
    )
    store, _ = trial(spark, write_input_tables(tmp_path, {COMPANIES: stored}))
    with store.transaction() as txn:
        for names_by_id in (
            {1: "Acme Two", 4: "Initech"},
            {1: "Acme Three", None: "Still Keyless"},
        ):
            rows = [
                {"id": company_id, "name": name}
                for company_id, name in names_by_id.items()
            ]
            txn.upsert(COMPANIES, create_df(spark, COMPANIES, rows))
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        actual = collect_tuples(
            store.snapshot().read(COMPANIES, often=often).fillna(0), "id", "name"
        )
    assert actual[:4] == [
        (0, "Still Keyless"),
        (1, "Acme Three"),
        (2, "Globex"),
        (4, "Initech"),
    ]
    assert actual[4:] == list(FILLER_TEXTS.items())


def test_validation_finds_duplicate_key_without_shuffling_registry(spark):
    stored_df = create_df(spark, COMPANIES, with_filler_companies(company(1, "Acme")))
    written_df = create_df(spark, COMPANIES, [company(2, "Acme"), company(3, "Globex")])
    versions = (
        {COMPANIES: df} for df in (stored_df, stored_df.union(written_df), written_df)
    )
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        actual = collect_tuples(
            integrity.find_new_violations(*versions), "kind", "text", "before", "after"
        )
    assert actual == [("companies.normalized_key", "acme", 0, 2)]


def test_applying_acks_shuffles_only_acknowledged_contacts(spark, tmp_path):
    tables = {
        CONTACTS: with_filler_contacts(
            make_contact(1, 1, "ada@acme.example"),
            make_contact(2, 1, "bo@acme.example"),
        ),
        schemas.EXPORT_MANIFEST: [
            {"run_id": 1, "batch_no": 0, "idx": 0, "contact_id": 2}
        ],
        schemas.EXPORT_ACKS: [make_ack(1, 0, (0, "L1"))],
    }
    store, inputs = trial(spark, write_input_tables(tmp_path, tables))
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        contact_jobs.apply_acks(store, inputs, RUN_TIME)
    assert collect_tuples(
        store.read(CONTACTS).filter("id < 3"), "id", "external_lead_id"
    ) == [(1, None), (2, "L1")]


def test_clustering_shuffles_unmatched_names_once(spark, monkeypatch):
    names = ["globex", "globexs", *FILLER_TEXTS.values()]
    keys_df = columns(
        spark, name_key=names, postings=[2] * len(names), companies=[3] * len(names)
    )
    monkeypatch.setattr(
        identity,
        "connecting_pairs",
        lambda *_: columns(spark, a=names[:1], b=names[1:2]),
    )
    with shuffling_at_most(spark, TOTAL_FILLER_BYTES + MAX_SHUFFLE_BYTES):
        clusters_df = identity.name_clusters(keys_df)
        actual = collect_tuples(clusters_df, *clusters_df.columns)
    matched_rows = [(name, "globex", 2, 4, 6) for name in names[:2]]
    assert actual == sorted(
        matched_rows + [(name, name, 1, 2, 3) for name in names[2:]]
    )


def test_export_shuffles_only_companies_with_leads(spark):
    companies_df = create_df(
        spark, COMPANIES, with_filler_companies(company(1, "Acme"))
    )
    contacts_df = create_df(
        spark, CONTACTS, with_filler_contacts(make_contact(7, 1, "ada@acme.example"))
    )
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        leads = collect_tuples(
            export.unsynced_leads(contacts_df, companies_df),
            "contact_id",
            "company_name",
        )
    assert leads == [(7, "Acme")]


def test_run_detects_existing_email_without_shuffling_all_contacts(spark, tmp_path):
    tables = {
        **TABLES,
        CONTACTS: with_filler_contacts(make_contact(1, 2, "bo@globex.example")),
    }
    store, inputs = trial(spark, write_input_tables(tmp_path, tables))
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        run_leads(store, inputs, inputs.read(POSTINGS), RUN_TIME)
    unsynced = collect_tuples(
        store.read(CONTACTS).filter("synced_at IS NULL"), "id", "email"
    )
    assert unsynced == [
        (1, "bo@globex.example"),
        (max(FILLER_TEXTS) + 1, "ada@northwind.example"),
    ]


def test_deletion_does_not_shuffle_retained_rows(spark, tmp_path):
    tables = {
        COMPANIES: with_filler_companies(company(1, "Acme")),
        CONTACTS: with_filler_contacts(make_contact(1, 1, None)),
    }
    store, _ = trial(spark, write_input_tables(tmp_path, tables))
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        assert delete_companies(store, "id = 1") == ["companies", "contacts"]
    assert collect_tuples(store.read(COMPANIES), "id", "name") == list(
        FILLER_TEXTS.items()
    )
    assert collect_tuples(store.read(CONTACTS), "id", "email") == list(
        FILLER_TEXTS.items()
    )


def test_change_feed_compares_only_written_companies(spark, tmp_path):
    stored = with_filler_companies(company(1, "Acme"), company(2, "Globex"))
    store, _ = trial(spark, write_input_tables(tmp_path, {COMPANIES: stored}))
    with store.transaction() as txn:
        txn.put(
            COMPANIES, "passing", create_df(spark, COMPANIES, [company(3, "Initech")])
        )
    start_version = store.snapshot().version
    with store.transaction() as txn:
        txn.remove_part(COMPANIES, "passing")
        txn.append(COMPANIES, create_df(spark, COMPANIES, [company(4, "Northwind")]))
        txn.upsert(
            COMPANIES,
            create_df(
                spark, COMPANIES, [company(1, "Acme", "yes"), company(2, "Globex")]
            ),
        )
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        changes_df = maintenance.publish_registry_changes(store, start_version)
    assert collect_tuples(changes_df, "company_id", "change_type") == [
        (1, "update"),
        (3, "delete"),
        (4, "insert"),
    ]


def test_applying_late_response_shuffles_only_affected_company(spark, tmp_path):
    tables = {
        **TABLES,
        COMPANIES: with_filler_companies(company(1, "Acme"), company(2, "Acmes")),
    }
    store, inputs = trial(spark, write_input_tables(tmp_path, tables))
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        company_jobs.settle_late_replies(store, inputs, RUN_TIME)
    assert collect_tuples(
        store.read(COMPANIES).filter("id < 3"), "id", "passed_lookup"
    ) == [(1, "yes"), (2, None)]


def test_search_shuffles_only_matching_finder_and_verifier_responses(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, TABLES)
    append_input_file(
        input_dir,
        schemas.FINDER_RESPONSES,
        [make_finder_response(key, text, text) for key, text in FILLER_TEXTS.items()],
    )
    append_input_file(
        input_dir,
        schemas.VERIFICATIONS,
        [make_verification(*entry) for entry in FILLER_TEXTS.items()],
    )
    store, inputs = trial(spark, input_dir)
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        actual = collect_tuples(
            steps.search_outcomes(store.read(COMPANIES), inputs),
            "company_id",
            "email",
            "outcome",
        )
    assert actual == [(2, "bo@globex.example", "verified")]


def test_classification_shuffles_only_companies_with_postings(spark):
    stored = with_filler_companies(
        company(1, "Globex", "yes"), company(2, "NorthwindAI")
    )
    employer_keys_df = columns(spark, name_key=["acme", "globex", "northwind"])
    fuzzy_matches_df = columns(
        spark, left_key=["northwind"], right_key=["northwindai"], score=[90.0]
    )
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        classified_df = matching.classify_employers(
            matching.Employers(employer_keys_df, fuzzy_matches_df),
            create_df(spark, COMPANIES, stored),
        )
        actual = collect_tuples(classified_df, "name_key", "company_id", "status")
    assert actual == [
        ("acme", None, "new"),
        ("globex", 1, "cached_yes"),
        ("northwind", 2, "pending"),
    ]


def test_id_assignment_sorts_only_rows_that_need_ids(spark):
    df = columns(
        spark,
        seq=[3, 2, 1, *FILLER_TEXTS],
        status=["new", None, "new", *FILLER_TEXTS.values()],
    )
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        numbered_df = numbering.assign_ids(df, ["seq"], 7, where="status = 'new'")
    assert dict(collect_tuples(numbered_df, "seq", "id")) == {
        1: 8,
        2: None,
        3: 9,
        **dict.fromkeys(FILLER_TEXTS),
    }


def test_enrichment_shuffles_only_active_companies(spark, tmp_path):
    tables = {**TABLES, COMPANIES: with_filler_companies(*TABLES[COMPANIES])}
    store, inputs = trial(spark, write_input_tables(tmp_path, tables))
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        active_df = steps.active_companies(
            store.read(COMPANIES), create_resolved_postings(spark), inputs, RUN_TIME
        )
    assert collect_tuples(active_df, "id", "employee_count") == [
        (1, 50),
        (2, None),
        (4, 12),
    ]


def test_lookup_queue_shuffles_only_matching_responses(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, TABLES)
    append_input_file(
        input_dir,
        schemas.ENRICHMENT_RESPONSES,
        [make_enrichment_response(*entry, {}) for entry in FILLER_TEXTS.items()],
    )
    _, inputs = trial(spark, input_dir)
    with shuffling_at_most(spark, MAX_SHUFFLE_BYTES):
        queue = collect_tuples(
            steps.queued_lookups(create_resolved_postings(spark), inputs),
            "company_id",
            "employee_count",
        )
    assert queue == [(1, 50), (4, 12)]


def test_dense_match_sampling_shuffles_at_most_twice_the_key_bytes(spark):
    names = [text[:20] for text in FILLER_TEXTS.values()]
    with shuffling_at_most(spark, 2 * sum(map(len, names))):
        assert (
            floods.sample_dense_matches(
                columns(spark, name_key=names, place=list(FILLER_TEXTS)), 90, 1
            )
            == []
        )
