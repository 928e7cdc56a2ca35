"""Tests for the persisted output and idempotency of the single-stage jobs."""

import pytest

from leadmill import schemas
from leadmill.operators import matching
from leadmill.operators.integrity import find_new_violations
from leadmill.plans import company_jobs, contact_jobs, maintenance
from leadmill.queries.registry import company_resolution
from leadmill.queries.trial import trial
from leadmill.schemas import COMPANIES, CONTACTS, JOBS, POSTINGS
from tests import scenario
from tests.expected import SqlOracle
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    create_df,
    june_datetime,
    append_input_file,
    collect_tuples,
    write_input_tables,
)


def updated(table, query, *update_columns):
    """Build SQL that selects ``table`` with ``update_columns`` taken from ``query`` where the IDs match."""
    replacements = ", ".join(
        f"if(q.id IS NULL, t.{name}, q.{name}) AS {name}" for name in update_columns
    )
    return f"SELECT t.* REPLACE ({replacements}) FROM {table} t LEFT JOIN {query} q ON q.id = t.id"


LOOKUP_COLUMNS = (
    "passed_lookup",
    "rejection_reason",
    "employee_count",
    "industry",
    "domain",
)

# Each case is (job, reference query, SQL for the expected contents of each output table).
JOB_TEST_CASES = [
    (
        company_jobs.enrich_companies,
        "company_enrichment",
        {COMPANIES: "FROM company_enrichment"},
    ),
    (
        company_jobs.append_job_history,
        "job_history_append",
        {JOBS: "FROM job_history_append"},
    ),
    (
        company_jobs.upsert_posted_companies,
        "company_upsert",
        {COMPANIES: "SELECT * EXCLUDE (upsert_action) FROM company_upsert"},
    ),
    (
        company_jobs.retry_pending_lookups,
        "pending_lookup_retry",
        {
            COMPANIES: updated(
                "companies",
                "pending_lookup_retry",
                *LOOKUP_COLUMNS,
                "last_looked_up_at",
            ),
            schemas.ENRICHMENT_REQUESTS: """
                SELECT id AS company_id, name, normalized_key AS request_key, false AS answered
                FROM companies JOIN pending_lookup_retry USING (id) WHERE lookup_status <> 'judged'""",
        },
    ),
    (
        contact_jobs.discover_contacts,
        "company_mark_discovered",
        {
            COMPANIES: "FROM company_mark_discovered",
            schemas.VERIFIER_REQUESTS: """
                SELECT DISTINCT email, outcome <> 'awaiting_verifier' AS answered
                FROM contact_discovery_outcomes WHERE email IS NOT NULL""",
        },
    ),
    (
        company_jobs.request_lookups,
        "enrichment_join",
        {schemas.ENRICHMENT_REQUESTS: """
                SELECT company_id, name, request_key, lookup_status = 'judged' AS answered
                FROM enrichment_join"""},
    ),
    (
        lambda store, inputs, _: contact_jobs.request_contacts(store, inputs),
        "contact_lookup_join",
        {schemas.FINDER_REQUESTS: """
                SELECT company_id, first_seen_at, lookup_type, lookup_value, categories, answered
                FROM contact_lookup_join NATURAL JOIN contact_request_build
                JOIN companies ON id = company_id"""},
    ),
    (contact_jobs.insert_all_verified, "contact_insert_new", {}),
    (
        contact_jobs.apply_acks,
        "contact_mark_synced",
        {
            CONTACTS: updated(
                "contacts", "contact_mark_synced", "synced_at", "external_lead_id"
            )
        },
    ),
    (
        lambda store, inputs, _: contact_jobs.refresh_contact_statuses(store, inputs),
        "contact_status_refresh",
        {
            CONTACTS: updated(
                "contacts", "contact_status_refresh", "email_status", "verified_at"
            )
        },
    ),
]


@pytest.mark.parametrize(
    "job, query, effects", JOB_TEST_CASES, ids=[case[1] for case in JOB_TEST_CASES]
)
def test_job_persists_result_and_is_idempotent(spark, awkward_dir, job, query, effects):
    oracle = SqlOracle(awkward_dir)
    oracle.compute(query)
    store, inputs = trial(spark, awkward_dir)
    initial_state = {table: store.read(table) for table in (COMPANIES, JOBS, CONTACTS)}
    job(store, inputs, RUN_TIME)
    first_snapshot = store.snapshot()
    assert find_new_violations(
        initial_state, {table: first_snapshot.read(table) for table in initial_state}
    ).isEmpty()
    for table, expected_sql in effects.items():
        assert_same_rows(first_snapshot.read(table), oracle.table(expected_sql))
    job(store, inputs, RUN_TIME)
    for table in initial_state:
        assert_same_rows(store.read(table), first_snapshot.read(table))


def test_company_resolution_is_idempotent(spark, awkward_dir):
    store, inputs = trial(spark, awkward_dir)
    first_df, second_df = (
        company_jobs.resolve_companies(store, inputs, RUN_TIME) for _ in range(2)
    )
    assert collect_tuples(first_df, "seq", "company_id") == collect_tuples(
        second_df, "seq", "company_id"
    )
    assert not first_df.filter("status = 'new'").isEmpty()
    assert second_df.filter("status = 'new'").isEmpty()


def test_similarity_join_probes_only_unmatched_deduplicated_names_on_busy_cluster(
    spark, awkward_dir, monkeypatch
):
    probe_dfs = []
    original_join = matching.similarity_join
    monkeypatch.setattr(matching, "leaves_cores_idle", lambda df: False)
    monkeypatch.setattr(
        matching,
        "similarity_join",
        lambda *args: probe_dfs.append(args[0]) or original_join(*args),
    )
    resolved_df = company_resolution(spark, awkward_dir)
    assert_same_rows(resolved_df, SqlOracle(awkward_dir).query("company_resolution"))
    assert_same_rows(
        *probe_dfs, resolved_df.filter("NOT score <=> 100").select("name_key")
    )


def test_merge_keeps_synced_contact_among_duplicates(spark, tmp_path):
    tables = {
        COMPANIES: [
            scenario.company(1, "Northwind"),
            scenario.company(2, "Northwinds"),
        ],
        CONTACTS: [
            scenario.make_contact(1, 1, "ada@x.example"),
            scenario.make_contact(2, 2, "ada@x.example", synced_at=RUN_TIME),
            scenario.make_contact(3, 2, None),
            scenario.make_contact(4, 9, "lost@x.example"),
            scenario.make_contact(5, 9, "lost@x.example"),
        ],
    }
    store, _ = trial(spark, write_input_tables(tmp_path, tables))
    maintenance.merge_duplicate_companies(store)
    assert collect_tuples(store.read(COMPANIES), "id") == [(1,)]
    assert collect_tuples(store.read(CONTACTS), "id", "company_id") == [
        (2, 1),
        (3, 1),
        (4, 9),
        (5, 9),
    ]
    assert collect_tuples(
        store.read(maintenance.COMPANY_MERGES), "company_id", "kept_id"
    ) == [(1, 1), (2, 1)]


def test_late_response_updates_originally_requested_company(spark, tmp_path):
    tables = {
        COMPANIES: [scenario.company(1, "NorthwindAI")],
        POSTINGS: [scenario.posting(1, "Northwind")],
    }
    store, inputs = trial(spark, write_input_tables(tmp_path, tables))
    company_jobs.request_lookups(store, inputs, RUN_TIME)
    next_scrape = inputs.replacing(
        POSTINGS, create_df(spark, POSTINGS, [scenario.posting(2, "Acme")])
    )
    company_jobs.request_lookups(store, next_scrape, RUN_TIME)
    append_input_file(
        tmp_path,
        schemas.ENRICHMENT_RESPONSES,
        [scenario.make_enrichment_response(1, "northwind", {"employee_count": 9})],
    )
    for day in (10, 11):
        company_jobs.settle_late_replies(store, inputs, june_datetime(day))
        stored = collect_tuples(
            store.read(COMPANIES), "id", "passed_lookup", "last_looked_up_at"
        )
        assert stored == [(1, "yes", june_datetime(10)), (2, None, None)]
        assert collect_tuples(
            store.read(schemas.ENRICHMENT_REQUESTS), "request_key"
        ) == [("acme",)]


def test_outstanding_requests_are_deduplicated_and_removed_when_answered(
    spark, tmp_path
):
    passed_domains = {
        1: "a.example",
        2: "a.example",
        3: "b.example",
        4: "failed.example",
    }
    tables = {
        COMPANIES: [
            scenario.company(key, f"Firm{key}", "yes", domain=host)
            for key, host in passed_domains.items()
        ],
        POSTINGS: [scenario.posting(1, "Acme Inc"), scenario.posting(2, "Globex")],
        schemas.ENRICHMENT_RESPONSES: [
            scenario.make_enrichment_response(1, "globex", "no record")
        ]
        * 2,
        schemas.FINDER_RESPONSES: [
            scenario.make_finder_response(1, "b.example", "bo@b.example"),
            scenario.make_finder_response(2, "failed.example", None, error="timeout"),
        ],
    }
    store, inputs = trial(spark, write_input_tables(tmp_path, tables))
    expected = [
        ("enrichment", "company_key", "acme", "Acme Inc", False, 1, 5),
        ("enrichment", "company_key", "globex", "Globex", True, 1, 6),
        ("finder", "domain", "a.example", None, False, 2, 1),
        ("verifier", "email", "bo@b.example", None, False, 1, 3),
    ]
    assert (
        sorted(
            company_jobs.publish_outstanding_requests(store, inputs, RUN_TIME).collect()
        )
        == expected
    )
    append_input_file(
        tmp_path, schemas.VERIFICATIONS, [scenario.make_verification(1, "bo@b.example")]
    )
    company_jobs.publish_outstanding_requests(store, inputs, RUN_TIME)
    assert sorted(store.read(schemas.OUTSTANDING_REQUESTS).collect()) == expected[:3]
