"""Tests that company deletes and merges cascade to dependent rows and that IDs are never reused."""

import pytest

from leadmill import schemas
from leadmill.plans import company_jobs, contact_jobs, maintenance
from leadmill.plans.deletion import delete_companies
from leadmill.plans.exports import export_leads
from leadmill.plans.lead_run import run_leads
from leadmill.queries.trial import trial
from leadmill.schemas import (
    COMPANIES,
    CONTACTS,
    ENRICHMENT_RESPONSES,
    EXPORT_ACKS,
    JOBS,
    POSTINGS,
)
from leadmill.sources.store import Store, Transaction
from leadmill.streaming import replies
from leadmill.streaming.sink import run_stream
from tests import scenario
from tests.scenario import (
    make_ack,
    company,
    make_contact,
    make_enrichment_response,
    posting,
)
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    create_df,
    june_datetime,
    append_input_file,
    collect_tuples,
    write_input_tables,
)


def test_ack_for_deleted_contact_does_not_mark_new_contact_synced(spark, tmp_path):
    tables = {
        **scenario.TABLES,
        COMPANIES: [
            company(1, "Globex", "yes", domain="globex.example"),
            company(2, "Gone"),
        ],
        CONTACTS: [make_contact(5, 2, "old@gone.example")],
    }
    store, inputs = trial(spark, write_input_tables(tmp_path, tables))
    export_leads(store, inputs, 7)
    assert delete_companies(store, "name = 'Gone'") == ["companies", "contacts"]

    reopened_store = Store(spark, store.root)
    contact_jobs.discover_contacts(reopened_store, inputs, RUN_TIME)
    append_input_file(tmp_path, EXPORT_ACKS, [make_ack(7, 0, (0, "L1"))])
    contact_jobs.apply_acks(reopened_store, inputs, RUN_TIME)
    assert collect_tuples(store.read(CONTACTS), "id", "email", "synced_at") == [
        (6, "bo@globex.example", None)
    ]


def test_ids_are_not_reused_after_merge_or_delete(spark, tmp_path):
    tables = {
        **scenario.TABLES,
        COMPANIES: [
            company(1, "Globex", "yes", domain="globex.example"),
            company(9, "Globexx"),
        ],
        CONTACTS: [
            make_contact(1, 1, "ann@globex.example"),
            make_contact(8, 9, "ann@globex.example"),
        ],
        POSTINGS: [posting(1, "Acme")],
    }
    store, inputs = trial(spark, write_input_tables(tmp_path, tables))
    maintenance.merge_duplicate_companies(store)
    company_jobs.upsert_posted_companies(store, inputs, RUN_TIME)
    contact_jobs.insert_all_verified(store, inputs, RUN_TIME)
    assert collect_tuples(store.read(COMPANIES), "id") == [(1,), (10,)]
    assert collect_tuples(store.read(CONTACTS), "id") == [(1,), (9,)]

    delete_companies(store, "true")
    company_jobs.resolve_companies(store, inputs, RUN_TIME)
    assert collect_tuples(store.read(COMPANIES), "id", "name") == [(11, "Acme")]


def test_delete_cascades_to_pending_work_and_late_responses_are_ignored(
    spark, tmp_path
):
    partial_verifications = scenario.TABLES[schemas.VERIFICATIONS][:2]
    input_dir = write_input_tables(
        tmp_path, {**scenario.TABLES, schemas.VERIFICATIONS: partial_verifications}
    )
    store, inputs = trial(spark, input_dir)

    def process_responses(seq, index):
        append_input_file(
            input_dir,
            ENRICHMENT_RESPONSES,
            [make_enrichment_response(seq, "acmes", {"employee_count": seq})],
        )
        append_input_file(input_dir, EXPORT_ACKS, [make_ack(1, 0, (index, f"L{seq}"))])
        run_stream(
            replies.merge_verdicts(
                store, inputs.stream(ENRICHMENT_RESPONSES), inputs.blocklist
            )
        )
        run_stream(replies.sync_acknowledged(store, inputs.stream(EXPORT_ACKS)))

    run_leads(store, inputs, inputs.read(POSTINGS), june_datetime(2))
    company_jobs.publish_outstanding_requests(store, inputs, june_datetime(2))
    process_responses(10, index=0)
    emptied_tables = (
        CONTACTS,
        schemas.CONTACT_SEARCHES,
        schemas.OPEN_LOOKUPS,
        schemas.ENRICHMENT_REQUESTS,
        schemas.FINDER_REQUESTS,
        schemas.VERIFIER_REQUESTS,
        schemas.OUTSTANDING_REQUESTS,
        schemas.STREAMED_VERDICTS,
        schemas.STREAMED_RECEIPTS,
    )
    filtered_tables = (COMPANIES, JOBS, schemas.REGISTRY_SIGNATURES)
    version = store.snapshot().version
    assert {*delete_companies(store, "name <> 'Initech'")} == {
        table.name for table in emptied_tables + filtered_tables
    }
    after_delete = store.snapshot()
    assert after_delete.version == version + 1

    process_responses(11, index=1)
    company_jobs.settle_late_replies(store, inputs, RUN_TIME)
    for table in emptied_tables + filtered_tables:
        assert after_delete.read(table).count() == (
            table in filtered_tables
        ), table.name
        assert_same_rows(store.read(table), after_delete.read(table))


def test_response_for_merged_company_updates_surviving_company(spark, tmp_path):
    companies = [company(1, "Northwind"), company(2, "NorthwindAI")]
    tables = {COMPANIES: companies, POSTINGS: [posting(1, "NorthwindAI")]}
    store, inputs = trial(spark, write_input_tables(tmp_path, tables))
    company_jobs.request_lookups(store, inputs, RUN_TIME)
    maintenance.merge_duplicate_companies(store)
    append_input_file(
        tmp_path,
        ENRICHMENT_RESPONSES,
        [make_enrichment_response(1, "northwindai", {"employee_count": 9})],
    )
    company_jobs.settle_late_replies(store, inputs, RUN_TIME)
    assert collect_tuples(store.read(COMPANIES), "id", "passed_lookup") == [(1, "yes")]


def test_delete_is_atomic_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    store, _ = trial(
        spark,
        write_input_tables(
            tmp_path, {COMPANIES: [company(1, "Acme"), company(2, "Globex")]}
        ),
    )
    with store.transaction() as txn:
        for company_id in (1, 2, 3):
            txn.put(
                JOBS,
                f"run-{company_id}",
                create_df(spark, JOBS, [{"id": company_id, "company_id": company_id}]),
            )
    before = store.snapshot()
    original_delete = Transaction.delete
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Transaction,
            "delete",
            lambda *args: original_delete(*args) / (args[1] is not JOBS),
        )
        delete_companies(store, "id = 2")
    assert store.snapshot().version == before.version

    delete_companies(store, spark.range(2, 4))
    after = store.snapshot()
    assert {*before.folders(JOBS)} - {*after.folders(JOBS)} == {
        *before.folders(JOBS, "run-2")
    }
    assert collect_tuples(after.read(JOBS), "company_id") == [(1,), (3,)]
    assert (
        delete_companies(store, "id = 2") == []
        and store.snapshot().version == after.version
    )
