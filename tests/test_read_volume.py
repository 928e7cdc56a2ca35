"""Test that jobs avoid redundant scans of large tables. All test data is synthetic."""

from contextlib import contextmanager
from random import Random
from uuid import uuid4

import pytest

from leadmill import parallel, schemas
from leadmill.operators.integrity import find_new_violations
from leadmill.operators.matching import find_employers
from leadmill.plans import steps
from leadmill.plans.ids import last_issued
from leadmill.plans.lead_run import run_leads
from leadmill.queries.trial import trial
from leadmill.schemas import COMPANIES, CONTACTS, JOBS, POSTINGS
from leadmill.streaming import scrapes
from leadmill.streaming.postings import daily_lead_runs
from leadmill.streaming.sink import run_stream
from tests.scenario import (
    TABLES,
    make_ack,
    company,
    make_contact,
    make_finder_response,
    posting,
)
from tests.support import (
    NO_BROADCAST_CONFIG,
    RUN_TIME,
    assert_same_rows,
    configured,
    create_df,
    june_datetime,
    append_input_file,
    collect_tuples,
    write_input_tables,
)
from tests.test_shuffle_volume import (
    FILLER_TEXTS,
    with_filler_contacts,
    with_filler_companies,
    create_resolved_postings,
)


@contextmanager
def passes_at_most(spark, limit):
    """Assert that the block scans the ``FILLER_TEXTS`` rows at most ``limit`` times, treating all tables as large."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, job_group)
    try:
        with configured(
            spark, NO_BROADCAST_CONFIG
        ), pytest.MonkeyPatch.context() as patch:
            patch.setattr(parallel, "_BUSY_CORE_BYTES", 0)
            yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    input_records = sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )
    assert 0 < round(input_records / len(FILLER_TEXTS)) <= limit


def test_subsequent_run_scans_registry_and_contacts_five_times_each(spark, tmp_path):
    tables = {
        **TABLES,
        COMPANIES: [
            *TABLES[COMPANIES],
            *(company(key, text[:12], "no") for key, text in FILLER_TEXTS.items()),
        ],
        CONTACTS: with_filler_contacts(make_contact(1, 3, "di@initech.example")),
        schemas.EXPORT_MANIFEST: [
            {"run_id": 0, "batch_no": 0, "idx": 0, "contact_id": 1}
        ],
        schemas.EXPORT_ACKS: [make_ack(0, 0, (0, "L1"))],
    }
    store, inputs = trial(spark, write_input_tables(tmp_path, tables))
    postings = inputs.read(POSTINGS)
    employers = find_employers(postings, store.read(COMPANIES))
    run_leads(store, inputs, postings, june_datetime(2), employers=employers)
    with passes_at_most(spark, 10):
        run_leads(store, inputs, postings, june_datetime(3), employers=employers)
    exported = sorted(
        collect_tuples(
            store.read(schemas.EXPORT_MANIFEST).filter("run_id > 0"),
            "run_id",
            "contact_id",
        )
    )
    assert exported == [
        (run_id, max(FILLER_TEXTS) + offset) for run_id in (1, 2) for offset in (1, 2)
    ]


def test_validation_scans_each_stored_table_once(spark, tmp_path):
    stored = {
        COMPANIES: with_filler_companies(company(1, "Acme")),
        CONTACTS: with_filler_contacts(make_contact(1, 1, None)),
    }
    store, _ = trial(spark, write_input_tables(tmp_path, stored))
    written = {
        COMPANIES: create_df(
            spark, COMPANIES, [company(1, "Acme", "yes"), company(2, "Acme")]
        ),
        JOBS: create_df(
            spark, JOBS, [{"id": 1, "company_id": 9, "run_timestamp": RUN_TIME}]
        ),
        CONTACTS: create_df(spark, CONTACTS, [make_contact(1, 2, None)]),
    }
    with passes_at_most(spark, 2):
        violations_df = find_new_violations(
            {table: store.read(table) for table in stored}, written=written
        )
        actual = collect_tuples(violations_df, "kind", "number", "after")
    assert actual == [
        ("companies.id", 9, 1),
        ("companies.normalized_key", 0, 2),
        ("contacts.id", 1, 2),
    ]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONFIG])
def test_single_pass_validation_matches_full_comparison_on_nulls_and_duplicates(
    spark, settings
):
    rng = Random(1)

    def make_dirty_tables(count):
        def random_id():
            return rng.choice([None, None, *range(25)])

        def random_text():
            return rng.choice([None, "", *"abcdefghijklmnop"])

        rows_by_table = {
            COMPANIES: [
                company(
                    0,
                    "Acme",
                    random_text(),
                    id=random_id(),
                    normalized_key=random_text(),
                )
                for _ in range(count)
            ],
            JOBS: [
                {
                    "id": random_id(),
                    "company_id": random_id(),
                    "run_timestamp": RUN_TIME,
                }
                for _ in range(count)
            ],
            CONTACTS: [
                make_contact(random_id(), random_id(), random_text())
                for _ in range(count)
            ],
        }
        return {
            table: create_df(spark, table, rows + rows[:2])
            for table, rows in rows_by_table.items()
        }

    with configured(spark, settings):
        for before, written in (
            (make_dirty_tables(30), make_dirty_tables(15)),
            (make_dirty_tables(0), make_dirty_tables(15)),
            (make_dirty_tables(30), make_dirty_tables(0)),
        ):
            unchanged = {
                **before,
                COMPANIES: before[COMPANIES].join(
                    written[COMPANIES], "id", "left_anti"
                ),
            }
            after = {
                table: unchanged[table].unionByName(df) for table, df in written.items()
            }
            assert_same_rows(
                find_new_violations(before, written=written),
                find_new_violations(before, after),
            )


def test_finds_last_issued_id_without_merging_upserts(spark, tmp_path):
    store, _ = trial(
        spark, write_input_tables(tmp_path, {COMPANIES: with_filler_companies()})
    )
    with store.transaction() as txn:
        for ids in ([20_000, None], [1000, 20_000, 20_001], []):
            txn.upsert(
                COMPANIES,
                create_df(spark, COMPANIES, [{"id": company_id} for company_id in ids]),
            )
        with passes_at_most(spark, 1):
            assert (last_issued(txn, COMPANIES), last_issued(txn, CONTACTS)) == (
                20_001,
                0,
            )


def test_finds_lookup_and_search_companies_in_one_scan(spark, tmp_path):
    stored = with_filler_companies(
        *TABLES[COMPANIES], TABLES[COMPANIES][1], company(5, "Keyless", "yes", id=None)
    )
    store, inputs = trial(
        spark, write_input_tables(tmp_path, {**TABLES, COMPANIES: stored})
    )
    with passes_at_most(spark, 1):
        active_df = steps.active_companies(
            store.read(COMPANIES), create_resolved_postings(spark), inputs, RUN_TIME
        )
    actual = collect_tuples(active_df.fillna(0), "id", "employee_count")
    assert actual == [(0, 0), (1, 50), (2, 0), (2, 0), (4, 12)]


def test_search_scans_finder_responses_once(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, TABLES)
    dirty_responses = [
        *TABLES[schemas.FINDER_RESPONSES],
        make_finder_response(4, "globex.example", None),
        {"response_id": 5},
    ]
    append_input_file(input_dir, schemas.FINDER_RESPONSES, dirty_responses)
    append_input_file(
        input_dir,
        schemas.FINDER_RESPONSES,
        [make_finder_response(key, text, text) for key, text in FILLER_TEXTS.items()],
    )
    store, inputs = trial(spark, input_dir)
    with passes_at_most(spark, 1):
        actual = collect_tuples(
            steps.search_outcomes(store.read(COMPANIES), inputs),
            "company_id",
            "email",
            "outcome",
        )
    assert actual == [(2, "bo@globex.example", "verified")]


def test_batch_without_duplicates_is_not_recounted_after_buffering(spark, tmp_path):
    postings = [posting(seq, text) for seq, text in FILLER_TEXTS.items()]
    store, inputs = trial(
        spark,
        write_input_tables(
            tmp_path, {POSTINGS: postings + [posting(None, "Acme")] * 2}
        ),
    )
    batch_df = inputs.read(POSTINGS).selectExpr(
        "*", "DATE '2025-06-02' AS scrape_day", "1L AS posting_count"
    )
    with passes_at_most(spark, 3), store.transaction() as txn:
        scrapes._buffer_postings(txn, batch_df, 0)
    assert collect_tuples(store.read(scrapes.HELD_POSTINGS), "seq", "company") == list(
        FILLER_TEXTS.items()
    )
    assert scrapes.open_scrapes(store.snapshot())["2025-06-02"].arrived == len(
        FILLER_TEXTS
    )


@pytest.fixture
def handed(monkeypatch):
    """Record the ``seq`` values that the postings stream passes to each backfill, with nulls as 0."""
    calls = []

    def fake_backfill(_store, _inputs, postings, _settings):
        calls.append([seq for (seq,) in collect_tuples(postings.fillna(0), "seq")])

    monkeypatch.setattr("leadmill.streaming.postings.backfill", fake_backfill)
    return calls


def test_last_day_of_batch_skips_files_of_completed_days(spark, tmp_path, handed):
    input_dir = write_input_tables(
        tmp_path, {POSTINGS: [posting(seq, text) for seq, text in FILLER_TEXTS.items()]}
    )
    append_input_file(input_dir, POSTINGS, [posting(1, "Acme", day=3)])
    store, inputs = trial(spark, input_dir)
    stream = daily_lead_runs(store, inputs, inputs.stream(POSTINGS))
    run_stream(stream.writer)
    with passes_at_most(spark, 1):
        stream.release()
    assert handed == [list(FILLER_TEXTS), [1]]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONFIG])
def test_stream_backfills_only_days_with_pending_postings(
    spark, tmp_path, handed, settings
):
    dirty_postings = [
        posting(1, "Acme"),
        posting(None, None),
        posting(2, None, day=3),
        posting(3, "", scraped_at=None),
    ]
    input_dir = write_input_tables(tmp_path, {})
    store, inputs = trial(spark, input_dir)

    def process_batch(rows):
        handed.clear()
        append_input_file(input_dir, POSTINGS, rows)
        with configured(spark, settings):
            run_stream(daily_lead_runs(store, inputs, inputs.stream(POSTINGS)).writer)
        return handed

    assert process_batch(dirty_postings * 2) == [[0, 1]]
    assert process_batch([]) == []
    assert process_batch([posting(4, "Globex", day=3)]) == []
    assert process_batch([posting(5, "Initech", day=4)]) == [[2, 4]]
    assert process_batch([posting(6, "Latecomer")]) == [[6]]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONFIG])
def test_deduplicates_seq_across_days_within_batch(spark, tmp_path, handed, settings):
    postings = [
        posting(1, "Acme"),
        posting(1, "Acme", day=3),
        posting(2, "Globex", day=3),
    ]
    store, inputs = trial(spark, write_input_tables(tmp_path, {POSTINGS: postings}))
    with configured(spark, settings):
        run_stream(daily_lead_runs(store, inputs, inputs.stream(POSTINGS)))
    assert handed == [[1], [2]] and not store.snapshot().folders(
        schemas.STAGED_POSTINGS
    )
