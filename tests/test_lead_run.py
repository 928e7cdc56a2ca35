"""End-to-end tests on the handwritten scenario: consecutive runs, failures and recovery."""

import json
import os
from datetime import date

import pytest

from leadmill import schemas
from leadmill.plans import backfill, steps
from leadmill.plans.audit import run_part_name
from leadmill.plans.install import create_state
from leadmill.plans.lead_run import IntegrityError, run_leads, run_new_postings
from leadmill.queries import runs
from leadmill.schemas import (
    COMPANIES,
    CONTACTS,
    EXPORT_MANIFEST,
    JOBS,
    POSTINGS,
    RUN_COUNTERS,
    RUNS,
)
from leadmill.sources.inputs import Inputs
from leadmill.sources.store import Store
from leadmill.streaming.postings import daily_lead_runs
from leadmill.streaming.sink import run_stream
from tests import scenario
from tests.scenario import posting
from tests.support import (
    assert_same_rows,
    create_df,
    june_datetime,
    append_input_file,
    collect_dicts,
    collect_tuples,
    write_input_tables,
)


@pytest.fixture
def inputs(spark, tmp_path):
    return Inputs(spark, write_input_tables(tmp_path / "in", scenario.TABLES))


@pytest.fixture
def store(spark, tmp_path, inputs):
    seeded_store = Store(spark, tmp_path / "state", tmp_path / "out")
    create_state(seeded_store, seed=inputs)
    return seeded_store


def read_written_payloads(tmp_path):
    files = (tmp_path / "out" / "export_payloads").rglob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_consecutive_runs_update_state_and_export_leads(spark, store, inputs, tmp_path):
    run_leads(store, inputs, inputs.read(POSTINGS), june_datetime(2))
    company_columns = (
        "id",
        "name",
        "passed_lookup",
        "domain",
        "contacts_discovered_at",
    )
    assert collect_tuples(store.read(COMPANIES), *company_columns) == [
        (1, "NorthwindAI", "yes", "northwind.example", june_datetime(2)),
        (2, "Globex", "yes", "globex.example", june_datetime(2)),
        (3, "Initech", "no", None, None),
        (4, "Acme", "yes", None, june_datetime(2)),
        (5, "Acmes", None, None, None),
    ]
    assert collect_tuples(store.read(JOBS), "id", "company_id") == list(
        enumerate([1, 1, 2, 3, 4, 5], 1)
    )
    assert collect_tuples(
        store.read(schemas.ENRICHMENT_REQUESTS), "company_id", "name", "answered"
    ) == [
        (1, "Northwind", True),
        (4, "Acme", True),
        (5, "Acmes", False),
    ]
    assert collect_tuples(
        store.read(schemas.FINDER_REQUESTS), "company_id", "lookup_value"
    ) == [
        (1, "northwind.example"),
        (2, "globex.example"),
        (4, "Acme"),
    ]
    assert store.read(schemas.VERIFIER_REQUESTS).count() == 3
    fields = ("email", "first_name", "last_name", "company_name", "job_title")
    leads = [
        ("ada@northwind.example", "Ada", "van Dam", "NorthwindAI", ""),
        ("bo@globex.example", "Bo", "", "Globex", ""),
    ]
    assert read_written_payloads(tmp_path) == [
        {
            "campaign_id": "campaign-1",
            "skip_if_in_workspace": True,
            "leads": [dict(zip(fields, lead)) for lead in leads],
        }
    ]

    append_input_file(
        tmp_path / "in", schemas.EXPORT_ACKS, [scenario.make_ack(1, 0, (0, "L1"))]
    )
    run_leads(
        store,
        inputs,
        create_df(spark, POSTINGS, [posting(11, "Initech")]),
        june_datetime(3),
    )
    run_leads(
        store,
        inputs,
        create_df(spark, POSTINGS, [posting(12, "Group Inc")]),
        june_datetime(4),
    )
    assert collect_tuples(
        store.read(CONTACTS), "id", "synced_at", "external_lead_id"
    ) == [
        (1, june_datetime(3), "L1"),
        (2, None, None),
    ]
    assert sorted(
        collect_tuples(store.read(EXPORT_MANIFEST), "run_id", "contact_id")
    ) == [(1, 1), (1, 2), (2, 2)]
    assert collect_tuples(store.read(RUNS), "id", *RUN_COUNTERS) == [
        (1, 10, 2, 1, 1, 2, 2, 0),
        (2, 1, 0, 0, 1, 0, 0, 1),
        (3, 0, None, None, None, None, None, None),
    ]


def test_integrity_violation_rolls_back_run_and_records_error(
    spark, store, inputs, tmp_path, monkeypatch
):
    original_new_job_rows = steps.new_job_rows
    with monkeypatch.context() as patch, pytest.raises(IntegrityError):
        patch.setattr(
            steps,
            "new_job_rows",
            lambda *args: original_new_job_rows(*args).replace(5, 99, "company_id"),
        )
        run_leads(store, inputs, inputs.read(POSTINGS), june_datetime(2))
    (failed_run,) = collect_dicts(store.read(RUNS))
    assert "IntegrityError" in failed_run["error"]
    assert (failed_run["finished_at"], failed_run["jobs_scraped"]) == (
        june_datetime(2),
        None,
    )
    assert [store.read(table).count() for table in (COMPANIES, JOBS, CONTACTS)] == [
        3,
        0,
        0,
    ]
    assert read_written_payloads(tmp_path) == []

    reopened_store = Store(spark, tmp_path / "state", tmp_path / "out")
    retry_run_ids = [
        run_leads(reopened_store, inputs, inputs.read(POSTINGS), june_datetime(2))
        for _ in range(2)
    ]
    assert retry_run_ids == [2, 2]
    assert [store.read(table).count() for table in (COMPANIES, JOBS, CONTACTS)] == [
        5,
        6,
        2,
    ]
    assert len(read_written_payloads(tmp_path)) == 1
    assert len(list((tmp_path / "out" / "export_manifest").iterdir())) == 1


def test_backfill_resumes_from_interrupted_day(store, inputs, tmp_path, monkeypatch):
    append_input_file(
        tmp_path / "in",
        POSTINGS,
        [posting(11, "Initech", day, country="CAN") for day in (3, 4)],
    )
    original_record_day = backfill._record_day

    def interrupt_on_second_day(day, *args):
        if day == date(2025, 6, 3):
            raise KeyboardInterrupt
        original_record_day(day, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(backfill, "_record_day", interrupt_on_second_day)
        backfill.backfill(store, inputs, inputs.read(POSTINGS))
    assert [
        day.day for day in backfill.backfill(store, inputs, inputs.read(POSTINGS))
    ] == [3, 4]

    final_snapshot = store.snapshot()
    daily_counts = collect_tuples(
        backfill.daily_runs(final_snapshot), "run_id", "jobs_scraped", "leads_exported"
    )
    assert daily_counts == [(1, 10, 2), (3, 0, 0), (4, 0, 0)]
    assert collect_tuples(
        final_snapshot.read(RUNS, run_part_name(2)), "id", "finished_at", "error"
    ) == [(2, None, None)]
    assert backfill.backfill(store, inputs, inputs.read(POSTINGS)) == []
    assert store.snapshot().version == final_snapshot.version


def test_stream_preserves_state_across_restarts_and_ignores_replayed_day(
    store, inputs, tmp_path
):
    run_stream(daily_lead_runs(store, inputs, inputs.stream(POSTINGS)))
    append_input_file(tmp_path / "in", POSTINGS, scenario.TABLES[POSTINGS])
    append_input_file(tmp_path / "in", POSTINGS, [posting(11, "Acme Corp", day=3)])
    run_stream(
        daily_lead_runs(store, inputs, inputs.stream(POSTINGS, files_per_batch=1))
    )
    runs = collect_tuples(
        store.read(RUNS), "id", "started_at", "companies_new", "companies_cached_yes"
    )
    assert runs == [(1, june_datetime(2, 13), 2, 1), (2, june_datetime(3, 13), 0, 1)]
    assert store.read(JOBS).count() == 7


def test_streaming_multi_file_day_matches_backfill_after_crash(
    spark, tmp_path, monkeypatch
):
    scrapes = [
        *(scenario.TABLES[POSTINGS][start::3] for start in range(3)),
        [posting(11, "Acme", day=3)],
    ]
    inputs = Inputs(
        spark,
        write_input_tables(
            tmp_path / "split", {**scenario.TABLES, POSTINGS: scrapes[0]}
        ),
    )
    for rows in scrapes[1:]:
        append_input_file(tmp_path / "split", POSTINGS, rows)
    for i, file in enumerate(
        sorted((tmp_path / "split" / "postings.parquet").iterdir())
    ):
        os.utime(file, (0, 10**9 + i))
    stream_store = Store(spark, tmp_path / "streamed")
    batch_store = Store(spark, tmp_path / "batch")
    for store in (stream_store, batch_store):
        create_state(store, seed=inputs)

    def run_streaming_job():
        run_stream(
            daily_lead_runs(
                stream_store, inputs, inputs.stream(POSTINGS, files_per_batch=1)
            )
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr("leadmill.streaming.postings.backfill", lambda *_: 1 / 0)
        run_streaming_job()
    run_streaming_job()
    backfill.backfill(batch_store, inputs, inputs.read(POSTINGS))
    assert (
        stream_store.read(JOBS).count() == 7
        and stream_store.read(schemas.STAGED_POSTINGS).isEmpty()
    )

    for _ in range(2):
        append_input_file(
            tmp_path / "split", POSTINGS, [*scrapes[0], posting(12, "Latecomer")]
        )
        run_streaming_job()
    assert collect_tuples(
        stream_store.read(schemas.LATE_POSTINGS), "seq", "company"
    ) == [(12, "Latecomer")]
    for table in schemas.STATE_TABLES:
        assert_same_rows(stream_store.read(table), batch_store.read(table))


def test_next_run_reprocesses_postings_from_failed_run(
    store, inputs, tmp_path, monkeypatch
):
    append_input_file(tmp_path / "in", POSTINGS, [posting(11, "Acme", day=9)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(steps, "write_export", lambda *_: 1 / 0)
        run_new_postings(store, inputs, inputs.read(POSTINGS), june_datetime(3))
    for day in (4, 5):
        run_new_postings(store, inputs, inputs.read(POSTINGS), june_datetime(day))
    assert collect_tuples(store.read(RUNS), "id", "jobs_scraped") == [
        (1, None),
        (2, 10),
        (3, 0),
    ]
    assert collect_tuples(store.read(schemas.TAKEN_POSTINGS), "seq", "run_id") == [
        (seq, 2) for seq in range(1, 11)
    ]


def test_totals_match_audit_row_when_all_postings_are_filtered_out(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, {**scenario.TABLES, POSTINGS: [posting(1, "Group Inc")]}
    )
    assert_same_rows(
        runs.run_totals(spark, input_dir),
        runs.run_audit(spark, input_dir).select(*RUN_COUNTERS),
    )


def test_create_state_is_idempotent(spark, tmp_path, inputs):
    store = Store(spark, tmp_path / "new")
    create_state(store)
    create_state(store, seed=inputs)
    assert store.snapshot().version == 1
    for table in schemas.STATE_TABLES:
        assert store.read(table).dtypes == list(table.types.items())
        assert store.read(table).isEmpty()
