"""Tests for replacing, claiming and acknowledging a run's export."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from leadmill import schemas
from leadmill.cli import main
from leadmill.config import Settings
from leadmill.operators.export import diff_manifests
from leadmill.plans import contact_jobs, exports, steps
from leadmill.plans.exports import (
    ExportError,
    ExportRecord,
    claim_export,
    export_leads,
    get_export_record,
)
from leadmill.queries.trial import trial
from leadmill.schemas import COMPANIES, CONTACTS, EXPORT_MANIFEST, EXPORT_PAYLOADS
from leadmill.sources.files import HadoopFileSystem
from leadmill.sources.store import ConcurrentUpdateError, Store
from tests import scenario
from tests.support import (
    RUN_TIME,
    create_df,
    append_input_file,
    collect_tuples,
    write_input_tables,
)

TWO_LEAD_TABLES = {
    COMPANIES: [scenario.company(1, "Acme")],
    CONTACTS: [
        scenario.make_contact(contact_id, 1, f"p{contact_id}@x.example")
        for contact_id in (1, 2)
    ],
}


def count_lines(*path_parts):
    files = Path(urlparse("/".join(path_parts)).path).rglob("part-*.txt")
    return sum(len(file.read_text().splitlines()) for file in files)


def count_written_payloads(store):
    return count_lines(store.output_root, EXPORT_PAYLOADS.name)


def test_reexporting_a_run_replaces_its_batches(spark, tmp_path):
    emails = [f"p{i}@x.example" for i in range(2001)]
    tables = {
        COMPANIES: [scenario.company(1, "Acme")],
        CONTACTS: [
            scenario.make_contact(contact_id, 1, email)
            for contact_id, email in enumerate(emails)
        ],
        schemas.KNOWN_EMAILS: [{"email": email.upper()} for email in emails],
    }
    store, inputs = trial(spark, write_input_tables(tmp_path, tables))

    def run_export(**settings):
        export_leads(store, inputs, 7, Settings(**settings))
        batch_sizes = collect_tuples(
            store.read(EXPORT_MANIFEST).groupBy("batch_no").count(), "batch_no", "count"
        )
        assert (
            store.read(EXPORT_PAYLOADS).count()
            == count_written_payloads(store)
            == len(batch_sizes)
        )
        return batch_sizes

    assert run_export() == [(0, 1000), (1, 1000), (2, 1)]
    assert run_export(batch_size=1500) == [(0, 1500), (1, 501)]
    assert run_export(skip_known_emails=True) == []


def test_diff_manifests_reports_change_per_lead(spark):
    def make_manifest(*batches):
        entries = [
            (batch_no, *entry)
            for batch_no, batch in enumerate(batches)
            for entry in enumerate(batch)
        ]
        rows = [
            dict(zip(("batch_no", "idx", "contact_id"), entry), run_id=7)
            for entry in entries
        ]
        return create_df(spark, EXPORT_MANIFEST, rows)

    changes_df = diff_manifests(
        make_manifest([1, 2, 3, 4]), make_manifest([1, 3], [5, 2])
    )
    assert collect_tuples(changes_df, "contact_id", "change") == list(
        enumerate(["unchanged", "moved", "moved", "withdrawn", "added"], 1)
    )


def test_acknowledged_export_is_immutable(spark, tmp_path):
    store, inputs = trial(spark, write_input_tables(tmp_path, TWO_LEAD_TABLES))
    export_leads(store, inputs, 7)
    append_input_file(
        tmp_path, schemas.EXPORT_ACKS, [scenario.make_ack(7, 0, (0, "L1"))]
    )
    for _ in range(2):
        contact_jobs.apply_acks(store, inputs, RUN_TIME)
        assert export_leads(store, inputs, 7) is None
    assert collect_tuples(store.read(CONTACTS), "id", "external_lead_id") == [
        (1, "L1"),
        (2, None),
    ]
    assert collect_tuples(store.read(EXPORT_MANIFEST), "idx", "contact_id") == [
        (0, 1),
        (1, 2),
    ]
    assert count_written_payloads(store) == 1


def test_export_can_be_replaced_from_persisted_state_alone(spark, tmp_path):
    store, inputs = trial(spark, write_input_tables(tmp_path, TWO_LEAD_TABLES))
    for run_id in (7, 70):
        export_leads(store, inputs, run_id)
    other_run_dirs = store.snapshot().folders(EXPORT_PAYLOADS, "run-70")
    main(
        [
            "export",
            "--input",
            str(tmp_path),
            "--state",
            store.root,
            "--run-id",
            "7",
            "--batch-size",
            "1",
        ]
    )
    assert get_export_record(store.snapshot(), 7) == ExportRecord(revision=2)
    assert (count_written_payloads(store), count_lines(*other_run_dirs)) == (3, 1)
    assert count_lines(store.output_root, exports.ARCHIVE_DIR) == 1


def test_interrupted_replacement_is_completed_before_claim(
    spark, tmp_path, monkeypatch
):
    store, inputs = trial(spark, write_input_tables(tmp_path, TWO_LEAD_TABLES))
    export_leads(store, inputs, 7)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFileSystem, "move", lambda *_: 1 / 0)
        export_leads(store, inputs, 7, Settings(batch_size=1))
    export_dir = claim_export(Store(spark, store.root), 7, "mailer")
    assert count_lines(export_dir) == count_written_payloads(store) == 2
    assert claim_export(store, 7, "mailer") == export_dir
    with pytest.raises(SystemExit, match="claimed by mailer"):
        main(["claim", "--state", store.root, "--run-id", "7", "--sender", "another"])


def test_claim_blocks_in_progress_and_later_replacements(spark, tmp_path, monkeypatch):
    store, inputs = trial(spark, write_input_tables(tmp_path, TWO_LEAD_TABLES))
    export_leads(store, inputs, 7)
    other_store = Store(spark, store.root)
    original_write = steps.write_export
    monkeypatch.setattr(
        steps,
        "write_export",
        lambda *args: claim_export(other_store, 7, "mail") and original_write(*args),
    )
    for error in (ConcurrentUpdateError, ExportError):
        with pytest.raises(error):
            export_leads(store, inputs, 7, Settings(batch_size=1))
    assert count_written_payloads(store) == 1


def test_seeded_export_cannot_be_replaced_or_claimed(spark, tmp_path):
    seed_manifest = [{"run_id": 3, "batch_no": 0, "idx": 0, "contact_id": 2}]
    store, inputs = trial(
        spark,
        write_input_tables(
            tmp_path, {**TWO_LEAD_TABLES, EXPORT_MANIFEST: seed_manifest}
        ),
    )
    with pytest.raises(ExportError, match="before this state"):
        export_leads(store, inputs, 3)
    with pytest.raises(ExportError, match="no export"):
        claim_export(store, 3, "mailer")
    assert (
        inputs.read(EXPORT_MANIFEST).count() == store.read(EXPORT_MANIFEST).count() == 1
    )
