"""Lifecycle of a run's export, tracked in the state so that all processes have a consistent view.

    ready --claim--> claimed --acknowledgement--> acknowledged
      ^ |
      +-+ re-export

Any process may replace a *ready* export with a new revision. A sender takes ownership by claiming
it. After that it is immutable, because the service identifies leads by their index in a batch, and
a new revision would put different contacts at those indexes. Replacing and claiming are both
transactions, so if two run concurrently, one fails.

Published documents are never deleted. A replaced revision is archived under ``withdrawn_exports``.
"""

import re
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.config import Settings
from leadmill.operators.export import unsynced_leads
from leadmill.operators.relational import union_all
from leadmill.plans import steps
from leadmill.plans.audit import run_part_name
from leadmill.schemas import (
    APPLIED_ACKS,
    COMPANIES,
    CONTACTS,
    EXPORT_ACKS,
    EXPORT_MANIFEST,
    EXPORT_PAYLOADS,
)
from leadmill.sources.files import HadoopFileSystem
from leadmill.sources.inputs import Inputs
from leadmill.sources.store import Snapshot, Store, Transaction

ARCHIVE_DIR = "withdrawn_exports"

_CHECKPOINT_KEY = "exports"
_TABLES = (EXPORT_PAYLOADS, EXPORT_MANIFEST)


class ExportError(RuntimeError):
    """Raised when a run's export does not exist or the caller may not claim or replace it."""


@dataclass(frozen=True)
class ExportRecord:
    """An export's ``revision``, its ``sender`` once claimed, and replaced folders pending archival."""

    revision: int = 1
    sender: str | None = None
    withdrawn: list[str] = field(default_factory=list)


def get_export_record(state: Snapshot, run_id: int) -> ExportRecord | None:
    """Return the run's export record, or None if this state did not create it (e.g. a seeded manifest)."""
    part_name = run_part_name(run_id)
    if not state.has(EXPORT_PAYLOADS, part_name):
        return None
    return ExportRecord(**state.marks.get(_CHECKPOINT_KEY, {}).get(part_name, {}))


def export_leads(
    store: Store, inputs: Inputs, run_id: int, settings: Settings = Settings()
) -> DataFrame | None:
    """Export and return the unsynced leads for run ``run_id``, replacing its ready export if any.

    The export folder ends up with one document per batch. If the export is already acknowledged, it is
    left unchanged and None is returned. Raises ``ExportError`` if it is claimed or predates this state.
    """
    _archive_withdrawn(store, run_id)
    run_filter = F.col("run_id") == run_id
    with store.transaction() as state:
        record = get_export_record(state, run_id)
        if not state.read(EXPORT_MANIFEST).filter(run_filter).isEmpty():
            if (
                not union_all([inputs.read(EXPORT_ACKS), state.read(APPLIED_ACKS)])
                .filter(run_filter)
                .isEmpty()
            ):
                return None
            if record is None:
                raise ExportError(
                    f"Run {run_id} was exported before this state was created."
                )
        if record is not None:
            _check_sender(record, run_id, None)
            replaced = [
                folder
                for table in _TABLES
                for folder in state.folders(table, run_part_name(run_id))
            ]
            _save_export_record(
                state,
                run_id,
                ExportRecord(
                    record.revision + 1, withdrawn=record.withdrawn + replaced
                ),
            )
        leads = unsynced_leads(state.read(CONTACTS), state.read(COMPANIES))
        batched = steps.write_export(state, leads, inputs, run_id, settings)
    _archive_withdrawn(store, run_id)
    return batched


def claim_export(store: Store, run_id: int, sender: str) -> str:
    """Permanently assign a run's export to ``sender`` and return the folder containing its documents.

    Idempotent for the same sender, so it is safe to retry after a crash. Other senders get ``ExportError``.
    """
    _archive_withdrawn(store, run_id)
    with store.transaction() as state:
        record = get_export_record(state, run_id)
        if record is None:
            raise ExportError(f"This state holds no export of run {run_id}.")
        _check_sender(record, run_id, sender)
        _save_export_record(state, run_id, replace(record, sender=sender))
        return state.folders(EXPORT_PAYLOADS, run_part_name(run_id))[0]


def _check_sender(record: ExportRecord, run_id: int, sender: str | None) -> None:
    if record.sender not in (None, sender):
        raise ExportError(
            f"The export of run {run_id} has been claimed by {record.sender}."
        )


def _save_export_record(state: Transaction, run_id: int, record: ExportRecord) -> None:
    state.marks.setdefault(_CHECKPOINT_KEY, {})[run_part_name(run_id)] = asdict(record)


def _archive_withdrawn(store: Store, run_id: int) -> None:
    """Move the run's replaced folders to the archive. If interrupted, the next call completes the move.

    Only folders whose path matches this run's own output pattern are moved.
    """
    table_pattern = "|".join(table.name for table in _TABLES)
    output_pattern = re.compile(
        rf"(.*)/((?:{table_pattern})/{run_part_name(run_id)}-[0-9a-f]{{32}})"
    )
    with store.transaction() as state:
        record = get_export_record(state, run_id)
        if record is None or not record.withdrawn:
            return
        for folder in record.withdrawn:
            fs, path_match = HadoopFileSystem(
                store.spark, folder
            ), output_pattern.fullmatch(folder)
            if path_match and fs.exists(folder):
                fs.move(folder, f"{path_match[1]}/{ARCHIVE_DIR}/{path_match[2]}")
        _save_export_record(state, run_id, replace(record, withdrawn=[]))
