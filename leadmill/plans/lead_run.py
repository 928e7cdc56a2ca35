"""The full pipeline run: from postings and service responses to updated state, requests and the lead export.

    postings -> dedupe -> registry match -+-> job history
                                          +-> verdicts -> decision makers -> contacts -> export
    acknowledgements --------------------------------------------------------^

All outputs are committed in one transaction. Independent stages run concurrently.
A run parses only the responses it requested, and writes and validates only the rows it changes.
"""

import traceback
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.config import Settings
from leadmill.functions.times import timestamp_literal
from leadmill.operators import acks, contacts, export, matching, registry
from leadmill.operators.discovery import NEEDS_CONTACT_SEARCH
from leadmill.operators.history import HISTORY_COLUMNS
from leadmill.operators.integrity import find_new_violations
from leadmill.operators.postings import has_named_postings
from leadmill.operators.sieve import narrowed
from leadmill.parallel import run_concurrently, leaves_cores_idle
from leadmill.plans import audit, intake, steps
from leadmill.plans.ids import last_issued
from leadmill.plans.install import create_state
from leadmill.plans.replies import get_latest_finder_results
from leadmill.plans.signatures import current_signatures
from leadmill.schemas import (
    APPLIED_ACKS,
    COMPANIES,
    CONTACTS,
    EXPORT_ACKS,
    EXPORT_MANIFEST,
    JOBS,
    Table,
)
from leadmill.scratch import materialize, scratch_scope
from leadmill.sources.inputs import Inputs
from leadmill.sources.store import Snapshot, Store, Transaction

BeforePublish = Callable[[Transaction, int], None]


class IntegrityError(RuntimeError):
    """Raised when a run would violate an integrity constraint on the state tables."""


def run_leads(
    store: Store,
    inputs: Inputs,
    postings: DataFrame,
    run_time: datetime,
    settings: Settings = Settings(),
    before_publish: Sequence[BeforePublish] = (),
    employers: matching.Employers | None = None,
    taken: DataFrame | None = None,
) -> int:
    """Process ``postings`` as one run and return its id.

    ``run_time`` is the timestamp written to every row. It is also the idempotency key: if the last
    completed run had the same time, the call is a no-op, so a scheduler can always retry safely.

    Each ``before_publish`` hook receives the finished but uncommitted state and the run id, and can
    add to the state or abort the run by raising. A failed run writes only its error to the audit
    log, then re-raises it.

    A series of runs may pass precomputed ``employers``. Every ``seq`` in ``taken`` is recorded
    in ``TAKEN_POSTINGS`` along with its outcome.
    """
    create_state(store)
    last_run = store.snapshot().marks.get("last_completed_run")
    if last_run and datetime.fromisoformat(last_run["time"]) == run_time:
        return last_run["id"]
    run_id = audit.open_run(store, run_time)
    try:
        with scratch_scope(store.spark, compact=True), store.transaction() as state:
            _Run(state, inputs, run_id, run_time, settings).process(
                postings, employers, taken
            )
            for hook in before_publish:
                hook(state, run_id)
            state.marks["last_completed_run"] = {
                "id": run_id,
                "time": run_time.isoformat(),
            }
    except Exception:
        with store.transaction() as state:
            audit.close_run(state, run_id, run_time, error=traceback.format_exc())
        raise
    return run_id


def run_new_postings(
    store: Store,
    inputs: Inputs,
    postings: DataFrame,
    run_time: datetime,
    settings: Settings = Settings(),
    select_postings: Callable[[DataFrame], DataFrame] = lambda df: df,
    whole_files: bool = False,
) -> int:
    """Run the pipeline incrementally on the unprocessed ``postings`` scraped up to ``run_time``.

    They are marked as processed in the run's own transaction, so the next run retries them after a
    failure. Postings that ``select_postings`` filters out are marked too. Fully processed days are not
    shuffled, but their late-arriving postings are still picked up. Set ``whole_files`` if ``postings``
    is an unfiltered file scan, to skip reading fully processed files.
    """
    snapshot = store.snapshot()
    is_due = F.col("scraped_at") <= timestamp_literal(run_time)
    scan = (
        intake.exclude_processed_files(snapshot, postings) if whole_files else postings
    )
    hooks = (
        [lambda state, _run_id: intake.mark_files_processed(state, scan, is_due)]
        if whole_files
        else []
    )
    with scratch_scope(store.spark, compact=True), store.exclusive(snapshot.version):
        unprocessed = materialize(
            intake.filter_unprocessed_postings(snapshot, scan.filter(is_due)),
            "new-postings",
        )
        return run_leads(
            store,
            inputs,
            select_postings(unprocessed),
            run_time,
            settings,
            before_publish=hooks,
            taken=unprocessed,
        )


def exported_leads(state: Snapshot, run_id: int) -> DataFrame:
    """Return the leads in a run's manifest that are still unsynced, in the export format."""
    leads = export.unsynced_leads(state.read(CONTACTS), state.read(COMPANIES))
    batch_positions = state.read(
        EXPORT_MANIFEST, audit.run_part_name(run_id)
    ).selectExpr("contact_id", "batch_no", "int(idx) AS idx")
    return export.fill_lead_fields(leads.join(batch_positions, "contact_id")).select(
        "contact_id", "company_id", "batch_no", "idx", *export.LEAD_FIELDS
    )


@dataclass
class _Run:
    state: Transaction
    inputs: Inputs
    run_id: int
    run_time: datetime
    settings: Settings

    @property
    def part(self) -> str:
        return audit.run_part_name(self.run_id)

    def process(
        self,
        postings: DataFrame,
        employers: matching.Employers | None,
        taken: DataFrame | None,
    ) -> None:
        state = self.state
        if not has_named_postings(postings):
            self._record_taken(taken)
            self._close(audit.EMPTY_RUN_COUNTERS)
            return

        existing = {
            table: state.read(table, often=True) for table in (COMPANIES, CONTACTS)
        }
        resolved, (ack_entries, current_contacts), finder_results = run_concurrently(
            state.spark,
            lambda: self._resolve(postings, existing[COMPANIES], employers),
            lambda: self._apply_new_acks(existing[CONTACTS]),
            self._people_in_advance,
        )
        new_companies = registry.new_companies(resolved, self.run_time)
        (active, outcomes), backlog, *_ = run_concurrently(
            state.spark,
            lambda: self._qualify_and_discover(resolved, existing, finder_results),
            lambda: self._backlog(
                current_contacts, existing[COMPANIES].unionByName(new_companies)
            ),
            lambda: self._append_history(resolved, taken),
            lambda: current_signatures(
                state, self.settings.match_threshold, new_companies
            ),
        )
        new_contacts = contacts.new_contact_rows(outcomes, self.run_time)
        run_concurrently(
            state.spark,
            lambda: self._export(
                backlog.unionByName(export.unsynced_leads(new_contacts, active))
            ),
            lambda: self._validate(existing, active, new_contacts),
            lambda: state.upsert(
                COMPANIES, steps.changed_companies(active, outcomes, self.run_time)
            ),
            lambda: state.append(CONTACTS, new_contacts),
            lambda: steps.log_searches(state, outcomes, self.run_time),
            lambda: self._close(
                audit.run_totals(postings, resolved, outcomes, ack_entries)
                .first()
                .asDict()
            ),
        )

    def _resolve(
        self,
        postings: DataFrame,
        companies: DataFrame,
        employers: matching.Employers | None,
    ) -> DataFrame:
        if employers is None:
            projected = postings.select("seq", "company", *HISTORY_COLUMNS)
            threshold = self.settings.match_threshold
            signatures = partial(current_signatures, self.state, threshold)
            employers = matching.find_employers(
                projected, companies, threshold, signatures=signatures
            )
        return matching.resolve(
            employers, companies, last_issued(self.state, COMPANIES)
        )

    def _apply_new_acks(
        self, existing_contacts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Mark acknowledged contacts as synced, and record the acks so that later runs skip them.

        Returns the reconciled ack entries and the updated contacts table.
        """
        state = self.state
        received_acks = self.inputs.read(EXPORT_ACKS)
        received_acks = received_acks.withColumn(
            "digest", F.xxhash64(*EXPORT_ACKS.columns)
        )
        new_acks = received_acks.join(
            state.read(APPLIED_ACKS), APPLIED_ACKS.columns, "left_anti"
        )
        if new_acks.isEmpty():
            return new_acks.limit(0), existing_contacts
        state.append(APPLIED_ACKS, new_acks)
        entries = acks.filter_unsynced_entries(
            acks.reconcile_acks(state.read(EXPORT_MANIFEST), new_acks),
            existing_contacts,
        )
        entries = materialize(entries, "ack-entries")
        steps.mark_acknowledged_synced(state, entries, self.run_time)
        return entries, state.read(CONTACTS)

    def _people_in_advance(self) -> DataFrame | None:
        """Precompute all finder results if they are so few that it is cheaper than waiting to filter them."""
        finder_results = get_latest_finder_results(self.inputs, self.settings)
        return (
            materialize(finder_results, "people")
            if leaves_cores_idle(finder_results)
            else None
        )

    def _qualify_and_discover(
        self,
        resolved: DataFrame,
        existing: dict[Table, DataFrame],
        finder_results: DataFrame | None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``active_companies`` and the contact search outcomes, both materialized."""
        inputs, settings = self.inputs, self.settings
        active = steps.active_companies(
            existing[COMPANIES], resolved, inputs, self.run_time, settings
        )
        searches = steps.search_outcomes(active, inputs, settings, finder_results)
        existing_contacts = narrowed(
            existing[CONTACTS],
            active.filter(NEEDS_CONTACT_SEARCH).select("id"),
            "company_id",
        )
        outcomes, _ = run_concurrently(
            self.state.spark,
            lambda: steps.plan_discoveries(self.state, searches, existing_contacts),
            lambda: steps.write_enrichment_requests(
                self.state, steps.extract_lookups(active)
            ),
        )
        return active, outcomes

    def _append_history(self, resolved: DataFrame, taken: DataFrame | None) -> None:
        self._record_taken(
            taken, steps.append_history(self.state, self.part, resolved, self.run_time)
        )

    def _backlog(self, current_contacts: DataFrame, companies: DataFrame) -> DataFrame:
        """Return the unsynced leads from earlier runs, materialized early only if that uses idle cores."""
        leads = export.unsynced_leads(current_contacts, companies)
        return materialize(leads, "backlog") if leaves_cores_idle(leads) else leads

    def _export(self, leads: DataFrame) -> None:
        export_rows = leads.select("contact_id", *export.LEAD_FIELDS.values())
        steps.write_export(
            self.state, export_rows, self.inputs, self.run_id, self.settings
        )

    def _record_taken(
        self, taken: DataFrame | None, history: DataFrame | None = None
    ) -> None:
        if taken is not None:
            intake.record_processed_postings(self.state, self.run_id, taken, history)

    def _close(self, counters: dict[str, int]) -> None:
        audit.close_run(self.state, self.run_id, self.run_time, counters)

    def _validate(
        self,
        existing: dict[Table, DataFrame],
        active: DataFrame,
        new_contacts: DataFrame,
    ) -> None:
        """Raise ``IntegrityError`` if the written rows violate a constraint. One check covers all three tables."""
        written = {
            COMPANIES: COMPANIES.conform(active.filter("changed")),
            JOBS: self.state.read(JOBS, self.part),
            CONTACTS: new_contacts,
        }
        violations = (
            find_new_violations(existing, written=written).orderBy("kind").take(10)
        )
        if violations:
            raise IntegrityError(
                f"run {self.run_id} would add violations such as {violations}"
            )
