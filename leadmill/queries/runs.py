"""Queries that run the pipeline end to end."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators import acks, matching
from leadmill.operators.postings import has_named_postings
from leadmill.plans import audit, backfill, steps
from leadmill.plans.lead_run import exported_leads, run_leads, run_new_postings
from leadmill.queries.trial import TRIAL_RUN_TIME, create_temp_store, trial
from leadmill.reports.operations import diff_state_tables
from leadmill.schemas import (
    COMPANIES,
    CONTACT_SEARCHES,
    CONTACTS,
    EXPORT_ACKS,
    EXPORT_MANIFEST,
    POSTINGS,
    RUN_COUNTERS,
    RUNS,
    TAKEN_POSTINGS,
)
from leadmill.sources.inputs import Inputs
from leadmill.sources.store import Store, Transaction

# Default trial schedule: two consecutive nightly runs, then one after a gap of several scrapes.
TRIAL_SCHEDULE = (
    datetime(2025, 6, 3, tzinfo=UTC),
    datetime(2025, 6, 4, tzinfo=UTC),
    TRIAL_RUN_TIME,
)


class _InjectedFailure(RuntimeError):
    """Raised deliberately to test failure recovery."""


def lead_run(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Run the pipeline on all postings and return the exported leads, including the existing backlog."""
    store, inputs = trial(spark, data_dir)
    run_id = run_leads(store, inputs, inputs.read(POSTINGS), run_time)
    return exported_leads(store.snapshot(), run_id)


def run_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Run the pipeline once and return the audit log."""
    store, inputs = trial(spark, data_dir)
    run_leads(store, inputs, inputs.read(POSTINGS), run_time)
    return store.read(RUNS)


def run_totals(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Compute the seven run counters for the pending work without writing any state."""
    inputs = Inputs(spark, data_dir)
    postings = inputs.read(POSTINGS).select("seq", "company")
    companies = inputs.read(COMPANIES)
    if not has_named_postings(postings):
        return RUNS.conform(audit.run_row(spark, 0, **audit.EMPTY_RUN_COUNTERS)).select(
            *RUN_COUNTERS
        )
    resolved = matching.resolve_postings(postings, companies)
    outcomes = steps.search_outcomes(
        steps.active_companies(companies, resolved, inputs, run_time), inputs
    )
    entries = acks.reconcile_acks(
        inputs.read(EXPORT_MANIFEST), inputs.read(EXPORT_ACKS)
    )
    newly_synced = acks.filter_unsynced_entries(entries, inputs.read(CONTACTS))
    return audit.run_totals(postings, resolved, outcomes, newly_synced)


def lead_run_first(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Run the pipeline on an empty store and return the registry with each company's progress."""
    store = create_temp_store(spark)
    inputs = Inputs(spark, data_dir)
    run_leads(store, inputs, inputs.read(POSTINGS), run_time)
    state = store.snapshot()
    searches = state.read(CONTACT_SEARCHES).selectExpr("company_id AS id", "outcome")
    contacts = state.read(CONTACTS).selectExpr(
        "id AS contact_id", "company_id AS id", "email"
    )
    exported = contacts.join(state.read(EXPORT_MANIFEST), "contact_id")
    return (
        state.read(COMPANIES)
        .select(
            "id",
            "name",
            "normalized_key",
            "passed_lookup",
            "rejection_reason",
            "domain",
        )
        .join(searches, "id", "left")
        .join(exported.select("id", "contact_id", "email", "batch_no"), "id", "left")
    )


def lead_run_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = TRIAL_RUN_TIME
) -> DataFrame:
    """Test recovery by failing a run just before it publishes, then retrying. Return the state diff."""

    def inject_failure(_state: Transaction, run_id: int) -> None:
        raise _InjectedFailure(
            f"recovery drill: run {run_id} was stopped before it could publish"
        )

    store, inputs = trial(spark, data_dir)
    before = store.snapshot()
    with suppress(_InjectedFailure):
        run_leads(
            store,
            inputs,
            inputs.read(POSTINGS),
            run_time,
            before_publish=[inject_failure],
        )
    reopened_store = Store(spark, store.root)
    run_leads(reopened_store, inputs, inputs.read(POSTINGS), run_time)
    return diff_state_tables(before, reopened_store.snapshot())


def lead_run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one run per scrape day, carrying state forward, and return each run's counters."""
    store, inputs = trial(spark, data_dir)
    backfill.backfill(store, inputs, inputs.read(POSTINGS))
    return backfill.daily_runs(store.snapshot())


def lead_run_incremental(
    spark: SparkSession, data_dir: str, schedule: Sequence[datetime] = TRIAL_SCHEDULE
) -> DataFrame:
    """Run the pipeline incrementally on ``schedule`` and return the outcome of every posting."""
    store, inputs = trial(spark, data_dir)
    postings = inputs.read(POSTINGS)
    for run_time in schedule:
        run_new_postings(store, inputs, postings, run_time, whole_files=True)
    return postings.select("seq").join(store.read(TAKEN_POSTINGS), "seq", "left")
